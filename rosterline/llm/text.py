"""Column expressions over whole texts that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of every operator here: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it, also inside its lambdas."""
    return F.transform(F.array(value), body)[0]


def whole(text: Column) -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(text, F.lit(""))


def trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(SPACES))


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array where there is none."""
    return F.filter(F.split(trimmed(text), SPACE_RUN), lambda w: w != "")


def word_count(text: Column) -> Column:
    """How many words a text has, without building them."""
    return F.length(F.regexp_replace(trimmed(text), r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "w")).cast("long")


def byte_count(text: Column, characters: str) -> Column:
    """How many of the given one-byte characters a text holds."""
    rest = text
    for c in characters:
        rest = F.replace(rest, F.lit(c), F.lit(""))
    return (F.octet_length(text) - F.octet_length(rest)).cast("long")
