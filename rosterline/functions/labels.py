"""Code-to-label recodes as Column expressions.

Rules are plain data (lists of ``Rule``) compiled into one ``CASE WHEN`` chain,
so they run inside whole-stage codegen and can be swapped per deployment.
The first matching rule wins; a NULL input never matches and falls through
to the default.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Map ``values`` to ``label``: exact equality (``kind='equals'``) or prefix (``kind='prefix'``)."""

    values: tuple[str, ...]
    label: str
    kind: str = "equals"

    def test(self, col: Column) -> Column:
        if self.kind == "equals":
            return col.isin(list(self.values)) if len(self.values) > 1 else col == self.values[0]
        if self.kind == "prefix":
            cond = None
            for v in self.values:
                c = col.startswith(v)
                cond = c if cond is None else cond | c
            return cond
        raise ValueError(f"unknown rule kind {self.kind!r}")


def recode(col: Column | str, rules: Sequence[Rule], default: Column | str | None) -> Column:
    """First-match recode of ``col``; unmatched values (and NULL) get ``default``.

    ``default`` may be a literal label, a Column (for example the input itself),
    or None for NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    out = None
    for r in rules:
        out = F.when(r.test(c), F.lit(r.label)) if out is None else out.when(r.test(c), F.lit(r.label))
    dflt = default if isinstance(default, Column) else F.lit(default)
    return dflt if out is None else out.otherwise(dflt)


# Facility names of the records system and their report labels, in rule order.
FACILITY_RULES: tuple[Rule, ...] = (
    Rule(("NORTHGATE INTAKE JAIL", "HARBOR VIEW PRETRIAL"), "Northgate Jail"),
    Rule(("RAVEN RIDGE CC", "RAVEN RIDGE TRANSITIONAL"), "Raven Ridge CC"),
    Rule(("RAVEN RIDGE PRETRIAL",), "Raven Ridge Pretrial"),
    Rule(("COPPER FLATS",), "Copper Flats CC", kind="prefix"),
    Rule(("BLUE HERON MTN CC",), "Blue Heron Mtn"),
    Rule(("PT. DUNMORE CF",), "Pt. Dunmore"),
    Rule(("SEAL COVE CC",), "Seal Cove CC"),
    Rule(("TANNER-OKWIK CC",), "Tanner-Okwik CC"),
)

# Sex codes and labels; anything else is labelled SEX_DEFAULT.
SEX_RULES: tuple[Rule, ...] = (Rule(("F",), "Female"), Rule(("M",), "Male"))
SEX_DEFAULT = "Transgender"

# Legal status codes and labels; anything else (NULL included) is LEGAL_STATUS_DEFAULT.
LEGAL_STATUS_RULES: tuple[Rule, ...] = (
    Rule(("C",), "Sentenced"),
    Rule(("1",), "Non-Criminal"),
    Rule(("X",), "Federal Inmate"),
)
LEGAL_STATUS_DEFAULT = "Unsentenced"

# Race codes grouped into the six reporting groups; anything else is RACE_DEFAULT.
RACE_RULES: tuple[Rule, ...] = (
    Rule(("C", "D", "E", "F", "G", "I", "J", "K", "L", "N", "O", "Q"), "Alaska Native"),
    Rule(("A", "P", "R"), "Asian Pacific Islander"),
    Rule(("B",), "Black"),
    Rule(("H",), "Hispanic"),
    Rule(("W",), "White"),
    Rule(("U", "S"), "Unknown"),
)
RACE_DEFAULT = "Unknown"

# Age bands: under the first edge is YOUNGEST_BAND, then five-year bands up to OLDEST_EDGE.
YOUNGEST_BAND = "16-19"
FIRST_EDGE = 20
BAND_WIDTH = 5
OLDEST_EDGE = 80
AGE_ERROR = "error"


def trim_text(col: Column | str, whitespace: bool = False) -> Column:
    """Strip leading and trailing blanks; with ``whitespace`` also tabs, newlines and other white space."""
    c = F.col(col) if isinstance(col, str) else col
    if whitespace:
        return F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.trim(c)


def title_case(col: Column | str) -> Column:
    """Upper-case the first letter of each word and lower-case the rest.

    Any character that is not a letter or digit separates words, so
    ``TANNER-OKWIK`` becomes ``Tanner-Okwik`` and ``O'NEIL`` becomes ``O'Neil``.
    """
    c = F.col(col) if isinstance(col, str) else col
    chars = F.regexp_extract_all(F.lower(c), F.lit("(?s)."), 0)

    def cased(ch: Column, i: Column) -> Column:
        starts_word = (i == 0) | ~F.get(chars, i - 1).rlike(r"[\p{L}\p{N}]")
        return F.when(starts_word, F.upper(ch)).otherwise(ch)

    return F.array_join(F.transform(chars, cased), "")


def facility_label(col: Column | str, rules: Sequence[Rule] = FACILITY_RULES) -> Column:
    """Readable facility label: trim white space, apply the facility rules, else title case."""
    trimmed = trim_text(col, whitespace=True)
    return recode(trimmed, rules, title_case(trimmed))


def sex_label(col: Column | str, rules: Sequence[Rule] = SEX_RULES, default: str = SEX_DEFAULT) -> Column:
    return recode(col, rules, default)


def legal_status_label(col: Column | str, rules: Sequence[Rule] = LEGAL_STATUS_RULES,
                       default: str = LEGAL_STATUS_DEFAULT) -> Column:
    return recode(col, rules, default)


def race_group(col: Column | str, rules: Sequence[Rule] = RACE_RULES, default: str = RACE_DEFAULT) -> Column:
    return recode(col, rules, default)


def age_band(age: Column | str) -> Column:
    """Fourteen report bands: under 20, five-year bands 20-24 .. 75-79, 80+, and 'error' for NULL."""
    a = F.col(age) if isinstance(age, str) else age
    out = F.when(a < FIRST_EDGE, F.lit(YOUNGEST_BAND))
    for lo in range(FIRST_EDGE, OLDEST_EDGE, BAND_WIDTH):
        out = out.when(a < lo + BAND_WIDTH, F.lit(f"{lo}-{lo + BAND_WIDTH - 1}"))
    return out.when(a >= OLDEST_EDGE, F.lit(f"{OLDEST_EDGE}+")).otherwise(F.lit(AGE_ERROR))


def join_parts(cols: Iterable[Column | str], sep: str = " ", null_text: str = "NA") -> Column:
    """Trim each part and join them with ``sep``, writing a NULL part as ``null_text``."""
    parts = [F.coalesce(trim_text(c), F.lit(null_text)) for c in cols]
    return F.concat_ws(sep, *parts)


def yes_no(flag: Column | str) -> Column:
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.when(c, F.lit("Yes")).otherwise(F.lit("No"))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs of the given columns with their defaults, keeping column order and types."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in defaults.items()})
