"""Rule-based quality filter: a threshold table turned into one projection.

Each ``Rule`` bounds one ratio of the text (symbols, stop words, word length,
repeated lines). ``judge`` compiles the table into column expressions, so a
document is judged in a single pass over its text with no shuffle, and a
deployment can pass its own table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.text import byte_count, let, trimmed, whole, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Frequent function words of English, French, German, Spanish, Italian, Portuguese, Dutch, Swedish, Danish, Polish, Czech,
# Romanian, Hungarian, Finnish, Turkish and Indonesian.
STOP_WORDS = tuple(sorted(set("""
    a an and are as at be but by for from has have in is it not of on or that the this to was were with
    au avec ce dans de des du en est et il la le les ne par pas pour que qui se son sur un une
    auch auf das dem den der des die ein eine es für im ist mit nicht sich und von zu
    al como con de del el en la las lo los más no para por se su un una y
    al che con da del della di e gli i il in la le nel non per si sono un una
    a as com da de do e em é mais na não no o os para por que se um uma
    aan dat de die een en het in is met niet op te van voor was zijn
    att av den det en för i inte med och om på som till är
    af at de den det en er for i ikke med og på som til
    a do jak jest na nie o od po się to w z ze że
    a byl do je jako k na o od po se si to v ve z za že
    a ca care cu de din este în la mai nu o pe și un
    a az egy és hogy is meg nem volt
    ei että hän ja joka kun mutta myös ne oli on se
    bir bu çok da daha de için ile ne olarak ve
    adalah dalam dan dari dengan di ini itu ke pada untuk yang
""".split())))

# The same words as they stand in running text: capitalised or not, before a comma or a full stop or not.
_WRITTEN = tuple(w + mark for word in STOP_WORDS for w in (word, word.capitalize()) for mark in ("", ",", "."))


@dataclass(frozen=True)
class Rule:
    """Bounds on one ratio, which texts that have none pass.

    ``least`` is asked of the words beyond the first ``grace``, so a short text,
    which tells little, needs less, and no length makes a sudden difference.
    """

    ratio: str
    least: float | None = None
    most: float | None = None
    grace: int = 0


RULES = (
    Rule("mean_word_length", least=2.0, most=15.0),
    Rule("symbols_per_word", most=0.25),
    Rule("stop_word_share", least=0.05, grace=50),
    Rule("repeated_line_share", most=0.5),
)


def _repeated_words(w: Column) -> Column:
    """Words lying in a window of five words that occurs at least twice in the same text."""

    def digest(_: Column, i: Column) -> Column:
        return F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW)))

    hashes = F.slice(F.transform(w, digest), 1, F.greatest(F.size(w) - (WINDOW - 1), F.lit(0)))

    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            twice = F.filter(s, lambda e, j: F.coalesce(F.get(s, j + 1)["h"] == e["h"], F.lit(False))
                             | ((j > 0) & F.coalesce(F.get(s, j - 1)["h"] == e["h"], F.lit(False))))
            return F.sort_array(F.transform(twice, lambda e: e["i"]))

        def lengths(p: Column) -> Column:
            return F.aggregate(F.transform(p, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - x,
                                                                                           F.lit(WINDOW)))),
                               F.lit(0), lambda a, x: a + x)

        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(let(let(ordered, starts), lengths))

    return let(hashes, covered)


def _measures(text: Column) -> Column:
    """Every count the rules and the report need, as one struct."""
    lines = F.filter(F.split(text, "\n"), lambda x: trimmed(x) != "")
    counts = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.size(F.filter(w, lambda x: x.isin(*_WRITTEN))).alias("n_stop_words"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    repeats = let(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    # Other scripts than Latin take two bytes a letter or more; no stop words are listed for them.
    latin = 2 * F.octet_length(text) < 3 * F.length(text)
    return F.struct(counts.alias("w"), repeats.alias("l"), byte_count(text, SYMBOLS).alias("n_symbols"), latin.alias("latin"))


def _passes(rule: Rule, ratios: dict[str, Column], n_words: Column) -> Column:
    value = ratios[rule.ratio]
    bounds = [value * n_words >= rule.least * (n_words - rule.grace)] if rule.least is not None else []
    bounds += [value <= rule.most] if rule.most is not None else []
    return F.coalesce(reduce(and_, bounds, F.lit(True)), F.lit(True))


def verdict(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The rule table as one expression over a text: its counts, ``base_failed`` and ``kept`` as a struct."""

    def decide(m: Column) -> Column:
        n, lines = m["w"]["n_words"], F.greatest(m["l"]["n_lines"], F.lit(1))
        some = F.greatest(n, F.lit(1))
        ratios = {
            "mean_word_length": m["w"]["word_chars"] / some,
            "symbols_per_word": m["n_symbols"] / some,
            "stop_word_share": F.when(m["latin"], m["w"]["n_stop_words"] / some),
            "repeated_line_share": m["l"]["n_dup_lines"] / lines,
        }
        failed = (n < 10) | (100 * m["w"]["n_repeat_words"] > 20 * n)
        return F.struct(
            n.alias("n_words"), m["w"]["word_chars"], m["n_symbols"], m["l"]["n_dup_lines"], m["w"]["n_repeat_words"],
            failed.alias("base_failed"),
            (~failed & reduce(and_, (_passes(r, ratios, n) for r in rules), F.lit(True))).alias("kept"))

    return let(_measures(whole(text)), decide)


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per input row: its counts, whether it fails the base test, and whether it is kept.

    The base test fails texts of fewer than 10 words and texts of which over
    20% of the words lie in repeated five-word windows. NULL counts as the
    empty text, which fails. Stop words are only asked of texts in Latin script. Repeated rows are judged alike; columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    return docs.select("doc_id", verdict(F.col("text"), rules).alias("v")).select("doc_id", "v.*")
