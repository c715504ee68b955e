"""Mixing sources to target weights with hash-threshold histograms.

Every source gets a word budget from its weight. Which of its documents make up
the budget is decided by a threshold on a hash of the document id: words are
summed by source and hash bucket, the bucket in which the budget runs out is
found and only that bucket is split further. The mix is then a filter, with no
sorting, the same on every run, and a smaller budget always takes a subset of
what a larger one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from rosterline.llm.storage import keep
from rosterline.llm.text import whole, word_count

# Hash bits read at each level of the histogram: 4,096 buckets a level, 48 bits in all.
LEVEL_BITS = 12
LEVELS = 4


def _bucket(level: int) -> Column:
    """The hash bucket of a document at one level, given its 64-bit hash ``h``."""
    return F.shiftrightunsigned("h", 64 - LEVEL_BITS * (level + 1)).bitwiseAND(F.lit((1 << LEVEL_BITS) - 1))


def source_targets(sizes: DataFrame, weights: Sequence[float], volume: float, repeat: float) -> DataFrame:
    """Words to take from each source: one row per source with its size and target.

    Sources in code-point order, NULL last, take the ``weights`` in turn. They
    share ``volume`` times all words by weight, no source giving more than
    ``repeat`` times its own; the excess goes to the others by weight. That
    is the water level L at which the sum of min(L * weight, limit) equals the
    total, read off the sources in order of the level at which each is full.
    The windows run over one row per source.
    """
    shares = F.array(*(F.lit(float(w)) for w in weights))
    by_name = W.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    by_level = W.partitionBy(F.lit(0)).orderBy("full_at", F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(W.partitionBy(F.lit(0))) * volume
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(shares, (F.row_number().over(by_name) - 1) % len(weights)))
               .withColumn("most", F.col("source_size") * float(repeat))
               .withColumn("full_at", F.col("most") / F.col("weight")))
    full_before = F.coalesce(F.sum("most").over(by_level.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(0, W.unboundedFollowing))
    level = (total - full_before) / weight_left
    # Right at the first source that it does not fill, too low at later ones; if all are full, none has a level.
    sources = sources.withColumn("level", level)
    water = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(W.partitionBy(F.lit(0)))
    return sources.select("source", "source_size", F.least(F.col("most"), F.coalesce(water * F.col("weight"), F.col("most")))
                          .alias("target"))


def word_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size in words, hash h) of every document, written once."""
    return keep(docs.select("doc_id", "source", word_count(whole(F.col("text"))).alias("size"),
                            F.xxhash64("doc_id").alias("h")), "mix-sizes")


def thresholds(sizes: DataFrame, weights: Sequence[float], volume: float, repeat: float) -> DataFrame:
    """One row per source: source_size, target, ``every`` (times that all of it is taken) and ``edge``.

    The documents taken once more are those with a hash below ``edge``, the
    bucket at every level in which the source's budget runs out.
    """
    targets = source_targets(sizes, weights, volume, repeat)
    whole_takes = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    state = keep(targets.select("source", "source_size", "target", whole_takes.alias("every"),
                                (F.col("target") - whole_takes * F.col("source_size")).alias("rest"))
                 .withColumn("edge", F.array().cast("array<bigint>")), "mix-sources")

    def at_edge(level: int) -> Column:
        """True for documents in the bucket where the budget ran out at every level so far."""
        cond = F.lit(True)
        for k in range(level):
            cond = cond & (_bucket(k) == F.get("edge", F.lit(k)))
        return cond

    for level in range(LEVELS):
        cells = (_with_source(sizes, state).where(at_edge(level))
                 .groupBy("source", _bucket(level).alias("bucket")).agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(W.partitionBy("source").orderBy("bucket"))
        crossing = (_with_source(cells.withColumn("upto", upto), state).where(F.col("upto") >= F.col("rest"))
                    .groupBy("source").agg(F.min_by(F.struct("bucket", "words", "upto"), "bucket").alias("c")))
        joined = _with_source(state, crossing, "left")
        last = level == LEVELS - 1
        # Past the last level the edge bucket is taken whole if that brings the sum nearer to the target.
        nearer = (F.col("c.upto") - F.col("rest") < F.col("rest") - (F.col("c.upto") - F.col("c.words"))) if last \
            else F.lit(False)
        edge = F.coalesce(F.col("c.bucket") + nearer.cast("long"), F.lit(1 << LEVEL_BITS))
        state = keep(joined.select(
            "source", "source_size", "target", "every",
            (F.col("rest") - F.coalesce(F.col("c.upto") - F.col("c.words"), F.lit(0))).alias("rest"),
            F.concat("edge", F.array(edge)).alias("edge")), "mix-sources")
    return state.select("source", "source_size", "target", "every", "edge")


def copies() -> Column:
    """How often the mix takes a document with the hash ``h``, given its source's thresholds."""
    below = F.lit(False)
    for k in reversed(range(LEVELS)):
        edge = F.get("edge", F.lit(k))
        below = (_bucket(k) < edge) | ((_bucket(k) == edge) & below)
    return (F.col("every") + below.cast("long")).cast("int")


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), volume: float = 1.5, repeat: float = 2.0) -> DataFrame:
    """How often the mix takes each document, with the sizes behind it.

    Returns one row per input row: doc_id, source, size (words), source_size,
    target (the source's), copies, taken (size * copies). A source whose target
    is above its size is taken whole as often as it fits, and the rest comes
    from the documents below the hash threshold. Each source's taken words
    differ from its target by at most about half a document. NULL texts have
    size 0, NULL is a source of its own, and rows that repeat an id go together.
    """
    sizes = word_sizes(docs)
    taken = _with_source(sizes, thresholds(sizes, weights, volume, repeat)).withColumn("copies", copies())
    return taken.select("doc_id", "source", "size", "source_size", "target", "copies",
                        (F.col("size") * F.col("copies")).cast("long").alias("taken"))


def draw(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), volume: float = 1.5, repeat: float = 2.0) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix`` takes it, with all its columns.

    Only the thresholds, one row per source, are joined to the documents, so no text is moved.
    """
    limits = thresholds(word_sizes(docs), weights, volume, repeat)
    rows = docs.select("source", F.xxhash64("doc_id").alias("h"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    times = F.array_repeat(F.lit(0), copies())
    return _with_source(rows, limits).select("row", F.explode(times).alias("_")).select("row.*")


def _with_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the source, NULL matching NULL."""
    named = right.withColumnRenamed("source", "_source")
    return left.join(named, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")
