"""Per-person interval sweeps: overlap counts, episode merging and stale open rows.

Each sweep first collapses a person's rows onto distinct dates (an aggregate
with map-side combine), then runs one window ordered by date. Dates of a person
are bounded by the calendar span of the data, so even a person holding a large
share of all rows gives a window partition of at most a few thousand rows.
No sweep pairs rows with each other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rosterline.operators.relational import deal
from rosterline.schemas import PERSON_KEY

# Stands in for an open (NULL) end when a date is needed for ordering.
OPEN_END = "9999-12-31"


def overlap_pairs(df: DataFrame, start: str, end: str, key: str = PERSON_KEY) -> DataFrame:
    """Per key: ``rows`` and ``pairs``, the number of unordered pairs of overlapping intervals.

    Two intervals overlap when each starts before the other ends (NULL end:
    never ends). For intervals with ``end > start`` the two ways of *not*
    overlapping exclude each other, so
    ``pairs = rows*(rows-1)/2 - #{(i, j): end_i <= start_j}``; the subtracted
    count is a running sum of ends over a date-ordered sweep.
    """
    events = F.array(F.struct(F.col(start).alias("d"), F.lit(0).alias("e"), F.lit(1).alias("s")),
                     F.struct(F.col(end).alias("d"), F.lit(1).alias("e"), F.lit(0).alias("s")))
    # one pass emits a start event and an end event per row; an open row has no end event
    per_day = (df.select(key, F.inline(events)).where(F.col("d").isNotNull())
               .groupBy(key, "d").agg(F.sum("e").alias("e"), F.sum("s").alias("s")))
    w = W.partitionBy(key).orderBy("d").rowsBetween(W.unboundedPreceding, W.currentRow)
    swept = per_day.withColumn("ended", F.sum("e").over(w))
    return (swept.groupBy(key)
            .agg(F.sum("s").alias("rows"), F.sum(F.col("s") * F.col("ended")).alias("apart"))
            .select(key, "rows", (F.col("rows") * (F.col("rows") - 1) / 2 - F.col("apart"))
                    .cast("long").alias("pairs")))


def merge_episodes(df: DataFrame, start: str, end: str, key: str | Sequence[str] = PERSON_KEY) -> DataFrame:
    """Merge each key's intervals that touch or overlap into episodes.

    Rows start a new episode when they start after the latest end seen so far
    (NULL end: never ends). Output: key, ``episode_start``, ``episode_end``
    (NULL when open) and ``stays`` (rows merged).
    """
    keys = [key] if isinstance(key, str) else list(key)
    open_end = F.lit(OPEN_END).cast("date")
    per_start = (df.groupBy(*keys, F.col(start).alias("s"))
                 .agg(F.max(F.coalesce(F.col(end), open_end)).alias("e"), F.count(F.lit(1)).alias("n")))
    w = W.partitionBy(*keys).orderBy("s")
    reach = F.max("e").over(w.rowsBetween(W.unboundedPreceding, -1))
    flagged = per_start.withColumn("new", F.when(reach.isNull() | (F.col("s") > reach), 1).otherwise(0))
    numbered = flagged.withColumn("episode", F.sum("new").over(w.rowsBetween(W.unboundedPreceding, 0)))
    return (numbered.groupBy(*keys, "episode")
            .agg(F.min("s").alias("episode_start"), F.max("e").alias("_end"), F.sum("n").alias("stays"))
            .select(*keys, "episode_start",
                    F.when(F.col("_end") == open_end, None).otherwise(F.col("_end")).alias("episode_end"),
                    F.col("stays").cast("long").alias("stays")))


def next_start(df: DataFrame, start: str, key: str = PERSON_KEY) -> DataFrame:
    """Per key and distinct start date, the key's next later start date (NULL for the last)."""
    starts = df.select(key, F.col(start).alias("start_dt")).distinct()
    w = W.partitionBy(key).orderBy("start_dt")
    return starts.withColumn("next_start", F.lead("start_dt").over(w))


def stale_open_rows(df: DataFrame, start: str, end: str, key: str = PERSON_KEY) -> DataFrame:
    """Open rows (NULL end) of a key that has a row with a strictly later start, with that next start.

    One pass: rows are counted per (key, start) with their open ones, the next
    start comes from a window over those distinct starts, and each open row is
    emitted again from its count.
    """
    per_start = df.groupBy(key, F.col(start).alias("start_dt")).agg(
        F.count_if(F.col(end).isNull()).alias("_open"))
    w = W.partitionBy(key).orderBy("start_dt")
    nxt = per_start.withColumn("next_start", F.lead("start_dt").over(w))
    stale = nxt.where((F.col("_open") > 0) & F.col("next_start").isNotNull())
    return (stale.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_open").cast("int"))))
            .select(key, "start_dt", "next_start"))


def previous_value(df: DataFrame, key: str, bucket: Column, order: list[Column], value: str,
                   name: str = "previous") -> DataFrame:
    """Add ``name``: the ``value`` of the row before each row in ``order`` within its key.

    The ordered window runs per (key, bucket) instead of per key, so one key
    holding many rows is spread over as many tasks as it has buckets. The first
    row of a bucket takes the last row of the key's previous non-empty bucket;
    those hand-overs come from one row per (key, bucket). ``bucket`` must not
    decrease along ``order``.
    """
    w = W.partitionBy(key, "_bucket").orderBy(*order)
    inside = (df.withColumn("_bucket", bucket)
              .withColumn("_prev", F.lag(value).over(w)).withColumn("_rn", F.row_number().over(w))
              .withColumn("_n", F.count(F.lit(1)).over(W.partitionBy(key, "_bucket"))))
    tails = inside.where(F.col("_rn") == F.col("_n")).select(key, "_bucket", F.col(value).alias("_tail"))
    handover = tails.withColumn("_before", F.lag("_tail").over(W.partitionBy(key).orderBy("_bucket"))).drop("_tail")
    joined = inside.join(handover, [key, "_bucket"], "left")
    prev = F.when(F.col("_rn") == 1, F.col("_before")).otherwise(F.col("_prev"))
    return joined.withColumn(name, prev).drop("_bucket", "_prev", "_rn", "_n", "_before")


def merge_equal_neighbours(df: DataFrame, start: str, end: str, values: Sequence[str], key: Sequence[str]) -> DataFrame:
    """Join periods of a key that touch and agree on all ``values`` (NULL equals NULL) into one.

    The periods of a key must not overlap; a NULL end never ends. Output: the
    key, ``start``, ``end`` and the values.
    """
    w = W.partitionBy(*key).orderBy(start)
    state = F.struct(*values)
    follows = F.lag(end).over(w).eqNullSafe(F.col(start)) & F.lag(state).over(w).eqNullSafe(state)
    runs = df.withColumn("_new", F.when(follows, 0).otherwise(1)).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(W.unboundedPreceding, 0)))
    last = F.max(F.coalesce(F.col(end), F.lit(OPEN_END).cast("date")))
    return runs.groupBy(*key, "_run", *values).agg(F.min(start).alias(start), last.alias(end)).select(
        *key, start, F.nullif(F.col(end), F.lit(OPEN_END).cast("date")).alias(end), *values)


def without_overlaps(df: DataFrame, start: str, end: str, code: str, key: Sequence[str]) -> DataFrame:
    """The periods of each key that hold when only one row can hold on a day.

    Of the rows in force on a day the one with the latest start holds, then the
    one with the latest end, then the one with the greatest code (NULL lowest).
    So a row that is interrupted by a later one resumes when that one ends. An
    open row ends at the key's next later start, or never. Rows must end after
    they start. Periods of the result with the same code that touch are joined.

    Of the rows with one start only the longest can ever hold, so a key is first
    cut down to one row per distinct start; their number is bounded by the
    calendar. A fold over these keeps what is still to come if nothing
    interrupts it: each row takes its own days out of that. ``df`` is counted
    first, so that a task's share stays the same for larger tables.
    """
    never = F.lit(OPEN_END).cast("date")
    per_start = df.groupBy(*key, F.col(start).alias("s")).agg(
        F.max(F.when(F.col(end).isNotNull(), F.struct(F.col(end).alias("e"), F.col(code).alias("code")))).alias("closed"),
        F.max(F.when(F.col(end).isNull(), F.struct(F.col(code).alias("code")))).alias("open"))
    per_start = deal(per_start, key, df.count())
    next_start = F.coalesce(F.lead("s").over(W.partitionBy(*key).orderBy("s")), never)
    open_row = F.when(F.col("open").isNotNull(), F.struct(next_start.alias("e"), F.col("open.code").alias("code")))
    rows = per_start.withColumn("row", F.greatest("closed", open_row)).groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("s", "row.e", "row.code"))).alias("rows"))
    periods = f"array<struct<s: date, e: date, code: {df.schema[code].dataType.simpleString()}>>"

    def cut(rows: Column, lower: Column | None, upper: Column | None) -> Column:
        """The parts of the periods from ``lower`` on and before ``upper``."""
        parts = F.transform(rows, lambda r: F.struct(
            (r["s"] if lower is None else F.greatest(r["s"], lower)).alias("s"),
            (r["e"] if upper is None else F.least(r["e"], upper)).alias("e"), r["code"].alias("code")))
        return F.filter(parts, lambda r: r["s"] < r["e"])

    nothing = F.array().cast(periods)
    held = F.aggregate(
        "rows", F.struct(nothing.alias("past"), nothing.alias("coming")),
        lambda so_far, r: F.struct(F.concat(so_far["past"], cut(so_far["coming"], None, r["s"])).alias("past"),
                                   F.concat(F.array(r), cut(so_far["coming"], r["e"], None)).alias("coming")),
        lambda so_far: F.concat(so_far["past"], so_far["coming"]))
    each = rows.select(*key, F.inline(held)).select(
        *key, F.col("s").alias(start), F.nullif(F.col("e"), never).alias(end), F.col("code").alias(code))
    return merge_equal_neighbours(each, start, end, [code], key)


def overlay(histories: Mapping[str, DataFrame], key: str = PERSON_KEY) -> DataFrame:
    """Lay histories over one another: (key, start_dt, end_dt, and one column per history with its code on those days).

    ``histories`` maps the new column to periods (key, start_dt, end_dt, code)
    that do not overlap within a key. The first history sets the days: others
    are NULL where they have no period. A new row begins whenever any value changes.
    """
    names = list(histories)
    changes = None
    for name, df in histories.items():
        # at a date where one period ends and the next begins, the one that begins counts
        events = F.array(F.struct(F.col("start_dt").alias("d"), F.struct(F.lit(True).alias("held"), "code").alias("state")),
                         F.struct(F.col("end_dt").alias("d"), F.struct(
                             F.lit(False).alias("held"), F.lit(None).cast(df.schema["code"].dataType).alias("code")).alias("state")))
        each = df.select(key, F.inline(events)).where(F.col("d").isNotNull()).groupBy(key, "d").agg(F.max("state").alias(name))
        changes = each if changes is None else changes.unionByName(each, allowMissingColumns=True)
    w = W.partitionBy(key).orderBy("d")
    per_day = changes.groupBy(key, "d").agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])
    states = per_day.select(key, F.col("d").alias("start_dt"), F.lead("d").over(w).alias("end_dt"), *[
        F.last(n, ignorenulls=True).over(w.rowsBetween(W.unboundedPreceding, 0)).alias(n) for n in names])
    held = states.where(F.col(names[0])["held"]).select(key, "start_dt", "end_dt", *[F.col(n)["code"].alias(n) for n in names])
    return merge_equal_neighbours(held, "start_dt", "end_dt", names, [key])
