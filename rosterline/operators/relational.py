"""Keyed relational building blocks: cohort restriction, best-record selection,
latest versions, membership flags and grouped counts.

Top-1-per-key selections use ranking windows filtered to rank 1; Spark plans
them with a partial group limit before the shuffle, so a key holding many rows
is cut down on the map side. Grouped maxima and counts are plain aggregates
with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rosterline.schemas import PERSON_KEY


# Rows that are dealt to one task: about 200 MB where it sorts them several times.
ROWS_A_TASK = 250_000


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def restrict_to_cohort(df: DataFrame, cohort: DataFrame, key: str = PERSON_KEY) -> DataFrame:
    """Rows of ``df`` whose key is in ``cohort``: a semi-join, the ids never leave the cluster."""
    return df.join(cohort.select(key), key, "left_semi")


def cohort_of(df: DataFrame, key: str = PERSON_KEY) -> DataFrame:
    """The distinct keys of a frame."""
    return df.select(key).distinct()


def lookup_join(df: DataFrame, dim: DataFrame, on: str | Sequence[str], max_broadcast_rows: int | None = None
                ) -> DataFrame:
    """Inner join to a code, master or parent table; rows without a match drop.

    With ``max_broadcast_rows`` the table is broadcast when its row count is
    checked to be at most that bound.
    """
    side = small_dimension(dim, max_broadcast_rows) if max_broadcast_rows else dim
    return df.join(side, on, "inner")


def chain_join(df: DataFrame, links: Sequence[tuple[DataFrame, str | Sequence[str]]], how: str = "inner",
               match_nulls: bool = False) -> DataFrame:
    """Join a chain of tables in turn, each on its own key (slot, then location, then title...)."""
    out = df
    for other, on in links:
        out = null_safe_join(out, other, _keys(on), how) if match_nulls else out.join(other, on, how)
    return out


def filter_codes(df: DataFrame, col: str, allowed: Sequence[str] | None = None, allow_null: bool = False
                 ) -> DataFrame:
    """Keep rows whose code is one of ``allowed`` (exact match), or NULL when ``allow_null``.

    ``allowed=None`` with ``allow_null`` keeps only NULL codes.
    """
    c = F.col(col)
    cond = c.isin(list(allowed)) if allowed else F.lit(False)
    if allow_null:
        cond = cond | c.isNull()
    return df.where(cond)


def preferred_record(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row in ``order`` (ties broken by the order only)."""
    w = W.partitionBy(*_keys(key)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_with_ties(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Every row tied for first place in ``order`` within its key."""
    w = W.partitionBy(*_keys(key)).orderBy(*order)
    return df.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") == 1).drop("_rk")


def latest_record(df: DataFrame, key: str | Sequence[str], order: str, tiebreak: Sequence[Column] = ()
                  ) -> DataFrame:
    """One row per key: the latest ``order`` value (NULL last), ties broken by ``tiebreak``."""
    return preferred_record(df, key, [F.col(order).desc_nulls_last(), *tiebreak])


def partition_max(df: DataFrame, key: str | Sequence[str], col: str, alias: str | None = None) -> DataFrame:
    """Every row with the maximum of ``col`` over its key added; use ``max_per_key`` when only the key is kept."""
    return df.withColumn(alias or f"max_{col}", F.max(col).over(W.partitionBy(*_keys(key))))


def max_per_key(df: DataFrame, key: str | Sequence[str], col: str, alias: str | None = None) -> DataFrame:
    return df.groupBy(*_keys(key)).agg(F.max(col).alias(alias or col))


def latest_version(df: DataFrame, key: str, version: str, qualifies: Column) -> DataFrame:
    """All rows of each key's highest qualifying version, whatever those rows' own qualification."""
    best = df.where(qualifies).groupBy(key).agg(F.max(version).alias(version))
    return df.join(best, [key, version], "inner")


def flag_exists(df: DataFrame, other: DataFrame, key: str, name: str) -> DataFrame:
    """Add boolean ``name``: whether the row's key occurs in ``other``."""
    keys = other.select(key).distinct().withColumn(name, F.lit(True))
    return df.join(keys, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def enrich(base: DataFrame, frames: Sequence[DataFrame], key: str = PERSON_KEY) -> DataFrame:
    """Left-join each frame to ``base`` in turn; several matches multiply rows."""
    out = base
    for f in frames:
        out = out.join(f, key, "left")
    return out


def count_per_key(df: DataFrame, key: str | Sequence[str], name: str = "count",
                  conditions: Mapping[str, Column] | None = None) -> DataFrame:
    """Row count per key, plus a conditional count per named condition, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias(name)]
    aggs += [F.count_if(c).alias(n) for n, c in (conditions or {}).items()]
    return df.groupBy(*_keys(key)).agg(*aggs)


def duplicate_keys(df: DataFrame, key: str | Sequence[str], name: str = "row_count") -> DataFrame:
    """Keys occurring on two or more rows, with their row count."""
    return df.groupBy(*_keys(key)).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def small_dimension(df: DataFrame, max_rows: int | None = 100_000) -> DataFrame:
    """Broadcast a code table only after checking it is small; otherwise leave the join to the planner.

    The check reads at most ``max_rows + 1`` rows of the table.
    """
    max_rows = 100_000 if max_rows is None else max_rows
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys where NULL matches NULL (NULL-valued groups are their own key)."""
    r = right.select([F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def deal(df: DataFrame, keys: str | Sequence[str], rows: int) -> DataFrame:
    """Deal rows by ``keys`` to so many tasks that each gets about ``ROWS_A_TASK``, however large the table.

    Steps that follow and work within these keys need no other shuffle. ``rows``
    is the number of rows in ``df``, or more.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_A_TASK))
    return df.repartition(tasks, *_keys(keys))


def empty_like(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spark.createDataFrame([], df.schema)
