"""An archive of a table's regular extracts that stores only what changed.

Each extract adds one folder, ``from_dt=<day>``, with the row values that the
extract holds more or less often than the one before, and how often it holds
them now. Nothing older is ever rewritten, so a stop part-way leaves every
archived extract restorable, and loading an extract again replaces its own
folder with the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterline.operators.relational import deal
from rosterline.sources.fs import assert_replaceable, hadoop_path, is_complete

# Rows that one array may stand for when copies are written out again.
COPIES_AT_ONCE = 10_000


def archived_days(spark: SparkSession, root: str) -> list[dt.date]:
    """Days of the extracts in the archive, in order."""
    fs, path = hadoop_path(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(dt.date.fromisoformat(n.removeprefix("from_dt=")) for n in names
                  if n.startswith("from_dt=") and is_complete(spark, f"{root}/{n}"))


def _changes(spark: SparkSession, root: str, schema: T.StructType, days: Sequence[dt.date]) -> DataFrame:
    stored = T.StructType([*schema.fields, T.StructField("copies", T.LongType()), T.StructField("from_dt", T.DateType())])
    if not days:
        return spark.createDataFrame([], stored)
    return spark.read.schema(stored).option("basePath", root).parquet(*[f"{root}/from_dt={d.isoformat()}" for d in days])


def _counts_after(spark: SparkSession, root: str, schema: T.StructType, days: Sequence[dt.date]) -> DataFrame:
    """Row values and how often the last of these extracts holds them."""
    changes = _changes(spark, root, schema, days)
    return deal(changes, schema.names, changes.count()).groupBy(*schema.names).agg(F.max_by("copies", "from_dt").alias("copies")).where("copies > 0")


def _changed(before: DataFrame, extract: DataFrame) -> DataFrame:
    """Row values that the extract holds more or less often than the archived changes ``before`` it say, and how often."""
    values = extract.columns
    both = before.unionByName(extract, allowMissingColumns=True)  # rows of the extract have no from_dt
    counts = deal(both, values, both.count()).groupBy(*values).agg(
        F.count_if(F.col("from_dt").isNull()).alias("now"), F.coalesce(F.max_by("copies", "from_dt"), F.lit(0)).alias("old"))
    return counts.where("now <> old").select(*values, F.col("now").alias("copies"))


def load_extract(spark: SparkSession, extract: DataFrame, root: str, day: dt.date) -> None:
    """Add the extract of a day to the archive under ``root``.

    Extracts come in order: the latest may be loaded again, an earlier one raises ``ValueError``.
    """
    days = archived_days(spark, root)
    if days and day < days[-1]:
        raise ValueError(f"the archive already reaches {days[-1]}; {day} comes before that")
    changed = _changed(_changes(spark, root, extract.schema, [d for d in days if d < day]), extract)
    target = f"{root}/from_dt={day.isoformat()}"
    assert_replaceable(spark, target)
    changed.hint("rebalance").write.mode("overwrite").parquet(target)


def archive(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every row value with ``copies``, ``from_dt`` and ``to_dt``: held that often by the extracts from one day until before the other."""
    until = F.lead("from_dt").over(W.partitionBy(*schema.names).orderBy("from_dt"))
    changes = _changes(spark, root, schema, archived_days(spark, root))
    return deal(changes, schema.names, changes.count()).withColumn("to_dt", until).where("copies > 0").select(
        *schema.names, "copies", "from_dt", "to_dt")


def restore_extract(spark: SparkSession, root: str, schema: T.StructType, day: dt.date) -> DataFrame:
    """The extract of an archived day, row for row, repeats included; other days raise ``ValueError``."""
    days = archived_days(spark, root)
    if day not in days:
        raise ValueError(f"no extract of {day} in the archive")
    held = _counts_after(spark, root, schema, [d for d in days if d <= day])
    blocks = held.withColumn("_from", F.explode(F.sequence(F.lit(1), "copies", F.lit(COPIES_AT_ONCE))))
    return blocks.select(*schema.names, F.explode(F.sequence("_from", F.least("copies", F.col("_from") + (COPIES_AT_ONCE - 1)))).alias(
        "_copy")).drop("_copy")


def archive_extracts(spark: SparkSession, extracts: Iterable[tuple[dt.date, DataFrame]], root: str, schema: T.StructType) -> DataFrame:
    """Load extracts in turn, leaving out days that the archive already has, and return the archive."""
    root = root.rstrip("/")
    done = set(archived_days(spark, root))
    for day, extract in extracts:
        if day not in done:
            load_extract(spark, extract, root, day)
    return archive(spark, root, schema)
