"""Structured Streaming feeds over arriving source rows.

All feeds keep their progress in a checkpoint folder, so a stopped job resumes
where it left off. Deduplication state lives in Spark's state store, keyed and
hash-partitioned by the deduplicated columns; RocksDB is used for it unless the
session names another provider, so state larger than memory spills to disk.

* ``land_stays``: distinct stay rows landed append-only through the file sink,
  whose commit log makes the landing exactly-once.
* ``upsert_cases``: each micro-batch is reduced to the latest row per case id
  and written as one change partition; readers see the newest row per id across
  partitions. Replaying a batch overwrites its own partition, so restarts never
  duplicate. ``compact_cases`` folds the changes into a base snapshot that later
  reads start from.
* ``count_active_stays``: running counts of distinct active stays and distinct
  people per location code, from one streaming aggregation per (location,
  person) after a streaming deduplication.

Before any row has arrived, every feed returns an empty table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterline.operators.temporal import is_active
from rosterline.schemas import SCHEMAS
from rosterline.sources.fs import assert_replaceable, hadoop_path, path_exists

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    if spark.conf.get(STATE_STORE, None) in (None, ""):
        spark.conf.set(STATE_STORE, ROCKSDB)


def read_table_stream(spark: SparkSession, location: str, table: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Stream the files of one source table with its declared schema.

    A table stored as a folder is streamed from that folder; a single-file table
    is streamed from the extract folder, restricted to its file name.
    """
    path = f"{location.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, jpath = hadoop_path(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(location)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def distinct_rows(stream: DataFrame, cols: list[str], salts: int = 0) -> DataFrame:
    """Streaming deduplication over ``cols``; with ``salts`` > 1, split hot groups of copies first.

    The salted form deduplicates on (row, salt) before deduplicating on the row,
    so the copies of one row arriving in a micro-batch are spread over ``salts``
    tasks and the final deduplication sees at most ``salts`` of them. The result
    never depends on the salt (the second step alone decides), but the first
    step keeps a second state store about as large as the first, so use it for
    feeds known to carry heavy repeats.
    """
    if salts <= 1:
        return stream.dropDuplicates(cols)
    salted = stream.withColumn("_salt", (F.rand(17) * salts).cast("int"))
    return salted.dropDuplicates([*cols, "_salt"]).dropDuplicates(cols).drop("_salt")


def land_stays(stream: DataFrame, root: str, salts: int = 0) -> DataFrame:
    """Land distinct stay rows from a stream into ``root/rows`` and return the landed table."""
    _use_rocksdb(stream.sparkSession)
    cols = SCHEMAS["ofndr_loc_hist"].fieldNames()
    q = (distinct_rows(stream, cols, salts).writeStream.format("parquet").outputMode("append")
         .option("path", f"{root}/rows").option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    _run(q)
    return stream.sparkSession.read.schema(SCHEMAS["ofndr_loc_hist"]).parquet(f"{root}/rows")


CASE_COLUMNS = SCHEMAS["dcpln_case"].fieldNames()


def _latest_case(df: DataFrame, extra_order: list | None = None) -> DataFrame:
    w = W.partitionBy("dcpln_case_id").orderBy(F.col("updt_ts").desc_nulls_last(), *(extra_order or []))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def upsert_case_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Merge one batch of case rows: keep the latest row per id and write it as change ``batch_id``."""
    latest = _latest_case(batch.select(*CASE_COLUMNS))
    path = f"{root}/changes/batch_id={batch_id}"
    assert_replaceable(batch.sparkSession, path)
    latest.write.mode("overwrite").parquet(path)


def _committed_bases(spark: SparkSession, root: str) -> list[int]:
    """Batch ids covered by committed compactions (``base/upto=<id>`` folders with a commit marker)."""
    fs, base = hadoop_path(spark, f"{root}/base")
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one while no batch has been written."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def case_table(spark: SparkSession, root: str) -> DataFrame:
    """The case table: per case id, the row with the latest ``updt_ts`` (later batch on ties).

    Reads the newest committed compaction, if any, and only the change
    partitions written after it.
    """
    bases = _committed_bases(spark, root)
    changes = _read_or_empty(spark, f"{root}/changes", T.StructType([*SCHEMAS["dcpln_case"], T.StructField("batch_id", T.LongType())]))
    if bases:
        upto = bases[-1]
        base = spark.read.parquet(f"{root}/base/upto={upto}").withColumn("batch_id", F.lit(upto))
        changes = base.unionByName(changes.where(F.col("batch_id") > upto), allowMissingColumns=True)
    return _latest_case(changes, [F.col("batch_id").desc()]).select(*CASE_COLUMNS)


def compact_cases(spark: SparkSession, root: str) -> int:
    """Write the current case table as a base snapshot covering every change batch so far.

    Returns the last batch id it covers. Later reads skip the change partitions
    up to that id; a compaction stopped part-way has no commit marker and is ignored.
    """
    last = spark.read.parquet(f"{root}/changes").agg(F.max("batch_id")).first()[0]
    path = f"{root}/base/upto={last}"
    assert_replaceable(spark, path)
    case_table(spark, root).write.mode("overwrite").parquet(path)
    return int(last)


def upsert_cases(stream: DataFrame, root: str) -> DataFrame:
    """Merge a stream of case rows into the case table under ``root`` and return the table."""
    q = (stream.writeStream.foreachBatch(lambda df, i: upsert_case_batch(df, i, root))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    _run(q)
    return case_table(stream.sparkSession, root)


def _replace(df: DataFrame, path: str) -> None:
    assert_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)


def _complete_to_table(agg: DataFrame, finish: Callable[[DataFrame], DataFrame], path: str, checkpoint: str) -> None:
    q = (agg.writeStream.outputMode("complete")
         .foreachBatch(lambda df, i: _replace(finish(df), path))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)


def count_active_stays(stream: DataFrame, root: str, report_date: dt.date, today: dt.date, salts: int = 0
                       ) -> DataFrame:
    """Running per-location counts of distinct stays active on D and of distinct people among them."""
    spark = stream.sparkSession
    _use_rocksdb(spark)
    cols = SCHEMAS["ofndr_loc_hist"].fieldNames()
    active = stream.where(is_active("assgn_dt", "end_dt", report_date, today))
    # One stream feeds both counts, so they always cover the same rows.
    per_person = distinct_rows(active, cols, salts).groupBy("body_loc_cd", "ofndr_num").agg(F.count(F.lit(1)).alias("stays"))

    def counted(df: DataFrame) -> DataFrame:
        return df.groupBy("body_loc_cd").agg(F.sum("stays").alias("stays"), F.count(F.lit(1)).alias("people"))

    _complete_to_table(per_person, counted, f"{root}/counts", f"{root}/checkpoint/counts")
    return _read_or_empty(spark, f"{root}/counts", T.StructType([
        SCHEMAS["ofndr_loc_hist"]["body_loc_cd"], T.StructField("stays", T.LongType()), T.StructField("people", T.LongType())]))
