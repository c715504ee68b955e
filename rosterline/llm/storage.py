"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession

from rosterline.sources.fs import work_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for one run, under the folder that ``spark.checkpoint.dir`` names."""
    return f"{work_root(spark)}/rosterline/{name}-{uuid.uuid4().hex}"


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and return the written table.

    Later plans read it instead of repeating the work behind it, and a lost
    executor costs a re-read. The folder may be deleted when the job is over.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    schema = df.schema
    df.write.option("compression", "zstd").parquet(path)
    release_shuffles(spark)
    return spark.read.schema(schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs now, not when the driver's heap happens to fill up.

    It drops them when the driver has collected the plans that made them, which
    takes two collections: the first only ends the plans' last users.
    """
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
