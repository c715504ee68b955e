"""Per-facility export of a roster report and its manifest.

The report is written once, partitioned by a copy of its facility column, so
every facility gets its own folder under the report period's folder while the
files keep all report columns. A ``REBALANCE`` hint lets adaptive execution
split a large facility over several tasks (and files) and merge small ones, so
one facility holding a large share of the rows never lands in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterline.functions.dates import day_label, folder_label, period_label
from rosterline.schemas import REPORT_SCHEMA
from rosterline.sources.fs import assert_replaceable

PART_COLUMN = "facility"
# CSV parts write NULL as \N so that an empty text value reads back as empty, not NULL.
# White space at the edges and line breaks inside values are kept.
CSV_OPTIONS = {"header": "true", "nullValue": "\\N", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "multiLine": "true"}
# Folder value of the empty facility label, which Spark would otherwise write into the NULL part.
EMPTY_PART = "(empty)"
FACILITY_COLUMN = "body_loc_desc"

# English month names, January first, as used in export folder and file names.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July", "August", "September",
               "October", "November", "December")


def period_folder(report_date: dt.date) -> str:
    """'March-2022': the export folder of a report date."""
    return f"{MONTH_NAMES[report_date.month - 1]}-{report_date.year}"


def export_manifest(report: DataFrame, report_date: dt.date) -> DataFrame:
    """One row per facility value of the report (NULL included): folder, file stem and sheet title."""
    d = F.lit(report_date)
    facilities = report.select(F.col(FACILITY_COLUMN).alias("facility")).distinct()
    return facilities.select(
        "facility", folder_label(d).alias("folder"),
        F.concat(F.col("facility"), F.lit("_"), day_label(d)).alias("file_stem"),
        period_label(d).alias("title"))


def _part_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(PART_COLUMN, T.StringType(), True)])


def read_facility_parts(spark: SparkSession, path: str, fmt: str = "parquet",
                        schema: T.StructType = REPORT_SCHEMA) -> DataFrame:
    """Read a per-facility export back, with the facility folder value as column ``facility``."""
    reader = spark.read.schema(_part_schema(schema))
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS).csv(path)
    return reader.parquet(path)


def write_by_facility(report: DataFrame, root: str, report_date: dt.date, fmt: str = "parquet") -> DataFrame:
    """Write the report under ``root/<Month-Year>/facility=<value>/`` and return what was written.

    The period folder is replaced as a whole and other periods are left alone.
    A NULL facility goes to Spark's default NULL partition, an empty one to
    ``EMPTY_PART``. The returned frame (facility, folder, rows_written) is counted
    from the written files by the report's own facility column.
    """
    if fmt not in ("csv", "parquet"):
        raise ValueError(f"unsupported export format {fmt!r}")
    folder = period_folder(report_date)
    path = f"{root.rstrip('/')}/{folder}"
    assert_replaceable(report.sparkSession, path)
    parts = report.withColumn(PART_COLUMN, F.when(F.col(FACILITY_COLUMN) == "", EMPTY_PART).otherwise(
        F.col(FACILITY_COLUMN))).hint("rebalance", PART_COLUMN)
    writer = parts.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(PART_COLUMN)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.parquet(path)
    written = read_facility_parts(report.sparkSession, path, fmt, report.schema)
    return written.groupBy(F.col(FACILITY_COLUMN).alias("facility")).agg(F.count(F.lit(1)).alias("rows_written")).select(
        "facility", F.lit(folder).alias("folder"), "rows_written")


def write_manifest(manifest: DataFrame, root: str, report_date: dt.date) -> str:
    """Write the manifest beside the period folders (``root/_manifests/<Month-Year>``)."""
    path = f"{root.rstrip('/')}/_manifests/{period_folder(report_date)}"
    assert_replaceable(manifest.sparkSession, path)
    manifest.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path
