"""Batch jobs: landing source tables, the monthly roster export and the monthly backfill.

Jobs are rerun-safe. Each output folder is written by one Spark job in
overwrite mode, so a stop part-way leaves nothing committed and a rerun
replaces it; the backfill skips months whose folder already carries Spark's
commit marker.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterline.functions.dates import month_ends
from rosterline.plans import histories as H
from rosterline.plans import report as R
from rosterline.schemas import HISTORY_PERIODS, REPORT_COLUMNS, REPORT_SCHEMA, SCHEMAS, SOURCE_TABLES
from rosterline.sources import export as X
from rosterline.sources.fs import assert_replaceable, is_complete, materialize
from rosterline.sources.io import load_tables, read_source


def land_source_tables(spark: SparkSession, location: str, landing: str,
                       names: Iterable[str] = SOURCE_TABLES) -> DataFrame:
    """Read each source table with its declared schema (failing on a mismatch) and land it as Parquet.

    Returns one row per table: name, rows landed (counted from the landed files)
    and column count. Landing again replaces each table's previous copy.
    """
    names = list(names)
    frames = [read_source(spark, location, n, verify=True) for n in names]  # all schemas checked first
    out = []
    for name, df in zip(names, frames):
        target = f"{landing.rstrip('/')}/{name}"
        assert_replaceable(spark, target)
        df.write.mode("overwrite").parquet(target)
        landed = spark.read.schema(SCHEMAS[name]).parquet(target)
        out.append(landed.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(SCHEMAS[name].fields)).alias("column_count")))
    return reduce(DataFrame.unionByName, out)


def monthly_roster_report(spark: SparkSession, location: str, root: str, report_date: dt.date,
                          today: dt.date, fmt: str = "parquet") -> DataFrame:
    """Read the source tables, build the roster for D, export it per facility with a manifest.

    Returns the report rows as written (the union of the facility parts).
    """
    tables = load_tables(spark, location, verify=True)
    report = R.roster_report(tables, report_date, today)
    X.write_by_facility(report, root, report_date, fmt)
    folder = f"{root.rstrip('/')}/{X.period_folder(report_date)}"
    written = X.read_facility_parts(spark, folder, fmt)
    X.write_manifest(X.export_manifest(written, report_date), root, report_date)
    return written.select(*REPORT_COLUMNS)


# History tables the report reads only through the active-on-D test.
AS_OF_ONLY = ("ofndr_loc_hist", "ofndr_lgl_stat", "ad_seg_typ", "dio_ofndr_bed", "wrk_prog_assign")


def restrict_to_range(spark: SparkSession, tables: dict[str, DataFrame], first: dt.date, last: dt.date
                      ) -> dict[str, DataFrame]:
    """Cut the as-of-only history tables to rows that can be active on some day in [first, last].

    The cut copies are checkpointed once, so each month of a backfill scans only
    the rows that can matter to it instead of the whole history.
    """
    out = dict(tables)
    for name in AS_OF_ONLY:
        start, end = HISTORY_PERIODS[name]
        cut = tables[name].where((F.col(start) <= F.lit(last)) & (F.col(end).isNull() | (F.col(end) > F.lit(first))))
        out[name] = materialize(cut)
    return out


BACKFILL_SCHEMA = T.StructType([*REPORT_SCHEMA.fields, T.StructField("report_date", T.DateType(), True)])


def monthly_report_backfill(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                            first_month: dt.date, last_month: dt.date, today: dt.date) -> DataFrame:
    """Roster reports for every month end in a range, one ``report_date=`` folder per month.

    Months whose folder is already committed are skipped, so a rerun after a stop
    computes only the missing months. Each month is a separate Spark job with its
    own short lineage, reading history tables cut once to the months still to do
    and the date-independent report inputs computed once for all of them.
    """
    todo = [d for d in month_ends(first_month, last_month)
            if not is_complete(spark, f"{root.rstrip('/')}/report_date={d.isoformat()}")]
    shared = None
    if len(todo) > 1:
        tables = restrict_to_range(spark, tables, todo[0], todo[-1])
        shared = {name: materialize(df) for name, df in R.shared_parts(tables).items()}
    for d in todo:
        path = f"{root.rstrip('/')}/report_date={d.isoformat()}"
        assert_replaceable(spark, path)
        R.roster_report(tables, d, today, shared=shared).write.mode("overwrite").parquet(path)
    wanted = [d.isoformat() for d in month_ends(first_month, last_month)]
    out = spark.read.schema(BACKFILL_SCHEMA).parquet(root)
    return out.where(F.col("report_date").cast("string").isin(wanted)).select("report_date", *REPORT_COLUMNS)


def repair_histories(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the repaired periods of all histories to ``root``/periods and the rows set aside to ``root``/set_aside.

    Returns the written periods. Running again replaces both tables.
    """
    targets = {f"{root.rstrip('/')}/periods": H.repaired_periods(tables), f"{root.rstrip('/')}/set_aside": H.impossible_rows(tables)}
    for path, df in targets.items():
        assert_replaceable(spark, path)
        df.write.mode("overwrite").partitionBy("table_name").parquet(path)
    periods = next(iter(targets))
    return spark.read.schema(targets[periods].schema).parquet(periods).select(*targets[periods].columns)
