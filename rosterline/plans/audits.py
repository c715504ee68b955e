"""Data-quality audits of the source tables and of the roster report.

Each audit is one aggregate-shaped plan over whole tables. Interval audits use
the date sweeps of ``rosterline.operators.intervals``: overlapping pairs are
counted, never listed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.dates import utc_date
from rosterline.functions.labels import trim_text
from rosterline.operators.intervals import overlap_pairs, stale_open_rows
from rosterline.operators.relational import cohort_of, duplicate_keys, restrict_to_cohort
from rosterline.operators.temporal import active_as_of
from rosterline.plans import report as R
from rosterline.schemas import HISTORY_PERIODS, PERSON_KEY, SOURCE_TABLES
from rosterline.sources.fs import materialize

Tables = Mapping[str, DataFrame]
K = PERSON_KEY


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def dob_conflict_audit(tables: Tables) -> DataFrame:
    """People with two or more distinct reported birth dates, with their verified-date count and range."""
    dob = tables["ofndr_dob"].where(F.col("dob").isNotNull())
    per_date = dob.groupBy(K, "dob").agg(F.max(F.col("dob_typ_cd") == "D").alias("verified"))
    return (per_date.groupBy(K)
            .agg(F.count(F.lit(1)).alias("distinct_dobs"), F.count_if("verified").alias("verified_dobs"),
                 F.min("dob").alias("earliest_dob"), F.max("dob").alias("latest_dob"))
            .where(F.col("distinct_dobs") >= 2))


# Code columns profiled per table.
PROFILED_CODES: dict[str, tuple[str, ...]] = {
    "ofndr": ("race_cd", "sex"),
    "ofndr_dob": ("dob_typ_cd",),
    "ofndr_lgl_stat": ("lgl_stat_cd",),
    "parole_elig_dt": ("parole_elig_date_type_cd", "parole_elig_date_stat_cd"),
    "wrk_prog_assign": ("scrn_dcsn_cd", "exit_typ_cd"),
    "body_loc_cd": ("loc_typ_cd",),
}


def code_value_profile(tables: Tables, columns: Mapping[str, tuple[str, ...]] = PROFILED_CODES) -> DataFrame:
    """Row count of every distinct raw value (NULL included) of each code column.

    The columns of one table are unpivoted and counted in a single scan.
    """
    frames = []
    for table, cols in columns.items():
        pairs = F.array(*[F.struct(F.lit(f"{table}.{c}").alias("column_name"), F.col(c).cast("string").alias("value"))
                          for c in cols])
        long = tables[table].select(F.inline(pairs))
        frames.append(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")))
    return _union(frames)


# Padded description columns and their tables.
PADDED_TEXT: dict[str, str] = {
    "ad_seg_typ_desc": "ad_seg_typ",
    "clfn_cstdy_title": "ofndr_clfn",
    "p_house_sctn_name": "dio_ofndr_bed",
}


def trimmed_code_descriptions(tables: Tables) -> DataFrame:
    """Distinct non-NULL padded descriptions, stripped of blanks, with the rows using each."""
    frames = []
    for col, table in PADDED_TEXT.items():
        v = tables[table].where(F.col(col).isNotNull()).select(trim_text(col).alias("value"))
        frames.append(v.groupBy("value").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(col).alias("source"), "value", "row_count"))
    return _union(frames)


# History tables checked for overlaps and stale open rows.
OVERLAP_TABLES = ("ofndr_loc_hist", "ofndr_lgl_stat", "dio_ofndr_bed", "ofndr_clfn", "wrk_prog_assign")
STALE_TABLES = ("ofndr_loc_hist", "ofndr_lgl_stat", "dio_ofndr_bed", "ofndr_clfn")


def interval_overlap_audit(tables: Tables, names: tuple[str, ...] = OVERLAP_TABLES) -> DataFrame:
    """Per history table: people with overlapping periods and the number of overlapping pairs.

    Distinct rows only; rows ending on or before their start are ignored.
    """
    frames = []
    for name in names:
        start, end = HISTORY_PERIODS[name]
        rows = tables[name].distinct().where(F.col(end).isNull() | (F.col(end) > F.col(start)))
        per_person = overlap_pairs(rows.select(K, start, end), start, end)
        frames.append(per_person.agg(
            F.count_if(F.col("pairs") > 0).alias("people"),
            F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("pairs"))
            .select(F.lit(name).alias("table_name"), "people", "pairs"))
    return _union(frames)


def stale_open_interval_audit(tables: Tables, names: tuple[str, ...] = STALE_TABLES) -> DataFrame:
    """Open rows that are not their person's latest-starting row, with the next later start."""
    frames = []
    for name in names:
        start, end = HISTORY_PERIODS[name]
        rows = tables[name].distinct()
        stale = stale_open_rows(rows, start, end)
        frames.append(stale.select(F.lit(name).alias("table_name"), K, "start_dt", "next_start"))
    return _union(frames)


def late_entry_audit(tables: Tables, report_date: dt.date, today: dt.date) -> DataFrame:
    """Stays in force on D that were entered (UTC date of ``updt_ts``) after D."""
    active = active_as_of(tables["ofndr_loc_hist"], "assgn_dt", "end_dt", report_date, today)
    entered = utc_date("updt_ts")
    return (active.where(entered > F.lit(report_date))
            .select(K, "body_loc_cd", "assgn_dt", "updt_ts",
                    F.datediff(entered, F.lit(report_date)).alias("days_late")))


def repeated_case_ids(tables: Tables) -> DataFrame:
    """Case ids occurring on more than one case row."""
    return duplicate_keys(tables["dcpln_case"], "dcpln_case_id", "occurrences")


def report_grain_audit(report: DataFrame) -> DataFrame:
    """People on more than one row of the roster report, with their row count."""
    return duplicate_keys(report, K, "row_count")


def enrichment_coverage_audit(tables: Tables, report_date: dt.date, today: dt.date) -> DataFrame:
    """How many roster people have each kind of attached record, and how many lack it."""
    pop = materialize(R.population_as_of(tables, report_date, today))
    cohort = cohort_of(pop)
    status = restrict_to_cohort(
        active_as_of(tables["ofndr_lgl_stat"], "stat_beg_dt", "stat_end_dt", report_date, today), cohort)
    parts = {
        "legal_status": status,
        "release": R.projected_release(tables, cohort),
        "segregation": R.segregation_status(tables, cohort, report_date, today),
        "bed": R.bed_assignment(tables, cohort, report_date, today),
        "parole": R.parole_eligibility(tables, cohort),
        "furlough": R.furlough_eligibility(tables, cohort, report_date),
        "custody": R.custody_level(tables, cohort, report_date, today),
        "writeups": R.disciplinary_counts(tables, pop, report_date),
        "job": R.active_known_jobs(tables, cohort, report_date, today),
    }
    flagged = cohort
    for name, df in parts.items():
        flagged = flagged.join(df.select(K).distinct().withColumn(name, F.lit(True)), K, "left")
    totals = flagged.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(c)).alias(c) for c in parts])
    long = totals.unpivot(["n"], list(parts), "attribute", "covered")
    return long.select("attribute", F.col("covered").cast("long").alias("covered"),
                       (F.col("n") - F.col("covered")).cast("long").alias("missing"))


def validate_source_tables(tables: Tables) -> DataFrame:
    """Violation counts per table and check: NULL keys, repeated rows, ends before starts,
    unknown people and unknown locations. Only checks that apply to a table appear."""
    people = tables["ofndr"].select(K).distinct().withColumn("_known_person", F.lit(True))
    codes = tables["body_loc_cd"].select("body_loc_cd").distinct().withColumn("_known_code", F.lit(True))
    frames = []
    for name in SOURCE_TABLES:
        df = tables[name]
        first = df.columns[0]
        # distinct rows with their multiplicity: repeats are counted without a second pass
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        n = F.col("_n")
        checks = {"null_key": F.sum(F.when(F.col(first).isNull(), n).otherwise(0))}
        checks["repeated_row"] = F.sum(n) - F.count(F.lit(1))
        if name in HISTORY_PERIODS:
            s, e = HISTORY_PERIODS[name]
            checks["end_before_start"] = F.sum(F.when(F.col(e).isNotNull() & (F.col(e) < F.col(s)), n)
                                               .otherwise(0))
        if name != "ofndr" and K in df.columns:
            rows = rows.join(people, K, "left")
            checks["unknown_person"] = F.sum(F.when(F.col(K).isNotNull() & F.col("_known_person").isNull(), n)
                                             .otherwise(0))
        if name == "ofndr_loc_hist":
            rows = rows.join(codes, "body_loc_cd", "left")
            checks["unknown_location"] = F.sum(
                F.when(F.col("body_loc_cd").isNotNull() & F.col("_known_code").isNull(), n).otherwise(0))
        totals = rows.agg(F.coalesce(F.sum(n), F.lit(0)).alias("rows_checked"),
                          *[F.coalesce(c, F.lit(0)).cast("long").alias(k) for k, c in checks.items()])
        frames.append(totals.unpivot(["rows_checked"], list(checks), "check_name", "violations")
                      .select(F.lit(name).alias("table_name"), "check_name",
                              F.col("violations").cast("long").alias("violations"),
                              F.col("rows_checked").cast("long").alias("rows_checked")))
    return _union(frames)
