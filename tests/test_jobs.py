"""Writing jobs, reruns, restarts and streams: outputs read back equal what they should hold."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rosterline.functions.dates import DEFAULT_REPORT_DATE, DEFAULT_TODAY
from rosterline.plans import catalog as C
from rosterline.plans import jobs as J
from rosterline.plans import report as R
from rosterline.schemas import REPORT_COLUMNS, SCHEMAS, SOURCE_TABLES
from rosterline.sources import export as X
from rosterline.sources.io import SchemaMismatch, load_tables
from rosterline.streaming import feeds as S
from tests.compare import bag_diff, duck, spark_rows


def same_bag(a, b):
    ca, ra = spark_rows(a)
    cb, rb = spark_rows(b.select(*ca))
    extra, missing = bag_diff(ra, rb)
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])
    return len(ra)


@pytest.fixture(scope="module")
def report(spark, small):
    return R.roster_report(load_tables(spark, small), DEFAULT_REPORT_DATE, DEFAULT_TODAY)


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_write_by_facility_round_trip(spark, report, tmp_path, fmt):
    root = str(tmp_path / "out")
    other = tmp_path / "out" / "May-2026"
    other.mkdir(parents=True)
    (other / "keep.txt").write_text("an earlier period")
    written = X.write_by_facility(report, root, DEFAULT_REPORT_DATE, fmt).collect()
    assert sum(r.rows_written for r in written) == report.count()
    assert {r.folder for r in written} == {"June-2026"}
    back = X.read_facility_parts(spark, f"{root}/June-2026", fmt)
    assert back.where(~F.col("facility").eqNullSafe(F.col("body_loc_desc"))).count() == 0
    same_bag(back.select(*REPORT_COLUMNS), report)
    X.write_by_facility(report, root, DEFAULT_REPORT_DATE, fmt).collect()
    same_bag(X.read_facility_parts(spark, f"{root}/June-2026", fmt).select(*REPORT_COLUMNS), report)
    assert (other / "keep.txt").read_text() == "an earlier period"


def test_monthly_job_rerun_gives_identical_output(spark, small, tmp_path):
    root = str(tmp_path / "monthly")
    first = C.monthly_roster_report(spark, small, root=root)
    expected = C.roster_report(spark, small, report_date=dt.date(2026, 11, 30))
    same_bag(first, expected)
    second = C.monthly_roster_report(spark, small, root=root)
    same_bag(second, expected)
    manifest = spark.read.option("header", True).csv(f"{root}/_manifests/November-2026")
    assert manifest.count() == expected.select("body_loc_desc").distinct().count()


def test_backfill_resumes_without_recomputing(spark, small, tmp_path):
    root = str(tmp_path / "backfill")
    tables = load_tables(spark, small)
    J.monthly_report_backfill(spark, tables, root, dt.date(2026, 1, 1), dt.date(2026, 2, 1), DEFAULT_TODAY).count()
    marker = tmp_path / "backfill" / "report_date=2026-01-31" / "_SUCCESS"
    before = os.stat(marker).st_mtime_ns
    out = J.monthly_report_backfill(spark, tables, root, dt.date(2026, 1, 1), dt.date(2026, 3, 1), DEFAULT_TODAY)
    assert os.stat(marker).st_mtime_ns == before
    for day in (dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 3, 31)):
        month = out.where(F.col("report_date") == F.lit(day)).drop("report_date")
        same_bag(month, R.roster_report(tables, day, DEFAULT_TODAY))
    assert out.columns[0] == "report_date"


def test_land_source_tables_round_trip_and_schema_check(spark, small, tmp_path):
    landing = str(tmp_path / "landing")
    counts = {r.table_name: r for r in J.land_source_tables(spark, small, landing).collect()}
    for name in SOURCE_TABLES:
        schema = SCHEMAS[name]
        assert counts[name].column_count == len(schema.fields)
        same_bag(spark.read.parquet(f"{landing}/{name}"), spark.read.parquet(f"{small}/{name}.parquet"))
    J.land_source_tables(spark, small, landing, ["ofndr"]).collect()
    assert spark.read.parquet(f"{landing}/ofndr").count() == counts["ofndr"].row_count
    bad = tmp_path / "bad"
    spark.read.parquet(f"{small}/ofndr.parquet").withColumn("sex", F.lit(1)).write.parquet(
        str(bad / "ofndr.parquet"))
    with pytest.raises(SchemaMismatch):
        J.land_source_tables(spark, str(bad), str(tmp_path / "landing2"), ["ofndr"])


def _split_feed(spark, small, tmp_path, table, column, cut):
    """Write a table as two arrivals: rows before ``cut`` first, the rest (plus repeats) later."""
    src = spark.read.parquet(f"{small}/{table}.parquet")
    feed = str(tmp_path / "feed")
    target = f"{feed}/{table}.parquet"
    src.where(F.col(column) < F.lit(cut)).repartition(3).write.parquet(target)
    late = src.where(F.col(column) >= F.lit(cut)).unionByName(src.limit(50))
    return src, feed, target, late


@pytest.mark.parametrize("salts", [0, 4])
def test_stay_feed_restart_lands_each_distinct_row_once(spark, small, tmp_path, salts):
    cut = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    src, feed, target, late = _split_feed(spark, small, tmp_path, "ofndr_loc_hist", "updt_ts", cut)
    root = str(tmp_path / "landed")
    first = S.land_stays(S.read_table_stream(spark, feed, "ofndr_loc_hist", 1), root, salts).count()
    assert 0 < first < src.distinct().count()
    # many copies of one row arrive together
    late.unionByName(src.limit(1).crossJoin(spark.range(200)).drop("id")).repartition(2).write.mode(
        "append").parquet(target)
    landed = S.land_stays(S.read_table_stream(spark, feed, "ofndr_loc_hist", 1), root, salts)
    assert same_bag(landed, src.distinct()) == src.distinct().count()


def test_case_upsert_keeps_latest_row_per_id(spark, small, tmp_path):
    cut = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    src, feed, target, late = _split_feed(spark, small, tmp_path, "dcpln_case", "updt_ts", cut)
    root = str(tmp_path / "cases")
    S.upsert_cases(S.read_table_stream(spark, feed, "dcpln_case", 1), root).count()
    late.write.mode("append").parquet(target)
    covered = S.compact_cases(spark, root)
    late.write.mode("append").parquet(target)
    table = S.upsert_cases(S.read_table_stream(spark, feed, "dcpln_case", 1), root)
    assert table.count() == src.select("dcpln_case_id").distinct().count()
    same_bag(table, src.distinct())
    assert S.compact_cases(spark, root) > covered
    same_bag(S.case_table(spark, root), src.distinct())


@pytest.mark.parametrize("salts", [0, 4])
def test_active_stay_counts_survive_restart(spark, small, tmp_path, salts):
    cut = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    src, feed, target, late = _split_feed(spark, small, tmp_path, "ofndr_loc_hist", "updt_ts", cut)
    root = str(tmp_path / "counts")
    d, t = DEFAULT_REPORT_DATE, DEFAULT_TODAY
    S.count_active_stays(S.read_table_stream(spark, feed, "ofndr_loc_hist", 1), root, d, t, salts).count()
    late.write.mode("append").parquet(target)
    got = S.count_active_stays(S.read_table_stream(spark, feed, "ofndr_loc_hist", 1), root, d, t, salts)
    active = src.distinct().where((F.col("assgn_dt") <= F.lit(d)) & (F.col("end_dt").isNull() | (F.col("end_dt") > F.lit(d))))
    want = active.groupBy("body_loc_cd").agg(F.count(F.lit(1)).alias("stays"), F.count_distinct("ofndr_num").alias("people"))
    same_bag(got, want)


def test_approx_people_within_five_percent(spark, small):
    con = duck(small)
    exact = {(r[0], r[1]): r[2] for r in con.execute("""
        SELECT m::DATE, h.body_loc_cd, count(DISTINCT h.ofndr_num)
        FROM ofndr_loc_hist h JOIN body_loc_cd b ON b.body_loc_cd = h.body_loc_cd AND b.loc_typ_cd = 'C',
             range(date_trunc('month', h.assgn_dt), coalesce(h.end_dt, DATE '2026-12-01'), INTERVAL 1 MONTH) t(m)
        WHERE coalesce(h.end_dt, DATE '2026-12-01') > h.assgn_dt
        GROUP BY 1, 2""").fetchall()}
    got = {(r.month_start, r.body_loc_cd): r.people for r in C.approx_people_by_facility_month(spark, small).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approx_age_quantiles_rank_within_one_percent(spark, small):
    pop = C.population_as_of(spark, small).select("body_loc_desc", "ofndr_num", "age").distinct()
    ages: dict = {}
    for r in pop.where(F.col("age").isNotNull()).collect():
        ages.setdefault(r.body_loc_desc, []).append(r.age)
    got = {r.facility: r for r in C.approx_age_quantiles_by_facility(spark, small).collect()}
    assert got.keys() == ages.keys()
    for fac, values in ages.items():
        values.sort()
        n = len(values)
        tol = -(-n // 100)
        assert got[fac].people == n
        for q, value in ((0.5, got[fac].median_age), (0.9, got[fac].p90_age)):
            target = -(-int(q * n * 1000) // 1000) or 1
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert any(abs(rk - target) <= tol for rk in ranks), (fac, q, value)


def test_jobs_refuse_to_replace_foreign_folders(spark, report, tmp_path):
    from rosterline.sources.fs import NotSparkOutput
    root = tmp_path / "out"
    (root / "June-2026").mkdir(parents=True)
    (root / "June-2026" / "notes.txt").write_text("not written by a job")
    with pytest.raises(NotSparkOutput):
        X.write_by_facility(report, str(root), DEFAULT_REPORT_DATE, "parquet")
    assert (root / "June-2026" / "notes.txt").exists()


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_null_facility_gets_its_own_part(spark, report, tmp_path, fmt):
    with_null = report.unionByName(report.limit(2).withColumn("body_loc_desc", F.lit(None).cast("string")))
    root = str(tmp_path / "nulls")
    written = {r.facility: r.rows_written for r in X.write_by_facility(with_null, root, DEFAULT_REPORT_DATE, fmt).collect()}
    assert written[None] == 2 and sum(written.values()) == with_null.count()
    back = X.read_facility_parts(spark, f"{root}/June-2026", fmt).select(*REPORT_COLUMNS)
    same_bag(back, with_null)
