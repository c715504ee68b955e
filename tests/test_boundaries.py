"""Hand-written rows at the edges: dates on and after today, empty ranges, awkward labels, feeds without rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rosterline.plans import analytics as A
from rosterline.schemas import SCHEMAS
from rosterline.sources import export as X
from rosterline.streaming import feeds

TODAY = dt.date(2026, 6, 30)


def day(month: int, of: int = 1) -> dt.date:
    return dt.date(2026, month, of)


def rows(spark, table: str, *values: dict):
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], SCHEMAS[table])


@pytest.fixture(scope="module")
def tables(spark):
    people = (1, 2, 3)
    return {
        "ofndr": rows(spark, "ofndr", *({"ofndr_num": p} for p in people)),
        "ofndr_dob": rows(spark, "ofndr_dob", *({"name_id": p, "ofndr_num": p} for p in people)),
        "body_loc_cd": rows(spark, "body_loc_cd", {"body_loc_cd": 110, "body_loc_desc": "RECEPTION", "loc_typ_cd": "C"}),
        # 1 left on 1 March, 2 is still there, 3 leaves after today.
        "ofndr_loc_hist": rows(
            spark, "ofndr_loc_hist",
            {"ofndr_num": 1, "body_loc_cd": 110, "assgn_dt": day(1), "end_dt": day(3)},
            {"ofndr_num": 2, "body_loc_cd": 110, "assgn_dt": day(1)},
            {"ofndr_num": 3, "body_loc_cd": 110, "assgn_dt": day(2), "end_dt": day(9)}),
        "ofndr_lgl_stat": rows(spark, "ofndr_lgl_stat", {"ofndr_num": 2, "lgl_stat_cd": "C", "stat_beg_dt": day(1)}),
    }


@pytest.mark.parametrize("second, changes", [
    (day(4), {(1, "left"), (3, "entered")}),
    (TODAY, {(1, "left"), (2, "left"), (3, "entered")}),
    (day(8), {(1, "left"), (2, "left"), (3, "entered")}),
    (day(10), {(1, "left"), (2, "left")}),
])
def test_roster_changes_before_on_and_after_today(tables, second, changes):
    got = A.roster_changes(tables, day(1, 15), second, TODAY).collect()
    assert {(r.ofndr_num, r.change_type) for r in got} == changes


def test_status_mix_counts_people_and_is_empty_for_an_empty_range(tables):
    got = A.status_mix_trend(tables, day(2, 28), day(2, 28), TODAY).collect()
    assert {(r.lgl_stat_cd, r.people) for r in got} == {("Sentenced", 1), ("Unsentenced", 2)}
    assert A.status_mix_trend(tables, day(5, 31), day(2, 28), TODAY).count() == 0


def test_estimated_people_stay_close_in_hundreds_of_large_groups(spark):
    codes = 20
    stays = spark.range(20_000 * codes).select(
        F.col("id").alias("ofndr_num"), (F.col("id") % codes).alias("body_loc_cd"), F.lit(dt.date(2025, 1, 1)).alias("assgn_dt"),
        F.lit(dt.date(2026, 2, 1)).alias("end_dt"))
    tables = {"ofndr_loc_hist": stays, "body_loc_cd": rows(
        spark, "body_loc_cd", *({"body_loc_cd": c, "body_loc_desc": "", "loc_typ_cd": "C"} for c in range(codes)))}
    got = A.approx_people_by_facility_month(tables, TODAY).collect()
    assert len(got) == 13 * codes
    assert max(abs(r.people / 20_000 - 1) for r in got) < 0.02


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_export_keeps_values_and_leaves_nothing_behind(spark, tmp_path, fmt):
    def report(*labels):
        return spark.createDataFrame([(label, n) for n, label in enumerate(labels)], "body_loc_desc string, n int")

    labels = ["A 12 ", "\tB", "two\nlines", "", None]
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for kept in (labels, labels[1:]):
            written = X.write_by_facility(report(*kept), str(tmp_path), TODAY, fmt)
            assert {(r.facility, r.rows_written) for r in written.collect()} == {(x, 1) for x in kept}
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_feeds_start_without_rows_and_go_on(spark, tmp_path):
    """Both feeds run over an empty folder first, then over one file."""
    for table in ("dcpln_case", "ofndr_loc_hist"):
        (tmp_path / "in" / f"{table}.parquet").mkdir(parents=True)

    def run():
        cases = feeds.upsert_cases(feeds.read_table_stream(spark, f"{tmp_path}/in", "dcpln_case"), f"{tmp_path}/cases")
        stays = feeds.count_active_stays(feeds.read_table_stream(spark, f"{tmp_path}/in", "ofndr_loc_hist"),
                                         f"{tmp_path}/stays", day(4), TODAY)
        return cases.count(), [tuple(r) for r in stays.collect()]

    assert run() == (0, [])
    rows(spark, "dcpln_case", {"dcpln_case_id": 1, "ofndr_num": 1, "filing_dt": day(3)}).write.mode("append").parquet(
        f"{tmp_path}/in/dcpln_case.parquet")
    rows(spark, "ofndr_loc_hist", *[{"ofndr_num": 1, "body_loc_cd": 110, "assgn_dt": day(d)} for d in (1, 1, 2)],
         {"ofndr_num": 2, "body_loc_cd": 110, "assgn_dt": day(3)}).write.mode("append").parquet(
        f"{tmp_path}/in/ofndr_loc_hist.parquet")
    assert run() == (1, [(110, 3, 2)])
