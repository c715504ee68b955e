"""Operators checked against brute force on small made-up rows, and plan-shape checks."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from rosterline.functions.dates import DEFAULT_REPORT_DATE, DEFAULT_TODAY, month_ends
from rosterline.operators.intervals import merge_episodes, overlap_pairs, stale_open_rows
from rosterline.operators.temporal import month_ends_covered, months_covered
from rosterline.plans import catalog as C
from rosterline.plans import report as R
from rosterline.sources.io import load_tables

BASE = dt.date(2020, 1, 1)
FAR = dt.date(9999, 12, 31)


def random_intervals(seed: int, people: int = 6, rows: int = 40):
    rng = random.Random(seed)
    out = []
    for _ in range(rows):
        start = BASE + dt.timedelta(days=rng.randint(0, 60))
        end = None if rng.random() < 0.15 else start + dt.timedelta(days=rng.randint(1, 25))
        out.append((rng.randint(1, people), start, end))
    return out


@pytest.mark.parametrize("seed", range(5))
def test_overlap_pairs_match_brute_force(spark, seed):
    rows = random_intervals(seed)
    df = spark.createDataFrame(rows, "ofndr_num long, s date, e date")
    got = {r.ofndr_num: (r.rows, r.pairs) for r in overlap_pairs(df, "s", "e").collect()}
    for pid in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == pid]
        pairs = sum(1 for a, b in itertools.combinations(mine, 2)
                    if a[1] < (b[2] or FAR) and b[1] < (a[2] or FAR))
        assert got[pid] == (len(mine), pairs)


@pytest.mark.parametrize("seed", range(5))
def test_episodes_match_brute_force(spark, seed):
    rows = random_intervals(seed, people=3, rows=25)
    df = spark.createDataFrame(rows, "ofndr_num long, s date, e date")
    got = sorted(tuple(r) for r in merge_episodes(df, "s", "e").collect())
    want = []
    for pid in sorted({r[0] for r in rows}):
        mine = sorted((r[1], r[2] or FAR) for r in rows if r[0] == pid)
        cur = None
        for s, e in mine:
            if cur and s <= cur[1]:
                cur = [cur[0], max(cur[1], e), cur[2] + 1]
            else:
                if cur:
                    want.append((pid, cur[0], None if cur[1] == FAR else cur[1], cur[2]))
                cur = [s, e, 1]
        want.append((pid, cur[0], None if cur[1] == FAR else cur[1], cur[2]))
    assert got == sorted(want)
    for a, b in zip(want, want[1:]):
        if a[0] == b[0]:
            assert a[2] is not None and a[2] < b[1]


def test_stale_open_rows(spark):
    rows = [(1, dt.date(2020, 1, 1), None), (1, dt.date(2020, 3, 1), dt.date(2020, 4, 1)),
            (1, dt.date(2020, 5, 1), None), (2, dt.date(2020, 1, 1), None)]
    df = spark.createDataFrame(rows, "ofndr_num long, s date, e date")
    got = [tuple(r) for r in stale_open_rows(df, "s", "e").collect()]
    assert got == [(1, dt.date(2020, 1, 1), dt.date(2020, 3, 1))]


def test_month_spreads(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 31), dt.date(2026, 3, 31)), (dt.date(2026, 2, 3), dt.date(2026, 2, 3))],
                               "s date, e date")
    rows = df.select(months_covered("s", "e").alias("m"),
                     month_ends_covered("s", "e", dt.date(2026, 1, 31), dt.date(2026, 12, 31)).alias("d")).collect()
    assert rows[0].m == [dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1)]
    assert rows[0].d == [dt.date(2026, 1, 31), dt.date(2026, 2, 28)]
    assert rows[1].m is None and rows[1].d is None
    assert month_ends("2026-01-15", "2026-03-01") == [dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 3, 31)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def roster(spark, small):
    return C.roster_report(spark, small)


def test_roster_plan_has_no_python_or_cartesian_operators(roster):
    plan = _plan(roster)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_active_filters_reach_the_scan(spark, small):
    plan = _plan(C.active_stays_as_of(spark, small))
    assert "PushedFilters: [IsNotNull(assgn_dt), LessThanOrEqual(assgn_dt," in plan
    assert "Or(GreaterThan(end_dt" in plan


def test_top_one_per_person_is_limited_before_the_shuffle(spark, small):
    plan = _plan(C.best_birth_date(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_results_do_not_depend_on_input_order(spark, small):
    tables = load_tables(spark, small)
    shuffled = {k: v.repartition(7).orderBy(F.rand(seed=3)) for k, v in tables.items()}
    a = R.roster_report(tables, DEFAULT_REPORT_DATE, DEFAULT_TODAY)
    b = R.roster_report(shuffled, DEFAULT_REPORT_DATE, DEFAULT_TODAY)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_month_writeups_never_exceed_total(roster):
    assert roster.where((F.col("writeups_month") < 0) | (F.col("writeups_month") > F.col("writeups"))).count() == 0


def test_relational_building_blocks(spark):
    from rosterline.operators import relational as O
    # made-up codes and versions for the test
    df = spark.createDataFrame([(1, "A", 3, dt.date(2020, 1, 1)), (1, None, 5, dt.date(2021, 1, 1)),
                                (2, "B", 1, None), (2, "B", 2, dt.date(2019, 1, 1)), (3, "C", 7, dt.date(2018, 1, 1))],
                               "k long, code string, v long, d date")
    assert sorted(r.k for r in O.filter_codes(df, "code", ["A", "B"]).collect()) == [1, 2, 2]
    assert [r.v for r in O.filter_codes(df, "code", allow_null=True).collect()] == [5]
    assert sorted(r.v for r in O.filter_codes(df, "code", ["C"], allow_null=True).collect()) == [5, 7]
    dim = spark.createDataFrame([("A", "alpha"), ("B", "beta")], "code string, label string")
    assert sorted(r.label for r in O.lookup_join(df, dim, "code", max_broadcast_rows=10).collect()) == [
        "alpha", "beta", "beta"]
    parent = spark.createDataFrame([("alpha", 10)], "label string, rank long")
    assert [r.rank for r in O.chain_join(df, [(dim, "code"), (parent, "label")]).collect()] == [10]
    assert {r.k: r.v for r in O.latest_record(df, "k", "d").collect()} == {1: 5, 2: 2, 3: 7}
    assert {(r.k, r.max_v) for r in O.partition_max(df, "k", "v").collect()} == {(1, 5), (2, 2), (3, 7)}
    assert sorted((r.k, r.v) for r in O.latest_version(df, "k", "v", F.col("code").isNotNull()).collect()) == [
        (1, 3), (2, 2), (3, 7)]
    flags = {r.k: r.seen for r in O.flag_exists(spark.range(1, 5).withColumnRenamed("id", "k"),
                                                 df.where("code = 'B'"), "k", "seen").collect()}
    assert flags == {1: False, 2: True, 3: False, 4: False}
    counts = {r.k: (r.n, r.dated) for r in O.count_per_key(df, "k", "n", {"dated": F.col("d").isNotNull()}).collect()}
    assert counts == {1: (2, 2), 2: (2, 1), 3: (1, 1)}
    assert {r.k: r.row_count for r in O.duplicate_keys(df, "k").collect()} == {1: 2, 2: 2}


def test_date_functions(spark):
    from rosterline.functions import dates as Dt
    df = spark.createDataFrame([("2022-03-31",), ("2022/3/1",), ("31-03-2022",), (None,)], "s string")
    parsed = [r.d for r in df.select(Dt.parse_report_date("s").alias("d")).collect()]
    assert parsed == [dt.date(2022, 3, 31), dt.date(2022, 3, 1), None, None]
    one = spark.createDataFrame([(dt.date(2022, 3, 31),)], "d date")
    labels = one.select(*[c.alias(n) for n, c in Dt.period_labels("d").items()],
                        Dt.previous_month_end("d").alias("prev")).first()
    assert (labels.year, labels.month, labels.day, labels.month_name, labels.month_start) == (
        2022, 3, 31, "March", dt.date(2022, 3, 1))
    assert (labels.period, labels.long_date, labels.short_date, labels.prev) == (
        "March 2022", "March 31, 2022", "3/31/2022", dt.date(2022, 2, 28))
    assert Dt.resolve_dates(None, "2024-03-15") == (dt.date(2024, 2, 29), dt.date(2024, 3, 15))
    assert Dt.as_date("2022/3/1") == dt.date(2022, 3, 1)


@pytest.mark.parametrize("seed", range(3))
def test_previous_value_matches_a_per_key_lag(spark, seed):
    from rosterline.operators.intervals import previous_value
    rng = random.Random(seed)
    rows = sorted({(rng.randint(1, 3), BASE + dt.timedelta(days=rng.randint(0, 400)), rng.randint(1, 9))
                   for _ in range(120)})
    df = spark.createDataFrame(rows, "k long, d date, v long")
    got = {(r.k, r.d, r.v): r.previous for r in previous_value(
        df, "k", F.trunc("d", "month"), [F.col("d"), F.col("v")], "v").collect()}
    want = {}
    for k in {r[0] for r in rows}:
        mine = sorted(r for r in rows if r[0] == k)
        for before, row in zip([None, *mine], mine):
            want[row] = before[2] if before else None
    assert got == want


WRITING = {"monthly_roster_report", "monthly_report_backfill", "write_by_facility", "land_source_tables",
           "stay_feed_stream", "case_feed_upsert", "active_stay_count_stream"}
READ_ONLY = sorted(n for n in dir(C) if not n.startswith("_") and callable(getattr(C, n))
                   and getattr(getattr(C, n), "__module__", "") == C.__name__ and n not in WRITING)


def test_trend_months_equal_single_date_headcounts(spark, small):
    trend = C.population_trend(spark, small, "2026-03-01", "2026-04-01")
    for day in (dt.date(2026, 3, 31), dt.date(2026, 4, 30)):
        month = {(r.facility, r.people) for r in trend.where(F.col("report_date") == F.lit(day)).collect()}
        single = {(r.facility, r.people) for r in C.facility_headcount(spark, small, report_date=day).collect()}
        assert month == single


def test_status_mix_month_equals_roster_groups(spark, small):
    mix = C.status_mix_trend(spark, small, "2026-06-01", "2026-06-01")
    pop = C.population_as_of(spark, small, report_date=dt.date(2026, 6, 30))
    want = {(r.body_loc_desc, r.lgl_stat_cd, r["count(DISTINCT ofndr_num)"])
            for r in pop.groupBy("body_loc_desc", "lgl_stat_cd").agg(F.count_distinct("ofndr_num")).collect()}
    assert {(r.facility, r.lgl_stat_cd, r.people) for r in mix.collect()} == want


def test_headcount_rows_add_up_to_the_roster(spark, small):
    total = C.facility_headcount(spark, small).agg(F.sum("row_count")).first()[0]
    assert total == C.population_as_of(spark, small).count()


def test_days_in_custody_cover_days_at_facility(spark, small):
    los = C.length_of_stay(spark, small)
    assert los.where(~((F.col("days_in_custody") >= F.col("days_at_facility")) &
                       (F.col("days_at_facility") >= 0))).count() == 0
    assert los.count() == C.population_as_of(spark, small).select("ofndr_num").distinct().count()


def test_roster_known_after_every_load_equals_the_roster(spark, small):
    late = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    a = C.population_as_known_at(spark, small, known_at=late)
    b = C.population_as_of(spark, small)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_legacy_and_plain_reports_agree_for_single_row_people(spark, request, dataset):
    location = request.getfixturevalue(dataset)
    plain = C.roster_report(spark, location)
    legacy = C.roster_report_legacy_fanout(spark, location)
    single = plain.groupBy("ofndr_num").count().where("count = 1").select("ofndr_num")
    a = plain.join(single, "ofndr_num", "left_semi").collect()
    b = legacy.join(single, "ofndr_num", "left_semi").collect()
    assert a and sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
