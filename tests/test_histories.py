"""Clean histories and measures over time on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from rosterline.operators import relational
from rosterline.operators.intervals import without_overlaps
from rosterline.operators.relational import chain_join
from rosterline.plans import catalog
from rosterline.plans import histories as H
from rosterline.plans import jobs as J
from rosterline.schemas import SCHEMAS

T = dt.date(2026, 12, 1)


def day(n: int | None) -> dt.date | None:
    """Day ``n`` of 2026, counted from 0."""
    return None if n is None else dt.date(2026, 1, 1) + dt.timedelta(n)


def table(spark, name, *rows):
    """Rows with their leading columns given; the others are NULL."""
    width = len(SCHEMAS[name].names)
    return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], SCHEMAS[name])


def stays(spark, *rows):
    return table(spark, "ofndr_loc_hist", *[(p, c, day(s), day(e)) for p, c, s, e in rows])


@pytest.fixture(scope="module")
def places(spark):
    return table(spark, "body_loc_cd", (1, "ONE", "C"), (2, "TWO", "C"), (3, None, "C"), (8, "OFFICE", "P"), (9, "HOSPITAL", "H"))


def test_an_interrupted_stay_resumes(spark, tmp_path):
    tables = {"ofndr_loc_hist": stays(spark, (7, 1, 0, 90), (7, 2, 10, 20), (7, 3, 15, 17), (7, 1, 30, 40), (7, 1, 30, 40), (7, 9, 50, 50),
                                      (7, 9, 60, 55))}
    out = J.repair_histories(spark, tables, str(tmp_path))
    got = sorted((r.start_dt, r.end_dt, r.code) for r in out.collect())
    assert got == [(day(0), day(10), "1"), (day(10), day(15), "2"), (day(15), day(17), "3"), (day(17), day(20), "2"), (day(20), day(90), "1")]
    aside = spark.read.parquet(str(tmp_path / "set_aside"))
    assert {(r.start_dt, r.end_dt) for r in aside.collect()} == {(day(50), day(50)), (day(60), day(55))}
    assert J.repair_histories(spark, tables, str(tmp_path)).count() == 5


def test_open_rows_end_where_the_next_begins_or_never(spark):
    tables = {"ofndr_loc_hist": stays(spark, (1, 1, 0, None), (1, 2, 10, 20), (2, None, 0, None), (2, 5, 0, None), (3, None, 5, None))}
    got = sorted((r.ofndr_num, r.start_dt, r.end_dt, r.code) for r in H.repaired_periods(tables).collect())
    assert got == [(1, day(0), day(10), "1"), (1, day(10), day(20), "2"), (2, day(0), None, "5"), (3, day(5), None, None)]


def test_any_rows_come_out_as_a_check_of_every_day_says(spark):
    rng = random.Random(5)
    rows = [(p, rng.choice([None, "a", "b", "c "]), s, rng.choice([None, s + rng.randint(1, 25)]) if rng.random() < 0.3 else s + rng.randint(1, 25))
            for p in range(60) for s in rng.choices(range(40), k=rng.randint(1, 9))]
    want = {}
    for p in range(60):
        own = [r for r in rows if r[0] == p]
        later = {s: min((x[2] for x in own if x[2] > s), default=999) for _, _, s, _ in own}
        closed = [(s, later[s] if e is None else e, c is not None, c or "") for _, c, s, e in own]
        for d in range(80):
            held = max((r for r in closed if r[0] <= d < r[1]), default=None)
            if held:
                want[p, d] = held[3] if held[2] else None
    df = spark.createDataFrame([(p, c, day(s), day(e)) for p, c, s, e in rows], "p long, code string, s date, e date")
    got, ends = {}, {}
    for r in sorted(without_overlaps(df, "s", "e", "code", ["p"]).collect(), key=lambda r: (r.p, r.s)):
        assert ends.get(r.p) != (r.s, r.code), "touching periods of one code are one"
        ends[r.p] = (r.e, r.code)
        for d in range((r.s - day(0)).days, min((r.e - day(0)).days, 80) if r.e else 80):
            assert (r.p, d) not in got
            got[r.p, d] = r.code
    assert got == want


def test_states_change_together_only_where_something_changes(spark):
    tables = {
        "ofndr_loc_hist": stays(spark, (1, 1, 0, 30), (1, 2, 30, 60), (1, None, 70, None)),
        "ofndr_lgl_stat": table(spark, "ofndr_lgl_stat", (1, "U", day(5), day(30)), (1, "C", day(30), None), (2, "C", day(0), None)),
        "ofndr_clfn": table(spark, "ofndr_clfn", (1, 4, "x", day(65), day(80)), (1, None, None, day(80), None)),
    }
    got = [tuple(r)[1:] for r in H.person_state_periods(tables).orderBy("start_dt").collect()]
    assert got == [(day(0), day(5), 1, None, None), (day(5), day(30), 1, "U", None), (day(30), day(60), 2, "C", None),
                   (day(70), day(80), None, "C", 4), (day(80), None, None, "C", None)]


@pytest.fixture(scope="module")
def held(spark, places):
    """Person 1 has overlapping stays, person 2 is at two facilities at once, person 3 has no birth date, person 4 is open."""
    return {
        "body_loc_cd": places,
        "ofndr_loc_hist": stays(spark, (1, 1, 0, 10), (1, 1, 5, 20), (1, 1, 5, 20), (2, 1, 28, 33), (2, 2, 30, 32), (3, 1, 0, 50), (4, 3, 40, None),
                                (4, 8, 0, 9)),
        "ofndr": table(spark, "ofndr", (1, "W", "M"), (2, "B", "F"), (3, "W", "M"), (4, None, None)),
        "ofndr_dob": table(spark, "ofndr_dob", (1, 1), (2, 2), (3, 4)),
        "ofndr_lgl_stat": table(spark, "ofndr_lgl_stat"),
        "dcpln_case": table(spark, "dcpln_case", (1, 1, day(7)), (1, 1, day(7)), (2, 1, day(25)), (3, 2, day(31)), (4, 2, day(33)), (5, 4, day(45))),
    }


def test_daily_population(held):
    got = {(r.month_start.month, r.facility): tuple(r)[2:] for r in H.average_daily_population(held, day(0), day(31), day(45)).collect()}
    assert got == {(1, "One"): (23, 23 / 31, 1), (1, "Two"): (1, 1 / 31, 1), (2, "One"): (2, 2 / 28, 1), (2, "Two"): (1, 1 / 28, 1),
                   (2, None): (5, 5 / 28, 1)}
    assert H.average_daily_population(held, day(40), day(0), T).count() == 0


def test_case_rates_by_group(held):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in H.disciplinary_disparity(held, day(6), day(46), T).collect()}
    assert got == {("One", "White", "Male"): (14, 1, 1000 / 14), ("One", "Black", "Female"): (5, 1, 200.0), ("Two", "Black", "Female"): (2, 1, 500.0),
                   (None, "Unknown", "Transgender"): (7, 1, 1000 / 7)}


def test_return_curve_counts_recent_releases_as_long_as_they_were_seen(spark, places):
    rows = [(1, 1, 0, 10), (1, 1, 15, 20), (2, 1, 0, 10), (2, None, 13, None), (3, 77, 0, 16), (4, 1, 0, 10), (4, 8, 12, 14), (5, 1, 0, 40)]
    curve = H.return_to_custody_curve({"ofndr_loc_hist": stays(spark, *rows), "body_loc_cd": places}, day(20)).orderBy("days").collect()
    assert [tuple(r)[:4] for r in curve] == [(2026, 3, 4, 1), (2026, 5, 2, 1)]
    assert [r.still_out for r in curve] == pytest.approx([3 / 4, 3 / 8])


def test_first_sentenced_day_of_each_episode(spark):
    status = table(spark, "ofndr_lgl_stat", *[(p, c, day(s), day(e)) for p, c, s, e in [
        (1, "C", 5, 8), (1, "C", 6, 12), (1, "c", 0, 50), (1, "C", 30, None), (2, "C", 0, 10), (3, "C", 90, None), (4, "C", 4, 4)]])
    tables = {"ofndr_loc_hist": stays(spark, (1, 1, 0, 10), (1, 1, 20, 30), (1, 1, 40, None), (2, 1, 10, 15), (3, 1, 0, None), (4, 1, 0, 9), (5, 1, 70, 80)),
              "ofndr_lgl_stat": status}
    got = {(r.ofndr_num, r.episode_start): (r.sentenced_dt, r.days_unsentenced) for r in H.time_to_sentence(tables, day(60)).collect()}
    assert got == {(1, day(0)): (day(5), 5), (1, day(20)): (None, 10), (1, day(40)): (day(40), 0), (2, day(10)): (None, 5), (3, day(0)): (None, 60),
                   (4, day(0)): (None, 9)}


def test_occupancy_counts_open_beds_of_all_codes_of_a_facility(held, spark):
    beds = table(spark, "dio_bed", (1, 1, 2), (2, 1, 0), (3, 1, None), (4, 2, 1), (5, 8, 4), (6, None, 1), (7, 999, 1))
    got = {r.facility: tuple(r)[1:] for r in H.facility_occupancy(held | {"dio_bed": beds}, day(41), T).collect()}
    assert got == {"One": (0, 1, 2, 0.0), "Two": (0, 1, 1, 0.0), None: (1, 0, 0, None)}


def test_field_changes_compare_sets_of_values(spark):
    fields = [f"{c} string" for c in H.CHANGE_FIELDS]
    old = [(1, "A", "S", "", None, None, "LOW", "No"), (1, "A", "S", "", "b 2", None, "LOW", "No"), (2, "A", "S", "", None, None, None, "No")]
    new = [(1, "A", "S", "", "b 2", "2026-07-01", "LOW", "No"), (1, "A", "S", "X", "b 10", "2026-07-01", "LOW", "No"), (3, "A", "S", "", None, None, None, "No")]
    before, after = (spark.createDataFrame(rows, ", ".join(["ofndr_num long", *fields])) for rows in (old, new))
    got = {r.field: (r.before, r.after) for r in H.roster_field_changes(before, after).collect()}
    assert got == {"ad_seg": ([""], ["", "X"]), "bed_assign": (["b 2"], ["b 10", "b 2"]), "furlough_date": ([], ["2026-07-01"])}


def test_chain_join_keeps_rows_without_a_match_only_when_told(spark):
    jobs = spark.createDataFrame([(1, 5), (2, 6), (2, 6), (3, None)], "job int, slot int")
    links = [(spark.createDataFrame([(5, 8), (6, 9)], "slot int, title int"), "slot"), (spark.createDataFrame([(9, "cook")], "title int, name string"), "title")]
    assert Counter(r.name for r in chain_join(jobs, links).collect()) == {"cook": 2}
    assert Counter(r.name for r in chain_join(jobs, links, "left").collect()) == {"cook": 2, None: 2}


def test_forecast_follows_flows_and_knows_nothing_of_later_rows(spark, places):
    months = [dt.date(2025, m, 1) for m in range(1, 13)]
    # four people stay throughout; each month one newcomer arrives and is gone by the month after the next
    steady = [(p, 1, dt.date(2024, 1, 1), None) for p in range(4)]
    moving = [(10 + n, 1, m.replace(day=9), (m + dt.timedelta(62)).replace(day=3)) for n, m in enumerate(months)]
    later = [(90, 1, dt.date(2026, 2, 1), None), (91, 2, dt.date(2026, 3, 1), None)]

    def forecast(rows):
        tables = {"body_loc_cd": places, "ofndr_loc_hist": table(spark, "ofndr_loc_hist", *rows),
                  "ofndr": table(spark, "ofndr", *[(p,) for p in range(99)]), "ofndr_dob": table(spark, "ofndr_dob", *[(p, p) for p in range(99)])}
        return {(r.report_date, r.facility): r.forecast_people for r in H.population_forecast(tables, months[-1], 3, dt.date(2027, 1, 1)).collect()}

    got = forecast(steady + moving)
    assert [d for d, _ in sorted(got)] == [dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 3, 31)]
    assert {f for _, f in got} == {"One"} and all(5.5 < n < 6.5 for n in got.values())
    cut = [(p, c, s, min(e, dt.date(2026, 1, 20)) if e else dt.date(2026, 1, 2)) for p, c, s, e in steady + moving]
    assert forecast(cut + later) == pytest.approx(got)


def test_forecast_errs_little_more_than_repeating_the_last_headcount(spark, small):
    last = dt.date(2025, 11, 30)
    trend = {(r.report_date, r.facility): r.people for r in catalog.population_trend(spark, small, last, dt.date(2026, 11, 1)).collect()}
    rows = catalog.population_forecast(spark, small).collect()
    assert {r.facility for r in rows} == {f for d, f in trend if d == last} and len({r.report_date for r in rows}) == 12

    def error(expected):
        return sum(abs(expected(r) - trend.get((r.report_date, r.facility), 0)) for r in rows)

    assert error(lambda r: r.forecast_people) <= max(1.5 * error(lambda r: trend[last, r.facility]), len(rows))


def test_longer_histories_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_A_TASK", 10)
    df = spark.createDataFrame([(n, day(0), day(9), "a") for n in range(200)], "p long, s date, e date, code string")
    assert without_overlaps(df, "s", "e", "code", ["p"]).rdd.getNumPartitions() == 20
