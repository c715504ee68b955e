"""Edge cases of the roster datasets on small hand-built tables.

All people, codes and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rosterline.functions.dates import last_day_before_month
from rosterline.plans import report as R
from rosterline.schemas import SCHEMAS
from rosterline.sources import export as X

D = dt.date(2022, 3, 31)
T = dt.date(2022, 4, 4)
d = dt.date.fromisoformat

FACILITIES = [(1, "SEAL COVE CC                  ", "C"), (2, "HARBOR VIEW PRETRIAL          ", "C"),
              (3, "COPPER FLATS MINIMUM          ", "C"), (4, "NEW CC                        ", "C"),
              (5, "FIELD OFFICE NORTH            ", "P")]
TS = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)


def tables(spark, **rows):
    out = {}
    for name, schema in SCHEMAS.items():
        data = rows.get(name, FACILITIES if name == "body_loc_cd" else [])
        out[name] = spark.createDataFrame(data, schema)
    return out


def person(pid, loc=1, start="2022-01-01", end=None, sex="M", race="W", dob="1990-01-01"):
    """Rows for one roster person: a stay, a person record and a verified birth date."""
    return {
        "ofndr_loc_hist": [(pid, loc, d(start), d(end) if end else None, TS)],
        "ofndr": [(pid, race, sex)],
        "ofndr_dob": [(pid * 10, pid, d(dob) if dob else None, "D")],
    }


def merge(*parts, **extra):
    out: dict[str, list] = {}
    for p in parts:
        for k, v in p.items():
            out.setdefault(k, []).extend(v)
    for k, v in extra.items():
        out.setdefault(k, []).extend(v)
    return out


def ids(df):
    return sorted(r.ofndr_num for r in df.collect())


def test_default_report_date_is_last_day_of_previous_month():
    assert last_day_before_month(dt.date(2024, 3, 15)) == dt.date(2024, 2, 29)


def test_interval_edges_open_rows_and_location_type(spark):
    rows = merge(person(1, start="2022-03-31"),          # starts on D: kept
                 person(2, start="2022-01-01", end="2022-03-31"),  # ends on D: dropped
                 person(3),                               # open: kept on D, dropped on T
                 person(4, loc=5))                        # field office: dropped
    t = tables(spark, **rows)
    assert ids(R.population_as_of(t, D, T)) == [1, 3]
    assert ids(R.population_as_of(t, T, T)) == []


def test_birth_date_choice_and_age(spark):
    rows = merge(person(1, dob=None),
                 ofndr_dob=[(1, 1, d("1980-01-01"), "A"), (2, 1, d("1990-04-01"), "D"),
                            (3, 1, d("1970-01-01"), "D")])
    rows["ofndr_dob"] = [r for r in rows["ofndr_dob"] if r[0] != 10]
    pop = R.population_as_of(tables(spark, **rows), D, T).collect()
    assert [(r.dob, r.age, r.age_group) for r in pop] == [(d("1990-04-01"), 31, "30-34")]


def test_person_without_birth_date_drops(spark):
    rows = person(1)
    rows["ofndr_dob"] = []
    assert ids(R.population_as_of(tables(spark, **rows), D, T)) == []


@pytest.mark.parametrize("age,band", [(15, "16-19"), (20, "20-24"), (34, "30-34"), (35, "35-39"),
                                      (80, "80+"), (None, "error")])
def test_age_bands(spark, age, band):
    from rosterline.functions.labels import age_band
    row = spark.createDataFrame([(age,)], "age int").select(age_band("age").alias("b")).first()
    assert row.b == band


def test_facility_labels_and_missing_codes(spark):
    rows = merge(person(1, loc=2, sex=None, race="Z"), person(2, loc=3), person(3, loc=4))
    pop = {r.ofndr_num: r for r in R.population_as_of(tables(spark, **rows), D, T).collect()}
    assert pop[1].body_loc_desc == "Northgate Jail"
    assert pop[2].body_loc_desc == "Copper Flats CC"
    assert pop[3].body_loc_desc == "New Cc"
    assert (pop[1].sex, pop[1].lgl_stat_cd, pop[1].race_type) == ("Transgender", "Unsentenced", "Unknown")


def report_row(spark, rows, legacy=False):
    return R.roster_report(tables(spark, **rows), D, T, legacy_fanout=legacy).collect()


def test_release_takes_latest_untimed_record(spark):
    rows = merge(person(1), prsn_rlse=[(1, d("2023-01-01"), None), (1, d("2024-01-01"), None),
                                       (1, d("2025-01-01"), "10:00")])
    assert [r.release for r in report_row(spark, rows)] == [d("2024-01-01")]


def test_segregation_tie_keeps_both_types(spark):
    seg = [(7, 1, d("2022-03-01"), None, 1, d("2022-03-05"), "PUNITIVE            "),
           (7, 1, d("2022-03-01"), None, 2, d("2022-03-05"), "ADMINISTRATIVE      "),
           (7, 1, d("2022-03-01"), None, 3, d("2022-03-02"), "PROTECTIVE          ")]
    rows = merge(person(1), ad_seg_typ=seg)
    assert sorted(r.ad_seg for r in report_row(spark, rows)) == ["ADMINISTRATIVE", "PUNITIVE"]


def test_null_bed_part_prints_na(spark):
    rows = merge(person(1), dio_ofndr_bed=[(1, 9, d("2022-01-01"), None, "A           ", "12  ", None)])
    assert [r.bed_assign for r in report_row(spark, rows)] == ["A 12 NA"]


def test_parole_date_from_newest_qualifying_version(spark):
    rows = merge(person(1), parole_elig_dt=[(7, 1, d("2023-01-01"), "D", None), (7, 1, d("2026-01-01"), "M", None),
                                            (8, 1, d("2027-01-01"), "D", "C")])
    assert [r.parole_date for r in report_row(spark, rows)] == [d("2026-01-01")]


def test_furlough_is_furthest_date_after_d(spark):
    clfn = [(1, 3, "MEDIUM              ", d("2021-01-01"), d("2021-06-01"), D),
            (1, 3, "MEDIUM              ", d("2021-06-01"), d("2021-09-01"), d("2022-05-01")),
            (1, 3, "MEDIUM              ", d("2021-09-01"), None, d("2023-05-01"))]
    assert [r.furlough_date for r in report_row(spark, merge(person(1), ofndr_clfn=clfn))] == [d("2023-05-01")]
    only_d = [clfn[0]]
    assert [r.furlough_date for r in report_row(spark, merge(person(1), ofndr_clfn=only_d))] == [None]


CASES = [(100 + i, 1, d(day), "A01", "made-up narrative", TS)
         for i, day in enumerate(["2022-02-09", "2022-02-10", "2022-03-01", "2022-03-31", "2022-03-31",
                                  "2022-04-01"])]


def test_writeups_since_assignment(spark):
    rows = merge(person(1, start="2022-02-10"), dcpln_case=CASES)
    assert [(r.writeups, r.writeups_month) for r in report_row(spark, rows)] == [(4, 3)]


def test_fanout_two_beds(spark):
    beds = [(1, 9, d("2022-01-01"), None, "A", "1", "X"), (1, 8, d("2022-01-01"), None, "B", "2", "Y")]
    rows = merge(person(1, start="2022-02-10"), dcpln_case=CASES, dio_ofndr_bed=beds)
    plain = report_row(spark, rows)
    assert sorted((r.writeups, r.writeups_month) for r in plain) == [(4, 3), (4, 3)]
    legacy = report_row(spark, rows, legacy=True)
    assert sorted((r.writeups, r.writeups_month) for r in legacy) == [(8, 6)] * 4


def test_orphan_job_is_not_employment(spark):
    job = (1, 9001, d("2022-01-01"), None, None, None, None, "u1", d("2022-01-01"), None, None, None,
           None, None, None, None)
    known = (1, 5, d("2022-01-01"), None, None, None, None, "u1", d("2022-01-01"), 20, None, None,
             "KITCHEN", 4, "COOK", None)
    assert [r.employed for r in report_row(spark, merge(person(1), wrk_prog_assign=[job]))] == ["No"]
    assert [r.employed for r in report_row(spark, merge(person(1), wrk_prog_assign=[known]))] == ["Yes"]


def test_roster_row_without_enrichment_gets_defaults(spark):
    [r] = report_row(spark, person(1))
    assert (r.ad_seg, r.writeups, r.writeups_month, r.employed) == ("", 0, 0, "No")
    assert (r.release, r.bed_assign, r.parole_date, r.furlough_date, r.custody_level) == (None,) * 5


def test_export_names(spark):
    report = spark.createDataFrame([("Seal Cove CC",), (None,)], "body_loc_desc string")
    rows = {r.facility: r for r in X.export_manifest(report, D).collect()}
    assert (rows["Seal Cove CC"].folder, rows["Seal Cove CC"].file_stem, rows["Seal Cove CC"].title) == (
        "March-2022", "Seal Cove CC_March31", "March 2022")
    assert rows[None].file_stem is None


def test_title_case_splits_on_any_non_alphanumeric(spark):
    from rosterline.functions.labels import facility_label
    df = spark.createDataFrame([("\tO'NEIL  BAY-EAST 3RD ",), ("glacier point cc",), (None,)], "s string")
    assert [r.f for r in df.select(facility_label("s").alias("f")).collect()] == [
        "O'Neil  Bay-East 3rd", "Glacier Point Cc", None]


def test_age_matches_calendar_rule(spark):
    from hypothesis import given, settings, strategies as st
    from rosterline.functions.dates import age_in_years

    def brute(dob, on):
        def anniversary(y):
            year = dob.year + y
            day = min(dob.day, 28) if (dob.month, dob.day) == (2, 29) and not (
                year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)) else dob.day
            return dt.date(year, dob.month, day)
        if dob <= on:
            y = on.year - dob.year
            while anniversary(y) > on:
                y -= 1
            return y
        return -brute(on, dob)

    dates = st.dates(min_value=dt.date(1901, 1, 1), max_value=dt.date(2099, 12, 31))

    @settings(max_examples=1, deadline=None)
    @given(st.lists(st.tuples(dates, dates), min_size=300, max_size=300))
    def check(pairs):
        pairs += [(dt.date(2000, 2, 29), dt.date(2022, 2, 28)), (dt.date(2000, 2, 29), dt.date(2024, 2, 28)),
                  (dt.date(2000, 3, 31), dt.date(2022, 3, 30)), (dt.date(2030, 5, 1), dt.date(2026, 6, 30))]
        df = spark.createDataFrame(pairs, "dob date, on date")
        got = [r.a for r in df.select(age_in_years("dob", F.col("on")).alias("a")).collect()]
        want = [brute(a, b) for a, b in pairs]
        assert got == want

    check()
