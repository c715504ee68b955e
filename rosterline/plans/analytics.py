"""Roster analytics and per-table views built from the report's operators.

Range conditions between histories and events are bucketed by calendar month
and joined on (person, month), so a join never compares all rows of a person
with each other; events are first collapsed onto (person, date).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rosterline.functions import labels as L
from rosterline.functions.dates import age_in_years, month_ends, month_start
from rosterline.operators.intervals import merge_episodes, previous_value
from rosterline.operators.relational import (
    cohort_of, count_per_key, lookup_join, null_safe_join, preferred_record, restrict_to_cohort, small_dimension,
)
from rosterline.operators.temporal import (
    active_as_of, close_open_intervals, events_since, is_active, is_active_at, month_ends_covered, flag_month_to_date,
    months_covered,
)
from rosterline.plans import report as R
from rosterline.schemas import PERSON_KEY
from rosterline.sources.fs import materialize

Tables = Mapping[str, DataFrame]
K = PERSON_KEY


# Point-in-time views -----------------------------------------------------------


def active_stays_as_of(tables: Tables, report_date: dt.date, today: dt.date) -> DataFrame:
    """Every stay in force on D, any location, with the open end closed at T."""
    stays = active_as_of(tables["ofndr_loc_hist"], "assgn_dt", "end_dt", report_date, today)
    return stays.select(K, "body_loc_cd", "assgn_dt", close_open_intervals("end_dt", today).alias("end_date"))


def stays_with_location(tables: Tables) -> DataFrame:
    """Stays joined to their location code; NULL and unknown codes drop out."""
    codes = tables["body_loc_cd"]
    return lookup_join(tables["ofndr_loc_hist"], codes, "body_loc_cd", max_broadcast_rows=100_000).select(
        K, "body_loc_cd", "assgn_dt", "end_dt", "body_loc_desc", "loc_typ_cd")


def legal_status_as_of(tables: Tables, report_date: dt.date, today: dt.date) -> DataFrame:
    """Every person with each legal status period in force on D (NULLs when none)."""
    status = active_as_of(tables["ofndr_lgl_stat"], "stat_beg_dt", "stat_end_dt", report_date, today)
    return tables["ofndr"].select(K).join(status.select(K, "lgl_stat_cd", "stat_beg_dt"), K, "left")


def roster_cases(tables: Tables, report_date: dt.date, today: dt.date) -> DataFrame:
    """All case rows of roster people, of any date."""
    cohort = cohort_of(R.population_as_of(tables, report_date, today))
    return restrict_to_cohort(tables["dcpln_case"], cohort)


def cases_since_assignment(tables: Tables, report_date: dt.date, today: dt.date) -> DataFrame:
    """Each stay active on D paired with the cases filed from its start through D."""
    stays = active_as_of(tables["ofndr_loc_hist"], "assgn_dt", "end_dt", report_date, today)
    cases = tables["dcpln_case"].select(K, "dcpln_case_id", "filing_dt")
    pairs = events_since(stays.select(K, "assgn_dt", "body_loc_cd"), cases, K, "assgn_dt", "filing_dt", report_date)
    return pairs.select(K, "assgn_dt", "body_loc_cd", "dcpln_case_id", "filing_dt",
                        (F.col("filing_dt") >= F.lit(report_date.replace(day=1))).alias("in_month"))


def release_record_flag(tables: Tables) -> DataFrame:
    """Per person: whether any release record exists, and whether an untimed (projected) one does."""
    per_person = tables["prsn_rlse"].groupBy(K).agg(F.max(F.col("rlse_tm").isNull()).alias("has_projected"))
    flagged = tables["ofndr"].select(K).join(per_person.withColumn("has_release", F.lit(True)), K, "left")
    return flagged.select(K, F.coalesce("has_release", F.lit(False)).alias("has_release"),
                          F.coalesce("has_projected", F.lit(False)).alias("has_projected"))


def latest_location(tables: Tables) -> DataFrame:
    """Each person's most recently started stay; ties go to an open stay, then the latest end,
    then the highest location code."""
    stays = tables["ofndr_loc_hist"].select(K, "body_loc_cd", "assgn_dt", "end_dt")
    order = [F.col("assgn_dt").desc(), F.col("end_dt").desc_nulls_first(), F.col("body_loc_cd").desc_nulls_last()]
    return preferred_record(stays, K, order)


def person_record_counts(tables: Tables, report_date: dt.date) -> DataFrame:
    """Per person: stays, cases, and cases filed in D's month up to D (0 when none)."""
    stays = count_per_key(tables["ofndr_loc_hist"], K, "stays")
    cases = count_per_key(tables["dcpln_case"], K, "cases",
                          {"cases_month": flag_month_to_date("filing_dt", report_date)})
    out = tables["ofndr"].select(K).join(stays, K, "left").join(cases, K, "left")
    return out.select(K, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                           for c in ("stays", "cases", "cases_month")])


# Label views --------------------------------------------------------------------


def facility_label(tables: Tables) -> DataFrame:
    codes = tables["body_loc_cd"]
    return codes.select("body_loc_cd", "body_loc_desc", L.facility_label("body_loc_desc").alias("facility"))


def sex_label(tables: Tables) -> DataFrame:
    return tables["ofndr"].select(K, L.sex_label("sex").alias("sex"))


def race_group(tables: Tables) -> DataFrame:
    return tables["ofndr"].select(K, L.race_group("race_cd").alias("race_type"))


def legal_status_label(tables: Tables) -> DataFrame:
    """Every raw legal status code in use (NULL included) with its label and row count."""
    codes = tables["ofndr_lgl_stat"].groupBy("lgl_stat_cd").agg(F.count(F.lit(1)).alias("row_count"))
    return codes.select("lgl_stat_cd", L.legal_status_label("lgl_stat_cd").alias("label"), "row_count")


def age_in_years_table(tables: Tables, report_date: dt.date) -> DataFrame:
    best = R.best_birth_date(tables)
    return best.select(K, "dob", age_in_years("dob", report_date).alias("age"))


def age_band_table(tables: Tables, report_date: dt.date) -> DataFrame:
    ages = age_in_years_table(tables, report_date)
    return ages.select(K, "age", L.age_band("age").alias("age_group"))


# Roster breakdowns ----------------------------------------------------------------


def facility_headcount(population: DataFrame) -> DataFrame:
    """People (distinct) and rows per facility label."""
    return population.groupBy(F.col("body_loc_desc").alias("facility")).agg(
        F.count_distinct(K).alias("people"), F.count(F.lit(1)).alias("row_count"))


def demographic_breakdown(population: DataFrame) -> DataFrame:
    """People per facility, sex, race group, age band and legal status label."""
    return population.groupBy(F.col("body_loc_desc").alias("facility"), "sex", "race_type", "age_group",
                              "lgl_stat_cd").agg(F.count_distinct(K).alias("people"))


def custody_level_mix(tables: Tables, report_date: dt.date, today: dt.date) -> DataFrame:
    """People per facility and custody level on D; people with no level count under NULL."""
    pop = materialize(R.population_as_of(tables, report_date, today))
    pairs = pop.select(F.col("body_loc_desc").alias("facility"), K).distinct()
    levels = R.custody_level(tables, cohort_of(pop), report_date, today)
    return pairs.join(levels, K, "left").groupBy("facility", "custody_level").agg(
        F.count_distinct(K).alias("people"))


def segregation_census(report: DataFrame) -> DataFrame:
    """People per facility and segregation type, from report rows with a segregation type."""
    seg = report.where(F.col("ad_seg") != "")
    return seg.groupBy(F.col("body_loc_desc").alias("facility"), "ad_seg").agg(F.count_distinct(K).alias("people"))


def facility_report_summary(report: DataFrame) -> DataFrame:
    """Per facility: people, write-up totals, employed people, employment share and segregated people."""
    fac = F.col("body_loc_desc").alias("facility")
    report = materialize(report)
    person = report.select(fac, K, "writeups", "writeups_month", "employed").distinct()
    per = person.groupBy("facility").agg(
        F.count_distinct(K).alias("people"), F.sum("writeups").cast("long").alias("writeups"),
        F.sum("writeups_month").cast("long").alias("writeups_month"),
        F.count_distinct(F.when(F.col("employed") == "Yes", F.col(K))).alias("employed"))
    seg = (report.select(fac, K, "ad_seg").distinct().where(F.col("ad_seg") != "")
           .groupBy("facility").agg(F.count_distinct(K).alias("segregated")))
    out = null_safe_join(per, seg, ["facility"], "left")
    return out.select("facility", "people", "writeups", "writeups_month", "employed",
                      (F.col("employed") / F.col("people")).cast("double").alias("employment_share"),
                      F.coalesce("segregated", F.lit(0)).cast("long").alias("segregated"))


def roster_changes(tables: Tables, first_date: dt.date, second_date: dt.date, today: dt.date) -> DataFrame:
    """People who entered or left the roster between two report dates, from one pass over the stays.

    Only the roster's person sets matter, and the legal-status join never removes
    a person, so a person is on the roster for D when they have an active
    correctional stay on D, a person record and a birth-date record.
    """
    stays = tables["ofndr_loc_hist"].join(R.facilities(tables).select("body_loc_cd"), "body_loc_cd", "inner")
    on_first = is_active("assgn_dt", "end_dt", first_date, today)
    on_second = is_active("assgn_dt", "end_dt", second_date, today)
    sides = (stays.where(on_first | on_second)
             .groupBy(K).agg(F.max(on_first).alias("first"), F.max(on_second).alias("second")))
    known = restrict_to_cohort(restrict_to_cohort(sides, tables["ofndr"]), tables["ofndr_dob"])
    moved = known.where(F.col("first") != F.col("second"))
    return moved.select(K, F.when(F.col("second"), "entered").otherwise("left").alias("change_type"))


def upcoming(tables: Tables, report_date: dt.date, today: dt.date, days: int, kind: str) -> DataFrame:
    """Roster people whose projected release (``kind='release'``) or parole date (``kind='parole'``)
    falls within the next ``days`` days, with their smallest facility label."""
    pop = materialize(R.population_as_of(tables, report_date, today))
    cohort = cohort_of(pop)
    if kind == "release":
        dates, col = R.projected_release(tables, cohort), "release"
    else:
        dates, col = R.parole_eligibility(tables, cohort), "parole_date"
    soon = dates.where((F.col(col) > F.lit(report_date)) & (F.col(col) <= F.lit(report_date + dt.timedelta(days))))
    facility = pop.groupBy(K).agg(F.min("body_loc_desc").alias("facility"))
    return soon.join(facility, K, "inner").select(K, "facility", col,
                                                  F.datediff(F.col(col), F.lit(report_date)).alias("days_left"))


def approx_age_quantiles_by_facility(population: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of age per facility label (exact people count).

    ``percentile_approx`` keeps a bounded-size sketch per group and merges the
    sketches across partitions, so a large facility costs no more memory than a small one.
    """
    ages = population.select(F.col("body_loc_desc").alias("facility"), K, "age").distinct().where(
        F.col("age").isNotNull())
    q = F.percentile_approx("age", [0.5, 0.9], accuracy)
    return ages.groupBy("facility").agg(F.count(F.lit(1)).alias("people"), q.alias("_q")).select(
        "facility", "people", F.col("_q")[0].cast("int").alias("median_age"),
        F.col("_q")[1].cast("int").alias("p90_age"))


# History views -------------------------------------------------------------------


def custody_episodes(tables: Tables) -> DataFrame:
    """Each person's stays (any location) merged into continuous episodes."""
    stays = tables["ofndr_loc_hist"].distinct().where(
        F.col("end_dt").isNull() | (F.col("end_dt") > F.col("assgn_dt")))
    return merge_episodes(stays, "assgn_dt", "end_dt")


def length_of_stay(tables: Tables, report_date: dt.date, today: dt.date) -> DataFrame:
    """Per roster person: days since the earliest current facility assignment, and days in the
    custody episode containing D."""
    pop = materialize(R.population_as_of(tables, report_date, today))
    at_facility = pop.groupBy(K).agg(F.min("assgn_dt").alias("since"))
    stays = restrict_to_cohort(tables["ofndr_loc_hist"], at_facility).distinct().where(
        F.col("end_dt").isNull() | (F.col("end_dt") > F.col("assgn_dt")))
    episodes = merge_episodes(stays, "assgn_dt", "end_dt")
    d = F.lit(report_date)
    current = episodes.where((F.col("episode_start") <= d) & (F.col("episode_end").isNull() |
                                                               (F.col("episode_end") > d)))
    return at_facility.join(current, K, "left").select(
        K, F.datediff(d, F.col("since")).alias("days_at_facility"),
        F.datediff(d, F.col("episode_start")).alias("days_in_custody"))


def person_history_timeline(tables: Tables) -> DataFrame:
    """One dated row per distinct period of each history given, with its source and raw code."""
    parts = [
        ("location", "ofndr_loc_hist", "assgn_dt", "end_dt", "body_loc_cd"),
        ("legal_status", "ofndr_lgl_stat", "stat_beg_dt", "stat_end_dt", "lgl_stat_cd"),
        ("segregation", "ad_seg_typ", "begin_dt", "end_dt", "ad_seg_id"),
        ("bed", "dio_ofndr_bed", "strt_dt", "end_dt", "bed_id"),
        ("custody", "ofndr_clfn", "effective_date", "end_dt", "base_cstdy_lvl_cd"),
        ("job", "wrk_prog_assign", "wrk_prog_strt_dt", "end_dt", "wrk_slot_id"),
    ]
    frames = [tables[t].select(K, F.lit(src).alias("source"), F.col(s).alias("start_dt"), F.col(e).alias("end_dt"),
                               F.col(c).cast("string").alias("code"))
              for src, t, s, e, c in parts if t in tables]
    return reduce(DataFrame.unionByName, frames).distinct()


def bed_double_occupancy(tables: Tables, report_date: dt.date, today: dt.date) -> DataFrame:
    """Beds held by two or more distinct people on D."""
    beds = active_as_of(tables["dio_ofndr_bed"], "strt_dt", "end_dt", report_date, today)
    return beds.groupBy("bed_id").agg(F.count_distinct(K).alias("occupants")).where(F.col("occupants") >= 2)


def facility_transfers(tables: Tables) -> DataFrame:
    """Moves between locations per month, from each person's consecutive stays.

    Rows equal on (person, start, end, code) are one stay; a repeat can never be
    a move, so collapsing them first does not change the count. The previous stay
    is found per (person, start month), so a person with a long history is spread
    over many tasks.
    """
    stays = tables["ofndr_loc_hist"].where(F.col("body_loc_cd").isNotNull()).select(
        K, "assgn_dt", "end_dt", "body_loc_cd").distinct()
    order = [F.col("assgn_dt"), F.col("end_dt").asc_nulls_last(), F.col("body_loc_cd")]
    with_prev = previous_value(stays, K, month_start("assgn_dt"), order, "body_loc_cd", "from_loc")
    moves = with_prev.where(F.col("from_loc").isNotNull() & (F.col("from_loc") != F.col("body_loc_cd")))
    return moves.groupBy(month_start("assgn_dt").alias("month_start"), "from_loc",
                         F.col("body_loc_cd").alias("to_loc")).agg(F.count(F.lit(1)).alias("moves"))


def writeups_trend(tables: Tables, today: dt.date) -> DataFrame:
    """Cases per filing month and the location code of each stay in force on the filing date.

    Stays are spread over the months they cover and cases collapsed onto
    (person, filing date); the range test then runs inside (person, month) buckets.
    """
    cases = tables["dcpln_case"].select("dcpln_case_id", K, "filing_dt").distinct().groupBy(K, "filing_dt").agg(F.count(F.lit(1)).alias("n"))
    cases = cases.withColumn("month_start", month_start("filing_dt"))
    stays = tables["ofndr_loc_hist"].distinct().groupBy(K, "body_loc_cd", "assgn_dt", "end_dt").agg(
        F.count(F.lit(1)).alias("m"))
    spread = stays.withColumn("month_start", F.explode(months_covered(
        "assgn_dt", close_open_intervals("end_dt", today))))
    pairs = spread.join(cases, [K, "month_start"], "inner").where(
        is_active_at("assgn_dt", "end_dt", "filing_dt", today))
    return pairs.groupBy("month_start", "body_loc_cd").agg(F.sum(F.col("n") * F.col("m")).cast("long").alias("cases"))


def correctional_stays(tables: Tables) -> DataFrame:
    codes = small_dimension(tables["body_loc_cd"].where(F.col("loc_typ_cd") == "C").select("body_loc_cd"))
    return tables["ofndr_loc_hist"].join(codes, "body_loc_cd", "inner")


def approx_people_by_facility_month(tables: Tables, today: dt.date, slices: int = 8) -> DataFrame:
    """Approximate distinct people per correctional location code and month overlapped by their stays.

    Theta sketches of 2^14 entries count up to that many people exactly and more
    of them with a standard error under 1%. People are dealt to ``slices``
    sketches per group by a hash; no one is in two, so the estimates add up and
    their errors even out.
    """
    stays = correctional_stays(tables)
    end = close_open_intervals("end_dt", today)
    stays = stays.where(end > F.col("assgn_dt"))
    spread = stays.select(K, "body_loc_cd", F.explode(months_covered("assgn_dt", end)).alias("month_start"))
    sketches = spread.groupBy("month_start", "body_loc_cd", F.pmod(F.xxhash64(K), F.lit(slices)).alias("slice")).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(K, 14)).alias("people"))
    return sketches.groupBy("month_start", "body_loc_cd").agg(F.sum("people").cast("double").alias("people"))


def population_trend(tables: Tables, first_month: dt.date, last_month: dt.date, today: dt.date) -> DataFrame:
    """Month-end headcount per facility label over a range of months, in one pass.

    Each active correctional stay is spread over the month ends it covers; the
    roster conditions (a person record and a birth-date record) are semi-joins.
    The legal-status join of the roster only multiplies rows, so it cannot change
    a distinct headcount and is left out.
    """
    ends = month_ends(first_month, last_month)
    if not ends:
        return R.population_as_of(tables, first_month, today).limit(0).select(
            F.lit(None).cast("date").alias("report_date"), F.col("body_loc_desc").alias("facility"),
            F.lit(0).cast("long").alias("people"))
    stays = tables["ofndr_loc_hist"].join(R.facilities(tables), "body_loc_cd", "inner")
    stays = stays.where((F.col("assgn_dt") <= F.lit(ends[-1])) &
                        (F.col("end_dt").isNull() | (F.col("end_dt") > F.lit(ends[0]))))
    spread = stays.select(K, "body_loc_desc", F.explode(month_ends_covered(
        "assgn_dt", close_open_intervals("end_dt", today), ends[0], ends[-1])).alias("report_date"))
    known = restrict_to_cohort(restrict_to_cohort(spread, tables["ofndr"]), tables["ofndr_dob"])
    return known.groupBy("report_date", F.col("body_loc_desc").alias("facility")).agg(
        F.count_distinct(K).alias("people"))


def admissions_by_month(tables: Tables) -> DataFrame:
    """Custody episodes started (admissions) and ended (discharges) per calendar month."""
    episodes = custody_episodes(tables)
    events = F.array(F.struct(month_start("episode_start").alias("month_start"), F.lit(1).alias("a"), F.lit(0).alias("d")),
                     F.struct(month_start("episode_end").alias("month_start"), F.lit(0).alias("a"), F.lit(1).alias("d")))
    # one pass emits the admission and (for closed episodes) the discharge of each episode
    per_event = episodes.select(F.inline(events)).where(F.col("month_start").isNotNull())
    return per_event.groupBy("month_start").agg(
        F.sum("a").cast("long").alias("admissions"), F.sum("d").cast("long").alias("discharges"))


def readmissions_within_days(tables: Tables, days: int = 365) -> DataFrame:
    """Custody episodes that start within ``days`` days after the end of the person's previous episode."""
    episodes = custody_episodes(tables)
    w = W.partitionBy(K).orderBy("episode_start")
    previous = episodes.withColumn("previous_end", F.lag("episode_end").over(w)).where(F.col("previous_end").isNotNull())
    gap = F.datediff("episode_start", "previous_end")
    return previous.where(gap <= days).select(K, "previous_end", "episode_start", gap.alias("gap_days"))


def status_mix_trend(tables: Tables, first_month: dt.date, last_month: dt.date, today: dt.date) -> DataFrame:
    """Month-end roster per facility label and legal status label over a range of months, in one pass.

    Correctional stays and legal status periods are each spread over the month
    ends they cover and joined on (person, month end); a person with no status
    in force counts under the default label. Rows of one month equal the
    roster's people per (facility, legal status label) for that month end.
    """
    ends = month_ends(first_month, last_month)
    lo, hi = (ends[0], ends[-1]) if ends else (first_month, first_month)

    def in_range(s: str, e: str):
        return (F.col(s) <= F.lit(hi)) & (F.col(e).isNull() | (F.col(e) > F.lit(lo)))

    stays = tables["ofndr_loc_hist"].join(R.facilities(tables), "body_loc_cd", "inner").where(
        in_range("assgn_dt", "end_dt"))
    stays = stays.select(K, "body_loc_desc", F.explode(month_ends_covered(
        "assgn_dt", close_open_intervals("end_dt", today), lo, hi)).alias("report_date"))
    known = restrict_to_cohort(restrict_to_cohort(stays, tables["ofndr"]), tables["ofndr_dob"])
    status = tables["ofndr_lgl_stat"].where(in_range("stat_beg_dt", "stat_end_dt")).select(
        K, "lgl_stat_cd", F.explode(month_ends_covered(
            "stat_beg_dt", close_open_intervals("stat_end_dt", today), lo, hi)).alias("report_date"))
    joined = known.join(status, [K, "report_date"], "left").where(F.lit(bool(ends)))
    return joined.groupBy("report_date", F.col("body_loc_desc").alias("facility"),
                          L.legal_status_label("lgl_stat_cd").alias("lgl_stat_cd")).agg(
        F.count_distinct(K).alias("people"))


def case_rate_by_facility(tables: Tables, today: dt.date) -> DataFrame:
    """Disciplinary cases per 100 people held, per month and facility label.

    people: distinct persons with a correctional stay at the facility overlapping
    the month. cases: distinct case ids filed that month by a person during a
    correctional stay at the facility in force on the filing date. Stays are
    spread over the months they cover, so both counts run on (person, month) buckets.
    """
    end = close_open_intervals("end_dt", today)
    stays = tables["ofndr_loc_hist"].join(R.facilities(tables), "body_loc_cd", "inner").where(end > F.col("assgn_dt"))
    spread = stays.select(K, "body_loc_desc", "assgn_dt", "end_dt",
                          F.explode(months_covered("assgn_dt", end)).alias("month_start"))
    people = spread.groupBy("month_start", "body_loc_desc").agg(F.count_distinct(K).alias("people"))
    cases = tables["dcpln_case"].select(K, "dcpln_case_id", "filing_dt", month_start("filing_dt").alias("month_start"))
    matched = (spread.join(cases, [K, "month_start"], "inner")
               .where(is_active_at("assgn_dt", "end_dt", "filing_dt", today))
               .groupBy("month_start", "body_loc_desc").agg(F.count_distinct("dcpln_case_id").alias("cases")))
    out = null_safe_join(people, matched, ["month_start", "body_loc_desc"], "left")
    cases_n = F.coalesce(F.col("cases"), F.lit(0)).cast("long")
    return out.select("month_start", F.col("body_loc_desc").alias("facility"), "people", cases_n.alias("cases"),
                      (cases_n * 100.0 / F.col("people")).alias("cases_per_100"))


def segregation_days(tables: Tables, report_date: dt.date, today: dt.date) -> DataFrame:
    """Per roster person and segregation period in force on D: days since the period began, and days since
    its latest type change on or before D (NULL when every type change is dated after D)."""
    cohort = cohort_of(R.population_as_of(tables, report_date, today))
    seg = restrict_to_cohort(active_as_of(tables["ad_seg_typ"], "begin_dt", "end_dt", report_date, today), cohort)
    d = F.lit(report_date)
    per_period = seg.groupBy(K, "ad_seg_id", "begin_dt").agg(
        F.max(F.when(F.col("typ_begin_dt") <= d, F.col("typ_begin_dt"))).alias("type_since"))
    return per_period.select(K, "ad_seg_id", "begin_dt", F.datediff(d, "begin_dt").alias("days_in_period"),
                             F.datediff(d, "type_since").alias("days_in_type"))
