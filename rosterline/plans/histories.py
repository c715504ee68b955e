"""Histories made clean, laid side by side, and measured over time.

Counts over days are taken from entries and exits: periods are merged first,
so that a person counts once a day, and then only the dates on which a count
changes are visited. No row per person and day is ever made.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rosterline.functions import labels as L
from rosterline.functions.dates import month_ends, month_start
from rosterline.operators.intervals import merge_episodes, overlay, without_overlaps
from rosterline.operators.relational import null_safe_join, restrict_to_cohort, small_dimension
from rosterline.operators.temporal import close_open_intervals, month_ends_covered, months_covered
from rosterline.plans import report as R
from rosterline.plans.analytics import custody_episodes
from rosterline.schemas import HISTORY_PERIODS, PERSON_KEY

Tables = Mapping[str, DataFrame]
K = PERSON_KEY

# Histories of which a person can have only one state a day, with the column that says which.
STATE_CODES = {"ofndr_loc_hist": "body_loc_cd", "ofndr_lgl_stat": "lgl_stat_cd", "ofndr_clfn": "base_cstdy_lvl_cd",
               "dio_ofndr_bed": "bed_id"}


def history_rows(tables: Tables) -> DataFrame:
    """The rows of all histories in ``STATE_CODES`` as (table_name, person, start_dt, end_dt, code as text)."""
    parts = []
    for name, code in STATE_CODES.items():
        if name in tables:
            start, end = HISTORY_PERIODS[name]
            parts.append(tables[name].select(F.lit(name).alias("table_name"), K, F.col(start).alias("start_dt"),
                                             F.col(end).alias("end_dt"), F.col(code).cast("string").alias("code")))
    return reduce(DataFrame.unionByName, parts)


def _possible() -> Column:
    """Whether a row can hold on any day: it has a start, and no end on or before it."""
    return F.col("start_dt").isNotNull() & (F.col("end_dt").isNull() | (F.col("end_dt") > F.col("start_dt")))


def impossible_rows(tables: Tables) -> DataFrame:
    """History rows that end on or before their start, repeats included."""
    return history_rows(tables).where(~_possible())


def repaired_periods(tables: Tables) -> DataFrame:
    """Every history without overlaps: (table_name, person, start_dt, end_dt, code), one row per unbroken run of a code.

    See ``without_overlaps`` for the row that holds where several are in force.
    """
    return without_overlaps(history_rows(tables).where(_possible()), "start_dt", "end_dt", "code", ["table_name", K])


def person_state_periods(tables: Tables) -> DataFrame:
    """Facility, legal status and custody level of each person side by side, on the days with a location."""
    def repaired(name: str) -> DataFrame:
        kind = tables[name].schema[STATE_CODES[name]].dataType
        return repaired_periods({name: tables[name]}).withColumn("code", F.col("code").cast(kind))

    return overlay({STATE_CODES[name]: repaired(name) for name in ("ofndr_loc_hist", "ofndr_lgl_stat", "ofndr_clfn")})


def facility_periods(tables: Tables, first: dt.date, last: dt.date, today: dt.date, by: list[str] | None = None) -> DataFrame:
    """When each roster person was at each facility from ``first`` to ``last``, as merged periods [start_dt, end_dt).

    A person is on the roster with a person record and a birth-date record. ``by``
    names raw columns of the person record to tell periods apart by as well.
    """
    by = by or []
    stays = tables["ofndr_loc_hist"].select(K, "body_loc_cd", "assgn_dt", close_open_intervals("end_dt", today).alias("end_dt"))
    stays = stays.where((F.col("assgn_dt") <= F.lit(last)) & (F.col("end_dt") > F.lit(first)) & (F.col("end_dt") > F.col("assgn_dt")))
    clipped = stays.select(K, "body_loc_cd", F.greatest("assgn_dt", F.lit(first)).alias("assgn_dt"),
                           F.least("end_dt", F.lit(last + dt.timedelta(1))).alias("end_dt"))
    held = clipped.join(R.facilities(tables).select("body_loc_cd", F.col("body_loc_desc").alias("facility")), "body_loc_cd")
    known = restrict_to_cohort(held, tables["ofndr_dob"])
    people = tables["ofndr"].select(K, *by).distinct()
    merged = merge_episodes(known.join(people, K), "assgn_dt", "end_dt", [K, "facility", *by])
    return merged.select(K, "facility", *by, F.col("episode_start").alias("start_dt"), F.col("episode_end").alias("end_dt"))


def average_daily_population(tables: Tables, first_month: dt.date, last_month: dt.date, today: dt.date) -> DataFrame:
    """Person-days, average and peak headcount per month and facility."""
    ends = month_ends(first_month, last_month)
    first = ends[0].replace(day=1) if ends else first_month
    last = ends[-1] if ends else first_month - dt.timedelta(1)
    periods = facility_periods(tables, first, last, today)

    def move(day, people: int):
        return F.struct(day.alias("d"), F.lit(people).alias("n"))

    # moves of nobody at every month's start keep months apart; what is left is one row per facility and day with a move
    moves = F.concat(F.array(move(F.col("start_dt"), 1), move(F.col("end_dt"), -1)),
                     F.transform(months_covered("start_dt", "end_dt"), lambda m: move(m, 0)))
    changes = periods.select("facility", F.inline(moves)).groupBy("facility", "d").agg(F.sum("n").alias("n"))
    w = W.partitionBy("facility").orderBy("d")
    levels = changes.select("facility", "d", F.sum("n").over(w.rowsBetween(W.unboundedPreceding, 0)).alias("people"),
                            F.datediff(F.lead("d").over(w), "d").alias("days")).where("people > 0")
    days = F.dayofmonth(F.last_day("month_start"))
    return levels.groupBy(month_start("d").alias("month_start"), "facility").agg(
        F.sum(F.col("people") * F.col("days")).alias("person_days"), F.max("people").alias("peak_people")).select(
        "month_start", "facility", "person_days", (F.col("person_days") / days).alias("average_people"), "peak_people")


def disciplinary_disparity(tables: Tables, first: dt.date, last: dt.date, today: dt.date) -> DataFrame:
    """Disciplinary cases per 1,000 days held, by facility, race group and sex."""
    labelled = dict(tables)
    labelled["ofndr"] = tables["ofndr"].select(K, L.race_group("race_cd").alias("race_type"), L.sex_label("sex").alias("sex"))
    group = ["facility", "race_type", "sex"]
    periods = facility_periods(labelled, first, last, today, ["race_type", "sex"])
    held = periods.groupBy(*group).agg(F.sum(F.datediff("end_dt", "start_dt")).alias("person_days"))
    cases = tables["dcpln_case"].where(F.col("filing_dt").between(first, last)).select(
        K, "dcpln_case_id", "filing_dt", month_start("filing_dt").alias("month_start")).distinct()
    by_month = periods.withColumn("month_start", F.explode(months_covered("start_dt", "end_dt")))
    filed = by_month.join(cases, [K, "month_start"]).where("start_dt <= filing_dt AND filing_dt < end_dt").groupBy(*group).agg(
        F.count_distinct("dcpln_case_id").alias("cases"))
    n = F.coalesce("cases", F.lit(0))
    return null_safe_join(held, filed, group, "left").select(
        *group, "person_days", n.alias("cases"), (n * 1000 / F.col("person_days")).alias("rate"))


def return_to_custody_curve(tables: Tables, today: dt.date) -> DataFrame:
    """Per release year, the share of releases still out after each number of days on which one returned.

    A survival estimate: a release not followed by a return counts as out for as
    long as it could be watched, up to ``today``. Time at field offices is no custody.
    """
    offices = small_dimension(tables["body_loc_cd"].where("loc_typ_cd = 'P'").select("body_loc_cd"))
    episodes = custody_episodes({"ofndr_loc_hist": tables["ofndr_loc_hist"].join(offices, "body_loc_cd", "left_anti")})
    t = F.lit(today)
    back = F.lead("episode_start").over(W.partitionBy(K).orderBy("episode_start"))
    releases = episodes.withColumn("back", back).where(F.col("episode_end") <= t).select(
        F.year("episode_end").alias("release_year"), F.coalesce(F.col("back") <= t, F.lit(False)).alias("returned"),
        F.datediff(F.least("back", t), "episode_end").alias("days"))
    # from here on one row per year and number of days
    per_day = releases.groupBy("release_year", "days").agg(F.count("*").alias("seen"), F.count_if("returned").alias("returned"))
    w = W.partitionBy("release_year")
    steps = per_day.withColumn("at_risk", F.sum("seen").over(w.orderBy(F.desc("days")))).where("returned > 0")
    still_out = F.product(1 - F.col("returned") / F.col("at_risk")).over(w.orderBy("days"))
    return steps.select("release_year", "days", "at_risk", "returned", still_out.alias("still_out"))


def time_to_sentence(tables: Tables, today: dt.date) -> DataFrame:
    """Per custody episode, the first day held as sentenced and the days held before it.

    Sentenced periods are merged, so that of those ending after an episode's
    start the one that ends first also begins first. One sweep backward in time
    finds it for every episode.
    """
    t = F.lit(today)
    episodes = custody_episodes(tables).where(F.col("episode_start") < t)
    status = tables["ofndr_lgl_stat"].where("lgl_stat_cd = 'C' AND (stat_end_dt IS NULL OR stat_end_dt > stat_beg_dt)")
    sentenced = merge_episodes(status, "stat_beg_dt", "stat_end_dt")
    never = F.lit("9999-12-31").cast("date")
    points = episodes.select(K, F.col("episode_start").alias("at"), "episode_start", "episode_end", F.lit(0).alias("later")).unionByName(
        sentenced.select(K, F.coalesce("episode_end", never).alias("at"), F.col("episode_start").alias("since"), F.lit(1).alias("later")),
        allowMissingColumns=True)
    # a period that ends on the episode's first day comes after the episode, so it does not count
    w = W.partitionBy(K).orderBy(F.desc("at"), "later").rowsBetween(W.unboundedPreceding, 0)
    found = points.withColumn("since", F.last("since", ignorenulls=True).over(w)).where("later = 0")
    until = F.least("episode_end", t)
    day = F.greatest("since", "episode_start")
    return found.withColumn("sentenced_dt", F.when(F.col("since").isNotNull() & (day < until), day)).select(
        K, "episode_start", "episode_end", "sentenced_dt",
        F.datediff(F.coalesce("sentenced_dt", until), "episode_start").alias("days_unsentenced"))


def population_forecast(tables: Tables, last_known: dt.date, horizon: int, today: dt.date, learn_from: int = 12) -> DataFrame:
    """Expected headcount per facility for the ``horizon`` month ends after ``last_known``'s month.

    From one month end to the next a facility keeps a share of its people and
    gains newcomers. Both are averaged over the last ``learn_from`` months and
    carried forward, so a facility that is fuller than its flows support empties
    towards its usual level. Only what had happened by the last known month end
    is used: stays begun by then, those still running taken as open.
    """
    known = last_known.replace(day=1)
    ends = month_ends(_months_after(known, -learn_from), known)
    until = ends[-1]
    stays = tables["ofndr_loc_hist"].where(F.col("assgn_dt") <= F.lit(until)).select(
        K, "body_loc_cd", "assgn_dt", F.when(F.col("end_dt") <= F.lit(until), F.col("end_dt")).otherwise(F.lit(today)).alias("end_dt"))
    held = stays.join(R.facilities(tables).select("body_loc_cd", F.col("body_loc_desc").alias("facility")), "body_loc_cd")
    present = held.select(K, "facility", F.explode(month_ends_covered("assgn_dt", "end_dt", ends[0], until)).alias("month")).distinct()
    people = restrict_to_cohort(restrict_to_cohort(present, tables["ofndr"]), tables["ofndr_dob"])
    following = F.lead("month").over(W.partitionBy(K, "facility").orderBy("month"))
    stayed = people.withColumn("stayed", following == F.last_day(F.add_months("month", 1)))
    flows = stayed.groupBy("facility").agg(
        F.count_if(F.col("month") == F.lit(until)).alias("people"), F.count_if(F.col("month") < F.lit(until)).alias("before"),
        F.count_if(F.col("month") > F.lit(ends[0])).alias("after"), F.count_if("stayed").alias("stayed")).where("people > 0")
    share = F.coalesce(F.col("stayed") / F.nullif(F.col("before"), F.lit(0)), F.lit(0.0))
    rates = flows.select("facility", "people", share.alias("share"), ((F.col("after") - F.col("stayed")) / learn_from).alias("newcomers"),
                         F.explode(F.sequence(F.lit(1), F.lit(horizon)) if horizon else F.array().cast("array<int>")).alias("step"))
    kept = F.pow("share", "step")
    waves = F.when(F.col("share") == 1, F.col("step")).otherwise((1 - kept) / F.nullif(1 - F.col("share"), F.lit(0.0)))
    return rates.select(F.last_day(F.add_months(F.lit(until), F.col("step"))).alias("report_date"), "facility",
                        (F.col("people") * kept + F.col("newcomers") * waves).alias("forecast_people"))


def _months_after(month: dt.date, n: int) -> dt.date:
    """The first day of the month ``n`` months after ``month``'s."""
    count = month.year * 12 + month.month - 1 + n
    return dt.date(count // 12, count % 12 + 1, 1)


def facility_occupancy(tables: Tables, report_date: dt.date, today: dt.date) -> DataFrame:
    """People on D against beds in use and their capacity, per facility."""
    people = R.population_as_of(tables, report_date, today).groupBy(F.col("body_loc_desc").alias("facility")).agg(
        F.count_distinct(K).alias("people"))
    codes = R.facilities(tables).select("body_loc_cd", F.col("body_loc_desc").alias("facility"))
    beds = tables["dio_bed"].where("bed_cpcty > 0").join(codes, "body_loc_cd").groupBy("facility").agg(
        F.count("*").alias("beds"), F.sum("bed_cpcty").alias("capacity"))
    # both sides have one row per facility
    both = people.unionByName(beds, allowMissingColumns=True).groupBy("facility").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("people", "beds", "capacity")])
    return both.withColumn("occupancy", F.col("people") / F.nullif(F.col("capacity"), F.lit(0)))


CHANGE_FIELDS = ("body_loc_desc", "lgl_stat_cd", "ad_seg", "bed_assign", "furlough_date", "custody_level", "employed")


def roster_field_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What differs between two roster reports for people on both: the field with its distinct values before and after."""
    def values(report: DataFrame, name: str) -> DataFrame:
        fields = [F.array_sort(F.collect_set(F.col(f).cast("string"))).alias(f) for f in CHANGE_FIELDS]
        return report.groupBy(K).agg(*fields).select(K, F.struct(*CHANGE_FIELDS).alias(name))

    both = values(before, "old").join(values(after, "new"), K)
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col("old")[f].alias("before"), F.col("new")[f].alias("after"))
                       for f in CHANGE_FIELDS])
    return both.select(K, F.inline(F.filter(fields, lambda f: f["before"] != f["after"])))
