"""The point-in-time roster report and the datasets it is built from.

Every function takes ``tables`` (source table name to DataFrame), the report
date D and the database's today T, and returns a lazy DataFrame. The roster
(``population_as_of``) defines the cohort; every enrichment is restricted to it
with a semi-join, so no id list is ever collected. All joins are keyed on the
person id, so Spark shuffles each input once on that key and the enrichment
joins reuse that partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.dates import age_in_years, period_label
from rosterline.functions.labels import (
    FACILITY_RULES, Rule, age_band, facility_label, join_parts, legal_status_label, race_group,
    sex_label, trim_text, yes_no,
)
from rosterline.operators.relational import (
    cohort_of, enrich, filter_codes, flag_exists, latest_with_ties, lookup_join, preferred_record, restrict_to_cohort,
    small_dimension,
)
from rosterline.operators.temporal import active_as_of, flag_month_to_date
from rosterline.schemas import PERSON_KEY, REPORT_COLUMNS
from rosterline.sources.fs import materialize

Tables = Mapping[str, DataFrame]
K = PERSON_KEY

# Roster columns carried into the report, in order.
ROSTER_COLUMNS = ("ofndr_num", "age", "lgl_stat_cd", "race_type", "sex", "dob", "assgn_dt", "body_loc_desc")

# Columns of a current job, in output order.
JOB_COLUMNS = (
    "ofndr_num", "wrk_slot_id", "wrk_prog_strt_dt", "end_dt", "scrn_dt", "scrn_dcsn_cd", "exit_typ_cd",
    "pay_rate", "wrk_loc_desc", "job_title_desc", "updt_usr_id", "updt_dt", "max_hr_wk", "dtl_cmt",
    "adhoc_pay_rate",
)

# Values given to report columns with no match.
REPORT_DEFAULTS = {"ad_seg": "", "writeups": 0, "writeups_month": 0, "employed": "No"}


def facilities(tables: Tables, rules: Sequence[Rule] = FACILITY_RULES, location_type: str = "C") -> DataFrame:
    """Correctional locations of the code table with their raw and readable names.

    The code table is small and fixed; it is broadcast after a size check and the
    label is computed once per code rather than once per stay.
    """
    codes = tables["body_loc_cd"].where(F.col("loc_typ_cd") == location_type)
    return small_dimension(codes.select(
        "body_loc_cd", F.col("body_loc_desc").alias("raw_desc"),
        facility_label("body_loc_desc", rules).alias("body_loc_desc")))


def best_birth_date(tables: Tables, persons: DataFrame | None = None) -> DataFrame:
    """One birth date per person: a verified ('D') report first, then the lowest name id,
    then the earliest date (NULL last). ``persons`` optionally limits the people considered."""
    dob = tables["ofndr_dob"]
    if persons is not None:
        dob = restrict_to_cohort(dob, persons)
    verified_first = F.when(F.col("dob_typ_cd") == "D", 0).otherwise(1)
    best = preferred_record(dob, K, [verified_first, F.col("name_id").asc(), F.col("dob").asc_nulls_last()])
    return best.select(K, "dob")


def population_raw(tables: Tables, report_date: dt.date, today: dt.date,
                   rules: Sequence[Rule] = FACILITY_RULES, stays: DataFrame | None = None,
                   best_dob: DataFrame | None = None) -> DataFrame:
    """Distinct raw roster rows: (id, facility, race, sex, legal status, dob, assignment date)."""
    stays = tables["ofndr_loc_hist"] if stays is None else stays
    active = active_as_of(stays, "assgn_dt", "end_dt", report_date, today).select(K, "body_loc_cd", "assgn_dt")
    held = lookup_join(active, facilities(tables, rules), "body_loc_cd")
    status = active_as_of(tables["ofndr_lgl_stat"], "stat_beg_dt", "stat_end_dt", report_date, today)
    rows = (held
            .join(tables["ofndr"].select(K, "race_cd", "sex"), K, "inner")
            .join(best_birth_date(tables) if best_dob is None else best_dob, K, "inner")
            .join(status.select(K, "lgl_stat_cd"), K, "left"))
    # The label is a function of the raw name, so keeping it in the key changes nothing.
    return rows.select(K, "raw_desc", "body_loc_desc", "race_cd", "sex", "lgl_stat_cd", "dob", "assgn_dt").distinct()


def population_as_of(tables: Tables, report_date: dt.date, today: dt.date,
                     rules: Sequence[Rule] = FACILITY_RULES, stays: DataFrame | None = None,
                     best_dob: DataFrame | None = None) -> DataFrame:
    """People held in a correctional facility on D, with recoded labels, age and age band.

    Repeats are removed over the raw columns before recoding, so rows that only
    become equal after recoding are all kept.
    """
    raw = population_raw(tables, report_date, today, rules, stays, best_dob)
    age = age_in_years("dob", report_date)
    return raw.select(
        K, "body_loc_desc", race_group("race_cd").alias("race_type"), sex_label("sex").alias("sex"),
        legal_status_label("lgl_stat_cd").alias("lgl_stat_cd"), "dob", "assgn_dt", age.alias("age"),
        age_band(age).alias("age_group"), period_label(F.lit(report_date)).alias("date"))


def latest_projected_release(tables: Tables) -> DataFrame:
    """Latest projected release (a release record with no time) per person."""
    projected = filter_codes(tables["prsn_rlse"], "rlse_tm", allow_null=True)
    return projected.groupBy(K).agg(F.max("rlse_dt").alias("release"))


def projected_release(tables: Tables, cohort: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Latest projected release per cohort person; D does not limit it."""
    return restrict_to_cohort(latest_projected_release(tables) if latest is None else latest, cohort)


def segregation_status(tables: Tables, cohort: DataFrame, report_date: dt.date, today: dt.date) -> DataFrame:
    """Description of the most recent segregation type of each cohort person in segregation on D, ties kept."""
    seg = active_as_of(tables["ad_seg_typ"], "begin_dt", "end_dt", report_date, today)
    seg = restrict_to_cohort(seg.where(F.col("ad_seg_typ_desc").isNotNull()), cohort)
    types = seg.select(K, "typ_begin_dt", trim_text("ad_seg_typ_desc").alias("ad_seg")).distinct()
    return latest_with_ties(types, K, [F.col("typ_begin_dt").desc()]).select(K, "ad_seg").distinct()


def bed_assignment(tables: Tables, cohort: DataFrame, report_date: dt.date, today: dt.date) -> DataFrame:
    """Each active bed of a cohort person as 'section cell bed'; repeated rows are kept."""
    beds = active_as_of(tables["dio_ofndr_bed"], "strt_dt", "end_dt", report_date, today)
    beds = restrict_to_cohort(beds, cohort)
    return beds.select(K, join_parts(["p_house_sctn_name", "cell_id", "bed_name"]).alias("bed_assign"))


def qualifying_parole_row():
    return (F.col("parole_elig_date_type_cd") == "D") & (
        F.col("parole_elig_date_stat_cd").isNull() | (F.col("parole_elig_date_stat_cd") == "O"))


def newest_parole_versions(tables: Tables, cohort: DataFrame | None = None) -> DataFrame:
    """Per person, the highest tracking id among qualifying rows (type 'D', status NULL or 'O')."""
    rows = tables["parole_elig_dt"]
    if cohort is not None:
        rows = restrict_to_cohort(rows, cohort)
    return rows.where(qualifying_parole_row()).groupBy(K).agg(
        F.max("parole_elig_tracking_id").alias("parole_elig_tracking_id"))


def parole_eligibility(tables: Tables, cohort: DataFrame | None, per_person: DataFrame | None = None) -> DataFrame:
    """Latest parole date over all rows of each cohort person's newest qualifying version
    (of everyone when ``cohort`` is None); D does not limit it."""
    if per_person is not None:
        return per_person if cohort is None else restrict_to_cohort(per_person, cohort)
    newest = newest_parole_versions(tables, cohort)
    per_version = tables["parole_elig_dt"].groupBy("parole_elig_tracking_id").agg(
        F.max("parole_elig_date").alias("parole_date"))
    return newest.join(per_version, "parole_elig_tracking_id", "inner").select(K, "parole_date")


def latest_parole_version(tables: Tables) -> DataFrame:
    """Every row of each person's newest qualifying parole calculation, of any type or status."""
    newest = newest_parole_versions(tables).select("parole_elig_tracking_id").distinct()
    rows = tables["parole_elig_dt"]
    return rows.join(newest, "parole_elig_tracking_id", "left_semi").select(*rows.columns)


def furlough_eligibility(tables: Tables, cohort: DataFrame, report_date: dt.date) -> DataFrame:
    """Furthest furlough eligibility date after D per cohort person, from any classification row."""
    later = tables["ofndr_clfn"].where(F.col("furlgh_elgb_dt") > F.lit(report_date))
    furthest = later.groupBy(K).agg(F.max("furlgh_elgb_dt").alias("furlough_date"))
    return restrict_to_cohort(furthest, cohort)


def custody_level(tables: Tables, cohort: DataFrame, report_date: dt.date, today: dt.date) -> DataFrame:
    """Distinct trimmed custody titles of each cohort person's classifications active on D."""
    clfn = active_as_of(tables["ofndr_clfn"], "effective_date", "end_dt", report_date, today)
    clfn = restrict_to_cohort(clfn.where(F.col("clfn_cstdy_title").isNotNull()), cohort)
    return clfn.select(K, trim_text("clfn_cstdy_title").alias("custody_level")).distinct()


def cases_per_day(tables: Tables, report_date: dt.date | None, per_day: DataFrame | None = None) -> DataFrame:
    """Disciplinary cases filed up to D, counted per person and filing date.

    Collapsing cases onto (person, date) before any join bounds each person's
    rows by the number of distinct filing dates, however many cases they have.
    """
    if per_day is None:
        cases = tables["dcpln_case"]
        if report_date is not None:
            cases = cases.where(F.col("filing_dt") <= F.lit(report_date))
        per_day = cases.groupBy(K, "filing_dt").agg(F.count(F.lit(1)).alias("n"))
    elif report_date is not None:
        per_day = per_day.where(F.col("filing_dt") <= F.lit(report_date))
    return per_day


def _count_cases(anchored: DataFrame, per_day: DataFrame, report_date: dt.date, weight: str | None = None):
    j = anchored.join(per_day, K, "inner").where(F.col("filing_dt") >= F.col("since"))
    n = F.col("n") * F.col(weight) if weight else F.col("n")
    return j.groupBy(K).agg(
        F.sum(n).cast("long").alias("writeups"),
        F.sum(F.when(flag_month_to_date("filing_dt", report_date), n).otherwise(0)).cast("long").alias("writeups_month"))


def disciplinary_counts(tables: Tables, population: DataFrame, report_date: dt.date,
                        per_day: DataFrame | None = None) -> DataFrame:
    """Cases filed from each roster person's earliest active assignment through D, and those in D's month.

    Every case row counts once, repeats and same-day cases included; people with
    no case are absent.
    """
    since = population.groupBy(K).agg(F.min("assgn_dt").alias("since"))
    return _count_cases(since, cases_per_day(tables, report_date, per_day), report_date)


def active_known_jobs(tables: Tables, cohort: DataFrame | None, report_date: dt.date, today: dt.date) -> DataFrame:
    """Jobs active on D in a known slot, of cohort people (of everyone when ``cohort`` is None)."""
    jobs = active_as_of(tables["wrk_prog_assign"], "wrk_prog_strt_dt", "end_dt", report_date, today)
    jobs = jobs.where(F.col("job_title_cd").isNotNull())
    return jobs if cohort is None else restrict_to_cohort(jobs, cohort)


def current_job(tables: Tables, cohort: DataFrame, report_date: dt.date, today: dt.date) -> DataFrame:
    """The most recently started active job in a known slot per cohort person (lowest slot on ties)."""
    jobs = active_known_jobs(tables, cohort, report_date, today).select(*JOB_COLUMNS)
    rest = [F.col(c).asc_nulls_last() for c in JOB_COLUMNS[3:]]
    return preferred_record(jobs, K, [F.col("wrk_prog_strt_dt").desc(), F.col("wrk_slot_id").asc(), *rest])


def employment_flag(tables: Tables, population: DataFrame, report_date: dt.date, today: dt.date,
                    cohort: DataFrame | None = None) -> DataFrame:
    """'Yes' for roster people holding a current job on D, else 'No'.

    A person has a current job exactly when they have an active job in a known
    slot, so the flag reads those rows without ranking them; the left join to the
    cohort restricts them, so the cohort is read once.
    """
    cohort = cohort if cohort is not None else cohort_of(population)
    flagged = flag_exists(cohort, active_known_jobs(tables, None, report_date, today), K, "_job")
    return flagged.select(K, yes_no("_job").alias("employed"))


def enriched_roster(tables: Tables, population: DataFrame, report_date: dt.date, today: dt.date,
                    cohort: DataFrame | None = None, shared: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Roster rows left-joined in turn to release, segregation, bed, parole, furlough and custody."""
    cohort = cohort if cohort is not None else cohort_of(population)
    shared = shared or {}
    frames = [
        projected_release(tables, cohort, shared.get("release")),
        segregation_status(tables, cohort, report_date, today),
        bed_assignment(tables, cohort, report_date, today),
        parole_eligibility(tables, cohort, shared.get("parole")),
        furlough_eligibility(tables, cohort, report_date),
        custody_level(tables, cohort, report_date, today),
    ]
    return enrich(population.select(*ROSTER_COLUMNS), frames)


def _finish(df: DataFrame) -> DataFrame:
    out = df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in REPORT_DEFAULTS.items()})
    return out.select(*REPORT_COLUMNS)


def shared_parts(tables: Tables) -> dict[str, DataFrame]:
    """Report inputs that do not depend on the report date, for reports on many dates.

    Best birth date, latest projected release and parole date per person, and
    cases per person and filing day; each report date then only filters or
    semi-joins them.
    """
    return {
        "best_dob": best_birth_date(tables),
        "release": latest_projected_release(tables),
        "parole": parole_eligibility(tables, None),
        "cases_per_day": cases_per_day(tables, None),
    }


def roster_report(tables: Tables, report_date: dt.date, today: dt.date, legacy_fanout: bool = False,
                  rules: Sequence[Rule] = FACILITY_RULES, population: DataFrame | None = None,
                  shared: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """The 17-column point-in-time roster for D.

    Each enrichment match yields a row. Write-up counts are per person (each
    case counted once) and the employment flag is a per-person lookup. With
    ``legacy_fanout`` the counts are taken per enriched row and summed, and a
    person with n rows appears n x n times, as earlier versions of the report did.
    ``shared`` holds precomputed ``shared_parts`` when reporting on many dates.
    """
    shared = shared or {}
    if population is None:
        # computed once, hash-partitioned by person, and read by every enrichment below
        population = materialize(population_as_of(tables, report_date, today, rules,
                                                  best_dob=shared.get("best_dob")).repartition(K))
    pop = population
    cohort = materialize(cohort_of(pop))
    rows = enriched_roster(tables, pop, report_date, today, cohort, shared)
    employed = employment_flag(tables, pop, report_date, today, cohort)
    if not legacy_fanout:
        counts = disciplinary_counts(tables, pop, report_date, shared.get("cases_per_day"))
        return _finish(rows.join(counts, K, "left").join(employed, K, "left"))
    rows = materialize(rows)  # read three times below
    since = rows.groupBy(K, F.col("assgn_dt").alias("since")).agg(F.count(F.lit(1)).alias("m"))
    counts = _count_cases(since, cases_per_day(tables, report_date, shared.get("cases_per_day")), report_date,
                          weight="m")
    per_person = rows.groupBy(K).agg(F.count(F.lit(1)).alias("_n"))
    squared = (rows.join(per_person, K, "inner")
               .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
               .drop("_copy", "_n"))
    return _finish(squared.join(counts, K, "left").join(employed, K, "left"))
