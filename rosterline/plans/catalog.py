"""Runnable queries over a source location.

Each function takes a Spark session and the location of the source tables (a
Parquet extract folder or a ``jdbc:`` URL), reads only the tables it needs with
their declared schemas, and returns a lazy DataFrame. Report dates default to
``DEFAULT_REPORT_DATE`` and the database's today to ``DEFAULT_TODAY``; pass
your own to report on another day. Jobs that write put their output under the
shared work folder (``spark.checkpoint.dir``), in a folder keyed by their inputs
so a rerun with the same inputs resumes or replaces its own output.
"""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.functions.dates import DEFAULT_REPORT_DATE, DEFAULT_TODAY, DateLike, as_date
from rosterline.plans import analytics as A
from rosterline.plans import audits as Q
from rosterline.plans import histories as H
from rosterline.plans import jobs as J
from rosterline.plans import people as P
from rosterline.plans import report as R
from rosterline.plans.outbreak import trace_outbreak
from rosterline.plans.research import research_release as release_histories
from rosterline.schemas import PERSON_KEY, REPORT_COLUMNS, SOURCE_TABLES
from rosterline.sources import export as X
from rosterline.sources.fs import job_dir
from rosterline.sources.io import adhoc_query, load_tables, read_source
from rosterline.streaming import feeds as S

ROSTER_TABLES = ("ofndr_loc_hist", "body_loc_cd", "ofndr", "ofndr_dob", "ofndr_lgl_stat")

# Range used by the packaged multi-month queries.
DEFAULT_FIRST_MONTH = dt.date(2026, 1, 1)
DEFAULT_LAST_MONTH = dt.date(2026, 6, 1)
# Last month that the packaged forecast may learn from, a year before the extract ends.
DEFAULT_LAST_KNOWN_MONTH = dt.date(2025, 11, 1)
# The earlier report date of the packaged roster comparison.
DEFAULT_PREVIOUS_DATE = dt.date(2026, 5, 31)


def _t(spark: SparkSession, location: str, *names: str) -> dict[str, DataFrame]:
    return load_tables(spark, location, names or SOURCE_TABLES)


def _dates(report_date: DateLike, today: DateLike) -> tuple[dt.date, dt.date]:
    return as_date(report_date), as_date(today)


def _roster(spark, location, *extra):
    return _t(spark, location, *ROSTER_TABLES, *extra)


# Report datasets ------------------------------------------------------------------


def best_birth_date(spark: SparkSession, location: str) -> DataFrame:
    """One birth date per person: verified reports first, then the lowest name id, then the earliest date."""
    return R.best_birth_date(_t(spark, location, "ofndr_dob"))


def population_as_of(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                     today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """People held in a correctional facility on D, with recoded labels, age and age band."""
    d, t = _dates(report_date, today)
    return R.population_as_of(_roster(spark, location), d, t)


def _cohort_query(spark, location, report_date, today, build, *extra):
    d, t = _dates(report_date, today)
    tables = _roster(spark, location, *extra)
    cohort = R.cohort_of(R.population_as_of(tables, d, t))
    return build(tables, cohort, d, t)


def projected_release(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                      today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Latest untimed (projected) release date of each roster person."""
    return _cohort_query(spark, location, report_date, today,
                         lambda tb, c, d, t: R.projected_release(tb, c), "prsn_rlse")


def segregation_status(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                       today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Most recent segregation type of each roster person in segregation on D, ties kept."""
    return _cohort_query(spark, location, report_date, today, R.segregation_status, "ad_seg_typ")


def bed_assignment(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                   today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Each active bed of a roster person on D as 'section cell bed'."""
    return _cohort_query(spark, location, report_date, today, R.bed_assignment, "dio_ofndr_bed")


def parole_eligibility(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                       today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Latest parole date of each roster person's newest qualifying calculation."""
    return _cohort_query(spark, location, report_date, today,
                         lambda tb, c, d, t: R.parole_eligibility(tb, c), "parole_elig_dt")


def furlough_eligibility(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                         today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Furthest furlough eligibility date after D of each roster person."""
    return _cohort_query(spark, location, report_date, today,
                         lambda tb, c, d, t: R.furlough_eligibility(tb, c, d), "ofndr_clfn")


def custody_level(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                  today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Custody level titles of each roster person's classifications active on D."""
    return _cohort_query(spark, location, report_date, today, R.custody_level, "ofndr_clfn")


def current_job(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Most recently started active job in a known slot of each roster person."""
    return _cohort_query(spark, location, report_date, today, R.current_job, "wrk_prog_assign")


def disciplinary_counts(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                        today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Cases since each roster person's current assignment through D, and those in D's month."""
    d, t = _dates(report_date, today)
    tables = _roster(spark, location, "dcpln_case")
    return R.disciplinary_counts(tables, R.population_as_of(tables, d, t), d)


def employment_flag(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                    today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """'Yes' or 'No' per roster person: whether they hold a current job on D."""
    d, t = _dates(report_date, today)
    tables = _roster(spark, location, "wrk_prog_assign")
    return R.employment_flag(tables, R.population_as_of(tables, d, t), d, t)


def roster_report(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                  today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """The 17-column point-in-time roster report for D."""
    d, t = _dates(report_date, today)
    return R.roster_report(_t(spark, location), d, t)


def roster_report_legacy_fanout(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                                today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """The roster report with the row multiplication of earlier versions of the report."""
    d, t = _dates(report_date, today)
    return R.roster_report(_t(spark, location), d, t, legacy_fanout=True)


def sorted_roster(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                  today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """The roster report in export order: facility (NULL last), person, assignment date."""
    report = roster_report(spark, location, report_date, today)
    return report.orderBy(F.col("body_loc_desc").asc_nulls_last(), "ofndr_num", "assgn_dt")


def latest_parole_version(spark: SparkSession, location: str) -> DataFrame:
    """All rows of each person's newest qualifying parole calculation."""
    return R.latest_parole_version(_t(spark, location, "parole_elig_dt"))


# Views, labels and analytics -------------------------------------------------------


def active_stays_as_of(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                       today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Every stay in force on D, any location, with its open end closed at T."""
    d, t = _dates(report_date, today)
    return A.active_stays_as_of(_t(spark, location, "ofndr_loc_hist"), d, t)


def stays_with_location(spark: SparkSession, location: str) -> DataFrame:
    """Stays joined to their location code; unknown codes drop out."""
    return A.stays_with_location(_t(spark, location, "ofndr_loc_hist", "body_loc_cd"))


def legal_status_as_of(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                       today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Every person with each legal status period in force on D, or none."""
    d, t = _dates(report_date, today)
    return A.legal_status_as_of(_t(spark, location, "ofndr", "ofndr_lgl_stat"), d, t)


def roster_cases(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                 today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """All case rows of roster people, of any date."""
    d, t = _dates(report_date, today)
    return A.roster_cases(_roster(spark, location, "dcpln_case"), d, t)


def cases_since_assignment(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                           today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Each stay active on D paired with the cases filed from its start through D."""
    d, t = _dates(report_date, today)
    return A.cases_since_assignment(_t(spark, location, "ofndr_loc_hist", "dcpln_case"), d, t)


def release_record_flag(spark: SparkSession, location: str) -> DataFrame:
    """Per person: any release record, and any projected one."""
    return A.release_record_flag(_t(spark, location, "ofndr", "prsn_rlse"))


def latest_location(spark: SparkSession, location: str) -> DataFrame:
    """Each person's most recently started stay."""
    return A.latest_location(_t(spark, location, "ofndr_loc_hist"))


def person_record_counts(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE
                         ) -> DataFrame:
    """Per person: stays, cases, and cases filed in D's month up to D."""
    return A.person_record_counts(_t(spark, location, "ofndr", "ofndr_loc_hist", "dcpln_case"),
                                  as_date(report_date))


def facility_label(spark: SparkSession, location: str) -> DataFrame:
    """Readable facility label of every location code."""
    return A.facility_label(_t(spark, location, "body_loc_cd"))


def sex_label(spark: SparkSession, location: str) -> DataFrame:
    """Sex label of every person."""
    return A.sex_label(_t(spark, location, "ofndr"))


def race_group(spark: SparkSession, location: str) -> DataFrame:
    """Reporting race group of every person."""
    return A.race_group(_t(spark, location, "ofndr"))


def legal_status_label(spark: SparkSession, location: str) -> DataFrame:
    """Every legal status code in use with its label and row count."""
    return A.legal_status_label(_t(spark, location, "ofndr_lgl_stat"))


def age_in_years(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE) -> DataFrame:
    """Each person's completed years on D from their best birth date."""
    return A.age_in_years_table(_t(spark, location, "ofndr_dob"), as_date(report_date))


def age_band(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE) -> DataFrame:
    """Each person's age band on D."""
    return A.age_band_table(_t(spark, location, "ofndr_dob"), as_date(report_date))


def facility_headcount(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                       today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """People and report rows per facility label on D."""
    return A.facility_headcount(population_as_of(spark, location, report_date, today))


def demographic_breakdown(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                          today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """People on D per facility, sex, race group, age band and legal status."""
    return A.demographic_breakdown(population_as_of(spark, location, report_date, today))


def custody_level_mix(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                      today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """People per facility and custody level on D, people without a level under NULL."""
    d, t = _dates(report_date, today)
    return A.custody_level_mix(_roster(spark, location, "ofndr_clfn"), d, t)


def segregation_census(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                       today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """People per facility and segregation type on D."""
    return A.segregation_census(roster_report(spark, location, report_date, today))


def facility_report_summary(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                            today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Per facility on D: people, write-ups, employment and segregation."""
    return A.facility_report_summary(roster_report(spark, location, report_date, today))


def report_grain_audit(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                       today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """People on more than one row of the roster report."""
    return Q.report_grain_audit(roster_report(spark, location, report_date, today))


def export_manifest(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                    today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Folder, file stem and title per facility of the report for D.

    The report's left joins never change its set of facilities, so the roster
    alone gives them without computing the enrichments.
    """
    return X.export_manifest(population_as_of(spark, location, report_date, today), as_date(report_date))


def roster_changes(spark: SparkSession, location: str, first_date: DateLike = DEFAULT_PREVIOUS_DATE,
                   second_date: DateLike = DEFAULT_REPORT_DATE, today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """People who entered or left the roster between two report dates."""
    return A.roster_changes(_roster(spark, location), as_date(first_date), as_date(second_date), as_date(today))


def population_trend(spark: SparkSession, location: str, first_month: DateLike = DEFAULT_FIRST_MONTH,
                     last_month: DateLike = DEFAULT_LAST_MONTH, today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Month-end headcount per facility label over a range of months."""
    return A.population_trend(_roster(spark, location), as_date(first_month), as_date(last_month), as_date(today))


def status_mix_trend(spark: SparkSession, location: str, first_month: DateLike = DEFAULT_FIRST_MONTH,
                     last_month: DateLike = DEFAULT_LAST_MONTH, today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Month-end people per facility and legal status label over a range of months."""
    return A.status_mix_trend(_roster(spark, location), as_date(first_month), as_date(last_month), as_date(today))


def population_as_known_at(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                           today: DateLike = DEFAULT_TODAY, known_at: dt.datetime | None = None) -> DataFrame:
    """The roster for D using only stays entered by ``known_at`` (default: midnight UTC after D)."""
    d, t = _dates(report_date, today)
    k = known_at or dt.datetime.combine(d + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    tables = _roster(spark, location)
    stays = tables["ofndr_loc_hist"].where(F.col("updt_ts") <= F.lit(k))
    return R.population_as_of(tables, d, t, stays=stays)


def upcoming_releases(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                      today: DateLike = DEFAULT_TODAY, days: int = 90) -> DataFrame:
    """Roster people whose projected release falls within the next N days."""
    d, t = _dates(report_date, today)
    return A.upcoming(_roster(spark, location, "prsn_rlse"), d, t, days, "release")


def upcoming_parole_eligibility(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                                today: DateLike = DEFAULT_TODAY, days: int = 180) -> DataFrame:
    """Roster people who become parole eligible within the next N days."""
    d, t = _dates(report_date, today)
    return A.upcoming(_roster(spark, location, "parole_elig_dt"), d, t, days, "parole")


def approx_age_quantiles_by_facility(spark: SparkSession, location: str,
                                     report_date: DateLike = DEFAULT_REPORT_DATE,
                                     today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Approximate median and 90th percentile age per facility label on D."""
    return A.approx_age_quantiles_by_facility(population_as_of(spark, location, report_date, today))


def approx_people_by_facility_month(spark: SparkSession, location: str, today: DateLike = DEFAULT_TODAY
                                    ) -> DataFrame:
    """Approximate distinct people per correctional location code and month."""
    return A.approx_people_by_facility_month(_t(spark, location, "ofndr_loc_hist", "body_loc_cd"), as_date(today))


def segregation_days(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                     today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Days in the current segregation period and type for roster people in segregation on D."""
    d, t = _dates(report_date, today)
    return A.segregation_days(_roster(spark, location, "ad_seg_typ"), d, t)


def case_rate_by_facility(spark: SparkSession, location: str, today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Disciplinary cases per 100 people held, per month and facility label."""
    return A.case_rate_by_facility(_t(spark, location, "ofndr_loc_hist", "body_loc_cd", "dcpln_case"), as_date(today))


def custody_episodes(spark: SparkSession, location: str) -> DataFrame:
    """Each person's stays merged into continuous custody episodes."""
    return A.custody_episodes(_t(spark, location, "ofndr_loc_hist"))


def admissions_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Custody episodes started and ended per month."""
    return A.admissions_by_month(_t(spark, location, "ofndr_loc_hist"))


def readmissions_within_days(spark: SparkSession, location: str, days: int = 365) -> DataFrame:
    """Custody episodes starting within N days of the person's previous episode end."""
    return A.readmissions_within_days(_t(spark, location, "ofndr_loc_hist"), days)


def length_of_stay(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                   today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Days at the current facility and in the current custody episode for roster people."""
    d, t = _dates(report_date, today)
    return A.length_of_stay(_roster(spark, location), d, t)


def person_history_timeline(spark: SparkSession, location: str) -> DataFrame:
    """One dated row per distinct period of every history table."""
    return A.person_history_timeline(_t(spark, location, "ofndr_loc_hist", "ofndr_lgl_stat", "ad_seg_typ",
                                        "dio_ofndr_bed", "ofndr_clfn", "wrk_prog_assign"))


def bed_double_occupancy(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                         today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Beds held by two or more people on D."""
    d, t = _dates(report_date, today)
    return A.bed_double_occupancy(_t(spark, location, "dio_ofndr_bed"), d, t)


def facility_transfers(spark: SparkSession, location: str) -> DataFrame:
    """Moves between locations per month from consecutive stays."""
    return A.facility_transfers(_t(spark, location, "ofndr_loc_hist"))


def writeups_trend(spark: SparkSession, location: str, today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Cases per filing month and location code of the stay in force on the filing date."""
    return A.writeups_trend(_t(spark, location, "ofndr_loc_hist", "dcpln_case"), as_date(today))


# Clean histories and measures over time ---------------------------------------------


def repair_histories(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Location, legal status, classification and bed histories without overlaps; impossible rows go to a table of their own."""
    root = root or job_dir(spark, "repair_histories", location)
    return J.repair_histories(spark, _t(spark, location, *H.STATE_CODES), root)


def person_state_periods(spark: SparkSession, location: str) -> DataFrame:
    """Facility, legal status and custody level of each person side by side, a new row whenever any of them changes."""
    return H.person_state_periods(_t(spark, location, "ofndr_loc_hist", "ofndr_lgl_stat", "ofndr_clfn"))


def average_daily_population(spark: SparkSession, location: str, first_month: DateLike = DEFAULT_FIRST_MONTH,
                             last_month: DateLike = DEFAULT_LAST_MONTH, today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Average and peak number of people held per facility and month, counted day by day."""
    return H.average_daily_population(_roster(spark, location), as_date(first_month), as_date(last_month), as_date(today))


def disciplinary_disparity(spark: SparkSession, location: str, first_date: DateLike = DEFAULT_FIRST_MONTH,
                           last_date: DateLike = DEFAULT_REPORT_DATE, today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Disciplinary case rates by facility, race group and sex, per 1,000 days held."""
    return H.disciplinary_disparity(_roster(spark, location, "dcpln_case"), as_date(first_date), as_date(last_date), as_date(today))


def return_to_custody_curve(spark: SparkSession, location: str, today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """For each release year, the share of released people still out after each number of days."""
    return H.return_to_custody_curve(_t(spark, location, "ofndr_loc_hist", "body_loc_cd"), as_date(today))


def time_to_sentence(spark: SparkSession, location: str, today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """When the person was first held as sentenced in each custody episode, and the days held before that."""
    return H.time_to_sentence(_t(spark, location, "ofndr_loc_hist", "ofndr_lgl_stat"), as_date(today))


def population_forecast(spark: SparkSession, location: str, last_known: DateLike = DEFAULT_LAST_KNOWN_MONTH, horizon: int = 12,
                        today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Expected month-end headcount per facility for the months after the last known one."""
    return H.population_forecast(_roster(spark, location), as_date(last_known), horizon, as_date(today))


def facility_occupancy(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                       today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """People held per facility on D against its beds and their capacity."""
    d, t = _dates(report_date, today)
    return H.facility_occupancy(_roster(spark, location, "dio_bed"), d, t)


def roster_field_changes(spark: SparkSession, location: str, first_date: DateLike = DEFAULT_PREVIOUS_DATE,
                         second_date: DateLike = DEFAULT_REPORT_DATE, today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """What changed between two roster reports for people on both."""
    return H.roster_field_changes(roster_report(spark, location, first_date, today), roster_report(spark, location, second_date, today))


def outbreak_tracing(spark: SparkSession, location: str, first: DateLike = DEFAULT_REPORT_DATE.replace(day=1),
                     last: DateLike = DEFAULT_REPORT_DATE, index_people: Sequence[int] | None = None) -> DataFrame:
    """Who was exposed to an outbreak in the housing units, on which day and by whom."""
    return trace_outbreak(_t(spark, location, "dio_ofndr_bed", "dio_bed"), as_date(first), as_date(last), index_people)


def research_release(spark: SparkSession, location: str, secret: bytes | None = None, k: int = 11) -> DataFrame:
    """Custody histories fit for researchers; without a secret a new one is drawn, so that no other release links to this."""
    tables = _t(spark, location, "ofndr", "ofndr_dob", "ofndr_loc_hist", "ofndr_lgl_stat", "ofndr_clfn")
    return release_histories(tables, secrets.token_bytes(32) if secret is None else secret, k)


# Audits ---------------------------------------------------------------------------


def dob_conflict_audit(spark: SparkSession, location: str) -> DataFrame:
    """People whose reported birth dates disagree."""
    return Q.dob_conflict_audit(_t(spark, location, "ofndr_dob"))


def code_value_profile(spark: SparkSession, location: str) -> DataFrame:
    """Row counts of every raw value of the code columns."""
    return Q.code_value_profile(_t(spark, location, *Q.PROFILED_CODES))


def trimmed_code_descriptions(spark: SparkSession, location: str) -> DataFrame:
    """Distinct padded descriptions stripped of blanks, with their row counts."""
    return Q.trimmed_code_descriptions(_t(spark, location, *Q.PADDED_TEXT.values()))


def interval_overlap_audit(spark: SparkSession, location: str) -> DataFrame:
    """Per history table: people with overlapping periods and the overlapping pairs."""
    return Q.interval_overlap_audit(_t(spark, location, *Q.OVERLAP_TABLES))


def stale_open_interval_audit(spark: SparkSession, location: str) -> DataFrame:
    """Open rows that are not their person's latest-starting row."""
    return Q.stale_open_interval_audit(_t(spark, location, *Q.STALE_TABLES))


def late_entry_audit(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                     today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """Stays in force on D entered after D."""
    d, t = _dates(report_date, today)
    return Q.late_entry_audit(_t(spark, location, "ofndr_loc_hist"), d, t)


def repeated_case_ids(spark: SparkSession, location: str) -> DataFrame:
    """Case ids on more than one case row."""
    return Q.repeated_case_ids(_t(spark, location, "dcpln_case"))


def enrichment_coverage_audit(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                              today: DateLike = DEFAULT_TODAY) -> DataFrame:
    """How many roster people have each kind of attached record."""
    d, t = _dates(report_date, today)
    return Q.enrichment_coverage_audit(_t(spark, location), d, t)


def validate_source_tables(spark: SparkSession, location: str) -> DataFrame:
    """Violation counts per source table and check, after verifying the schemas."""
    return Q.validate_source_tables(load_tables(spark, location, verify=True))


# Sources, exports and jobs -----------------------------------------------------------


def read_source_table(spark: SparkSession, location: str, table: str = "ofndr_loc_hist", **options) -> DataFrame:
    """One source table read in parallel with its declared schema (JDBC reads split on ``partition_column``)."""
    return read_source(spark, location, table, verify=not location.startswith("jdbc:"), **options)


# A packaged ad-hoc query: people per location code on a bound report date.
ADHOC_EXAMPLE = """
SELECT body_loc_cd, COUNT(DISTINCT ofndr_num) AS people, COUNT(*) AS stays
FROM ofndr_loc_hist
WHERE assgn_dt <= :report_date AND (end_dt > :report_date OR (end_dt IS NULL AND :today > :report_date))
GROUP BY body_loc_cd
"""


def adhoc_sql(spark: SparkSession, location: str, sql: str = ADHOC_EXAMPLE, **params) -> DataFrame:
    """Run SQL text over the source tables registered by name, with bound parameters."""
    bound = {"report_date": DEFAULT_REPORT_DATE, "today": DEFAULT_TODAY} if sql is ADHOC_EXAMPLE else {}
    bound.update(params)
    return adhoc_query(spark, _t(spark, location), sql, **bound)


def land_source_tables(spark: SparkSession, location: str, landing: str | None = None) -> DataFrame:
    """Read each source table with its declared schema and land it as Parquet."""
    landing = landing or job_dir(spark, "land_source_tables", location)
    return J.land_source_tables(spark, location, landing)


def write_by_facility(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                      today: DateLike = DEFAULT_TODAY, root: str | None = None, fmt: str = "csv") -> DataFrame:
    """Write the roster report for D as one part per facility."""
    d, t = _dates(report_date, today)
    root = root or job_dir(spark, "write_by_facility", location, d, t, fmt)
    return X.write_by_facility(R.roster_report(_t(spark, location), d, t), root, d, fmt)


def monthly_roster_report(spark: SparkSession, location: str, report_date: DateLike | None = None,
                          today: DateLike = DEFAULT_TODAY, root: str | None = None, fmt: str = "parquet"
                          ) -> DataFrame:
    """The monthly job; D defaults to the last day of the month before T."""
    t = as_date(today)
    d = as_date(report_date) if report_date is not None else t.replace(day=1) - dt.timedelta(days=1)
    root = root or job_dir(spark, "monthly_roster_report", location, d, t, fmt)
    return J.monthly_roster_report(spark, location, root, d, t, fmt)


def monthly_report_backfill(spark: SparkSession, location: str, first_month: DateLike = DEFAULT_FIRST_MONTH,
                            last_month: DateLike = DEFAULT_LAST_MONTH, today: DateLike = DEFAULT_TODAY,
                            root: str | None = None) -> DataFrame:
    """Roster reports for every month end in a range, resumable per month."""
    t = as_date(today)
    root = root or job_dir(spark, "monthly_report_backfill", location, t)
    return J.monthly_report_backfill(spark, _t(spark, location), root, as_date(first_month), as_date(last_month), t)


def merge_duplicate_people(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Bring the records of people registered under several numbers together under the lowest; returns who was merged."""
    tables = {name: df for name, df in _t(spark, location, *SOURCE_TABLES, "ofndr_name").items() if PERSON_KEY in df.columns}
    return P.merge_duplicate_people(spark, tables, root or job_dir(spark, "merge_duplicate_people", location))


# Streams -------------------------------------------------------------------------------


def stay_feed_stream(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Land distinct stay rows from a stream, restartable without loss or repeats."""
    root = root or job_dir(spark, "stay_feed_stream", location)
    return S.land_stays(S.read_table_stream(spark, location, "ofndr_loc_hist"), root)


def case_feed_upsert(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Merge a stream of case rows into the case table by case id."""
    root = root or job_dir(spark, "case_feed_upsert", location)
    return S.upsert_cases(S.read_table_stream(spark, location, "dcpln_case"), root)


def active_stay_count_stream(spark: SparkSession, location: str, report_date: DateLike = DEFAULT_REPORT_DATE,
                             today: DateLike = DEFAULT_TODAY, root: str | None = None) -> DataFrame:
    """Running per-location counts of stays active on D and their people."""
    d, t = _dates(report_date, today)
    root = root or job_dir(spark, "active_stay_count_stream", location, d, t)
    return S.count_active_stays(S.read_table_stream(spark, location, "ofndr_loc_hist"), root, d, t)

