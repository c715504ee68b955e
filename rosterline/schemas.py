"""Declared schemas of the source tables.

Every source table of the records system is read with one of these schemas so
that a changed extract fails loudly instead of silently changing a report.
Codes are kept as the source stores them (blank-padded CHAR text arrives as
strings with its padding), dates are ``DateType`` and load times are UTC
``TimestampType``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampType()
_I = T.IntegerType()
_M = T.DecimalType(10, 2)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    # one row per person
    "ofndr": _struct(("ofndr_num", _L), ("race_cd", _S), ("sex", _S)),
    # reported birth dates, several per person (one per name or alias)
    "ofndr_dob": _struct(("name_id", _L), ("ofndr_num", _L), ("dob", _D), ("dob_typ_cd", _S)),
    # location code table (small and fixed)
    "body_loc_cd": _struct(("body_loc_cd", _L), ("body_loc_desc", _S), ("loc_typ_cd", _S)),
    # location stays [assgn_dt, end_dt)
    "ofndr_loc_hist": _struct(
        ("ofndr_num", _L), ("body_loc_cd", _L), ("assgn_dt", _D), ("end_dt", _D), ("updt_ts", _TS)
    ),
    # legal status periods [stat_beg_dt, stat_end_dt)
    "ofndr_lgl_stat": _struct(
        ("ofndr_num", _L), ("lgl_stat_cd", _S), ("stat_beg_dt", _D), ("stat_end_dt", _D)
    ),
    # release records; NULL time marks a projected release
    "prsn_rlse": _struct(("ofndr_num", _L), ("rlse_dt", _D), ("rlse_tm", _S)),
    # segregation periods, one row per type change inside the period
    "ad_seg_typ": _struct(
        ("ad_seg_id", _L), ("ofndr_num", _L), ("begin_dt", _D), ("end_dt", _D),
        ("ad_seg_typ_cd", _L), ("typ_begin_dt", _D), ("ad_seg_typ_desc", _S),
    ),
    # bed assignment periods with the bed's parts
    "dio_ofndr_bed": _struct(
        ("ofndr_num", _L), ("bed_id", _L), ("strt_dt", _D), ("end_dt", _D),
        ("p_house_sctn_name", _S), ("cell_id", _S), ("bed_name", _S),
    ),
    # parole eligibility dates, one row per date of a calculation version
    "parole_elig_dt": _struct(
        ("parole_elig_tracking_id", _L), ("ofndr_num", _L), ("parole_elig_date", _D),
        ("parole_elig_date_type_cd", _S), ("parole_elig_date_stat_cd", _S),
    ),
    # custody classification periods
    "ofndr_clfn": _struct(
        ("ofndr_num", _L), ("base_cstdy_lvl_cd", _L), ("clfn_cstdy_title", _S),
        ("effective_date", _D), ("end_dt", _D), ("furlgh_elgb_dt", _D),
    ),
    # disciplinary cases
    "dcpln_case": _struct(
        ("dcpln_case_id", _L), ("ofndr_num", _L), ("filing_dt", _D), ("infrctn_cd", _S),
        ("case_narr", _S), ("updt_ts", _TS),
    ),
    # work assignments with their slot's location and title
    "wrk_prog_assign": _struct(
        ("ofndr_num", _L), ("wrk_slot_id", _L), ("wrk_prog_strt_dt", _D), ("end_dt", _D),
        ("scrn_dt", _D), ("scrn_dcsn_cd", _S), ("exit_typ_cd", _S), ("updt_usr_id", _S),
        ("updt_dt", _D), ("max_hr_wk", _I), ("dtl_cmt", _S), ("adhoc_pay_rate", _M),
        ("wrk_loc_desc", _S), ("job_title_cd", _L), ("job_title_desc", _S), ("pay_rate", _M),
    ),
}

# Tables that the roster report is built from, landed and checked together.
SOURCE_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Bed register: the beds as they are now, without dates
SCHEMAS["dio_bed"] = _struct(("bed_id", _L), ("body_loc_cd", _L), ("bed_cpcty", _I))

# Names and aliases of people
SCHEMAS["ofndr_name"] = _struct(("name_id", _L), ("ofndr_num", _L), ("last_name", _S), ("first_name", _S), ("mid_name", _S))

# History tables and their (start, end) columns; end is exclusive and NULL means open.
HISTORY_PERIODS: dict[str, tuple[str, str]] = {
    "ofndr_loc_hist": ("assgn_dt", "end_dt"),
    "ofndr_lgl_stat": ("stat_beg_dt", "stat_end_dt"),
    "ad_seg_typ": ("begin_dt", "end_dt"),
    "dio_ofndr_bed": ("strt_dt", "end_dt"),
    "ofndr_clfn": ("effective_date", "end_dt"),
    "wrk_prog_assign": ("wrk_prog_strt_dt", "end_dt"),
}

PERSON_KEY = "ofndr_num"

# Column order of the roster report.
REPORT_COLUMNS: tuple[str, ...] = (
    "ofndr_num", "age", "lgl_stat_cd", "race_type", "sex", "dob", "assgn_dt", "body_loc_desc",
    "release", "ad_seg", "bed_assign", "parole_date", "furlough_date", "custody_level",
    "writeups", "writeups_month", "employed",
)

REPORT_SCHEMA = T.StructType([
    T.StructField("ofndr_num", _L), T.StructField("age", _I), T.StructField("lgl_stat_cd", _S),
    T.StructField("race_type", _S), T.StructField("sex", _S), T.StructField("dob", _D),
    T.StructField("assgn_dt", _D), T.StructField("body_loc_desc", _S), T.StructField("release", _D),
    T.StructField("ad_seg", _S), T.StructField("bed_assign", _S), T.StructField("parole_date", _D),
    T.StructField("furlough_date", _D), T.StructField("custody_level", _S),
    T.StructField("writeups", _L), T.StructField("writeups_month", _L), T.StructField("employed", _S),
])
