"""The roster report from the records system's own table layout.

The database keeps apart what an extract holds joined: people's names and
their birth dates, segregation periods and their type changes, beds and their
assignments, and the texts behind codes. ``report_tables`` joins such tables to
those that the report reads.

A code may have had several descriptions over time. Each is a row of its own
in the code's table, told apart by a version; what refers to the code says which.
A description may also stand under a missing code, so NULL codes match.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame

from rosterline.operators.relational import chain_join
from rosterline.plans import report as R
from rosterline.schemas import SCHEMAS

# Report table: the table that it is built on, and the chain of tables that complete it with the columns to join them on.
LAYOUT: dict[str, tuple[str, list[tuple[str, list[str]]]]] = {
    "ofndr_dob": ("ofndr_dob", [("ofndr_name", ["name_id", "name_ver"])]),
    "ad_seg_typ": ("ad_seg_typ", [("ad_seg", ["ad_seg_id", "ad_seg_ver"]), ("ad_seg_typ_cd", ["ad_seg_typ_cd", "typ_ver"])]),
    "dio_ofndr_bed": ("dio_ofndr_bed", [("dio_bed", ["bed_id", "bed_ver"])]),
    "parole_elig_dt": ("parole_elig_dt", [("parole_elig_tracking", ["parole_elig_tracking_id", "tracking_ver"])]),
    "ofndr_clfn": ("ofndr_clfn", [("clfn_cstdy_lvl_cd", ["base_cstdy_lvl_cd", "lvl_ver"])]),
    "wrk_prog_assign": ("wrk_prog_assign", [("wrk_assign_slot", ["wrk_slot_id", "slot_ver"]), ("pos_loc_cd", ["pos_loc_cd", "pos_ver"]),
                                            ("job_title", ["job_title_cd", "title_ver"])]),
}
# Tables that are the same in both layouts.
UNCHANGED = ("ofndr", "body_loc_cd", "ofndr_loc_hist", "ofndr_lgl_stat", "prsn_rlse", "dcpln_case")
# Rows that count without a description: furlough dates stand on classifications of any level.
OPTIONAL = ("ofndr_clfn",)


def report_tables(source: Mapping[str, DataFrame], unmatched: bool = False) -> dict[str, DataFrame]:
    """The report's tables, joined from those of the source layout.

    Rows whose code has no description drop out where the report would pass them
    over anyway; with ``unmatched`` all rows stay, their descriptions being NULL.
    """
    out = {name: source[name] for name in UNCHANGED}
    for name, (base, links) in LAYOUT.items():
        how = "left" if unmatched or name in OPTIONAL else "inner"
        joined = chain_join(source[base], [(source[other], on) for other, on in links], how, match_nulls=True)
        out[name] = joined.select(*SCHEMAS[name].names)
    return out


def roster_report(source: Mapping[str, DataFrame], report_date: dt.date, today: dt.date) -> DataFrame:
    """The roster report for D, read from tables in the source layout only."""
    return R.roster_report(report_tables(source), report_date, today)
