"""DuckDB reference SQL for the packaged queries.

Each ``sql/<query>.sql`` file states independently what a packaged query
returns, over the source tables registered as views under their own names.
Files starting with ``_`` are shared CTE fragments, pulled in through
``{population_ctes}`` (the recoded roster), ``{population_ctes_previous}`` (the
same for the earlier comparison date), ``{report_ctes}`` (the enrichments and the
report), ``{facility_ctes}`` (facility labels) and ``{repaired_ctes}`` (histories
without overlaps). ``{report_date}``, ``{today}`` and the other placeholders are
filled with the packaged defaults, so the SQL and the Spark query answer the
same question; a file may override a value with a ``-- param: name = value`` line.
"""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

from rosterline.functions.dates import DEFAULT_REPORT_DATE, DEFAULT_TODAY

SQL_DIR = Path(__file__).with_name("sql")

# Values of the packaged queries' parameters, as SQL literals.
PARAMETERS = {
    "report_date": f"DATE '{DEFAULT_REPORT_DATE.isoformat()}'",
    "today": f"DATE '{DEFAULT_TODAY.isoformat()}'",
    "month_start": f"DATE '{DEFAULT_REPORT_DATE.replace(day=1).isoformat()}'",
    "previous_date": "DATE '2026-05-31'",
    "previous_month_start": "DATE '2026-05-01'",
    "first_month_end": "DATE '2026-01-31'",
    "last_month_end": "DATE '2026-06-30'",
    "known_at": f"TIMESTAMPTZ '{(DEFAULT_REPORT_DATE + dt.timedelta(days=1)).isoformat()} 00:00:00+00'",
    "stays": "ofndr_loc_hist",
}

_PARAM_LINE = re.compile(r"^--\s*param:\s*(\w+)\s*=\s*(.+?)\s*$", re.MULTILINE)


def _fragment(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


# Month ends of the packaged multi-month queries.
BACKFILL_MONTHS = ("2026-01-31", "2026-02-28", "2026-03-31", "2026-04-30", "2026-05-31", "2026-06-30")


def _monthly_reports() -> str:
    """One report query per month end of ``BACKFILL_MONTHS``, each with its own D, joined by UNION ALL."""
    parts = []
    for day in BACKFILL_MONTHS:
        one = reference_sql("roster_report", report_date=f"DATE '{day}'", month_start=f"DATE '{day[:8]}01'")
        parts.append(f"SELECT DATE '{day}' AS report_date, * FROM (\n{one}\n)")
    return "\nUNION ALL\n".join(parts)


def _monthly_status_mix() -> str:
    """Per month end of ``BACKFILL_MONTHS``: the roster's people per facility and legal status label."""
    parts = []
    for day in BACKFILL_MONTHS:
        one = reference_sql("_status_mix_one_month", report_date=f"DATE '{day}'")
        parts.append(f"SELECT DATE '{day}' AS report_date, * FROM (\n{one}\n)")
    return "\nUNION ALL\n".join(parts)


def reference_sql(name: str, **params: str) -> str:
    """The SQL of one query with fragments included and parameters filled in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    if "{monthly_reports}" in text:
        text = text.replace("{monthly_reports}", _monthly_reports())
    if "{monthly_status_mix}" in text:
        text = text.replace("{monthly_status_mix}", _monthly_status_mix())
    if "{previous_report}" in text:
        text = text.replace("{current_report}", reference_sql("roster_report")).replace("{previous_report}", reference_sql(
            "roster_report", report_date=PARAMETERS["previous_date"], month_start=PARAMETERS["previous_month_start"]))
    values = {**PARAMETERS, **dict(_PARAM_LINE.findall(text)), **params}
    text = _PARAM_LINE.sub("", text)
    previous = _fragment("_population_ctes").replace("{report_date}", "{previous_date}").replace(
        "{month_start}", "{previous_month_start}")
    text = (text.replace("{population_ctes_previous}", previous)
            .replace("{population_ctes}", _fragment("_population_ctes"))
            .replace("{report_ctes}", _fragment("_report_ctes"))
            .replace("{facility_ctes}", _fragment("_facility_ctes"))
            .replace("{repaired_ctes}", _fragment("_repaired_ctes")))
    for _ in range(2):
        for k, v in values.items():
            text = text.replace("{" + k + "}", v)
    return text


def reference_queries() -> dict[str, str]:
    """Query name to reference SQL, for every query that has one."""
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
