"""Date helpers: report-date resolution, period labels and age in completed years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str

# Extract date of the packaged source tables (their load times stop on this day)
# and the report date the packaged queries use unless told otherwise.
DEFAULT_TODAY = dt.date(2026, 12, 1)
DEFAULT_REPORT_DATE = dt.date(2026, 6, 30)


def as_date(value: DateLike) -> dt.date:
    """A ``date`` from a date, or from text in ``y-m-d`` or ``y/m/d`` form."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip().replace("/", "-")
    return dt.date.fromisoformat("-".join(p.zfill(2) for p in text.split("-")))


def last_day_before_month(day: dt.date) -> dt.date:
    """Last day of the month before ``day``'s month: the default report date."""
    return day.replace(day=1) - dt.timedelta(days=1)


def month_end(year: int, month: int) -> dt.date:
    nxt = dt.date(year + month // 12, month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def month_ends(first: DateLike, last: DateLike) -> list[dt.date]:
    """Month-end dates of every month from ``first``'s month through ``last``'s month."""
    a, b = as_date(first), as_date(last)
    out, y, m = [], a.year, a.month
    while (y, m) <= (b.year, b.month):
        out.append(month_end(y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def resolve_dates(report_date: DateLike | None, today: DateLike | None) -> tuple[dt.date, dt.date]:
    """Pin (D, T) once per report: T defaults to the clock, D to the month end before T."""
    t = as_date(today) if today is not None else dt.date.today()
    d = as_date(report_date) if report_date is not None else last_day_before_month(t)
    return d, t


# Column forms ---------------------------------------------------------------


def previous_month_end(col: Column | str) -> Column:
    """Last day of the previous month for each date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_sub(F.trunc(c, "month"), 1)


def parse_report_date(col: Column | str) -> Column:
    """Text to date, accepting ``y-m-d`` and ``y/m/d``; anything else is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.try_to_date(c, "y-M-d"), F.try_to_date(c, "y/M/d"))


def month_start(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def period_label(col: Column | str) -> Column:
    """'June 2026': English month name and four-digit year."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "MMMM yyyy")


def folder_label(col: Column | str) -> Column:
    """'June-2026': the export folder of a report date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "MMMM-yyyy")


def day_label(col: Column | str) -> Column:
    """'June30': month name and unpadded day, the file-stem suffix of an export."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "MMMMd")


def period_labels(col: Column | str) -> dict[str, Column]:
    """Calendar parts and the report's labels of a date: year, month, day, month name, month start,
    'March 2022', 'March 31, 2022' and '3/31/2022'."""
    c = F.col(col) if isinstance(col, str) else col
    return {
        "year": F.year(c), "month": F.month(c), "day": F.dayofmonth(c),
        "month_name": F.date_format(c, "MMMM"), "month_start": F.trunc(c, "month"),
        "period": period_label(c), "long_date": F.date_format(c, "MMMM d, yyyy"),
        "short_date": F.date_format(c, "M/d/yyyy"),
    }


def age_in_years(dob: Column | str, on: Column | dt.date) -> Column:
    """Completed years from ``dob`` to ``on``, truncated toward zero (negative before birth).

    ``months_between`` treats two month-ends as whole months, so a 29 February
    birthday is reached on 28 February in common years.
    """
    b = F.col(dob) if isinstance(dob, str) else dob
    d = on if isinstance(on, Column) else F.lit(on)
    return (F.months_between(d, b) / 12).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
