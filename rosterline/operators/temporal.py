"""Point-in-time operators over effective-dated history tables.

A history row covers the half-open interval ``[start, end)``; a NULL end means
the row is still open and is closed at ``today`` (T), the database's current
date. A row is *active* on the report date D when ``start <= D`` and its closed
end is after D.

The active test is written as ``start <= D AND (end > D OR end IS NULL)`` with
``T > D`` folded in Python, so the whole predicate reaches the Parquet scan as
pushed filters; ``coalesce(end, T) > D`` would not be pushed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def close_open_intervals(end: Column | str, today: dt.date) -> Column:
    """The end date with a NULL (open) end replaced by ``today``."""
    return F.coalesce(_c(end), F.lit(today))


def is_active(start: Column | str, end: Column | str, report_date: dt.date, today: dt.date) -> Column:
    """True for rows in force on ``report_date``: start inclusive, end exclusive, open rows end at ``today``."""
    s, e, d = _c(start), _c(end), F.lit(report_date)
    # Never NULL for a known start, so that the condition can also be compared or counted.
    ends_later = ((e > d) | e.isNull()) if today > report_date else (e.isNotNull() & (e > d))
    return (s <= d) & ends_later


def active_as_of(df: DataFrame, start: str, end: str, report_date: dt.date, today: dt.date) -> DataFrame:
    """Rows of a history table in force on ``report_date``."""
    return df.where(is_active(start, end, report_date, today))


def is_active_at(start: Column | str, end: Column | str, on: Column | str, today: dt.date) -> Column:
    """The active test against a per-row date column (``on`` varies by row)."""
    s, e, d = _c(start), _c(end), _c(on)
    return (s <= d) & ((e > d) | (e.isNull() & (F.lit(today) > d)))


def join_as_of(left: DataFrame, history: DataFrame, key: str | Sequence[str], start: str, end: str,
               report_date: dt.date, today: dt.date, how: str = "left") -> DataFrame:
    """Point-in-time join: every history row active on the report date, matched by key.

    The history side is filtered before the join so the filter is pushed to its
    scan; overlapping active rows all match.
    """
    return left.join(active_as_of(history, start, end, report_date, today), key, how)


def events_since(anchors: DataFrame, events: DataFrame, key: str, anchor_dt: str, event_dt: str,
                 report_date: dt.date, how: str = "inner") -> DataFrame:
    """Pairs of an anchor row and the events of the same key from its own date through the report date.

    An equi-join on ``key`` with a range condition; events after the report date
    are filtered before the join.
    """
    ev = events.where(F.col(event_dt) <= F.lit(report_date)).withColumnRenamed(key, "_event_key")
    cond = (F.col(key) == F.col("_event_key")) & (F.col(event_dt) >= F.col(anchor_dt))
    return anchors.join(ev, cond, how).drop("_event_key")


def flag_month_to_date(col: Column | str, report_date: dt.date) -> Column:
    """True for dates from the first of the report date's month through the report date."""
    c = _c(col)
    return (c >= F.lit(report_date.replace(day=1))) & (c <= F.lit(report_date))


def filter_dates(df: DataFrame, col: str, after: dt.date | None = None, through: dt.date | None = None,
                 ) -> DataFrame:
    """Keep rows with ``after < col <= through`` (either bound optional)."""
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col(col) > F.lit(after))
    if through is not None:
        cond = cond & (F.col(col) <= F.lit(through))
    return df.where(cond)


def months_covered(start: Column | str, end_exclusive: Column | str) -> Column:
    """Array of month starts of every month overlapping ``[start, end_exclusive)``.

    Used to bucket intervals by month so that interval joins become equi-joins on
    (key, month); the array length is the interval's length in months.
    """
    s, e = _c(start), _c(end_exclusive)
    last = F.date_sub(e, 1)
    return F.when(e > s, F.sequence(F.trunc(s, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH")))


def month_ends_covered(start: Column | str, end_exclusive: Column | str, first: dt.date, last: dt.date,
                       ) -> Column:
    """Array of month-end dates D in ``[first, last]`` with ``start <= D < end_exclusive``."""
    s, e = _c(start), _c(end_exclusive)
    lo = F.greatest(F.last_day(s), F.lit(first))
    hi = F.least(F.date_sub(F.trunc(e, "month"), 1), F.lit(last))
    months = F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("INTERVAL 1 MONTH"))
    return F.when(lo <= hi, F.transform(months, lambda m: F.last_day(m)))
