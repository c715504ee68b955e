"""Outbreak tracing against a walk through the days, person by person."""

from __future__ import annotations

import datetime as dt

from rosterline.plans.outbreak import trace_outbreak
from rosterline.sources.io import load_tables
from tests.test_histories import day, table


def walk(tables, first, last, index=None):
    places = {}
    for b in tables["dio_bed"].collect():
        places.setdefault(b.bed_id, set()).add(b.body_loc_cd)
    held = set()
    for r in tables["dio_ofndr_bed"].collect():
        for place in places.get(r.bed_id, {None}):
            unit = ("bed", r.bed_id) if place is None or r.p_house_sctn_name is None else (place, r.p_house_sctn_name.strip(" "))
            held.add((r.ofndr_num, unit, r.strt_dt, r.end_dt or dt.date.max))
    on_first = [p for p, _, s, e in held if s <= first < e]
    index = index if index is not None else [min(on_first)] if on_first else []
    traced = {p: (first, None) for p in index}
    today = first
    while today <= last:
        here = [(p, u) for p, u, s, e in held if s <= today < e]
        lowest = {}
        for p, u in here:
            if p in traced:
                lowest[u] = min(p, lowest.get(u, p))
        for p, u in here:
            if u in lowest and (p not in traced or traced[p][0] == today and traced[p][1] is not None):
                traced[p] = (today, min(lowest[u], traced.get(p, (0, lowest[u]))[1]))
        today += dt.timedelta(1)
    return sorted((p, *x) for p, x in traced.items())


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_exposure_passes_on_from_the_next_day(spark):
    beds = table(spark, "dio_bed", (1, 10), (2, 10), (3, 10), (4, None))
    held = table(spark, "dio_ofndr_bed", *[(p, b, day(s), day(e), unit) for p, b, s, e, unit in [
        (5, 1, 0, 3, "A "), (6, 2, 1, None, "A"), (6, 2, 1, None, "A"), (7, 3, 1, 2, "A"), (7, 3, 2, 9, "B"), (8, 3, 2, 3, "B"), (8, 3, 3, 9, "B"),
        (9, 4, 0, 9, "B"), (3, 4, 5, 5, "B"), (4, 99, 1, 9, None), (2, 1, 7, None, "A")]])
    tables = {"dio_ofndr_bed": held, "dio_bed": beds}
    got = rows(trace_outbreak(tables, day(0), day(8), [5]))
    assert got == [(2, day(7), 6), (5, day(0), None), (6, day(1), 5), (7, day(1), 5), (8, day(2), 7)]
    assert got == walk(tables, day(0), day(8), [5])
    assert rows(trace_outbreak(tables, day(0), day(6), [5])) == got[1:]  # a later end only adds people
    assert rows(trace_outbreak(tables, day(0), day(0), [77])) == [(77, day(0), None)]
    assert rows(trace_outbreak({k: t.limit(0) for k, t in tables.items()}, day(0), day(8))) == []


def test_equals_a_walk_through_the_days(spark, small, odd):
    for location in (small, odd):
        tables = load_tables(spark, location, ("dio_ofndr_bed", "dio_bed"))
        first, last = dt.date(2026, 6, 1), dt.date(2026, 6, 30)
        got = rows(trace_outbreak(tables, first, last))
        assert got == walk(tables, first, last) and len(got) > 1
