"""Releases to researchers, on people made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from rosterline.plans.research import research_release, without_rare_traits
from tests.test_histories import day, stays, table

SECRET = b"made up for the test"


def release(spark, men, women, secret=SECRET, k=3):
    everyone = range(men + women)
    tables = {
        "ofndr": table(spark, "ofndr", *[(n, "W", "M" if n < men else "F") for n in everyone]),
        "ofndr_dob": table(spark, "ofndr_dob", *[(n, n, day(0).replace(year=1985), "D") for n in everyone]),
        "ofndr_loc_hist": stays(spark, *[(n, 1, n, None) for n in everyone], *[(n, 2, n + 5, n + 9) for n in everyone], (999, 1, 0, 1)),
        "ofndr_lgl_stat": table(spark, "ofndr_lgl_stat", *[(n, "C", day(n), None) for n in everyone]),
        "ofndr_clfn": table(spark, "ofndr_clfn"),
    }
    return research_release(tables, secret, k).collect()


def test_histories_stay_whole_under_new_keys_and_dates(spark):
    rows = release(spark, 4, 3)
    people = defaultdict(list)
    for r in rows:
        people[r.person_key].append(r)
    assert len(rows) == 21 and len(people) == 7
    for own in people.values():
        (a, b), (c,) = (sorted((r for r in own if r.source == s), key=lambda r: r.code) for s in ("location", "legal_status"))
        assert (b.start_dt - a.start_dt).days == 5 and (b.end_dt - b.start_dt).days == 4 and a.end_dt is None
        assert c.start_dt == a.start_dt and abs((a.start_dt - day(0)).days) <= 180 + 7
        assert len({(r.sex, r.race_type, r.birth_decade) for r in own}) == 1 and a.birth_decade == 1980
    assert rows == release(spark, 4, 3)

    def unlinked(rows):
        return Counter((r.source, r.code, r.sex, r.race_type, r.birth_decade) for r in rows)

    other = release(spark, 4, 3, b"another")
    assert unlinked(other) == unlinked(rows) and not {r.person_key for r in other} & set(people)
    with pytest.raises(ValueError):
        release(spark, 1, 1, b"")


def test_few_people_with_rare_traits_are_left_out(spark):
    rows = release(spark, 4, 2)
    assert len({r.person_key for r in rows}) == 4 and all(r.sex is not None for r in rows)


def test_rare_traits_are_blanked_where_that_hides_people(spark):
    people = [*[(n, "M", "White", 1980) for n in range(5)], *[(n, "F", "White", None) for n in (5, 6)], (7, "F", "White", 1990)]
    got = without_rare_traits(spark.createDataFrame(people, "ofndr_num long, sex string, race_type string, birth_decade int"), 3)
    assert sorted(map(tuple, got.collect())) == [*people[:5], *[(n, None, None, None) for n in (5, 6, 7)]]
