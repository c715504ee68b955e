"""People registered under several numbers, on names and dates made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from rosterline.operators import relational
from rosterline.operators.components import lowest_reachable
from rosterline.plans import people as P
from tests.test_histories import table

BORN = dt.date(1980, 5, 1)


def groups(spark, people):
    """(person, kept, size) for people given as (number, last name, first name, birth date)."""
    tables = {"ofndr_name": table(spark, "ofndr_name", *[(i, n, last, first) for i, (n, last, first, _) in enumerate(people)]),
              "ofndr_dob": table(spark, "ofndr_dob", *[(i, n, born) for i, (n, _, _, born) in enumerate(people)])}
    return sorted(map(tuple, P.duplicate_people(tables).collect()))


@pytest.mark.parametrize(("other", "same"), [
    (("SMITH", "ANN"), True), (("smith", "Ann"), True), (("SM ITH-", "A'NN"), True), (("SMÍTH", "ANN"), True),
    (("SMYTH", "ANN"), True), (("SMIT", "ANN"), True), (("SMITHE", "ANN"), True), (("SMITH", "ANNE"), True),
    (("SMYTH", "ANNE"), False), (("SMTIH", "ANN"), False), (("MITHS", "ANN"), False), (("SMITHA", "NN"), False),
    (("ANN", "SMITH"), False), (("SMITH", None), False), (("SMITH", "--"), False)])
def test_names_match_but_for_one_letter(spark, other, same):
    got = groups(spark, [(2, "SMITH", "ANN", BORN), (1, *other, BORN), (1, *other, BORN)])
    assert got == ([(1, 1, 2), (2, 1, 2)] if same else [])


def test_birth_dates_must_be_known_and_shared(spark):
    assert groups(spark, [(1, "LEE", "BO", None), (2, "LEE", "BO", None), (3, "LEE", "BO", dt.date(1900, 1, 1)),
                          (4, "LEE", "BO", dt.date(1900, 1, 1)), (5, "LEE", "BO", BORN)]) == []


def test_matches_carry_over_and_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    people = [(n, "".join(rng.choices("AB", k=rng.randint(1, 5))), rng.choice(["C", "CD", "DD"]), BORN + dt.timedelta(rng.randint(0, 3)))
              for n in range(40)]

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
        return row[-1]

    group = {p[0]: {p[0]} for p in people}
    for a, b in itertools.combinations(people, 2):
        if a[3] == b[3] and distance(a[1], b[1]) + distance(a[2], b[2]) <= 1:
            joined = group[a[0]] | group[b[0]]
            group.update(dict.fromkeys(joined, joined))
    assert groups(spark, people) == [(n, min(g), len(g)) for n, g in sorted(group.items()) if len(g) > 1]


def test_a_long_chain_is_one_group(spark):
    chain = [(n, g) for n in range(60) for g in (n, n + 1)]
    got = lowest_reachable(spark.createDataFrame([*chain, (99, 99)], "n long, g long"), "n", "g").collect()
    assert sorted(map(tuple, got)) == [*[(n, 0) for n in range(60)], (99, 99)]


def test_records_move_to_the_kept_number(spark, tmp_path):
    tables = {
        "ofndr": table(spark, "ofndr", (2, "W", "M"), (3, "B", "F"), (7, "A", "M")),
        "ofndr_name": table(spark, "ofndr_name", (1, 1, "LEE", "BO"), (2, 2, "LEE", "BO"), (3, 3, "LEE", "BOB"), (7, 7, "RAY", "AL")),
        "ofndr_dob": table(spark, "ofndr_dob", *[(n, n, BORN) for n in (1, 2, 3, 7)]),
        "prsn_rlse": table(spark, "prsn_rlse", (2, BORN), (3, BORN), (3, BORN), (7, BORN)),
    }
    assert P.merge_duplicate_people(spark, tables, str(tmp_path)).count() == 3

    def written(name):
        return sorted(tuple(r)[:2] for r in spark.read.parquet(f"{tmp_path}/{name}").collect())

    assert written("ofndr") == [(1, "W"), (7, "A")]  # number 1 has no row of its own, so it takes that of the next
    assert written("prsn_rlse") == [(1, BORN)] * 3 + [(7, BORN)]
    assert written("ofndr_name") == [(1, 1), (2, 1), (3, 1), (7, 7)]


def test_more_names_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_A_TASK", 10)
    names = spark.createDataFrame([(n, "SMITH", "ANN", BORN) for n in range(200)], f"{P.K} long, last string, first string, dob date")
    assert P._alike(names, "last", "first").rdd.getNumPartitions() == 20
