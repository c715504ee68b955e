"""The archive of extracts gives every extract back, and grows only by what changed."""

from __future__ import annotations

from collections import Counter

import pytest

from rosterline.operators import relational
from rosterline.sources import archive as A
from tests.test_histories import day


@pytest.fixture
def extract(spark):
    def make(*rows):
        return spark.createDataFrame(list(rows), "k long, v string")

    return make


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_every_extract_comes_back(spark, extract, tmp_path, monkeypatch):
    monkeypatch.setattr(A, "COPIES_AT_ONCE", 2)
    root = str(tmp_path / "archive")
    given = {day(0): [(1, "a"), (1, "a"), (2, None)], day(1): [(1, "a"), (2, None), (None, None)], day(2): [], day(3): [(2, None)] * 5,
             day(4): [(2, None)] * 5}
    extracts = {d: extract(*rows) for d, rows in given.items()}
    schema = extracts[day(0)].schema
    whole = bag(A.archive_extracts(spark, extracts.items(), root, schema))
    assert whole == Counter([(1, "a", 2, day(0), day(1)), (1, "a", 1, day(1), day(2)), (2, None, 1, day(0), day(2)),
                             (None, None, 1, day(1), day(2)), (2, None, 5, day(3), None)])
    for d, rows in given.items():
        assert bag(A.restore_extract(spark, root, schema, d)) == Counter(rows)
    assert spark.read.parquet(f"{root}/from_dt={day(4)}").count() == 0  # nothing changed, so nothing is stored

    A.load_extract(spark, extracts[day(4)], root, day(4))
    assert bag(A.archive_extracts(spark, extracts.items(), root, schema)) == whole
    with pytest.raises(ValueError):
        A.load_extract(spark, extracts[day(3)], root, day(3))
    with pytest.raises(ValueError):
        A.restore_extract(spark, root, schema, day(9))


def test_an_archive_without_extracts_is_empty(spark, extract, tmp_path):
    assert A.archive_extracts(spark, [], str(tmp_path / "none"), extract().schema).count() == 0


def test_longer_extracts_go_to_more_tasks(spark, extract, tmp_path, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_A_TASK", 10)
    rows, root = extract(*[(n, "a") for n in range(200)]), str(tmp_path / "archive")
    assert A._changed(A._changes(spark, root, rows.schema, []), rows).rdd.getNumPartitions() == 20
    A.load_extract(spark, rows, root, day(0))
    assert A.archive(spark, root, rows.schema).rdd.getNumPartitions() == 20
