"""People registered under several numbers: finding them, and bringing their records together.

Two people match when they share a birth date and a name, but for at most one
letter added, missing or different. So either their last or their first names are
equal. No two people are ever compared. The other part of a name goes to groups
that only matching ones can share: one for every letter replaced by a gap (names
that differ in that letter at most), and one for the name itself, where names
that have one letter more meet it.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterline.operators.components import lowest_reachable
from rosterline.operators.relational import deal
from rosterline.schemas import PERSON_KEY
from rosterline.sources.fs import assert_replaceable, materialize

K = PERSON_KEY
# Entered where a birth date is not known.
PLACEHOLDER_BIRTH_DATE = dt.date(1900, 1, 1)


@F.pandas_udf(T.StringType())
def letters(names: pd.Series) -> pd.Series:
    """The letters of a name in upper case, without accents or anything between them; NULL if there are none."""
    def plain(name: str | None) -> str | None:
        return "".join(filter(str.isalpha, unicodedata.normalize("NFD", name).upper())) or None if name else None

    return names.map(plain)


def _groups(name: Column) -> Column:
    """The groups of a name: (name with at most one letter left out or replaced by a gap, whether it can stand for itself)."""
    def changed(gap: str, itself: bool) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.struct(
            F.concat(F.substring(name, F.lit(1), i - 1), F.lit(gap), F.substring(name, i + 1, F.length(name))).alias("name"),
            F.lit(itself).alias("itself")))

    return F.concat(F.array(F.struct(name.alias("name"), F.lit(True).alias("itself"))), changed("_", True), changed("", False))


def _alike(names: DataFrame, same: str, other: str) -> DataFrame:
    """(person, place, itself) for names that share the birth date and the ``same`` part with another person's."""
    names = deal(names, ["dob", same], names.count())
    crowded = names.groupBy("dob", same).agg(F.min(K).alias("a"), F.max(K).alias("b")).where("a < b").select("dob", same)
    return names.join(crowded, ["dob", same]).select(K, "dob", same, F.inline(_groups(F.col(other)))).select(
        K, F.struct("dob", F.lit(same).alias("part"), F.col(same).alias("same"), "name").alias("place"), "itself")


def duplicate_people(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(person, kept_num, group_size) for everyone registered under two or more numbers; the lowest number is kept.

    Any name and any birth date of a person may serve. Names without a letter in
    either part and unknown birth dates match nothing. Matches carry over.
    """
    born = tables["ofndr_dob"].where(F.col("dob") != F.lit(PLACEHOLDER_BIRTH_DATE)).select(K, "dob").distinct()
    names = tables["ofndr_name"].select(K, letters("last_name").alias("last"), letters("first_name").alias("first")).dropna().distinct()
    names = materialize(names.join(born, K))
    each = materialize(_alike(names, "last", "first").unionByName(_alike(names, "first", "last")))
    each = deal(each, "place", each.count())
    # In a group that nobody's name stands for itself, names that lack different letters meet without matching.
    shared = each.groupBy("place").agg(F.min(K).alias("a"), F.max(K).alias("b"), F.max("itself").alias("real")).where("real AND a < b")
    members = each.join(shared.select("place"), "place").select(K, "place")
    kept = lowest_reachable(members, K, "place").withColumnRenamed("lowest", "kept_num")
    sizes = kept.groupBy("kept_num").agg(F.count("*").alias("group_size"))
    return kept.join(sizes, "kept_num").select(K, "kept_num", "group_size")


def with_kept_numbers(table: DataFrame, merged: DataFrame) -> DataFrame:
    """The table's rows under the kept numbers, in its own columns."""
    new = merged.select(K, "kept_num")
    return table.join(new, K, "left").withColumn(K, F.coalesce("kept_num", K)).select(table.columns)


def one_row_per_person(people: DataFrame, merged: DataFrame) -> DataFrame:
    """The person table with one row for each merged person: that of the lowest number that has one."""
    first = people.join(merged.select(K, "kept_num"), K).groupBy("kept_num").agg(F.min_by(F.struct(*people.columns), K).alias("row"))
    others = people.join(merged, K, "left_anti")
    return others.unionByName(first.select("row.*", "kept_num").withColumn(K, F.col("kept_num")).select(people.columns))


def merge_duplicate_people(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write every table of people anew under ``root``, with kept numbers in place of merged ones.

    Returns who was merged, as written to ``root``/merged_people. Running again
    replaces the tables; the given ones stay as they are.
    """
    root = root.rstrip("/")

    def write(name: str, df: DataFrame) -> DataFrame:
        assert_replaceable(spark, f"{root}/{name}")
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    merged = write("merged_people", duplicate_people(tables))
    for name, table in tables.items():
        write(name, one_row_per_person(table, merged) if name == "ofndr" else with_kept_numbers(table, merged))
    return merged
