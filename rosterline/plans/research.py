"""Custody histories for researchers, without what would tell who a person is.

Numbers become keyed digests, all dates of a person move by the same secret
number of days, and traits that too few people share are blanked.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rosterline.functions import labels as L
from rosterline.operators.relational import cohort_of, null_safe_join, restrict_to_cohort
from rosterline.plans import report as R
from rosterline.plans.analytics import person_history_timeline
from rosterline.schemas import PERSON_KEY
from rosterline.sources.fs import materialize

K = PERSON_KEY
SOURCES = ("location", "legal_status", "custody")
TRAITS = ("sex", "race_type", "birth_decade")
MOST_DAYS = 180


def disguise(person: Column, secret: bytes) -> Column:
    """(person_key, days) of a person: a digest and a shift from -180 to 180 days, both only computable with the secret.

    A Python function, since a built-in one would show the secret in the query plan and in Spark's event log.
    """
    @F.pandas_udf("person_key string, days int")
    def keyed(people: pd.Series) -> pd.DataFrame:
        def digest(use: str, n: int) -> bytes:
            return hmac.digest(secret, f"{use}:{n}".encode(), hashlib.sha256)

        return pd.DataFrame({
            "person_key": [digest("person", n).hex() for n in people],
            "days": [int.from_bytes(digest("days", n)) % (2 * MOST_DAYS + 1) - MOST_DAYS for n in people]})

    return keyed(person)


def without_rare_traits(people: DataFrame, k: int) -> DataFrame:
    """Blank the traits of people who share them with fewer than ``k`` people, themselves included.

    If fewer than ``k`` people are blanked in all, they would stand out as such and are left out.
    """
    # labels and decades are few, so this is a small table whatever the number of people
    shared = people.groupBy(*TRAITS).agg(F.count("*").alias("n"))
    rare = F.col("n") < k
    blanked = F.sum(F.when(rare, F.col("n")).otherwise(0)).over(W.partitionBy())
    marked = shared.select(*TRAITS, rare.alias("rare"), (rare & (blanked < k)).alias("left_out"))
    return null_safe_join(people, marked, TRAITS).where("NOT left_out").select(
        K, *[F.when(~F.col("rare"), F.col(t)).alias(t) for t in TRAITS])


def research_release(tables: Mapping[str, DataFrame], secret: bytes, k: int = 11) -> DataFrame:
    """The location, legal status and custody periods of all registered people, fit to be given to researchers.

    The same secret gives the same release, so that later releases can be linked; another changes only keys and dates.
    """
    if not secret:
        raise ValueError("a release needs a secret")
    periods = restrict_to_cohort(person_history_timeline(tables).where(F.col("source").isin(*SOURCES)), tables["ofndr"])
    born = R.best_birth_date(tables).select(K, (F.floor(F.year("dob") / 10) * 10).cast("int").alias("birth_decade"))
    labelled = tables["ofndr"].groupBy(K).agg(F.min(F.struct(
        L.sex_label("sex").alias("sex"), L.race_group("race_cd").alias("race_type"))).alias("l")).select(K, "l.*")
    people = materialize(restrict_to_cohort(labelled, cohort_of(periods)).join(born, K, "left"))
    disguised = without_rare_traits(people, k).withColumn("as", disguise(F.col(K), secret))
    moved = [F.date_add(c, F.col("as.days")).alias(c) for c in ("start_dt", "end_dt")]
    # in the order of their keys, as the order of their numbers would tell something about these
    return periods.join(disguised, K).select("as.person_key", "source", *moved, "code", *TRAITS).repartition(
        "person_key").sortWithinPartitions("person_key", "source", "start_dt", "end_dt", "code")
