"""Tracing an outbreak through the housing units.

Who exposes whom depends on who was exposed before, so the answer is found in
rounds: each works out everyone's first day of contact from what is known of
who is contagious since when, until no date moves. A round adds one link to the
chains of infection. Contagious people are first reduced to one per unit and
day, so no two people are ever paired.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.labels import trim_text
from rosterline.schemas import PERSON_KEY
from rosterline.sources.fs import materialize

K = PERSON_KEY


def unit_stays(tables: Mapping[str, DataFrame], first: dt.date, last: dt.date) -> DataFrame:
    """(person, unit, since, until) from ``first`` to ``last``, both days included.

    A unit is a section of a facility; a bed whose facility or section is not known is a unit of its own.
    """
    held = tables["dio_ofndr_bed"].where((F.col("strt_dt") <= F.lit(last)) & (F.col("end_dt").isNull() | (
        (F.col("end_dt") > F.lit(first)) & (F.col("end_dt") > F.col("strt_dt")))))
    beds = tables["dio_bed"].select("bed_id", "body_loc_cd").distinct()
    section = F.concat(F.lit("section "), F.col("body_loc_cd").cast("string"), F.lit(" "), trim_text("p_house_sctn_name"))
    return held.join(beds, "bed_id", "left").select(
        K, F.coalesce(section, F.concat(F.lit("bed "), F.col("bed_id").cast("string"))).alias("unit"),
        F.greatest("strt_dt", F.lit(first)).alias("since"),
        F.least(F.date_sub("end_dt", 1), F.lit(last)).alias("until")).distinct()


def trace_outbreak(tables: Mapping[str, DataFrame], first: dt.date, last: dt.date, index_people: Sequence[int] | None = None) -> DataFrame:
    """(person, exposed_dt, exposed_by) for the index people and everyone exposed from ``first`` to ``last``.

    Index people, by default the lowest number holding a bed on ``first``, are
    contagious from that day; others from the day after their exposure.
    """
    stays = materialize(unit_stays(tables, first, last))
    nobody = F.lit(None).cast("long").alias("exposed_by")
    if index_people is None:
        index = stays.where(F.col("since") == F.lit(first)).agg(F.min(K).alias(K)).dropna()
    else:
        index = stays.sparkSession.createDataFrame([(n,) for n in set(index_people)], f"{K} long")
    index = materialize(index.select(K, F.lit(first).alias("exposed_dt"), nobody))
    others = stays.join(index, K, "left_anti")
    traced, known = index, None
    while True:
        contagious_from = F.when(F.col("exposed_by").isNull(), F.col("exposed_dt")).otherwise(F.date_add("exposed_dt", 1))
        contagious = stays.join(traced.select(K, contagious_from.alias("from")), K).select(
            K, "unit", F.greatest("since", "from").alias("since"), "until").where("since <= until")
        # first one person per unit and period, then one per unit and day: at most as many as the outbreak has days
        per_period = contagious.groupBy("unit", "since", "until").agg(F.min(K).alias("exposed_by"))
        per_day = per_period.select("unit", F.explode(F.sequence("since", "until")).alias("exposed_dt"), "exposed_by").groupBy(
            "unit", "exposed_dt").agg(F.min("exposed_by").alias("exposed_by"))
        risk = per_day.groupBy("unit").agg(F.collect_list(F.struct("exposed_dt", "exposed_by")).alias("days"))
        contact = F.array_min(F.filter("days", lambda d: d["exposed_dt"].between(F.col("since"), F.col("until"))))
        exposed = others.join(risk, "unit").select(K, contact.alias("contact")).groupBy(K).agg(F.min("contact").alias("contact"))
        traced = materialize(index.unionByName(exposed.where("contact IS NOT NULL").select(K, "contact.*")))
        # dates only ever move forward to an earlier day, so their number and sum tell whether any did
        now = traced.agg(F.count("*"), F.sum(F.datediff("exposed_dt", F.lit(first)))).first()
        if now == known:
            return traced
        known = now
