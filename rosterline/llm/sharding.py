"""Stable shards for training data by jump consistent hashing.

A row's shard depends on its id and the number of shards only, without any
ring table. When a shard is added, each row either stays or moves to the new
shard, and only the necessary share moves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from rosterline.llm.text import whole

# Rows of one shard are numbered in this many independent pieces, so that a shard is never one task's work.
PIECES = 256


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of a key.

    The hash jumps from candidate shard to candidate shard, each jump landing
    further out by a random factor, until it leaves the range; the last shard
    inside it wins. Draws come from ``xxhash64(key, jump)``. The number of
    jumps is about ln(shards); the bound leaves a chance far below 1e-30 of
    needing more, and is exact up to 64 shards.
    """
    jumps = min(shards, 64 + 8 * math.ceil(math.log(shards)))

    def jump(state: Column, i: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, i), 33) + 1
        there = F.floor((state["next"] + 1) * (F.lit(float(1 << 31)) / draw)).cast("long")
        return F.when(state["next"] < shards, F.struct(state["next"].alias("at"), there.alias("next"))).otherwise(state)

    start = F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(jumps)), start, jump)["at"].cast("int")


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """One row per document with its shard, its slot there, and its shard if there were one more.

    ``slot`` numbers the rows of a shard from 0 without gaps. ``size`` is the
    text's UTF-8 length plus 8 (the record's length field). NULL text is empty;
    NULL ids share one shard; rows that repeat an id share a shard and take
    slots of their own.
    """
    text = whole(F.col("text"))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text).cast("long").alias("text_crc32"))
    rows = rows.select("*", F.lit("key").alias("law"), jump_shard(F.col("doc_id"), shards).alias("shard"),
                       jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
                       F.pmod(F.xxhash64("doc_id", F.lit("piece")), F.lit(PIECES)).alias("piece"))
    counts = rows.groupBy("shard", "piece").count()
    before = W.partitionBy("shard").orderBy("piece").rowsBetween(W.unboundedPreceding, -1)
    offsets = counts.select("shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(W.partitionBy("shard", "piece").orderBy("doc_id", "text_crc32", "size"))
    # Bounded: one row per shard and piece.
    return rows.withColumn("place", place).join(F.broadcast(offsets), ["shard", "piece"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"),
        "grown_shard")
