"""Connected components of a link table, without bringing links together in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.storage import keep


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang each node's larger (or not larger) neighbours on the smallest node it knows.

    ``links`` holds every link once as (a, b) with a > b. Both forms keep
    components as they are and flatten them towards stars around their smallest
    node. Counting the smallest neighbour combines before the shuffle.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
    moved = both.join(least, both["a"] == least["u"])
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b), ``component`` being the smallest node reachable.

    Repeats large-star and small-star steps until nothing moves; chains of n
    links take about log n rounds. Every round is a written table.
    """
    state = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                 "links")

    def trace(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    before = trace(state)
    while before[0]:
        state = keep(_star(_star(state, large=True), large=False), "links")
        after = trace(state)
        if after == before:
            break
        before = after
    return state.select(F.col("a").alias("node"), F.col("b").alias("component"))
