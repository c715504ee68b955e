"""Groups that carry over: whatever shares a group, directly or through others, belongs together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.sources.fs import materialize


def lowest_reachable(members: DataFrame, node: str, group: str) -> DataFrame:
    """(``node``, ``lowest``) for every node in ``members``: the lowest node it reaches through shared groups.

    Each round a node takes the lowest label found in its groups, then the label
    of that label, so long chains shorten quickly. Rounds go on until no label
    moves; each is checkpointed, and only a count of moves comes back.
    """
    members = materialize(members.select(node, group).distinct())
    labels = materialize(members.groupBy(node).agg(F.min(node).alias("lowest")))
    while True:
        in_group = members.join(labels, node).groupBy(group).agg(F.min("lowest").alias("found"))
        found = members.join(in_group, group).groupBy(node).agg(F.min("found").alias("found"))
        beyond = labels.select(F.col(node).alias("found"), F.col("lowest").alias("beyond"))
        moved = materialize(labels.join(found, node).join(beyond, "found").select(
            node, F.least("found", "beyond").alias("lowest"), (F.least("found", "beyond") < F.col("lowest")).alias("moved")))
        labels = moved.drop("moved")
        if not moved.where("moved").limit(1).count():
            return labels
