"""Connected components, and the communities of accounts that wrote in the same topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agoralog.session import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``src``, ``dst``).

    The component is the least node that can be reached. Each round replaces
    the edges by two star steps: every node links its greater neighbours, then
    its lesser ones, to the least node next to it. Paths shorten by a constant
    factor a round, so the rounds grow with the logarithm of the longest path.
    They end when a round leaves the edges as they were, and only then.
    Each round's edges are a written table, so a lost executor costs one round.

    Self-links are allowed and give a component of one node. Rows with a null
    end are ignored. An empty table gives an empty result.
    """
    links = edges.select("src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    links = links.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    links = staged(links.distinct(), "components")
    before = _summary(links)
    while before[0]:
        links = staged(_small_star(_large_star(links)), "components")
        after = _summary(links)
        if after == before:
            break
        before = after
    return nodes.join(links.withColumnRenamed("high", "node"), "node", "left").select(
        "node", F.coalesce("low", "node").alias("component")
    )


def _summary(links: DataFrame) -> tuple:
    """Row count and an order-free checksum of the edges."""
    return tuple(
        links.agg(
            F.count(F.lit(1)),
            F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")),
            F.bit_xor(F.xxhash64("low", "high")),
        ).first()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link every greater neighbour of a node to the least node in its neighbourhood."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return (
        both.filter(F.col("other") > F.col("node"))
        .join(least, "node")
        .select(F.col("other").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its lesser neighbours to the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    return (
        links.join(least, "high")
        .select(F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def co_participation_components(messages: DataFrame) -> DataFrame:
    """``(user_id, component_id)``: the least user id of each account's connected component.

    Every author of a topic is linked to the topic's least author, so a topic
    gives as many links as it has authors and a popular one never pairs them.
    """
    wrote = staged(
        messages.filter(F.col("user_id").isNotNull() & F.col("topic_id").isNotNull())
        .select("user_id", "topic_id")
        .distinct(),
        "participation",
    )
    first = wrote.groupBy("topic_id").agg(F.min("user_id").alias("dst"))
    links = wrote.join(first, "topic_id").select(F.col("user_id").alias("src"), "dst")
    return connected_components(links).select(F.col("node").alias("user_id"), F.col("component").alias("component_id"))
