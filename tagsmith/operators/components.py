"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsmith.session import stored


def _towards_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them, the node included.

    With ``both_ways`` larger neighbours move (they see all neighbours of the node), else
    the node and its smaller neighbours.
    """
    if both_ways:
        links = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    least = least.select("high", F.least("high", "least").alias("least"))
    moved = links.join(least, "high")
    if both_ways:
        moved = moved.where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.col("low").alias("high"), F.col("least").alias("low")).union(
            least.select("high", F.col("least").alias("low"))
        )
    return moved.where(F.col("high") != F.col("low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the least node it is linked with.

    Nodes move to their least neighbour, in turns among larger and smaller neighbours,
    until every component is a star around its least node. Each turn is an aggregation
    and a join over at most as many links as there were; links stay in the shared folder.
    """
    links = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    links = stored(links.distinct(), "component-links")
    state = None
    while True:
        measured = links.agg(
            F.count(F.lit(1)), F.sum(F.col("low").cast("decimal(38,0)")), F.sum(F.col("high").cast("decimal(38,0)"))
        ).first()
        if measured == state:
            break
        state = measured
        links = stored(_towards_least(_towards_least(links, True), False), "component-links")
    ends = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return ends.union(links.select("low", "low").distinct())
