"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.session import StagedTables


def _point_to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Relink the neighbours of each node to the smallest node among them and itself.

    With ``both_ways`` the larger neighbours of a node move (its smaller ones
    give the target); otherwise the node and its smaller neighbours move.
    """
    seen = links.union(links.select("low", "high").toDF("high", "low")) if both_ways else links
    target = seen.groupBy("high").agg(F.min("low").alias("least")).select(
        F.col("high").alias("at"), F.least("high", "least").alias("least")
    )
    joined = seen.join(target, seen["high"] == target["at"])
    if both_ways:
        moved = joined.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
    return moved.where("high <> low").distinct()


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links ``(a, b)`` lead to.

    Rounds alternate between moving the larger and the smaller neighbours of
    every node to its smallest one, until each group is a star around its root.
    The number of rounds grows with the logarithm of the longest chain. Only
    nodes with a link to another node are returned, the roots themselves are not.
    """
    staged = StagedTables(links.sparkSession, "components")
    edges = staged.write(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    state = None
    while True:
        edges = staged.write(_point_to_smallest(_point_to_smallest(edges, True), False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        staged.drop_all_but(1)
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = now
