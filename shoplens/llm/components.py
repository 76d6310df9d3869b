"""Connected components of large link tables, by hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialize


def _round(edges: DataFrame) -> DataFrame:
    """(a, b, moved): nodes tied to smaller ones nearer the least node of their component.

    Each node keeps one tie, to its least neighbour's own least neighbour; its
    other neighbours are tied to its least one.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    above = least.select(F.col("a").alias("m"), F.col("m").alias("top"))
    jumped = least.join(above, "m", "left").select(
        "a", F.coalesce("top", "m").alias("b"), F.col("top").isNotNull().alias("moved"))
    hooked = (edges.join(least, "a").where("b != m")
                   .select(F.col("b").alias("a"), F.col("m").alias("b"), F.lit(True).alias("moved")))
    return jumped.union(hooked).groupBy("a", "b").agg(F.max("moved").alias("moved"))


def connected(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, root) for every node of (a, b) that is not its component's least node.

    Rounds are checkpointed and go on until nothing moves; only that yes or no
    reaches the driver.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b"))
    for _ in range(max_rounds):
        edges = materialize(_round(edges))
        if edges.where("moved").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    raise RuntimeError("components did not settle")
