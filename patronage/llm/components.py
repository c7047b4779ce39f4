"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest node among them and itself.

    With ``larger_only`` the neighbours larger than the node are moved, else
    the smaller ones and the node itself.  Both keep the components.
    """
    flipped = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    seen = links.unionByName(flipped) if larger_only else links
    least = seen.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = seen.join(least, "a")
    if larger_only:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where(F.col("a") != F.col("b")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component.

    ``links`` has columns ``a`` and ``b``, two linked nodes, in any order and
    with any repeats.  The result has ``node`` and ``root`` for every node with
    a link to another one, roots included.  Links to larger and to smaller
    neighbours are moved in turn until every node points at its root, which
    takes a number of passes that grows with the logarithm of the graph.  Each
    pass is a reliable checkpoint, so lost executors repeat one pass at most.
    """
    links = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        links = _to_smallest(_to_smallest(links, True), False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    pointers = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return pointers.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
