"""Connected components of a link table, computed with joins and grouped minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.llm.common import stored


def _towards_smallest(links: DataFrame, all_neighbours: bool) -> DataFrame:
    """Re-link nodes to the smallest node known in their neighbourhood.

    With ``all_neighbours``, every larger neighbour of a node is linked to the
    node's smallest neighbour; without, the node and its smaller neighbours are.
    """
    if all_neighbours:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = sides.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        moved = (down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))))
    return moved.where("a <> b").distinct()


def smallest_reachable(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long).

    ``component`` is the smallest node reachable over links in either
    direction.  Each round is written to ``folder``; rounds end when every
    node is linked to its component directly.  Hot nodes only meet grouped
    minimums and joins that Spark can split.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), folder, "links-0")
    before, step = None, 0
    while True:
        step += 1
        links = stored(_towards_smallest(_towards_smallest(links, True), False), folder, f"links-{step}")
        state = links.select(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            break
        before = state
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
