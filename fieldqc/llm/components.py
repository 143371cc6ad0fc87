"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldqc.llm.texts import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (long columns ``a, b``), the root being the component's smallest node.

    Alternates two star operations until nothing changes: every node links its
    larger neighbours, then itself and its smaller ones, to the smallest node it
    knows. Paths halve each time, so the number of rounds grows with the
    logarithm of the longest path. Self links count as nodes without neighbours;
    null ends are ignored.
    """
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct()
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        least_below = larger.groupBy("a").agg(F.min("b").alias("root"))
        links = stored(larger.join(least_below, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
                       .where("a <> b").distinct())
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    roots = links.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node")
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
