"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is its smallest node.

    Each pass points every neighbour of a node at the smallest of them, first
    from below and then from above, until all links point at their component.
    Passes use joins and minima, so no node's neighbours are gathered in one
    place, and each is written to the shared folder. NULL nodes and links of a
    node to itself are left out.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = (both.join(lowest, "a").where("b > a and b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(lowest, "a")
                   .select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("x"))
                   .select(F.col("x.a").alias("a"), F.col("x.low").alias("b")).where("a <> b").distinct())
        links = stored(smaller, "links")
    return (links.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
            .union(links.select("b", "b").distinct()))
