"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrank.llm.stored import passing_tables, stored


def components(edges: DataFrame, u: str = "u", v: str = "v") -> DataFrame:
    """Columns `node` and `component` (the smallest node of the component), for every node on an edge.

    Alternates two steps until nothing changes: every larger neighbour of a node
    is linked to the node's smallest neighbour, then every smaller one is. Both
    keep the components and shorten paths, so a few passes suffice. The edge
    count never grows, and hot nodes meet only in aggregates and in joins whose
    other side has one row per node. Nodes must not be null.
    """
    with passing_tables(edges.sparkSession) as store:
        links = store(edges.where(F.col(u) != F.col(v))
                      .select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct(), "links")
        before = None
        while True:
            both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
            lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
            large = (both.where(F.col("v") > F.col("u")).join(lowest, "u")
                     .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
            lowest = large.groupBy("u").agg(F.min("v").alias("low"))
            small = large.join(lowest, "u")
            links = store(small.where(F.col("v") != F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
                          .union(lowest).where(F.col("u") != F.col("v")).distinct(), "links")
            state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
            if state == before:
                break
            before = state
        links = stored(links, "links")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
