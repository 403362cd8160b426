"""Connected components of links between documents, without gathering them in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.llm.tables import Steps


def connected_components(links: DataFrame, steps: Steps | None = None) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); the component is its smallest node.

    Alternating large-star and small-star steps (Kiveris et al., 2014): every
    node tells its neighbours the smallest node it knows, until each links to
    the smallest of its component only. The number of links never grows, and
    a node with very many neighbours is joined to one row. The result is read
    from the table ``edges`` of ``steps``.
    """
    steps = steps or Steps(links.sparkSession, "components")
    edges = steps.keep("edges", links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = steps.keep("edges", small.unionByName(least.select("u", F.col("m").alias("v"))).where("u > v").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
