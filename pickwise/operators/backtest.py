"""Checking recommended lists against what users did afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def listed_and_liked(ranked: DataFrame, liked: DataFrame) -> DataFrame:
    """Precision and recall of each user's list: userId, listed, liked, hits, precision, recall.

    ``ranked`` (userId, rank, productId) holds the lists, ``liked`` the
    distinct (userId, productId) that users liked later. Users who liked
    nothing have no row; without a list precision is null and recall 0.
    """
    listed = ranked.groupBy("userId").agg(F.count(F.lit(1)).cast("int").alias("listed"))
    found = liked.join(ranked.select("userId", "productId", "rank"), ["userId", "productId"], "left")
    found = found.groupBy("userId").agg(F.count(F.lit(1)).cast("int").alias("liked"), F.count("rank").cast("int").alias("hits"))
    rows = found.join(listed, "userId", "left").withColumn("listed", F.coalesce("listed", F.lit(0)))
    precision = F.when(F.col("listed") > 0, F.col("hits") / F.col("listed"))
    return rows.select("userId", "listed", "liked", "hits", precision.alias("precision"), (F.col("hits") / F.col("liked")).alias("recall"))
