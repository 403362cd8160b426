"""Rating statistics: ratings per product and month, and mean score per product.

Both are single hash aggregations with map-side partial aggregation, so a
product holding a large share of all rows is pre-counted in every input
partition before the shuffle and never piles up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.functions.text import java_trim
from pickwise.functions.time import month_of


def with_month(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """productId, score and the rating's calendar month in ``tz`` as integer ``yyyyMM`` named time."""
    return ratings.select("productId", "score", month_of(F.col("timestamp"), tz).alias("time"))


def monthly_hot_products(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Number of rating rows per (month, product), over all months.

    Every row counts: null scores, exact repeats and re-ratings included.
    """
    return (
        ratings.select("productId", month_of(F.col("timestamp"), tz).alias("time"))
        .groupBy("time", "productId")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("productId", "count", "time")
    )


def average_ratings(ratings: DataFrame) -> DataFrame:
    """Mean of the non-null scores of every product; null when all are null."""
    return ratings.groupBy("productId").agg(F.avg("score").alias("avg"))


def monthly_sums(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per (month, product): rating rows (count), the sum of their scores and how many scores are not null.

    Small next to the ratings, and enough for any count or mean by product, month or group of products.
    """
    return with_month(ratings, tz).groupBy("time", "productId").agg(
        F.count(F.lit(1)).alias("count"), F.sum("score").alias("total"), F.count("score").alias("scored")
    )


def mean_score() -> Column:
    """The mean score over rows of ``monthly_sums``; null without any score."""
    return F.try_divide(F.sum("total"), F.sum("scored"))


def category_statistics(ratings: DataFrame, products: DataFrame, tz: str = "UTC") -> DataFrame:
    """Ratings and mean score per product category and month: category, time, count, avg.

    ``products`` holds productId and categories joined by ``|``; a product
    has the categories of all its rows, and its ratings count once in each.
    Ratings of products without a category count under category null. Ratings
    are added up per product and month before they meet the categories.
    """
    names = F.explode(F.split("categories", r"\|"))
    labels = products.select("productId", names.alias("category")).withColumn("category", java_trim(F.col("category")))
    labels = labels.where("category != ''").distinct()
    joined = monthly_sums(ratings, tz).join(labels, "productId", "left")
    return joined.groupBy("category", "time").agg(F.sum("count").alias("count"), mean_score().alias("avg"))


def sorted_hot_products(hot: DataFrame) -> DataFrame:
    """The stored order of RecentlyHotProducts: newest month first, then most rated."""
    return hot.orderBy(F.desc("time"), F.desc("count"), F.asc("productId"))


def sorted_averages(averages: DataFrame) -> DataFrame:
    """The stored order of AverageRateProducts: highest mean first."""
    return averages.orderBy(F.desc_nulls_last("avg"), F.asc("productId"))
