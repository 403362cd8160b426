"""The statistics job and its read-only views over the stored ratings.

Each function takes a session and the folder holding the stored tables and
returns a DataFrame; ``static_statistics`` also writes its two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise import schemas
from pickwise.functions.time import register_month_function, register_sql
from pickwise.operators import stats
from pickwise.session import new_work_dir
from pickwise.sources.lines import load_products
from pickwise.sources import rating_table
from pickwise.sources.tables import commit_version, read_source, read_versions
from pickwise.sources.text_files import text_lines

UTC8 = "+08:00"


def monthly_hot_products(spark: SparkSession, root: str) -> DataFrame:
    """Ratings per product in each UTC calendar month: productId, count, time."""
    return stats.monthly_hot_products(read_source(spark, root, "ratings"))


def monthly_hot_products_utc8(spark: SparkSession, root: str) -> DataFrame:
    """Ratings per product in each calendar month of UTC+8: productId, count, time."""
    return stats.monthly_hot_products(read_source(spark, root, "ratings"), tz=UTC8)


def average_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Mean score of every product over all stored ratings: productId, avg."""
    return stats.average_ratings(read_source(spark, root, "ratings"))


def category_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Ratings and mean score per product category and UTC month: category, time, count, avg."""
    products = load_products(read_source(spark, root, "catalog_lines"))
    return stats.category_statistics(read_source(spark, root, "ratings"), products)


def ratings_with_month(spark: SparkSession, root: str) -> DataFrame:
    """Each rating's productId, score and UTC month, through the SQL month function."""
    fn = register_sql(spark, read_source(spark, root, "ratings"))
    return spark.sql(f"SELECT productId, score, {fn}(timestamp) AS time FROM ratings")


def write_statistics(spark: SparkSession, ratings: DataFrame, out_dir: str, tz: str = "UTC") -> None:
    """Replace RecentlyHotProducts and AverageRateProducts under ``out_dir``; the old rows stay readable until then."""
    hot = stats.sorted_hot_products(stats.monthly_hot_products(ratings, tz)).select("productId", "count", "time")
    commit_version(spark, f"{out_dir}/RecentlyHotProducts", {"rows": hot}, full=True)
    averages = stats.sorted_averages(stats.average_ratings(ratings))
    commit_version(spark, f"{out_dir}/AverageRateProducts", {"rows": averages}, full=True)


def stored_statistics(spark: SparkSession, out_dir: str) -> DataFrame:
    """Both statistics tables in long form: table_name, productId, time, count, avg."""
    hot = read_versions(spark, f"{out_dir}/RecentlyHotProducts", schemas.RECENTLY_HOT_PRODUCTS)
    avg = read_versions(spark, f"{out_dir}/AverageRateProducts", schemas.AVERAGE_RATE_PRODUCTS)
    return hot.select(
        F.lit("RecentlyHotProducts").alias("table_name"),
        "productId",
        "time",
        "count",
        F.lit(None).cast("double").alias("avg"),
    ).unionByName(
        avg.select(
            F.lit("AverageRateProducts").alias("table_name"),
            "productId",
            F.lit(None).cast("int").alias("time"),
            F.lit(None).cast("bigint").alias("count"),
            "avg",
        )
    )


def static_statistics(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The statistics job: write both tables, register the month function, return them in long form.

    Columns: table_name, productId, time, count, avg. The rows are read back
    from the written tables.
    """
    register_month_function(spark)
    out = out_dir or new_work_dir(spark, "statistics")
    write_statistics(spark, read_source(spark, root, "ratings"), out)
    return stored_statistics(spark, out)


def daily_refresh(spark: SparkSession, files: str, messages: DataFrame, first_ratings: DataFrame, warehouse: str) -> DataFrame:
    """Add new rating files and messages to the Rating table of ``warehouse``, then rebuild the statistics from it.

    ``files`` is the folder of dropped text files; ``first_ratings`` are the rows
    of a table that does not exist yet. A run that was stopped can simply be
    repeated. Returns both statistics tables as ``stored_statistics`` does.
    """
    table = f"{warehouse}/Rating"
    rating_table.start(spark, first_ratings, table)
    rating_table.add_files(spark, text_lines(spark, files), table)
    rating_table.add_messages(spark, messages, table)
    write_statistics(spark, rating_table.ratings(spark, table), warehouse)
    return stored_statistics(spark, warehouse)
