"""The lists that the shop's home page shows, one for every account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickwise.functions.time import month_of
from pickwise.operators import factors, stats
from pickwise.plans.offline_sql import USER_RECOMMENDATIONS_FROM_FACTORS_SQL
from pickwise.plans.statistics_sql import MONTHLY_HOT_PRODUCTS_SQL
from pickwise.session import new_work_dir
from pickwise.sources.lines import load_products, load_users
from pickwise.sources.parsing_sql import LOAD_PRODUCTS_SQL, LOAD_USERS_SQL
from pickwise.sources.tables import clustered, commit_version, overwrite_table, read_source, read_table, read_versions
from pickwise.streaming.online_lists import newest_lists
from pickwise.streaming.streaming_sql import ONLINE_UPSERT_COMPACTION_SQL

LIST_LENGTH = 20
TABLE = "HomePageLists"
HOME_PAGE_LISTS = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("productId", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("name", T.StringType()),
        T.StructField("imageUrl", T.StringType()),
    ]
)

PUBLISH_HOME_PAGE_LISTS_SQL = f"""
WITH accounts AS (SELECT DISTINCT CAST(userId AS BIGINT) AS userId FROM ({LOAD_USERS_SQL})),
entries AS (
  SELECT userId, unnest(recommends) AS e, generate_subscripts(recommends, 1) AS i FROM ({ONLINE_UPSERT_COMPACTION_SQL})
), online AS (
  SELECT userId, row_number() OVER (PARTITION BY userId ORDER BY i) AS position, e.productId AS productId, e.score AS score
  FROM entries WHERE e.productId IS NOT NULL
), offline AS (
  SELECT userId, rank AS position, productId, score FROM ({USER_RECOMMENDATIONS_FROM_FACTORS_SQL})
  WHERE userId NOT IN (SELECT userId FROM online)
), months AS ({MONTHLY_HOT_PRODUCTS_SQL}), hot AS (
  SELECT row_number() OVER (ORDER BY count DESC, productId) AS position, productId, CAST(count AS DOUBLE) AS score
  FROM months WHERE time = (SELECT max(time) FROM months) QUALIFY position <= {LIST_LENGTH}
), lists AS (
  SELECT userId, position, 'online' AS source, productId, score FROM online JOIN accounts USING (userId)
  UNION ALL SELECT userId, position, 'offline', productId, score FROM offline JOIN accounts USING (userId)
  UNION ALL SELECT userId, position, 'hot', productId, score FROM accounts, hot
  WHERE userId NOT IN (SELECT userId FROM online UNION ALL SELECT userId FROM offline)
), catalog AS (
  SELECT * FROM ({LOAD_PRODUCTS_SQL}) QUALIFY row_number() OVER (PARTITION BY productId ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT userId, CAST(position AS INTEGER) AS position, source, CAST(productId AS BIGINT) AS productId, score, name, imageUrl
FROM lists LEFT JOIN catalog USING (productId)
"""


def hottest_products(ratings: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """The ``k`` products with most ratings in the latest UTC month: position, productId, score (that number)."""
    latest = ratings.agg(F.max("timestamp").alias("timestamp")).select(month_of(F.col("timestamp")).alias("month")).first()
    months = stats.monthly_hot_products(ratings).where(F.col("time") == F.lit(latest["month"]))
    top = months.orderBy(F.desc("count"), "productId").limit(k).collect()
    rows = [(n, r["productId"], float(r["count"])) for n, r in enumerate(top, 1)]
    return ratings.sparkSession.createDataFrame(rows, "position int, productId long, score double")


def online_entries(lists: DataFrame) -> DataFrame:
    """The entries of stored online lists in their order, those without a product left out."""
    named = lists.select("userId", F.filter("recommends", lambda e: e["productId"].isNotNull()).alias("recommends"))
    entries = named.select("userId", F.posexplode("recommends").alias("i", "e"))
    return entries.select("userId", (F.col("i") + 1).alias("position"), F.lit("online").alias("source"), "e.productId", "e.score")


def latest_products(catalog: DataFrame) -> DataFrame:
    """Name and image of every product, from its last catalog line."""
    last = F.max_by(F.struct("name", "imageUrl"), F.struct("file_name", "line_no")).alias("last")
    return load_products(catalog).groupBy(F.col("productId").cast("long").alias("productId")).agg(last).select("productId", "last.*")


def publish_lists(
    spark: SparkSession,
    accounts: DataFrame,
    lists: DataFrame,
    user_factors: DataFrame,
    product_factors: DataFrame,
    ratings: DataFrame,
    catalog: DataFrame,
    table: str,
) -> DataFrame:
    """Replace the versioned ``table`` with the list of every account: its online list, else its offline one, else hot products.

    ``accounts`` and ``catalog`` are text lines, ``lists`` the newest online
    lists. Offline lists are predicted only for accounts without an online one.
    The table is clustered by userId; readers see the old lists until the new ones
    are complete. Returns userId, position, source, productId, score, name, imageUrl.
    """
    work = new_work_dir(spark, "home-page")
    users = load_users(accounts).select(F.col("userId").cast("long").alias("userId")).distinct()
    online = online_entries(lists).join(users, "userId", "left_semi")
    overwrite_table(online, f"{work}/online")
    online = read_table(spark, f"{work}/online")
    others = users.join(online, "userId", "left_anti")
    ranked = factors.user_top_k(user_factors.join(others, "userId", "left_semi"), product_factors, LIST_LENGTH)
    overwrite_table(ranked.select("userId", F.col("rank").alias("position"), F.lit("offline").alias("source"), "productId", "score"), f"{work}/offline")
    offline = read_table(spark, f"{work}/offline")

    # Every account without a list of its own shows the same few products, so these get their names before they are repeated.
    products = latest_products(catalog)
    hot = hottest_products(ratings).join(products, "productId", "left")
    hot = hot.select("position", F.lit("hot").alias("source"), "productId", "score", "name", "imageUrl")
    shown = [F.struct(*(F.lit(r[f.name]).cast(f.dataType).alias(f.name) for f in hot.schema)) for r in hot.collect()]
    rest = others.join(offline, "userId", "left_anti").select("userId", F.inline(F.array(*shown))) if shown else online.limit(0)

    own = online.unionByName(offline).join(products, "productId", "left").unionByName(rest, allowMissingColumns=True)
    commit_version(spark, table, {"rows": clustered(own.to(HOME_PAGE_LISTS), ["userId", "position"])}, full=True)
    return read_versions(spark, table, HOME_PAGE_LISTS)


def publish_home_page_lists(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish the home page list of every stored account."""
    names = ("user_factors", "product_factors", "ratings", "catalog_lines")
    lists = newest_lists(read_source(spark, root, "online_lists"), read_source(spark, root, "online_updates"))
    table = f"{warehouse or new_work_dir(spark, 'warehouse')}/{TABLE}"
    sources = (read_source(spark, root, name) for name in names)
    return publish_lists(spark, read_source(spark, root, "account_lines"), lists, *sources, table)
