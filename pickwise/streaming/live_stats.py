"""Rating statistics kept current as events arrive on the topic.

The stored ratings are aggregated once into a base table. The stream's
valid events feed a stateful streaming aggregation; in update mode each
micro-batch emits the keys it changed with their running totals, which
are written to ``updates/batch_id=<n>``. The current statistic is the base
plus the newest running total of every key. Spark's state store and the
checkpoint make a restart resume the totals without losing or counting an
event twice; invalid messages go to a quarantine file sink of their own.
A late event simply adds to the key of its own month: there is no
watermark, and the state holds one row per (month, product) or product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pickwise.functions.time import month_of
from pickwise.operators import stats
from pickwise.session import new_work_dir, path_exists, table_complete
from pickwise.sources.messages import bad_rating_messages, message_archive_stream, parse_rating_messages
from pickwise.sources.tables import overwrite_table, read_source, read_table
from pickwise.streaming import runner


def _quarantine(messages: DataFrame, out_dir: str, trigger: str, available_now: bool) -> StreamingQuery:
    w = (
        bad_rating_messages(messages)
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{out_dir}/_checkpoint_quarantine")
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()


def _updates_handler(path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        runner.write_batch(batch, path, batch_id)

    return handle


def _read_updates(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# --- counts per (month, product) --------------------------------------------------------------

COUNT_UPDATES = T.StructType(
    [
        T.StructField("time", T.IntegerType()),
        T.StructField("productId", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def run_hot_products(
    messages: DataFrame,
    ratings: DataFrame,
    out_dir: str,
    trigger: str = runner.DEFAULT_TRIGGER,
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Start the live monthly counts over ``ratings`` plus the streaming ``messages``."""
    spark = messages.sparkSession
    if not table_complete(spark, f"{out_dir}/base"):
        overwrite_table(stats.monthly_hot_products(ratings), f"{out_dir}/base")
    events = parse_rating_messages(messages)
    running = (
        events.select(month_of(F.col("timestamp")).alias("time"), F.col("productId").cast("bigint").alias("productId"))
        .groupBy("time", "productId")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    q = runner.start(
        running,
        _updates_handler(f"{out_dir}/updates"),
        f"{out_dir}/_checkpoint",
        trigger,
        available_now,
        output_mode="update",
    )
    return [q, _quarantine(messages, out_dir, trigger, available_now)]


def read_hot_products(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts: productId, time, count."""
    base = read_table(spark, f"{out_dir}/base").select("time", "productId", F.col("count").alias("_b"))
    live = runner.latest_per_key(
        _read_updates(spark, f"{out_dir}/updates", COUNT_UPDATES), ["time", "productId"], ["count"]
    ).withColumnRenamed("count", "_s")
    both = base.join(live, ["time", "productId"], "full")
    total = F.coalesce(F.col("_b"), F.lit(0)) + F.coalesce(F.col("_s"), F.lit(0))
    return both.select("productId", "time", total.cast("bigint").alias("count"))


def streaming_monthly_hot_products(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the stored message log into the live monthly counts; return productId, time, count."""
    out = out_dir or new_work_dir(spark, "live_hot_products")
    stream = message_archive_stream(spark, root)
    for q in run_hot_products(stream, read_source(spark, root, "ratings"), out, available_now=True):
        q.awaitTermination()
    return read_hot_products(spark, out)


# --- mean score per product -------------------------------------------------------------------

SUM_UPDATES = T.StructType(
    [
        T.StructField("productId", T.LongType()),
        T.StructField("score_sum", T.DoubleType()),
        T.StructField("score_n", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _sums(df: DataFrame) -> DataFrame:
    return df.groupBy("productId").agg(
        F.sum("score").alias("score_sum"), F.count("score").alias("score_n")
    )


def run_average_ratings(
    messages: DataFrame,
    ratings: DataFrame,
    out_dir: str,
    trigger: str = runner.DEFAULT_TRIGGER,
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Start the live mean scores over ``ratings`` plus the streaming ``messages``."""
    spark = messages.sparkSession
    if not table_complete(spark, f"{out_dir}/base"):
        overwrite_table(_sums(ratings.select("productId", "score")), f"{out_dir}/base")
    events = parse_rating_messages(messages).select(F.col("productId").cast("bigint").alias("productId"), "score")
    q = runner.start(
        _sums(events),
        _updates_handler(f"{out_dir}/updates"),
        f"{out_dir}/_checkpoint",
        trigger,
        available_now,
        output_mode="update",
    )
    return [q, _quarantine(messages, out_dir, trigger, available_now)]


def read_average_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current means: productId, avg (null when a product has no score)."""
    base = read_table(spark, f"{out_dir}/base").select(
        "productId", F.col("score_sum").alias("_bs"), F.col("score_n").alias("_bn")
    )
    live = runner.latest_per_key(
        _read_updates(spark, f"{out_dir}/updates", SUM_UPDATES), ["productId"], ["score_sum", "score_n"]
    ).select("productId", F.col("score_sum").alias("_ss"), F.col("score_n").alias("_sn"))
    both = base.join(live, "productId", "full")
    total = F.coalesce(F.col("_bs"), F.lit(0.0)) + F.coalesce(F.col("_ss"), F.lit(0.0))
    n = F.coalesce(F.col("_bn"), F.lit(0)) + F.coalesce(F.col("_sn"), F.lit(0))
    return both.select("productId", F.when(n > 0, total / n).alias("avg"))


def streaming_average_ratings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the stored message log into the live mean scores; return productId, avg."""
    out = out_dir or new_work_dir(spark, "live_average_ratings")
    stream = message_archive_stream(spark, root)
    for q in run_average_ratings(stream, read_source(spark, root, "ratings"), out, available_now=True):
        q.awaitTermination()
    return read_average_ratings(spark, out)
