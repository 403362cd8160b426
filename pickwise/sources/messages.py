"""Rating events from a message topic.

A message value is ``userId|productId|score|timestamp``. Ids and the
timestamp are spaceless 32-bit decimal integers; the score is a decimal
number and may carry white space around it. Extra fields are ignored.
The same parser serves batch tables and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise import schemas
from pickwise.session import source_path, stream_source_path
from pickwise.functions.text import decimal_or_null, field, int32_or_null, java_trim, split_fields, where_computed

MESSAGE_SEPARATOR = "|"
MESSAGE_MIN_FIELDS = 4

# Stored messages that a replay takes into one micro-batch, in bytes. Every batch has fixed costs and scores
# its users anew, so small files are read together.
REPLAY_BATCH_BYTES = 256 * 1024 * 1024


def _message_fields(messages: DataFrame) -> DataFrame:
    f = split_fields(F.col("value"), MESSAGE_SEPARATOR)
    return messages.select(
        "*",
        F.coalesce(F.size(f), F.lit(0)).alias("_n"),
        int32_or_null(field(f, 0)).alias("_user"),
        int32_or_null(field(f, 1)).alias("_product"),
        decimal_or_null(java_trim(field(f, 2))).alias("_score"),
        int32_or_null(field(f, 3)).alias("_ts"),
    )


def _message_valid() -> Column:
    return F.coalesce(
        (F.col("_n") >= MESSAGE_MIN_FIELDS)
        & F.col("_user").isNotNull()
        & F.col("_product").isNotNull()
        & F.col("_score").isNotNull()
        & F.col("_ts").isNotNull(),
        F.lit(False),
    )


def parse_rating_messages(messages: DataFrame) -> DataFrame:
    """Typed events of the valid messages, with offset and arrival time.

    Redeliveries (same value under a new offset) each give a row.
    """
    parsed = _message_fields(messages)
    return where_computed(parsed.select("*", _message_valid().alias("_ok")), "_ok").select(
        "msg_offset",
        F.col("_user").alias("userId"),
        F.col("_product").alias("productId"),
        F.col("_score").alias("score"),
        F.col("_ts").cast("bigint").alias("timestamp"),
        "arrived_at",
    )


def bad_rating_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value cannot be parsed, null values included, unchanged."""
    parsed = _message_fields(messages)
    invalid = where_computed(parsed.select("*", (~_message_valid()).alias("_ok")), "_ok")
    return invalid.select("msg_offset", "msg_partition", "arrived_at", "value")


def event_rows(messages: DataFrame) -> DataFrame:
    """Valid events in the rating-log layout: offset plus a bigint-keyed rating row."""
    return parse_rating_messages(messages).select(
        "msg_offset",
        F.col("userId").cast("bigint").alias("userId"),
        F.col("productId").cast("bigint").alias("productId"),
        "score",
        "timestamp",
    )


def rating_stream(
    spark: SparkSession,
    fmt: str = "kafka",
    path: str | None = None,
    **options: str,
) -> DataFrame:
    """A streaming DataFrame of raw messages: msg_offset, msg_partition, arrived_at, value.

    With ``fmt='kafka'`` pass ``kafka.bootstrap.servers`` and ``subscribe``;
    reading starts at the latest offset unless ``startingOffsets`` says
    otherwise. Offsets repeat across the partitions of a topic, so there
    ``msg_offset`` is offset x 10,000 + partition, which identifies a message
    and grows with time in each partition. Any other format reads files that already hold the message
    columns, which is how a topic archive is replayed.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "latest", **options}
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(
            (F.col("offset") * 10_000 + F.col("partition")).alias("msg_offset"),
            F.col("partition").alias("msg_partition"),
            F.col("timestamp").alias("arrived_at"),
            F.col("value").cast("string").alias("value"),
        )
    reader = spark.readStream.format(fmt).schema(schemas.RATING_MESSAGES).options(**options)
    return reader.load(path)


def message_archive_stream(spark: SparkSession, root: str, batch_bytes: int = REPLAY_BATCH_BYTES) -> DataFrame:
    """The stored message log of ``root`` replayed as a stream, in micro-batches of files that hold up to ``batch_bytes``."""
    path = stream_source_path(spark, source_path(root, "rating_messages"))
    return rating_stream(spark, fmt="parquet", path=path, maxBytesPerTrigger=str(batch_bytes))
