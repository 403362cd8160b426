"""Declared schemas of every table the library reads or writes.

Schemas are declared, never inferred, so that a scan fails loudly on drift
and Parquet readers only decode the declared columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

RECOMMENDATION = T.StructType(
    [T.StructField("productId", T.LongType()), T.StructField("score", T.DoubleType())]
)
RECOMMENDATIONS = T.ArrayType(RECOMMENDATION)

# Stored inputs.
RATINGS = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("productId", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)
TEXT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)
RATING_MESSAGES = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)
HISTORY_LISTS = T.StructType(
    [
        T.StructField("history_key", T.StringType()),
        T.StructField("entries", T.ArrayType(T.StringType())),
    ]
)
PRODUCT_SIMILARS = T.StructType(
    [T.StructField("productId", T.LongType()), T.StructField("recommends", RECOMMENDATIONS)]
)
PRODUCT_FACTORS = T.StructType(
    [
        T.StructField("productId", T.LongType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]
)
USER_FACTORS = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]
)

ONLINE_LISTS = T.StructType(
    [T.StructField("userId", T.LongType()), T.StructField("batch_id", T.LongType()), T.StructField("recommends", RECOMMENDATIONS)]
)

SOURCES = {
    "ratings": RATINGS,
    "rating_drops": TEXT_LINES,
    "catalog_lines": TEXT_LINES,
    "account_lines": TEXT_LINES,
    "rating_messages": RATING_MESSAGES,
    "history_lists": HISTORY_LISTS,
    "product_similars": PRODUCT_SIMILARS,
    "product_factors": PRODUCT_FACTORS,
    "user_factors": USER_FACTORS,
    "online_lists": ONLINE_LISTS,
    "online_updates": ONLINE_LISTS,
}

# Tables written by the jobs.
PRODUCT = T.StructType(
    [
        T.StructField("productId", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("imageUrl", T.StringType()),
        T.StructField("categories", T.StringType()),
    ]
)
USER = T.StructType(
    [
        T.StructField("userId", T.IntegerType()),
        T.StructField("username", T.StringType()),
        T.StructField("password", T.StringType()),
    ]
)
RECENTLY_HOT_PRODUCTS = T.StructType(
    [
        T.StructField("productId", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("time", T.IntegerType()),
    ]
)
AVERAGE_RATE_PRODUCTS = T.StructType(
    [T.StructField("productId", T.LongType()), T.StructField("avg", T.DoubleType())]
)
USER_RECOMMENDS = T.StructType(
    [T.StructField("userId", T.LongType()), T.StructField("recommends", RECOMMENDATIONS)]
)
EVENTS = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("userId", T.LongType()),
        T.StructField("productId", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)


def with_field(schema: T.StructType, name: str, data_type: T.DataType) -> T.StructType:
    """A copy of ``schema`` with one more field; the shared schemas stay unchanged."""
    return T.StructType(schema.fields + [T.StructField(name, data_type)])
