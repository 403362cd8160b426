"""Reading and writing whole tables.

Tables are Parquet folders by default. The format is a parameter so that a
deployment can point the same jobs at another Spark data source (for
example a document store connector) without code changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickwise import schemas
from pickwise.schemas import with_field
from pickwise.session import create_marker, folder_names, path_exists, source_path


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored input table ``name`` from a folder of Parquet tables, with its declared schema."""
    return spark.read.schema(schemas.SOURCES[name]).parquet(source_path(root, name))


def read_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Typed scan of a stored table, flat or nested."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> None:
    """Replace the whole table at ``path`` with ``df``.

    The output committer publishes the new files only when every task has
    finished, so a failed run leaves no half-written table behind.
    """
    df.write.format(fmt).options(**options).mode("overwrite").save(path)


def clustered(df: DataFrame, keys: list[str], sort_keys: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned by ``keys`` and sorted by ``sort_keys`` (``keys`` by default), ready to be written.

    Every output file then covers a narrow range of ``keys``, so Parquet
    min/max statistics let a filter on them skip most files, and a filter on a
    second key skips row groups. This is the lookup layout that indexes give a
    document store.

    Give a second key after the lookup key so that a single hot key is
    split over several files instead of landing in one task. The file
    count follows the input's partitioning, which Spark sizes from
    ``spark.sql.files.maxPartitionBytes``, and is at least the session's
    parallelism so that small tables are still split into key ranges.
    """
    n = partitions or max(df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism, 1)
    return df.repartitionByRange(n, *[F.col(k) for k in keys]).sortWithinPartitions(*(sort_keys or keys))


def write_clustered(df: DataFrame, path: str, keys: list[str]) -> None:
    """Replace the table at ``path`` with the rows of ``df``, clustered by ``keys``."""
    clustered(df, keys).write.mode("overwrite").parquet(path)


# --- committed versions ---------------------------------------------------------------------------
#
# A versioned table is a folder of numbered versions, ``version=<n>``, plus
# a ``_commits`` folder holding one empty marker file per finished version.
# A version holds one or more parts (``rows`` and what belongs to them, such
# as the names of the files they came from). It either adds to the versions
# before it or, marked ``<n>-full``, replaces them. All parts become visible
# with the marker, so a writer that stops part way changes nothing: its folder
# is written over by the next run. One writer at a time may change a table.


def current_versions(spark: SparkSession, root: str) -> list[int]:
    """The committed versions that make up the table at ``root``: the newest full one and all after it."""
    markers = [name.partition("-") for name in folder_names(spark, f"{root}/_commits")]
    versions = sorted((int(number), kind == "full") for number, _, kind in markers if number.isdigit())
    start = max((n for n, full in versions if full), default=0)
    return [n for n, _ in versions if n >= start]


def version_path(root: str, version: int) -> str:
    """Folder of one version of a versioned table."""
    return f"{root}/version={version}"


def commit_version(
    spark: SparkSession,
    root: str,
    parts: dict[str, DataFrame],
    full: bool = False,
    check: Callable[[str], None] | None = None,
) -> None:
    """Write ``parts`` as the next version of the table at ``root`` and publish them together.

    A ``full`` version replaces the table; readers keep seeing the old rows
    until it is complete. ``check`` gets the folder of the written version and
    keeps it from being published by raising.
    """
    version = max(current_versions(spark, root), default=-1) + 1
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(f"{version_path(root, version)}/{name}")
    if check is not None:
        check(version_path(root, version))
    create_marker(spark, f"{root}/_commits/{version}{'-full' if full else ''}")


def read_versions(spark: SparkSession, root: str, schema: T.StructType, part: str = "rows") -> DataFrame:
    """One part of the versioned table at ``root``, over all current versions that have it."""
    paths = [f"{version_path(root, v)}/{part}" for v in current_versions(spark, root)]
    paths = [p for p in paths if path_exists(spark, p)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


# --- bucketed layout -------------------------------------------------------------------------------

MIN_BUCKETS = 16
MAX_BUCKETS = 4096
BUCKET = "key_bucket"


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of the id in column ``key``: a stable hash modulo ``buckets``."""
    return F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(buckets)).cast("int")


def bucket_count(df: DataFrame) -> int:
    """Buckets for a bucketed copy of ``df``: eight per input partition or core, within bounds."""
    n = max(df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism)
    return max(MIN_BUCKETS, min(MAX_BUCKETS, 8 * n))


def write_buckets(df: DataFrame, path: str, keys: list[str], buckets: int) -> None:
    """Replace the table at ``path`` with ``df``, one folder for each bucket of the first of ``keys``.

    Rows are range-partitioned by bucket and ``keys`` before writing, so each
    task writes a few neighbouring buckets. Give a second key where one id may
    hold many rows; it then spreads over several files.
    """
    n = max(df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism, 1)
    bucketed = df.withColumn(BUCKET, bucket_of(keys[0], buckets))
    ordered = bucketed.repartitionByRange(n, BUCKET, *keys).sortWithinPartitions(BUCKET, *keys)
    ordered.write.mode("overwrite").partitionBy(BUCKET).parquet(path)


def buckets_with(keys: DataFrame, key: str, buckets: int) -> list[int]:
    """The buckets that hold the ids in column ``key`` of ``keys``: at most ``buckets``, however many ids there are."""
    return [r[0] for r in keys.select(bucket_of(key, buckets)).distinct().collect()]


def read_buckets(spark: SparkSession, paths: list[str], schema: T.StructType, chosen: list[int]) -> DataFrame:
    """The rows in the ``chosen`` buckets of the tables at ``paths``; the scan lists no other folders."""
    found = spark.createDataFrame([], schema)
    for path in paths:
        table = spark.read.schema(with_field(schema, BUCKET, T.IntegerType())).parquet(path)
        found = found.unionByName(table.where(F.col(BUCKET).isin(chosen)).select(*schema.fieldNames()))
    return found
