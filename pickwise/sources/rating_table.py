"""The stored Rating table, which every job that adds or reads ratings shares.

Ratings arrive in dropped text files, as messages of the topic and through the
online job's event log. Each addition is one version of the table and holds,
next to its rows, what shows that they were added: file names, message offsets
and log batches. Rows and records are published together, so additions may
stop anywhere, run again and follow one another in any order without losing
or doubling a rating.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickwise import schemas
from pickwise.sources import lines as L
from pickwise.sources.messages import bad_rating_messages, event_rows
from pickwise.sources.tables import clustered, commit_version, current_versions, read_versions

COLUMNS = schemas.RATINGS.fieldNames()

# Rows keep the offset of the message that they came from; null for all others.
ROWS = schemas.with_field(schemas.RATINGS, "msg_offset", T.LongType())
OFFSETS = T.StructType([T.StructField("msg_offset", T.LongType())])
LOG_MARK = T.StructType([T.StructField("batch_id", T.LongType())])
FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("loaded", T.LongType()),
        T.StructField("rejected", T.LongType()),
    ]
)

WITHDRAWN = T.StructType([T.StructField("file_name", T.StringType())])

# What a version that replaces the table takes over from those before it, next to the rows.
RECORDS = {
    "files": FILES,
    "rejected_lines": schemas.TEXT_LINES,
    "rejected_messages": schemas.RATING_MESSAGES,
    "log_mark": LOG_MARK,
}


def ratings(spark: SparkSession, table: str) -> DataFrame:
    """All ratings of the table: userId, productId, score, timestamp."""
    return read_versions(spark, table, ROWS).select(*COLUMNS)


def rows_with_offsets(spark: SparkSession, table: str) -> DataFrame:
    """All ratings with the offset of the message that each came from, null for all others."""
    return read_versions(spark, table, ROWS)


def loaded_files(spark: SparkSession, table: str) -> DataFrame:
    """Every file loaded into the table: file_name, lines, loaded, rejected."""
    return read_versions(spark, table, FILES, "files")


def rejected_lines(spark: SparkSession, table: str) -> DataFrame:
    """The invalid lines of the loaded files."""
    return read_versions(spark, table, schemas.TEXT_LINES, "rejected_lines")


def start(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Let the table begin with ``rows`` unless it has a committed version."""
    if not current_versions(spark, table):
        commit_version(spark, table, {"rows": _without_offset(rows)}, full=True)


def _without_offset(rows: DataFrame) -> DataFrame:
    typed = (F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.RATINGS)
    return rows.select(*typed, F.lit(None).cast("bigint").alias("msg_offset"))


def _commit_lines(spark: SparkSession, lines: DataFrame, table: str, full: bool) -> None:
    checked = L.checked_ratings(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not full and checked.isEmpty():
            return
        files = checked.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if("valid").alias("loaded"), F.count_if(~F.col("valid")).alias("rejected")
        )
        parts = {
            "rows": clustered(_without_offset(checked.where("valid")), ["userId", "productId", "timestamp"]),
            "files": files,
            "rejected_lines": checked.where(~F.col("valid")).select("file_name", "line_no", "line"),
        }
        commit_version(spark, table, parts, full)
    finally:
        checked.unpersist()


def replace_from_lines(spark: SparkSession, lines: DataFrame, table: str) -> None:
    """Replace the whole table with the valid ``lines`` (file_name, line_no, line)."""
    _commit_lines(spark, lines, table, full=True)


def add_files(spark: SparkSession, lines: DataFrame, table: str) -> None:
    """Add the valid ``lines`` of every file that the table has not loaded yet."""
    _commit_lines(spark, lines.join(loaded_files(spark, table), "file_name", "left_anti"), table, full=False)


def _not_added(spark: SparkSession, messages: DataFrame, table: str) -> DataFrame:
    """``messages`` whose msg_offset is neither among the ratings nor among the rejected messages.

    Offsets grow with time, so their range lets the scan skip all but the newest files.
    """
    low, high = messages.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    added = read_versions(spark, table, ROWS).select("msg_offset")
    added = added.unionByName(read_versions(spark, table, OFFSETS, "rejected_messages"))
    added = added.where(F.col("msg_offset").between(F.lit(low).cast("bigint"), F.lit(high).cast("bigint")))
    return messages.join(added, "msg_offset", "left_anti")


def add_messages(spark: SparkSession, messages: DataFrame, table: str) -> None:
    """Add a rating for every valid message that is not in the table yet; set invalid ones aside.

    ``msg_offset`` identifies a message, here and in ``add_logged``.
    """
    fresh = _not_added(spark, messages, table).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not fresh.isEmpty():
            parts = {"rows": event_rows(fresh).select(*ROWS.fieldNames()), "rejected_messages": bad_rating_messages(fresh)}
            commit_version(spark, table, parts)
    finally:
        fresh.unpersist()


def folded_batch(spark: SparkSession, table: str) -> int:
    """The newest log batch in the table, -1 for none."""
    newest = read_versions(spark, table, LOG_MARK, "log_mark").agg(F.max("batch_id")).first()[0]
    return -1 if newest is None else newest


def add_logged(spark: SparkSession, events: DataFrame, upto: int, table: str) -> None:
    """Add the logged ``events`` of the batches up to ``upto``, each message once."""
    fresh = _not_added(spark, events.dropDuplicates(["msg_offset"]), table)
    parts = {"rows": fresh.select(*ROWS.fieldNames()), "log_mark": spark.createDataFrame([(upto,)], LOG_MARK)}
    commit_version(spark, table, parts)


def withdraw_files(spark: SparkSession, lines: DataFrame, names: DataFrame, table: str) -> None:
    """Take the rows of the loaded files ``names`` (file_name) out of the table, for each file once.

    ``lines`` holds the files' text. For every valid line one equal row goes, never
    one that came from a message. The files still count as loaded, so they do not come back.
    """
    known = read_versions(spark, table, WITHDRAWN, "withdrawn")
    loaded = loaded_files(spark, table).select("file_name")
    fresh = names.join(loaded, "file_name", "left_semi").join(known, "file_name", "left_anti")
    if fresh.isEmpty():
        return
    gone = _without_offset(L.load_rating_lines(lines.join(fresh, "file_name", "left_semi")))
    gone = gone.groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("gone"))
    rows = read_versions(spark, table, ROWS)
    loose = rows.where("msg_offset is null").select(*COLUMNS)
    # Equal rows are counted and not gathered, so a row that repeats very often stays spread over the tasks.
    held = loose.join(gone.select(*COLUMNS), COLUMNS, "left_semi").groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("held"))
    left = held.join(gone, COLUMNS).where("held > gone")
    left = left.withColumn("n", F.explode(F.sequence(F.lit(1), F.col("held") - F.col("gone"))))
    kept = loose.join(gone, COLUMNS, "left_anti").unionByName(left.select(*COLUMNS))
    kept = _without_offset(kept).unionByName(rows.where("msg_offset is not null"))
    parts = {name: read_versions(spark, table, schema, name) for name, schema in RECORDS.items()}
    parts |= {"rows": clustered(kept, ["userId", "productId", "timestamp"]), "withdrawn": known.unionByName(fresh)}
    commit_version(spark, table, parts, full=True)
