"""The rating event log: every valid event from the topic, exactly once.

Each micro-batch writes its valid events to ``log/batch_id=<n>`` and its
invalid messages to ``quarantine/batch_id=<n>``. The checkpoint records
the stream position, so a restart resumes after the last finished batch
and a replayed batch overwrites its own folders. Later jobs read the log
as a rating table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pickwise import schemas
from pickwise.session import new_work_dir, path_exists
from pickwise.sources.messages import bad_rating_messages, event_rows, message_archive_stream
from pickwise.streaming import runner

LOG_SCHEMA = T.StructType(schemas.EVENTS.fields + [T.StructField("batch_id", T.LongType())])


def record_batch(batch: DataFrame, batch_id: int, log: str, quarantine: str) -> None:
    """Write one micro-batch's valid events to the log and its invalid messages to quarantine."""
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        runner.write_batch(event_rows(batch), log, batch_id)
        runner.write_batch(bad_rating_messages(batch), quarantine, batch_id)
    finally:
        batch.unpersist()


def read_log(spark: SparkSession, log: str, upto: int | None = None) -> DataFrame:
    """The logged events (msg_offset, userId, productId, score, timestamp, batch_id), optionally up to a batch."""
    if not path_exists(spark, log):
        return spark.createDataFrame([], LOG_SCHEMA)
    df = spark.read.schema(LOG_SCHEMA).parquet(log)
    return df.where(F.col("batch_id") <= upto) if upto is not None else df


def read_batches(spark: SparkSession, log: str, batches: list[int]) -> DataFrame:
    """The logged events of ``batches``."""
    return spark.read.schema(schemas.EVENTS).parquet(*(runner.batch_folder(log, n) for n in batches))


def log_events(
    messages: DataFrame,
    out_dir: str,
    trigger: str = runner.DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Start logging the streaming ``messages`` under ``out_dir`` (log, quarantine, checkpoint)."""
    log, quarantine = f"{out_dir}/log", f"{out_dir}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        record_batch(batch, batch_id, log, quarantine)

    return runner.start(messages, handle, f"{out_dir}/_checkpoint", trigger, available_now, name=None)


def rating_event_log(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the stored message log through the event logger and return the log.

    Columns: msg_offset, userId, productId, score, timestamp.
    """
    out = out_dir or new_work_dir(spark, "event_log")
    stream = message_archive_stream(spark, root)
    log_events(stream, out, available_now=True).awaitTermination()
    return read_log(spark, f"{out}/log").drop("batch_id")
