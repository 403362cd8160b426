"""Starting streaming queries and the folders they write.

Every sink here is idempotent per micro-batch: batch ``n`` writes only the
folder ``batch_id=n`` and replaces it whole. When a query restarts from its
checkpoint, Structured Streaming replays the last unfinished batch with
the same id and the same offsets, so the replay overwrites what the
interrupted attempt left and nothing is written twice.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pickwise.session import folder_names, table_complete

DEFAULT_TRIGGER = "2 seconds"


def batch_folder(root: str, batch_id: int) -> str:
    """The folder micro-batch ``batch_id`` owns under ``root``."""
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace micro-batch ``batch_id``'s folder under ``root`` with ``df``."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def finished_batches(spark: SparkSession, root: str) -> list[int]:
    """The batches under ``root`` whose write has succeeded, up to the first that has not, oldest first."""
    names = folder_names(spark, root)
    batches = sorted(int(name.removeprefix("batch_id=")) for name in names if name.startswith("batch_id="))
    return list(takewhile(lambda n: table_complete(spark, batch_folder(root, n)), batches))


def start(
    writer_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Start ``writer_df`` with ``handler`` called once per micro-batch.

    ``available_now`` processes everything available and stops, which is how
    a backlog is caught up or a test runs; otherwise the query fires every
    ``trigger``.
    """
    w = writer_df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()


def latest_per_key(updates: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """For every key, the values written by the newest micro-batch that touched it."""
    packed = F.struct(*[F.col(v) for v in values])
    latest = updates.groupBy(*key).agg(F.max_by(packed, F.col("batch_id")).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])
