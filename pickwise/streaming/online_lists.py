"""OnlineUserRecommends: a snapshot of all lists and the updates of later micro-batches.

The online job writes the lists of each micro-batch to a folder of its own.
A reader takes, for every user, the list of the newest batch over the snapshot
and all updates. Folding writes the same lists as a new snapshot beside the
old one, compares what readers see before and after for every user, and only
then switches. A snapshot names the batches that it holds; their folders are
no longer read and may be deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickwise import schemas
from pickwise.session import new_work_dir
from pickwise.sources.tables import commit_version, read_source, read_versions
from pickwise.streaming import runner

TABLE = "OnlineUserRecommends"
FOLDED = T.StructType([T.StructField("batch_id", T.LongType())])


def newest_lists(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """userId, batch_id and recommends of every user's newest list; at equal batch_id the snapshot's stays.

    Lists are taken whole, empty ones too. Repeated rows change nothing.
    """
    columns = schemas.ONLINE_LISTS.fieldNames()
    rows = snapshot.select(*columns, F.lit(1).alias("kept")).unionByName(updates.select(*columns, F.lit(0).alias("kept")))
    newest = rows.groupBy("userId").agg(F.max_by(F.struct("batch_id", "recommends"), F.struct("batch_id", "kept")).alias("list"))
    return newest.select("userId", "list.*")


def snapshot_of(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lists of the last fold."""
    return read_versions(spark, f"{out_dir}/{TABLE}", schemas.ONLINE_LISTS)


def unfolded_batches(spark: SparkSession, out_dir: str) -> list[int]:
    """Finished batches of updates that the snapshot does not hold yet, oldest first."""
    folded = {r[0] for r in read_versions(spark, f"{out_dir}/{TABLE}", FOLDED, "folded").collect()}
    return [n for n in runner.finished_batches(spark, f"{out_dir}/{TABLE}/updates") if n > max(folded, default=-1)]


def updates_of(spark: SparkSession, out_dir: str, batches: list[int]) -> DataFrame:
    """The lists that ``batches`` wrote."""
    if not batches:
        return spark.createDataFrame([], schemas.ONLINE_LISTS)
    root = f"{out_dir}/{TABLE}/updates"
    return spark.read.schema(schemas.ONLINE_LISTS).option("basePath", root).parquet(*(runner.batch_folder(root, n) for n in batches))


def read_lists(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current lists: userId, recommends."""
    updates = updates_of(spark, out_dir, unfolded_batches(spark, out_dir))
    return newest_lists(snapshot_of(spark, out_dir), updates).select("userId", "recommends")


def publish_snapshot(spark: SparkSession, table: str, snapshot: DataFrame, updates: DataFrame, upto: int | None) -> None:
    """Fold ``updates`` into ``snapshot`` and switch the versioned ``table`` to the result.

    ``upto`` is the newest batch of the updates. The new snapshot is compared
    with what a reader of snapshot and updates sees; on any difference the job
    fails and the old snapshot stays.
    """

    def same_lists(written: str) -> None:
        after = spark.read.schema(schemas.ONLINE_LISTS).parquet(f"{written}/rows")
        seen = snapshot.select("userId", "batch_id", "recommends").unionByName(updates.select("userId", "batch_id", "recommends"))
        last = seen.groupBy("userId").agg(F.max("batch_id").alias("batch_id"))
        # Every user once, with a list that was written by their newest batch.
        held = seen.join(last, ["userId", "batch_id"], "left_semi").select("userId", "batch_id", F.xxhash64("recommends").alias("list"))
        new = after.select("userId", "batch_id", F.xxhash64("recommends").alias("list"))
        found = new.join(held.distinct(), ["userId", "batch_id", "list"], "left_semi").count()
        if not found == after.count() == last.count():
            raise RuntimeError(f"the new snapshot at {written} differs from the lists that readers see; the old one stays")

    parts = {"rows": newest_lists(snapshot, updates), "folded": spark.createDataFrame([(upto,)] if upto is not None else [], FOLDED)}
    commit_version(spark, table, parts, full=True, check=same_lists)


def fold_lists(spark: SparkSession, out_dir: str) -> None:
    """Fold the finished updates into a new snapshot; the online job may go on writing."""
    batches = unfolded_batches(spark, out_dir)
    if batches:
        updates = updates_of(spark, out_dir, batches)
        publish_snapshot(spark, f"{out_dir}/{TABLE}", snapshot_of(spark, out_dir), updates, max(batches))


def online_upsert_compaction(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Fold the stored list updates into the stored snapshot; returns the new one: userId, batch_id, recommends."""
    table = f"{warehouse or new_work_dir(spark, 'lists')}/{TABLE}"
    updates = read_source(spark, root, "online_updates")
    newest = updates.agg(F.max("batch_id")).first()[0]
    publish_snapshot(spark, table, read_source(spark, root, "online_lists"), updates, newest)
    return read_versions(spark, table, schemas.ONLINE_LISTS)
