"""The online job: re-rank a user's list after each rating event from the topic.

Two streaming queries share the topic:

* the quarantine query appends invalid messages to ``quarantine`` (a file
  sink, exactly once through its own checkpoint);
* the scoring query parses the valid events and keeps what it needs of each
  user in Spark's state store: the 21 newest events, and one entry for each
  product rated through events. A batch adds its new entries and leaves the
  others as they are.

For each micro-batch ``n`` of the scoring query, ``foreachBatch``:

1. writes the batch's valid events to ``log/batch_id=<n>``, the rating log
   that later jobs read as a rating table; the state store is the recent
   cache, already updated when the batch arrives here;
2. re-scores the batch's users from their state, their stored ratings, their
   cached lists and the similarity lists of their trigger and candidates.
   All three are read from bucketed copies, of which a batch reads only the
   buckets of its own users and products;
3. writes their lists, empty ones included, to
   ``OnlineUserRecommends/updates/batch_id=<n>``.

Stored ratings come from the versioned Rating table. A version that was
committed since the last batch is copied into buckets first, so ratings
loaded or folded in meanwhile count from the next batch on. Similarity lists
are read anew at every start.

Per-batch work therefore follows the batch, not the length of the log. A
replayed batch restarts from the state of the batch before it and
overwrites its own folders, so it changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from pickwise import schemas
from pickwise.operators import online
from pickwise.operators.similarity import ranked_edges
from pickwise.session import folder_names, new_work_dir, table_complete
from pickwise.sources import rating_table
from pickwise.sources.history import looked_up, parsed_history
from pickwise.sources.messages import bad_rating_messages, event_rows, message_archive_stream
from pickwise.sources.tables import (
    bucket_count,
    buckets_with,
    current_versions,
    read_buckets,
    read_source,
    version_path,
    write_buckets,
)
from pickwise.streaming import runner
from pickwise.streaming.online_lists import TABLE, read_lists

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

HISTORY = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("position", T.IntegerType()),
                        T.StructField("productId", T.LongType()),
                        T.StructField("score", T.DoubleType()),
                    ]
                )
            ),
        ),
    ]
)

RATED = T.StructType([T.StructField("userId", T.LongType()), T.StructField("productId", T.LongType())])
EDGES = T.StructType(
    [
        T.StructField("productId", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("similarId", T.LongType()),
        T.StructField("similarity", T.DoubleType()),
    ]
)

# What the state sends on: a user's new events, their newest events and all products rated through events.
NEW, RECENT, RATED_PRODUCT = "new", "recent", "rated"
EVENT = ["msg_offset", "productId", "score", "timestamp"]
EVENT_STATE = "msg_offset long, productId long, score double, timestamp long"
USER_ROWS = f"userId long, kind string, {EVENT_STATE}"


class UserRatings(StatefulProcessor):
    """A user's newest ``online.RECENT_ENTRIES`` events by (timestamp, msg_offset), and every product rated through events."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.recent = handle.getListState("recent", EVENT_STATE)
        self.rated = handle.getListState("rated", "productId long")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = [event for batch in rows for event in zip(*(batch[c].tolist() for c in EVENT))]
        known = [tuple(event) for event in self.recent.get()]
        recent = sorted(known + new, key=lambda event: (event[3], event[0]), reverse=True)[: online.RECENT_ENTRIES]
        self.recent.put(recent)
        rated = [product for (product,) in self.rated.get()]
        added = list({event[1] for event in new} - set(rated))
        if added:
            self.rated.appendList([(product,) for product in added])
        out = [(NEW, *event) for event in new] + [(RECENT, *event) for event in recent]
        out += [(RATED_PRODUCT, 0, product, 0.0, 0) for product in rated + added]
        frame = pd.DataFrame(out, columns=["kind", *EVENT])
        frame.insert(0, "userId", key[0])
        yield frame

    def close(self) -> None:
        pass


def user_updates(messages: DataFrame) -> DataFrame:
    """For every user with new events in ``messages``: those events and the user's state after them, one row each."""
    return event_rows(messages).groupBy("userId").transformWithStateInPandas(UserRatings(), USER_ROWS, "Update", "None")


class Lookups:
    """Bucketed copies of what scoring looks up by user or product, under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, table: str, history_lists: DataFrame, product_similars: DataFrame):
        self.spark, self.table = spark, table
        # The first start decides the number of buckets, so that a restart finds its copies again.
        known = [name.removeprefix("buckets=") for name in folder_names(spark, folder)]
        self.buckets = int(known[0]) if known else bucket_count(rating_table.ratings(spark, table))
        self.folder = f"{folder}/buckets={self.buckets}"
        self.copied: set[int] = set()
        if not table_complete(spark, f"{self.folder}/history"):
            write_buckets(parsed_history(looked_up(history_lists)), f"{self.folder}/history", ["userId"], self.buckets)
        # Written at every start, so that a restart uses the similarity lists of the latest model run.
        write_buckets(ranked_edges(product_similars), f"{self.folder}/edges", ["productId", "rank"], self.buckets)

    def rating_copies(self) -> list[str]:
        """The copies of all committed versions of the Rating table; missing ones are made."""
        versions = current_versions(self.spark, self.table)
        paths = {v: f"{self.folder}/ratings/{v}" for v in versions}
        for v in versions:
            if v not in self.copied and not table_complete(self.spark, paths[v]):
                rows = self.spark.read.schema(rating_table.ROWS).parquet(f"{version_path(self.table, v)}/rows")
                write_buckets(rows.select("userId", "productId"), paths[v], ["userId", "productId"], self.buckets)
            self.copied.add(v)
        return list(paths.values())

    def of_users(self, users: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Stored ratings (userId, productId) and cached lists of ``users``."""
        chosen = buckets_with(users, "userId", self.buckets)
        ratings = read_buckets(self.spark, self.rating_copies(), RATED, chosen)
        history = read_buckets(self.spark, [f"{self.folder}/history"], HISTORY, chosen)
        return ratings.join(users, "userId", "left_semi"), history.join(users, "userId", "left_semi")

    def edges_of(self, products: DataFrame, key: str) -> DataFrame:
        """Ranked similarity edges of the buckets that hold the products in column ``key``."""
        return read_buckets(self.spark, [f"{self.folder}/edges"], EDGES, buckets_with(products, key, self.buckets))


def score_users(updates: DataFrame, lookups: Lookups, held: list[DataFrame]) -> DataFrame:
    """Online lists of the users in ``updates`` from their state and stored data.

    Results that several steps read are persisted and appended to ``held``;
    the caller releases them after the batch.
    """

    def hold(df: DataFrame) -> DataFrame:
        held.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return held[-1]

    users = hold(updates.select("userId").distinct())
    recent = updates.where(F.col("kind") == RECENT)
    stored, history = lookups.of_users(users)
    rated = updates.where(F.col("kind") == RATED_PRODUCT).select("userId", "productId")
    rated = hold(rated.unionByName(stored).distinct())
    triggers = hold(online.triggers(recent))
    candidates = hold(online.candidates(triggers, rated, lookups.edges_of(triggers, "trigger")))
    window = online.recent_window(recent.select("userId", *EVENT), history)
    detail = online.priority_detail(candidates, window, lookups.edges_of(candidates, "productId"))
    return online.nest_priorities(detail, users)


def run_online(
    messages: DataFrame,
    history_lists: DataFrame,
    ratings: str,
    product_similars: DataFrame,
    out_dir: str,
    trigger: str = runner.DEFAULT_TRIGGER,
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Start the online job on the streaming ``messages``; state and outputs live under ``out_dir``.

    ``ratings`` is the path of the versioned Rating table, which other jobs
    may change meanwhile. Returns the scoring query and the quarantine query.
    """
    spark = messages.sparkSession
    lookups = Lookups(spark, f"{out_dir}/_lookups", ratings, history_lists, product_similars)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        held: list[DataFrame] = []
        try:
            new_events = batch.where(F.col("kind") == NEW).select(*schemas.EVENTS.fieldNames())
            runner.write_batch(new_events, f"{out_dir}/log", batch_id)
            runner.write_batch(score_users(batch, lookups, held), f"{out_dir}/{TABLE}/updates", batch_id)
        finally:
            for df in held:
                df.unpersist()
            batch.unpersist()

    # Only this store keeps several states for a user and adds entries without rewriting a list; a query keeps the one that it was started with.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        scoring = runner.start(
            user_updates(messages), handle, f"{out_dir}/_checkpoint", trigger, available_now, output_mode="update"
        )
    finally:
        spark.conf.set(STATE_STORE, before)
    return [scoring, quarantine(messages, out_dir, trigger, available_now)]


def quarantine(messages: DataFrame, out_dir: str, trigger: str, available_now: bool) -> StreamingQuery:
    """Append the invalid messages of the stream to ``out_dir/quarantine``, exactly once."""
    w = (
        bad_rating_messages(messages)
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{out_dir}/_checkpoint_quarantine")
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()


def online_recommendation_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the stored message log through the online job; return OnlineUserRecommends.

    Columns: userId, recommends.
    """
    out = out_dir or new_work_dir(spark, "online_stream")
    rating_table.start(spark, read_source(spark, root, "ratings"), f"{out}/Rating")
    queries = run_online(
        message_archive_stream(spark, root),
        read_source(spark, root, "history_lists"),
        f"{out}/Rating",
        read_source(spark, root, "product_similars"),
        out,
        available_now=True,
    )
    for q in queries:
        q.awaitTermination()
    return read_lists(spark, out)
