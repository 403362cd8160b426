"""Streaming jobs: restarts and replayed batches change nothing; stream equals batch."""

from __future__ import annotations

import datetime as dt
import os

import online_fixtures as fx
import pyarrow as pa
import pyarrow.parquet as pq
from compare import assert_same_rows

from pickwise import schemas
from pickwise.operators import stats
from pickwise.sources.messages import event_rows, message_archive_stream, rating_stream
from pickwise.streaming import event_log, live_stats

ARROW_MESSAGES = pa.schema(
    [("msg_offset", pa.int64()), ("msg_partition", pa.int32()),
     ("arrived_at", pa.timestamp("us", tz="UTC")), ("value", pa.string())]
)


def _drop(folder: str, name: str, values: list[str | None], first_offset: int) -> None:
    t0 = dt.datetime(2024, 12, 20, tzinfo=dt.timezone.utc)
    table = pa.table(
        {
            "msg_offset": list(range(first_offset, first_offset + len(values))),
            "msg_partition": [0] * len(values),
            "arrived_at": [t0 + dt.timedelta(seconds=first_offset + i) for i in range(len(values))],
            "value": values,
        },
        schema=ARROW_MESSAGES,
    )
    pq.write_table(table, os.path.join(folder, name))


def _forget_last_commit(out_dir: str) -> None:
    commits = os.path.join(out_dir, "_checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def _lists(df):
    return {r["userId"]: [(e["productId"], round(e["score"], 6)) for e in r["recommends"]] for r in df.collect()}


def _stream(spark, src):
    return rating_stream(spark, fmt="parquet", path=src, maxFilesPerTrigger="1")


def test_event_log_writes_every_valid_message_once(spark, scratch):
    src, out = os.path.join(scratch, "topic"), os.path.join(scratch, "log")
    os.makedirs(src)
    values = [f"{u}|{p}|{(u + p) % 9 / 2 + 1}|{1734500000 + u * 10 + p}" for u in range(1, 6) for p in range(1, 5)]
    bad = ["1|2|3", "", None, "x|1|2.0|3", "1|2|3,5|4", "1|2|3.0|1734500000000"]
    _drop(src, "a.parquet", values[:10] + bad[:3], 0)
    event_log.log_events(_stream(spark, src), out, available_now=True).awaitTermination()
    _drop(src, "b.parquet", values[10:] + bad[3:] + values[:2], 100)
    event_log.log_events(_stream(spark, src), out, available_now=True).awaitTermination()
    _forget_last_commit(out)
    event_log.log_events(_stream(spark, src), out, available_now=True).awaitTermination()
    log = event_log.read_log(spark, os.path.join(out, "log"))
    assert log.count() == log.select("msg_offset").distinct().count() == len(values) + 2
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == len(bad)


def test_live_statistics_equal_batch_after_restarts(spark, scratch):
    src = os.path.join(scratch, "topic")
    os.makedirs(src)
    base = spark.createDataFrame(
        [(1, 10, 4.0, 1656633599), (2, 10, None, 1656633600), (3, 20, 2.0, 0)], schemas.RATINGS
    )
    first = ["5|10|5.0|1656633599", "5|30|1.0|1656633600", "bad"]
    second = ["6|10|3.0|1654041600", "6|20|4.5|0", "5|10|5.0|1656633599"]
    _drop(src, "a.parquet", first, 0)
    hot_dir, avg_dir = os.path.join(scratch, "hot"), os.path.join(scratch, "avg")

    def run():
        for q in live_stats.run_hot_products(_stream(spark, src), base, hot_dir, available_now=True):
            q.awaitTermination()
        for q in live_stats.run_average_ratings(_stream(spark, src), base, avg_dir, available_now=True):
            q.awaitTermination()

    run()
    _drop(src, "b.parquet", second, 100)
    run()
    _forget_last_commit(hot_dir)
    _forget_last_commit(avg_dir)
    run()
    events = event_rows(fx.messages(spark, first + second)).select("userId", "productId", "score", "timestamp")
    everything = base.unionByName(events)
    assert_same_rows(
        live_stats.read_hot_products(spark, hot_dir),
        stats.monthly_hot_products(everything).select("productId", "time", "count").toPandas(),
    )
    assert_same_rows(live_stats.read_average_ratings(spark, avg_dir), stats.average_ratings(everything).toPandas())


def test_a_replay_reads_small_files_together(spark, scratch):
    topic = os.path.join(scratch, "rating_messages.parquet")
    os.makedirs(topic)
    for n in range(6):
        _drop(topic, f"b{n}.parquet", [f"{n}|1|4.0|{n}"], n)
    for batch_bytes, batches in ((1 << 20, {0}), (1, set(range(6)))):
        out = os.path.join(scratch, f"log{batch_bytes}")
        event_log.log_events(message_archive_stream(spark, scratch, batch_bytes), out, available_now=True).awaitTermination()
        rows = event_log.read_log(spark, f"{out}/log").collect()
        assert sorted(r["userId"] for r in rows) == list(range(6))
        assert {r["batch_id"] for r in rows} == batches
