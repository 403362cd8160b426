"""Text parsing rules, the load job, the once-per-file ingest and the clustered layout."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest

from pickwise import schemas
from pickwise.functions.text import int32_or_null
from pickwise.plans import load_job, resent_job
from pickwise.sources import lines as L
from pickwise.sources import rating_table as R
from pickwise.sources.text_files import text_lines


def _lines(spark, texts, file_name="f.txt"):
    return spark.createDataFrame([(file_name, i + 1, t) for i, t in enumerate(texts)], schemas.TEXT_LINES)


def test_catalog_lines(spark):
    texts = [
        "7^ Blue Mug ^x^ Home|Kitchen ^x^x^x^ http://img.example/7.png ^extra",
        "7^Mug^x^Home",
        " 8^a^b^c^d^e^f^g",
        "9^a^b^c^d^e^f^",
        "10^a^b^^d^e^desc ^ with caret^url",
        "11^\tname\x01^b^^d^e^f^ ",
    ]
    rows = {r["line_no"]: tuple(r)[2:] for r in L.load_products(_lines(spark, texts)).collect()}
    assert rows == {
        1: (7, "Blue Mug", "http://img.example/7.png", "Home|Kitchen"),
        5: (10, "a", "with caret", ""),
        6: (11, "name", "", ""),
    }
    rejected = sorted(r["line_no"] for r in L.rejected_catalog_lines(_lines(spark, texts)).collect())
    assert rejected == [2, 3, 4]


def test_rating_lines(spark):
    texts = [
        "1 7 4.5 1654041600",
        "1 7 4.5 1654041600 ",
        "1 7 4.5 1654041600 app",
        "1  7 4.5 1",
        "1\t7\t4.5\t1",
        "1 7 4,5 1",
        "1 7 4.5 1654041600000",
        "userId productId score timestamp",
        "",
        "1 7 4.5",
        "u1 7 4.5 1",
        "-3 +7 1e1 0",
        "2147483648 7 4.5 1",
    ]
    rows = {r["line_no"]: tuple(r)[2:] for r in L.load_rating_lines(_lines(spark, texts)).collect()}
    assert rows == {
        1: (1, 7, 4.5, 1654041600),
        2: (1, 7, 4.5, 1654041600),
        3: (1, 7, 4.5, 1654041600),
        12: (-3, 7, 10.0, 0),
    }


def test_account_lines_never_return_passwords(spark):
    # made-up accounts with dummy passwords
    texts = ["userId username password", "1 user1 dummy", "2 user2", "x user3 dummy", "3  dummy", ""]
    df = L.load_users(_lines(spark, texts))
    assert "password" not in df.columns
    assert {r["line_no"]: (r["userId"], r["username"]) for r in df.collect()} == {2: (1, "user1"), 5: (3, "")}


def test_ingest_loads_each_file_once(spark, scratch):
    table = os.path.join(scratch, "Rating")
    R.start(spark, spark.createDataFrame([(1, 2, 3.0, 4), (1, 2, 3.0, 4)], schemas.RATINGS), table)
    drops = _lines(spark, ["1 7 4.5 100", "bad line", "2 8 1.0 200"], "in/a.txt").unionByName(
        _lines(spark, ["1 7 4.5 100"], "in/a-again.txt")
    )
    for _ in range(2):
        R.add_files(spark, drops, table)
        report = {r["file_name"]: tuple(r)[1:] for r in R.loaded_files(spark, table).collect()}
        assert report == {"in/a.txt": (3, 2, 1), "in/a-again.txt": (1, 1, 0)}
        assert R.ratings(spark, table).count() == 2 + 3
        assert [r["line"] for r in R.rejected_lines(spark, table).collect()] == ["bad line"]


def test_clustered_ratings_let_a_user_filter_skip_files(spark, scratch, sf001):
    out = load_job.ratings_clustered_by_user(spark, sf001, scratch)
    assert out.count() == spark.read.parquet(os.path.join(sf001, "ratings.parquet")).count()
    files = glob.glob(os.path.join(scratch, "ratings_by_user", "*.parquet"))
    ranges = []
    for f in files:
        stats = pq.ParquetFile(f).metadata.row_group(0).column(0).statistics
        ranges.append((stats.min, stats.max))
    assert len(files) > 1
    some_user = out.select("userId").first()[0]
    touching = [r for r in ranges if r[0] <= some_user <= r[1]]
    assert len(touching) <= max(2, len(files) // 4)


def test_user_bucket_lookup_returns_exact_rows_and_prunes(spark, scratch, odd_dir):
    from pyspark.sql import functions as F

    from pickwise.sources.tables import buckets_with, read_buckets, write_buckets

    ratings = spark.read.schema(schemas.RATINGS).parquet(os.path.join(odd_dir, "ratings.parquet"))
    path = os.path.join(scratch, "by_bucket")
    write_buckets(ratings, path, ["userId", "productId"], 32)
    users = ratings.select("userId").distinct().orderBy("userId").limit(3)
    chosen = buckets_with(users, "userId", 32)
    assert len(chosen) <= 3
    got = read_buckets(spark, [path], schemas.RATINGS, chosen).join(users, "userId", "left_semi")
    want = ratings.join(users, "userId", "left_semi").select(*schemas.RATINGS.fieldNames())
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "key_bucket" in plan and " IN (" in plan
    assert ratings.count() == spark.read.parquet(path).count()
    assert spark.read.parquet(path).where(F.col("score").isNull()).count() == ratings.where("score IS NULL").count()


def test_initial_load_writes_exactly_the_parsed_rows(spark, scratch, odd_dir):
    report = {r["table_name"]: (r["rows_written"], r["lines_rejected"])
              for r in load_job.initial_load(spark, odd_dir, scratch).collect()}
    products = load_job.load_products(spark, odd_dir).drop("file_name", "line_no")
    ratings = load_job.load_rating_lines(spark, odd_dir).drop("file_name", "line_no")
    users = L.load_accounts(spark.read.parquet(os.path.join(odd_dir, "account_lines.parquet"))).drop(
        "file_name", "line_no"
    )
    for name, want in (("Product", products), ("Rating", ratings), ("User", users)):
        path = os.path.join(scratch, name)
        got = R.ratings(spark, path) if name == "Rating" else spark.read.parquet(path)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        assert report[name][0] == want.count()
    by_product = spark.read.parquet(os.path.join(scratch, "Rating_by_product"))
    assert by_product.exceptAll(ratings).count() == 0 and ratings.exceptAll(by_product).count() == 0
    rejected = spark.read.parquet(os.path.join(scratch, "_rejected"))
    rejected_ratings = R.rejected_lines(spark, os.path.join(scratch, "Rating"))
    assert rejected.count() + rejected_ratings.count() == sum(v[1] for v in report.values())


def test_a_line_end_makes_a_number_invalid(spark):
    values = spark.createDataFrame([("5",), ("5\n",), ("5\r",), ("+5",)], "v string")
    assert [r[0] for r in values.select(int32_or_null(values["v"])).collect()] == [5, None, None, 5]


def _append(spark, table, step):
    """One of the ways by which ratings reach the table."""
    if step == "file":
        R.add_files(spark, _lines(spark, ["1 7 4.5 100", "bad"], "a.txt"), table)
    elif step == "messages":
        values = [(1, 0, None, "1|7|4.5|100"), (2, 0, None, "bad"), (3, 0, None, "1|7|4.5|100")]
        R.add_messages(spark, spark.createDataFrame(values, schemas.RATING_MESSAGES), table)
    else:
        logged = [(3, 1, 7, 4.5, 100), (4, 2, 8, 1.0, 200), (4, 2, 8, 1.0, 200)]
        R.add_logged(spark, spark.createDataFrame(logged, schemas.EVENTS), 0, table)


@pytest.mark.parametrize("order", [("file", "messages", "log"), ("log", "messages", "file", "log", "file", "messages")])
def test_all_writers_share_one_table_in_any_order(spark, sf0001, scratch, order):
    load_job.initial_load(spark, sf0001, scratch)
    table = f"{scratch}/Rating"
    first = R.ratings(spark, table).count()
    load_job.incremental_rating_ingest(spark, sf0001, scratch)
    assert R.ratings(spark, table).count() == first  # its files were loaded from the start
    for step in order:
        _append(spark, table, step)
    assert R.ratings(spark, table).count() == first + 1 + 3


def test_a_stopped_write_changes_nothing(spark, scratch):
    rows = spark.createDataFrame([(1, 2, 3.0, 4), (5, 6, 1.0, 7)], schemas.RATINGS)
    table = f"{scratch}/Rating"
    rows.limit(1).write.parquet(f"{table}/version=0/rows")  # a first copy without its marker
    R.start(spark, rows, table)
    assert R.ratings(spark, table).count() == 2
    rows.write.parquet(f"{table}/version=1/rows")
    assert R.ratings(spark, table).count() == 2
    _append(spark, table, "file")
    assert R.ratings(spark, table).count() == 3


def test_text_files_are_numbered_across_blocks(spark, scratch):
    texts = {f"{scratch}/in/{n}.txt": [f"{n} line {i} " + "x" * (i % 50) for i in range(size)] for n, size in ((1, 3000), (2, 1))}
    os.makedirs(f"{scratch}/in")
    for path, lines in texts.items():
        with open(path, "w") as f:
            f.write("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read = text_lines(spark, f"{scratch}/in")
        assert spark.read.text(f"{scratch}/in").rdd.getNumPartitions() > 3
        found = {(r["file_name"].removeprefix("file:"), r["line_no"]): r["line"] for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {(path, i + 1): line for path, lines in texts.items() for i, line in enumerate(lines)}


def test_resent_files_are_taken_back_once(spark, scratch):
    # Made-up files: b repeats a, c has the same lines at other numbers.
    lines = ["7 1 4.0 100", "7 1 4.0 100", "", "bad line"]
    rows = [(f, n + (f == "c"), line) for f in "bac" for n, line in enumerate(lines, 1)]
    drops = spark.createDataFrame(rows, schemas.TEXT_LINES)
    table = f"{scratch}/Rating"
    stored = [(7, 1, 4.0, 100), (7, 1, None, 100), (8, 2, 1.0, 5)]
    R.start(spark, spark.createDataFrame(stored, schemas.RATINGS), table)
    R.add_files(spark, drops, table)
    assert R.ratings(spark, table).count() == 9
    for _ in range(2):
        report = resent_job.take_back_copies(spark, drops, scratch)
        assert sorted(map(tuple, report.collect())) == [("a", 4, None, 0), ("b", 4, "a", 2), ("c", 4, None, 0)]
        R.add_files(spark, drops, table)
        left = sorted(map(tuple, R.ratings(spark, table).collect()), key=str)
        assert left == sorted(stored + [(7, 1, 4.0, 100)] * 4, key=str)
