"""Statistics: months, hot products and averages against DuckDB and hand-made cases."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duck

from pickwise.functions.time import month_of, register_month_function
from pickwise.operators import stats
from pickwise.plans import statistics_job as sj
from pickwise.plans import statistics_sql as sql

QUERIES = [
    (sj.monthly_hot_products, sql.MONTHLY_HOT_PRODUCTS_SQL),
    (sj.monthly_hot_products_utc8, sql.MONTHLY_HOT_PRODUCTS_UTC8_SQL),
    (sj.average_ratings, sql.AVERAGE_RATINGS_SQL),
    (sj.ratings_with_month, sql.RATINGS_WITH_MONTH_SQL),
    (sj.static_statistics, sql.STATIC_STATISTICS_SQL),
    (sj.category_statistics, sql.CATEGORY_STATISTICS_SQL),
]


@pytest.mark.parametrize("query,oracle", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_duckdb(spark, request, folder, query, oracle):
    root = request.getfixturevalue(folder)
    assert_same_rows(query(spark, root), duck(root).sql(oracle).df())


RATINGS = [
    (1, 10, 5.0, 1654041600),
    (2, 10, 3.0, 1656633599),  # last second of June 2022 in UTC
    (1, 20, 4.0, 1656633600),
    (1, 20, 2.0, 1656720000),
    (3, 30, 4.5, 1656720000),
    (4, 30, None, 0),
]


def _ratings(spark):
    return spark.createDataFrame(RATINGS, "userId long, productId long, score double, timestamp long")


def test_hot_products_by_zone(spark):
    utc = sorted(tuple(r) for r in stats.monthly_hot_products(_ratings(spark)).collect())
    assert utc == [(10, 2, 202206), (20, 2, 202207), (30, 1, 197001), (30, 1, 202207)]
    cn = sorted(tuple(r) for r in stats.monthly_hot_products(_ratings(spark), tz="Asia/Shanghai").collect())
    assert cn == [(10, 1, 202206), (10, 1, 202207), (20, 2, 202207), (30, 1, 197001), (30, 1, 202207)]
    fixed = sorted(tuple(r) for r in stats.monthly_hot_products(_ratings(spark), tz="+08:00").collect())
    assert fixed == cn


def test_averages_ignore_nulls(spark):
    rows = dict(tuple(r) for r in stats.average_ratings(_ratings(spark)).collect())
    assert rows == {10: 4.0, 20: 3.0, 30: 4.5}
    only_null = spark.createDataFrame([(1, 7, None, 5)], "userId long, productId long, score double, timestamp long")
    assert stats.average_ratings(only_null).collect()[0]["avg"] is None


def test_month_function_in_sql(spark):
    name = register_month_function(spark)
    row = spark.sql(f"SELECT {name}(1656633599) AS a, {name}(1656633600) AS b, {name}(0) AS c").collect()[0]
    assert tuple(row) == (202206, 202207, 197001)
    one = spark.range(1)
    negative = one.select(month_of(one.id * 0 - 1).alias("m")).collect()[0]["m"]
    assert negative == 196912


def test_dataframe_and_sql_months_agree(spark, sf001):
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    name = register_month_function(spark)
    ratings.createOrReplaceTempView("ratings_months")
    via_sql = spark.sql(f"SELECT productId, score, {name}(timestamp) AS time FROM ratings_months")
    assert stats.with_month(ratings).exceptAll(via_sql).count() == 0
    assert via_sql.exceptAll(stats.with_month(ratings)).count() == 0


def test_region_zone_months_match_zoneinfo(spark):
    import datetime as dt
    from zoneinfo import ZoneInfo

    # made-up instants around month ends and daylight-saving changes
    seconds = []
    for year in (2019, 2022, 2024):
        for month in range(1, 13):
            start = int(dt.datetime(year, month, 1, tzinfo=dt.timezone.utc).timestamp())
            seconds += [start + d for d in (-7200, -3601, -1, 0, 1, 3599, 7200)]
    seconds += [0, 1711846799, 1711846800, 1729987199, 1729987200]
    df = spark.createDataFrame([(s,) for s in seconds], "ts long")
    for tz in ("Europe/Berlin", "America/New_York", "Asia/Shanghai"):
        got = [r[0] for r in df.select(month_of(df.ts, tz)).collect()]
        want = [int(dt.datetime.fromtimestamp(s, ZoneInfo(tz)).strftime("%Y%m")) for s in seconds]
        assert got == want, tz


def test_categories_are_trimmed_and_counted_once(spark):
    ratings = spark.createDataFrame([(1, 4.0, 0), (1, None, 0), (2, 1.0, 0), (3, None, 0)], "productId int, score double, timestamp long")
    products = spark.createDataFrame([(1, " a |b||a"), (1, "b"), (2, " | "), (9, "c")], "productId int, categories string")
    found = {(r["category"], r["time"]): (r["count"], r["avg"]) for r in stats.category_statistics(ratings, products).collect()}
    assert found == {("a", 197001): (2, 4.0), ("b", 197001): (2, 4.0), (None, 197001): (2, 1.0)}
