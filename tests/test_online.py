"""The online score on hand-computed cases and its building blocks."""

from __future__ import annotations

import online_fixtures as fx

from pickwise import schemas


def _lists(df):
    return {r["userId"]: [(e["productId"], round(e["score"], 6)) for e in r["recommends"]] for r in df.collect()}


def test_merge_adds_each_event_once_across_reruns(spark, scratch):
    from pickwise.sources import rating_table as R

    base = spark.createDataFrame([(1, 2, 3.0, 4), (1, 2, 3.0, 4), (5, 6, None, 7)], schemas.RATINGS)
    table = f"{scratch}/Rating"
    R.start(spark, base, table)
    first = fx.messages(spark, fx.USER7 + ["bad"])
    for _ in range(2):
        R.add_messages(spark, first, table)
        assert R.ratings(spark, table).count() == 3 + 4
    more = first.unionByName(fx.messages(spark, ["8|1|5.0|1000", "8|1|5.0|1000"], first_offset=50))
    R.add_messages(spark, more, table)
    merged = R.ratings(spark, table)
    assert merged.count() == 3 + 4 + 2
    assert merged.where("score IS NULL").count() == 1
