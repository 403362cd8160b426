"""Plan shapes the jobs rely on at scale: pruned scans, partial aggregation, no pair explosion."""

from __future__ import annotations
from pickwise.plans import statistics_job


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_statistics_scan_two_columns_and_aggregate_before_the_shuffle(spark, sf001):
    plan = _plan(statistics_job.monthly_hot_products(spark, sf001))
    assert "ReadSchema: struct<productId:bigint,timestamp:bigint>" in plan
    assert "partial_count" in plan
    assert plan.count("Exchange") == 1
