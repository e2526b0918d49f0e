"""Recurring revenue and marketing jobs against reference SQL, plus their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from metricframe.plans import marketing, reference_sql, subscriptions
from tests.oracle import assert_same

JOBS = [subscriptions.mrr_movements_job, subscriptions.subscription_metrics_job,
        marketing.budget_allocation, marketing.marketing_attribution_build,
        marketing.campaign_revenue_spend_job]


def test_mrr_categories_example(spark):
    amounts = [10, 10, 15, 5, 0, 8]
    rows = [("c1", f"2024-{m + 1:02d}-15 10:00:00", float(a)) for m, a in enumerate(amounts) if a]
    lines = (spark.createDataFrame(rows, "customer_id string, ts string, item_price double")
                  .withColumn("timestamp", F.to_timestamp("ts")))
    out = subscriptions.mrr_movements(lines).orderBy("date_month").collect()
    assert [r["change_category"] for r in out] == ["new", None, "upgrade", "downgrade", "churn",
                                                   "reactivation", "churn"]
    assert out[0]["renewal_amount"] is None and float(out[2]["renewal_amount"]) == 10.0


def test_mrr_change_accumulates_to_mrr(spark, sf):
    metrics = subscriptions.subscription_metrics_job(spark, sf)
    w = Window.orderBy("date_month").rowsBetween(Window.unboundedPreceding, 0)
    bad = metrics.withColumn("acc", F.sum("mrr_change").over(w)).filter(F.col("acc") != F.col("mrr"))
    assert bad.count() == 0


def test_budget_split_sums_to_budget(spark, sf):
    alloc = marketing.budget_allocation(spark, sf)
    camps = spark.read.parquet(f"{sf}/ad_campaigns.parquet")
    sums = alloc.groupBy("campaign_id").agg(F.sum("cost_per_touchpoint").alias("s")).join(camps, "campaign_id")
    assert sums.filter(F.abs(F.col("s") - F.col("total_budget")) > 1e-6).count() == 0


def test_spend_once_versus_as_written(spark):
    attribution = spark.createDataFrame(
        [("a1", 1, "t1", 0.5), ("a2", 1, "t1", 0.5), ("a3", 2, "t2", 1.0)],
        "attribution_id string, order_id long, touchpoint_id string, attribution_share double"
    ).withColumn("order_timestamp", F.lit("2024-01-05").cast("timestamp")).withColumn("campaign_id", F.lit("C"))
    values = spark.createDataFrame([(1, 10.0), (2, 4.0)], "order_id long, total_order_value double")
    costs = spark.createDataFrame([("t1", 50.0), ("t2", 50.0)], "touchpoint_id string, cost_per_touchpoint double")
    row = marketing.campaign_revenue_spend(attribution, values, costs).collect()[0]
    assert (row["attribution_rows"], row["attributed_revenue"], row["spend_as_written"], row["spend_once"]) == \
        (3, 14.0, 150.0, 100.0)


def test_whole_build_matches_reference_sql(spark, sf, duck):
    assert_same(marketing.retail_marketing_build(spark, sf), duck, reference_sql("retail_marketing_build"))
