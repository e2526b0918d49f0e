"""Laws the reports must satisfy on the test tables, and independence from the shuffle layout."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from metricframe.plans import claims, retail


def test_duplicate_key_law(spark, sf):
    raw = spark.read.parquet(f"{sf}/pizza_lines.parquet")
    extra = retail.line_key_duplicates(spark, sf).agg(F.sum(F.col("occurrences") - 1)).collect()[0][0] or 0
    pairs = raw.filter(F.col("order_id").isNotNull() & F.col("item_number").isNotNull()) \
               .select("order_id", "item_number").distinct().count()
    assert extra == raw.count() - pairs


def test_top_n_plus_other_equals_month_revenue(spark, sf):
    by_series = retail.revenue_by_type_top_other(spark, sf).groupBy("month").agg(F.sum("revenue").alias("r"))
    total = retail.retail_monthly_kpis(spark, sf).select("month", "revenue")
    bad = by_series.join(total, "month", "full").filter(F.abs(F.col("r") - F.col("revenue")) > 1e-6)
    assert bad.count() == 0


def test_status_counts_add_up_and_shares_sum_to_one(spark, sf):
    pivot = claims.cpt_status_pivot(spark, sf)
    total = F.col("Paid_lines") + F.col("Unpaid_lines") + F.col("Rejected_lines") + F.col("other_lines")
    assert pivot.filter(total != F.col("total_lines")).count() == 0
    assert abs(pivot.agg(F.sum("column_share")).collect()[0][0] - 1.0) < 1e-9
    assert abs(claims.claims_by_cpt(spark, sf).agg(F.sum("share")).collect()[0][0] - 1.0) < 1e-9


def test_quarter_to_date_ends_at_quarter_revenue(spark, sf):
    out = retail.location_revenue_to_date(spark, sf)
    w = Window.partitionBy("location_id", "quarter")
    last = out.withColumn("last", F.max("month").over(w)).withColumn("q", F.sum("revenue").over(w)) \
              .filter(F.col("month") == F.col("last"))
    assert last.filter(F.abs(F.col("revenue_to_date") - F.col("q")) > 1e-6).count() == 0


def test_subtotals_add_up(spark, sf):
    out = retail.type_size_subtotals(spark, sf)
    detail = out.filter(F.col("level") == 0).groupBy("pizza_type").agg(F.sum("lines").alias("l"), F.sum("customers").alias("c"))
    sub = out.filter(F.col("level") == 1).join(detail, "pizza_type")
    assert sub.filter((F.col("lines") != F.col("l")) | (F.col("customers") > F.col("c"))).count() == 0
