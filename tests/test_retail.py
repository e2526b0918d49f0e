"""Retail jobs against their reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from metricframe.plans import retail

JOBS = [
    retail.retail_orders, retail.retail_products, retail.retail_star_build, retail.line_key_duplicates,
    retail.required_column_nulls, retail.retail_monthly_kpis, retail.nps_by_month,
    retail.type_size_subtotals, retail.discount_loyalty_pivot, retail.discount_share_by_month,
    retail.payment_method_share, retail.revenue_by_type_top_other, retail.revenue_goal_series,
    retail.customer_count_kpi, retail.location_revenue_to_date, retail.location_weighted_revenue,
    retail.exclude_codes_with_null, retail.unit_price_bins, retail.revenue_trellis,
    retail.topping_allergens,
]


def test_orders_carry_first_non_null(spark):
    rows = [(1, 1, None, "b", 5.0), (1, 0, None, None, 2.0), (1, 2, "Gold", "c", 1.0), (1, 2, "Gold", "c", 1.0)]
    lines = spark.createDataFrame(rows, "order_id long, item_number long, loyalty_status string, discount_code string, item_price double")
    others = set(retail.HEAD_COLUMNS + retail.CARRIED_COLUMNS) - set(lines.columns)
    lines = lines.withColumns({c: F.concat(F.lit("line "), "item_number") for c in others})
    [order] = retail.build_orders(retail.order_lines(lines)).collect()
    assert (order["total_order_value"], order["discount_code"], order["loyalty_status"]) == (8.0, "b", "Gold")
    assert order["payment_method"] == "line 0"


def test_allergen_lookup_edges(spark):
    df = spark.createDataFrame(
        [(["Mozzarella", "Vodka sauce", "Basil"],), ([],), (None,), (["mozzarella"],)], "t array<string>")
    got = [r[0] for r in df.select(retail.allergens_of("t")).collect()]
    assert got == [["Alcohol", "Dairy"], [], None, []]


def test_exclusion_keeps_unlisted_nulls(spark):
    from metricframe.operators.filters import values_not_in

    df = spark.createDataFrame([("a",), ("b",), (None,)], "c string")
    assert sorted(df.filter(values_not_in("c", ["a"])).collect(), key=str) == sorted([("b",), (None,)], key=str)
    assert sorted(r[0] for r in df.filter(values_not_in("c", [None])).collect()) == ["a", "b"]


def test_nps_example(spark):
    orders = spark.createDataFrame([(5, 1.0), (4, 1.0), (3, 1.0), (1, 1.0), (None, 1.0)],
                                   "feedback_rating long, total_order_value double")
    row = retail.net_promoter_score(orders, "feedback_rating", []).collect()[0]
    assert row["nps"] == 25.0 and row["orders"] == 5 and row["rated_orders"] == 4


def test_goal_series_has_twelve_months(spark, sf):
    out = retail.revenue_goal_series(spark, sf).orderBy("month").collect()
    assert len(out) == 12
    assert out[0]["month"] == dt.date(2024, 12, 1) and out[-1]["month"] == dt.date(2025, 11, 1)


def test_star_build_fails_without_writing_on_bad_keys(spark, sf, tmp_path):
    from metricframe.operators.quality import CheckFailed

    lines = spark.read.parquet(f"{sf}/pizza_lines.parquet")
    with pytest.raises(CheckFailed):
        retail.write_star(spark, lines.withColumn("order_id", F.lit(None).cast("long")), str(tmp_path / "star"))
    assert not (tmp_path / "star").exists()


def test_tenant_scope_gives_that_tenants_rows_unchanged(spark, sf):
    from pyspark.sql import functions as F

    everyone = retail.location_revenue_to_date(spark, sf)
    one = retail.location_revenue_to_date(spark, sf, tenant="L1")
    assert sorted(one.collect()) == sorted(everyone.filter(F.col("location_id") == "L1").collect())
    assert one.count() > 0


def test_tenant_partitions_prune_on_read(spark, sf, tmp_path, capsys):
    from metricframe.sources import tenant_scope, write_tenant_partitions

    lines = spark.read.parquet(f"{sf}/pizza_lines.parquet").select("location_id", "item_price")
    write_tenant_partitions(lines, str(tmp_path / "t"), "location_id")
    scoped = tenant_scope(spark.read.parquet(str(tmp_path / "t")), "location_id", "L2")
    scoped.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(location_id" in plan and "(location_id#" in plan
    assert scoped.count() == lines.filter("location_id = 'L2'").count()
