"""Jobs replace their earlier tables, rank axes over the whole input and compare growth within groups."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from metricframe.operators.series import trellis
from metricframe.plans import grocery, marketing, reference_sql, retail, service, subscriptions
from metricframe.sources import read_current, write_version
from metricframe.streaming.state import read_or_empty
from tests.oracle import assert_same


def test_trellis_ranks_both_axes_before_dropping_rows(spark):
    df = spark.createDataFrame([("A", "S", 100.0), ("A", "M", 1.0), ("B", "L", 90.0), ("C", "L", 80.0)], "t string, s string, v double")
    assert trellis(df, "t", F.sum("v"), 1, "s", F.sum("v"), 1).count() == 0
    kept = trellis(df, "t", F.sum("v"), 2, "s", F.sum("v"), 1).collect()
    assert [(r["facet"], r["series"]) for r in kept] == [("B", "L")]


def test_growth_starts_anew_in_every_group(spark):
    rows = [(dt.date(2024, m, 1), c, v, v, "new") for c, v in (("a", 10), ("b", 100)) for m in (1, 2)]
    moves = spark.createDataFrame(rows, "date_month date, customer_id string, mrr int, mrr_change int, change_category string")
    out = subscriptions.subscription_metrics(moves.withColumn("renewal_amount", F.col("mrr")), ["date_month", "customer_id"]).collect()
    assert {(r["date_month"].month, r["customer_id"]): r["growth"] for r in out} == {(1, "a"): None, (1, "b"): None, (2, "a"): 0.0, (2, "b"): 0.0}


def test_new_version_replaces_the_table(spark, tmp_path):
    path = str(tmp_path / "t")
    write_version(spark.range(3), path)
    write_version(spark.range(10, 12), path)
    assert sorted(r["id"] for r in read_current(spark, path).collect()) == [10, 11]


def test_failed_key_test_leaves_the_star_untouched(spark, sf, tmp_path):
    raw, out = spark.read.parquet(f"{sf}/pizza_lines.parquet").limit(50), str(tmp_path / "star")
    retail.write_star(spark, raw, out)
    before = read_current(spark, f"{out}/sales").count()
    with pytest.raises(Exception):
        retail.write_star(spark, raw.withColumn("order_id", F.lit(None).cast("long")), out)
    assert read_current(spark, f"{out}/sales").count() == before


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    assert read_or_empty(spark, str(tmp_path / "none"), "x int").count() == 0
    with pytest.raises(AnalysisException):
        read_or_empty(spark, str(tmp_path / "none"), "x nonsense")


def test_spend_series_has_twelve_months(spark, sf):
    rows = marketing.marketing_spend_goal(spark, sf).orderBy("month").collect()
    assert [r["month"] for r in rows] == [dt.date(2024, 12, 1), *(dt.date(2025, m, 1) for m in range(1, 12))]
    assert all(r["meets_goal"] == (r["spend"] >= 100_000) for r in rows if r["spend"] is not None)


@pytest.mark.parametrize("job", [grocery.tenant_sales_report, service.requests_by_calendar_part], ids=lambda j: j.__name__)
def test_matches_reference_sql(spark, sf, duck, job):
    assert_same(job(spark, sf), duck, reference_sql(job.__name__))


def test_one_tenant_is_a_slice_of_all(spark, sf):
    everything = grocery.tenant_sales_report(spark, sf)
    tenant = everything.first()["tenant"]
    own = grocery.tenant_sales_report(spark, sf, tenant)
    assert own.count() == everything.filter(F.col("tenant") == tenant).count() > 0
