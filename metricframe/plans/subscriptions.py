"""Recurring revenue: customer-month movements and the monthly subscription metrics on top."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricframe.functions import time_bucket
from metricframe.operators.kpi import kpi_goal, period_window
from metricframe.operators.measures import count_distinct, count_if
from metricframe.operators.series import breakout_groups
from metricframe.operators.windows import percent_change
from metricframe.plans.retail import order_lines
from metricframe.session import use_utc
from metricframe.sources import read_table

MONEY = "decimal(18,2)"
REPORT_DATE = dt.date(2025, 12, 15)


def mrr_movements(lines: DataFrame, *, customer: str = "customer_id", time: str = "timestamp",
                  amount: str = "item_price") -> DataFrame:
    """Customer-month recurring revenue from first active month through the month after the last,
    gap months as 0, with previous value, change, active flags and change category.

    Two aggregations (customer-month amounts and per-customer bounds), a generated month spine per
    customer joined back, then one window partitioned by customer. Each customer's spine is bounded
    by its own active span.
    """
    monthly = (lines.groupBy(F.col(customer).alias("customer_id"),
                             time_bucket(time, "month").alias("date_month"))
                    .agg(F.sum(F.col(amount).cast(MONEY)).cast(MONEY).alias("mrr")))
    spine = (monthly.groupBy("customer_id")
                    .agg(F.min("date_month").alias("_lo"), F.max("date_month").alias("_hi"))
                    .select("customer_id",
                            F.explode(F.sequence("_lo", F.add_months("_hi", 1), F.expr("INTERVAL 1 MONTH")))
                             .alias("date_month")))
    filled = (spine.join(monthly, ["customer_id", "date_month"], "left")
                   .withColumn("mrr", F.coalesce("mrr", F.lit(0).cast(MONEY))))
    w = Window.partitionBy("customer_id").orderBy("date_month")
    whole = Window.partitionBy("customer_id")
    mrr, prev = F.col("mrr"), F.col("previous_mrr")
    out = (filled.withColumn("previous_mrr", F.lag("mrr").over(w))
                 .withColumn("first_active_month", F.min(F.when(mrr > 0, F.col("date_month"))).over(whole))
                 .withColumn("last_active_month", F.max(F.when(mrr > 0, F.col("date_month"))).over(whole)))
    category = (F.when(prev.isNull(), "new")
                 .when((prev > 0) & (mrr == 0), "churn")
                 .when((prev == 0) & (mrr > 0), "reactivation")
                 .when(mrr > prev, "upgrade")
                 .when(mrr < prev, "downgrade"))
    return out.select(
        "customer_id", "date_month", "mrr", "previous_mrr",
        (mrr - F.coalesce(prev, F.lit(0).cast(MONEY))).cast(MONEY).alias("mrr_change"),
        "first_active_month", "last_active_month",
        (mrr > 0).alias("is_active"),
        (F.col("date_month") == F.col("first_active_month")).alias("is_first_month"),
        (F.col("date_month") == F.col("last_active_month")).alias("is_last_month"),
        category.alias("change_category"),
        F.when(prev.isNull(), F.lit(None).cast(MONEY)).otherwise(F.least(mrr, prev)).alias("renewal_amount"),
    )


def subscription_metrics(movements: DataFrame, by: list[str | Column] | None = None) -> DataFrame:
    """MRR, change, revenue (renewal amounts), customers, ARPU, net customer change and growth per
    month. Growth compares with the previous month present of the same group (aggregated rows)."""
    by = by or ["date_month"]
    cat = F.col("change_category")
    monthly = movements.groupBy(*by).agg(
        F.sum("mrr").alias("mrr"),
        F.sum("mrr_change").alias("mrr_change"),
        F.sum("renewal_amount").alias("revenue"),
        count_distinct("customer_id").alias("customers"),
        F.avg(F.col("mrr").cast("double")).alias("arpu"),
        (count_if(cat.isin("new", "reactivation")) - count_if(cat == "churn")).alias("customer_change"),
    )
    group = [c for c in monthly.columns[:len(by)] if c != "date_month"]
    return monthly.withColumn("growth", percent_change("mrr", Window.partitionBy(*group).orderBy("date_month")))


def _subscription_lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    raw = read_table(spark, root, "pizza_lines")
    return order_lines(raw.filter((F.col("type") == "Subscription") & F.col("customer_id").isNotNull()))


def mrr_movements_job(spark: SparkSession, root: str) -> DataFrame:
    """Customer-month recurring revenue table from subscription orders."""
    return mrr_movements(_subscription_lines(spark, root))


def subscription_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly subscription metrics."""
    return subscription_metrics(mrr_movements(_subscription_lines(spark, root)))


# Change categories in their reporting order; null is a listed series.
CHANGE_SERIES = ["new", "upgrade", "reactivation", None, "downgrade", "churn"]


def _last_months(df: DataFrame, as_of: dt.date, n: int) -> DataFrame:
    start, end = period_window(as_of, "month", n)
    return df.filter((F.col("date_month") >= F.lit(start)) & (F.col("date_month") < F.lit(end)))


def new_and_churned_revenue(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE,
                            months: int = 24) -> DataFrame:
    """Monthly MRR change by change category over the last ``months`` complete months."""
    moves = _last_months(mrr_movements(_subscription_lines(spark, root)), as_of, months)
    grouped = breakout_groups(moves, "change_category", CHANGE_SERIES, other=None)
    return grouped.groupBy("date_month", "change_category").agg(F.sum("mrr_change").alias("mrr_change"))


def subscription_growth_goal(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE, months: int = 24,
                             goal: float = 0.3) -> DataFrame:
    """Month-over-month percent change of renewal revenue against a constant goal of 30%."""
    monthly = subscription_metrics(mrr_movements(_subscription_lines(spark, root)))
    w = Window.orderBy("date_month")
    growth = monthly.select("date_month", "revenue", percent_change("revenue", w).alias("revenue_growth"))
    return kpi_goal(_last_months(growth, as_of, months), "revenue_growth", goal)


# Change categories shown as facets of the customer view (no Other).
CUSTOMER_FACETS = ["new", "upgrade", "downgrade", "churn", "reactivation"]


def customers_by_change_category(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE,
                                 months: int = 24) -> DataFrame:
    """Distinct customers per month and change category over the last ``months`` complete months."""
    moves = _last_months(mrr_movements(_subscription_lines(spark, root)), as_of, months)
    faceted = breakout_groups(moves, "change_category", CUSTOMER_FACETS, other=None)
    return faceted.groupBy("date_month", "change_category").agg(count_distinct("customer_id").alias("customers"))
