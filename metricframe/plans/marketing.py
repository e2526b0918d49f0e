"""Marketing: campaign budget split over touchpoints, the attribution fact and campaign spend.

``ad_campaigns`` is a fixed list (it does not grow with the data), so it is the one table broadcast
by hint. Touchpoints and attributions grow; their joins are left to adaptive execution, which
broadcasts a side only when its runtime size is under the threshold and splits skewed partitions
(a few touchpoints are very popular) in sort-merge joins.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricframe.functions import safe_divide, time_bucket
from metricframe.operators.kpi import kpi_goal, kpi_series
from metricframe.operators.measures import row_count, value_at_first
from metricframe.plans.retail import build_orders, order_lines, write_star
from metricframe.session import table_dir, use_utc
from metricframe.sources import publish_versions, read_table, write_version


def allocate_budget(campaigns: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Touchpoints with ``campaign_id`` (their campaign if it is a known campaign), the campaign's
    touchpoint count and an even share of its budget. Campaigns with no touchpoints drop out."""
    counts = (touchpoints.filter(F.col("campaign").isNotNull())
                         .groupBy(F.col("campaign").alias("campaign_id"))
                         .agg(row_count().alias("touchpoint_count")))
    per_campaign = (F.broadcast(campaigns.select("campaign_id", "total_budget"))
                    .join(counts, "campaign_id", "inner")
                    .select("campaign_id", "touchpoint_count",
                            safe_divide(F.col("total_budget"), F.col("touchpoint_count")).alias("cost_per_touchpoint")))
    return touchpoints.join(F.broadcast(per_campaign), touchpoints["campaign"] == per_campaign["campaign_id"], "left")


def order_times(lines: DataFrame) -> DataFrame:
    """Each order's time: the timestamp of its lowest-numbered line."""
    return lines.groupBy("order_id").agg(value_at_first("timestamp", "item_number").alias("order_timestamp"))


def build_attribution(attributions: DataFrame, touchpoints: DataFrame, lines: DataFrame) -> DataFrame:
    """Each attribution row with its order time and its touchpoint's campaign; rows are never dropped
    or repeated (orders and touchpoints are unique on the join keys)."""
    tp = touchpoints.select("touchpoint_id", F.col("campaign").alias("campaign_id"))
    out = (attributions.join(order_times(lines), "order_id", "left")
                       .join(tp, "touchpoint_id", "left"))
    return out.select("attribution_id", "order_id", "order_timestamp", "touchpoint_id", "attribution_share",
                      "attribution_timestamp", "attribution_model", "campaign_id")


def campaign_revenue_spend(attribution: DataFrame, order_values: DataFrame, costs: DataFrame) -> DataFrame:
    """Attributed revenue and spend per campaign and order month.

    Pre-aggregated per (campaign, month, touchpoint) first, so a hot touchpoint collapses map-side;
    then the touchpoint level gives spend counted once per touchpoint next to spend as written (once
    per attribution row).
    """
    rows = (attribution.join(order_values, "order_id", "left")
                       .join(costs, "touchpoint_id", "left")
                       .withColumn("month", time_bucket("order_timestamp", "month")))
    per_tp = rows.groupBy("campaign_id", "month", "touchpoint_id").agg(
        row_count().alias("_rows"),
        F.sum(F.col("total_order_value") * F.col("attribution_share")).alias("_revenue"),
        F.max("cost_per_touchpoint").alias("_cost"))
    return per_tp.groupBy("campaign_id", "month").agg(
        F.sum("_rows").alias("attribution_rows"),
        F.sum("_revenue").alias("attributed_revenue"),
        F.sum(F.col("_cost") * F.col("_rows")).alias("spend_as_written"),
        F.sum("_cost").alias("spend_once"))


def last_touch(orders: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Each order with the last touchpoint that its customer had by then; ties go to the greatest id.

    Orders and touchpoints are put in one line of time per customer and day, so a customer with very
    many of both is spread over days. What a day starts with comes from a running maximum over the
    customer's days, one row each.
    """
    touch = F.struct("interaction_timestamp", "touchpoint_id", "source", "medium", F.col("campaign").alias("campaign_id"))
    order = F.struct(*orders.columns)
    touches = touchpoints.select("customer_id", F.col("interaction_timestamp").alias("at"), touch.alias("touch"))
    line = (orders.select("customer_id", F.col("order_timestamp").alias("at"), order.alias("order"))
                  .unionByName(touches, allowMissingColumns=True).withColumn("day", F.to_date("at")))
    by_then = Window.partitionBy("customer_id", "day").orderBy("at")  # rows of the same time included
    same_day = line.withColumn("touch", F.max("touch").over(by_then)).filter(F.col("order").isNotNull())
    days_before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = line.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", "day").agg(F.max("touch").alias("last"))
    earlier = known.select("customer_id", "day", F.max("last").over(days_before).alias("earlier"))
    found = same_day.join(earlier, ["customer_id", "day"], "left")
    credited = F.when(F.col("customer_id").isNotNull(), F.coalesce("touch", "earlier"))
    return found.select("order.*", credited.alias("credited")).select(
        *orders.columns, *(F.col(f"credited.{c}").alias(c) for c in ("touchpoint_id", "interaction_timestamp", "source", "medium", "campaign_id")))


def journey_steps(orders: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Every touchpoint with its neighbours on the customer's way to the next order.

    ``orders`` has id, customer_id and timestamp. One row per touchpoint and per order: customer_id, journey (orders
    before it), source, and ``came`` and ``went``, the kind and source of the entry before and after: a touchpoint
    of the same journey, an order, or nothing.
    """
    line = (touchpoints.select("customer_id", F.col("interaction_timestamp").alias("at"), F.lit(0).alias("is_order"), F.col("touchpoint_id").alias("id"), "source")
                       .unionByName(orders.filter(F.col("customer_id").isNotNull()).select(
                           "customer_id", F.col("timestamp").alias("at"), F.lit(1).alias("is_order"), F.lpad(F.col("id").cast("string"), 20, "0").alias("id"),
                           F.lit(None).cast("string").alias("source"), "total_order_value"), allowMissingColumns=True))
    order = Window.partitionBy("customer_id").orderBy("at", "is_order", "id")
    entry = F.struct("is_order", "source")
    earlier = F.coalesce(F.sum("is_order").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return line.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "is_order", "source", "total_order_value", earlier.alias("journey"), F.lag(entry).over(order).alias("came"), F.lead(entry).over(order).alias("went"))


def removal_effects(steps: dict[tuple[str | None, str | None, bool], int], sources: list[str]) -> dict[str, float | None]:
    """By how much the chance to reach an order falls without each source, as a share of that chance.

    ``steps`` counts the steps from a source (None: the start) to a source, or to None with whether this is an order. The sources are
    the states of a Markov chain; the inverse of its equations also tells how often a way passes each source.
    """
    at = {s: i for i, s in enumerate([None, *sources])}
    counts, ordered = np.zeros((len(at), len(at))), np.zeros(len(at))
    leaving = np.zeros(len(at))
    for (a, b, is_order), n in steps.items():
        leaving[at[a]] += n
        if b is not None:
            counts[at[a], at[b]] += n
        elif is_order:
            ordered[at[a]] += n
    leaving[leaving == 0] = 1
    visits = np.linalg.inv(np.eye(len(at)) - counts / leaving[:, None])
    reach = visits @ (ordered / leaving)
    if reach[0] <= 0:
        return dict.fromkeys(sources)
    return {s: float(visits[0, i] / visits[i, i] * reach[i] / reach[0]) for s, i in at.items() if s is not None}


def attribute_journeys(orders: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Each source's share of order revenue by its removal effect: source, journeys, removal_effect, share, revenue.

    Steps are counted in Spark; only one count per pair of sources reaches the driver, where the chain is solved.
    """
    spark = orders.sparkSession
    steps = journey_steps(orders, touchpoints).checkpoint()
    touches = steps.filter("is_order = 0")
    onward = touches.groupBy("source", F.col("went.source").alias("to"), F.coalesce(F.col("went.is_order") == 1, F.lit(False)).alias("ordered")).count()
    first = touches.filter("came is null or came.is_order = 1").groupBy(F.col("source").alias("to")).count()
    counted = {(r["source"], r["to"], r["ordered"]): r["count"] for r in onward.collect()} | {(None, r["to"], False): r["count"] for r in first.collect()}
    effects = removal_effects(counted, sorted({a for a, _, _ in counted if a is not None}))
    total = sum(e or 0.0 for e in effects.values())
    revenue = steps.filter("is_order = 1 and came.is_order = 0").agg(F.sum("total_order_value").alias("total"))
    shares = spark.createDataFrame([(s, e, e / total if total else None) for s, e in effects.items()], "source string, removal_effect double, share double")
    journeys = touches.select("source", "customer_id", "journey").distinct().groupBy("source").agg(row_count().alias("journeys"))
    return (journeys.join(F.broadcast(shares), "source").crossJoin(F.broadcast(revenue))
                    .select("source", "journeys", "removal_effect", "share", (F.col("share") * F.col("total")).alias("revenue")))


# ---------------------------------------------------------------- jobs

def journey_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Marketing sources' shares of order revenue, worked out from customers' ways to their orders."""
    use_utc(spark)
    return attribute_journeys(build_orders(order_lines(read_table(spark, root, "pizza_lines"))), read_table(spark, root, "touchpoints"))


def last_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Every order, credited to the last touchpoint that its customer had before it."""
    use_utc(spark)
    orders = build_orders(order_lines(read_table(spark, root, "pizza_lines"))).select(
        F.col("id").alias("order_id"), F.col("timestamp").alias("order_timestamp"), "customer_id", "total_order_value")
    return last_touch(orders, read_table(spark, root, "touchpoints"))


def budget_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Writes the touchpoints table with campaign_id and cost added; returns it as read back."""
    use_utc(spark)
    allocated = allocate_budget(read_table(spark, root, "ad_campaigns"), read_table(spark, root, "touchpoints"))
    out = write_version(allocated, table_dir(spark, "touchpoints"))
    return spark.read.parquet(out).select("touchpoint_id", "campaign_id", "touchpoint_count", "cost_per_touchpoint")


def marketing_attribution_build(spark: SparkSession, root: str) -> DataFrame:
    """Writes the attribution fact; returns it as read back."""
    use_utc(spark)
    fact = build_attribution(read_table(spark, root, "attributions"), read_table(spark, root, "touchpoints"),
                             read_table(spark, root, "pizza_lines"))
    out = write_version(fact, table_dir(spark, "marketing-attribution"))
    return spark.read.parquet(out)


def campaign_revenue_spend_job(spark: SparkSession, root: str) -> DataFrame:
    """Attributed revenue and spend per campaign and month."""
    use_utc(spark)
    lines = order_lines(read_table(spark, root, "pizza_lines"))
    touchpoints = read_table(spark, root, "touchpoints")
    attribution = build_attribution(read_table(spark, root, "attributions"), touchpoints, lines)
    values = lines.groupBy("order_id").agg(F.sum("item_price").alias("total_order_value"))
    costs = allocate_budget(read_table(spark, root, "ad_campaigns"), touchpoints).select(
        "touchpoint_id", "cost_per_touchpoint")
    return campaign_revenue_spend(attribution, values, costs)


def marketing_spend_goal(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 12, 15),
                         goal: float = 100_000.0) -> DataFrame:
    """Monthly spend over the last twelve complete months against a constant goal. A touchpoint's cost
    counts once for every order line that it is credited with."""
    use_utc(spark)
    touchpoints = read_table(spark, root, "touchpoints")
    attribution = build_attribution(read_table(spark, root, "attributions"), touchpoints, read_table(spark, root, "pizza_lines"))
    costs = allocate_budget(read_table(spark, root, "ad_campaigns"), touchpoints).select("touchpoint_id", "cost_per_touchpoint")
    spent = attribution.select("touchpoint_id", "order_timestamp").join(costs, "touchpoint_id", "left")
    series = kpi_series(spent, "order_timestamp", "month", 12, as_of, {"spend": F.sum("cost_per_touchpoint")}, period="month")
    return kpi_goal(series, "spend", goal).select("month", "spend", "goal", "meets_goal")


def retail_marketing_build(spark: SparkSession, root: str) -> DataFrame:
    """Whole retail and marketing build in one application: the tested star schema, the budget split
    (touchpoints with cost, campaigns with touchpoint counts) and the attribution fact, all written
    under one run folder. Returns one row per table written with its row count, read back."""
    use_utc(spark)
    out = table_dir(spark, "retail-marketing")
    raw = read_table(spark, root, "pizza_lines")
    paths = write_star(spark, raw, out)
    campaigns, touchpoints = read_table(spark, root, "ad_campaigns"), read_table(spark, root, "touchpoints")
    allocated = allocate_budget(campaigns, touchpoints)
    counts = allocated.filter(F.col("campaign_id").isNotNull()).select(
        "campaign_id", "touchpoint_count", "cost_per_touchpoint").distinct()
    extra = {
        "touchpoints": allocated,
        "campaigns": campaigns.join(counts, "campaign_id", "left"),
        "marketing_attribution": build_attribution(read_table(spark, root, "attributions"), touchpoints,
                                                   spark.read.parquet(paths["sales"])
                                                   .select("order_id", "item_number", "timestamp")),
    }
    for name, df in extra.items():
        paths[name] = write_version(df, f"{out}/{name}")
    publish_versions({name: spark.read.parquet(p).schema for name, p in paths.items()}, paths, out, spark)  # all at once
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, p in paths.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
