"""Retail sales: star-schema build from flat order lines and the sales reports on top of it.

Input is the shop's line export: one row per order line keyed by (order_id, item_number), some
lines exported twice. Every report first reduces repeats to one line per key; the shuffle is on the
line key, which is evenly spread even though customers and locations are skewed.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricframe.functions import array_lookup, months_between_buckets, numeric_bin, safe_divide, surrogate_key, time_bucket
from metricframe.operators.dedupe import distinct_by
from metricframe.operators.filters import values_not_in
from metricframe.operators.kpi import kpi_goal, kpi_series, kpi_value, period_window, window_filter
from metricframe.operators.measures import (
    aggregate,
    collapse_to_parent,
    count_distinct,
    count_if,
    row_count,
    weighted_sum,
)
from metricframe.operators.quality import check_not_null, check_unique, require_empty
from metricframe.operators.reshape import measures_as_series, pivot, subtotals
from metricframe.operators.series import breakout_top_n, trellis
from metricframe.operators.windows import column_percent_total, percent_of_total, running_total
from metricframe.session import table_dir, use_utc
from metricframe.sources import read_table, tenant_scope, write_together

LINE_KEY = ["order_id", "item_number"]
REPORT_DATE = dt.date(2025, 12, 15)

# Order-level attributes: taken from the order's first line ...
HEAD_COLUMNS = ["timestamp", "payment_method", "delivery", "type"]
# ... or as the first non-null value in line order (they vary between lines of one order).
CARRIED_COLUMNS = ["customer_id", "loyalty_status", "discount_code", "feedback_rating",
                   "delivery_time", "preparation_time", "special_request", "referral_source",
                   "cook_id", "location_id"]

# Topping to allergen lookup of the shop's menu; toppings not listed carry no allergen.
TOPPING_ALLERGENS = {
    "Mozzarella": ["Dairy"],
    "Pepperoni": ["Pork"],
    "Vodka sauce": ["Dairy", "Alcohol"],
}


# ---------------------------------------------------------------- analysis layer

def order_lines(raw: DataFrame) -> DataFrame:
    """One row per order line: repeated export rows count once."""
    return distinct_by(raw, LINE_KEY)


def product_key(type_: str = "pizza_type", shape: str = "pizza_shape", size: str = "pizza_size") -> Column:
    return surrogate_key(type_, shape, size, sep="|")


def build_sales(lines: DataFrame) -> DataFrame:
    """The sales-lines fact: hashed line and product keys, price as decimal(18,3)."""
    return lines.select(
        surrogate_key("order_id", "item_number", sep="_").alias("item_id"),
        "order_id", "item_number",
        product_key().alias("product_id"),
        "customer_id", "quantity",
        F.col("item_price").cast("decimal(18,3)").alias("item_price"),
        "timestamp",
    )


def build_orders(lines: DataFrame) -> DataFrame:
    """One header row per order: line totals, first-line attributes and first non-null carried ones."""
    out = collapse_to_parent(
        lines, ["order_id"], sums={"total_order_value": F.sum("item_price")},
        carry_head=HEAD_COLUMNS, carry_first=CARRIED_COLUMNS, order="item_number")
    return out.select(F.col("order_id").alias("id"), "timestamp", "payment_method", "delivery", "type",
                      "customer_id", "total_order_value", *CARRIED_COLUMNS[1:])


def build_products(raw: DataFrame) -> DataFrame:
    """Product dimension, one row per (type, shape, size, unit price) as the sales model groups it."""
    return (raw.select("pizza_type", "pizza_shape", "pizza_size", "price").distinct()
               .select(product_key().alias("id"), "pizza_size", "pizza_shape", "pizza_type", "price"))


def build_customers(lines: DataFrame) -> DataFrame:
    """Each distinct non-null customer id once."""
    return lines.select(F.col("customer_id").alias("id")).filter(F.col("id").isNotNull()).distinct()


def sales_measures() -> dict[str, Column]:
    """The sales model's measures over distinct lines."""
    revenue = F.sum("item_price")
    orders = count_distinct("order_id")
    customers = count_distinct("customer_id")
    lines = row_count()
    return {
        "revenue": revenue,
        "orders": orders,
        "customers": customers,
        "lines": lines,
        "revenue_per_customer": safe_divide(revenue, customers),
        "revenue_per_order": safe_divide(revenue, orders),
        "lines_per_customer": safe_divide(lines, customers),
        "quantity_per_order": safe_divide(F.sum("quantity"), orders),
        "unit_price": F.avg("price"),
    }


def net_promoter_score(orders: DataFrame, rating: str, by: list[Column | str]) -> DataFrame:
    """100 x (promoters 4-5 minus detractors 1-2) / rated orders, with order count and mean value."""
    r = F.col(rating)
    rated = F.count(r)
    return orders.groupBy(*by).agg(
        row_count().alias("orders"),
        rated.alias("rated_orders"),
        safe_divide(100 * (count_if(r.between(4, 5)) - count_if(r.between(1, 2))), rated).alias("nps"),
        F.avg("total_order_value").alias("avg_order_value"),
    )


def customer_value(orders: DataFrame) -> DataFrame:
    """Buyers, revenue and cumulative revenue per customer, by month of first order and months since.

    ``orders`` has customer_id, timestamp and total_order_value. Customers meet only as monthly sums; the spine has a row per cohort
    and month.
    """
    known = orders.filter(F.col("customer_id").isNotNull())
    monthly = known.groupBy("customer_id", time_bucket("timestamp", "month").alias("month")).agg(F.sum("total_order_value").alias("value"))
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    cells = (monthly.join(first, "customer_id").groupBy("cohort_month", months_between_buckets("cohort_month", "month").cast("int").alias("month_number"))
                    .agg(row_count().alias("buyers"), F.sum("value").alias("revenue")))
    last = known.agg(F.max(time_bucket("timestamp", "month")).alias("last"))  # one row
    spine = (first.groupBy("cohort_month").agg(row_count().alias("customers")).crossJoin(F.broadcast(last))
                  .select("cohort_month", "customers", F.explode(F.sequence(F.lit(0), months_between_buckets("cohort_month", "last").cast("int"))).alias("month_number")))
    filled = spine.join(cells, ["cohort_month", "month_number"], "left").fillna(0, ["buyers"]).fillna(0.0, ["revenue"])
    so_far = Window.partitionBy("cohort_month").orderBy("month_number")
    return filled.select("cohort_month", "month_number", "customers", "buyers", "revenue",
                         (F.sum("revenue").over(so_far) / F.col("customers")).alias("cumulative_value"))


def allergens_of(toppings: Column | str) -> Column:
    return array_lookup(toppings, TOPPING_ALLERGENS)


# ---------------------------------------------------------------- jobs

def _lines(spark: SparkSession, root: str, window: tuple[dt.date, dt.date] | None = None,
           tenant: str | None = None) -> DataFrame:
    """Distinct order lines; ``window`` keeps lines timestamped in [start, end),
    ``tenant`` those of one location. Repeated lines are copies, so both are applied to the raw export first and reach the Parquet scan."""
    use_utc(spark)
    raw = tenant_scope(read_table(spark, root, "pizza_lines"), "location_id", tenant)
    if window is not None:
        raw = raw.filter(window_filter(raw, "timestamp", *window))
    return order_lines(raw)


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return build_orders(_lines(spark, root))


def retail_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order header table."""
    return _orders(spark, root)


def customer_value_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Customer lifetime value by month of first order."""
    return customer_value(_orders(spark, root))


def retail_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension."""
    use_utc(spark)
    return build_products(read_table(spark, root, "pizza_lines"))


def write_star(spark: SparkSession, raw: DataFrame, out: str) -> dict[str, str]:
    """Test the keys, then write the sales, orders, products and customers tables under ``out``,
    each as the new version of its table; all four become current at once. Returns the versions' paths.

    The distinct lines are checkpointed once to the shared folder, so the tests and the four writes
    read them instead of re-running the de-duplicating shuffle. If a test fails nothing is written. Null order
    and product keys are counted during the writes instead; they leave all four tables as they were.
    """
    lines = order_lines(raw).checkpoint(eager=True)
    sales = build_sales(lines)
    customers = build_customers(lines)
    require_empty({
        "sales.item_id unique": check_unique(sales, ["item_id"]),
        "sales.item_id not null": sales.filter(F.col("item_id").isNull()).select("item_id"),
        "customers.id unique": check_unique(customers, ["id"]),
        "customers.id not null": customers.filter(F.col("id").isNull()),
    })
    tables = {"sales": sales, "orders": build_orders(lines), "products": build_products(raw),
              "customers": customers}
    return write_together(tables, out, required={"orders": ["id"], "products": ["id"]})


def retail_star_build(spark: SparkSession, root: str) -> DataFrame:
    """Whole retail build; returns the sales table as read back."""
    use_utc(spark)
    paths = write_star(spark, read_table(spark, root, "pizza_lines"), table_dir(spark, "retail-star"))
    return spark.read.parquet(paths["sales"])


def line_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness test of the raw line key."""
    raw = read_table(spark, root, "pizza_lines")
    return check_unique(raw, LINE_KEY)


def required_column_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every raw column, in one pass."""
    return check_not_null(read_table(spark, root, "pizza_lines"))


def retail_monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales measures."""
    lines = _lines(spark, root)
    return aggregate(lines, [time_bucket("timestamp", "month").alias("month")], sales_measures())


def nps_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Net promoter score per order month."""
    orders = _orders(spark, root)
    return net_promoter_score(orders, "feedback_rating", [time_bucket("timestamp", "month").alias("month")])


def type_size_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, lines and customers by type and size, with type subtotals and a grand total."""
    lines = _lines(spark, root)
    out = subtotals(lines, ["pizza_type", "pizza_size"],
                    {"revenue": F.sum("item_price"), "lines": row_count(),
                     "customers": count_distinct("customer_id")})
    return out.select("pizza_type", "pizza_size", "level", "revenue", "lines", "customers")


# Discount codes of the cross-tab: column label -> code (None is the order with no code).
DISCOUNT_CODES = {"SUMMER21": "SUMMER21", "FIRSTORDER": "FIRSTORDER", "FREESHIP": "FREESHIP", "none": None}


def discount_loyalty_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Order revenue and count by loyalty status against discount code."""
    orders = _orders(spark, root)
    out = pivot(orders, ["loyalty_status"], "discount_code", DISCOUNT_CODES,
                {"revenue": F.sum("total_order_value"), "orders": row_count()},
                zero_fill=[f"{k}_orders" for k in DISCOUNT_CODES])
    cols = [c for k in DISCOUNT_CODES for c in (f"{k}_revenue", f"{k}_orders")]
    return out.select("loyalty_status", *cols)


def discount_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each discount code's share of a month's orders."""
    orders = _orders(spark, root)
    month = time_bucket("timestamp", "month").alias("month")
    counts = orders.groupBy(month, "discount_code").agg(row_count().alias("orders"))
    return counts.withColumn("share", column_percent_total("orders", ["month"]))


def payment_method_share(spark: SparkSession, root: str) -> DataFrame:
    """Payment methods of orders that are not subscription orders."""
    orders = _orders(spark, root).filter(values_not_in("type", ["Subscription"]))
    counts = orders.groupBy("payment_method").agg(row_count().alias("orders"))
    return percent_of_total(counts, "orders", "share")


def revenue_by_type_top_other(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue and customers for the top three pizza types, the rest as Other."""
    lines = _lines(spark, root)
    labelled = breakout_top_n(lines, "pizza_type", F.sum("item_price"), 3)
    return (labelled.groupBy(time_bucket("timestamp", "month").alias("month"), "series", "is_other")
                    .agg(F.sum("item_price").alias("revenue"), count_distinct("customer_id").alias("customers")))


def revenue_goal_series(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE,
                        goal: float = 4000.0) -> DataFrame:
    """Revenue over the last twelve complete months against a constant goal."""
    lines = _lines(spark, root, period_window(as_of, "month", 12))
    series = kpi_series(lines, "timestamp", "month", 12, as_of, {"revenue": F.sum("item_price")},
                        period="month")
    return kpi_goal(series, "revenue", goal).select("month", "revenue", "goal", "meets_goal")


def customer_count_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers who ever ordered."""
    raw = read_table(spark, root, "pizza_lines")
    return kpi_value(raw, {"customers": count_distinct("customer_id")})


def location_revenue_to_date(spark: SparkSession, root: str, tenant: str | None = None) -> DataFrame:
    """Per-location monthly revenue and quarter-to-date revenue; ``tenant`` picks one location."""
    lines = _lines(spark, root, tenant=tenant)
    monthly = lines.groupBy("location_id", time_bucket("timestamp", "month").alias("month")).agg(
        F.sum("item_price").alias("revenue"))
    monthly = monthly.withColumn("quarter", F.trunc("month", "quarter"))
    w = Window.partitionBy("location_id", "quarter").orderBy("month")
    return monthly.select("location_id", "quarter", "month", "revenue",
                          running_total("revenue", w).alias("revenue_to_date"))


def location_weighted_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and unit-price x quantity revenue per location (discounts ignored)."""
    lines = _lines(spark, root)
    return lines.groupBy("location_id").agg(F.sum("quantity").alias("quantity"),
                                            weighted_sum("price", "quantity").alias("revenue"),
                                            row_count().alias("lines"))


# Exclusion lists of the discount-code report, by variant; None in a list excludes orders without a code.
EXCLUSION_VARIANTS = {"no_freeship": ["FREESHIP"], "no_null_no_freeship": [None, "FREESHIP"]}


def exclude_codes_with_null(spark: SparkSession, root: str) -> DataFrame:
    """Orders by discount code under two exclusion lists, one of which lists null."""
    counts = _orders(spark, root).groupBy("discount_code").agg(row_count().alias("orders"))
    parts = [counts.filter(values_not_in("discount_code", values)).select(
                 F.lit(name).alias("variant"), "discount_code", "orders")
             for name, values in EXCLUSION_VARIANTS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unit_price_bins(spark: SparkSession, root: str, width: float = 2.5) -> DataFrame:
    """Histogram of lines by unit price, empty bins between shown."""
    lines = _lines(spark, root)
    binned = lines.groupBy(numeric_bin("price", width).alias("price_bin")).agg(
        row_count().alias("lines"), F.sum("item_price").alias("revenue"))
    present = binned.filter(F.col("price_bin").isNotNull())
    step = F.lit(Decimal(str(width)))
    spine = present.agg(F.min("price_bin").alias("lo"), F.max("price_bin").alias("hi")).select(
        F.explode(F.sequence(F.lit(0), ((F.col("hi") - F.col("lo")) / step).cast("int"))).alias("_i"), "lo")
    spine = spine.select((F.col("lo") + F.col("_i") * step).cast("decimal(18,3)").alias("price_bin"))
    filled = (spine.join(present, "price_bin", "left")
                   .withColumn("lines", F.coalesce("lines", F.lit(0).cast("long"))))
    return filled.unionByName(binned.filter(F.col("price_bin").isNull()))


def revenue_trellis(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue faceted by the top five types and broken out by the top six sizes."""
    lines = _lines(spark, root)
    revenue = F.sum("item_price")
    kept = trellis(lines, "pizza_type", revenue, 5, "pizza_size", revenue, 6)
    return kept.groupBy(F.year("timestamp").alias("year"), "facet", "series").agg(
        F.sum("item_price").alias("revenue"), count_distinct("customer_id").alias("customers"))


def topping_allergens(spark: SparkSession, root: str) -> DataFrame:
    """Each line's allergens derived from its toppings."""
    lines = _lines(spark, root)
    return lines.select("order_id", "item_number", allergens_of("pizza_toppings").alias("derived_allergens"))


def customer_growth_series(spark: SparkSession, root: str) -> DataFrame:
    """Monthly customers and revenue per customer as two series of (month, measure, value)."""
    lines = _lines(spark, root)
    revenue, customers = F.sum("item_price"), count_distinct("customer_id")
    monthly = lines.groupBy(time_bucket("timestamp", "month").alias("month")).agg(
        customers.cast("double").alias("customers"),
        safe_divide(revenue, customers).alias("revenue_per_customer"))
    return measures_as_series(monthly, ["month"], ["customers", "revenue_per_customer"])


def revenue_by_payment_and_type(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """Monthly revenue, customers and revenue per customer by order type (facet) and the top ``n``
    payment methods plus Other (series)."""
    lines = _lines(spark, root)
    labelled = breakout_top_n(lines, "payment_method", F.sum("item_price"), n)
    revenue, customers = F.sum("item_price"), count_distinct("customer_id")
    return labelled.groupBy(time_bucket("timestamp", "month").alias("month"), F.col("type").alias("facet"),
                            "series", "is_other").agg(
        revenue.alias("revenue"), customers.alias("customers"),
        safe_divide(revenue, customers).alias("revenue_per_customer"))


def quantity_per_order_series(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Quantity per order over the last twelve complete months."""
    lines = _lines(spark, root, period_window(as_of, "month", 12))
    return kpi_series(lines, "timestamp", "month", 12, as_of,
                      {"quantity_per_order": safe_divide(F.sum("quantity"), count_distinct("order_id"))},
                      period="month")


def revenue_per_customer_series(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Revenue per customer over the last twelve complete months."""
    lines = _lines(spark, root, period_window(as_of, "month", 12))
    return kpi_series(lines, "timestamp", "month", 12, as_of,
                      {"revenue_per_customer": safe_divide(F.sum("item_price"), count_distinct("customer_id"))},
                      period="month")
