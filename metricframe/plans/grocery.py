"""Grocery sales of several tenants that share one set of tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricframe.operators.joins import exists_flag
from metricframe.operators.measures import count_if, row_count
from metricframe.operators.windows import running_total
from metricframe.session import run_dir, table_dir, use_utc
from metricframe.sources import (
    Build,
    publish,
    read_table,
    read_tables,
    save_clustered,
    scan_table,
    tenant_scope,
    write_parquet,
    write_version,
)


def tenant_sales(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Quantity, revenue and revenue to date per tenant, state and quarter.

    A sale counts if its product and its store belong to its own tenant; discounts are ignored. The
    quarterly sums are small, so the running total over them is too.
    """
    priced = (sales.join(products.select("tenant", "product_id", "unit_price_dollars"), ["tenant", "product_id"])
                   .join(stores.select("tenant", "store_id", "store_state"), ["tenant", "store_id"]))
    quarterly = priced.groupBy("tenant", "store_state", F.trunc("date", "quarter").alias("quarter")).agg(
        F.sum("sales_quantity").alias("quantity_sold"),
        F.sum(F.col("sales_quantity") * F.col("unit_price_dollars")).alias("revenue"))
    by_state = Window.partitionBy("tenant", "store_state").orderBy("quarter")
    return quarterly.withColumn("revenue_to_date", running_total("revenue", by_state))


TABLES = ("sales", "products", "stores")


def _dataset(tenant: Column) -> Column:
    """A folder name that differs whenever the tenant does, in letter case or spaces too."""
    return F.concat(F.lit("t"), F.coalesce(F.hex(tenant), F.lit("null")))


def split_tenants(tables: dict[str, DataFrame], out: str) -> tuple[dict[str, str], DataFrame]:
    """Write every tenant's rows of every table to a folder of its own, replacing prior versions.

    Returns the path of each table's new version, which :func:`tenant_dataset` reads, and the rows
    written: (tenant, table_name, rows). Each table is read and written once for all tenants; a large
    tenant's rows are dealt over several tasks. Only tables in which a tenant has no row, which are
    written empty with their columns, take a step each.
    """
    paths = {name: write_version(df.withColumn("dataset", _dataset(F.col("tenant"))).hint("rebalance", "dataset"),
                                 f"{out}/{name}", partition_by=["dataset"]) for name, df in tables.items()}
    spark = next(iter(tables.values())).sparkSession
    counts = reduce(DataFrame.unionByName, (spark.read.schema(df.schema).parquet(paths[name]).groupBy("tenant").agg(row_count().alias("rows"))
                                            .select("tenant", F.lit(name).alias("table_name"), "rows") for name, df in tables.items()))
    none = counts.select("tenant").distinct().select(
        "tenant", F.explode(F.array(*map(F.lit, tables))).alias("table_name"), F.lit(0).cast("long").alias("rows"))
    rows = counts.unionByName(none).groupBy("tenant", "table_name").agg(F.sum("rows").alias("rows"))
    for r in rows.filter("rows = 0").select(_dataset(F.col("tenant")).alias("dataset"), "table_name").toLocalIterator():
        write_parquet(tables[r["table_name"]].limit(0), f"{paths[r['table_name']]}/dataset={r['dataset']}")
    return paths, rows


def tenant_dataset(spark: SparkSession, paths: dict[str, str], tenant: str) -> dict[str, DataFrame]:
    """One tenant's tables as written by :func:`split_tenants`; no other tenant's files are read."""
    folder = "dataset=t" + tenant.encode().hex().upper()
    return {name: spark.read.parquet(f"{path}/{folder}") for name, path in paths.items()}


def tenant_dataset_split(spark: SparkSession, root: str) -> DataFrame:
    """Give every tenant a dataset of its own; returns the rows written per tenant and table."""
    use_utc(spark)
    return split_tenants({name: read_table(spark, root, f"grocery_{name}") for name in TABLES}, table_dir(spark, "tenants"))[1]


def tenant_sales_report(spark: SparkSession, root: str, tenant: str | None = None) -> DataFrame:
    """Grocery report for all tenants, or for one, whose rows alone are then read."""
    use_utc(spark)
    return tenant_sales(*(tenant_scope(read_table(spark, root, f"grocery_{name}"), "tenant", tenant)
                          for name in TABLES))


#: Layout of landed sales files; files from before discounts were recorded lack the last column.
SALES_SCHEMA = ("transaction_id bigint, tenant string, date timestamp_ntz, product_id bigint, store_id bigint, "
                "sales_quantity bigint, discount_amount double")


def load_sales_feed(files: DataFrame, products: DataFrame, stores: DataFrame, out: str, file_col: str = "file") -> dict[str, DataFrame]:
    """Check every landed sales row and write the tables ``sales`` and ``quarantine`` below ``out``, both at once.

    A row is good if its tenant has its product and its store. Both tables keep all columns and the name of each row's file.
    The rows are checked once and written once, each table to a partition of its own.
    """
    spark = files.sparkSession
    checked = exists_flag(exists_flag(files, products, ["tenant", "product_id"], "has_product"), stores, ["tenant", "store_id"], "has_store")
    rows = checked.select(*files.columns, F.when(F.col("has_product") & F.col("has_store"), "sales").otherwise("quarantine").alias("went_to"))
    folder = f"feed-{uuid.uuid4().hex}"
    write_parquet(rows, f"{out}/{folder}", partition_by=["went_to"])
    written = {r["went_to"] for r in spark.read.schema(rows.schema).parquet(f"{out}/{folder}").select("went_to").distinct().collect()}
    names = ("sales", "quarantine")
    publish(spark, out, Build({n: [f"{folder}/went_to={n}"] if n in written else [] for n in names}, dict.fromkeys(names, files.schema)))
    return read_tables(spark, out)


def feed_report(tables: dict[str, DataFrame], file_day: Column) -> DataFrame:
    """Rows, loaded and quarantined rows, discounts and quantity of every landed file."""
    loaded = tables["sales"].withColumn("good", F.lit(True)).unionByName(tables["quarantine"].withColumn("good", F.lit(False)))
    return loaded.groupBy(file_day.alias("file_day")).agg(
        row_count().alias("rows"), count_if(F.col("good")).alias("loaded"), count_if(~F.col("good")).alias("quarantined"),
        count_if(F.col("good") & F.col("discount_amount").isNotNull()).alias("discounts"),
        F.coalesce(F.sum(F.when(F.col("good"), F.col("sales_quantity"))), F.lit(0)).alias("quantity"))


#: Catalog table of the products on every receipt.
RECEIPTS = "grocery_receipts"


def save_receipts(sales: DataFrame, name: str = RECEIPTS, buckets: int | None = None) -> None:
    """Save each receipt's distinct bought products as the catalog table ``name``, clustered by receipt.

    Returns and repeated lines add nothing. The default number of buckets is that of shuffle partitions.
    """
    spark = sales.sparkSession
    bought = sales.filter(F.col("sales_quantity") > 0).select("tenant", "transaction_id", "product_id").distinct()
    save_clustered(bought, name, ["tenant", "transaction_id"], buckets or int(spark.conf.get("spark.sql.shuffle.partitions")), run_dir(spark, name))


def products_together(receipts: DataFrame) -> DataFrame:
    """(tenant, product_id, companion_id, receipts_together) for products on the same receipt.

    On a table clustered by receipt the pairs are made without a shuffle. A receipt has few lines, so it gives few pairs.
    """
    other = receipts.select("tenant", "transaction_id", F.col("product_id").alias("companion_id"))
    return (receipts.join(other.hint("merge"), ["tenant", "transaction_id"]).filter("product_id <> companion_id")
                    .groupBy("tenant", "product_id", "companion_id").agg(row_count().alias("receipts_together")))


def bought_together(receipts: DataFrame, k: int = 5) -> DataFrame:
    """For every product the ``k`` others most often on the same receipt, with lift: how much more often than by chance."""
    per_product = receipts.groupBy("tenant", "product_id").agg(row_count().alias("n"))
    per_tenant = receipts.select("tenant", "transaction_id").distinct().groupBy("tenant").agg(row_count().alias("n_tenant"))
    best = Window.partitionBy("tenant", "product_id").orderBy(F.desc("receipts_together"), "companion_id")
    top = products_together(receipts).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    companions = per_product.select("tenant", F.col("product_id").alias("companion_id"), F.col("n").alias("n_companion"))
    lift = F.col("receipts_together") * F.col("n_tenant") / (F.col("n") * F.col("n_companion"))
    return (top.join(per_product, ["tenant", "product_id"]).join(companions, ["tenant", "companion_id"]).join(per_tenant, "tenant")
               .select("tenant", "product_id", "rank", "companion_id", "receipts_together", lift.alias("lift")))


def grocery_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """The five products most often bought together with each product, from the saved table of receipts."""
    use_utc(spark)
    save_receipts(read_table(spark, root, "grocery_sales"))
    return bought_together(scan_table(spark, RECEIPTS))
