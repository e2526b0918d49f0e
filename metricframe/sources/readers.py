"""Readers: every source becomes a lazy DataFrame, so filters and column choices reach the scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


#: Stands for quoted empty text while CSV is parsed, which would else be read as null.
_EMPTY = "\x00empty"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table (file or folder) from a local or object-store path."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<root>/<name>.parquet``."""
    return scan_parquet(spark, f"{root.rstrip('/')}/{name}.parquet")


def scan_glob(spark: SparkSession, pattern: str, *, base_path: str | None = None, schema: StructType | str | None = None,
              file_col: str | None = None) -> DataFrame:
    """Read a folder of files matching a glob (for example daily files) as one table.

    ``base_path`` keeps partition columns (``season=2023/day=...``) when the glob reaches into a
    partitioned layout. With a ``schema``, files of older layouts give null in the columns that they lack, and
    no file is opened before the query runs. ``file_col`` adds the path of each row's file.
    """
    reader = spark.read
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    if schema is not None:
        reader = reader.schema(schema)
    rows = reader.parquet(pattern)
    return rows if file_col is None else rows.withColumn(file_col, F.col("_metadata.file_path"))


def scan_csv(spark: SparkSession, path: str, schema: StructType | str, *, header: bool = True,
             timestamp_format: str | None = None, multi_line: bool = False) -> DataFrame:
    """Read CSV with an explicit schema; a header line is skipped, empty fields are null.

    Quotes inside quoted text are doubled. Quoted empty text (``""``) is empty text, not null; in a column of another type it is malformed.
    ``multi_line`` allows line breaks inside quotes; such files can't be split between tasks.

    No schema inference: on a large landing folder inference would read every file twice.
    """
    reader = (spark.read.schema(schema).option("header", header).option("mode", "FAILFAST")
              .option("nullValue", "").option("emptyValue", _EMPTY)
              .option("escape", "\"").option("multiLine", multi_line))
    if timestamp_format is not None:
        reader = reader.option("timestampNTZFormat", timestamp_format).option("timestampFormat", timestamp_format)
    rows = reader.csv(path)
    return rows.select(*(F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                         for c, t in rows.dtypes))


def scan_json_pages(spark: SparkSession, path: str, schema: StructType | str, *, page_per_line: bool = False) -> DataFrame:
    """Read landed API pages, each a JSON array of records: one page per file, or one per line.

    An empty page (``[]``) adds no rows. A fixed schema keeps the column types stable across pages.
    Pages on lines need few files, which tasks can split; a crawler that lands many pages should use them.
    """
    return spark.read.schema(schema).option("multiLine", not page_per_line).json(path)


def scan_json_crawl(spark: SparkSession, path: str, schema: StructType | str, *, base_path: str | None = None) -> DataFrame:
    """Read landed API pages of which some may be bad: one row per file, with its path as ``file``.

    ``records`` holds the page's records if the whole file is a JSON array of objects, else it is null and ``page_text``
    has the file's text. Error objects, cut-off pages and pages with anything after the array are bad; ``[]`` is a good page; Spark skips files of zero bytes.
    """
    reader = spark.read.option("wholetext", True)
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    pages = reader.text(path)
    partitions = [c for c in pages.columns if c != "value"]
    # With a zero after the text, only one whole array gives two elements.
    parsed = F.expr("try_variant_get(try_parse_json(concat('[', value, ',0]')), '$', 'array<variant>')")
    page = F.expr("try_variant_get(parsed[0], '$', 'array<variant>')")
    objects = F.forall(page, lambda r: F.coalesce(F.schema_of_variant(r).startswith("OBJECT"), F.lit(False)))
    good = F.coalesce((F.size("parsed") == 2) & F.schema_of_variant(F.col("parsed")[0]).startswith("ARRAY") & objects, F.lit(False))
    records = ArrayType(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
    return (pages.select(*partitions, F.col("_metadata.file_path").alias("file"), "value", parsed.alias("parsed"))
                 .select(*partitions, "file", "value", good.alias("good"))
                 .select(*partitions, "file", F.when(F.col("good"), F.from_json("value", records)).alias("records"),
                         F.when(~F.col("good"), F.col("value")).alias("page_text")))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Use a (schema-qualified) catalog table as a source."""
    return spark.table(name)


def scan_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Use a Spark SQL query, CTEs included, as a source; ``tables`` are bound as ``{name}``."""
    return spark.sql(query, **tables)


def tenant_scope(df: DataFrame, column: str, tenant: object | None = None) -> DataFrame:
    """Run a report over all tenants (``tenant=None``) or over one tenant's slice.

    On a table written with :func:`metricframe.sources.write_tenant_partitions` the filter prunes
    partitions, so a tenant's report reads only that tenant's files.
    """
    if tenant is None:
        return df
    col: Column = F.col(column)
    return df.filter(col == F.lit(tenant))
