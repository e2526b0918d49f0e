"""Tables that change together, bad crawl pages, files of older layouts and tables clustered for their reports."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from metricframe.operators.quality import CheckFailed
from metricframe.plans import grocery
from metricframe.sources import Build, current_build, publish, read_current, read_tables, scan_glob, scan_json_crawl, write_together, write_version


def test_an_empty_version_is_read_as_empty(spark, tmp_path):
    path = str(tmp_path / "t")
    write_version(spark.range(3), path)
    write_version(spark.range(0), path)
    assert read_current(spark, path).columns == ["id"] and read_current(spark, path).count() == 0


def test_a_run_that_dies_leaves_all_tables_as_they_were(spark, tmp_path):
    root = str(tmp_path)
    write_together({"a": spark.range(2), "b": spark.range(3)}, root)
    broken = spark.range(1).select(F.raise_error(F.lit("stopped here")).alias("id"))
    with pytest.raises(Exception, match="stopped here"):
        write_together({"a": spark.range(9), "b": broken}, root)
    assert {n: t.count() for n, t in read_tables(spark, root).items()} == {"a": 2, "b": 3}


def test_builds_without_tables(spark, tmp_path):
    assert current_build(spark, str(tmp_path)) == Build() and read_tables(spark, str(tmp_path)) == {}
    publish(spark, str(tmp_path), Build(note="7"))
    assert current_build(spark, str(tmp_path)) == Build(note="7")


def test_only_whole_arrays_of_records_are_loaded(spark, tmp_path):
    """Made-up pages, most of them deliberately broken."""
    good = {"a": '[{"a":1},{"a":2}]', "b": "[]", "c": ' [{"b":"é\\n"}] \n'}
    bad = {"d": '{"message":"x"}', "e": '[{"a":1}', "f": '[{"a":1}]]', "g": '[{"a":1}]}', "h": '[{"a":1}],[{"a":2}]', "i": "[1]", "j": "[[]]", "k": "[null]", "l": "<html>"}
    for name, text in (good | bad).items():
        (tmp_path / name).write_text(text)
    out = {r["file"][-1]: r for r in scan_json_crawl(spark, str(tmp_path), "a int, b string").collect()}
    assert {n: [tuple(x) for x in r["records"]] for n, r in out.items() if r["page_text"] is None} == {"a": [(1, None), (2, None)], "b": [], "c": [(None, "é\n")]}
    assert {n: r["page_text"] for n, r in out.items() if r["records"] is None} == bad


def test_files_of_an_older_layout(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "day=1"))
    spark.range(2, 3).withColumn("extra", F.lit("x")).write.parquet(str(tmp_path / "day=2"))
    rows = scan_glob(spark, f"{tmp_path}/day=*", schema="id long, extra string", file_col="file").collect()
    assert {(r["id"], r["extra"], "day=2" in r["file"]) for r in rows} == {(0, None, False), (1, None, False), (2, "x", True)}


def test_receipts_are_grouped_and_paired_without_a_shuffle(spark):
    sales = spark.createDataFrame([("t", i, p, 1) for i in range(50) for p in (1, 2, i)], "tenant string, transaction_id long, product_id long, sales_quantity long")
    grocery.save_receipts(sales, "test_receipts", buckets=4)
    table = spark.table("test_receipts")
    grouped = table.groupBy("tenant", "transaction_id").count()
    other = table.withColumnRenamed("product_id", "companion_id").hint("merge")
    for df in (grouped, table.join(other, ["tenant", "transaction_id"])):
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
    spark.sql("drop table test_receipts")


def test_companions_example(spark):
    rows = [("t", r, p) for r, products in enumerate([(1, 2), (1, 2, 3), (3,)]) for p in products]
    out = grocery.bought_together(spark.createDataFrame(rows, "tenant string, transaction_id long, product_id long")).filter("product_id = 1").orderBy("rank").collect()
    assert [(r["companion_id"], r["receipts_together"], r["lift"]) for r in out] == [(2, 2, 1.5), (3, 1, 0.75)]


def test_null_keys_leave_all_tables_as_they_were(spark, tmp_path):
    root = str(tmp_path)
    good, empty = (spark.createDataFrame(rows, "id long, n long") for rows in ([(1, None), (2, 5)], []))
    bad = spark.createDataFrame([(3, 1), (None, 2), (None, 3)], "id long, n long")
    write_together({"a": good, "b": empty}, root, required={"a": ["id"], "b": ["id", "n"]})
    with pytest.raises(CheckFailed, match="b: 2 of 3 rows have nulls in id"):
        write_together({"a": bad.filter("id = 3"), "b": bad}, root, required={"b": ["n", "id"]})
    assert {name: t.count() for name, t in read_tables(spark, root).items()} == {"a": 2, "b": 0}
    assert read_current(spark, f"{root}/a").count() == 2
