"""Operators, functions and sources on small hand-built inputs, including null and edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from metricframe.functions import align_year, day_in_season, numeric_bin, relative_bound, season_of, time_bucket
from metricframe.operators.filters import filter_scopes, relative_range, values_in
from metricframe.operators.kpi import kpi_last_period, kpi_total, period_window
from metricframe.operators.measures import count_distinct
from metricframe.operators.reshape import fill_missing, measures_as_series, pivot, subtotals
from metricframe.operators.series import breakout_groups, breakout_top_n
from metricframe.operators.windows import rolling_average, rolling_sum
from metricframe.sources import scan_csv, scan_glob, scan_sql, scan_table, write_daily_partitions


def test_top_n_keeps_null_as_a_value_and_recomputes_other(spark):
    df = spark.createDataFrame([(None, "u1", 10.0), (None, "u2", 10.0), ("a", "u1", 5.0), ("b", "u1", 1.0),
                                ("c", "u3", 1.0)], "k string, u string, v double")
    out = breakout_top_n(df, "k", F.sum("v"), 2).groupBy("series", "is_other").agg(
        F.sum("v").alias("v"), count_distinct("u").alias("users"))
    got = {(r["series"], r["is_other"]): (r["v"], r["users"]) for r in out.collect()}
    assert got == {(None, False): (20.0, 2), ("a", False): (5.0, 1), ("Other", True): (2.0, 2)}


def test_listed_groups_with_null(spark):
    df = spark.createDataFrame([("a",), (None,), ("z",)], "k string")
    got = {(r["series"], r["is_other"]) for r in breakout_groups(df, "k", ["a", None]).collect()}
    assert got == {("a", False), (None, False), ("Other", True)}


def test_fill_missing_null_series_and_zero(spark):
    counts = spark.createDataFrame([(dt.date(2024, 1, 1), None, 2), (dt.date(2024, 1, 3), "x", 1)],
                                   "day date, s string, n long")
    out = fill_missing(counts, "day", "1 day", series=["s"], zero=["n"]).collect()
    assert len(out) == 6
    got = {(r["day"], r["s"]): r["n"] for r in out}
    assert got[(dt.date(2024, 1, 1), None)] == 2 and got[(dt.date(2024, 1, 2), None)] == 0


def test_pivot_zero_fill_and_null_key(spark):
    df = spark.createDataFrame([("r1", "A", 1.0), ("r1", None, 2.0), ("r2", "B", 3.0)], "r string, k string, v double")
    out = pivot(df, ["r"], "k", {"A": "A", "none": None}, {"rev": F.sum("v"), "n": F.count(F.lit(1))},
                zero_fill=["A_n", "none_n"])
    got = {r["r"]: (r["A_rev"], r["A_n"], r["none_rev"], r["none_n"]) for r in out.collect()}
    assert got == {"r1": (1.0, 1, 2.0, 1), "r2": (None, 0, None, 0)}


def test_subtotals_levels(spark):
    df = spark.createDataFrame([("t1", "s", 1.0), ("t1", "m", 2.0), ("t2", "s", 4.0)], "t string, z string, v double")
    got = {(r["t"], r["z"], r["level"]): r["v"] for r in subtotals(df, ["t", "z"], {"v": F.sum("v")}).collect()}
    assert got[("t1", None, 1)] == 3.0 and got[(None, None, 2)] == 7.0 and got[("t2", "s", 0)] == 4.0


def test_measures_as_series(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), 3.0, 1.5)], "m date, a double, b double")
    got = sorted((r["measure"], r["value"]) for r in measures_as_series(df, ["m"], ["a", "b"]).collect())
    assert got == [("a", 3.0), ("b", 1.5)]


def test_relative_bounds():
    t = dt.datetime(2025, 3, 10, 15, 30)
    assert relative_bound(t, -6, "day", True) == dt.datetime(2025, 3, 4)
    assert relative_bound(t, 0, "week", True) == dt.datetime(2025, 3, 10)
    assert relative_bound(t, -3, "month") == dt.datetime(2024, 12, 10, 15, 30)
    assert relative_bound(dt.date(2024, 3, 31), -1, "month") == dt.datetime(2024, 2, 29)
    assert relative_bound(t, 1, "year", True) == dt.datetime(2026, 1, 1)
    assert relative_bound(t, 0, "quarter", True) == dt.datetime(2025, 1, 1)
    assert period_window(dt.date(2025, 12, 15), "week", 12) == (dt.date(2025, 9, 22), dt.date(2025, 12, 15))
    assert period_window(dt.date(2025, 12, 15), "month", 12, partial=True) == (dt.date(2025, 1, 1), dt.date(2026, 1, 1))


def test_relative_range_filter(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 3, 23),), (dt.datetime(2025, 3, 4),), (dt.datetime(2025, 3, 10, 23),),
                                (dt.datetime(2025, 3, 11),)], "t timestamp")
    kept = df.filter(relative_range("t", dt.date(2025, 3, 10), (-6, "day", True), (1, "day", True))).count()
    assert kept == 2


def test_bins_buckets_and_seasons(spark):
    df = spark.createDataFrame([(0.3, -0.05, "2024-02-29 10:00:00", "2023-10-01"), (2.49, 7.5, "2024-09-30 01:00:00", "2024-09-30")],
                               "a double, b double, ts string, d string").withColumn("ts", F.to_timestamp("ts")) \
        .withColumn("d", F.to_date("d"))
    r = df.select(numeric_bin("a", 0.1).alias("a"), numeric_bin("b", 0.1).alias("b"), numeric_bin("a", 2.5).alias("c"),
                  time_bucket("ts", "week").alias("w"), align_year("ts", 2025).alias("al"),
                  season_of("d").alias("s"), day_in_season("d").alias("dis")).collect()
    assert (r[0]["a"], r[0]["b"], r[0]["c"]) == (Decimal("0.300"), Decimal("-0.100"), Decimal("0.000"))
    assert r[1]["c"] == Decimal("0.000") and r[1]["b"] == Decimal("7.500")
    assert r[0]["w"] == dt.date(2024, 2, 26) and r[0]["al"] == dt.datetime(2025, 2, 28, 10)
    assert (r[0]["s"], r[0]["dis"], r[1]["s"], r[1]["dis"]) == (2023, 1, 2023, 366)


def test_rolling_windows_short_start(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 6)], "d int, v double")
    w = Window.orderBy("d")
    got = [(r[0], r[1]) for r in df.select(rolling_sum("v", w, 4), rolling_average("v", w, 24)).collect()]
    assert got[0] == (1.0, 1.0) and got[4] == (14.0, 3.0)


def test_kpi_total_and_last_period(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 11, 3), "a"), (dt.datetime(2025, 11, 20), "b"),
                                (dt.datetime(2025, 10, 5), "a")], "t timestamp, u string")
    total = kpi_total(df, "t", "month", 2, dt.date(2025, 12, 15), {"users": count_distinct("u")}, zero=("users",))
    got = {r["period"]: r["users"] for r in total.collect()}
    assert got == {dt.date(2025, 10, 1): 1, dt.date(2025, 11, 1): 2, None: 2}
    last = kpi_last_period(total.filter(F.col("period").isNotNull()), "period", "users").collect()[0]
    assert (last["users"], last["previous"], last["change"]) == (2, 1, 1)


def test_filter_scopes_opt_out(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "p string, n int")
    shared = [F.col("p") == "a", None]
    assert filter_scopes(df, shared).count() == 1
    assert filter_scopes(df, shared, [F.col("n") > 0], ignore_shared=True).count() == 2
    assert df.filter(values_in("p", [])).count() == 0


def test_csv_reader_nulls_and_empty_strings(spark, tmp_path):
    # Made-up event rows for the test.
    (tmp_path / "e.csv").write_text('id,user_id,timestamp,type\n1,,2024-01-01T10:00:00.000001,comment\n'
                                    '2,"",2024-01-02T00:00:00.000000,story\n'
                                    '3,"a ""b"", c\nd",2024-01-03T00:00:00.000000,poll\n')
    df = scan_csv(spark, str(tmp_path), "id bigint, user_id string, `timestamp` timestamp_ntz, type string",
                  timestamp_format="yyyy-MM-dd'T'HH:mm:ss.SSSSSS", multi_line=True)
    rows = sorted(df.collect())
    assert rows[0]["user_id"] is None and rows[0]["timestamp"] == dt.datetime(2024, 1, 1, 10, 0, 0, 1)
    assert [r["user_id"] for r in rows] == [None, "", 'a "b", c\nd']


def test_daily_partitions_replace_only_written_days(spark, tmp_path):
    path = str(tmp_path / "store")
    a = spark.createDataFrame([(2023, dt.date(2024, 3, 1), 1.0), (2023, dt.date(2024, 3, 2), 2.0)],
                              "season int, observed_at date, v double")
    write_daily_partitions(a, path, day_col="observed_at")
    b = spark.createDataFrame([(2023, dt.date(2024, 3, 2), 5.0)], "season int, observed_at date, v double")
    write_daily_partitions(b, path, day_col="observed_at")
    got = {r["observed_at"]: r["v"] for r in scan_glob(spark, f"{path}/season=*/*", base_path=path).collect()}
    assert got == {dt.date(2024, 3, 1): 1.0, dt.date(2024, 3, 2): 5.0}


def test_sql_and_catalog_sources(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert scan_sql(spark, "WITH t AS (SELECT x FROM {src}) SELECT sum(x) AS s FROM t", src=df).collect()[0]["s"] == 3
    df.createOrReplaceTempView("metricframe_test_view")
    assert scan_table(spark, "metricframe_test_view").count() == 2


def test_exists_flag_never_duplicates_rows(spark):
    from metricframe.operators.joins import exists_flag

    users = spark.createDataFrame([("a",), ("b",)], "u string")
    stories = spark.createDataFrame([("a",), ("a",), ("c",)], "u string")
    got = {r["u"]: r["has_story"] for r in exists_flag(users, stories, ["u"], "has_story").collect()}
    assert got == {"a": True, "b": False}


def test_overwrite_replaces_the_prior_version(spark, tmp_path):
    from metricframe.sources import write_parquet

    path = str(tmp_path / "t")
    write_parquet(spark.createDataFrame([(1,), (2,), (3,)], "x int"), path)
    write_parquet(spark.createDataFrame([(9,)], "x int"), path)
    assert [r[0] for r in spark.read.parquet(path).collect()] == [9]


def test_not_null_check_counts_only_nulls(spark):
    from metricframe.operators.quality import check_not_null

    df = spark.createDataFrame([("", [], None), (None, ["a"], 1)], "s string, a array<string>, n int")
    got = {r["column_name"]: (r["null_count"], r["row_count"]) for r in check_not_null(df).collect()}
    assert got == {"s": (1, 2), "a": (0, 2), "n": (1, 2)}
