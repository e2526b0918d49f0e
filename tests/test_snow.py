"""Snowfall jobs against reference SQL, plus grid, refresh and alert cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from metricframe.plans import reference_sql, snow
from tests.oracle import assert_same

JOBS = [snow.ski_site_clean, snow.snow_grid_sample, snow.powder_alerts, snow.snow_leader_filter,
        snow.snow_freshness, snow.season_comparison, snow.top_sites_last_7_days, snow.top_sites_season_to_date,
        snow.top_powder_days, snow.colorado_daily_snow_metric, snow.snow_season_backfill,
        snow.snow_refresh_recent, snow.snow_season_compact]


def test_grid_cell_on_edges(spark):
    df = spark.createDataFrame([(-124.99, 49.99), (-125.0, 50.0), (-86.8114, 48.8168)], "long double, lat double")
    row, col = snow.grid_cell("long", "lat", **snow.GRID)
    got = [(r[0], r[1]) for r in df.select(row, col).collect()]
    assert got == [(1, 1), (0, 0), (118, 3818)]


def test_latest_issue_wins(spark):
    t = dt.datetime
    cells = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "daily", 1, 1, 3.0, t(2024, 1, 1, 12)), (dt.date(2024, 1, 1), "daily", 1, 1, 9.0, t(2024, 1, 3)),
         (dt.date(2024, 1, 1), "season", 1, 1, 40.0, t(2024, 1, 1, 12))],
        "observed_at date, layer string, row int, col int, value double, issued_at timestamp")
    got = snow.latest_cells(cells).collect()[0]
    assert (got["snowfall_24h"], got["snowfall_ytd"]) == (9.0, 40.0)
    early = snow.latest_cells(cells, t(2024, 1, 2)).collect()[0]
    assert early["snowfall_24h"] == 3.0


def test_refresh_is_idempotent(spark, sf, tmp_path):
    sites = snow.clean_sites(spark, spark.read.parquet(f"{sf}/ski_sites.parquet"))
    cells = spark.read.parquet(f"{sf}/snow_cells.parquet")
    store = str(tmp_path / "store")
    snow.backfill_season(sites, cells, store, 2023, dt.date(2024, 3, 10))
    snow.refresh_recent(sites, cells, store, dt.date(2024, 3, 15))
    once = sorted(snow.read_store(spark, store).collect())
    snow.refresh_recent(sites, cells, store, dt.date(2024, 3, 15))
    assert sorted(snow.read_store(spark, store).collect()) == once


def test_refresh_across_season_boundary(spark, sf, tmp_path):
    sites = snow.clean_sites(spark, spark.read.parquet(f"{sf}/ski_sites.parquet"))
    cells = spark.read.parquet(f"{sf}/snow_cells.parquet")
    store = str(tmp_path / "store")
    touched = snow.refresh_recent(sites, cells, store, dt.date(2024, 10, 3))
    assert touched == [2023, 2024]
    seasons = {r["season"] for r in snow.read_store(spark, store).select("season").distinct().collect()}
    assert seasons <= {2023, 2024} and 2024 in seasons
    bad = snow.read_store(spark, store).filter(F.col("season") != snow.season_of("observed_at"))
    assert bad.count() == 0


def test_daily_refresh_matches_reference_sql(spark, sf, duck):
    assert_same(snow.snow_daily_refresh(spark, sf), duck, reference_sql("snow_daily_refresh"))


def test_second_daily_run_loads_only_recent_days(spark, sf, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    first = snow.snow_daily_refresh(spark, sf, store=store).collect()
    days = {p: len(list(p.glob("*.parquet"))) for p in (tmp_path / "store").glob("season=*/observed_at=*")}
    assert days and max(days.values()) <= 2
    monkeypatch.delattr(snow, "backfill_season")
    assert sorted(snow.snow_daily_refresh(spark, sf, store=store).collect(), key=str) == sorted(first, key=str)
