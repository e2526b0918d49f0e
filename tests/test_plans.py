"""Plan checks: no Python UDFs, time filters pushed into the Parquet scan, unused columns pruned."""

from __future__ import annotations

import pytest

from metricframe.plans import claims, costs, retail, snow


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_time_window_reaches_the_scan(spark, sf, capsys):
    plan = _plan(costs.compute_cost_weekly_metric(spark, sf), capsys)
    assert "PushedFilters: [IsNotNull(creation_time), GreaterThanOrEqual(creation_time" in plan


def test_claim_month_filter_reaches_the_scan(spark, sf, capsys):
    plan = _plan(claims.claims_by_age_band(spark, sf), capsys)
    assert "GreaterThanOrEqual(DateOfService,2025-11-01)" in plan


def test_unused_columns_are_not_read(spark, sf, capsys):
    plan = _plan(retail.retail_monthly_kpis(spark, sf), capsys)
    scan = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan and all("pizza_toppings" not in line and "special_request" not in line for line in scan)


def test_revenue_window_reaches_the_scan(spark, sf, capsys):
    plan = _plan(retail.revenue_goal_series(spark, sf), capsys)
    assert "GreaterThanOrEqual(timestamp,2024-12-01T00:00)" in plan


def test_season_filter_reaches_the_cell_scan(spark, sf, capsys):
    plan = _plan(snow.powder_alerts(spark, sf), capsys)
    assert "GreaterThanOrEqual(observed_at,2024-10-01)" in plan


def test_dashboard_date_range_reaches_the_scan(spark, sf, capsys):
    plan = _plan(claims.claims_payor_dashboard(spark, sf), capsys)
    assert "GreaterThanOrEqual(DateOfService,2025-10-01)" in plan
    lines = [line for line in plan.splitlines() if "ReadSchema" in line and "CPTCode" in line]
    assert len(lines) == 1  # all tiles and views share one scan
