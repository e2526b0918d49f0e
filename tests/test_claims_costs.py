"""Claims and query-cost jobs against reference SQL, plus hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from metricframe.plans import claims, costs, reference_sql
from tests.oracle import assert_same

JOBS = [
    claims.claims_report_monthly, claims.claims_status_share, claims.claims_by_cpt, claims.claims_by_age_band,
    claims.claims_last_month_kpi, claims.patient_address_parts, claims.claims_allowed_by_status_month,
    claims.orphan_claim_lines, claims.cpt_status_pivot, claims.provider_top_claims,
    costs.query_cost_by_user_month, costs.cost_by_statement_weekly, costs.cost_by_user_recent_weeks,
    costs.cost_by_table, costs.compute_cost_weekly_metric, costs.active_users_total_and_series,
    costs.job_stats_by_type,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_matches_reference_sql(spark, sf, duck, job):
    assert_same(job(spark, sf), duck, reference_sql(job.__name__))


def test_rejection_rates_example(spark):
    lines = spark.createDataFrame(
        [(1, 1, 1, 30.0, 0.0, "Rejected"), (2, 1, 1, 10.0, 0.0, "Rejected"), (3, 2, 2, 60.0, 60.0, "Paid")],
        "ClaimDetailID long, ClaimID long, PatientID long, AllowedAmount double, ActualPaidAmount double, Status string")
    row = claims.claims_report(lines, []).collect()[0]
    assert row["rejection_rate"] == pytest.approx(2 / 3) and row["rejection_rate_by_dollars"] == pytest.approx(0.4)


def test_address_token_edges(spark):
    # Made-up addresses for the test.
    df = spark.createDataFrame([(1, "1 Main St\r\nTown, NE 12345", "NE"), (2, "X", "NE"), (3, "A AE 1", "AE")],
                               "patient_id long, address string, state string")
    got = {r["patient_id"]: (r["address_one_line"], r["state_token"], r["state_matches"])
           for r in claims.address_parts(df).collect()}
    assert got[1] == ("1 Main St, Town, NE 12345", "NE", True)
    assert got[2] == ("X", None, None)
    assert got[3][1] == "AE"


def test_job_cost_example(spark):
    schema = ("job_id string, total_bytes_billed long, total_slot_ms long, error_result struct<reason:string>, "
              "start_time timestamp, end_time timestamp")
    at = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)
    jobs = spark.createDataFrame([("j1", 2 ** 40, 7_200_000, None, at, at + dt.timedelta(seconds=90, milliseconds=900))] * 2, schema)
    [row] = costs.job_costs(jobs).collect()  # a job logged twice counts once
    assert (row["cost"], row["slot_hours"], row["is_error"], row["duration_seconds"]) == (6.25, 2.0, False, 90)


def test_slots_are_spread_over_clock_hours(spark):
    def slots(*jobs):
        rows = [(dt.datetime(2025, 1, 1, 10, 45, tzinfo=dt.UTC), end, 7_200_000) for end in jobs]
        out = costs.hourly_slots(spark.createDataFrame(rows, "start_time timestamp, end_time timestamp, total_slot_ms long"))
        return {r["h"]: (r["jobs"], r["slots"]) for r in out.select("*", F.hour("hour").alias("h")).collect()}

    eleven = dt.datetime(2025, 1, 1, 11, tzinfo=dt.UTC)
    assert slots(eleven + dt.timedelta(minutes=15)) == {10: (1, 1.0), 11: (1, 1.0)}
    assert slots(eleven) == {10: (1, 2.0)}
    assert slots(eleven - dt.timedelta(hours=2), None) == {10: (1, 2.0)}


def test_dashboard_tiles_ignore_the_payor_and_views_follow_it(spark):
    nov, oct_, sep = dt.date(2025, 11, 5), dt.date(2025, 10, 5), dt.date(2025, 9, 5)
    lines = spark.createDataFrame(
        [(10, 1, nov, "A1", 5.0, "Paid", "Medicare", 41), (10, 1, nov, "B2", 3.0, "Paid", "Medicare", 41),
         (11, 2, nov, "A1", 7.0, "Rejected", "Self-Pay", 77), (12, 2, oct_, "A1", 9.0, "Paid", "Medicare", 77),
         (13, 2, sep, "A1", 9.0, "Paid", "Medicare", 77)],
        "ClaimID long, PatientID long, DateOfService date, CPTCode string, AllowedAmount double, Status string, PayorName string, age long")
    out = claims.claims_dashboard(lines, payor="Medicare", as_of=dt.date(2025, 12, 15)).collect()
    tiles = {r["view"]: (r["value"], r["previous"], r["change"]) for r in out if r["share"] is None}
    assert tiles["claims"] == (2.0, 1.0, 1.0) and tiles["rejection_rate"][0] == pytest.approx(1 / 3)
    views = {(r["view"], r["label"]): (r["value"], r["share"]) for r in out if r["share"] is not None}
    assert views == {("allowed_by_status", "Paid"): (8.0, 1.0), ("by_procedure", "A1"): (1.0, 0.5), ("by_procedure", "B2"): (1.0, 0.5),
                     ("by_patient_age", "40"): (1.0, 1.0), ("by_status", "Paid"): (1.0, 1.0)}


def test_dashboard_without_lines_keeps_its_tiles(spark):
    schema = ("ClaimID long, PatientID long, DateOfService date, CPTCode string, AllowedAmount double, Status string, "
              "PayorName string, age long")
    empty = claims.claims_dashboard(spark.createDataFrame([], schema), payor=None)
    assert {(r["view"], r["label"], r["value"]) for r in empty.collect()} == {
        ("claims", "2025-11-01", None), ("rejection_rate", "2025-11-01", None), ("patients", "2025-12-08", None)}
