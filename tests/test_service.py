"""Service-request report on made-up requests built for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from metricframe.plans.service import month_end_backlog, service_request_report


def test_report_by_agency_and_weekday(spark):
    # Made-up service requests for the test.
    rows = [("A", dt.datetime(2024, 3, 3, 0, 0, 0), 2.0), ("A", dt.datetime(2024, 3, 3, 12, 0, 0, 1), 4.0),
            ("B", dt.datetime(2024, 3, 4, 12, 0, 0), None)]
    df = spark.createDataFrame(rows, "agency_name string, created_date timestamp, close_time_days double")
    got = {(r["agency_name"], r["day_of_week"]): (r["calls"], r["avg_close_time_days"], r["suspicious"])
           for r in service_request_report(df, ["agency_name", "day_of_week"]).collect()}
    assert got == {("A", "sunday"): (2, 3.0, 1), ("B", "monday"): (1, None, 1)}


def test_backlog_of_many_open_requests(spark):
    # Made-up requests: 20,000 of one agency, all created at noon of 21 January and never closed.
    rows = spark.range(20_000).select(F.lit("A").alias("agency_name"), F.lit(dt.datetime(2024, 1, 21, 12)).alias("created_date"),
                                      F.lit(None).cast("timestamp").alias("closed_date"))
    assert [tuple(r) for r in month_end_backlog(rows).collect()] == [("A", dt.date(2024, 1, 1), 20_000, 0, 20_000, 10.5)]
