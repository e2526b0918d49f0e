"""Service-request (311-style) reporting: call volume and mean days to close by agency, place and
calendar part, with a flag for suspicious round creation times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricframe.functions import date_parts, is_round_time, time_bucket
from metricframe.operators.measures import count_if, row_count
from metricframe.session import use_utc
from metricframe.sources import read_table


def with_calendar_parts(requests: DataFrame, created: str = "created_date") -> DataFrame:
    """Adds created year, month, day, hour, weekday number (Sunday = 1), weekday name and the
    suspicious-time flag."""
    parts = date_parts(created)
    return requests.withColumns({
        "created_year": parts["year"], "created_month": parts["month"], "created_day": parts["day"],
        "created_hour": parts["hour"], "created_day_of_week_numeric": parts["day_of_week_number"],
        "day_of_week": parts["day_of_week"], "is_suspicious_timestamp": is_round_time(created)})


def service_request_report(requests: DataFrame, by: Sequence[str | Column], *, created: str = "created_date",
                           close_days: str = "close_time_days") -> DataFrame:
    """Call volume, mean days to close and suspicious-time count per group of ``by`` (which may name
    the calendar parts added by :func:`with_calendar_parts`)."""
    rows = with_calendar_parts(requests, created)
    return rows.groupBy(*by).agg(row_count().alias("calls"), F.avg(close_days).alias("avg_close_time_days"),
                                 count_if(F.col("is_suspicious_timestamp")).alias("suspicious"))


def requests_by_calendar_part(spark: SparkSession, root: str) -> DataFrame:
    """Requests, mean days to close and round times by agency, place and each calendar part.

    Requests are first summed by day and hour of creation, from which all parts follow, so the raw
    rows aren't multiplied.
    """
    use_utc(spark)
    requests = read_table(spark, root, "service_requests")
    days = F.timestamp_diff("MICROSECOND", F.col("created_date"), F.col("closed_date")) / 86_400_000_000
    hourly = requests.groupBy("agency_name", "location_type", F.date_trunc("hour", "created_date").alias("at")).agg(
        row_count().alias("requests"), F.sum(days).alias("days"), F.count("closed_date").alias("closed"),
        count_if(is_round_time(F.date_trunc("second", "created_date"))).alias("suspicious_created"),
        count_if(is_round_time(F.date_trunc("second", "closed_date"))).alias("suspicious_closed"))
    parts = {"year": F.year("at"), "month": F.month("at"), "day_of_month": F.dayofmonth("at"), "day_of_week": F.dayofweek("at"), "hour": F.hour("at")}
    part = F.explode(F.array(*(F.struct(F.lit(name).alias("calendar_part"), value.alias("part_value")) for name, value in parts.items())))
    sums = hourly.select("*", part.alias("part")).groupBy("agency_name", "location_type", "part.calendar_part", "part.part_value").agg(
        *(F.sum(c).alias(c) for c in ("requests", "days", "closed", "suspicious_created", "suspicious_closed")))
    mean = F.when(F.col("closed") > 0, F.col("days") / F.col("closed"))
    return sums.select("agency_name", "location_type", "calendar_part", "part_value", "requests", mean.alias("avg_days_to_close"),
                       "suspicious_created", "suspicious_closed")


def month_end_backlog(requests: DataFrame) -> DataFrame:
    """Requests opened, closed and still open per agency and month, and the open ones' mean age.

    A request stays open from the month it was created in to the month before it was closed. So each
    request changes the backlog at most twice, and running sums over an agency's months give the
    count and, from the sum of creation times, the mean age; no request is repeated for every month.
    Every agency has every month from the first to the last in which any request was created.
    """
    created, closed = (time_bucket(c, "month") for c in ("created_date", "closed_date"))
    stays = F.coalesce(closed > created, created.isNotNull())
    since = F.when(stays, F.unix_micros(F.col("created_date").cast("timestamp"))).otherwise(0).cast("decimal(20,0)")

    def change(month: Column, opened: int, sign: int) -> Column:
        return F.struct(month.alias("month"), F.lit(opened).alias("opened"), F.lit(1 - opened).alias("closed"),
                        (stays.cast("int") * sign).alias("still_open"), (since * sign).alias("since"))

    sums = ["opened", "closed", "still_open", "since"]
    changes = (requests.select("agency_name", F.explode(F.array(change(created, 1, 1), change(closed, 0, -1))).alias("c"))
                       .select("agency_name", "c.*").filter(F.col("month").isNotNull())
                       .groupBy("agency_name", "month").agg(*(F.sum(c).alias(c) for c in sums)))
    months = requests.select(F.sequence(F.min(created), F.max(created), F.expr("interval 1 month"))).scalar()
    every = (requests.select("agency_name").distinct()
                     .select("agency_name", F.explode(months).alias("month"), *(F.lit(0).alias(c) for c in sums), F.lit(True).alias("shown")))
    monthly = (changes.withColumn("shown", F.lit(False)).unionByName(every).groupBy("agency_name", "month")
                      .agg(*(F.sum(c).alias(c) for c in sums), F.bool_or("shown").alias("shown")).filter("shown"))
    so_far = Window.partitionBy("agency_name").orderBy("month")
    left, born = F.sum("still_open").over(so_far), F.sum("since").over(so_far)
    next_month = F.unix_micros(F.add_months("month", 1).cast("timestamp")).cast("decimal(20,0)")  # times the count it outgrows a long
    age = (next_month * F.col("open_at_end") - F.col("born")).cast("double") / F.col("open_at_end") / 86_400_000_000
    return (monthly.withColumns({"open_at_end": left, "born": born})
                   .select("agency_name", "month", "opened", "closed", "open_at_end",
                           F.when(F.col("open_at_end") > 0, age).alias("avg_open_days")))


def service_request_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Open service requests per agency at every month end."""
    use_utc(spark)
    return month_end_backlog(read_table(spark, root, "service_requests").select("agency_name", "created_date", "closed_date"))
