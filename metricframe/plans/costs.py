"""Warehouse query costs: spend by user, statement type and table; weekly metrics; job reliability.

Per job: on-demand cost = billed bytes / 1024^4 x price per TiB; GB billed = bytes x 1e-9; slot
hours = slot ms / 3,600,000. One service account runs a large share of jobs; all groupings
partial-aggregate map-side, so that key never gathers its rows into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframe.functions import relative_bound, seconds_between, time_bucket
from metricframe.operators.dedupe import distinct_by
from metricframe.operators.kpi import kpi_series, kpi_total, period_window, window_filter
from metricframe.operators.measures import count_distinct, count_if, mean_flag, row_count
from metricframe.operators.reshape import fill_missing, group_by_element
from metricframe.operators.series import breakout_top_n
from metricframe.session import use_utc
from metricframe.sources import read_table

PRICE_PER_TIB = 6.25
REPORT_DATE = dt.date(2025, 12, 15)


def job_costs(jobs: DataFrame, price_per_tib: float = PRICE_PER_TIB) -> DataFrame:
    """Distinct jobs with cost, GB billed, slot hours, error flag and whole-second duration."""
    billed = F.col("total_bytes_billed")
    return distinct_by(jobs, ["job_id"]).select(
        "*",
        (billed / F.lit(float(1024 ** 4)) * F.lit(price_per_tib)).alias("cost"),
        (billed * F.lit(1e-9)).alias("gb"),
        (F.col("total_slot_ms") / F.lit(3_600_000.0)).alias("slot_hours"),
        F.col("error_result").isNotNull().alias("is_error"),
        seconds_between("start_time", "end_time").alias("duration_seconds"),
    )


def _jobs(spark: SparkSession, root: str, window: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Distinct jobs with costs; ``window`` keeps jobs created in [start, end). Repeated rows are
    copies, so the window is applied to the raw log first and reaches the Parquet scan."""
    use_utc(spark)
    raw = read_table(spark, root, "query_jobs")
    if window is not None:
        raw = raw.filter(window_filter(raw, "creation_time", *window))
    return job_costs(raw)


def query_cost_by_user_month(spark: SparkSession, root: str) -> DataFrame:
    """Spend per user and month."""
    return _jobs(spark, root).groupBy("user_email", time_bucket("creation_time", "month").alias("month")).agg(
        row_count().alias("jobs"),
        F.sum("cost").alias("total_compute_cost"),
        F.sum("gb").alias("gb_billed"),
        F.sum("slot_hours").alias("slot_hours"),
        count_if(F.col("is_error")).alias("errors"),
        F.avg("duration_seconds").alias("avg_duration_seconds"))


def cost_by_statement_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cost for the six costliest statement types plus Other."""
    jobs = breakout_top_n(_jobs(spark, root), "statement_type", F.sum("cost"), 6)
    return jobs.groupBy(time_bucket("creation_time", "week").alias("week"), "series", "is_other").agg(
        F.sum("cost").alias("total_compute_cost"), row_count().alias("jobs"))


def cost_by_user_recent_weeks(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Weekly cost for the last three months by the six costliest users plus Other, empty weeks
    shown for every series."""
    lo, hi = relative_bound(as_of, -3, "month"), relative_bound(as_of, 0, "day", True)
    jobs = _jobs(spark, root, (lo.date(), hi.date()))
    labelled = breakout_top_n(jobs, "user_email", F.sum("cost"), 6)
    weekly = labelled.groupBy(time_bucket("creation_time", "week").alias("week"), "series").agg(
        row_count().alias("jobs"), F.sum("cost").alias("total_compute_cost"))
    return fill_missing(weekly, "week", "7 days", series=["series"], zero=["jobs"]).select(
        "week", "series", "jobs", "total_compute_cost")


def cost_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Each referenced table with the full cost of every job that reads it."""
    jobs = _jobs(spark, root)
    names = jobs.select("cost", F.transform("referenced_tables", lambda x: F.concat(
        x["project_id"], F.lit("."), x["dataset_id"], F.lit("."), x["table_id"])).alias("_tables"))
    return group_by_element(names, "_tables", "table_name", [],
                            {"jobs": row_count(), "total_compute_cost": F.sum("cost")})


def compute_cost_weekly_metric(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Cost and GB billed over the last twelve complete weeks."""
    return kpi_series(_jobs(spark, root, period_window(as_of, "week", 12)), "creation_time", "week", 12, as_of,
                      {"total_compute_cost": F.sum("cost"), "gb_billed": F.sum("gb")}, period="week")


def active_users_total_and_series(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Distinct users per week for twelve weeks plus a whole-range total row (week null)."""
    return kpi_total(_jobs(spark, root, period_window(as_of, "week", 12)), "creation_time", "week", 12, as_of,
                     {"users": count_distinct("user_email")}, period="week", zero=("users",))


def job_stats_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Counts, error rate, cache-hit rate and mean duration per job type."""
    jobs = _jobs(spark, root)
    errors = count_if(F.col("is_error"))
    return jobs.groupBy("job_type").agg(
        row_count().alias("jobs"),
        count_if(F.col("state") == "DONE").alias("done"),
        errors.alias("errors"),
        (errors / row_count()).cast("double").alias("error_rate"),
        mean_flag(F.col("cache_hit"), null_as_false=False).alias("cache_hit_rate"),
        F.avg("duration_seconds").alias("avg_duration_seconds"))



def hourly_slots(jobs: DataFrame) -> DataFrame:
    """Jobs running and mean slots in use per clock hour.

    Each job's slot time is spread evenly over its run; a job without a duration belongs to the hour
    it started in. A job gives one row per hour it ran, summed up in each task before the shuffle.
    """
    hour = 3_600_000_000
    runs = (jobs.select(F.unix_micros("start_time").alias("start"), F.unix_micros("end_time").alias("end"), "total_slot_ms")
                .filter("start is not null and end is not null and total_slot_ms is not null"))
    last = F.greatest(F.col("start"), F.col("end") - 1)
    hours = runs.withColumn("at", F.explode(F.sequence(F.floor(F.col("start") / hour), F.floor(last / hour))))
    inside = F.least("end", (F.col("at") + 1) * hour) - F.greatest("start", F.col("at") * hour)
    part = F.when(F.col("end") > F.col("start"), inside / (F.col("end") - F.col("start"))).otherwise(1.0)
    return (hours.groupBy("at").agg(row_count().alias("jobs"), (F.sum(F.col("total_slot_ms") * part) / 3_600_000).alias("slots"))
                 .select(F.timestamp_micros(F.col("at") * hour).alias("hour"), "jobs", "slots"))


def slot_usage_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean slots in use per hour, to size a reservation against on-demand pricing."""
    use_utc(spark)
    return hourly_slots(distinct_by(read_table(spark, root, "query_jobs"), ["job_id"]))
