"""Who comes back: exact active users of any days from daily summaries, growth accounting from stored user state, and visits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricframe.functions import months_between_buckets, safe_divide, time_bucket
from metricframe.operators.measures import count_if, row_count
from metricframe.plans.events import distinct_events, retention_of
from metricframe.session import run_dir, table_dir, use_utc
from metricframe.sources import read_table, read_tables, write_together, write_version

# ---------------------------------------------------------------- daily summaries


def numbered_users(users: DataFrame) -> DataFrame:
    """(user_id, number): a number of its own for every user, as bitmaps need. Numbers are dense within each task's share."""
    spark = users.sparkSession
    path = run_dir(spark, "user-numbers")
    users.select("user_id").filter(F.col("user_id").isNotNull()).distinct().withColumn("number", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def daily_summaries(events: DataFrame, numbers: DataFrame) -> DataFrame:
    """One bitmap of the users seen per day and range of user numbers: day, bucket, users.

    A bitmap holds 32,768 users in 4 KB, and bitmaps merge exactly, so the distinct users of any set of days
    come from these rows without reading an event again.
    """
    seen = events.select("user_id", F.to_date("timestamp").alias("day")).filter("user_id is not null and day is not null").distinct()
    return (seen.join(numbers, "user_id").groupBy("day", F.bitmap_bucket_number("number").alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("users")))


def distinct_users(summaries: DataFrame, by: list[Column | str], name: str = "users") -> DataFrame:
    """Exact distinct users of each group of days, for example ``[time_bucket("day", "month")]``, from the summaries."""
    merged = summaries.groupBy(*by, "bucket").agg(F.bitmap_or_agg("users").alias("users"))
    groups = [c for c in merged.columns if c not in ("bucket", "users")]
    return merged.groupBy(*groups).agg(F.sum(F.bitmap_count("users")).alias(name))


def rolling_users(summaries: DataFrame, windows: dict[str, int]) -> DataFrame:
    """For every day between the first and the last one, distinct users of the days that end with it: one column per window.

    Each range of user numbers is merged on its own and holds a row per day at most, so no task grows with the events.
    """
    days = F.explode(F.sequence("first", "last")).alias("day")
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    spine = summaries.select("bucket").distinct().crossJoin(F.broadcast(span)).select("bucket", days)
    every = spine.join(summaries, ["bucket", "day"], "left").withColumn("n", F.unix_date("day"))

    def upto(length: int) -> Column:
        rows = Window.partitionBy("bucket").orderBy("n").rangeBetween(1 - length, 0)
        return F.coalesce(F.bitmap_count(F.bitmap_or_agg("users").over(rows)), F.lit(0))

    counted = every.select("day", *(upto(n).alias(name) for name, n in windows.items()))
    return counted.groupBy("day").agg(*(F.sum(name).alias(name) for name in windows))


def active_user_stickiness(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly active users of every day, and the share of monthly users who came that day."""
    use_utc(spark)
    events = read_table(spark, root, "app_events")
    summaries = spark.read.parquet(write_version(daily_summaries(events, numbered_users(events)), table_dir(spark, "daily-users")))
    users = rolling_users(summaries, {"daily_users": 1, "weekly_users": 7, "monthly_users": 30})
    return users.withColumn("stickiness", safe_divide(F.col("daily_users"), F.col("monthly_users")))


# ---------------------------------------------------------------- user state

_STATE = {"users": "user_id string, first_month date, last_month date",
          "months": "month date, new bigint, retained bigint, returned bigint",
          "cohorts": "first_month date, month_number int, active bigint"}


def update_user_state(spark: SparkSession, folder: str, events: DataFrame) -> None:
    """Bring user state, monthly growth and cohort activity up to date from the events of one or more whole days.

    Days come in order of date. Earlier events aren't read: a user's first and last active month are all that is kept.
    A day that is delivered again finds its users already counted. The three tables change together, so a run that fails
    leaves the state as it was.
    """
    before = read_tables(spark, folder) or {name: spark.createDataFrame([], schema) for name, schema in _STATE.items()}
    seen = events.filter(F.col("user_id").isNotNull()).select("user_id", time_bucket("timestamp", "month").alias("month")).distinct()
    known = seen.join(before["users"], "user_id", "left").filter(F.col("last_month").isNull() | (F.col("month") > F.col("last_month")))
    by_user = Window.partitionBy("user_id").orderBy("month")  # at most one row per month
    active = (known.withColumn("previous", F.coalesce(F.lag("month").over(by_user), "last_month"))
                   .withColumn("first_month", F.coalesce("first_month", F.first("month").over(by_user)))).checkpoint()
    months = active.groupBy("month").agg(
        count_if(F.col("previous").isNull()).alias("new"),
        count_if(F.col("previous") == F.add_months("month", -1)).alias("retained"),
        count_if(F.col("previous") < F.add_months("month", -1)).alias("returned"))
    cohorts = active.groupBy("first_month", months_between_buckets("first_month", "month").cast("int").alias("month_number")).agg(row_count().alias("active"))
    users = active.groupBy("user_id").agg(F.min("first_month").alias("first_month"), F.max("month").alias("last_month"))
    write_together({
        "users": before["users"].unionByName(users).groupBy("user_id").agg(F.min("first_month").alias("first_month"), F.max("last_month").alias("last_month")),
        "months": before["months"].unionByName(months).groupBy("month").agg(*(F.sum(c).alias(c) for c in ("new", "retained", "returned"))),
        "cohorts": before["cohorts"].unionByName(cohorts).groupBy("first_month", "month_number").agg(F.sum("active").alias("active")),
    }, folder)


def growth_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Active, new, retained, returned and lost users of every month, from the stored state."""
    months = read_tables(spark, folder)["months"]
    spine = months.agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    counts = ("new", "retained", "returned")
    filled = spine.join(months, "month", "left").fillna(0, list(counts)).withColumn("active", sum(F.col(c) for c in counts))
    earlier = F.coalesce(F.lag("active").over(Window.orderBy("month")), F.lit(0))  # one row per month
    return filled.withColumn("lost", earlier - F.col("retained")).select("month", "active", *counts, "lost")


def retention_from_state(spark: SparkSession, folder: str) -> DataFrame:
    """The retention curve of all users (see :func:`metricframe.plans.events.retention_curve`) from the stored state."""
    state = read_tables(spark, folder)
    last = state["users"].agg(F.max("last_month")).first()[0]
    return retention_of(state["users"], state["cohorts"], F.lit(last).cast("date"))


# ---------------------------------------------------------------- visits

def _runs(rows: DataFrame, by: list[str], gap: dt.timedelta) -> DataFrame:
    """``rows`` (first, last, and counts) of each group joined where at most ``gap`` lies between them; adds previous_last.

    The last row of each run stays and takes its counts from running sums. So one sort serves all steps, and rows pass
    through a task without being gathered by run.
    """
    counts = ("events", "comments", "stories")
    order = Window.partitionBy(*by).orderBy("first")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = rows.withColumns({"next": F.lead("first").over(order), "opening": F.min("first").over(so_far), **{c: F.sum(c).over(so_far) for c in counts}})
    ends = summed.filter(F.col("next").isNull() | (F.col("next") > F.col("last") + F.lit(gap)))
    before = {c: F.lag(c).over(order) for c in ("next", "last", *counts)}
    return ends.select(*by, F.coalesce(before["next"], "opening").alias("first"), "last", before["last"].alias("previous_last"),
                       *((F.col(c) - F.coalesce(before[c], F.lit(0))).alias(c) for c in counts))


def sessions(events: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """One row per visit: a user's events of which none comes more than ``gap`` after the one before.

    Events are first joined into pieces within each day, then the pieces of a user into visits, so even an account that
    writes a tenth of all events is spread over its days.
    """
    def is_type(name: str) -> Column:
        return F.coalesce((F.col("type") == name).cast("long"), F.lit(0))

    timed = events.filter("user_id is not null and timestamp is not null").select(
        "user_id", F.to_date("timestamp").alias("day"), F.col("timestamp").alias("first"), F.col("timestamp").alias("last"),
        F.lit(1).alias("events"), is_type("comment").alias("comments"), is_type("story").alias("stories"))
    visits = _runs(_runs(timed, ["user_id", "day"], gap), ["user_id"], gap)
    hours = F.timestamp_diff("MICROSECOND", F.col("previous_last"), F.col("first")) / 3.6e9
    return visits.select("user_id", F.col("first").alias("session_start"), F.col("last").alias("session_end"),
                         "events", "comments", "stories", hours.alias("hours_since_previous"))


def activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every forum user's visits."""
    use_utc(spark)
    return sessions(distinct_events(read_table(spark, root, "app_events")))
