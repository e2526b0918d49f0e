"""Streaming and incremental jobs on small inputs built here: restarts, replays and revisions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from metricframe.streaming import merge_new_keys, run_daily_activity_stream, run_powder_alert_stream
from metricframe.streaming.activity import _process as activity_batch
from metricframe.streaming.activity import daily_activity_counts, read_daily_activity
from metricframe.streaming.alerts import read_alerts
from metricframe.streaming.merge import read_merged

EVENT_SCHEMA = "id bigint, user_id string, `timestamp` timestamp_ntz, type string"


def _events(spark, rows):
    return spark.createDataFrame(
        [(i, u, dt.datetime.fromisoformat(t), k) for i, u, t, k in rows], EVENT_SCHEMA)


def test_activity_stream_restart_counts_each_id_once(spark, tmp_path):
    landing, state = str(tmp_path / "in"), str(tmp_path / "state")
    drop1 = _events(spark, [(1, "a", "2024-01-01 10:00:00", "comment"), (2, "b", "2024-01-01 11:00:00", "story"),
                            (3, None, "2024-01-02 09:00:00", "comment")])
    drop2 = _events(spark, [(1, "a", "2024-01-01 10:00:00", "comment"), (4, "a", "2024-01-01 12:00:00", "poll"),
                            (5, "c", "2024-02-03 00:00:00", "comment")])
    drop1.write.mode("append").parquet(landing)
    run_daily_activity_stream(spark, landing, state, EVENT_SCHEMA).awaitTermination()
    drop2.write.mode("append").parquet(landing)
    run_daily_activity_stream(spark, landing, state, EVENT_SCHEMA).awaitTermination()
    got = {r["day"]: tuple(r)[1:] for r in read_daily_activity(spark, state).collect()}
    assert got == {dt.date(2024, 1, 1): (3, 2, 1, 1), dt.date(2024, 1, 2): (1, 0, 1, 0),
                   dt.date(2024, 2, 3): (1, 1, 1, 0)}


def test_activity_batch_replay_changes_nothing(spark, tmp_path):
    from pyspark.sql.types import StructType

    state = str(tmp_path / "state")
    process = activity_batch(state, StructType.fromDDL(EVENT_SCHEMA))
    batch = _events(spark, [(1, "a", "2024-01-01 10:00:00", "comment"), (2, "a", "2024-01-01 10:00:00", "comment")])
    process(batch, 0)
    first = sorted(read_daily_activity(spark, state).collect())
    process(batch, 0)
    assert sorted(read_daily_activity(spark, state).collect()) == first
    assert first[0]["events"] == 2 and first[0]["users"] == 1


def test_daily_counts_batch_form(spark):
    df = _events(spark, [(1, "a", "2024-01-01 10:00:00", "comment"), (1, "a", "2024-01-01 10:00:00", "comment")])
    row = daily_activity_counts(df.withColumn("day", F.to_date("timestamp"))).collect()[0]
    assert (row["events"], row["users"], row["comments"], row["stories"]) == (1, 1, 1, 0)


def test_merge_is_insert_if_absent_and_rerunnable(spark, tmp_path):
    target = str(tmp_path / "target")
    b1 = _events(spark, [(1, "a", "2024-01-01 10:00:00", "comment"), (2, "b", "2024-01-01 11:00:00", "story")])
    b2 = _events(spark, [(2, "CHANGED", "2024-01-01 11:00:00", "story"), (3, "c", "2024-01-02 00:00:00", "poll"),
                         (3, "c", "2024-01-02 00:00:00", "poll")])
    merge_new_keys(b1, target, ["id"], "b1", "timestamp")
    merge_new_keys(b2, target, ["id"], "b2", "timestamp")
    once = sorted(read_merged(b1, target).collect())
    merge_new_keys(b2, target, ["id"], "b2", "timestamp")
    merge_new_keys(b1, target, ["id"], "b1", "timestamp")
    again = sorted(read_merged(b1, target).collect())
    assert once == again
    assert [r["id"] for r in again] == [1, 2, 3] and again[1]["user_id"] == "b"


def test_alert_revision_below_threshold_clears_alert(spark, tmp_path):
    landing, state = str(tmp_path / "in"), str(tmp_path / "state")
    watched = spark.createDataFrame([("Site A (CO)", 1, 1), ("Site B (CO)", 2, 2)], "NAME string, row int, col int")
    schema = "observed_at date, layer string, row int, col int, value double, issued_at timestamp"
    d, t = dt.date(2025, 1, 5), dt.datetime
    first = spark.createDataFrame([(d, "daily", 1, 1, 9.0, t(2025, 1, 5, 12)), (d, "daily", 2, 2, 7.0, t(2025, 1, 5, 12)),
                                   (d, "season", 1, 1, 50.0, t(2025, 1, 5, 12)), (d, "daily", 9, 9, 20.0, t(2025, 1, 5, 12))],
                                  schema)
    revision = spark.createDataFrame([(d, "daily", 1, 1, 2.0, t(2025, 1, 7, 12))], schema)
    first.write.mode("append").parquet(landing)
    run_powder_alert_stream(spark, landing, state, watched).awaitTermination()
    assert {r["NAME"] for r in read_alerts(spark, state).collect()} == {"Site A (CO)", "Site B (CO)"}
    revision.write.mode("append").parquet(landing)
    run_powder_alert_stream(spark, landing, state, watched).awaitTermination()
    assert [(r["NAME"], r["snowfall_24h"]) for r in read_alerts(spark, state).collect()] == [("Site B (CO)", 7.0)]


def test_day_grain_gives_the_same_counts(spark, tmp_path):
    landing = str(tmp_path / "in")
    drop = _events(spark, [(1, "a", "2024-01-01 10:00:00", "comment"), (1, "a", "2024-01-01 10:00:00", "comment"),
                           (2, "b", "2024-03-05 11:00:00", "story")])
    drop.write.mode("append").parquet(landing)
    by_month, by_day = str(tmp_path / "m"), str(tmp_path / "d")
    run_daily_activity_stream(spark, landing, by_month, EVENT_SCHEMA).awaitTermination()
    run_daily_activity_stream(spark, landing, by_day, EVENT_SCHEMA, grain="day").awaitTermination()
    assert sorted(read_daily_activity(spark, by_month).collect()) == sorted(read_daily_activity(spark, by_day).collect())
