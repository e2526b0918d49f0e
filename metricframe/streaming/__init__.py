"""Streaming and incremental jobs.

Both streaming jobs keep their working state as partitioned Parquet tables below a shared folder,
written from ``foreachBatch``: each micro-batch writes its rows under its own epoch partition with
dynamic overwrite, so a batch replayed after a failure replaces exactly what it wrote before, and the
checkpoint of the streaming query records which epochs are done. Results are recomputed only for
the days a batch touched.
"""

from metricframe.streaming.activity import daily_activity_counts, run_daily_activity_stream
from metricframe.streaming.alerts import run_powder_alert_stream
from metricframe.streaming.merge import merge_new_keys

__all__ = ["daily_activity_counts", "merge_new_keys", "run_daily_activity_stream", "run_powder_alert_stream"]
