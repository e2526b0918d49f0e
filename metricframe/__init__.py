"""metricframe: business-analytics measures and reports as Spark DataFrame jobs.

The package is organised by layer:

* ``sources``   – readers for Parquet, CSV, JSON pages and catalog tables; table writers.
* ``functions`` – row-level ``Column`` builders (time buckets, bins, keys, text and array helpers).
* ``operators`` – DataFrame operators: filters, lookups, measures, series breakouts, reshaping,
  windows over aggregated rows, rankings, KPI series and data-quality checks.
* ``plans``     – ready-made analyses (funnels, retention, recurring revenue, retail, marketing,
  claims, issues, query costs, snowfall) and the jobs that bind them to named tables.
* ``streaming`` – Structured Streaming and incremental-merge jobs.

Everything is lazy: functions return DataFrames or Columns and nothing is collected to the driver.
"""

__version__ = "0.1.0"
