"""Sources and sinks."""

from metricframe.sources.builds import Build, current_build, publish, read_paths, read_tables
from metricframe.sources.readers import (
    read_table,
    scan_csv,
    scan_glob,
    scan_json_crawl,
    scan_json_pages,
    scan_parquet,
    scan_sql,
    scan_table,
    tenant_scope,
)
from metricframe.sources.sinks import (
    publish_versions,
    read_current,
    save_clustered,
    write_daily_partitions,
    write_parquet,
    write_tenant_partitions,
    write_together,
    write_version,
)

__all__ = [
    "Build",
    "current_build",
    "publish",
    "publish_versions",
    "read_current",
    "read_paths",
    "read_table",
    "read_tables",
    "save_clustered",
    "scan_csv",
    "scan_glob",
    "scan_json_crawl",
    "scan_json_pages",
    "scan_parquet",
    "scan_sql",
    "scan_table",
    "tenant_scope",
    "write_daily_partitions",
    "write_parquet",
    "write_tenant_partitions",
    "write_together",
    "write_version",
]
