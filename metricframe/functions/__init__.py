"""Row-level Column builders. All are native Spark expressions, so they stay inside codegen."""

from metricframe.functions.arrays import array_lookup, array_pluck
from metricframe.functions.numeric import numeric_bin, safe_divide
from metricframe.functions.text import (
    address_one_line,
    keyword_flag,
    second_last_token,
    surrogate_key,
)
from metricframe.functions.time import (
    align_year,
    date_parts,
    day_in_season,
    days_between,
    hours_between,
    is_round_time,
    months_between_buckets,
    relative_bound,
    season_of,
    seconds_between,
    time_bucket,
)

__all__ = [
    "address_one_line",
    "align_year",
    "array_lookup",
    "array_pluck",
    "date_parts",
    "day_in_season",
    "days_between",
    "hours_between",
    "is_round_time",
    "keyword_flag",
    "months_between_buckets",
    "numeric_bin",
    "relative_bound",
    "safe_divide",
    "season_of",
    "second_last_token",
    "seconds_between",
    "surrogate_key",
    "time_bucket",
]
