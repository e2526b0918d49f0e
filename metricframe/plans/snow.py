"""Snowfall: ski-site cleaning, grid sampling, day-partitioned season store with backfill,
recent-day refresh and compaction, leaderboards, alerts, freshness and season comparisons.

The gridded rasters arrive as a cell table (one row per cell, day, layer and issue; a cell-day may
be re-issued with a revised value, the latest issue being valid). Sampling is an equi-join of each
site's (row, col) to the latest cell values, so no raster is ever read point by point, and loads of
many days run as one job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframe.functions import day_in_season, season_of, surrogate_key
from metricframe.operators.filters import in_range, values_in
from metricframe.operators.joins import filter_to_leader, grid_cell, sample_grid
from metricframe.operators.kpi import kpi_series
from metricframe.operators.measures import count_distinct
from metricframe.operators.ranking import arg_max, share_of_listed, top_k
from metricframe.operators.series import breakout_groups, breakout_top_n
from metricframe.operators.windows import average_duplicates, latest_per_key
from metricframe.session import run_dir, table_dir, use_utc
from metricframe.sources import read_table, write_daily_partitions, write_version
from metricframe.streaming.state import read_or_empty

# Grid of the exported rasters: north-up, origin (x0, y0) at the north-west corner, square cells.
GRID = {"x0": -125.0, "y0": 50.0, "dx": 0.01, "dy": 0.01}
SEASON_START_MONTH = 10
ALERT_INCHES = 6.0
AS_OF = dt.date(2025, 3, 10)

# Site types kept in the site table.
KEPT_TYPES = ["Alpine", "Both"]
# Known bad copies in the raw points: (name, long).
BLOCKLIST = [("Harrow Creek Ski Area", -117.43), ("Sablewood Ski Area", -119.9)]
# Sites on the powder watchlist, by their labelled NAME.
WATCHLIST = ["Larkspur Basin Ski Area (CO)", "Tamarack Ridge Ski Area (CO)", "Quillon Bowl Ski Area (CO)"]
# The 50 US states and their postal codes.
US_STATES = [
    ("Alabama", "AL"), ("Alaska", "AK"), ("Arizona", "AZ"), ("Arkansas", "AR"), ("California", "CA"),
    ("Colorado", "CO"), ("Connecticut", "CT"), ("Delaware", "DE"), ("Florida", "FL"), ("Georgia", "GA"),
    ("Hawaii", "HI"), ("Idaho", "ID"), ("Illinois", "IL"), ("Indiana", "IN"), ("Iowa", "IA"),
    ("Kansas", "KS"), ("Kentucky", "KY"), ("Louisiana", "LA"), ("Maine", "ME"), ("Maryland", "MD"),
    ("Massachusetts", "MA"), ("Michigan", "MI"), ("Minnesota", "MN"), ("Mississippi", "MS"), ("Missouri", "MO"),
    ("Montana", "MT"), ("Nebraska", "NE"), ("Nevada", "NV"), ("New Hampshire", "NH"), ("New Jersey", "NJ"),
    ("New Mexico", "NM"), ("New York", "NY"), ("North Carolina", "NC"), ("North Dakota", "ND"), ("Ohio", "OH"),
    ("Oklahoma", "OK"), ("Oregon", "OR"), ("Pennsylvania", "PA"), ("Rhode Island", "RI"), ("South Carolina", "SC"),
    ("South Dakota", "SD"), ("Tennessee", "TN"), ("Texas", "TX"), ("Utah", "UT"), ("Vermont", "VT"),
    ("Virginia", "VA"), ("Washington", "WA"), ("West Virginia", "WV"), ("Wisconsin", "WI"), ("Wyoming", "WY"),
]

READING_COLUMNS = ["id", "observed_at", "snowfall_24h", "snowfall_ytd"]


# ---------------------------------------------------------------- sites

def clean_sites(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Alpine sites in US states, blocklisted copies dropped, keyed by MD5 of ``name-state``,
    labelled ``name (code)``, duplicate coordinates averaged. The state list and blocklist are fixed
    small tables, so they are broadcast."""
    states = spark.createDataFrame(US_STATES, "state string, code string")
    blocked = spark.createDataFrame(BLOCKLIST, "name string, long double")
    kept = (raw.filter(values_in("type", KEPT_TYPES))
               .join(F.broadcast(blocked), ["name", "long"], "left_anti")
               .join(F.broadcast(states), "state", "inner"))
    labelled = kept.select(surrogate_key("name", "state", sep="-").alias("id"),
                           F.concat(F.col("name"), F.lit(" ("), F.col("code"), F.lit(")")).alias("NAME"),
                           F.col("state").alias("STATE"), "lat", "long")
    return average_duplicates(labelled, ["id"], ["lat", "long"], carry=["NAME", "STATE"])


def site_cells(sites: DataFrame) -> DataFrame:
    row, col = grid_cell("long", "lat", **GRID)
    return sites.select("id", row.alias("row"), col.alias("col"))


# ---------------------------------------------------------------- readings

def latest_cells(cells: DataFrame, known_until: dt.datetime | None = None) -> DataFrame:
    """Latest issue per (day, cell) for both layers in one aggregation: ``snowfall_24h`` from the
    ``daily`` layer and ``snowfall_ytd`` from the ``season`` layer (null when the layer is absent)."""
    if known_until is not None:
        cells = cells.filter(F.col("issued_at") <= F.lit(known_until).cast("timestamp"))

    def layer(name: str) -> Column:
        is_layer = F.col("layer") == name
        return F.max_by(F.when(is_layer, F.col("value")), F.when(is_layer, F.col("issued_at")))

    return cells.groupBy("observed_at", "row", "col").agg(
        layer("daily").alias("snowfall_24h"), layer("season").alias("snowfall_ytd"))


def sample_sites(sites: DataFrame, cells: DataFrame, known_until: dt.datetime | None = None) -> DataFrame:
    """One reading per (site, day) whose cell has a value in at least one layer; values as issued,
    negatives and no-data markers included."""
    return sample_grid(sites.select("id", "lat", "long"), latest_cells(cells, known_until), **GRID).select(
        *READING_COLUMNS)


def valid_readings(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Readings with a non-negative 24-hour value, with the site's NAME and STATE."""
    return (readings.filter(F.col("snowfall_24h") >= 0)
                    .join(sites.select("id", "NAME", "STATE"), "id", "inner"))


def with_season(readings: DataFrame) -> DataFrame:
    return (readings.withColumn("season", season_of("observed_at", SEASON_START_MONTH))
                    .withColumn("day_in_season", day_in_season("observed_at", SEASON_START_MONTH)))


def season_bounds(season: int) -> tuple[dt.date, dt.date]:
    """First and last day of a season (1 October to 30 September)."""
    return dt.date(season, SEASON_START_MONTH, 1), dt.date(season + 1, SEASON_START_MONTH, 1) - dt.timedelta(days=1)


def end_of_day(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(23, 59, 59, 999999))


# ---------------------------------------------------------------- store: backfill, refresh, compact

def load_days(sites: DataFrame, cells: DataFrame, first: dt.date, last: dt.date, known_until: dt.datetime
              ) -> DataFrame:
    """Readings for the days in [first, last] computed from cells issued up to ``known_until``; a day
    missing either layer is skipped. The set of complete days is at most a season long, so it is
    broadcast into the semi-join."""
    known = cells.filter(in_range("observed_at", first, last + dt.timedelta(days=1))
                         & (F.col("issued_at") <= F.lit(known_until).cast("timestamp")))
    complete = (known.groupBy("observed_at")
                     .agg(F.count_distinct(F.when(F.col("layer").isin("daily", "season"), F.col("layer"))).alias("_n"))
                     .filter(F.col("_n") == 2).select("observed_at"))
    readings = sample_sites(sites, known).join(F.broadcast(complete), "observed_at", "left_semi")
    return readings.withColumn("season", season_of("observed_at", SEASON_START_MONTH)).select(
        *READING_COLUMNS, "season")


def backfill_season(sites: DataFrame, cells: DataFrame, store: str, season: int, as_of: dt.date) -> None:
    """Load 1 October of ``season`` through ``as_of`` (or season end) into day partitions."""
    first, last = season_bounds(season)
    last = min(last, as_of)
    write_daily_partitions(load_days(sites, cells, first, last, end_of_day(as_of)), store,
                           season_col="season", day_col="observed_at")


def refresh_recent(sites: DataFrame, cells: DataFrame, store: str, as_of: dt.date, days: int = 5) -> list[int]:
    """Reload ``as_of`` and the ``days`` before it, replacing only those day partitions; each day is
    written under its own season. Returns the seasons touched. Rerunning changes nothing."""
    first = as_of - dt.timedelta(days=days)
    write_daily_partitions(load_days(sites, cells, first, as_of, end_of_day(as_of)), store,
                           season_col="season", day_col="observed_at")
    return sorted({first.year - (first.month < SEASON_START_MONTH), as_of.year - (as_of.month < SEASON_START_MONTH)})


def read_store(spark: SparkSession, store: str, season: int | None = None) -> DataFrame:
    """The day-partitioned store (optionally one season, which prunes the other partitions)."""
    df = spark.read.parquet(store)
    if season is not None:
        df = df.filter(F.col("season") == season)
    return df.select(*READING_COLUMNS, "season")


def compact_season(spark: SparkSession, store: str, out: str, season: int) -> str:
    """Merge a season's day partitions into one season table (``id`` renamed ``location_id``, only
    non-negative 24-hour readings), replacing its previous version. Returns the new version's path."""
    table = (read_store(spark, store, season).filter(F.col("snowfall_24h") >= 0)
             .select(F.col("id").alias("location_id"), "observed_at", "snowfall_24h", "snowfall_ytd")
             .hint("rebalance"))
    return write_version(table, f"{out}/season={season}")


# ---------------------------------------------------------------- jobs

def _sites(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return clean_sites(spark, read_table(spark, root, "ski_sites"))


def _valid(spark: SparkSession, root: str) -> DataFrame:
    sites = _sites(spark, root)
    return valid_readings(sample_sites(sites, read_table(spark, root, "snow_cells")), sites)


def _this_season(valid: DataFrame, as_of: dt.date) -> DataFrame:
    first, _ = season_bounds(as_of.year - (as_of.month < SEASON_START_MONTH))
    return valid.filter(in_range("observed_at", first, as_of + dt.timedelta(days=1)))


def ski_site_clean(spark: SparkSession, root: str) -> DataFrame:
    """Writes the site table (replacing the prior version); returns it as read back."""
    out = write_version(_sites(spark, root), table_dir(spark, "ski-sites"))
    return spark.read.parquet(out).select("id", "NAME", "STATE", "lat", "long")


def snow_grid_sample(spark: SparkSession, root: str) -> DataFrame:
    """Daily and season snowfall at every site and day."""
    return sample_sites(_sites(spark, root), read_table(spark, root, "snow_cells"))


def powder_alerts(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Watched sites whose latest valid daily snowfall this season is at least six inches."""
    watched = _this_season(_valid(spark, root), as_of).filter(values_in("NAME", WATCHLIST))
    latest = latest_per_key(watched, ["NAME"], "observed_at", ["snowfall_24h"])
    return latest.select("NAME", "observed_at", F.col("snowfall_24h").alias("latest_snowfall")).filter(
        F.col("latest_snowfall") >= ALERT_INCHES)


def snow_leader_filter(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every valid reading this season of the site with the biggest single-day snowfall."""
    season = _this_season(_valid(spark, root), as_of)
    leader = arg_max(season, "id", "snowfall_24h").select("id")
    return filter_to_leader(season, leader, "id").select("id", "NAME", "observed_at", "snowfall_24h", "snowfall_ytd")


def snow_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Latest observation date stamped at 12:00 UTC, and the sites reporting that day."""
    valid = _valid(spark, root)
    latest = valid.select(F.max("observed_at")).scalar()
    return (valid.filter(F.col("observed_at") == latest)
                 .agg(F.max("observed_at").alias("_d"), count_distinct("id").alias("sites_reporting"))
                 .select((F.col("_d").cast("timestamp") + F.expr("INTERVAL 12 HOURS")).alias("latest_observed"),
                         "sites_reporting"))


def season_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Season-against-season totals, means and season-to-date maxima by day in season and state."""
    valid = with_season(_valid(spark, root))
    return valid.groupBy("season", "day_in_season", "STATE").agg(
        F.sum("snowfall_24h").alias("total_snowfall"), F.avg("snowfall_24h").alias("avg_snowfall"),
        F.max("snowfall_ytd").alias("max_snowfall_ytd"), count_distinct("id").alias("locations"))


def top_sites_last_7_days(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The 50 snowiest sites of the last seven days within the six snowiest states."""
    week = _valid(spark, root).filter(in_range("observed_at", as_of - dt.timedelta(days=6),
                                               as_of + dt.timedelta(days=1)))
    kept = breakout_top_n(week, "STATE", F.sum("snowfall_24h"), 6, other=None, series="_state")
    per_site = kept.groupBy("id", "NAME", "STATE").agg(F.sum("snowfall_24h").alias("total_snowfall"))
    return top_k(per_site, [("total_snowfall", True), ("NAME", False)], 50).select(
        "rank", "NAME", "STATE", "total_snowfall")


def top_sites_season_to_date(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The 50 sites with the most season-to-date snow this season."""
    per_site = _this_season(_valid(spark, root), as_of).groupBy("id", "NAME", "STATE").agg(
        F.max("snowfall_ytd").alias("max_snowfall_ytd"))
    return top_k(per_site, [("max_snowfall_ytd", True), ("NAME", False)], 50).select(
        "rank", "NAME", "STATE", "max_snowfall_ytd")


def top_powder_days(spark: SparkSession, root: str, k: int = 1000) -> DataFrame:
    """The biggest single site-days across all seasons, with share of the listed total."""
    days = with_season(_valid(spark, root)).withColumnRenamed("snowfall_24h", "total_snowfall")
    top = top_k(days, [("total_snowfall", True), ("observed_at", False), ("NAME", False)], k)
    return share_of_listed(top, "total_snowfall", "share_of_column").select(
        "rank", "season", "observed_at", "NAME", "STATE", "total_snowfall", "share_of_column")


def colorado_daily_snow_metric(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                               state: str = "Colorado") -> DataFrame:
    """Total daily snowfall over a state's sites for the last thirty complete days."""
    valid = _valid(spark, root).filter(F.col("STATE") == state)
    return kpi_series(valid, "observed_at", "day", 30, as_of,
                      {"total_snowfall": F.sum("snowfall_24h"), "sites": count_distinct("id")},
                      period="day", zero=("sites",))


BACKFILL_SEASON, BACKFILL_AS_OF, REFRESH_AS_OF = 2023, dt.date(2024, 3, 10), dt.date(2024, 3, 15)


def snow_season_backfill(spark: SparkSession, root: str, season: int = BACKFILL_SEASON,
                         as_of: dt.date = BACKFILL_AS_OF) -> DataFrame:
    """Backfills one season into a new day-partitioned store; returns the rows written."""
    store = run_dir(spark, "snow-store")
    backfill_season(_sites(spark, root), read_table(spark, root, "snow_cells"), store, season, as_of)
    return read_store(spark, store)


def snow_refresh_recent(spark: SparkSession, root: str, as_of: dt.date = REFRESH_AS_OF) -> DataFrame:
    """Backfill, then the six-day refresh; returns the whole store afterwards."""
    sites, cells = _sites(spark, root), read_table(spark, root, "snow_cells")
    store = run_dir(spark, "snow-store")
    backfill_season(sites, cells, store, BACKFILL_SEASON, BACKFILL_AS_OF)
    refresh_recent(sites, cells, store, as_of)
    return read_store(spark, store)


def snow_season_compact(spark: SparkSession, root: str, season: int = BACKFILL_SEASON) -> DataFrame:
    """Backfill, refresh, then compact every season the refresh touched; returns ``season``'s table."""
    sites, cells = _sites(spark, root), read_table(spark, root, "snow_cells")
    store, out = run_dir(spark, "snow-store"), table_dir(spark, "snow-seasons")
    backfill_season(sites, cells, store, BACKFILL_SEASON, BACKFILL_AS_OF)
    touched = refresh_recent(sites, cells, store, REFRESH_AS_OF)
    paths = {s: compact_season(spark, store, out, s) for s in touched}
    return spark.read.parquet(paths[season])


def snow_daily_refresh(spark: SparkSession, root: str, as_of: dt.date = AS_OF, store: str | None = None) -> DataFrame:
    """The whole daily job: reload the last six days, compact the seasons touched, then report the
    leader, the freshness and the powder alerts from the compacted table.

    ``store`` is the lasting day-partitioned store; the season so far is loaded only if the store has
    none of it. Without a store, the run starts with a new one.

    Returns one report table: ``(kind, NAME, observed_at, value)`` with kinds ``leader`` (the
    leader's best day), ``freshness`` (latest date, sites reporting) and ``alert``.
    """
    sites, cells = _sites(spark, root), read_table(spark, root, "snow_cells")
    store, out = store or run_dir(spark, "snow-store"), table_dir(spark, "snow-seasons")
    season = as_of.year - (as_of.month < SEASON_START_MONTH)
    if read_or_empty(spark, store, "id string, season int").filter(F.col("season") == season).isEmpty():
        backfill_season(sites, cells, store, season, as_of - dt.timedelta(days=6))
    touched = refresh_recent(sites, cells, store, as_of)
    paths = {s: compact_season(spark, store, out, s) for s in touched}
    compacted = spark.read.parquet(paths[season]).withColumnRenamed("location_id", "id")
    valid = compacted.join(sites.select("id", "NAME", "STATE"), "id", "inner")
    best = arg_max(valid, "id", "snowfall_24h").select(
        F.lit("leader").alias("kind"), "NAME", "observed_at", F.col("snowfall_24h").alias("value"))
    latest = valid.select(F.max("observed_at")).scalar()
    fresh = valid.filter(F.col("observed_at") == latest).agg(
        F.max("observed_at").alias("observed_at"), count_distinct("id").cast("double").alias("value")).select(
        F.lit("freshness").alias("kind"), F.lit(None).cast("string").alias("NAME"), "observed_at", "value")
    watched = valid.filter(values_in("NAME", WATCHLIST)).groupBy("NAME").agg(
        F.max("observed_at").alias("observed_at"), F.max_by("snowfall_24h", "observed_at").alias("value"))
    alerts = watched.filter(F.col("value") >= ALERT_INCHES).select(F.lit("alert").alias("kind"), "NAME",
                                                                   "observed_at", "value")
    return best.unionByName(fresh).unionByName(alerts)


def top_sites_yesterday(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Leaderboard of the 50 snowiest sites for the reading dated ``as_of`` (it covers the previous
    24 hours), within the six snowiest states that day."""
    day = _valid(spark, root).filter(F.col("observed_at") == F.lit(as_of))
    kept = breakout_top_n(day, "STATE", F.sum("snowfall_24h"), 6, other=None, series="_state")
    per_site = kept.groupBy("id", "NAME", "STATE").agg(F.sum("snowfall_24h").alias("total_snowfall"))
    return top_k(per_site, [("total_snowfall", True), ("NAME", False)], 50).select(
        "rank", "NAME", "STATE", "total_snowfall")


# States compared season against season in the state view.
COMPARED_STATES = ["California", "Colorado", "Utah", "Nevada", "Oregon", "Wyoming"]
# Seasons kept as their own series in the site view; later ones are Other.
COMPARED_SEASONS = [2022, 2023]
SEASON_DAYS = 231


def state_season_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Largest season-to-date snowfall by day in season for listed states, for the six seasons with
    the most, over the first 230 days of each season."""
    rows = with_season(_valid(spark, root)).filter(values_in("STATE", COMPARED_STATES)
                                                   & (F.col("day_in_season") < SEASON_DAYS))
    kept = breakout_top_n(rows, "season", F.max("snowfall_ytd"), 6, other=None, series="_season",
                          ties_descending=True)
    return kept.groupBy("STATE", "season", "day_in_season").agg(F.max("snowfall_ytd").alias("max_snowfall_ytd"))


def site_season_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Season-to-date snowfall by day in season for the twelve sites with the most, seasons 2022
    and 2023 as their own series and later seasons as Other, over the first 230 days."""
    rows = with_season(_valid(spark, root)).filter(F.col("day_in_season") < SEASON_DAYS)
    sites = breakout_top_n(rows, "NAME", F.max("snowfall_ytd"), 12, other=None, series="_site")
    seasons = breakout_groups(sites, "season", COMPARED_SEASONS)
    return seasons.groupBy("NAME", "series", "is_other", "day_in_season").agg(
        F.max("snowfall_ytd").alias("max_snowfall_ytd"))
