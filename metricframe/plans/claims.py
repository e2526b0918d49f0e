"""Healthcare claims: line volume, rejection rates, status and procedure mix, age bands, KPI tiles,
header validation and a payor dashboard.

Lines are the fact (one or two per claim, some sent twice); they look up their claim's status by
ClaimID. Claims grow with the data, so that lookup is a plain left join that adaptive execution may
turn into a broadcast; providers are skewed, but every provider aggregation is partial-aggregated
before its shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframe.functions import address_one_line, safe_divide, second_last_token, time_bucket
from metricframe.operators.dedupe import distinct_by
from metricframe.operators.filters import all_of, in_range
from metricframe.operators.joins import lookup
from metricframe.operators.kpi import kpi_series, period_window, window_filter
from metricframe.operators.measures import count_distinct, count_distinct_if, count_if, mean_flag, row_count, sum_if
from metricframe.operators.ranking import share_of_listed, top_k
from metricframe.operators.series import breakout_groups
from metricframe.operators.windows import column_percent_total, percent_of_total
from metricframe.session import table_dir, use_utc
from metricframe.sources import read_table, write_version

REPORT_DATE = dt.date(2025, 12, 15)
STATUS_SERIES = ["Paid", "Unpaid", "Rejected"]


# ---------------------------------------------------------------- analysis layer

def claim_lines(raw_lines: DataFrame) -> DataFrame:
    """Distinct claim lines (repeats by ClaimDetailID count once)."""
    return distinct_by(raw_lines, ["ClaimDetailID"])


def lines_with_status(lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Each line with its claim's Status; a line without a claim keeps a null Status."""
    return lookup(lines, claims, "ClaimID", "ClaimID", ["Status"])


def claims_report(lines: DataFrame, by: list) -> DataFrame:
    """Lines, claims, patients, allowed and paid amounts and rejection rates (line-weighted and by
    dollars) per group."""
    rejected = F.col("Status") == "Rejected"
    allowed = F.sum("AllowedAmount")
    return lines.groupBy(*by).agg(
        row_count().alias("claim_lines"),
        count_distinct("ClaimID").alias("claims"),
        count_distinct("PatientID").alias("patients"),
        allowed.alias("allowed_amount"),
        F.sum("ActualPaidAmount").alias("paid_amount"),
        mean_flag(rejected).alias("rejection_rate"),
        safe_divide(F.sum(F.when(F.coalesce(rejected, F.lit(False)), F.col("AllowedAmount")).otherwise(0.0)),
                    F.when(allowed != 0, allowed)).alias("rejection_rate_by_dollars"),
    )


def age_band(age: str = "age", width: int = 5):
    return (F.floor(F.col(age) / width) * width).cast("long")


def address_parts(patients: DataFrame) -> DataFrame:
    one_line = address_one_line("address")
    token = second_last_token(one_line)
    return patients.select("patient_id", one_line.alias("address_one_line"), token.alias("state_token"),
                           (token == F.col("state")).alias("state_matches"))


# ---------------------------------------------------------------- jobs

def _status_lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return lines_with_status(claim_lines(read_table(spark, root, "claim_lines")), read_table(spark, root, "claims"))


def claims_report_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly claim-line report."""
    return claims_report(_status_lines(spark, root), [time_bucket("ServiceDate", "month").alias("month")])


def claims_status_share(spark: SparkSession, root: str) -> DataFrame:
    """Distinct claims by status, with each status's share of all claims on lines."""
    lines = _status_lines(spark, root)
    total = lines.select(count_distinct("ClaimID").cast("double")).scalar()
    return (lines.groupBy("Status").agg(count_distinct("ClaimID").alias("claims"))
                 .withColumn("share", safe_divide(F.col("claims"), total)))


def claims_by_cpt(spark: SparkSession, root: str) -> DataFrame:
    """Lines, claims and allowed amount per procedure code, with the code's share of lines."""
    use_utc(spark)
    lines = claim_lines(read_table(spark, root, "claim_lines"))
    per_code = lines.groupBy("CPTCode").agg(
        F.min_by("ServiceDescription", "ClaimDetailID").alias("ServiceDescription"),
        row_count().alias("claim_lines"),
        count_distinct("ClaimID").alias("claims"),
        F.sum("AllowedAmount").alias("allowed_amount"))
    return percent_of_total(per_code, "claim_lines", "share")


def claims_by_age_band(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Last complete month's claims by five-year age band, empty bands shown, with share."""
    use_utc(spark)
    start, end = period_window(as_of, "month", 1)
    claims = read_table(spark, root, "claims").filter(in_range("DateOfService", start, end)).select("ClaimID")
    lines = claim_lines(read_table(spark, root, "claim_lines")).join(claims, "ClaimID", "inner")
    banded = lookup(lines, read_table(spark, root, "patients"), "PatientID", "patient_id", ["age"]) \
        .withColumn("age_band", age_band())
    counts = banded.groupBy("age_band").agg(count_distinct("ClaimID").alias("claims"))
    total = banded.select(count_distinct("ClaimID").cast("double")).scalar()
    present = counts.filter(F.col("age_band").isNotNull())
    spine = present.agg(F.min("age_band").alias("lo"), F.max("age_band").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.lit(5).cast("long"))).alias("age_band"))
    filled = (spine.join(present, "age_band", "left")
                   .withColumn("claims", F.coalesce("claims", F.lit(0).cast("long")))
                   .unionByName(counts.filter(F.col("age_band").isNull())))
    return filled.withColumn("share", F.coalesce(safe_divide(F.col("claims"), total), F.lit(0.0)))


def claims_last_month_kpi(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Claims and paid amount in the last complete month, the month before and the change."""
    use_utc(spark)
    claims = read_table(spark, root, "claims")
    series = kpi_series(claims, "DateOfService", "month", 2, as_of,
                        {"claims": count_distinct("ClaimID").cast("double"),
                         "paid_amount": sum_if(F.col("Status") == "Paid", "ActualPaidAmount")},
                        period="month", zero=("claims",))
    last, _ = period_window(as_of, "month", 1)
    is_last = F.col("month") == F.lit(last)
    wide = series.agg(*[F.max(F.when(is_last, F.col(m))).alias(f"{m}_value") for m in ("claims", "paid_amount")],
                      *[F.max(F.when(~is_last, F.col(m))).alias(f"{m}_prev") for m in ("claims", "paid_amount")])
    rows = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}_value").cast("double").alias("value"),
                                        F.col(f"{m}_prev").cast("double").alias("previous"))
                               for m in ("claims", "paid_amount")])).alias("r")
    out = wide.select(rows).select("r.*")
    return out.select("measure", F.lit(last).alias("month"), "value", "previous",
                      (F.col("value") - F.col("previous")).alias("change"))


def patient_address_parts(spark: SparkSession, root: str) -> DataFrame:
    """Each patient address on one line and its state token."""
    return address_parts(read_table(spark, root, "patients"))


def claims_allowed_by_status_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly allowed amount by claim status series (Paid, Unpaid, Rejected, Other)."""
    lines = breakout_groups(_status_lines(spark, root), "Status", STATUS_SERIES)
    return lines.groupBy(time_bucket("ServiceDate", "month").alias("month"), "series").agg(
        F.sum("AllowedAmount").alias("allowed_amount"), row_count().alias("claim_lines"))


def orphan_claim_lines(spark: SparkSession, root: str) -> DataFrame:
    """Split distinct lines into the clean table (claim known) and a quarantine of orphans; both are
    written, replacing prior versions; returns the orphans as read back."""
    use_utc(spark)
    lines = claim_lines(read_table(spark, root, "claim_lines"))
    headers = read_table(spark, root, "claims").select("ClaimID")
    out = table_dir(spark, "claim-lines")
    write_version(lines.join(headers, "ClaimID", "left_semi"), f"{out}/clean")
    orphans = write_version(lines.join(headers, "ClaimID", "left_anti"), f"{out}/quarantine")
    return spark.read.parquet(orphans).select(*lines.columns)


def cpt_status_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Claim lines by procedure code against claim status, with the code's share of all lines."""
    lines = _status_lines(spark, root)
    status = F.col("Status")
    counts = lines.groupBy("CPTCode").agg(
        *[count_if(status == s).alias(f"{s}_lines") for s in STATUS_SERIES],
        count_if(~F.coalesce(status.isin(STATUS_SERIES), F.lit(False))).alias("other_lines"),
        row_count().alias("total_lines"))
    return percent_of_total(counts, "total_lines", "column_share")


def provider_top_claims(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top providers by claims with rejected claims and share of the listed total."""
    claims = read_table(spark, root, "claims")
    per = claims.groupBy("ProviderID").agg(
        count_distinct("ClaimID").alias("claims"),
        count_distinct_if("ClaimID", F.col("Status") == "Rejected").alias("rejected"))
    top = top_k(per, [("claims", True), ("ProviderID", False)], k)
    return share_of_listed(top, "claims", "share").select("rank", "ProviderID", "claims", "rejected", "share")


def unpaid_claims_aging(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Receivables: unpaid claims submitted by ``as_of``, per payor and days since submission."""
    use_utc(spark)
    unpaid = read_table(spark, root, "claims").filter((F.col("Status") == "Unpaid") & (F.col("SubmissionDate") <= F.lit(as_of)))
    age = F.datediff(F.lit(as_of), "SubmissionDate")
    bucket = (F.when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90")
               .when(age <= 120, "91-120").otherwise("over 120"))
    aged = unpaid.groupBy("PayorName", bucket.alias("age_bucket")).agg(
        row_count().alias("claims"), F.sum("AllowedAmount").alias("allowed_amount"),
        F.min("SubmissionDate").alias("oldest_submission"))
    return aged.withColumn("share", column_percent_total("allowed_amount", ["PayorName"]))


def _entry(view: str, label: Column, shown: Column, *, earlier: Column | None = None,
           counted: str | None = None, amount: Column | None = None) -> Column:
    """What a line adds to a view: an id that counts once per label, or an amount. Null where the line isn't shown."""
    return F.when(shown, F.struct(
        F.lit(view).alias("view"), label.cast("string").alias("label"),
        (F.lit(False) if earlier is None else earlier).alias("earlier"),
        (F.lit(None) if counted is None else F.col(counted)).cast("string").alias("counted"),
        (F.lit(None) if amount is None else amount).cast("double").alias("amount")))


def claims_dashboard(lines: DataFrame, *, payor: str | None, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Payor performance for the last complete month, as one long table of tiles and view rows.

    The headline tiles (claims and rejection rate by month, patients by week) always cover all
    payors. The views (allowed amount by status, claims by procedure, by five-year patient age band
    and by status) follow the payor filter and cover the last complete month of service. ``lines``
    has ClaimID, PatientID, DateOfService, CPTCode, AllowedAmount, Status, PayorName and age. Rows:
    ``(view, label, value, previous, change, share)``; tiles have no share, views no change.

    All of them come from one pass: each line says what it adds to which view, and one aggregation
    by view and label sums up.
    """
    def shown(grain: str, periods: int) -> Column:
        return window_filter(lines, "DateOfService", *period_window(as_of, grain, periods))

    tiles = {name: str(period_window(as_of, grain, 1)[0])
             for name, grain in (("claims", "month"), ("rejection_rate", "month"), ("patients", "week"))}
    in_views = all_of(F.col("PayorName") == payor if payor is not None else None, shown("month", 1))
    month, week = ({"shown": shown(g, 2), "earlier": ~shown(g, 1)} for g in ("month", "week"))
    entries = F.array_compact(F.array(
        _entry("claims", F.lit(tiles["claims"]), counted="ClaimID", **month),
        _entry("rejection_rate", F.lit(tiles["rejection_rate"]), amount=F.when(F.col("Status") == "Rejected", 1).otherwise(0), **month),
        _entry("patients", F.lit(tiles["patients"]), counted="PatientID", **week),
        _entry("allowed_by_status", F.col("Status"), in_views, amount=F.col("AllowedAmount")),
        _entry("by_procedure", F.col("CPTCode"), in_views, counted="ClaimID"),
        _entry("by_patient_age", age_band(), in_views, counted="ClaimID"),
        _entry("by_status", F.col("Status"), in_views, counted="ClaimID")))
    value = (F.when(F.col("view") == "rejection_rate", F.avg("amount")).when(F.col("view") == "allowed_by_status", F.sum("amount"))
              .otherwise(count_distinct("counted").cast("double")))
    sums = lines.select(F.explode(entries).alias("e")).select("e.*").groupBy("view", "label", "earlier").agg(value.alias("value"))

    # A tile has a row even if no line falls into its periods.
    empty = lines.sparkSession.createDataFrame([(*t, False, None) for t in tiles.items()], "view string, label string, earlier boolean, value double")
    rows = sums.unionByName(empty).groupBy("view", "label").agg(
        F.max(F.when(~F.col("earlier"), F.col("value"))).alias("value"), F.max(F.when(F.col("earlier"), F.col("value"))).alias("previous"))
    share = F.when(~F.col("view").isin(list(tiles)), column_percent_total("value", ["view"]))
    return rows.select("view", "label", "value", "previous", (F.col("value") - F.col("previous")).alias("change"), share.alias("share"))


def claims_payor_dashboard(spark: SparkSession, root: str, payor: str = "Medicare", as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The claims dashboard for one payor. Only claims of the periods shown are read."""
    use_utc(spark)
    start, end = period_window(as_of, "month", 2)
    shown = in_range("DateOfService", start, max(end, period_window(as_of, "week", 1)[1]))
    claims = read_table(spark, root, "claims").filter(shown).select("ClaimID", "DateOfService", "Status", "PayorName")
    lines = claim_lines(read_table(spark, root, "claim_lines")).join(claims, "ClaimID")
    return claims_dashboard(lookup(lines, read_table(spark, root, "patients"), "PatientID", "patient_id", ["age"]),
                            payor=payor, as_of=as_of)
