"""Mix sources to target weights by thresholds on a hash of each document.

Every document has a fixed pseudo-random key. A source's share of the mix is the set of its documents
whose key lies below the source's threshold, so a larger budget always takes a superset of a smaller
one, and taking a document needs no sort: one comparison with a per-source number. The thresholds
come from histograms of words by source and leading key bits; only the bucket in which the budget
runs out is looked at again with more bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricframe.llm.common import count_words, stored

#: Leading key bits that each histogram adds, and the number of histograms.
STEP_BITS, STEPS = 12, 3


def _key(id_col: str, text_col: str) -> Column:
    """The document's fixed key: STEPS * STEP_BITS pseudo-random bits."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - STEPS * STEP_BITS)


def cyclic_weights(docs: DataFrame, source_col: str = "source", cycle: int = 3) -> DataFrame:
    """Weights 1, 2, .. ``cycle``, repeating, for the sources in code-point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return (docs.select(F.col(source_col).alias("source")).distinct()
                .withColumn("weight", (F.row_number().over(order) - 1) % cycle + 1.0))


def _targets(sizes: DataFrame, weights: DataFrame, max_repeats: int) -> DataFrame:
    """Split the sum of all sizes by weight, no source above ``max_repeats`` times its size.

    Sources fill up in order of size to weight: a source is full if an even split of what is left,
    over it and all that come later, would give it its maximum. One row per source, so the windows
    over the whole table stay small.
    """
    full = F.col("source_size") * float(max_repeats)
    by_ratio = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_first())
    before, onward = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    given = weights.groupBy(F.col("source").alias("_source")).agg(F.max("weight").alias("weight"))
    s = (sizes.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
              .withColumn("total", F.sum("source_size").over(everything)))
    weighted = s.filter(F.col("weight") > 0)
    left = F.col("total") - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    filled = (weighted.withColumn("is_full", left * F.col("weight") >= full * F.sum("weight").over(onward))
                      .withColumn("shared", F.col("total") - F.sum(F.when(F.col("is_full"), full).otherwise(0.0)).over(everything))
                      .withColumn("open", F.sum(F.when(F.col("is_full"), 0.0).otherwise(F.col("weight"))).over(everything))
                      .withColumn("target", F.when(F.col("is_full"), full).otherwise(F.try_divide(F.col("shared") * F.col("weight"), F.col("open")))))
    rest = s.filter(F.coalesce(F.col("weight"), F.lit(0.0)) <= 0).withColumn("target", F.lit(0.0))
    cols = ["source", "source_size", "target"]
    return filled.select(cols).unionByName(rest.select(cols))


def sized_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One narrow row per document: id, source, size (words) and key; computed once and stored."""
    return stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                              count_words(F.col(text_col)).alias("size"), _key(id_col, text_col).alias("key")), "mix-sizes")


def mix_plan(sized: DataFrame, weights: DataFrame, max_repeats: int = 3) -> DataFrame:
    """One row per source: source_size, target, and which documents the mix takes how often.

    ``whole`` is how often every document is taken; those with a key below ``below`` are taken once
    more. ``weights`` has (source, weight); sources without a positive weight get a target of 0.
    An empty collection gives an empty plan. Documents with equal id and text share a key, so they
    are taken together.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0).cast("long")
    plan = stored(_targets(sizes, weights, max_repeats).withColumn("whole", whole)
                  .withColumn("budget", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
                  .withColumn("bucket", F.lit(0).cast("long")), "mix-targets")
    edge = plan.select("source", "budget", "bucket")
    running = Window.partitionBy("source").orderBy("next")
    for step in range(1, STEPS + 1):
        e = edge.select(F.col("source").alias("_source"), "budget", "bucket")
        inside = sized.join(e, F.col("source").eqNullSafe(F.col("_source"))
                            & (F.shiftrightunsigned("key", (STEPS - step + 1) * STEP_BITS) == F.col("bucket")))
        histogram = (inside.groupBy("source", "budget", F.shiftrightunsigned("key", (STEPS - step) * STEP_BITS).alias("next"))
                           .agg(F.sum("size").alias("words")).withColumn("upto", F.sum("words").over(running)))
        found = (histogram.filter(F.col("upto") > F.col("budget")).groupBy("source")
                          .agg(F.min_by(F.struct("budget", "next", "words", "upto"), "next").alias("b")))
        edge = stored(found.select("source", (F.col("b.budget") - F.col("b.upto") + F.col("b.words")).alias("budget"),
                                   F.col("b.next").alias("bucket"), F.col("b.words").alias("words")), "mix-edge")
    # The last bucket holds the words of a single key as a rule; it goes in if that comes nearer.
    last = edge.select(F.col("source").alias("_source"),
                       (F.col("bucket") + F.when(F.col("budget") * 2 >= F.col("words"), 1).otherwise(0)).alias("below"))
    return stored(plan.join(last, F.col("source").eqNullSafe(F.col("_source")), "left")
                  .select("source", "source_size", "target", "whole", F.coalesce("below", F.lit(0)).alias("below")), "mix-plan")


def _copies(key: Column, max_repeats: int) -> Column:
    return F.least(F.lit(max_repeats), F.col("_plan.whole") + F.when(key < F.col("_plan.below"), 1).otherwise(0)).cast("int")


def _planned(df: DataFrame, plan: DataFrame, source_col: str) -> DataFrame:
    p = plan.select(F.struct(*plan.columns).alias("_plan"))
    return df.join(p, F.col(source_col).eqNullSafe(F.col("_plan.source")), "left")


def taken_words(sized: DataFrame, plan: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Per document: size, its source's size and target, and the words that the mix takes from it."""
    return (_planned(sized, plan, "source")
            .select("doc_id", "size", F.col("_plan.source_size").alias("source_size"), F.col("_plan.target").alias("target"),
                    (F.col("size") * _copies(F.col("key"), max_repeats)).alias("taken")))


def mixed(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          max_repeats: int = 3) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as the plan takes it, its columns unchanged."""
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc")
    keyed = docs.select(whole, F.col(source_col).alias("source"), _key(id_col, text_col).alias("key"))
    times = F.array_repeat(F.lit(1), _copies(F.col("key"), max_repeats))
    return _planned(keyed, plan, "source").select("_doc", F.explode(times)).select("_doc.*")
