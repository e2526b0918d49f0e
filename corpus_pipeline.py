"""From raw documents to token ids: filter, de-duplicate, remove personal data, mix and encode.

Each stage takes the documents that the one before kept and returns a table; :func:`run` writes every
stage's table to the cluster's shared folder before the next one starts, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframe.llm import bytebpe, jaccard, mixing, personal, quality
from metricframe.llm.common import stored
from metricframe.llm.jobs import rank_file
from metricframe.sources.readers import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.passing(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates (5 words, 80% alike)."""
    return jaccard.one_per_group(docs, size=5, percent=80)


def impersonal_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return personal.sanitised(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the source mix takes them; sources weigh 1, 2, 3, repeating."""
    sized = mixing.sized_documents(docs)
    return mixing.mixed(docs, mixing.mix_plan(sized, mixing.cyclic_weights(sized)))


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of each text."""
    encoded = bytebpe.encode(docs, bytebpe.read_ranks(rank_file()))
    return encoded.drop("text").withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("personal data", impersonal_documents),
    ("source mix", mixed_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
