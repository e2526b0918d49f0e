"""Jobs ``name(spark, root)`` that run the document operators over the tables under ``root``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframe.llm import bytebpe, jaccard, languages, leaks, licenses, mixing, personal, quality, recounts, webarchive, whitening
from metricframe.llm.common import stored
from metricframe.sources.readers import read_table


def rank_file(folder: str | None = None) -> str:
    """The 50k byte-level vocabulary in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes from each, sources weighing 1, 2, 3, repeating."""
    sized = mixing.sized_documents(read_table(spark, root, "documents"))
    return mixing.taken_words(sized, mixing.mix_plan(sized, mixing.cyclic_weights(sized)))


def token_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, per document."""
    ranks = bytebpe.read_ranks(rank_file(tokenizer_dir))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return bytebpe.encode(docs, ranks, bytes_col="decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics per document, the fixed floors and the verdict of the robust outlier test."""
    stats = stored(quality.statistics(read_table(spark, root, "documents"), keep=("doc_id",)), "quality-statistics")
    return quality.judged(stats, quality.fit(stats)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices found in the documents: which, how much of it, and where."""
    return licenses.license_notices(read_table(spark, root, "documents"))


def web_derivatives(spark: SparkSession, root: str, fetched: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Metadata and plain-text records for every fetched page."""
    return webarchive.derived(webarchive.responses(read_table(spark, root, "pages"), fetched))


def word_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document by a model fitted on three quarters of the ids; the rest is held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    tagger = languages.fit(languages.training_sample(docs.filter(~held_out), F.col("doc_id")))
    return languages.with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), tagger)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the direct identifiers, and all spans."""
    docs = read_table(spark, root, "documents")
    located = personal.located_identifiers(docs, keep=(F.col("doc_id"),))
    base, spans = F.col("spans"), F.sort_array(F.concat("spans", "terms"))
    return personal.with_terms(located, personal.disclosing(docs, located)).select(
        "doc_id", *(personal.count_of(k, base).alias(f"n_{k}") for k in personal.PATTERNS),
        F.sha2(personal.listed(base), 256).alias("base_sha256"), personal.listed(spans).alias("spans"))


def redacted_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document before and after its direct identifiers are replaced by their kind."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", personal.replacements(personal.identifiers(F.col("text"))).alias("edits"))
    counted = docs.withColumn("n_edits", F.size("edits").cast("long"))
    return recounts.recounted(counted, bytebpe.read_ranks(rank_file(tokenizer_dir)))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are at least 90% alike."""
    return jaccard.similar_groups(read_table(spark, root, "documents"), size=3, percent=90)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand inside passages of the benchmark, and the items these come from."""
    found = leaks.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings on their first eight principal components, in standard deviations."""
    return whitening.whitened(read_table(spark, root, "embeddings"))
