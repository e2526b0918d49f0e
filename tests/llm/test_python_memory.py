"""Python steps over many or long texts need little memory at a time."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from metricframe.llm.common import sliced
from metricframe.llm.shingles import shingle_sets
from metricframe.session import use_small_batches


def test_shingles_of_many_texts_take_little_memory():
    texts = pa.array([" ".join(f"w{i}x{j}" for j in range(500)) for i in range(2000)])
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    tracemalloc.start()
    try:
        found = sum(len(s) for part in sliced(iter([batch]), "text") for s in shingle_sets(part.column("text"), 5))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 2000 * 496
    assert peak < 32 << 20


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array([b.num_rows]), pa.array([b.nbytes])], names=["n", "size"])

    texts = use_small_batches(spark).range(0, 400, 1, 1).select(F.repeat(F.lit("word "), 20_000 + F.col("id").cast("int")).alias("text"))
    n, largest = texts.mapInArrow(sizes, "n long, size long").agg(F.sum("n"), F.max("size")).first()
    assert n == 400
    assert largest < 8 << 20
