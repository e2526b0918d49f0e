"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs.

Rows are the leaves of one tree per source, in order of their ids; the trees' digests are the leaves of
the tree above them. Nodes are known by the interval of leaf ranks that they cover. Node ``low`` on a level
covers up to 3 ** level leaves, so the ancestor that contains a given interval is found by an equality
join on the level and the start of the interval it must have, and the siblings of a node are what its parent's
interval holds besides its own. Leaves are dealt into blocks of neighbours; only blocks, not
rows, are joined with the levels above them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricframe.llm.common import stored

#: Children of a node, and the levels that one task builds at a time (BLOCK leaves).
ARITY, BAND = 3, 5
BLOCK = ARITY ** BAND
#: What a leaf is made of, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODES = "tree string, size long, level int, low long, digest string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(values: list[Column]) -> Column:
    """Digest of a row's fields: ``-`` for null, else the length in bytes, ``:`` and the value as text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def height(size: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while size > 1:
        size, levels = -(-size // ARITY), levels + 1
    return levels


def grown(digests: list[str], levels: int) -> list[list[str]]:
    """The given nodes and the ``levels`` above them."""
    out = [digests]
    for _ in range(levels):
        below = out[-1]
        out.append([digest(*below[i:i + ARITY]) for i in range(0, len(below), ARITY)])
    return out


def _ranked(leaves: DataFrame, order: list[Column]) -> DataFrame:
    """``leaves`` (tree and more) with their tree's size and their rank in it, in the given order.

    Rows are dealt over all tasks by range, so that a large tree is spread; the few rows that say how
    many leaves of a tree each task has give the ranks.
    """
    at = F.monotonically_increasing_id()
    placed = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("at", at), "manifest-order")
    task = F.shiftright("at", 33).alias("task")
    runs = placed.groupBy("tree", task).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "task", (before - F.col("first")).alias("offset"), F.sum("n").over(tree).alias("size"))
    return placed.withColumn("task", task).join(runs, ["tree", "task"]).withColumn("low", F.col("at") + F.col("offset")).drop("at", "task", "offset")


def _nodes_above(blocks: DataFrame, level: int, every: bool) -> DataFrame:
    """The nodes over blocks (tree, size, low, digests) of neighbours on ``level``: all of them, or each block's top."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for tree, size, low, digests in zip(*(batch.column(c).to_pylist() for c in ("tree", "size", "low", "digests")), strict=True):
                levels = grown(digests, min(BAND, height(size) - level))
                for up in range(len(levels)) if every else [len(levels) - 1]:
                    rows += [(tree, size, level + up, low + k * ARITY ** (level + up), d) for k, d in enumerate(levels[up])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], schema=schema)

    schema = pa.schema([("tree", pa.string()), ("size", pa.int64()), ("level", pa.int32()), ("low", pa.int64()), ("digest", pa.string())])
    return blocks.select("tree", "size", "low", "digests").mapInArrow(run, _NODES)


def _blocks(nodes: DataFrame, level: int, row: Column) -> DataFrame:
    """Nodes of one level in blocks: tree, size, low and the sorted structs ``rows``."""
    width = BLOCK * ARITY ** level
    return nodes.groupBy("tree", "size", (F.col("low") - F.col("low") % width).alias("low")).agg(F.sort_array(F.collect_list(row)).alias("rows"))


def _tree_nodes(nodes: DataFrame, level: int) -> DataFrame:
    """All nodes of the trees from ``level`` upwards, given those on it."""
    tops, out = nodes, None
    while True:
        blocks = _blocks(tops, level, F.struct("low", "digest")).withColumn("digests", F.col("rows.digest"))
        grown_nodes = stored(_nodes_above(blocks, level, every=True), "manifest-nodes")
        # A band's top is the next band's first row of nodes; it is listed there.
        open_top = (F.col("level") == level + BAND) & (F.col("size") > ARITY ** (level + BAND))
        done = grown_nodes.filter(~open_top)
        out = done if out is None else out.unionByName(done)
        tops = grown_nodes.filter(open_top)
        if tops.isEmpty():
            return out
        level += BAND


def _siblings(nodes: DataFrame, all_nodes: DataFrame, key: list[str]) -> DataFrame:
    """For nodes (tree, size, level, low) the siblings on the way to the root: ``key`` and ``path``.

    ``path`` is a sorted array of (level, low, after, digest). Each level is a bucket of the containment join.
    """
    # A level too many, which rounding can give, holds nothing but the root.
    levels = F.sequence(F.col("level") + 1, F.greatest(F.col("level") + 1, F.ceil(F.log("size") / F.lit(log(ARITY))).cast("int")))
    width = F.pow(F.lit(float(ARITY)), F.col("up")).cast("long")
    need = (nodes.select(*key, "tree", F.col("low").alias("own"), F.explode(levels).alias("up"))
                 .withColumn("parent", F.col("own") - F.col("own") % width).withColumn("child", F.col("own") - F.col("own") % (width / ARITY).cast("long")))
    child_width = F.pow(F.lit(float(ARITY)), F.col("level") + 1).cast("long")
    children = all_nodes.select("tree", (F.col("level") + 1).alias("up"), (F.col("low") - F.col("low") % child_width).alias("parent"), "level", "low", "digest")
    beside = need.join(children, ["tree", "up", "parent"]).filter(F.col("low") != F.col("child"))
    step = F.struct("level", "low", (F.col("low") > F.col("child")).alias("after"), "digest")
    return beside.groupBy(*key).agg(F.sort_array(F.collect_list(step)).alias("path"))


def _folded(node: str, path: list[tuple[str, str]]) -> str:
    """The root that a node leads to, given the digests before and after it on each level."""
    for before, after in path:
        node = digest(before, node, after)
    return node


def _by_level(path: list[dict] | None, first: int, last: int) -> list[tuple[str, str]]:
    """Digests before and after the own node, for each level from ``first`` up to ``last``."""
    out = [("", "")] * (last - first)
    for s in path or []:
        before, after = out[s["level"] - first]
        out[s["level"] - first] = (before, after + s["digest"]) if s["after"] else (before + s["digest"], after)
    return out


def proofs(docs: DataFrame, received_text: str | None = None) -> DataFrame:
    """One row per document: doc_id, leaf, subroot, root, proof_sha256, folded_root and verified.

    ``docs`` has the columns FIELDS. ``subroot`` is the digest of the source's tree, ``root`` that of the dataset. The proof is
    the digest of all siblings between leaf and root. ``received_text`` names a column with the text as it arrived elsewhere;
    ``folded_root`` is worked out from it and the siblings, and ``verified`` tells whether the root comes out. Without
    such a column the text itself is checked. Any field may be null; rows that share an id follow each other by digest. A table
    without rows gives none.
    """
    arrived = [F.col(received_text) if received_text and f == "text" else F.col(f) for f in FIELDS]
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # null comes first
    leaves = stored(docs.select(tree.alias("tree"), F.col("doc_id"), leaf_digest([F.col(f) for f in FIELDS]).alias("leaf"),
                                leaf_digest(arrived).alias("received")), "manifest-leaves")
    ranked = _ranked(leaves, [F.col("doc_id").asc_nulls_first(), F.col("leaf"), F.col("received")])
    blocks = stored(_blocks(ranked, 0, F.struct("low", "doc_id", "leaf", "received")).withColumnRenamed("low", "block"), "manifest-blocks")

    tops = _nodes_above(blocks.select("tree", "size", F.col("block").alias("low"), F.col("rows.leaf").alias("digests")), 0, every=False)
    tops = stored(tops, "manifest-tops")
    upper = _tree_nodes(tops.filter(F.col("size") > BLOCK), BAND)
    is_root = F.col("size") <= F.pow(F.lit(float(ARITY)), "level")
    subroots = stored(tops.filter(F.col("size") <= BLOCK).unionByName(upper.filter(is_root)).select("tree", F.col("digest").alias("subroot")), "manifest-subroots")

    sources = stored(_ranked(subroots.select(F.lit("all").alias("tree"), F.col("tree").alias("source"), F.col("subroot").alias("digest")), [F.col("source")]),
                     "manifest-sources").withColumn("level", F.lit(0))
    top_nodes = _tree_nodes(sources.select("tree", "size", "level", "low", "digest"), 0)
    root = top_nodes.filter(is_root).select(F.col("digest").alias("root"))  # one row at most
    above = _siblings(sources, top_nodes, ["source"])
    trees = (sources.select("source", F.col("digest").alias("subroot"), F.col("size").alias("n_sources"))
                    .join(above.withColumnRenamed("path", "source_path"), "source", "left").crossJoin(F.broadcast(root)).withColumnRenamed("source", "tree"))
    within = _siblings(tops.filter(F.col("size") > BLOCK).withColumn("block", F.col("low")), upper, ["tree", "block"])
    paths = stored(tops.select("tree", F.col("low").alias("block")).join(within, ["tree", "block"], "left").join(trees, "tree"), "manifest-paths")
    return blocks.join(paths, ["tree", "block"]).mapInArrow(_proved(docs.schema["doc_id"].dataType.simpleString()), _PROOFS.format(docs.schema["doc_id"].dataType.simpleString()))


_PROOFS = "doc_id {}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def _proved(kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Proofs of all leaves of blocks that know the siblings above them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                b = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
                leaves = batch.column("rows")[i].values
                levels = height(b["size"])
                low_levels = min(BAND, levels)
                nodes = grown([r["leaf"] for r in b["rows"]], low_levels)
                above = (_by_level(b["path"], low_levels, levels) + _by_level(b["source_path"], 0, height(b["n_sources"])))
                rest = "".join(x + y for x, y in above)
                rows = []
                for k, r in enumerate(b["rows"]):
                    path, at = [], k
                    for level in nodes[:-1]:
                        start = at - at % ARITY
                        path.append(("".join(level[start:at]), "".join(level[at + 1:start + ARITY])))
                        at //= ARITY
                    folded = _folded(r["received"], path + above)
                    rows.append((r["leaf"], b["subroot"], b["root"], digest(*(x + y for x, y in path), rest), folded, folded == b["root"]))
                yield pa.RecordBatch.from_arrays([leaves.field("doc_id"), *(pa.array(c) for c in zip(*rows, strict=True))],
                                                 names=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return run
