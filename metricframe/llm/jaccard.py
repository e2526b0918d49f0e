"""Near-duplicate groups by an exact Jaccard join on word shingles, partitioned by shingle.

The global order of all shingles (rarest first) is cut into fragments by ranges of hashes. Each
fragment is handled on its own: first to count how many texts have a shingle, later to count the part
of two texts' overlap that lies in it; the parts are then summed per pair.

Which pairs are looked at follows from the order. Two texts as alike as asked share one of their
rarest shingles: with similarity t and n shingles, one of the first n - ceil(t * n) + 1. Shingles that
only one text has come first and fill most texts' share of places, which proves that these texts have
no partner. Within the texts that share a rare shingle, each is first compared with one hub, the text
with the fewest shingles of its own; after that only pairs which are still in different groups are
compared. Short parity sketches rule out most pairs that share a rare shingle and little else, and a pair is
only looked at where its first common shingle can be. So a large group of near copies costs about one comparison per
text, and no link that could join groups is lost. Texts just below the asked similarity to many others
are the exception: each such pair has to be counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframe.llm.common import sliced, stored, text_id
from metricframe.llm.components import connected
from metricframe.llm.shingles import shingle_sets
from metricframe.session import use_small_batches

#: A shingle counts as common if at least this share of the texts has it. There can be at most (mean
#: shingles per text / share) such shingles, so their list may be sent to all tasks.
COMMON_SHARE = 0.0025
#: Shingles that a task gathers before it passes them on, and about as many as a fragment gets.
GATHERED = 2_000_000
#: Fragments in which overlaps are counted.
OVERLAP_FRAGMENTS = 8
#: Bits of a text's parity sketch. Sketches differ in at most as many bits as the sets in shingles.
PARITY_BITS = 512


def _class_id(shingles: np.ndarray) -> int:
    """An identifier of a set of shingles."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _gathered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[dict[int, np.ndarray]]:
    """Distinct sets of many texts at a time, by class."""
    sets: dict[int, np.ndarray] = {}
    total = 0
    for part in sliced(batches, "text"):
        for s in shingle_sets(part.column("text"), size):
            if len(s) and (c := _class_id(s)) not in sets:
                sets[c] = s
                total += len(s)
        if total > GATHERED:
            yield sets
            sets, total = {}, 0
    if sets:
        yield sets


def _common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Shingles that many texts have, rarest first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _gathered(batches, size):
            texts, every = len(sets), np.concatenate(list(sets.values()))
            sets.clear()  # frees the memory before it is needed for sorting
            every.sort()
            shingles, counts = np.unique(every[2:][every[2:] == every[:-2]], return_counts=True)  # those found three times or more, two times less
            counts += 2
            often = counts >= max(3, COMMON_SHARE * texts)
            yield pa.RecordBatch.from_arrays([pa.array([None, *shingles[often].view(np.int64).tolist()], pa.int64()),
                                              pa.array([texts, *counts[often].tolist()], pa.int64())], names=["shingle", "n"])
            del every

    counted = stored(docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")), "shingle-counts")
    texts = counted.filter("shingle is null").first()
    least = max(3.0, COMMON_SHARE * texts.n if texts else 0.0)
    found = counted.filter((F.col("n") >= least) & F.col("shingle").isNotNull()).toPandas().sort_values(["n", "shingle"])
    return found.shingle.to_numpy(np.int64).view(np.uint64)


def _classes(docs: DataFrame, common: np.ndarray, size: int) -> DataFrame:
    """Per document: doc_id, text_id, class, n (set size), the common shingles it has, rarest first, and the parity sketch."""
    by_hash = np.argsort(common)
    known = docs.sparkSession.sparkContext.broadcast((common, common[by_hash], by_hash))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked, ordered, ranks = known.value
        for part in sliced(batches, "text"):
            sets = shingle_sets(part.column("text"), size)
            held = [ranked[np.sort(ranks[np.isin(ordered, s, assume_unique=True)])] if len(ordered) <= 4 * len(s)
                    else ranked[np.sort(_ranks_of(s, ordered, ranks))] for s in sets]
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, held)], dtype=np.int32), np.concatenate(held).view(np.int64))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_id"), pa.array(map(_class_id, sets), pa.int64()),
                                              pa.array(map(len, sets), pa.int64()), lists,
                                              pa.array([_parities(s) for s in sets], pa.list_(pa.int64()))],
                                             names=["doc_id", "text_id", "class", "n", "common", "bits"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", text_id(F.col("text")).alias("text_id"), "text").mapInArrow(run, f"doc_id {kind}, text_id long, class long, n long, common array<long>, bits array<long>")


def _ranks_of(shingles: np.ndarray, ordered: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(ordered, shingles), max(0, len(ordered) - 1))
    return ranks[at[ordered[at] == shingles]] if len(ordered) else ranks


def _planes(values: np.ndarray, width: int) -> bytes:
    """Integers of ``width`` bytes as all first bytes, then all second ones, and so on: sorted or small ones compress well."""
    return values.astype(f">u{width}").view(np.uint8).reshape(-1, width).T.tobytes()


def _from_planes(data: bytes, width: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(f">u{width}").ravel().astype(f"u{width}")


def _parities(shingles: np.ndarray) -> np.ndarray:
    """A bit for each of PARITY_BITS classes of shingles: whether their number is odd."""
    odd = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _shared_shingles(docs: DataFrame, common: np.ndarray, size: int, fragments: int) -> DataFrame:
    """(class, shingle, n) for every shingle that at least two texts have, without the common ones."""
    skipped = docs.sparkSession.sparkContext.broadcast(np.sort(common))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _gathered(batches, size):
            classes = np.fromiter(sets, np.int64)
            shingles = np.concatenate(list(sets.values()))
            owner = np.repeat(np.arange(len(sets), dtype=np.uint32), [len(s) for s in sets.values()])
            sets.clear()  # frees the memory before it is needed for sorting
            order = np.argsort(shingles)
            shingles, owner = shingles[order], owner[order]
            del order
            cuts = np.searchsorted(shingles, np.array([(i << 64) // fragments for i in range(1, fragments)], np.uint64))
            for f, (s, o) in enumerate(zip(np.split(shingles, cuts), np.split(owner, cuts), strict=True)):
                if len(skipped.value):
                    at = np.minimum(np.searchsorted(skipped.value, s), len(skipped.value) - 1)
                    rare = skipped.value[at] != s
                    s, o = s[rare], o[rare]
                if len(s):
                    present, local = np.unique(o, return_inverse=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([f], pa.int32()), pa.array([_planes(s, 8)], pa.binary()),
                         pa.array([_planes(local, 4)], pa.binary()), pa.array([classes[present].tobytes()], pa.binary())],
                        names=["fragment", "shingles", "owners", "classes"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, classes = [], []
        for batch in batches:
            for s, o, c in zip(*(batch.column(n) for n in ("shingles", "owners", "classes")), strict=True):
                shingles.append(_from_planes(s.as_py(), 8))
                classes.append(np.frombuffer(c.as_py(), np.int64)[_from_planes(o.as_py(), 4)])
        if not shingles:
            return
        s, c = np.concatenate(shingles), np.concatenate(classes)
        del shingles, classes
        order = np.argsort(s)
        s = s[order]
        twice = np.zeros(len(s), bool)
        twice[1:] = s[1:] == s[:-1]
        twice[:-1] |= twice[1:]
        s, c = s[twice], c[order[twice]]  # most shingles are gone here
        del order, twice
        order = np.lexsort((c, s))
        s, c = s[order], c[order]
        new = np.ones(len(s), bool)  # the same set can come from several tasks
        new[1:] = (s[1:] != s[:-1]) | (c[1:] != c[:-1])
        s, c = s[new], c[new]
        _, which, n = np.unique(s, return_inverse=True, return_counts=True)
        n = n[which]
        for i in range(0, len(s), 100_000):
            part = slice(i, i + 100_000)
            keep = n[part] > 1
            yield pa.RecordBatch.from_arrays([pa.array(c[part][keep]), pa.array(s[part][keep].view(np.int64)), pa.array(n[part][keep].astype(np.int32))],
                                             names=["class", "shingle", "n"])

    dealt = docs.select("text").mapInArrow(deal, "fragment int, shingles binary, owners binary, classes binary")
    return dealt.repartitionById(fragments, F.col("fragment")).mapInArrow(count, "class long, shingle long, n int")


def _differ_little(percent: int, a: str, b: str) -> Column:
    """Whether two texts' parity sketches allow them to be alike enough."""
    differing = sum(F.bit_count(F.col(f"{a}bits")[i].bitwiseXOR(F.col(f"{b}bits")[i])) for i in range(PARITY_BITS // 64))
    return differing * (100 + percent) <= (F.col(f"{a}n") + F.col(f"{b}n")) * (100 - percent)


def _can_link(percent: int, shared: Column, own_a: Column, own_b: Column) -> Column:
    """Whether two texts can be alike enough, if ``shared`` bounds their overlap and each has ``own`` shingles that no other text has."""
    return shared * 100 >= (shared + own_a + own_b) * percent


def _linked(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that are alike enough: overlaps counted by fragment and summed per pair."""
    part = F.shiftrightunsigned("s", 64 - (OVERLAP_FRAGMENTS - 1).bit_length())
    fragments = (texts.select("id", "n", F.explode("ranked").alias("s")).groupBy("id", "n", part.alias("fragment"))
                      .agg(F.collect_list("s").alias("part")))
    a, b = (fragments.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), "fragment", F.col("part").alias(f"part_{x}")) for x in "ab")
    overlap = F.sum(F.size(F.array_intersect("part_a", "part_b")))
    return (pairs.join(a, "a").join(b, ["b", "fragment"]).groupBy("a", "b", "n_a", "n_b").agg(overlap.alias("both"))
                 .filter(F.col("both") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("both")) * percent).select("a", "b"))


def similar_groups(docs: DataFrame, *, size: int, percent: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest id reachable over links, itself included).

    Two texts link if their sets of lower-cased ``size``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100. Texts without words (null, empty, blank) have no shingles and no links.
    Copies count as one text. Rows that share an id are separate texts; a null id is never the smallest.
    """
    members, groups = _members(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), size, percent)
    return (members.join(groups, "class", "left")
                   .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("least", "doc_id")).otherwise(F.col("doc_id")).alias("component_id")))


def one_per_group(docs: DataFrame, *, size: int, percent: int) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any other columns) less repeats: one row of each group of similar texts.

    That with the smallest id stays, and of those that share it one text. Rows with the same id and
    text count as one document delivered again, also if the text has no words.
    """
    members, groups = _members(docs.select("doc_id", "text"), size, percent)
    row = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_id")
    group = F.when(F.col("n") > 0, F.coalesce("label", "class")).otherwise(F.xxhash64("doc_id", "text_id"))
    rows = stored(members.join(groups, "class", "left").groupBy(group.alias("group"), row.alias("row")).agg(F.count("*").alias("times")), "similar-rows")
    first = rows.groupBy("group").agg(F.min("row").alias("first"))
    touched = stored(rows.join(first, "group").select(F.col("row.doc_id").alias("id"), F.col("row.text_id").alias("tid"), (F.col("row") == F.col("first")).alias("stays"), "times")
                         .filter("times > 1 or not stays"), "similar-repeats")
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"))  # given names can't clash in it
    same = F.col("_doc.doc_id").eqNullSafe(F.col("id")) & text_id(F.col("_doc.text")).eqNullSafe(F.col("tid"))
    again = (whole.join(touched.filter("stays"), same, "left_semi").groupBy(F.col("_doc.doc_id"), text_id(F.col("_doc.text")))
                  .agg(F.any_value("_doc").alias("_doc")).select("_doc"))
    return whole.join(touched, same, "left_anti").unionByName(again).select("_doc.*")


def _members(docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The documents with their classes, and of each class with copies or links: label of its group and the group's least doc_id."""
    spark = use_small_batches(docs.sparkSession)
    common = _common_shingles(docs, size)
    members = stored(_classes(docs, common, size), "shingle-classes")
    own = members.filter("n > 0").groupBy("class").agg(
        F.min("doc_id").alias("least"), F.any_value(F.struct("n", "common", "bits")).alias("t"), F.count("*").alias("copies"))
    texts = stored(own.select(F.col("class").alias("id"), "least", "t.*", "copies"), "shingle-texts")
    total = texts.agg(F.sum("n")).first()[0] or 0
    fragments = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // GATHERED))
    shared = (_shared_shingles(docs, common, size, fragments).groupBy(F.col("class").alias("id"))
              .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared")))
    # Of each text: shingles of its own, places to fill with shared ones, and these, rarest first.
    ranked = F.concat(F.coalesce(F.col("shared.shingle"), F.array().cast("array<long>")), "common")
    places = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    live = stored(texts.join(shared, "id", "left").select("id", "n", "bits", ranked.alias("ranked"), places.alias("places"))
                  .withColumn("alone", F.col("n") - F.size("ranked")).filter("places > alone"), "shingle-live")
    first = F.slice("ranked", F.lit(1), (F.col("places") - F.col("alone")).cast("int"))
    keys = stored(live.select("id", "n", "alone", "bits", F.posexplode(first).alias("at", "s")).withColumn("after", F.col("n") - F.col("alone") - F.col("at")), "shingle-keys")

    hubs = keys.groupBy("s").agg(F.min(F.struct("alone", "n", "id", "bits")).alias("hub"), F.count("*").alias("texts")).filter("texts > 1")
    possible = _can_link(percent, F.least(F.col("n") - F.col("alone"), F.col("hub.n") - F.col("hub.alone")), F.col("alone"), F.col("hub.alone"))
    with_hub = (keys.join(hubs, "s").filter((F.col("id") != F.col("hub.id")) & possible & _differ_little(percent, "", "hub."))
                    .select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct())
    links = stored(_linked(with_hub, live, percent), "shingle-links")
    labels = connected(links)

    # Texts that share a key with others but aren't in the hub's group yet, against all with that key. Two texts share many
    # keys; they only need to meet at their first common one, after which enough shingles must be left for the overlap.
    grouped = stored(keys.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("label", F.coalesce("label", "id")), "shingle-grouped")
    least = grouped.groupBy("s").agg(F.min(F.struct("alone", "id", "label")).alias("hub"), F.count("*").alias("texts")).filter("texts > 1")
    seen = grouped.join(least, "s").withColumn("apart", F.col("label") != F.col("hub.label")).drop("hub", "texts")
    x = seen.filter("apart").select("s", *(F.col(c).alias(f"x_{c}") for c in ("id", "n", "after", "bits", "label")))
    possible = F.least("after", "x_after") * (100 + percent) >= (F.col("n") + F.col("x_n")) * percent
    once = ~F.col("apart") | (F.col("id") < F.col("x_id"))
    open_pairs = (seen.join(x, "s").filter((F.col("label") != F.col("x_label")) & once & possible & _differ_little(percent, "", "x_"))
                         .select(F.least("id", "x_id").alias("a"), F.greatest("id", "x_id").alias("b")).distinct().join(with_hub, ["a", "b"], "left_anti"))
    more = stored(_linked(open_pairs, live, percent), "shingle-links")
    labels = connected(links.unionByName(more))

    found = stored(texts.join(labels.withColumnRenamed("node", "id"), "id", "left").filter("copies > 1 or label is not null")
                   .select("id", "least", F.coalesce("label", "id").alias("label")), "shingle-found")
    least = found.groupBy("label").agg(F.min("least").alias("least"))
    return members, stored(found.select(F.col("id").alias("class"), "label").join(least, "label"), "shingle-groups")
