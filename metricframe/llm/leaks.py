"""Benchmark passages in training documents, found by winnowing.

Of every window of WINDOW words, the 5-word sequence with the least hash is kept as a fingerprint, the
first one if it repeats. Equal windows have equal fingerprints, so a passage of WINDOW words that a
document shares with a benchmark item always gives a common fingerprint, while only about two words in
seven start one. Documents' fingerprints are joined with those of the benchmark; where one is found, the hit
is extended to the windows around it, and these are compared word by word. A small filter of the benchmark's fingerprints
lets documents keep only those worth joining, with the words around them, so no text is shuffled.

Items of fewer words than a window count as one window. They are looked up by a sequence of one, three
or five words, which is only done for the lengths that the benchmark has. Everything runs on built-in
functions, and no step pairs documents with items before a whole window agrees.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframe.llm.common import let, stored, text_id

#: A word: a run of lower-case letters, digits and characters beyond ASCII.
TERM = r"[0-9a-z\x{80}-\x{10FFFF}]+"
#: Words in a window, and in the sequences that fingerprints are made of.
WINDOW, GRAM = 10, 5
#: Sequences in a window.
SPAN = WINDOW - GRAM + 1
#: Lengths of the sequences by which shorter items are looked up.
SHORT_GRAMS = (1, 3, GRAM)
#: Largest filter that is sent to all tasks (1 MB). Beyond half a million keys it lets more fingerprints
#: through to the join, which decides.
MOST_BITS = 1 << 23
_MARKS = "array<struct<gram:int,key:bigint,start:int,ahead:int,near:array<string>>>"
_POWERS = [1 << i if i < 63 else -(1 << 63) for i in range(64)]


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none for null."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), F.lit(TERM), F.lit(0))


def _upto(values: Column, length: int) -> Column:
    """Places at which ``length`` neighbouring entries start."""
    return F.when(F.size(values) >= length, F.sequence(F.lit(0), F.size(values) - length)).otherwise(F.array().cast("array<int>"))


def _grams(words: Column, length: int) -> Column:
    """A hash of every ``length`` neighbouring words."""
    if length == 1:
        return F.transform(words, lambda w: F.xxhash64(w))
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        _upto(h, length), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(length)))))


def _least(grams: Column, i: Column) -> Column:
    """Place of the least hash in the window that starts at ``i``, the first one if it repeats."""
    own = F.slice(grams, i + 1, F.lit(SPAN))
    return (i + F.array_position(own, F.array_min(own)) - 1).cast("int")


def _placed(h: Column, place: Column) -> Column:
    return F.struct(h.alias("hash"), place.alias("place"))


def fingerprints(words: Column) -> Column:
    """Array of (hash, place): of every window the sequence with the least hash, named once."""
    return let(_grams(words, GRAM), lambda grams: F.transform(
        F.array_distinct(F.transform(_upto(grams, SPAN), lambda i: _least(grams, i))), lambda p: _placed(F.get(grams, p), p)))


def fingerprints_among(words: Column, wanted: Callable[[Column], Column]) -> Column:
    """Those of :func:`fingerprints` whose hash is ``wanted``; windows are only searched around such hashes."""
    def kept(grams: Column) -> Column:
        def chosen(m: Column) -> Column:
            starts = F.sequence(F.greatest(m["place"] - SPAN + 1, F.lit(0)), F.least(m["place"], F.size(grams) - SPAN))
            return F.exists(starts, lambda i: _least(grams, i) == m["place"])

        return F.when(F.size(grams) >= SPAN, F.filter(_places_of(grams, wanted), chosen))

    return let(_grams(words, GRAM), kept)


def _places_of(grams: Column, wanted: Callable[[Column], Column]) -> Column:
    """Array of (hash, place) of the ``wanted`` hashes."""
    return F.filter(F.transform(grams, lambda h, i: F.when(wanted(h), _placed(h, i))), F.isnotnull)


def benchmark_windows(items: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every window of the benchmark: item, window (its words joined by spaces), length, gram (words in the key) and key.

    ``key`` is the hash by which documents look the window up. Items without words have none.
    """
    rows = items.select(F.col(item_col).alias("item"), words_of(F.col(text_col)).alias("words")).filter(F.size("words") > 0)
    whole = rows.filter(F.size("words") >= WINDOW).select("item", "words", F.explode(_upto(F.col("words"), WINDOW)).alias("at"))
    own = F.slice("words", F.col("at") + 1, F.lit(WINDOW))
    whole = whole.select("item", F.array_join(own, " ").alias("window"), F.lit(WINDOW).alias("length"), F.lit(0).alias("gram"),
                         fingerprints(own)[0]["hash"].alias("key"))
    short = rows.filter(F.size("words") < WINDOW)
    gram = reduce(lambda c, g: F.when(F.size("words") >= g, F.lit(g)).otherwise(c), SHORT_GRAMS, F.lit(1))
    key = reduce(lambda c, g: F.when(F.size("words") >= g, _grams(F.col("words"), g)[0]).otherwise(c), SHORT_GRAMS, F.lit(None).cast("long"))
    return whole.unionByName(short.select("item", F.array_join("words", " ").alias("window"), F.size("words").alias("length"),
                                          gram.alias("gram"), key.alias("key")))


def _filter_bits(keys: DataFrame) -> tuple[Column, int]:
    """A bit per class of keys, 64 to an entry, and the number of bits: about 16 per key, MOST_BITS at most."""
    bits = min(MOST_BITS, 1 << max(10, (16 * keys.count() - 1).bit_length()))
    place = F.col("key").bitwiseAND(F.lit(bits - 1))
    found = keys.groupBy(F.shiftright(place, 6).alias("at")).agg(
        F.bit_or(F.element_at(F.lit(_POWERS).cast("array<bigint>"), (place % 64 + 1).cast("int"))).alias("bits"))
    entries = ["0"] * (bits // 64)
    for r in found.collect():
        entries[r["at"]] = str(r["bits"])
    return F.split(F.lit(",".join(entries)), ",").cast("array<bigint>"), bits


def _marks(words: Column, kinds: list[int], keys: tuple[Column, int]) -> Column:
    """Fingerprints of a document that the benchmark may have: array of (gram, key, start, ahead, near).

    ``near`` are the words around a fingerprint from ``start`` on, ``ahead`` how many of them come before it.
    """
    entries, bits = keys

    def possible(h: Column) -> Column:
        at = h.bitwiseAND(F.lit(bits - 1))
        return F.getbit(F.get(entries, F.shiftright(at, 6).cast("int")), (at % 64).cast("int")) == 1

    def of_kind(gram: int) -> Column:
        placed = fingerprints_among(words, possible) if gram == 0 else _places_of(_grams(words, gram), possible)

        def around(m: Column) -> Column:
            start = F.greatest(m["place"] - (WINDOW - GRAM if gram == 0 else 0), F.lit(0))
            return F.struct(F.lit(gram).alias("gram"), m["hash"].alias("key"), start.alias("start"), (m["place"] - start).alias("ahead"),
                            F.slice(words, start + 1, F.lit(2 * WINDOW - GRAM)).alias("near"))

        return F.coalesce(F.transform(placed, around), F.array().cast(_MARKS))

    return F.concat(*map(of_kind, kinds))


def _found(marked: DataFrame, distinct: DataFrame, keys: DataFrame) -> DataFrame:
    """Windows of the benchmark that stand in a document: id, tid, start, length, window."""
    hits = marked.select("id", "tid", F.explode("marks").alias("m")).select("id", "tid", "m.*").join(keys, ["gram", "key"])
    spans = F.flatten(F.transform("lengths", lambda n: F.transform(
        F.sequence(F.lit(0), "ahead"), lambda k: F.struct((F.col("start") + k).alias("start"), n.alias("length"), F.slice("near", k + 1, n).alias("own")))))
    whole = F.filter(spans, lambda x: F.size(x["own"]) == x["length"])
    extended = hits.select("id", "tid", F.explode(whole).alias("r")).select("id", "tid", "r.start", "r.length", F.array_join("r.own", " ").alias("window"))
    return stored(extended.join(distinct.select("window", "length"), ["window", "length"], "left_semi").distinct(), "leak-windows")


def _covered(spans: Column) -> Column:
    """How many places sorted (start, length) spans cover."""
    def add(done: Column, s: Column) -> Column:
        end = s["start"] + s["length"]
        return F.struct(F.greatest(done["end"], end).alias("end"),
                        (done["n"] + F.greatest(end - F.greatest(done["end"], s["start"]), F.lit(0))).alias("n"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add)["n"].cast("long")


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside benchmark windows), n_items, items (sorted as text), contaminated.

    Documents without words (null, empty, signs only) have zeros and an empty list, and so have all if the
    benchmark is empty. Items without an id help to find hits but aren't listed. Rows with equal id and text get
    equal results.
    """
    windows = stored(benchmark_windows(items, item_col, "text"), "leak-benchmark")
    distinct = windows.select("window", "length", "gram", "key").distinct()
    keys = stored(distinct.groupBy("gram", "key").agg(F.collect_set("length").alias("lengths")), "leak-keys")  # nine lengths at most
    kinds = [r["gram"] for r in keys.select("gram").distinct().collect()]  # four at most
    bits = _filter_bits(keys) if kinds else None
    read = let(words_of(F.col(text_col)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), (_marks(w, kinds, bits) if bits else F.array().cast(_MARKS)).alias("marks")))
    marked = stored(docs.select(F.col(id_col).alias("id"), text_id(F.col(text_col)).alias("tid"), read.alias("read")).select("id", "tid", "read.*"), "leak-marks")
    found = _found(marked, distinct, keys)
    same = ["id", "tid"]
    covered = found.groupBy(*same).agg(_covered(F.sort_array(F.collect_set(F.struct("start", "length")))).alias("n_hit"))
    named = (found.select(*same, "window").distinct().join(windows.select("window", F.col("item").cast("string").alias("item")).distinct(), "window")
                  .groupBy(*same).agg(F.sort_array(F.collect_set("item")).alias("items")))
    c, n = covered.alias("c"), named.alias("n")
    both = stored(c.join(n, F.col("c.id").eqNullSafe(F.col("n.id")) & (F.col("c.tid") == F.col("n.tid")), "left")
                   .select(F.col("c.id").alias("hit_id"), F.col("c.tid").alias("hit_tid"), "n_hit", "items"), "leak-documents")
    joined = marked.join(both, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("tid") == F.col("hit_tid")), "left")
    listed = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return joined.select(F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size(listed).cast("long").alias("n_items"),
                         listed.alias("items"), (n_hit > 0).alias("contaminated"))
