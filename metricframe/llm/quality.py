"""Quality rules: text statistics, fixed floors and robust outlier rejection per language and source.

Each document is reduced to a few counts. Documents below the fixed floors fail. For the others, a
minimum-covariance-determinant estimate per (language, source) says what is usual there: centre and
covariance of the three quarters of documents that lie closest together, found by concentration
steps (estimate, measure all distances, keep the closest, estimate again). The fewer documents a
source has, the more its estimate leans on that of its language, and this on that of all documents. A
document whose Mahalanobis distance from the centre is too large is rejected. Outliers can't shift the
estimate, as they aren't part of it. Everything runs on built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframe.llm.common import WORD, let, stored

#: The statistic vector, with the least standard deviation of each entry; a language's own spread
#: counts if it is larger. It keeps a source in which an entry never varies from rejecting the first
#: document that differs a little. Shares have an eighth of the most that the floors let through, so
#: that each can still exceed CUTOFF alone.
FEATURES = {"word_length": 0.1, "symbol_rate": 0.05, "dup_line_share": 1 / 8, "repeat_share": sqrt(0.5) / 8}
#: Share of a group's documents that its estimate rests on, and concentration steps.
CORE, STEPS = 0.75, 4
#: How many documents the wider group's estimate counts as within a group's own.
PRIOR = 200
#: Squared distance above which a document is rejected: about 1 in 1e8 of normal vectors.
CUTOFF = 42.0
#: Median of the squared distance of normal vectors with four entries (chi-square distribution).
CHI2_MEDIAN = 3.357

#: Up to this many windows, a window's place fits into the low bits of its hash without mixing up windows.
_SHORT_BITS = 16
#: Parts into which the documents of a group are dealt while they are compared with the group's centre.
PARTS = 32


def _repeated(words: Column) -> Column:
    """Words in 3-word windows that are found twice or more.

    Windows are hashed and sorted with their places, so that equal ones are neighbours. In all but very long texts
    the place is put into the low bits of the hash, since plain numbers sort faster than pairs.
    """
    def covered(places: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(p, p + 1, p + 2)))))

    def neighbours(keys: Column, same: Callable[[Column, Column], Column]) -> Column:
        return F.filter(keys, lambda x, i: F.coalesce(same(x, F.get(keys, i + 1)), F.lit(False)) | F.coalesce(same(x, F.get(keys, i - 1)), F.lit(False)))

    def short(hashes: Column) -> Column:
        low, high = F.lit((1 << _SHORT_BITS) - 1), F.lit(-(1 << _SHORT_BITS))

        def place(key: Column) -> Column:
            return key.bitwiseAND(low).cast("int")

        keys = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(high).bitwiseOR(i.cast("long"))))
        twice = let(keys, lambda k: neighbours(k, lambda x, y: (x.bitwiseAND(high) == y.bitwiseAND(high))
                                               & (F.get(hashes, place(x)) == F.get(hashes, place(y)))))
        return covered(F.transform(twice, place))

    def long(hashes: Column) -> Column:
        keys = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return covered(F.transform(let(keys, lambda k: neighbours(k, lambda x, y: x["hash"] == y["hash"])), lambda x: x["place"]))

    windows = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                      F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    counted = let(windows, lambda h: F.when(F.size(h) <= 1 << _SHORT_BITS, short(h)).otherwise(long(h)))
    return F.when(F.size(words) < 4, 0).otherwise(counted)


def counts(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_lines; zeros for null."""
    whole = F.coalesce(text, F.lit(""))
    with_words = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    return let(F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)), lambda words: let(with_words, lambda lines: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated(words).cast("long").alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"))))


def base_failed(s: Column) -> Column:
    """The fixed floors: fewer than 50 words, or over half of them in repeated windows."""
    return (s["n_words"] < 50) | (s["n_repeat_words"] * 100 > s["n_words"] * 50)


def _features(s: Column) -> dict[str, Column]:
    """Rates by word or line; roots pull in long tails."""
    n_words = F.greatest(s["n_words"], F.lit(1))
    return {"word_length": s["word_chars"] / n_words, "symbol_rate": F.sqrt(s["n_symbols"] / n_words),
            "dup_line_share": F.sqrt(s["n_dup_lines"] / F.greatest(s["n_lines"], F.lit(1))),
            "repeat_share": F.sqrt(s["n_repeat_words"] / n_words)}


D = range(len(FEATURES))
PAIRS = [(i, j) for i in D for j in range(i + 1)]


def _measured(rows: DataFrame, model: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` of modelled groups with the squared Mahalanobis distance of ``x`` from the group's centre.

    A group may hold most rows, so they are dealt into PARTS and the small model is repeated for each.
    """
    solved: list[Column] = []
    for i in D:
        rest = reduce(lambda a, j: a - F.col(f"l{i}{j}") * solved[j], range(i), F.col("x")[i] - F.col(f"m{i}"))
        solved.append(rest / F.col(f"l{i}{i}"))
    dealt = model.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    both = rows.withColumn("part", F.floor(F.rand(1) * PARTS).cast("int")).join(dealt, ["group", "part"], how).drop("part")
    return both.withColumn("distance", reduce(lambda a, z: a + z * z, solved, F.lit(0.0)))


def _widened(own: DataFrame, mixed: Callable[[Column, Column, Column], dict[str, Column]]) -> DataFrame:
    """``own`` (group, parent, level, n, values) with values mixed with those of the wider group, widest first.

    ``mixed`` gets the own share, which grows smoothly with n, and the values of the group and of its wider group.
    ``own`` is read three times, so it should be a stored table. Two joins do for all levels: each small table that is
    sent to all tasks takes memory and a thread of the driver, and the estimate needs many such steps.
    """
    names = [c for c in own.columns if c not in ("group", "parent", "level")]
    values = F.struct(*names)

    def mixture(wider: Column) -> Column:
        new = mixed(F.col("n") / (F.col("n") + PRIOR), values, wider)
        return F.struct(*(new.get(c, F.col(c)).alias(c) for c in names))

    every = own.filter("level = 0").select(F.col("group").alias("every"), values.alias("widest"))
    langs = own.filter("level = 1").join(every, F.col("parent") == F.col("every")).select(
        F.col("group").alias("lang"), mixture(F.col("widest")).alias("wider"))
    level, wider = F.col("level"), F.col("wider")
    both = own.join(langs, F.when(level == 1, F.col("group")).otherwise(F.col("parent")) == F.col("lang"), "left")
    done = F.when(level == 0, values).when(level == 1, wider).otherwise(mixture(wider))
    return both.select("group", "parent", "level", done.alias("done")).select("group", "parent", "level", "done.*")


def _mixed_moments(w: Column, own: Column, wider: Column) -> dict[str, Column]:
    """Centre and covariance of the mixture of a group and its wider group."""
    off = [own[f"m{i}"] - wider[f"m{i}"] for i in D]
    return ({f"m{i}": wider[f"m{i}"] + w * off[i] for i in D}
            | {f"c{i}{j}": w * own[f"c{i}{j}"] + (1 - w) * wider[f"c{i}{j}"] + w * (1 - w) * off[i] * off[j] for i, j in PAIRS})


#: What a group's model consists of: centre, lower Cholesky factor of the covariance, least deviations.
MODEL = [*(f"m{i}" for i in D), *(f"l{i}{j}" for i, j in PAIRS), *(f"least{i}" for i in D)]


def _same(names: list[str]) -> list[Column]:
    """Aggregates that hand on columns which are equal in all rows of a group."""
    return [F.first(c).alias(c) for c in names]


def _factored(moments: DataFrame) -> DataFrame:
    """The model of each group: its covariance, with the least deviations added, is factored."""
    out = moments
    for i, j in PAIRS:
        c = reduce(lambda a, k: a - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), F.col(f"c{i}{j}"))
        # Rounding can make a variance slightly negative; the least deviation bounds it.
        added = F.col(f"least{i}") * F.col(f"least{i}")
        out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(c + added, added / 2)) if i == j else c / F.col(f"l{j}{j}"))
    return stored(out.select("group", *MODEL), "quality-model")


def _moments(rows: DataFrame) -> DataFrame:
    x, least = F.col("x"), [f"least{i}" for i in D]
    sums = rows.groupBy("group", "parent", "level").agg(F.count("*").alias("n"), *(F.avg(x[i]).alias(f"m{i}") for i in D),
                                                        *(F.avg(x[i] * x[j]).alias(f"s{i}{j}") for i, j in PAIRS), *_same(least))
    return sums.select("group", "parent", "level", "n", *(f"m{i}" for i in D),
                       *((F.col(f"s{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}")).alias(f"c{i}{j}") for i, j in PAIRS), *least)


def _groups() -> list[Column]:
    """Names of the groups that a document is in: all documents, its language, its source in that language."""
    return [F.lit("all"), F.to_json(F.struct(F.lit("lang").alias("by"), "lang")), F.to_json(F.struct(F.lit("source").alias("by"), "lang", "source"))]


def statistics(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
               keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: the columns ``keep``, lang, source, the counts, base_failed and the vector ``x``."""
    s = F.col("_s")
    rows = docs.select(*(F.col(f"`{c}`") for c in keep), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                       counts(F.col(text_col)).alias("_s"))
    return rows.select(*keep, "lang", "source", "_s.*", base_failed(s).alias("base_failed"), F.array(*_features(s).values()).alias("x"))


def fit(stats: DataFrame) -> DataFrame:
    """The robust estimate of every (lang, source) from :func:`statistics`; a small table.

    The start of the concentration steps is a median and an interquartile range per entry.
    """
    every, lang, source = _groups()
    levels = F.array(*(F.struct(g.alias("group"), p.alias("parent"), F.lit(i).alias("level"))
                       for i, (g, p) in enumerate([(every, F.lit(None).cast("string")), (lang, every), (source, lang)])))
    rows = stats.filter(~F.col("base_failed")).select(F.explode(levels).alias("g"), "x").select("g.*", "x")
    quartiles = rows.groupBy("group", "parent", "level").agg(
        F.count("*").alias("n"), *(F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in D))
    spread = [(F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349 for i in D]
    # A source has the least deviations of its language.
    start = stored(quartiles.select("group", "parent", "level", "n", *(F.col(f"q{i}")[1].alias(f"m{i}") for i in D),
                                    *((spread[i] * spread[i] if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in PAIRS),
                                    *(F.when(F.col("level") < 2, spread[i]).alias(f"least{i}") for i in D)), "quality-start")

    def first_mixed(w: Column, own: Column, wider: Column) -> dict[str, Column]:
        return _mixed_moments(w, own, wider) | {
            c: F.coalesce(w * own[c] + (1 - w) * wider[c], wider[c]) for c in (f"least{i}" for i in D)}

    least = {f"least{i}": F.greatest(f"least{i}", F.lit(v)) for i, v in enumerate(FEATURES.values())}
    model = _factored(_widened(start, first_mixed).withColumns(least))
    for _ in range(STEPS):
        edge = F.percentile_approx("distance", CORE, 1000).alias("edge")
        edges = stored(_measured(rows, model).groupBy("group").agg(edge, *_same(MODEL)), "quality-edge")
        core = _measured(rows, edges).filter("distance <= edge")
        model = _factored(_widened(stored(_moments(core), "quality-moments"), _mixed_moments))
    # The core varies less than the whole group; the median distance tells by how much.
    median = stored(_measured(rows, model).groupBy("group", "parent", "level").agg(
        F.count("*").alias("n"), F.greatest(F.lit(1.0), F.percentile_approx("distance", 0.5, 1000) / CHI2_MEDIAN).alias("scale"),
        *_same(MODEL)), "quality-median")
    scaled = _widened(median, lambda w, own, wider: {"scale": w * own["scale"] + (1 - w) * wider["scale"]})
    return stored(scaled.filter("level = 2").select("group", "scale", *MODEL), "quality-model")


def judged(stats: DataFrame, model: DataFrame) -> DataFrame:
    """``stats`` with ``kept``: false below the floors or too far from the centre of the language's source."""
    unusual = F.coalesce(F.col("distance") / F.col("scale") > CUTOFF, F.lit(False))
    ranged = _measured(stats.withColumn("group", _groups()[2]), model, "left")
    return ranged.withColumn("kept", ~F.col("base_failed") & ~unusual).select(*stats.columns, "kept")


def passing(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text, lang, source and any other columns) that are kept.

    Null, empty and short texts go; so does every row of an empty table. The statistics are computed once. Rejected rows are known by
    two hashes of what decides on them: the text, and the text with its language and source.
    """
    def keys(text: Column, lang: Column, source: Column) -> list[Column]:
        return [F.xxhash64(text).alias("k1"), F.xxhash64(F.to_json(F.struct(lang.alias("l"), source.alias("s"))), text).alias("k2")]

    keyed = docs.select("text", "lang", "source", *keys(F.col("text"), F.col("lang"), F.col("source")))
    rated = stored(statistics(keyed, keep=("k1", "k2")), "quality-statistics")
    rejected = stored(judged(rated, fit(rated)).filter(~F.col("kept")).select("k1", "k2").distinct(), "quality-rejected")
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"))
    k1, k2 = keys(*(F.col(f"_doc.{c}") for c in ("text", "lang", "source")))
    return whole.withColumns({"d1": k1, "d2": k2}).join(rejected, (F.col("d1") == F.col("k1")) & (F.col("d2") == F.col("k2")), "left_anti").select("_doc.*")
