"""Language identification of code-switched text with a linear-chain conditional random field.

Every word gets a label by forward-backward over its line of neighbours: affixes, letter n-grams and a
lexicon say how well a word fits each language, and learned transitions say how readily writers
switch. A document's language is the one with the largest mean probability over its words.
"""

from __future__ import annotations

import itertools
import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from metricframe.llm.common import sliced, with_column

#: The label of texts without a letter.
UNDETERMINED = "und"
#: Labelled documents that the model is fitted on, per language, and characters taken of each at most.
SAMPLE_PER_LANG, SAMPLE_CHARS = 400, 20_000
#: Passages that stand for a longer text.
PASSAGES = 4
#: Words in a chain; longer texts are cut into several.
CHAIN = 64
#: Words whose scores a worker remembers before it starts afresh.
REMEMBERED = 300_000

#: Numbers that count as word characters but aren't letters, such as superscripts, fractions and Roman numerals.
_NUMERALS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
_RUNS, _LETTERS = re.compile(r"[^\W\d_]+").findall, re.compile(rf"[^\W\d_{_NUMERALS}]+").findall


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case. The numerals are only looked for in the few runs that have any, as that is slow."""
    runs = _RUNS(text.lower())
    return runs if all(map(str.isalpha, runs)) else [w for run in runs for w in ([run] if run.isalpha() else _LETTERS(run))]


def features(word: str) -> list[str]:
    """Affixes of one to three letters, letter trigrams with word ends, and the word itself (lexicon)."""
    padded = f"<{word}>"
    return [f"={word}", *(f"^{word[:n]}" for n in (1, 2, 3)), *(f"{word[-n:]}$" for n in (1, 2, 3)),
            *(padded[i:i + 3] for i in range(len(padded) - 2))]


def _codes(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    """Three characters, 21 bits each, as one number; 0 stands for none."""
    return (first << 42) | (second << 21) | third


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


class FeatureTable:
    """Finds the places of :func:`features` for many words at once."""

    def __init__(self, places: dict[str, int]) -> None:
        kinds: dict[str, dict[str, int]] = {"word": {}, "start": {}, "end": {}, "inside": {}}
        for f, place in places.items():
            kind, part = ("word", f[1:]) if f[0] == "=" else ("start", f[1:]) if f[0] == "^" else ("end", f[:-1]) if f[-1] == "$" else ("inside", f)
            kinds[kind][part] = place
        self.words = kinds.pop("word")
        self.parts = {}
        for kind, known in kinds.items():
            codes = _codes(*_characters("".join(part.ljust(3, "\0") for part in known)).reshape(-1, 3).T)
            order = np.argsort(codes)
            self.parts[kind] = codes[order], np.fromiter(known.values(), np.int64, len(known))[order]

    def _places(self, kind: str, codes: np.ndarray) -> np.ndarray:
        known, places = self.parts[kind]
        if not len(known):
            return np.zeros(len(codes), np.int64)
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        return np.where(known[at] == codes, places[at], 0)

    def rows(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The places of all words' features in the order of :func:`features`, 0 for unknown ones, and where each word's begin."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text = _characters("<" + "><".join(words) + ">")
        first = np.cumsum(sizes + 2) - sizes - 1  # of each word's letters
        starts = np.cumsum(sizes + 7) - sizes - 7
        out = np.zeros(int((sizes + 7).sum()), np.int64)
        out[starts] = np.fromiter((self.words.get(w, 0) for w in words), np.int64, len(words))
        last, none = first + sizes - 1, np.zeros(len(words), np.int64)
        a, b, c = (np.where(sizes > i, text[np.minimum(first + i, last)], 0) for i in range(3))
        z, y, x = (np.where(sizes > i, text[np.maximum(last - i, first)], 0) for i in range(3))
        two, three = sizes > 1, sizes > 2
        ends = [_codes(z, none, none), _codes(np.where(two, y, z), np.where(two, z, 0), none)]
        ends.append(np.where(three, _codes(x, y, z), ends[1]))
        for i, codes in enumerate((_codes(a, none, none), _codes(a, b, none), _codes(a, b, c)), 1):
            out[starts + i] = self._places("start", codes)
            out[starts + 3 + i] = self._places("end", ends[i - 1])
        within = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = np.repeat(first, sizes) + within
        out[np.repeat(starts + 7, sizes) + within] = self._places("inside", _codes(text[at - 1], text[at], text[at + 1]))
        return out, starts


def forward_backward(scores: np.ndarray, switch: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and summed probabilities of neighbouring label pairs.

    ``scores``: chains x words x labels; ``switch``: label x next label; ``mask``: which words exist.
    """
    n, length, k = scores.shape
    fit = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(switch - switch.max())
    ahead, back = np.empty_like(fit), np.ones_like(fit)
    ahead[:, 0] = fit[:, 0] / fit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        a = (ahead[:, t - 1] @ step) * fit[:, t]
        ahead[:, t] = a / a.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        b = (back[:, t + 1] * fit[:, t + 1]) @ step.T
        back[:, t] = np.where(mask[:, t + 1, None], b / b.sum(axis=1, keepdims=True), 1.0)
    both = ahead * back
    pairs = np.zeros((k, k))
    for t in range(length - 1):
        p = ahead[:, t, :, None] * step * (fit[:, t + 1] * back[:, t + 1])[:, None, :]
        pairs += (p / p.sum(axis=(1, 2), keepdims=True))[mask[:, t + 1]].sum(axis=0)
    return both / both.sum(axis=2, keepdims=True), pairs


@dataclass
class Tagger:
    """A fitted model. ``places`` maps a feature to its row of ``weights``; row 0 is for unknown ones."""

    langs: list[str]
    places: dict[str, int]
    weights: np.ndarray
    switch: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    scores: list[np.ndarray] = field(default_factory=list)

    @cached_property
    def table(self) -> FeatureTable:
        return FeatureTable(self.places)

    def _learn(self, words: list[str]) -> None:
        """Score new words, all at once."""
        rows, starts = self.table.rows(words)
        self.scores.append(np.add.reduceat(self.weights[rows], starts))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))

    def word_probabilities(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of all words of all texts in order, and each text's number of words."""
        split = [words_of(t) for t in texts]
        counts = np.fromiter(map(len, split), np.int64)
        if not counts.sum():
            return np.zeros((0, len(self.langs))), counts
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.scores.clear()
        if new := set().union(*split).difference(self.known):
            self._learn(list(new))
        table = self.scores[0] if len(self.scores) == 1 else np.concatenate(self.scores)
        self.scores = [table]
        at = np.fromiter(map(self.known.__getitem__, itertools.chain.from_iterable(split)), np.int64)
        chains = -(-counts // CHAIN)
        first = np.repeat((np.cumsum(chains) - chains) * CHAIN, counts)
        place = first + np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
        scores = np.zeros((int(chains.sum()) * CHAIN, len(self.langs)))
        mask = np.zeros(len(scores), bool)
        scores[place], mask[place] = table[at], True
        marginals, _ = forward_backward(scores.reshape(-1, CHAIN, len(self.langs)), self.switch, mask.reshape(-1, CHAIN))
        return marginals.reshape(scores.shape)[place], counts

    def languages(self, texts: list[str]) -> list[tuple[str, float]]:
        """The language of each text with its mean probability."""
        marginals, counts = self.word_probabilities(texts)
        out, start = [], 0
        for n in counts.tolist():
            mean = marginals[start:start + n].mean(axis=0) if n else None
            out.append((self.langs[int(mean.argmax())], float(min(1.0, mean.max()))) if n else (UNDETERMINED, 0.0))
            start += n
        return out


def fit(texts: list[tuple[str, str]], *, steps: int = 250, chains: int = 64, length: int = 32, rate: float = 0.3, seed: int = 7) -> Tagger:
    """Fit a tagger on (text, language) pairs.

    Chains are strung together from passages of random documents, so that the model sees switches.
    Weights follow the gradient of the chains' likelihood (AdaGrad steps).
    """
    langs = sorted({lang for _, lang in texts})
    words = {lang: [w for t, own in texts if own == lang and (w := words_of(t))] for lang in langs}
    usable = [i for i, lang in enumerate(langs) if words[lang]]
    seen = Counter(f for docs in words.values() for w in docs for x in set(w) for f in features(x))
    places = {f: i for i, f in enumerate((f for f, n in sorted(seen.items()) if n > 1), 1)}
    rng, k, table = np.random.default_rng(seed), len(langs), FeatureTable(places)
    weights, switch = np.zeros((len(places) + 1, k)), np.zeros((k, k))
    square, switch_square = np.full(weights.shape, 1e-6), np.full(switch.shape, 1e-6)
    for _ in range(steps if usable else 0):
        labels, drawn = np.zeros((chains, length), np.int64), []
        for c in range(chains):
            line: list[str] = []
            while len(line) < length:
                lang = int(rng.choice(usable))
                doc = words[langs[lang]][int(rng.integers(len(words[langs[lang]])))]
                start, n = int(rng.integers(len(doc))), int(rng.integers(4, length + 1))
                labels[c, len(line):len(line) + len(doc[start:start + n])] = lang
                line += doc[start:start + n]
            drawn += line[:length]
        flat, starts = table.rows(drawn)
        sizes = np.diff(starts, append=len(flat))
        scores = np.add.reduceat(weights[flat], starts).reshape(chains, length, k)
        marginals, pairs = forward_backward(scores, switch, np.ones((chains, length), bool))
        error = (np.eye(k)[labels] - marginals).reshape(-1, k) / chains
        gradient = np.zeros_like(weights)
        np.add.at(gradient, flat, np.repeat(error, sizes, axis=0))
        gradient[0] = 0
        real = np.zeros((k, k))
        np.add.at(real, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
        for value, change, squares in ((weights, gradient, square), (switch, (real - pairs) / chains, switch_square)):
            squares += change * change
            value += rate * change / np.sqrt(squares)
    return Tagger(langs, places, weights, switch)


def _passages(text: Column, key: Column) -> Column:
    """The text, or if it is longer than SAMPLE_CHARS, passages of that length in all from places picked by the hash of ``key``."""
    size = SAMPLE_CHARS // PASSAGES
    starts = [F.pmod(F.xxhash64(key, F.lit(i)), F.length(text) - size + 1).cast("int") + 1 for i in range(PASSAGES)]
    return F.when(F.length(text) > SAMPLE_CHARS, F.concat_ws(" ", *(F.substring(text, at, F.lit(size)) for at in starts))).otherwise(text)


def training_sample(docs: DataFrame, key: Column, per_lang: int = SAMPLE_PER_LANG) -> list[tuple[str, str]]:
    """Up to ``per_lang`` labelled texts of each language, picked by the hash of ``key``; passages of long ones.

    The sample is bounded by the number of languages, ``per_lang`` and SAMPLE_CHARS, so it is fetched.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)
    sizes = labelled.groupBy("lang").agg((2.0 * per_lang / F.count("*")).alias("rate"))
    rates = {r.lang: r.rate for r in sizes.collect()}
    if not rates:
        return []
    rate = F.element_at(F.create_map(*(F.lit(x) for pair in rates.items() for x in pair)), F.col("lang"))
    order = Window.partitionBy("lang").orderBy("_share", "text")
    rows = (labelled.select("lang", _passages(F.col("text"), key).alias("text"), share.alias("_share")).filter(F.col("_share") < rate)
                    .withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= per_lang).collect())
    return sorted((r.text, r.lang) for r in rows)


def with_language(docs: DataFrame, tagger: Tagger, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with lang_pred and score (0 to 1).

    Null texts and texts without a letter get ``und`` and a score of 0; so does every text if nothing
    was learned.
    """
    model = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = model.value
        for part in sliced(batches, text_col):
            texts = [t or "" for t in part.column(text_col).to_pylist()]
            found = own.languages(texts) if own.langs else [(UNDETERMINED, 0.0)] * len(texts)
            part = part.select([n for n in part.schema.names if n != text_col])
            part = with_column(part, "lang_pred", pa.array([lang for lang, _ in found], pa.string()))
            yield with_column(part, "score", pa.array([p for _, p in found], pa.float64()))

    kept = [f for f in docs.schema.fields if f.name not in (text_col, "lang_pred", "score")]
    return docs.mapInArrow(run, StructType([*kept, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
