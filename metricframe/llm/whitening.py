"""Whitening of embeddings by an incremental eigendecomposition of their covariance.

The covariance is never added up entry by entry. Each task keeps a spectrum: count, mean, eigenvalues
and eigenvectors of what it has seen. More vectors change it by rank-one updates, each of which solves the
secular equation for the new eigenvalues, after deflation has set aside directions that don't move.
A batch of vectors is first reduced to as many rows as there are dimensions with the same sum of outer
products, so its cost doesn't depend on the number of vectors. Spectra of different tasks are combined
by the same updates, a few at a time, until one is left. Its eigenvectors are then refined by a
Rayleigh-Ritz step: one more pass over all vectors gives the covariance in their basis, which is nearly diagonal.

Entries are turned into whole numbers first, so that counts, sums and distances are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricframe.llm.common import stored

#: An entry c becomes floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Entries must stay below this, so that sums stay whole.
LARGEST = 2.0 ** 30
#: Spectra that one task combines at a time.
FAN_IN = 8
#: Directions with less than this share of the total variance count as constant.
NEGLIGIBLE = 1e-13


def secular_roots(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of diag(d) + z z' as (index of a near pole, offset from it).

    ``d`` rises strictly and ``z`` has no zeros. Root i lies between d[i] and d[i + 1], the last one at most
    z'z above. Offsets from the nearer pole keep roots exact that almost touch it. All roots are
    found at once by halving their intervals.
    """
    squares = z * z
    gaps = np.diff(d, append=d[-1] + squares.sum())
    with np.errstate(divide="ignore"):
        middle = 1 + (squares / (d - (d + gaps / 2)[:, None])).sum(axis=1)
    near = np.arange(len(d)) + ((middle < 0) & (np.arange(len(d)) < len(d) - 1))
    poles = d - d[near][:, None]
    right = near > np.arange(len(d))
    low, high = np.where(right, -gaps / 2, 0.0), np.where(right, 0.0, np.where(middle < 0, gaps, gaps / 2))
    for _ in range(64):
        mid = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            above = 1 + (squares / (poles - mid[:, None])).sum(axis=1) < 0  # the root is further right
        low, high = np.where(above, mid, low), np.where(above, high, mid)
    return near, (low + high) / 2


def rank_one_update(values: np.ndarray, vectors: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) of V diag(values) V' + x x'."""
    z = vectors.T @ x
    size = max(values[-1], float(z @ z))
    if size == 0:
        return values, vectors
    tiny = np.finfo(float).eps * size
    # Deflation: equal eigenvalues share one direction; directions that x doesn't touch stay.
    for i in range(len(values) - 1):
        if values[i + 1] - values[i] <= tiny and z[i]:
            r = np.hypot(z[i], z[i + 1])
            c, s = z[i + 1] / r, z[i] / r
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0.0, r
    moves = np.abs(z) * np.sqrt(size) > tiny
    if moves.any():
        d, w = values[moves], z[moves]
        near, offset = secular_roots(d, w)
        apart = (d - d[near][:, None]) - offset[:, None]  # d[j] - root[i]
        apart[apart == 0] = np.finfo(float).tiny
        # The vector for which these roots are exact; it keeps eigenvectors of close roots orthogonal.
        between = d - d[:, None]
        np.fill_diagonal(between, 1.0)
        ratios = apart / np.where(np.eye(len(d), dtype=bool), 1.0, between)
        exact = np.copysign(np.sqrt(np.abs(ratios.prod(axis=0))), w)
        turned = exact / apart
        turned /= np.linalg.norm(turned, axis=1, keepdims=True)
        values, vectors = values.copy(), vectors.copy()
        values[moves] = d[near] + offset
        vectors[:, moves] = vectors[:, moves] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Count, mean and the eigendecomposition of the summed outer products around the mean."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dims: int) -> Spectrum:
        return cls(0, np.zeros(dims), np.zeros(dims), np.eye(dims))

    def _add(self, n: int, mean: np.ndarray, rows: np.ndarray) -> None:
        """Take in ``n`` vectors with their mean and any rows that have the same sum of outer products around it."""
        shift = (mean - self.mean) * np.sqrt(self.n * n / (self.n + n))
        for row in (*rows, shift):
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)
        self.mean = self.mean + (mean - self.mean) * (n / (self.n + n))
        self.n += n

    def add_vectors(self, x: np.ndarray) -> None:
        if len(x):
            mean = x.mean(axis=0)
            self._add(len(x), mean, np.linalg.qr(x - mean, mode="r"))

    def combine(self, other: Spectrum) -> None:
        if other.n:
            self._add(other.n, other.mean, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)


def whole_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """vec_id and the entries as whole numbers ``x``; vectors that are null, empty or hold null, non-finite or huge entries go."""
    v = F.col(vector_col).cast("array<double>")
    sound = (F.size(v) > 0) & F.forall(v, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    fits = F.transform(v, lambda c: F.floor(c * SCALE).cast("long") + SHIFT)
    return rows.filter(sound).select(F.col(id_col).alias("vec_id"), fits.alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _summed(rows: DataFrame, entries: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of ``entries(matrix)``, added up in the tasks and then by Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = entries(_matrix(batch))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["at", "value"])

    parts = rows.select("x").mapInArrow(run, f"at int, value {kind}")
    return np.array([r["value"] for r in parts.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()])


def _spectrum(rows: DataFrame, dims: int, centre: np.ndarray) -> Spectrum:
    """The spectrum of all vectors: one per task, then combined FAN_IN at a time."""
    schema = "n long, mean array<double>, eigenvalues array<double>, eigenvectors array<double>"

    def as_batch(s: Spectrum) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"n": [s.n], "mean": [s.mean], "eigenvalues": [s.values], "eigenvectors": [s.vectors.ravel()]},
                                          pa.schema([("n", pa.int64()), *((c, pa.list_(pa.float64())) for c in ("mean", "eigenvalues", "eigenvectors"))]))

    def of_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(dims)
        for batch in batches:
            own.add_vectors(_matrix(batch) - centre)
        if own.n:
            yield as_batch(own)

    def of_spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(dims)
        for batch in batches:
            for r in batch.to_pylist():
                own.combine(Spectrum(r["n"], np.array(r["mean"]), np.array(r["eigenvalues"]), np.array(r["eigenvectors"]).reshape(dims, dims)))
        if own.n:
            yield as_batch(own)

    spectra = stored(rows.select("x").mapInArrow(of_vectors, schema), "whitening-spectra")
    while (left := spectra.count()) > 1:
        spectra = stored(spectra.repartition(-(-left // FAN_IN)).mapInArrow(of_spectra, schema), "whitening-spectra")
    last = spectra.first()
    return Spectrum(last["n"], np.array(last["mean"]), np.array(last["eigenvalues"]), np.array(last["eigenvectors"]).reshape(dims, dims))


def exact_deviations(x: np.ndarray, sums: np.ndarray, n: int) -> list[int | None]:
    """Per row of whole numbers the sum of (n * x - sums)^2; None where it exceeds 64 bits."""
    reach = n * max(int(x.max()), -int(x.min())) + max(map(abs, sums.tolist()))
    if reach < 1 << 62:
        off = n * x - sums
        if len(sums) * int(np.abs(off).max()) ** 2 < 1 << 63:
            return (off * off).sum(axis=1).tolist()
    exact = (sum((n * a - s) ** 2 for a, s in zip(row, sums.tolist(), strict=True)) for row in x.tolist())
    return [v if v < 1 << 63 else None for v in exact]


def whitened(rows: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: vec_id, component (1 has the largest variance), n, deviation, whitened, explained, identity_error.

    ``deviation`` is n^2 times the squared distance from the mean, ``whitened`` the centred vector on the component in
    standard deviations, ``explained`` the component's share of the total variance, and ``identity_error`` the
    largest entry by which the covariance of the whitened vectors differs from the identity. Vectors that are null,
    empty or hold null or non-finite entries (or any of LARGEST and more) are left out, and so are those of another length than most. A
    component without variance has whitened and explained 0. Repeated rows count each time.
    """
    out = ("vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
           .format(dict(rows.select(F.col(id_col).alias("vec_id")).dtypes)["vec_id"]))
    x = stored(whole_vectors(rows, id_col, vector_col), "whitening-vectors")
    common = x.groupBy(F.size("x").alias("dims")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "dims").first()
    if common is None:
        return x.sparkSession.createDataFrame([], out)
    dims, n = common
    x = x.filter(F.size("x") == dims)
    sums = _summed(x, lambda m: m.sum(axis=0), "long")
    mean = sums / n
    centre = np.floor(mean)
    rest = mean - centre

    def centred(m: np.ndarray) -> np.ndarray:
        return (m - centre) - rest

    basis = _spectrum(x, dims, centre).vectors[:, ::-1]

    def products(m: np.ndarray) -> np.ndarray:
        y = centred(m) @ basis
        return (y.T @ y).ravel()

    projected = _summed(x, products, "double").reshape(dims, dims) / n
    values, turn = np.linalg.eigh((projected + projected.T) / 2)  # dims x dims, nearly diagonal
    total, k = max(float(values.sum()), 0.0), min(components, dims)
    values, axes = values[::-1][:k], (basis @ turn[:, ::-1])[:, :k]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(k)])
    varies = values > NEGLIGIBLE * total
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, values, 1.0)), 0.0)
    explained = np.where(varies, values / (total or 1.0), 0.0)

    def white(m: np.ndarray) -> np.ndarray:
        return centred(m) @ axes * scale

    own = _summed(x, lambda m: (white(m).T @ white(m)).ravel(), "double").reshape(k, k) / n
    error = float(np.abs(own - np.eye(k))[np.ix_(varies, varies)].max(initial=0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                m = _matrix(batch)
                at = np.repeat(np.arange(len(m)), k)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(at)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(m))),
                     pa.array(np.full(len(at), n)), pa.array(exact_deviations(m, sums, n), pa.int64()).take(pa.array(at)),
                     pa.array(white(m).ravel()), pa.array(np.tile(explained, len(m))), pa.array(np.full(len(at), error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return x.mapInArrow(run, out)
