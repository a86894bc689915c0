"""Whitening of embedding vectors: decorrelated components of unit variance, most of the variance first.

Every task keeps the eigenvalues and eigenvectors of its rows' scatter. New rows, and the results of other tasks,
come in as centred rank-one updates, each of which solves a secular equation. A last pass over all rows measures
their covariance in the basis found and rotates it (Rayleigh-Ritz), which makes the components exact.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewell.llm.common import PARTS, combined, written
from gradewell.sources.tables import read_table

#: Components returned at most.
COMPONENTS = 32
#: Larger scaled entries are taken for this one, so that sums stay exact.
_LARGEST = float(1 << 52)


def rank_one_update(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and eigenvectors, in rows, of ``vectors.T @ diag(values) @ vectors + added @ added.T``.

    Directions that the update doesn't touch, and all but one of those with equal eigenvalues, are deflated: their
    pairs stay. Each other eigenvalue is the root of the secular equation between two of the old ones.
    """
    values, vectors, z = values.copy(), vectors.copy(), vectors @ added
    tiny = 4 * np.finfo(float).eps * max(abs(values[-1]), z @ z)
    if tiny == 0:
        return values, vectors
    for i in np.flatnonzero(np.diff(values) <= tiny):
        size = np.hypot(z[i], z[i + 1])
        if size:
            c, s = z[i + 1] / size, z[i] / size
            vectors[[i, i + 1]] = np.array([[c, -s], [s, c]]) @ vectors[[i, i + 1]]
            z[i], z[i + 1] = 0, size
    live = np.flatnonzero(np.abs(z) * np.sqrt(z @ z) > tiny)
    if len(live):
        d, weight = values[live], z[live] ** 2
        gap = np.append(np.diff(d), weight.sum())
        middle = 1 + (weight / (d - (d + gap / 2)[:, None])).sum(1)
        # Distances are taken from the nearer of the two old eigenvalues; the last root has only one.
        upper = middle < 0
        upper[-1] = False
        poles = d - np.where(upper, np.append(d[1:], 0), d)[:, None]
        low, high = np.where(upper, -gap / 2, 0), np.where(upper, 0, gap / 2)
        high[-1] = gap[-1]
        for _ in range(60):
            root = (low + high) / 2
            below = 1 + (weight / (poles - root[:, None])).sum(1) < 0
            low, high = np.where(below, root, low), np.where(below, high, root)
        # The update that has exactly these roots gives orthogonal eigenvectors.
        apart = poles - ((low + high) / 2)[:, None]
        between = np.abs(d - d[:, None]) + np.eye(len(d))
        turned = np.exp((np.log(np.abs(apart)).sum(0) - np.log(between).sum(0)) / 2) * np.sign(z[live]) / apart
        vectors[live] = turned / np.linalg.norm(turned, axis=1, keepdims=True) @ vectors[live]
        values[live] = d - np.diag(apart)
    order = np.argsort(values, kind="stable")
    return values[order], vectors[order]


@dataclass
class Spectrum:
    """Count and exact sums of integer rows, with the eigenvalues and eigenvectors of their centred scatter."""

    size: int
    count: int = 0
    sums: list[int] = field(default_factory=list)
    values: np.ndarray = None
    vectors: np.ndarray = None

    def __post_init__(self):
        self.sums = self.sums or [0] * self.size
        self.values = np.zeros(self.size) if self.values is None else self.values
        self.vectors = np.eye(self.size) if self.vectors is None else self.vectors

    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as whole numbers and the rest, so that nothing cancels when it is subtracted."""
        parts = [divmod(s, max(self.count, 1)) for s in self.sums]
        return np.array([p[0] for p in parts], np.int64), np.array([p[1] / max(self.count, 1) for p in parts])

    def centred(self, rows: np.ndarray) -> np.ndarray:
        whole, rest = self.centre()
        return (rows - whole) - rest

    def _absorb(self, count: int, sums: list[int], factors: np.ndarray) -> None:
        if self.count:
            (whole, rest), (own_whole, own_rest) = Spectrum(self.size, count, sums).centre(), self.centre()
            shift = ((whole - own_whole) + (rest - own_rest)) * np.sqrt(self.count / (self.count + count) * count)
            factors = np.vstack([factors, shift])
        for factor in factors:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, factor)
        self.count, self.sums = self.count + count, [a + b for a, b in zip(self.sums, sums)]

    def add_rows(self, rows: np.ndarray) -> None:
        """Rows of integers; many are first reduced to as many as they have columns, with the same scatter."""
        high, low = (rows >> 32).sum(0), (rows & 0xFFFFFFFF).sum(0)
        sums = [(int(h) << 32) + int(l) for h, l in zip(high, low)]
        own = Spectrum(self.size, len(rows), sums).centred(rows)
        self._absorb(len(rows), sums, np.linalg.qr(own, mode="r") if len(own) > self.size else own)

    def add(self, other: Spectrum) -> None:
        self._absorb(other.count, other.sums, np.sqrt(np.maximum(other.values, 0))[:, None] * other.vectors)


def _added(spectra: list[Spectrum]) -> Spectrum:
    for other in spectra[1:]:
        spectra[0].add(other)
    return spectra[0]


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The vectors in the last column by their size: that, their places in the batch, and their entries."""
    column = batch.column(batch.num_columns - 1)
    sizes, entries = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        at = np.flatnonzero(sizes == size)
        yield int(size), at, entries[starts[at, None] + np.arange(size)]


@dataclass
class Whitener:
    """The centre of the fitted rows and their components, in rows, with the variance along each."""

    fitted: Spectrum
    variances: np.ndarray
    components: np.ndarray
    total: float

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return self.fitted.centred(rows) @ (self.components / np.sqrt(self.variances)[:, None]).T

    def deviations(self, rows: np.ndarray) -> np.ma.MaskedArray:
        """The sum of (count * entry - sum of entries)^2, exact; masked where it passes 64 bits."""
        n, (whole, _) = self.fitted.count, self.fitted.centre()
        rest = np.array([s % n for s in self.fitted.sums], np.int64)
        # Overflows cancel out where the result itself fits.
        scaled = (rows - whole) * np.int64(n) - rest
        about = (self.fitted.centred(rows) ** 2).sum(1) * float(n) ** 2
        return np.ma.array((scaled * scaled).sum(1), mask=about > 0.999 * 2.0**63)


def _products(vectors: DataFrame, size: int, project) -> np.ndarray:
    """The sum over all rows of ``p @ p.T``, where p is the projected row with a 1 behind it."""
    def products(batches):
        total = 0.0
        for batch in batches:
            for found, _, rows in _matrices(batch):
                if found == size:
                    p = np.column_stack([project(rows), np.ones(len(rows))])
                    total = total + p.T @ p
        yield pa.RecordBatch.from_pylist(
            [{"block": 0, "task": TaskContext.get().partitionId(), "state": pickle.dumps(total)}],
            pa.schema([("block", pa.int32()), ("task", pa.int32()), ("state", pa.binary())]))

    return combined(vectors.mapInArrow(products, PARTS), sum)[0]


def fit_whitener(vectors: DataFrame, components: int = COMPONENTS) -> Whitener | None:
    """Fit on all rows of a table whose last column holds arrays of longs.

    Vectors of the commonest size count, the larger one on ties; others are ignored. Components along which
    nothing varies are left out. None without any vector.
    """
    def spectra(batches):
        found: dict[int, Spectrum] = {}
        for batch in batches:
            for size, _, rows in _matrices(batch):
                found.setdefault(size, Spectrum(size)).add_rows(rows)
        yield pa.RecordBatch.from_pylist(
            [{"block": size, "task": TaskContext.get().partitionId(), "state": pickle.dumps(s)}
             for size, s in found.items()],
            pa.schema([("block", pa.int32()), ("task", pa.int32()), ("state", pa.binary())]))

    found = combined(vectors.mapInArrow(spectra, PARTS), _added)
    if not found:
        return None
    fitted = max(found.values(), key=lambda s: (s.count, s.size))
    basis = np.linalg.qr(fitted.vectors.T)[0]
    inside = _products(vectors, fitted.size, lambda rows: fitted.centred(rows) @ basis)[:-1, :-1] / fitted.count
    variances, turn = np.linalg.eigh(inside)
    variances, kept = variances[::-1], (basis @ turn).T[::-1]
    some = variances[:components] > 1e-13 * fitted.size * max(variances[0], 0)
    return Whitener(fitted, variances[:components][some], kept[:components][some], float(np.trace(inside)))


def identity_error(vectors: DataFrame, whitener: Whitener) -> float:
    """The largest entry by which the covariance of the whitened rows differs from the identity."""
    n, size = whitener.fitted.count, len(whitener.variances)
    sums = _products(vectors, whitener.fitted.size, whitener) / n
    covariance = sums[:size, :size] - np.outer(sums[:size, size], sums[:size, size])
    return float(np.abs(covariance - np.eye(size)).max(initial=0))


def whiten(vectors: DataFrame, whitener: Whitener) -> DataFrame:
    """``(vec_id, deviation, whitened)`` for each row of ``vectors(vec_id, vector array<long>)`` of the fitted size.

    ``deviation`` is the row's squared distance from the mean times the squared number of fitted rows, null where
    that passes 64 bits.
    """
    def project(batches):
        for batch in batches:
            for size, at, rows in _matrices(batch):
                if size == whitener.fitted.size:
                    white, far = whitener(rows), whitener.deviations(rows)
                    ends = np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at)), pa.array(far.data, mask=np.ma.getmaskarray(far)),
                         pa.ListArray.from_arrays(ends, white.ravel())], ["vec_id", "deviation", "whitened"])

    return vectors.mapInArrow(project, "vec_id long, deviation long, whitened array<double>")


def whole_vectors(embeddings: DataFrame, scale: float = 64, offset: int = 1_000_000) -> DataFrame:
    """``(vec_id, vector)`` with every entry scaled, rounded down and shifted, for vectors that are all finite.

    Null and empty vectors and those with a null, NaN or infinite entry are dropped. Repeated rows are kept.
    """
    entry = lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(_LARGEST)), F.lit(-_LARGEST)))
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return embeddings.where(F.coalesce(F.forall("embedding", finite), F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda c: entry(c) + offset).alias("vector"))


def whitened_embeddings(spark, root: str, components: int = COMPONENTS) -> DataFrame:
    """Every finite embedding's coordinate on each of the first components, one row each.

    ``explained`` is the component's share of the variance; ``identity_error`` tells how far the whitened
    coordinates of all rows are from being uncorrelated with variance 1.
    """
    vectors = written(whole_vectors(read_table(spark, root, "embeddings")), "vectors")
    whitener = fit_whitener(vectors, components)
    if whitener is None:
        whitener, error = Whitener(Spectrum(0), np.zeros(0), np.zeros((0, 0)), 1.0), 0.0
    else:
        error = identity_error(vectors, whitener)
    shares = F.array(*(F.lit(float(v / whitener.total)) for v in whitener.variances)).cast("array<double>")
    return whiten(vectors, whitener).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(whitener.fitted.count).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
