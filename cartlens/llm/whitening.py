"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are first put on an integer grid, so that counts and sums over all of
them are exact.  The principal axes come from their covariance by spectral
divide and conquer: the polar factor of the covariance, shifted by its mean
eigenvalue, is the projector that parts the axes of larger variance from the
others, and both parts are divided again until single axes are left.  The
matrix has the size of one vector squared however many vectors there are, and
is broadcast to the tasks that whiten them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Grid cells in a unit, and the cell number of zero.
SCALE, ORIGIN = 64, 1_000_000
COMPONENTS = 32
#: Vectors that a task turns into one matrix.
ROWS = 8192

_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix, by QDWH: QR-based, dynamically weighted Halley steps.

    For a symmetric matrix its eigenvalues are the signs of those of ``a``.
    """
    x = a / np.linalg.norm(a)
    low, unit = _EPS, np.eye(len(a))
    while abs(1 - low) > 10 * _EPS:
        # The weights that lift the smallest singular value most.
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        weight = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, unit]))
        x = b / c * x + (weight - b / c) / np.sqrt(c) * q[: len(a)] @ q[len(a) :].T
        x = (x + x.T) / 2
        low = min(1.0, low * (weight + b * low**2) / (1 + c * low**2))
    return x


def _halves(a: np.ndarray, noise: float) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first ``k`` columns span the larger eigenvalues' axes, and ``k``.

    None where all eigenvalues are equal up to ``noise``.
    """
    mean = np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(len(a)))
    if spread <= noise:
        return None
    random = np.random.default_rng(len(a))
    best = None
    # An eigenvalue at the shift belongs to neither side; another shift then parts them.
    for move in (0, 0.02, -0.02, 0.07, -0.07, 0.15, -0.15):
        sign = polar_factor(a - (mean + move * spread / np.sqrt(len(a))) * np.eye(len(a)))
        k = round((np.trace(sign) + len(a)) / 2)
        if not 0 < k < len(a):
            continue
        projector = (sign + np.eye(len(a))) / 2
        basis, _ = np.linalg.qr(projector @ random.standard_normal((len(a), k)))
        # Once more through the projector, for a basis as good as the projector itself.
        basis, _ = np.linalg.qr(projector @ basis, mode="complete")
        left = np.linalg.norm(basis[:, k:].T @ a @ basis[:, :k])
        if best is None or left < best[0]:
            best = left, basis, k
        if left <= noise:
            break
    return best and best[1:]


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors as columns of a symmetric matrix."""
    n = len(covariance)
    noise = 8 * n * _EPS * np.linalg.norm(covariance)
    axes, parts = [], [np.eye(n)]
    while parts:
        basis = parts.pop()
        inside = basis.T @ covariance @ basis
        halves = _halves((inside + inside.T) / 2, noise) if basis.shape[1] > 1 else None
        if halves is None:
            axes.extend(basis.T)
        else:
            turn, k = halves
            parts += [basis @ turn[:, k:], basis @ turn[:, :k]]
    axes = np.array(axes).reshape(-1, n).T
    # One first-order step removes what rounding left between the axes.
    inside = axes.T @ covariance @ axes
    values = np.diag(inside)
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > np.sqrt(noise * np.abs(values).max(initial=0))
    axes = axes + axes @ np.where(apart, inside / np.where(apart, gaps, 1), 0)
    axes, triangle = np.linalg.qr(axes)
    axes = axes * np.where(np.diag(triangle) < 0, -1, 1)
    values = np.einsum("ij,ik,kj->j", axes, covariance, axes)
    order = np.argsort(-values, kind="stable")
    return values[order], axes[:, order]


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and grid vectors, one a row, of the vectors that are whole and finite."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            ids, vectors = (c.slice(start, ROWS) for c in batch.columns)
            ids, vectors = ids.filter(vectors.is_valid()), vectors.drop_null()
            entries = vectors.flatten()
            lengths = np.diff(vectors.offsets.to_numpy())
            owner = np.repeat(np.arange(len(vectors)), lengths)
            values = entries.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
            whole = np.bincount(owner, ~np.isfinite(values), len(vectors)) == 0
            whole &= lengths > 0
            if not whole.any():
                continue
            if len(set(lengths[whole].tolist())) > 1:
                raise ValueError("vectors of different lengths have no common covariance")
            grid = np.floor(SCALE * values[whole[owner]]).astype(np.int64) + ORIGIN
            yield ids.filter(pa.array(whole)), grid.reshape(int(whole.sum()), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``dimension, n, total`` of a task's vectors."""
    n, totals = 0, {}
    for _, grid in _usable(batches):
        n += len(grid)
        totals[grid.shape[1]] = totals.get(grid.shape[1], 0) + grid.sum(axis=0)
    for total in totals.values():
        yield pa.RecordBatch.from_pydict({"dimension": np.arange(len(total)), "n": np.full(len(total), n), "total": total})


def _products(batches: Iterator[pa.RecordBatch], centred: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Upper half ``a, b, product`` of the summed outer products of a task's centred vectors."""
    total = None
    for _, grid in _usable(batches):
        rows = centred(grid)
        total = rows.T @ rows if total is None else total + rows.T @ rows
    if total is not None:
        a, b = np.triu_indices(len(total))
        yield pa.RecordBatch.from_pydict({"a": a, "b": b, "product": total[a, b]})


def _covariance(vectors: DataFrame, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of the vectors after ``centred``, which takes their mean away."""
    found = vectors.mapInArrow(partial(_products, centred=centred), "a bigint, b bigint, product double")
    sums = found.groupBy("a", "b").agg(F.sum("product").alias("product")).toPandas()
    size = int(sums["b"].max()) + 1
    out = np.zeros((size, size))
    out[sums["a"], sums["b"]] = out[sums["b"], sums["a"]] = sums["product"] / n
    return out


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: ``axes`` has one column for each component, already divided by its deviation.

    Components without variance have a column of NaN.
    """

    n: int
    totals: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, grid: np.ndarray) -> np.ndarray:
        # Whole parts first, which are exact.
        whole, rest = np.divmod(self.totals, self.n)
        return (grid - whole) - rest / self.n

    def __call__(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ self.axes

    def varying(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ self.axes[:, ~np.isnan(self.axes[0])]

    def deviations(self, grid: np.ndarray) -> pa.Array:
        """Sum over the dimensions of (n x - total)^2, exact; null where a bigint cannot hold it."""
        apart = self.n * grid - self.totals
        fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        return pa.array((apart**2).sum(axis=1), pa.int64(), mask=~fits)


def fit(embeddings: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of all usable vectors of ``embeddings (vec_id, embedding)``; None if there are none."""
    vectors = embeddings.select("vec_id", "embedding")
    sums = vectors.mapInArrow(_sums, "dimension bigint, n bigint, total bigint").groupBy("dimension")
    sums = sums.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("dimension").toPandas()
    if sums.empty:
        return None
    if sums["n"].nunique() > 1:
        raise ValueError("vectors of different lengths have no common covariance")
    n, totals = int(sums["n"][0]), sums["total"].to_numpy()
    plain = Whitening(n, totals, np.eye(len(totals)), np.zeros(0))
    covariance = _covariance(vectors, n, plain.centred)
    values, axes = principal_axes(covariance)
    values, axes = values[:components], axes[:, :components]
    total = np.trace(covariance)
    varies = values > len(totals) * _EPS * total
    scaled = np.where(varies, axes / np.sqrt(np.where(varies, values, 1)), np.nan)
    model = Whitening(n, totals, scaled, values / total if total else values)
    error = np.abs(_covariance(vectors, n, model.varying) - np.eye(int(varies.sum()))).max() if varies.any() else 0.0
    return Whitening(n, totals, scaled, model.explained, float(error))


_WHITENED = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def _whitened(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    k = model.axes.shape[1]
    for ids, grid in _usable(batches):
        rows = np.repeat(np.arange(len(grid)), k)
        size = len(rows)
        values = model(grid).ravel()
        yield pa.RecordBatch.from_arrays(
            [
                ids.take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(grid))),
                pa.array(np.full(size, model.n)),
                model.deviations(grid).take(pa.array(rows)),
                pa.array(values, mask=np.isnan(values)),
                pa.array(np.tile(model.explained, len(grid))),
                pa.array(np.full(size, model.identity_error)),
            ],
            ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
        )


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Principal components of unit variance of each vector, fitted on all of them.

    Returns for each usable row of ``embeddings (vec_id, embedding)`` and each
    of the first ``components``: ``vec_id, component`` (from 1, by falling
    variance), ``n`` (vectors fitted on), ``deviation`` (how far the vector is
    from the mean), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the whitened covariance, measured
    over all vectors, is from the identity).  Null and empty vectors, and those
    with a null or non-finite entry, are left out; repeated rows count and
    return as often as they occur.  ``whitened`` is null for a component
    without variance.  Other columns are ignored, and vectors of different
    lengths are an error.
    """
    vectors = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding"))
    model = fit(vectors, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], _WHITENED)
    return vectors.mapInArrow(partial(_whitened, model=model), _WHITENED)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of the ``embeddings`` table."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
