"""Whitening of embeddings: turns them onto the axes of their covariance and gives each axis unit variance.

The covariance is summed over the distinct vectors, centred first.  Its eigenvectors come from spectral
divide and conquer: the polar factor of the covariance less a shift tells the directions of larger
variance from the others, and each of the two subspaces is split again until it is a line.  The polar
factor is found by QDWH, dynamically weighted Halley steps that only need QR factorisations.  These
matrices have the width of a vector, whatever the number of rows, and are sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.session import stage

EPS = np.finfo(float).eps
ROWS = 4096


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvectors with eigenvalues of 1 and -1."""
    size = np.linalg.norm(a)
    x, low, unit = a / size, EPS, np.eye(len(a))
    for _ in range(30):
        # weights of the Halley step that is best for singular values between low and 1
        d = np.cbrt(4 * (1 - low**2) / low**4)
        wa = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        wb = (wa - 1)**2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, unit]))
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * (q[:len(a)] @ q[len(a):].T)
        new = (new + new.T) / 2
        low = min(low * (wa + wb * low**2) / (1 + wc * low**2), 1.0)
        moved, x = np.linalg.norm(new - x), new
        if moved < 10 * EPS * len(a) and 1 - low < 10 * EPS:
            break
    return x


def _split(a: np.ndarray, noise: float, rng: np.random.Generator) -> tuple[np.ndarray, int] | None:
    """A basis whose first columns span the eigenvectors above some shift, and their number; None if all are equal."""
    width = len(a)
    spread = a - np.eye(width) * np.trace(a) / width
    if np.linalg.norm(spread) <= noise:
        return None
    # the mean and what is next to it lie strictly between the smallest and the largest eigenvalue; the
    # median splits more evenly.  A shift that is an eigenvalue itself separates nothing
    mean, step = np.trace(a) / width, np.linalg.norm(spread) / width**1.5
    for shift in (np.median(np.diag(a)), mean, mean + step / 2, mean - step / 2):
        moved = a - np.eye(width) * shift
        if np.linalg.norm(moved) <= noise:
            continue
        projector = (polar_factor(moved) + np.eye(width)) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < width:
            continue
        basis = rng.standard_normal((width, rank))
        for _ in range(3):
            basis = np.linalg.qr(projector @ basis)[0]
        basis = np.linalg.qr(basis, mode="complete")[0]
        if np.linalg.norm(basis[:, rank:].T @ a @ basis[:, :rank]) <= 100 * noise:
            return basis, rank
    return None


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and their unit eigenvectors as columns.

    Each eigenvector's entry of largest size is positive.
    """
    rng = np.random.default_rng(0)
    noise = EPS * len(covariance) * np.linalg.norm(covariance)
    axes, open_parts = [], [np.eye(len(covariance))]
    while open_parts:
        basis = open_parts.pop()
        found = _split(basis.T @ covariance @ basis, noise, rng) if basis.shape[1] > 1 else None
        if found is None:
            axes.append(basis)
        else:
            turned, rank = found
            open_parts += [basis @ turned[:, rank:], basis @ turned[:, :rank]]
    vectors = np.hstack(axes)
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    return values, vectors * np.where(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))] < 0, -1.0, 1.0)


def usable(vector: F.Column) -> F.Column:
    """Whether a vector has entries, none of them null or non-finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def _matrices(frames: Iterator[pd.DataFrame], column: str) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Parts of at most ROWS rows, each with its vectors as a matrix."""
    for frame in frames:
        for at in range(0, len(frame), ROWS):
            part = frame.iloc[at:at + ROWS]
            yield part, np.stack(part[column].to_numpy()).astype(float)


def _summed(vectors: DataFrame, width: int, terms) -> np.ndarray:
    """Sum over all rows of ``terms(matrix)``, a matrix of ``width`` columns; only its entries reach the driver."""
    def partial(frames):
        total = None
        for _, matrix in _matrices(frames, "vector"):
            total = terms(matrix) if total is None else total + terms(matrix)
        if total is not None:
            yield pd.DataFrame({"at": np.arange(total.size), "amount": total.ravel()})

    sums = vectors.mapInPandas(partial, "at int, amount double").groupBy("at").agg(F.sum("amount").alias("amount"))
    found = sums.toPandas().sort_values("at")
    return found.amount.to_numpy().reshape(-1, width)


class Whitening(NamedTuple):
    """A fitted whitening: ``count`` distinct vectors around ``centre + offsets / count``.

    ``centre`` holds whole numbers near the mean and ``offsets`` the sums of the distances to it, which are
    exact for vectors of whole numbers.  ``axes`` has a unit column for each component, ``variances`` and
    ``explained`` (shares of the whole variance) belong to them, and ``identity_error`` is the largest
    difference between the covariance of the whitened vectors and the identity.
    """

    count: int
    centre: np.ndarray
    offsets: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, matrix: np.ndarray) -> np.ndarray:
        """Whitened rows of a matrix of vectors."""
        return ((matrix - self.centre) - self.offsets / self.count) @ (self.axes / np.sqrt(self.variances))

    def transform(self, vectors: DataFrame, vector_col: str, out: str = "whitened") -> DataFrame:
        """Adds ``out``, an array with a value for each component; null where the vector has another width,
        null or non-finite entries."""
        @F.pandas_udf("array<double>")
        def whiten(column: pd.Series) -> pd.Series:
            done = pd.Series([None] * len(column), index=column.index, dtype=object)
            for part, matrix in _matrices([column.dropna().to_frame("vector")], "vector"):
                done.loc[part.index] = list(self.project(matrix))
            return done

        vector = F.col(vector_col).cast("array<double>")
        fits = usable(vector) & (F.size(vector) == len(self.centre))
        return vectors.withColumn(out, whiten(F.when(fits, vector)))


def fit_whitening(vectors: DataFrame, vector_col: str, components: int) -> Whitening | None:
    """Fits at most ``components`` components to the distinct vectors; None if there are none or all are equal.

    Vectors with null or non-finite entries are left out, and so are those that have not the commonest
    width (of equally common ones, the largest).  Components without variance are left out too: nothing
    can give them unit variance.
    """
    vector = F.col(vector_col).cast("array<double>")
    distinct = stage(vectors.select(vector.alias("vector")).where(usable(F.col("vector"))).distinct(), "whitening")
    widths = distinct.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width"))
    common = widths.first()
    if common is None:
        return None
    width, n = common
    distinct = distinct.where(F.size("vector") == width)
    rough = _summed(distinct, width, lambda m: m.sum(axis=0, keepdims=True))[0]
    centre = np.rint(rough / n)
    offsets = _summed(distinct, width, lambda m: (m - centre).sum(axis=0, keepdims=True))[0]
    mean = offsets / n
    covariance = _summed(distinct, width, lambda m: (m - centre - mean).T @ (m - centre - mean)) / n
    covariance = (covariance + covariance.T) / 2
    values, axes = principal_axes(covariance) if covariance.any() else (np.zeros(0), np.zeros((width, 0)))
    kept = min(components, int((values > EPS * width * np.trace(covariance)).sum()))
    if not kept:
        return None
    fitted = Whitening(n, centre, offsets, axes[:, :kept], values[:kept], values[:kept] / np.trace(covariance))
    middle = _summed(distinct, kept, lambda m: fitted.project(m).sum(axis=0, keepdims=True)) / n
    spread = _summed(distinct, kept, lambda m: (fitted.project(m) - middle).T @ (fitted.project(m) - middle)) / n
    return fitted._replace(identity_error=float(np.abs(spread - np.eye(kept)).max()))
