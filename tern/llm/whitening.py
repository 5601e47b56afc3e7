"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Vectors are put on an integer grid first, so that counts, sums and centred
entries are exact and the result does not depend on how rows are dealt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tern.llm.tables import stored

#: Steps of the grid in one unit, and what keeps its values positive.
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000
#: A pass over the vectors runs in so many tasks at most, which bounds what their sums take on the driver.
_MOST_TASKS = 4096
#: Lengths below this share of the largest one count as zero.
_NOTHING = 1e-10
#: Components whose deviation is below this share of the first one's are left out: dividing by it would only scale up rounding.
_LEAST_DEVIATION = 1e-6


@dataclass(frozen=True)
class Whitening:
    """Mean, components and deviations of the distinct grid vectors."""

    n: int
    sums: np.ndarray  # of the grid vectors, for each dimension
    components: np.ndarray  # one column for each component, the one with the largest deviation first
    deviations: np.ndarray
    explained: np.ndarray  # each component's share of the total variance
    identity_error: float = 0.0  # of the covariance of the whitened vectors, at most


def finite(vector: Column | str) -> Column:
    """True for a vector without null, infinite or undefined entries."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce(F.forall(vector, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf"))), F.lit(False))


def on_grid(embeddings: DataFrame) -> DataFrame:
    """``vec_id, x`` for the rows of ``embeddings`` with a finite ``embedding``; ``x`` holds whole numbers."""
    entries = F.transform("embedding", lambda e: F.floor(e.cast("double") * GRID_STEPS).cast("long") + GRID_ORIGIN)
    return embeddings.where(finite("embedding")).select("vec_id", entries.alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a batch as rows; vectors of different lengths raise ``ValueError``."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(vectors: DataFrame, of_rows: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """``of_rows`` of all vectors, added up; each of at most ``_MOST_TASKS`` tasks sends one short row to the driver."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of_rows(_matrix(batch["x"])) for batch in batches if len(batch))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["total"])

    parts = vectors.select("x").coalesce(_MOST_TASKS).mapInArrow(partial, f"total array<{kind}>").collect()
    return np.sum([row[0] for row in parts], axis=0)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x - sums / n``, subtracted in whole numbers before the one division."""
    return (n * x - sums) / n


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (as columns) and singular values of a matrix X with ``width`` columns, largest first.

    ``product(w)`` returns the squared length of Xw followed by the entries of
    Xᵀ(Xw).  Each left vector of the bidiagonalisation is X times some short
    vector, so only short vectors are kept here.  Both sides are orthogonalised against
    all earlier vectors.  A direction that ends early is followed by a fresh one,
    which also finds every component of a repeated singular value.
    """
    random = np.random.default_rng(0)
    right = np.zeros((width, width))  # v_k as columns
    left, back = np.zeros((width, width)), np.zeros((width, width))  # u_k = X left_k, and Xᵀ u_k
    diagonal, above = np.zeros(width), np.zeros(width)
    following, largest = None, 0.0
    for k in range(width):
        if following is None:
            following = random.standard_normal(width)
            for _ in range(3):
                following -= right[:, :k] @ (right[:, :k].T @ following)
                following /= np.linalg.norm(following)
        right[:, k] = v = following
        w = v.copy()
        for _ in range(2):
            w -= left[:, :k] @ (back[:, :k].T @ w)
        squared, *image = product(w)
        diagonal[k] = np.sqrt(max(squared, 0.0))
        largest, following = max(largest, diagonal[k]), None
        if diagonal[k] <= _NOTHING * largest or largest == 0:
            diagonal[k] = 0.0
            continue
        left[:, k], back[:, k] = w / diagonal[k], np.array(image) / diagonal[k]
        rest = back[:, k].copy()
        for _ in range(2):
            rest -= right[:, : k + 1] @ (right[:, : k + 1].T @ rest)
        length = np.linalg.norm(rest)
        if k + 1 < width and length > _NOTHING * largest:
            above[k], following = length, rest / length
    _, values, rows = np.linalg.svd(np.diag(diagonal) + np.diag(above[:-1], 1))
    return right @ rows.T, values


def fit(grid: DataFrame, components: int) -> Whitening | None:
    """Up to ``components`` components of the distinct vectors ``x``; None without any variance.

    Every pass multiplies the centred rows by a short vector and the result by
    the rows again.  There are as many passes as dimensions.
    """
    distinct = stored(grid.select("x").distinct(), "distinct-vectors")
    first = distinct.select(F.size("x")).first()
    if first is None or first[0] == 0:
        return None
    width = first[0]
    n, *sums = _summed(distinct, lambda x: np.append(len(x), x.sum(axis=0)), "long").tolist()
    sums = np.array(sums, np.int64)

    def product(w: np.ndarray) -> np.ndarray:
        def both(x: np.ndarray) -> np.ndarray:
            rows = centred(x, n, sums)
            image = rows @ w
            return np.append(image @ image, image @ rows)

        return _summed(distinct, both)

    directions, values = bidiagonalise(product, width)
    kept = min(components, int((values > _LEAST_DEVIATION * values[0]).sum()))
    if kept == 0:
        return None
    shares = values**2 / (values**2).sum()
    model = Whitening(n, sums, directions[:, :kept], values[:kept] / np.sqrt(n), shares[:kept])
    return replace(model, identity_error=identity_error(distinct, model))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    scaled = model.components / model.deviations

    def squares(x: np.ndarray) -> np.ndarray:
        white = centred(x, model.n, model.sums) @ scaled
        return (white.T @ white).ravel()

    kept = len(model.deviations)
    covariance = _summed(distinct, squares).reshape(kept, kept) / model.n
    return float(np.abs(covariance - np.eye(kept)).max())


def whiten(grid: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened`` for every row of ``grid``.

    ``deviation`` is the exact squared distance of ``n * x`` from the sums, NULL
    where a long cannot hold it; ``whitened`` has one entry for each component.
    """
    n, sums, scaled = model.n, model.sums, model.components / model.deviations

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            away = n * _matrix(batch["x"]) - sums
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            white = (away / n) @ scaled
            ends = np.arange(0, white.size + 1, white.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array((away**2).sum(axis=1), mask=~fits), pa.ListArray.from_arrays(ends, white.ravel())],
                ["vec_id", "deviation", "whitened"],
            )

    return grid.mapInArrow(project, "vec_id long, deviation long, whitened array<double>")


def whitened_components(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """One row for each vector and component, with the figures of the component and of the fit.

    Rows whose ``embedding`` is null or holds null or non-finite entries are
    left out.  Equal vectors count once in the fit, and each of their rows gets its result.
    Components without variance are left out, so an empty table, or one whose
    vectors are all equal, gives no rows.  Other columns are ignored.
    """
    grid = stored(on_grid(embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")), "grid-vectors")
    model = fit(grid, components)
    if model is None:
        return embeddings.sparkSession.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    rows = whiten(grid, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(explained, F.col("place") + 1).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
