"""Whitening of embeddings: coordinates without correlation and of equal variance.

Entries are read as whole numbers, so that the scatter of all vectors is summed exactly,
whatever the order. Its leading components then come from exact arithmetic as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightlog.llm.exact_spectrum import DIGITS, eigenpairs

#: Steps per unit, and what is added to every entry.
SCALE = 1024
OFFSET = 100_000
COMPONENTS = 8
#: Rows multiplied at once.
BLOCK_ROWS = 8192

WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


class Whitening(NamedTuple):
    """What is needed to whiten vectors: their number, the sum of each of their
    dimensions, and a unit eigenvector (column) and eigenvalue for each component,
    of the scatter matrix times ``n``."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    values: list[float]
    explained: list[float]
    identity_error: float


def whole_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, their vectors as whole numbers without the offset) for each length among
    the vectors of a batch. Rows are left out if the vector is null or empty or has a
    null or non-finite entry."""
    sizes = np.nan_to_num(pc.list_value_length(column).to_numpy(zero_copy_only=False)).astype(np.int64)
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null becomes NaN
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        vectors = entries[starts[rows][:, None] + np.arange(size)]
        usable = np.isfinite(vectors).all(axis=1)
        yield rows[usable], np.floor(vectors[usable] * SCALE).astype(np.int64)


def exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Matrix product of whole numbers: in doubles where every sum is exact, or else slowly."""
    largest = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 2**53:
        return (left.astype(float) @ right.astype(float)).astype(np.int64).astype(object)
    return left.astype(object) @ right.astype(object)


def sum_scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's sums over its vectors of each length: cell (i, j) of the products, with a
    constant 1 as dimension 0, so that row 0 has the number of vectors and plain sums."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, vectors in whole_vectors(batch.column(0)):
            for a in range(0, len(vectors), BLOCK_ROWS):
                block = np.column_stack([np.ones(len(vectors[a : a + BLOCK_ROWS]), np.int64), vectors[a : a + BLOCK_ROWS]])
                totals[block.shape[1]] = totals.get(block.shape[1], 0) + exact_product(block.T, block)
    for size, total in totals.items():
        i, j = np.triu_indices(size)
        cells = pa.array([Decimal(int(c)) for c in total[i, j]], pa.decimal128(38, 0))
        yield pa.record_batch([pa.array([size - 1] * len(i)), pa.array(i), pa.array(j), cells], names=["size", "i", "j", "total"])


def fit_whitening(spark: SparkSession, vectors: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """The leading components of all vectors in the only column of ``vectors``: of those of
    the most frequent length (the greater of equally frequent ones). None without vectors."""
    partial = vectors.mapInArrow(sum_scatter, "size long, i long, j long, total decimal(38,0)")
    cells = partial.groupBy("size", "i", "j").agg(F.sum("total").alias("total"))
    # Bounded by the square of the vectors' length.
    totals = {(c.size, c.i, c.j): int(c.total) for c in cells.collect()}
    if not any(n for (_, i, j), n in totals.items() if i == j == 0):
        return None
    n, size = max((n, size) for (size, i, j), n in totals.items() if i == j == 0)
    moments = np.array([[totals[size, min(i, j), max(i, j)] for j in range(size + 1)] for i in range(size + 1)], object)
    sums = moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    values, found = eigenpairs(spark, scatter, most)
    unit = found.astype(float)
    with localcontext(prec=DIGITS):
        # The covariance of the whitened vectors, from the components as they are applied.
        applied = np.array([[Decimal(c) for c in row] for row in unit.tolist()], object).reshape(unit.shape)
        roots = np.array([v.sqrt() for v in values], object)
        covariance = applied.T @ (scatter * Decimal(1)) @ applied / np.outer(roots, roots) if values else np.zeros((0, 0))
        error = float(np.abs(covariance - np.eye(len(values), dtype=int)).max(initial=0))
        explained = [float(v / int(scatter.trace())) for v in values]
    return Whitening(n, sums.tolist(), unit, [float(v) for v in values], explained, error)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """One row per vector and component of ``vectors`` (an id and a vector)."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, parts = np.array(model.sums, object), len(model.values)
        for batch in batches:
            for rows, found in whole_vectors(batch.column(1)):
                if found.shape[1] != len(sums) or not len(found):
                    continue
                reach = int(np.abs(found).max()) * model.n + max(map(abs, model.sums))
                fits = reach * reach * len(sums) < 2**63
                centred = found * model.n - sums.astype(np.int64) if fits else found.astype(object) * model.n - sums
                deviation = [int(d) if d < 2**63 else None for d in (centred * centred).sum(axis=1).tolist()]
                whitened = centred.astype(float) @ model.vectors / np.sqrt(model.values)
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(np.repeat(rows, parts))),
                        pa.array(np.tile(np.arange(1, parts + 1), len(rows)), pa.int32()),
                        pa.array(np.full(len(rows) * parts, model.n)),
                        pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(len(rows)), parts))),
                        pa.array(whitened.ravel()),
                        pa.array(np.tile(model.explained, len(rows))),
                        pa.array(np.full(len(rows) * parts, model.identity_error)),
                    ],
                    names=[c.split()[0] for c in WHITENED.split(", ")],
                )

    return vectors.mapInArrow(project, WHITENED)


def whiten_embeddings(spark: SparkSession, embeddings: DataFrame) -> DataFrame:
    """Whitened coordinates of all rows of ``embeddings`` (``vec_id``, ``embedding``) along
    the leading components, one row for each.

    Rows are dropped if their vector is null or empty, has a null or non-finite entry, or
    has another length than most. Repeated rows count each time; other columns are
    ignored. There are fewer components where the vectors span fewer dimensions, and none
    if all are equal. ``deviation`` is null where it exceeds a long. An empty table gives
    an empty result.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    model = fit_whitening(spark, vectors.select("embedding"))
    if model is None or not model.values:
        return spark.createDataFrame([], WHITENED)
    return whiten(vectors, model)
