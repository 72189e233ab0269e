"""Whitened embeddings: uncorrelated components of unit variance, from exact covariances.

Vectors become integers, whose sums are exact however many rows there are. Each
task adds up the squares of all centred dimensions and of the sums of every two
of them. As var(a + b) = var(a) + var(b) + 2 cov(a, b), differences of these
variances give every covariance, and only the totals, one number for every two
dimensions, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructType

from tunelens.llm.tables import saved

#: Steps of one unit that an entry is rounded down to, and what is added to keep the integers positive.
STEPS, OFFSET = 1024, 100_000
#: Entries beyond this size don't fit the integers.
MOST = 2.0**50
#: Vectors that a task handles at once.
BLOCK_ROWS = 4096
DECIMAL = pa.decimal128(38, 0)


def _matrix(column: pa.Array) -> np.ndarray:
    """The integers of vectors of one length."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return np.floor(STEPS * values).astype(np.int64) + OFFSET


def _safe(block: np.ndarray, terms: int) -> np.ndarray:
    """``block`` in a type that holds ``terms`` squares of twice its entries: Python's integers where 64 bits could overflow."""
    most = max(1, abs(int(block.max(initial=0))), abs(int(block.min(initial=0))))
    return block if 4 * most * most * terms < 2**63 else block.astype(object)


def _totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Exact sums over all rows of the numbers that ``measure`` gives for a block of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = measure(_matrix(batch.column(0).slice(start, BLOCK_ROWS))).astype(object)
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(map(Decimal, total), DECIMAL)], ["place", "total"])

    sums = vectors.mapInArrow(add, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total"))
    return [int(total) for _, total in sorted(sums.collect())]  # one row for every two dimensions at most


def _column_sums(block: np.ndarray) -> np.ndarray:
    return np.r_[len(block), _safe(block, len(block)).sum(axis=0)]


def _squares(centre: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Sums of squares of every centred dimension, then of every two dimensions' sum, in the order of ``np.triu_indices``."""

    def measure(block: np.ndarray) -> np.ndarray:
        centred = _safe(block - centre, len(block)).T.copy()
        single = (centred * centred).sum(axis=1)
        return np.concatenate([single, *(((centred[i + 1 :] + row) ** 2).sum(axis=1) for i, row in enumerate(centred))])

    return measure


def exact_covariance(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance matrix (divisor n) of the integers of ``vectors``, whose only column has vectors of one length."""
    n, *sums = _totals(vectors, _column_sums)
    size = len(sums)
    # The mean is rounded to stay exact; what the rounding leaves is taken out of each variance.
    centre = np.array([total // n for total in sums], np.int64)
    left = [total - n * int(middle) for total, middle in zip(sums, centre)]
    squares = _totals(vectors, _squares(centre))
    single = [n * square - rest * rest for square, rest in zip(squares, left)]
    covariance = np.diag([value / (n * n) for value in single])
    for i, j, square in zip(*np.triu_indices(size, 1), squares[size:]):
        both = n * square - (left[i] + left[j]) ** 2
        covariance[i, j] = covariance[j, i] = (both - single[i] - single[j]) / (2 * n * n)
    return n, np.array(sums, object), covariance


def _principal(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues that aren't zero, falling, and their unit eigenvectors as columns."""
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:most]
    order = order[values[order] > len(values) * np.finfo(float).eps * max(values[-1], 0)]
    vectors = vectors[:, order]
    # Either sign would do; the largest entry is made positive.
    return values[order], vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), range(len(order))])


def whiten(rows: DataFrame, vector: str = "embedding", components: int = 8) -> DataFrame:
    """``rows`` with the largest whitened ``components`` in place of their vector; rows without a usable one are left out.

    Adds ``n`` (vectors used), ``deviation`` (n² times the squared distance from
    the mean, exact), ``whitened`` (one number per component), ``explained`` (the
    components' shares of all variance) and ``identity_error``, the largest
    difference between the covariance of ``whitened`` and the identity. These
    replace columns of the same name. A vector is usable if it holds finite numbers
    alone, none beyond ``MOST``, and is as long as most are. Components without
    variance are left out, so equal vectors have none.
    """
    usable = F.forall(vector, lambda entry: entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) <= MOST))
    filled = rows.filter((F.size(vector) > 0) & usable)
    lengths = filled.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths.length if lengths else 0
    filled = filled.filter(F.size(vector) == length)
    if lengths:
        n, sums, covariance = exact_covariance(filled.select(F.col(vector).cast("array<double>")))
        values, vectors = _principal(covariance, components)
        scaled, explained = vectors / np.sqrt(values), (values / np.trace(covariance)).tolist() if len(values) else []
    else:
        n, sums, scaled, explained = 0, np.zeros(0, object), np.zeros((0, 0)), []

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                block = _matrix(part.column(-1))
                wide = n * max(1, abs(int(block.max(initial=0))), abs(int(block.min(initial=0)))) >= 2**62
                apart = n * (block.astype(object) if wide else block) - (sums if wide else sums.astype(np.int64))
                deviation = (_safe(apart, length) if not wide else apart) ** 2
                new = (apart.astype(np.float64) / n) @ scaled
                yield pa.record_batch(
                    [
                        *part.columns[:-1],
                        pa.array([Decimal(int(total)) for total in deviation.sum(axis=1)], DECIMAL),
                        pa.array(list(new), pa.list_(pa.float64())),
                    ],
                    [*part.schema.names[:-1], "deviation", "whitened"],
                )

    replaced = [vector, "n", "deviation", "whitened", "explained", "identity_error"]
    kept = filled.select(*(name for name in rows.columns if name not in replaced), F.col(vector).cast("array<double>").alias(vector))
    schema = StructType(kept.schema.fields[:-1]).add("deviation", DecimalType(38)).add("whitened", ArrayType(DoubleType()))
    result = saved(kept.mapInArrow(project, schema), "whitened")
    places = range(len(explained))
    errors = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - int(i == j)) for i in places for j in places[i:]]
    error = result.agg(F.array_max(F.array(*errors))).first()[0] if errors else None
    return result.select(
        "*", F.lit(n).cast("long").alias("n"), F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).cast("double").alias("identity_error")
    )
