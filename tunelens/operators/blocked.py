"""Exact top-k by inner product between two tables of vectors, in packed blocks.

Scoring every listener against every track (or listener) is inherently
all-pairs work. Each side is packed: one row holds the ids and vectors of a
whole block. A left block is sent to one task, which receives a copy of every
right block of its group, multiplies them in slices as float64 matrices and
keeps only the ``k`` best right ids per left id. Right vectors are taken from
the longest down: as no score exceeds the product of two lengths, a slice is
skipped for all left ids whose ``k`` scores it can't beat. Memory per task is
bounded by the block sizes whatever the table sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.operators.topk import rank_within

#: Most vectors in a block.
BLOCK_ROWS = 32_768
#: Left vectors and pairs that are worth a task of their own: comparing fewer costs too little beside copying the right side.
TASK_ROWS, TASK_PAIRS = 4096, 1 << 27
#: Left and right vectors multiplied at once.
LEFT_SLICE, RIGHT_SLICE = 1024, 2048
RESULT = "_lid long, rank int, _rid long, score double"


class BlockSearch:
    """The ``k`` best right ids for every vector of one left block, kept while right blocks come by."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, normalize: bool, out: tuple[np.ndarray, np.ndarray]):
        self.k, self.normalize = k, normalize
        self.ids, (self.vectors, self.lengths) = ids, self._scaled(vectors)
        self.out_rows, self.out_ids = out
        # Flat results sorted by row, then from the best score down.
        self.rows, self.found, self.scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        #: Score that a new one must reach, by row.
        self.least = np.full(len(ids), -np.inf)
        #: Pairs compared so far.
        self.compared = 0

    def _scaled(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        if not self.normalize:
            return vectors, lengths
        some = lengths > 0
        return vectors / np.where(some, lengths, 1)[:, None], some.astype(float)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare all left vectors with a right block."""
        vectors, lengths = self._scaled(vectors)
        order = np.lexsort([ids, -lengths])
        if self.normalize:
            order = order[: int(lengths.sum())]  # without zero vectors
        ids, vectors, lengths = ids[order], vectors[order], lengths[order]
        by_id = np.argsort(ids)
        place = np.searchsorted(ids, self.out_ids, sorter=by_id)
        known = place < len(ids)
        known[known] = ids[by_id[place[known]]] == self.out_ids[known]
        out_rows, out_columns = self.out_rows[known], by_id[place[known]]
        for first in range(0, len(ids), RIGHT_SLICE):
            part = slice(first, first + RIGHT_SLICE)
            # Rounding may lift a product slightly above the lengths' product.
            left = np.flatnonzero((self.lengths * lengths[first] * (1 + 1e-9) >= self.least) & ((self.lengths > 0) | (not self.normalize)))
            if not len(left):
                return
            here = (out_columns >= first) & (out_columns < first + RIGHT_SLICE)
            barred = out_rows[here], out_columns[here] - first
            hits = [self._better(left[at : at + LEFT_SLICE], ids[part], vectors[part], barred) for at in range(0, len(left), LEFT_SLICE)]
            self._keep(*map(np.concatenate, zip(*hits)))

    def _better(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, barred: tuple) -> tuple:
        """Rows, right ids and scores that may be among the best."""
        scores = self.vectors[rows] @ vectors.T
        self.compared += scores.size
        place = np.searchsorted(rows, barred[0])
        here = place < len(rows)
        here[here] = rows[place[here]] == barred[0][here]
        scores[place[here], barred[1][here]] = -np.inf
        least = self.least[rows]
        if len(ids) > self.k and np.isinf(least).any():
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        return rows[row], ids[column], scores[row, column]

    def _keep(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if not len(rows):
            return
        rows, ids, scores = np.r_[self.rows, rows], np.r_[self.found, ids], np.r_[self.scores, scores]
        order = np.lexsort([ids, -scores, rows])
        rank = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
        order, rank = order[rank < self.k], rank[rank < self.k]
        self.rows, self.found, self.scores = rows[order], ids[order], scores[order]
        last = rank == self.k - 1
        self.least[self.rows[last]] = self.scores[last]

    def result(self) -> pa.RecordBatch:
        rank = np.arange(len(self.rows)) - np.searchsorted(self.rows, self.rows) + 1
        columns = [self.ids[self.rows], rank.astype(np.int32), self.found, self.scores]
        return pa.record_batch([pa.array(column) for column in columns], ["_lid", "rank", "_rid", "score"])


def _search(k: int, normalize: bool, exclude_self: bool):
    """A mapInArrow function over packed blocks: each left block (``_right`` false) comes before its right blocks."""

    def numbers(values: pa.Array) -> np.ndarray:
        return values.flatten().to_numpy(zero_copy_only=False)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, block = None, None
        for batch in batches:
            is_right, all_ids, all_vectors, all_out = (batch.column(name) for name in ("_right", "_ids", "_vectors", "_out"))
            for at, key in enumerate(zip(batch.column("_g").to_pylist(), batch.column("_b").to_pylist())):
                ids = numbers(all_ids.slice(at, 1)).astype(np.int64)
                vectors = numbers(all_vectors.slice(at, 1)).astype(np.float64).reshape(len(ids), -1)
                if is_right[at].as_py():
                    if key == block:  # else chance left the left block without rows
                        current.add(ids, vectors)
                    continue
                if current is not None:
                    yield current.result()
                lists = all_out.slice(at, 1).flatten()
                out_ids = numbers(lists).astype(np.int64)
                out_rows = np.repeat(np.arange(len(ids)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)) if len(out_ids) else out_ids
                if exclude_self:
                    out_rows, out_ids = np.r_[out_rows, np.arange(len(ids))], np.r_[out_ids, ids]
                block, current = key, BlockSearch(ids, vectors, k, normalize, (out_rows, out_ids))
        if current is not None:
            yield current.result()

    return search


def top_k_inner_product(
    left: DataFrame,
    right: DataFrame,
    k: int,
    left_id: str,
    right_id: str,
    vector_col: str = "features",
    group_col: str | None = None,
    normalize: bool = False,
    exclude_self: bool = False,
    excluded: DataFrame | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """For each left id, the ``k`` right ids with the largest dot product.

    Ties go to the smaller right id. With ``normalize`` both sides are scaled to
    unit length first (zero vectors are dropped), so the score is the cosine.
    With ``group_col`` only rows of the same group meet; a left id may be in
    several and then has the best of all. ``excluded`` holds (left_id, right_id)
    pairs that must not be returned; they travel with the left vector. Returns
    (left_id, rank, right_id, score).
    """
    group = F.col(group_col).cast("long") if group_col else F.lit(0).cast("long")
    lhs = left.select(group.alias("_g"), F.col(left_id).cast("long").alias("_id"), F.col(vector_col).alias("_v"))
    rhs = right.select(group.alias("_g"), F.col(right_id).cast("long").alias("_id"), F.col(vector_col).alias("_v"))
    no_ids = F.lit(None).cast("array<long>")
    if excluded is None:
        lhs = lhs.withColumn("_out", no_ids)
    else:
        out = excluded.groupBy(F.col(left_id).cast("long").alias("_id")).agg(F.collect_set(F.col(right_id).cast("long")).alias("_out"))
        lhs = lhs.join(out, "_id", "left")
    # Block counts per group: one small row per group, broadcast to both sides.
    tasks = 2 * left.sparkSession.sparkContext.defaultParallelism
    wanted = F.least(F.lit(tasks), F.ceil(F.col("_cl") / TASK_ROWS), F.ceil(F.col("_cl") * F.col("_cr") / TASK_PAIRS))
    sizes = lhs.groupBy("_g").agg(F.count("*").alias("_cl")).join(rhs.groupBy("_g").agg(F.count("*").alias("_cr")), "_g").select(
        "_g", F.greatest(F.ceil(F.col("_cl") / block_rows), wanted).cast("int").alias("_nl"), F.ceil(F.col("_cr") / block_rows).cast("int").alias("_nr")
    )

    def packed(rows: DataFrame, blocks: str) -> DataFrame:
        """One row per block with the ids, the vectors end to end, and the ids left out for each."""
        placed = rows.join(F.broadcast(sizes), "_g").withColumn("_b", F.pmod(F.xxhash64("_id"), F.col(blocks)).cast("int"))
        whole = placed.groupBy("_g", "_b", "_nl").agg(F.collect_list(F.struct("_id", "_v", "_out")).alias("_x"))
        return whole.select("_g", "_b", "_nl", F.col("_x._id").alias("_ids"), F.flatten("_x._v").alias("_vectors"), F.col("_x._out").alias("_out"))

    lefts = packed(lhs, "_nl").withColumn("_right", F.lit(False))
    rights = packed(rhs.withColumn("_out", no_ids), "_nr").withColumn("_right", F.lit(True))
    copies = rights.withColumn("_b", F.explode(F.sequence(F.lit(0), F.col("_nl") - 1)))
    met = lefts.unionByName(copies).repartition(tasks, "_g", "_b").sortWithinPartitions("_g", "_b", "_right")
    found = met.select("_g", "_b", "_right", "_ids", "_vectors", "_out").mapInArrow(_search(k, normalize, exclude_self), RESULT)
    if group_col:
        found = rank_within(found.drop("rank"), ["_lid"], [F.col("score").desc(), F.col("_rid").asc()], k)
    return found.select(F.col("_lid").alias(left_id), F.col("rank").cast("int").alias("rank"), F.col("_rid").alias(right_id), "score")
