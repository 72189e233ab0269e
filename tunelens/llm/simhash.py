"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints at most ``bits`` apart are linked. Cut into ``bits + 2`` blocks,
two such fingerprints agree in at least two blocks, so each distinct
fingerprint is dealt to one shard for every pair of blocks. A task builds the
BK-trees of its shards (children keyed by Hamming distance to their parent),
looks every fingerprint up along the edges that the triangle inequality leaves
open, and returns one link per fingerprint to its group inside the shard, never
all pairs. Shards above ``SHARD_ROWS`` are split into chunks, and every two
chunks meet in a shard of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.llm.components import connected_components
from tunelens.llm.tables import saved, without

SHINGLE = 3
BITS = 2
#: Fingerprints in a chunk; a task holds the trees of two chunks, about 300 bytes a fingerprint.
SHARD_ROWS = 20_000
#: Fingerprints looked up at once.
LOOKUP_ROWS = 2_000


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit fingerprint: each bit is set if it is in over half the hashes of the word shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64)
    # Every byte of a word counts one bit; 255 hashes fill a byte.
    starts, ones = np.arange(0, len(hashes), 255), np.uint64(0x0101010101010101)
    result = 0
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & ones, starts)
        counts = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        result |= sum(1 << (8 * byte + bit) for byte in np.flatnonzero(2 * counts > len(hashes)).tolist())
    return result


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Rows (doc_id, fingerprint as a signed long), one per row of ``docs``; without words it is 0."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(text.as_py(), shingle) for text in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(read, "doc_id long, fingerprint long")


class BKForest:
    """BK-trees over ``values``, one for each run of equal ``groups``; values are distinct within a group."""

    def __init__(self, values: np.ndarray, groups: np.ndarray):
        self.values = values
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        self.roots = np.repeat(starts, np.diff(np.r_[starts, len(values)]))
        self.children = np.full(len(values) * 65, -1, np.int32)
        parent = self.roots.copy()
        waiting = np.flatnonzero(parent != np.arange(len(values)))
        while len(waiting):
            slots = parent[waiting] * 65 + np.bitwise_count(values[waiting] ^ values[parent[waiting]])
            taken, first = np.unique(slots, return_index=True)
            self.children[taken] = waiting[first]
            parent[waiting] = self.children[slots]
            waiting = waiting[parent[waiting] != waiting]

    def within(self, queries: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, node) of positions in one group whose values differ in at most ``bits`` bits."""
        found, nodes = [], self.roots[queries]
        while len(nodes):
            apart = np.bitwise_count(self.values[queries] ^ self.values[nodes]).astype(np.int64)
            near = apart <= bits
            found.append((queries[near], nodes[near]))
            edges = apart[:, None] + np.arange(-bits, bits + 1)
            below = self.children[nodes[:, None] * 65 + edges.clip(0, 64)]
            row, column = np.nonzero((below >= 0) & (edges >= 0) & (edges <= 64))
            queries, nodes = queries[row], below[row, column].astype(np.int64)
        return tuple(np.concatenate(side) for side in zip(*found))


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` (position of each group's first member) after joining the groups of ``a`` and ``b`` pairwise."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if (low == high).all():
            return label
        np.minimum.at(label, high, low)
        while (label != label[label]).any():
            label = label[label]


def _shard_links(groups: np.ndarray, values: np.ndarray, nodes: np.ndarray, bits: int) -> pa.RecordBatch:
    forest, label = BKForest(values, groups), np.arange(len(values))
    for start in range(0, len(values), LOOKUP_ROWS):
        label = _joined(label, *forest.within(np.arange(start, min(start + LOOKUP_ROWS, len(values))), bits))
    linked = label != np.arange(len(values))
    return pa.record_batch([nodes[linked], nodes[label[linked]]], ["a", "b"])


def _shards(bits: int) -> Column:
    """A shard key for every two of ``bits + 2`` blocks of the fingerprint."""
    width = -(-64 // (bits + 2))
    block = lambda i: F.shiftrightunsigned("fingerprint", i * width).bitwiseAND((1 << width) - 1)
    return F.array(*[F.xxhash64(F.lit(i), F.lit(j), block(i), block(j)) for i, j in combinations(range(bits + 2), 2)])


def links(nodes: DataFrame, bits: int = BITS) -> DataFrame:
    """Edges (a, b) that connect all ``nodes`` (node, distinct fingerprint) at most ``bits`` apart, directly or in steps."""
    dealt = nodes.withColumn("shard", F.explode(_shards(bits)))
    shared = saved(dealt.groupBy("shard").count().filter("count > 1"), "shards")
    chunks = F.ceil(F.col("count") / SHARD_ROWS).cast("int")
    own, other = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int"), F.col("other")
    split = (
        dealt.join(shared, "shard").withColumn("chunks", chunks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select(F.xxhash64("shard", F.least("own", other), F.greatest("own", other)).alias("shard"), "fingerprint", "node")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shards arrive one after the other; the last of a batch may go on in the next."""
        rest = [np.empty(0, np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate([old, new.to_numpy(zero_copy_only=False)]) for old, new in zip(rest, batch.columns)]
            whole = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0
            if whole:
                yield _shard_links(rows[0][:whole], rows[1][:whole].view(np.uint64), rows[2][:whole], bits)
            rest = [column[whole:] for column in rows]
        if len(rest[0]):
            yield _shard_links(rest[0], rest[1].view(np.uint64), rest[2], bits)

    return split.repartition("shard").sortWithinPartitions("shard").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, bits: int = BITS) -> DataFrame:
    """Group documents whose fingerprints are linked directly or through others.

    Returns per row of ``docs`` (doc_id, text, ...): ``doc_id``, ``fingerprint``
    (16 hex digits) and ``component_id``, the smallest doc_id of its group.
    Null and empty texts have fingerprint zero and are linked like any other;
    rows with a null doc_id get the group of their fingerprint but never name one.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).filter("node is not null")
    distinct = saved(distinct, "distinct-fingerprints")
    component = connected_components(links(distinct, bits))
    groups = distinct.join(component, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    # Written first: the last join can then split a fingerprint that very many copies share.
    return prints.join(saved(groups, "fingerprint-groups"), "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, bits: int = BITS) -> DataFrame:
    """The rows of ``docs``, with all their columns, that have the smallest doc_id of their group."""
    return without(docs, near_duplicates(docs, shingle, bits).filter("doc_id <> component_id"))
