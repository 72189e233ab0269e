"""Length-limited canonical Huffman codes over arrays of token ids."""

from __future__ import annotations

import numpy as np

#: Longest code in bits; decoding uses a table of 2 ** LIMIT entries.
LIMIT = 18
#: Ids between two checkpoints, and ids packed at once.
BLOCK, SLICE = 1024, 1 << 18


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Bits per id (0 for unused ids) of the best code without codes over ``limit``, by package-merge."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids don't fit codes of {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights, packages, levels = counts[order].astype(np.int64), np.empty(0, np.int64), []
    for _ in range(limit):
        merged = np.concatenate([weights, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank >= len(order))
        packages = merged[rank][: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(order) - 2
    for is_package in reversed(levels):
        packed = int(is_package[:take].sum())
        lengths[order[: take - packed]] += 1
        take = 2 * packed
    return lengths


def _canonical_order(lengths: np.ndarray) -> np.ndarray:
    used = np.flatnonzero(lengths)
    return used[np.argsort(lengths[used], kind="stable")]


class Encoder:
    """Packs ids into 32-bit words, first bit highest."""

    def __init__(self, lengths: np.ndarray):
        order, self.lengths = _canonical_order(lengths), lengths.astype(np.int64)
        shares = 1 << (LIMIT - self.lengths[order])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = (np.cumsum(shares) - shares) >> (LIMIT - self.lengths[order])

    def pack(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words, and the bit offset of every ``BLOCK``-th id."""
        counts = np.bincount(ids, minlength=len(self.lengths))
        words, checkpoints, bits = np.zeros((int(counts @ self.lengths) >> 5) + 2, np.uint32), [np.empty(0, np.int64)], 0
        for first in range(0, len(ids), SLICE):
            part = ids[first : first + SLICE]
            lengths = self.lengths[part]
            ends = np.cumsum(lengths) + bits
            starts = ends - lengths
            window = self.codes[part] << (64 - (starts & 31) - lengths).astype(np.uint64)
            place, size = (starts >> 5) - (bits >> 5), (int(ends[-1]) >> 5) - (bits >> 5) + 2
            # Codes don't overlap, so sums of up to 32 bits, exact in doubles, put them together.
            sums = np.bincount(place, window >> np.uint64(32), size) + np.bincount(place + 1, window & np.uint64(0xFFFFFFFF), size)
            at = bits >> 5
            words[at : at + size] += sums.astype(np.uint32)[: len(words) - at]
            checkpoints.append(starts[::BLOCK])
            bits = int(ends[-1])
        return words if len(ids) else words[:0], np.concatenate(checkpoints)


class Decoder:
    """Decodes all blocks side by side, one id of each at a time, by table lookup."""

    def __init__(self, lengths: np.ndarray):
        order = _canonical_order(lengths)
        shares = 1 << (LIMIT - lengths[order].astype(np.int64))
        self.ids = np.zeros(1 << LIMIT, np.uint32)
        self.steps = np.ones(1 << LIMIT, np.int64)
        self.ids[: shares.sum()] = np.repeat(order, shares)
        self.steps[: shares.sum()] = np.repeat(lengths[order], shares)

    def unpack(self, words: np.ndarray, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids whose blocks start at ``checkpoints``."""
        if not count:
            return np.empty(0, np.uint32)
        padded = np.r_[words, np.zeros(2, np.uint32)].astype(np.uint64)
        pairs = padded[:-1] << np.uint64(32) | padded[1:]
        found, at, last = np.empty((BLOCK, len(checkpoints)), np.uint32), checkpoints.astype(np.int64), len(pairs) - 1
        for row in found:
            bits = pairs[np.minimum(at >> 5, last)] >> (64 - LIMIT - (at & 31)).astype(np.uint64)
            code = (bits & np.uint64((1 << LIMIT) - 1)).astype(np.int64)
            row[:] = self.ids[code]
            at = at + self.steps[code]
        return found.T.reshape(-1)[:count]
