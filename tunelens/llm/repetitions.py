"""Word sequences that repeat back to back in a text, such as looping output or a pasted chorus.

Two equal stretches of words form a maximal pair if neither side can be
extended. If they start no further apart than they are long, they are one
periodic run, whose period is their distance: nothing has to be extended or
verified afterwards. Pairs come from the tree of intervals of common prefixes
over the sorted suffixes, built bottom-up. Each interval keeps its places in
lists by the word on their left, so that only pairs with different left words
are looked at, and merges the smaller side of two into the larger.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest words of a run; it also holds its period at least twice.
LEAST_WORDS = 12
#: Bytes of text examined at once; a longer text is examined alone.
SLICE_BYTES = 1 << 20
RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _recurring(codes: np.ndarray, size: int) -> np.ndarray:
    """Places whose next ``size`` words may recur elsewhere, by a hash; none that do are missed."""
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    count = len(codes) - size + 1
    if count < 2:
        return np.empty(0, np.int64)
    hashes = np.zeros(count, np.uint64)
    for at in range(size):
        hashes = hashes * np.uint64(0xBF58476D1CE4E5B9) + mixed[at : at + count]
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    return order[np.r_[same, False] | np.r_[False, same]]


def _sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of their suffixes, and how many words each shares with the one before; the last word is unique."""
    ranks, step, top = [np.unique(codes, return_inverse=True)[1]], 1, len(codes)
    while ranks[-1].max() < top - 1:
        follower = np.zeros(top, np.int64)
        follower[:-step] = ranks[-1][step:] + 1
        ranks.append(np.unique(ranks[-1] * (top + 1) + follower, return_inverse=True)[1])
        step *= 2
    order = np.argsort(ranks[-1])
    shared = np.zeros(top - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        same = ranks[level][order[:-1] + shared] == ranks[level][order[1:] + shared]
        shared[same] += 1 << level
    return order, np.r_[0, shared]


def _merged(a: tuple, b: tuple, length: int, left: list, pairs: list) -> tuple:
    """Join the places of two branches that share ``length`` words, noting their maximal pairs at most that far apart."""
    small, large = (a, b) if len(a[0]) < len(b[0]) else (b, a)
    places, by_left = large
    for i in small[0]:
        word, first, last = left[i], bisect_left(places, i - length), bisect_right(places, i + length)
        if last - first <= len(by_left):
            near = [j for j in places[first:last] if left[j] != word]
        else:
            near = [j for other, own in by_left.items() if other != word for j in own[bisect_left(own, i - length) : bisect_right(own, i + length)]]
        pairs.extend((min(i, j), abs(i - j), length) for j in near)
    for i in small[0]:
        insort(places, i)
        insort(by_left.setdefault(left[i], []), i)
    return large


def _close_pairs(places: list, shared: list, left: list) -> list[tuple[int, int, int]]:
    """Maximal pairs (start, distance, length) at most their length apart, among sorted suffixes with a common prefix."""
    pairs, open_intervals = [], []
    current = ([places[0]], {left[places[0]]: [places[0]]})
    for place, length in zip(places[1:] + [0], shared[1:] + [-1]):
        while open_intervals and open_intervals[-1][0] >= length:
            inner, branch = open_intervals.pop()
            current = _merged(branch, current, inner, left, pairs)
        open_intervals.append((length, current))
        current = ([place], {left[place]: [place]})
    return pairs


def periodic_runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``codes``, sorted; the first and last of ``codes`` must be unique."""
    least = LEAST_WORDS // 2  # A run of that many words shares at least half of them with itself.
    order, shared = _sorted_suffixes(codes)
    groups = np.flatnonzero(shared < least)
    # Stretches further apart than the longest of their group can't overlap.
    group = np.repeat(np.arange(len(groups)), np.diff(np.r_[groups, len(order)]))
    by_place = np.lexsort([order, group])
    gaps = np.diff(order[by_place], prepend=0)
    gaps[groups] = len(codes)
    promising = np.minimum.reduceat(gaps, groups) <= np.maximum.reduceat(shared, groups)
    ends = np.r_[groups[1:], len(order)]
    left, periods = np.r_[-1, codes[:-1]].tolist(), {}
    for first, end in zip(groups[promising].tolist(), ends[promising].tolist()):
        for start, distance, length in _close_pairs(order[first:end].tolist(), shared[first:end].tolist(), left):
            if length + distance >= LEAST_WORDS:
                # Multiples of the period give the same stretch.
                stretch = (start, length + distance)
                periods[stretch] = min(distance, periods.get(stretch, distance))
    return sorted((start, length, period) for (start, length), period in periods.items())


def _coded(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all words, equal only for equal words of one text, with a unique one around each text; where texts start."""
    names: dict[bytes, int] = {}
    parts, edge = [np.array([0])], 1
    for words in texts:
        names = {word: edge + i for i, word in enumerate(dict.fromkeys(words))}
        parts += [np.fromiter(map(names.__getitem__, words), np.int64, len(words)), np.array([edge + len(names)])]
        edge += len(names) + 1
    starts = np.cumsum([0, *(len(words) + 1 for words in texts)]) + 1
    return np.concatenate(parts), starts


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Runs (start, length, period) of each text, given as words."""
    codes, starts = _coded(texts)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    some = np.unique(np.searchsorted(starts, _recurring(codes, LEAST_WORDS // 2), "right") - 1).tolist()
    if some:
        few, firsts = _coded([texts[i] for i in some])
        for start, length, period in periodic_runs(few):
            at = int(np.searchsorted(firsts, start, "right")) - 1
            found[some[at]].append((start - int(firsts[at]), length, period))
    return found


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by spaces, without those that a run repeats."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept).tolist()])


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in runs of about ``SLICE_BYTES``, each with its first row."""
    first, size, held = 0, 0, []
    for row, text in enumerate(texts):
        held.append(text.as_py() or b"")
        size += len(held[-1])
        if size >= SLICE_BYTES or row == len(texts) - 1:
            yield first, held
            first, size, held = row + 1, 0, []


def collapse_repetitions(docs: DataFrame) -> DataFrame:
    """Rows ``RUNS``, one per row of ``docs`` (doc_id, text, ...): its periodic runs of words, and its text without repeats.

    A run is a stretch of at least ``LEAST_WORDS`` words that repeats its first
    ``period`` words at least twice and can't be extended; of the periods of one
    stretch the smallest counts. ``collapsed`` keeps the first period of each run.
    Words stand between ASCII white space; a null text has none.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            for first, texts in _slices(batch.column(1)):
                words = [text.split() for text in texts]
                runs = runs_of_texts(words)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(first, len(texts)),
                        pa.array([len(x) for x in words], pa.int64()),
                        pa.array([[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs], kind),
                        pa.array(map(_collapsed, words, runs), pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(search, RUNS)
