"""Benchmark decontamination by winnowing.

A window is a run of ``span`` consecutive words of a benchmark item; an item
with fewer words is one window of its own length. Of the word k-grams inside
each window only the smallest hash is kept as its fingerprint. Equal windows
have equal fingerprints, so joining the fingerprints of documents and items
finds every shared run of at least ``span`` words; each hit is then extended to
the full window and compared word by word.

The benchmark is joined by broadcast in blocks of at most ``BLOCK_WINDOWS``
windows, so a document's text is never shuffled and no passage, however common,
gathers in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.llm.tables import ascii_lower, broadcast_if_small, saved

#: What separates words: every ASCII character that is no digit and no lower-case letter.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words in a window that counts as copied.
SPAN = 10
#: k-grams whose hashes compete in one window.
COMPETING = 3
#: Benchmark windows that are broadcast at once, some 100 bytes each.
BLOCK_WINDOWS = 200_000


def words(text: Column) -> Column:
    """Lower-cased words of ``text``; null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _fingerprint(words: str, start: str, length: int) -> Column:
    """Smallest k-gram hash in the window of ``length`` words at ``start``."""
    k = max(1, length - COMPETING + 1)
    grams = [
        F.xxhash64(*[F.get(F.col(words), F.col(start) + first + i) for i in range(k)])
        for first in range(length - k + 1)
    ]
    return F.least(*grams) if len(grams) > 1 else grams[0]


def _starts(n_words: Column, length: Column) -> Column:
    return F.when(n_words >= length, F.sequence(F.lit(0), n_words - length))


def _with_fingerprint(windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``fingerprint`` to rows of (words, length, start)."""
    choice = F.lit(None).cast("long")
    for length in lengths:
        choice = F.when(F.col("length") == length, _fingerprint("words", "start", length)).otherwise(choice)
    return windows.withColumn("fingerprint", F.when(F.col("start") >= 0, choice))


def _window_text() -> Column:
    return F.when(F.col("start") >= 0, F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " "))


def benchmark_windows(items: DataFrame, span: int = SPAN) -> tuple[DataFrame, list[int]]:
    """Distinct windows (length, fingerprint, window, items) of ``items`` (item_id, text), and their lengths."""
    split = items.select("item_id", words(F.col("text")).alias("words")).withColumn(
        "length", F.least(F.size("words"), F.lit(span))
    ).filter("length > 0")
    lengths = sorted(row.length for row in split.select("length").distinct().collect())
    each = split.withColumn("start", F.explode(_starts(F.size("words"), F.col("length"))))
    windows = (
        _with_fingerprint(each, lengths)
        .groupBy("length", "fingerprint", _window_text().alias("window"))
        .agg(F.collect_set("item_id").alias("items"))
    )
    return saved(windows, "benchmark-windows"), lengths


def benchmark_hits(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """Where documents repeat benchmark windows.

    Returns one row per distinct (doc_id, text) of ``docs``: ``doc_id``,
    ``text_hash``, ``n_words``, ``hits`` (start and length in words of every
    copied window) and ``items`` (distinct non-null ids of the items copied
    from). Null and empty texts have no words and no hits; an item without
    words matches nothing; items with a null id mark hits but aren't listed.
    Other columns are ignored.
    """
    windows, lengths = benchmark_windows(items, span)
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    read = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
    # One row of length 0 stands for the document itself, so that those without hits stay.
    each = read.withColumn("length", F.explode(F.array(*map(F.lit, [0, *lengths])))).withColumn(
        "start",
        F.explode(F.when(F.col("length") == 0, F.array(F.lit(-1))).otherwise(_starts(F.size("words"), F.col("length")))),
    )
    each = _with_fingerprint(each, lengths)

    def found(block: int) -> DataFrame:
        part = windows.filter(F.pmod("fingerprint", F.lit(blocks)) == block)
        marks = part.select("fingerprint").distinct().withColumn("marked", F.lit(True))
        candidates = each.join(F.broadcast(marks), "fingerprint", "left").filter("marked or start < 0")
        return (
            candidates.select("doc_id", "text_hash", F.size("words").alias("n_words"), "start", "length", _window_text().alias("window"))
            .join(F.broadcast(part.select("window", "length", "items")), ["window", "length"], "left")
            .filter("items is not null or start < 0")
        )

    return (
        reduce(DataFrame.unionAll, map(found, range(blocks)))
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_words").alias("n_words"),
            F.collect_list(F.when(F.col("start") >= 0, F.struct("start", "length"))).alias("hits"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        )
    )


def covered_words(hits: Column) -> Column:
    """Words inside at least one of ``hits``, which may overlap."""
    nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))

    def add(so_far: Column, hit: Column) -> Column:
        end = F.greatest(so_far["end"], hit["start"] + hit["length"])
        return F.struct(
            (so_far["words"] + end - F.greatest(so_far["end"], F.least(hit["start"], end))).alias("words"), end.alias("end")
        )

    return F.aggregate(F.sort_array(hits), nothing, add, lambda x: x["words"])


def contamination(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """Per document: words, copied words, and the items copied from (count and SHA-256 of their sorted ids)."""
    ids = F.sort_array(F.transform("items", lambda x: x.cast("string")))
    return benchmark_hits(docs, items, span).select(
        "doc_id",
        F.col("n_words").cast("long"),
        covered_words(F.col("hits")).cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def decontaminate(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text repeats no benchmark window."""
    hits = saved(benchmark_hits(docs, items, span).filter(F.size("hits") > 0).select("doc_id", "text_hash"), "contaminated")
    same = docs["doc_id"].eqNullSafe(hits["doc_id"]) & (F.xxhash64(docs["text"]) == hits["text_hash"])
    return docs.join(broadcast_if_small(hits), same, "left_anti")
