"""Token ids of a corpus in ascending document order, stored as Huffman-coded files.

Texts are tokenized once. The counts of all ids give one canonical
length-limited Huffman code, kept beside the files. A file holds the documents'
ids and lengths, the ids as one bit stream, and the bit offset of every
``huffman.BLOCK``-th id, from which blocks decode independently.
"""

from __future__ import annotations

import os
import struct
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tunelens.llm import huffman
from tunelens.llm.files import new_folder, read_file, remove_folder, write_file
from tunelens.llm.tables import broadcast_if_small, saved, spread
from tunelens.llm.words import remembered

END_ID = 2
#: Ids after which a file is closed; a longer document still stays in one file.
FILE_IDS = 1 << 22
#: Files that one task packs or reads.
FILES_PER_TASK = 4
#: Distinct words after which a Python process keeps only those that it meets again; it remembers at most twice as many.
CACHED_WORDS = 400_000

MAGIC = b"TLHUFF01"
HEADER = "<8s4q"
NO_ID = -(2**63)
FILES = "file string, shard int, part int, documents long, ids long"
DOCUMENTS = "doc_id long, start long, ids binary"


class TextEncoder:
    """Encodes whole texts with a byte-level tokenizer, remembering the ids of words.

    Such a tokenizer cuts a text before every space or line feed that stands
    alone, so the parts between them can be encoded one by one; texts with longer
    runs of white space are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.line_feed = self._ids(["\n"])[0]
        space = self.tokenizer.encode(" ", add_special_tokens=False).tokens[0]
        #: Whether an id starts with a space or line feed, as the first one of a part does and no other.
        self.opens = np.zeros(1 << 16, bool)
        self.opens[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(space)]] = True
        self.opens[np.frombuffer(self.line_feed, "<u2")] = True

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("H", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, parts: set[str]) -> None:
        """Remember the ids of the parts that stand alone: they have no white space at their ends but their line feed."""
        again = parts.intersection(self.earlier)
        self.known.update(zip(again, map(self.earlier.__getitem__, again)))
        parts = parts - again
        alone = [part for part in parts if part.removeprefix("\n") and part.removeprefix("\n") == part.removeprefix("\n").strip()]
        if alone:
            # All are encoded as one text.
            ids = self._ids(["".join([part if part[0] == "\n" else f" {part}" for part in alone])])[0]
            starts = np.flatnonzero(self.opens[np.frombuffer(ids, "<u2")]) * 2
            self.known.update(zip(alone, map(ids.__getitem__, map(slice, starts.tolist(), [*starts[1:].tolist(), len(ids)])), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 16-bit numbers."""
        if len(self.known) > CACHED_WORDS:
            self.earlier, self.known = self.known, {}
        # A line feed before the text makes its first word a part like all others.
        split = [f"\n{text}".replace("\n", " \n").split(" ")[1:] for text in texts]
        self._learn(set(chain.from_iterable(split)).difference(self.known))
        return list(map(self._from_known, texts, split))

    def _from_known(self, text: str, parts: list[str]) -> bytes:
        try:
            return b"".join(map(self.known.__getitem__, parts))[len(self.line_feed) :]
        except KeyError:  # a part that doesn't stand alone
            return self._ids([text])[0]


def _tokenize(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Write the ids of ``docs`` in order to plain files; rows ``FILES`` with the counts of the ids in each."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, part, size = remembered(TextEncoder, tokenizer), TaskContext.get().partitionId(), 0, 0
        doc_ids, ids = [], []

        def closed() -> pa.RecordBatch:
            lengths, flat = np.array([len(x) // 2 for x in ids], "<i8"), b"".join(ids)
            content = struct.pack("<q", len(ids)) + np.array(doc_ids, "<i8").tobytes() + lengths.tobytes() + flat
            file = write_file(folder, ".ids", zstandard.compress(content, 1))
            counts = np.bincount(np.frombuffer(flat, "<u2"))
            used = np.flatnonzero(counts)
            row = [[file], [shard], [part], [len(ids)], [len(flat) // 2], [used], [counts[used]]]
            types = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            return pa.record_batch([pa.array(*column) for column in zip(row, types)], ["file", "shard", "part", "documents", "ids", "used", "counts"])

        end = np.array([END_ID], "<u2").tobytes()
        for batch in batches:
            for start in range(0, len(batch), 500):
                texts = [text or "" for text in batch.column(1)[start : start + 500].to_pylist()]
                for doc_id, found in zip(batch.column(0)[start : start + 500].to_pylist(), encoder.encode(texts)):
                    doc_ids.append(NO_ID if doc_id is None else doc_id)
                    ids.append(found + end)
                    size += len(ids[-1]) // 2
                    if size >= FILE_IDS:
                        yield closed()
                        doc_ids, ids, size, part = [], [], 0, part + 1
        if ids:
            yield closed()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return saved(ordered.mapInArrow(write, f"{FILES}, used array<long>, counts array<long>"), "token-files")


def write_tokens(docs: DataFrame, tokenizer: str) -> tuple[DataFrame, str]:
    """Tokenize ``docs`` (doc_id, text), append ``END_ID`` to each, and write the ids as Huffman-coded files.

    Returns rows ``FILES`` and the address of the code. Null texts are empty,
    null ids come first, and rows that repeat a doc_id are ordered by text.
    ``tokenizer`` is the path of a byte-level tokenizer file with at most 65,536 ids.
    """
    spark = docs.sparkSession
    plain_folder, folder = new_folder(spark, "token-ids"), new_folder(spark, "tokens")
    plain = _tokenize(docs, tokenizer, plain_folder)
    totals = (
        plain.select(F.explode(F.arrays_zip("used", "counts")).alias("x")).groupBy("x.used").agg(F.sum("x.counts").alias("count"))
        .collect()  # one row per id of the vocabulary
    )
    counts = np.zeros(1 << 16, np.int64)
    for used, count in totals:
        counts[used] = count
    lengths = huffman.code_lengths(counts)
    code = write_file(folder, ".code", lengths.tobytes())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = huffman.Encoder(lengths)
        for batch in batches:
            files = []
            for file in batch.column(0).to_pylist():
                content = zstandard.decompress(read_file(file))
                documents = struct.unpack_from("<q", content)[0]
                ids = np.frombuffer(content, "<u2", offset=8 + 16 * documents)
                words, checkpoints = encoder.pack(ids)
                header = struct.pack(HEADER, MAGIC, documents, len(ids), len(checkpoints), len(words))
                files.append(write_file(folder, ".tokens", b"".join([header, content[8 : 8 + 16 * documents], checkpoints.astype("<i8"), words.astype("<u4")])))
            yield pa.record_batch([pa.array(files), *batch.columns[1:]], batch.schema.names)

    each = spread(plain.select("file", "shard", "part", "documents", "ids"), FILES_PER_TASK)
    packed = saved(each.mapInArrow(pack, FILES), "packed-files")
    remove_folder(plain_folder)
    return packed, code


def read_tokens(files: DataFrame, code: str) -> DataFrame:
    """Rows ``DOCUMENTS`` of all ``files``: each document's ids (little-endian, 32 bits) and how many ids precede it."""
    shards = files.groupBy("shard").agg(F.sum("ids").alias("ids"))
    earlier = lambda order: F.coalesce(F.sum("ids").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = shards.select("shard", earlier(Window.orderBy("shard")).alias("shard_start"))
    placed = files.withColumn("start", earlier(Window.partitionBy("shard").orderBy("part"))).join(broadcast_if_small(offsets), "shard")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = huffman.Decoder(np.frombuffer(read_file(code), np.uint8))
        for batch in batches:
            for file, start in zip(*(column.to_pylist() for column in batch.columns)):
                content = read_file(file)
                magic, documents, n_ids, n_checkpoints, n_words = struct.unpack_from(HEADER, content)
                if magic != MAGIC:
                    raise ValueError(f"{file} is no token file")
                at, parts = struct.calcsize(HEADER), []
                for kind, count in (("<i8", documents), ("<i8", documents), ("<i8", n_checkpoints), ("<u4", n_words)):
                    parts.append(np.frombuffer(content, kind, count, at))
                    at += parts[-1].nbytes
                doc_ids, lengths, checkpoints, words = parts
                ids = decoder.unpack(words, checkpoints, n_ids).astype("<u4", copy=False)
                ends = np.cumsum(lengths)
                # Slices of about a million ids keep the batches small.
                cuts = np.searchsorted(ends, np.arange(0, n_ids, 1 << 20), "right")
                for first, last in zip(cuts, [*cuts[1:], documents]):
                    if first < last:
                        rows = [ids[end - length : end].tobytes() for end, length in zip(ends[first:last], lengths[first:last])]
                        names = pa.array(doc_ids[first:last], mask=doc_ids[first:last] == NO_ID)
                        yield pa.record_batch([names, pa.array(start + (ends - lengths)[first:last]), pa.array(rows, pa.binary())], ["doc_id", "start", "ids"])

    each = placed.select("file", F.col("start") + F.col("shard_start"))
    return spread(each, FILES_PER_TASK).mapInArrow(unpack, DOCUMENTS)


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the tokens of ``docs``, read them back, and describe each document: place, number and CRC-32 of its ids."""
    return read_tokens(*write_tokens(docs, tokenizer)).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
