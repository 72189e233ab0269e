"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that decompress independently. A footer holds
the sizes of all frames (the seekable format's skippable frame), and an index
maps each record id to its file, frame and offset inside the frame, so one
record costs one ranged read and one frame.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.llm.files import new_folder, read_file, write_file
from tunelens.llm.tables import saved, spread

#: Uncompressed bytes after which a frame is closed, and compressed bytes after which a file is.
FRAME_BYTES = 1 << 20
FILE_BYTES = 64 << 20
#: Frames that one task reads back.
FRAMES_PER_TASK = 16
#: Payloads below this size are always stored.
LEAST_REVISIT_BYTES = 100
DATE = "1970-01-01T00:00:00Z"

# The seekable format: a skippable frame with a size pair per frame and a nine-byte footer.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1

INDEX = "page_id long, file string, frame long, frame_bytes long, offset long, record_bytes long"
RECORD = "page_id long, record_type string, refers_to long, url string, digest string, payload_bytes long, payload binary"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC/1.1 record: a response with its payload, or a revisit that names the response holding it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7F]", lambda c: f"%{ord(c[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        header |= {
            "WARC-Refers-To": f"<urn:page:{refers_to}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        }
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: memoryview | bytes) -> tuple:
    """Fields of ``RECORD`` of one record; size and digest of a response are taken from its payload."""
    data = bytes(data)
    head, _, rest = data.partition(b"\r\n\r\n")
    header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(header["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(header[name][10:-1]) if header.get(name, "<urn:page:>") != "<urn:page:>" else None
    if header["WARC-Type"] == "revisit":
        size, digest, payload = int(http.rpartition(b" ")[2]), header["WARC-Payload-Digest"][7:], None
    else:
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return page("WARC-Record-ID"), header["WARC-Type"], page("WARC-Refers-To"), header["WARC-Target-URI"], digest, size, payload


class Bundle:
    """A seekable archive that grows record by record."""

    def __init__(self, frame_bytes: int = FRAME_BYTES):
        self.frame_bytes, self.data, self.frame = frame_bytes, bytearray(), bytearray()
        self.sizes: list[tuple[int, int]] = []
        self.index: list[tuple] = []
        self.waiting: list[tuple] = []

    def add(self, page_id: int | None, record: bytes) -> None:
        self.waiting.append((page_id, len(self.frame), len(record)))
        self.frame += record
        if len(self.frame) >= self.frame_bytes:
            self.close_frame()

    def close_frame(self) -> None:
        if self.frame:
            packed = zstandard.compress(bytes(self.frame), 3)
            self.index += [(page_id, len(self.data), len(packed), *place) for page_id, *place in self.waiting]
            self.sizes.append((len(packed), len(self.frame)))
            self.data += packed
            self.frame, self.waiting = bytearray(), []

    def close(self) -> bytes:
        self.close_frame()
        table = b"".join(struct.pack("<II", *pair) for pair in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC)
        return bytes(self.data + struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)


def frame_sizes(file: str) -> list[tuple[int, int]]:
    """Compressed and full size of every frame, from the file's seek table."""
    count, _, magic = struct.unpack("<IBI", read_file(file, -9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError(f"{file} has no seek table")
    return list(struct.iter_unpack("<II", read_file(file, -9 - 8 * count, 8 * count)))


def write_archives(pages: DataFrame) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) and return the index, ``INDEX``.

    Null html is an empty payload, null urls are empty. Of equal payloads of at
    least ``LEAST_REVISIT_BYTES`` the smallest non-null page_id is stored, the
    other rows become revisits of it; a repeated row of that page is stored again.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = F.length("payload") >= LEAST_REVISIT_BYTES
    repeated = pages.filter(large).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).filter("pages > 1")
    # Only ids and digests are shuffled to find the copies; written, the join can split a payload that very many pages share.
    revisits = (
        pages.filter(large).select("page_id", "digest").join(saved(repeated, "repeated-payloads"), "digest")
        .filter("page_id <> first or page_id is null").groupBy("page_id", "digest").agg(F.min("first").alias("refers_to"))
    )
    revisits = revisits.select(F.col("page_id").alias("revisit_id"), F.col("digest").alias("revisit_digest"), "refers_to")
    same = pages["page_id"].eqNullSafe(revisits["revisit_id"]) & (pages["digest"] == revisits["revisit_digest"])
    records = pages.join(revisits, same, "left").select("page_id", "url", "payload", "digest", "refers_to")
    folder = new_folder(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed(bundle: Bundle) -> pa.RecordBatch:
            file = write_file(folder, ".warc.zst", bundle.close())
            page_id, frame, frame_bytes, offset, size = zip(*bundle.index)
            columns = [pa.array(page_id, pa.int64()), pa.array([file] * len(page_id)), *(pa.array(x, pa.int64()) for x in (frame, frame_bytes, offset, size))]
            return pa.record_batch(columns, ["page_id", "file", "frame", "frame_bytes", "offset", "record_bytes"])

        bundle = Bundle()
        for batch in batches:
            for row in zip(*batch.columns):
                page_id, url, payload, digest, refers_to = (value.as_py() for value in row)
                bundle.add(page_id, warc_record(page_id, url, payload, digest, refers_to))
                if len(bundle.data) >= FILE_BYTES:
                    yield closed(bundle)
                    bundle = Bundle()
        if bundle.waiting or bundle.index:
            yield closed(bundle)

    return saved(records.mapInArrow(write, INDEX), "archive-index")


def read_archives(index: DataFrame) -> DataFrame:
    """Rows ``RECORD`` of all archives that ``index`` names, one task reading whole frames found by the seek tables."""

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                start, rows = 0, []
                for size, _ in frame_sizes(file):
                    rows.append((file, start, size))
                    start += size
                yield pa.record_batch([pa.array(column) for column in zip(*rows)], ["file", "frame", "frame_bytes"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for file, start, size in zip(*(column.to_pylist() for column in batch.columns)):
                data, rows, at = zstandard.decompress(read_file(file, start, size)), [], 0
                while at < len(data):
                    body = data.index(b"\r\n\r\n", at) + 4
                    length = int(re.search(rb"\r\nContent-Length: (\d+)\r\n", data[at:body])[1])
                    rows.append(parse_record(data[at : body + length]))
                    at = body + length + 4
                yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

    files = spread(index.select("file").distinct(), 16)
    found = saved(files.mapInArrow(frames, "file string, frame long, frame_bytes long"), "archive-frames")
    return spread(found, FRAMES_PER_TASK).mapInArrow(records, RECORD)


def read_record(file: str, frame: int, frame_bytes: int, offset: int, record_bytes: int) -> tuple:
    """One record by its index entry: reads and decompresses only its frame."""
    data = zstandard.decompress(read_file(file, frame, frame_bytes))
    return parse_record(data[offset : offset + record_bytes])
