"""Secrets in texts: suspicious assignments and identifiers, and keys that decode to a sound structure.

A run of base64 or hex digits alone proves little. It is reported as a key only
if its bytes parse: a private key's ASN.1 elements must nest with lengths that
fit, an OpenSSH key's length-prefixed fields must follow each other to the end,
and a signed token must have a JSON header that names its algorithm.
"""

from __future__ import annotations

import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of plain patterns, then kinds confirmed by structure; spans with one start are in this order.
PATTERN_KINDS = ["assign", "access", "hex"]
KINDS = [*PATTERN_KINDS, "key", "token"]
SECRETS = "doc_id long, secrets array<struct<kind: string, start: int, end: int>>"

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: One of these is in every text, in lower case, that ``ASSIGN`` matches.
ASSIGN_WORDS = (b"passw", b"secret", b"token", b"api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(e[wy][A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]{2,})\.[A-Za-z0-9_-]{16,}")
#: Base64 whose first bytes open an ASN.1 sequence, an OpenSSH key or a PEM block, on one line or on several, which
#: line feeds or their escapes part.
BASE64_KEY = re.compile(
    r"(?:(?<![A-Za-z0-9+/])|(?<=\\n))(?=M[A-P]|b3BlbnNzaC1rZXktdjE|LS0tLS1CRUdJTi)"
    r"[A-Za-z0-9+/]{40,}(?:(?:\r?\n[\x20\t]*|(?:\\r)?\\n)[A-Za-z0-9+/]+)*={0,2}"
)
BASE64_LINE = re.compile(r"(?:\\r)?\\n|([A-Za-z0-9+/]+)")
#: Hex digits whose first byte opens an ASN.1 sequence.
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{78,}")

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
#: Tags inside the sequences of RSA, DSA, elliptic-curve and algorithm-tagged private keys.
PRIVATE_KEYS = re.compile(rb"\x02{9}|\x02{6}|\x02\x04\xa0?\xa1?|\x02\x30\x04\xa0?\x81?", re.DOTALL)
#: Start of the object ids of password-based encryption schemes (1.2.840.113549.1.5 and 1.2.840.113549.1.12.1).
PASSWORD_SCHEMES = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
OPENSSH = b"openssh-key-v1\0"


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the content of the ASN.1 element at ``at``, if its length is well formed and fits."""
    if at + 2 > len(data):
        return None
    tag, length, start = data[at], data[at + 1], at + 2
    if length & 0x80:
        size = length & 0x7F
        length = int.from_bytes(data[start : start + size])
        # The shortest form must be used, and no key needs lengths of over four bytes.
        if not 1 <= size <= 4 or length < 0x80 or length >> (8 * (size - 1)) == 0:
            return None
        start += size
    return (tag, start, start + length) if start + length <= len(data) else None


def _elements(data: bytes, start: int, end: int) -> list[tuple[int, int, int]]:
    """The elements that fill ``data`` from ``start`` to ``end``; none if they don't."""
    found = []
    while start < end:
        element = _element(data, start)
        if element is None or element[2] > end:
            return []
        found.append(element)
        start = element[2]
    return found


def _private_key_size(data: bytes) -> int:
    """How many bytes of ``data`` are one ASN.1 private key from its start; 0 if they aren't."""
    outer = _element(data, 0)
    if outer is None or outer[0] != SEQUENCE:
        return 0
    inner = _elements(data, outer[1], outer[2])
    tags = bytes(tag for tag, _, _ in inner)
    if PRIVATE_KEYS.fullmatch(tags) and data[inner[0][1] : inner[0][2]] in (b"\0", b"\1"):
        sound = len(tags) < 3 or tags[1] != SEQUENCE or _algorithm(data, inner[1]) is not None
        return outer[2] if sound else 0
    if tags == bytes([SEQUENCE, OCTETS]) and (_algorithm(data, inner[0]) or b"").startswith(PASSWORD_SCHEMES):
        return outer[2]
    return 0


def _algorithm(data: bytes, element: tuple[int, int, int]) -> bytes | None:
    """The object id that an algorithm's sequence starts with."""
    parts = _elements(data, *element[1:])
    return data[parts[0][1] : parts[0][2]] if parts and parts[0][0] == OBJECT_ID else None


def _openssh_key_size(data: bytes) -> int:
    """How many bytes of ``data`` are one OpenSSH private key from its start; 0 if they aren't."""
    if not data.startswith(OPENSSH):
        return 0
    at, keys = len(OPENSSH), 1
    # Cipher, key derivation and its options; then the number of keys, their public parts, and the private part.
    for field in range(5):
        if field == 3:
            keys = int.from_bytes(data[at : at + 4])
            at += 4
        for _ in range(keys if field == 3 else 1):
            size = data[at : at + 4]
            at += 4 + int.from_bytes(size)
            if len(size) < 4 or at > len(data):
                return 0
    return at


def _unbase64(digits: str) -> bytes:
    whole = digits[: len(digits) - (len(digits) % 4 == 1)]
    return binascii.a2b_base64(whole + "=" * (-len(whole) % 4))


def _base64_end(found: re.Match, size: int) -> int:
    """Where the digits of the first ``size`` bytes of a base64 candidate end in the text, padding included."""
    left = -(-size * 4 // 3)
    for line in BASE64_LINE.finditer(found[0]):
        digits = len(line[1] or "")
        if left <= digits:
            end = line.start() + left
            return found.start() + end + (len(found[0]) - end if not found[0][end:].strip("=") else 0)
        left -= digits
    return found.end()


def _keys(text: str) -> Iterator[tuple[int, int]]:
    for found in BASE64_KEY.finditer(text):
        data = _unbase64("".join(BASE64_LINE.findall(found[0])))
        size = _private_key_size(data) or _openssh_key_size(data)
        if size:
            yield found.start(), _base64_end(found, size)
        elif data.startswith(b"-----BEGIN") and any(_keys(data.decode("latin-1"))):
            yield found.span()
    for found in HEX_KEY.finditer(text):
        size = _private_key_size(bytes.fromhex(found[0][: len(found[0]) // 2 * 2]))
        if size:
            yield found.start(), found.start() + 2 * size


def _is_header(digits: str) -> bool:
    """Whether base64 digits are the JSON header of a signed token."""
    try:
        header = json.loads(binascii.a2b_base64(digits.translate({45: 43, 95: 47}) + "=" * (-len(digits) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in ``text``, by start and then in the order of ``KINDS``.

    Matches of one kind don't overlap; those of different kinds may.
    """
    spans = []
    folded = text.encode().lower()
    if any(word in folded for word in ASSIGN_WORDS):
        spans += [("assign", *found.span()) for found in ASSIGN.finditer(text) if len(found[1]) >= 6]
    spans += [("access", *found.span()) for found in ACCESS.finditer(text)]
    spans += [("hex", *found.span()) for found in HEX.finditer(text)]
    spans += [("key", *span) for span in _keys(text)]
    spans += [("token", *found.span()) for found in TOKEN.finditer(text) if _is_header(found[1])]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Rows ``SECRETS``, one per row of ``docs`` (doc_id, text, ...), with the spans of its secrets in code points.

    Null and empty texts have none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), span)) for span in secret_spans(text.as_py() or "")] for text in batch.column(1)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch([batch.column(0), pa.array(found, kind)], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, SECRETS)


def listed(secrets: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
