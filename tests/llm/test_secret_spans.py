"""Secrets are reported by plain patterns, and keys and tokens only if they decode to a sound structure.

All keys, tokens and passwords here are made up for the tests.
"""

import base64
import json
import random
import re

import pytest

from tunelens.llm.secret_spans import find_secrets, secret_spans

NOISE = random.Random(4).randbytes(700)


def _asn1(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    size = len(content).to_bytes((len(content).bit_length() + 7) // 8)
    return bytes([tag]) + (bytes([len(content)]) if len(content) < 128 else bytes([0x80 | len(size)]) + size) + content


def _rsa_key() -> bytes:
    return _asn1(0x30, _asn1(2, b"\0"), *(_asn1(2, b"\1" + NOISE[i * 64 : i * 64 + 64]) for i in range(8)))


def _tagged_key() -> bytes:
    algorithm = _asn1(0x30, _asn1(6, bytes.fromhex("2b6570")))
    return _asn1(0x30, _asn1(2, b"\0"), algorithm, _asn1(4, _asn1(4, NOISE[:32])))


def _openssh_key() -> bytes:
    field = lambda content: len(content).to_bytes(4) + content
    return b"openssh-key-v1\0" + b"".join([field(b"none"), field(b"none"), field(b""), (1).to_bytes(4), field(NOISE[:51]), field(NOISE[:144])])


def _signed_token(header) -> str:
    part = lambda content: base64.urlsafe_b64encode(content).decode().rstrip("=")
    return ".".join([part(json.dumps(header).encode()), part(b'{"sub": "someone"}'), part(NOISE[:32])])


@pytest.mark.parametrize("key", [_rsa_key(), _tagged_key(), _openssh_key()])
@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\\n"])
def test_keys_on_several_lines(key, line_end):
    digits = base64.b64encode(key).decode()
    body = line_end.join(re.findall(".{1,64}", digits))
    for after in (f"{line_end}-----END KEY-----", " and prose", ""):
        before = f"ü: -----BEGIN KEY-----{line_end}"
        assert secret_spans(before + body + after) == [("key", len(before), len(before) + len(body))]


def test_what_follows_a_key_on_the_next_line_is_no_part_of_it():
    digits = base64.b64encode(_tagged_key()).decode()
    assert secret_spans(f"{digits}\nThanks") == [("key", 0, len(digits))]


def test_hex_keys_and_keys_encoded_twice():
    digits = _tagged_key().hex()
    assert secret_spans(f"x {digits}") == [("hex", 2, 2 + len(digits)), ("key", 2, 2 + len(digits))]
    assert secret_spans(digits.upper()) == [("key", 0, len(digits))]
    block = f"-----BEGIN PRIVATE KEY-----\n{base64.b64encode(_tagged_key()).decode()}\n-----END PRIVATE KEY-----\n"
    again = base64.b64encode(block.encode()).decode()
    assert secret_spans(f"data {again}") == [("key", 5, 5 + len(again))]


def test_digits_without_structure_are_no_keys():
    broken = bytearray(_rsa_key())
    broken[5] ^= 3  # The length of the first number.
    public = _asn1(0x30, _asn1(0x30, _asn1(6, bytes.fromhex("2b6570"))), _asn1(3, b"\0" + NOISE[:32]))
    for data in (NOISE, b"0" + NOISE, bytes(broken), _rsa_key()[:-1], public, _openssh_key()[:-1]):
        assert secret_spans(base64.b64encode(data).decode()) == []


def test_tokens_need_a_header_that_names_an_algorithm():
    token = _signed_token({"alg": "HS256"})
    assert secret_spans(f"see {token}.") == [("token", 4, 4 + len(token))]
    assert secret_spans(_signed_token({"typ": "JWT"})) == []
    assert secret_spans(f"eyJhbGciOiJub{token[14:]}") == []


def test_plain_patterns():
    text = 'PassWord : "hunter22", token=abc, ſecret=abcdefgh, api_key=AKIA' + "A1" * 9 + " AKIA12 " + "0f" * 12 + " " + "0F" * 12
    assert [(kind, text[start:end]) for kind, start, end in secret_spans(text)] == [
        ("assign", 'PassWord : "hunter22'), ("assign", "api_key=AKIA" + "A1" * 9), ("access", "AKIA" + "A1" * 9), ("hex", "0f" * 12),
    ]
    # A match that is too short still uses up its text.
    assert secret_spans("secret: token: abcdefgh") == []


def test_odd_rows(spark):
    rows = [(1, "a token=abcdef", 5), (1, "a token=abcdef", 5), (None, None, None), (2, "", None), (3, "ey" * 100_000 + "M" * 100_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets int")
    got = find_secrets(docs).collect()
    assert [(row.doc_id, [tuple(span) for span in row.secrets]) for row in got] == [
        (1, [("assign", 2, 14)]), (1, [("assign", 2, 14)]), (None, []), (2, []), (3, []),
    ]
    assert find_secrets(docs.limit(0)).collect() == []
