"""WARC archives and token files: what is written is read back."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tunelens.llm import huffman, token_store, warc


def test_archives_round_trip_and_seek(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 500)
    long = "<p>é</p>" * 40
    pages = [(4, "http://a/b c", long), (2, "http://x\r\nWARC-Type: no", long), (7, None, None), (8, "u", "short"), (9, "v", "short"), (1, "w", long + "\r\n\r\nend"), (11, "x", long)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {row.page_id: row for row in warc.read_archives(index).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), got[page_id]
        assert (row.payload_bytes, row.digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 2) if page_id in (4, 11) else ("response", None))
        assert row.payload == (None if row.refers_to else payload)
    for entry in index.collect():
        assert warc.read_record(*entry[1:])[0] == entry.page_id


@pytest.mark.parametrize("size", [0, 1, 1023, 1024, 5000])
def test_huffman_round_trip(size):
    ids = np.random.default_rng(size).geometric(0.05, size).astype(np.uint16)
    lengths = huffman.code_lengths(np.bincount(ids, minlength=300))
    words, checkpoints = huffman.Encoder(lengths).pack(ids)
    assert (huffman.Decoder(lengths).unpack(words, checkpoints, size) == ids).all()


def test_code_lengths_are_best_within_the_limit():
    assert huffman.code_lengths(np.array([1, 1, 2, 4, 8, 0]), 4).tolist() == [4, 4, 3, 2, 1, 0]
    assert huffman.code_lengths(np.array([1, 1, 2, 4, 8, 0]), 3).tolist() == [3, 3, 3, 3, 1, 0]
    fibonacci = np.array([1, 1] + [0] * 38)
    for i in range(2, 40):
        fibonacci[i] = fibonacci[i - 1] + fibonacci[i - 2]
    lengths = huffman.code_lengths(fibonacci)
    assert lengths.max() == huffman.LIMIT and (2.0 ** -lengths.astype(float)).sum() == 1


def test_tokens_equal_those_of_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["Hello, world's  end", "\n\nlead", "trail \n", "a   b\n\n\nc", "tab\there\r\nnext", "don't #2 # 2", "nb  sp  x", "", None, " x", "naïve\nÉtude 12345", "word " * 3000, "<|endoftext|> x"]
    docs = spark.createDataFrame([(30 - i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    got = {row.doc_id: row for row in token_store.token_digests(docs, path).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for i in reversed(range(len(texts))):
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [token_store.END_ID]
        assert tuple(got[30 - i]) == (30 - i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), texts[i]
        start += len(ids)
