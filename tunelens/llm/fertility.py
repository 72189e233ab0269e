"""Quality rules from tokenizer fertility.

A public vocabulary fits clean text of a script in a narrow range of characters
per token, byte fallback and token entropy. Those ranges are measured over the
whole corpus for each language and script; documents far outside are rejected, as
are those that fail plain rules on length and repetition.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tunelens.llm.tables import broadcast_if_small, saved
from tunelens.llm.words import WordTable, remembered

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
#: Measures with, for each, how many quartile distances from the median a document may lie, and
#: whether the measure is a mean over tokens, whose distance is then taken times sqrt(tokens).
MEASURES = {"chars_per_token": (6.0, True), "byte_share": (6.0, True), "token_entropy": (12.0, False)}
#: Share of tokens that may fall back to bytes in any language.
FREE_BYTE_SHARE = 0.02
#: Documents that a language and script, or else a script, needs for bands of its own; others are judged by wider groups.
LEAST_DOCUMENTS = 100

COUNTS = "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, n_byte_tokens long, token_entropy double, script string"


class TokenTable(WordTable):
    """Rows (tokens, byte tokens, script, place of the first token) of words; ``tokens`` holds all words' tokens."""

    def __init__(self, vocabulary: str):
        self.model = SentencePieceProcessor(model_file=vocabulary)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])
        self.scripts = [""]
        super().__init__()

    def clear(self) -> None:
        super().clear()
        self.tokens = np.empty(0, np.int32)

    def script(self, word: str) -> int:
        letter = next(filter(str.isalpha, word), None)
        name = unicodedata.name(letter, "").split(" ")[0] if letter else ""
        if name not in self.scripts:
            self.scripts.append(name)
        return self.scripts.index(name)

    def describe(self, words: list[str]) -> np.ndarray:
        found = self.model.encode(words, num_threads=1)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((token for tokens in found for token in tokens), np.int32, lengths.sum())
        places = np.cumsum(lengths) - lengths
        byte_sums = np.r_[0, np.cumsum(self.is_byte[flat])]
        scripts = np.fromiter(map(self.script, words), np.int64, len(words))
        rows = np.stack([lengths, byte_sums[places + lengths] - byte_sums[places], scripts, places + len(self.tokens)], axis=1)
        self.tokens = np.concatenate([self.tokens, flat])
        return rows

    def measure(self, words: np.ndarray) -> tuple[int, int, float, str]:
        """Tokens, byte tokens, bits of entropy of the tokens, and the script of most words with letters."""
        lengths, in_bytes, scripts, places = self.rows[words].T
        total = int(lengths.sum())
        if not total:
            return 0, 0, 0.0, ""
        flat = self.tokens[np.repeat(places - np.cumsum(lengths) + lengths, lengths) + np.arange(total)]
        counts = np.bincount(flat)
        share = counts[counts > 0] / total
        by_script = np.bincount(scripts, minlength=1)
        by_script[0] = 0
        return total, int(in_bytes.sum()), float(-(share * np.log2(share)).sum()), self.scripts[by_script.argmax()]


def repeated_words(words: np.ndarray) -> int:
    """Words inside 3-word windows that occur at least twice; ``words`` are numbers from 0."""
    if len(words) < 4:
        return 0
    kinds = int(words.max()) + 1
    pairs = words[:-1] * kinds + words[1:]
    if kinds >= 1 << 21:  # three such numbers don't fit 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * kinds + words[2:]
    order = np.argsort(windows, kind="stable")
    equal = windows[order][1:] == windows[order][:-1]
    inside = np.zeros(len(words), bool)
    for found in (order[1:][equal], order[:-1][equal]):
        for shift in range(3):
            inside[found + shift] = True
    return int(inside.sum())


def text_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Rows ``COUNTS``, one per row of ``docs`` (doc_id, lang, text); null texts have no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = remembered(TokenTable, vocabulary)
        for batch in batches:
            for start in range(0, len(batch), 500):
                texts = [text or "" for text in batch.column(2)[start : start + 500].to_pylist()]
                split = [[word.decode() for word in text.encode().split()] for text in texts]
                rows = []
                for text, words in zip(texts, table.look_up(split)):
                    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
                    chars = len(text) - sum(map(text.count, WHITE_SPACE))
                    rows.append((len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words), *table.measure(words)))
                yield pa.record_batch([*(batch.column(i)[start : start + 500] for i in (0, 1)), *map(pa.array, zip(*rows))], names)

    names = [field.split(" ")[0] for field in COUNTS.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")), F.col("text").cast("string")).mapInArrow(count, COUNTS)


def fertility_bands(counts: DataFrame) -> DataFrame:
    """Per language and script: lowest and highest accepted distance of each of ``MEASURES`` from its median.

    Measured over all documents that pass the plain rules: those of the language
    and script if there are enough, else those of the script, else the whole corpus.
    """
    clean = counts.filter("not base_failed")
    groups, levels = clean.select("lang", "script").distinct(), []
    for keys in (["lang", "script"], ["script"], []):
        bands = _bands(clean, keys)
        levels.append(f"bands_{len(keys)}")
        bands = bands.select(*keys, F.struct(*[name for name in bands.columns if name not in keys]).alias(levels[-1]))
        groups = _joined(groups, bands, keys, "left")
    return saved(groups.select("lang", "script", F.coalesce(*levels).alias("bands")).select("lang", "script", "bands.*"), "bands")


def _joined(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    return rows.join(broadcast_if_small(groups), keys, how) if keys else rows.crossJoin(F.broadcast(groups))


def _bands(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Medians and limits of every group by ``keys`` with enough documents; without keys, of all documents."""
    medians = clean.groupBy(*keys).agg(F.count("*").alias("documents"), *[F.percentile_approx(name, 0.5, 10_000).alias(f"{name}_median") for name in MEASURES])
    medians = saved(medians.filter(F.col("documents") >= (LEAST_DOCUMENTS if keys else 1)).drop("documents"), "medians")
    quartiles = [F.percentile_approx(_distance(name), [0.25, 0.75], 10_000).alias(name) for name in MEASURES]
    each = _joined(clean, medians, keys).groupBy(*keys).agg(*quartiles)
    limits = [(F.element_at(name, i) * width).alias(f"{name}_{end}") for name, (width, _) in MEASURES.items() for i, end in ((1, "low"), (2, "high"))]
    return saved(_joined(each.select(*keys, *limits), medians, keys), "group-bands")


def _distance(name: str) -> Column:
    distance = F.col(name) - F.col(f"{name}_median")
    return distance * F.sqrt("n_tokens") if MEASURES[name][1] else distance


def quality(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, lang, text).

    Adds to ``COUNTS`` the ``MEASURES``, ``base_failed`` (under ``LEAST_WORDS``
    words, or over half of them in repeated windows) and ``kept``. Texts without
    words fail; null is a language of its own. ``vocabulary`` is the path of a
    sentencepiece model with byte fallback.
    """
    per_token = lambda name: F.when(F.col("n_tokens") > 0, F.col(name) / F.col("n_tokens"))
    repeated = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    counts = saved(text_counts(docs, vocabulary), "text-counts").withColumns(
        {"chars_per_token": per_token("word_chars"), "byte_share": per_token("n_byte_tokens"), "base_failed": (F.col("n_words") < LEAST_WORDS) | repeated}
    )
    inside = {name: _distance(name).between(F.col(f"{name}_low"), F.col(f"{name}_high")) for name in MEASURES}
    fits = inside["chars_per_token"] & (inside["byte_share"] | (F.col("byte_share") <= FREE_BYTE_SHARE)) & inside["token_entropy"]
    judged = counts.join(broadcast_if_small(fertility_bands(counts)), ["lang", "script"], "left")
    return judged.select(*counts.columns, (~F.col("base_failed") & F.coalesce(fits, F.lit(True))).alias("kept"))
