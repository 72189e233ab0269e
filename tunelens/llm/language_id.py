"""Language identification with interpolated Kneser-Ney character models.

Every language has a model of its words' letters, up to ``ORDER`` letters at a
time. The n-grams of all languages share sorted arrays of hashes, with one
column of log-probabilities per language, so one binary search serves them all.
A text gets the language with the lowest cross-entropy per letter; it is
rejected if even that is far above what known texts of the language show.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.llm.files import new_folder, read_file, write_file
from tunelens.llm.tables import chance, without
from tunelens.llm.words import WordTable, remembered

ORDER = 4
#: Labelled documents per language that the models learn from, and as many others that calibrate rejection; in a
#: language with fewer than twice as many, this share calibrates.
SAMPLE, CALIBRATION_SHARE = 500, 0.25
#: Standard deviations above the mean cross-entropy of calibration texts that are still accepted,
#: and nats per letter, over the root of their number, that short texts may lie above that.
ACCEPTED_DEVIATIONS, SHORT_TEXT_NATS = 8.0, 4.0
#: Letters that a text's score counts at most, as letters of one text aren't independent.
SCORED_LETTERS = 50
UNKNOWN = "und"
BOUNDARY = 0


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all words, each between two boundaries, and every symbol's place in its word."""
    spelled = [f"\0{''.join(filter(str.isalpha, word.lower()))}\0" for word in words]
    symbols = np.frombuffer("".join(spelled).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
    return symbols, np.arange(len(symbols)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _hashes(symbols: np.ndarray) -> list[np.ndarray]:
    """For each order k, from 0: hash of the k symbols that end at each position."""
    found = [np.zeros(len(symbols), np.uint64)]
    for _ in range(ORDER):
        before = np.r_[np.zeros(1, np.uint64), found[-1][:-1]]
        mixed = (before + symbols + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        found.append(mixed ^ (mixed >> np.uint64(29)))
    return found


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``keys``, and whether they are there."""
    places = np.searchsorted(keys, wanted).clip(0, max(0, len(keys) - 1))
    return places, keys[places] == wanted if len(keys) else np.zeros(len(wanted), bool)


class CharacterModels:
    """Interpolated Kneser-Ney models of several languages over shared n-grams."""

    def __init__(self, languages: list[str], arrays: dict[str, np.ndarray]):
        self.languages, self.arrays = languages, arrays

    @classmethod
    def fit(cls, counts: dict[str, dict[str, int]]) -> CharacterModels:
        """``counts`` has the words of every language and how often they occur."""
        languages, parts = sorted(counts), []
        for number, language in enumerate(languages):
            words = list(counts[language])
            symbols, places = _letters(words)
            weights = np.repeat(np.fromiter(counts[language].values(), np.int64, len(words)), np.diff(np.r_[np.flatnonzero(places == 0), len(places)]))
            parts.append((number, _hashes(symbols), places, weights, symbols))
        alphabet = len(set().union(*(np.unique(part[4]).tolist() for part in parts)))
        arrays = {"unseen": np.array([-np.log(alphabet + 1)])}
        lower = np.empty(0, np.uint64), np.empty((0, len(languages)))
        for order in range(1, ORDER + 1):
            rows = []
            for number, hashes, places, weights, _ in parts:
                # Below the highest order an n-gram counts once per symbol seen before it, unless it starts its word.
                whole = np.flatnonzero((places >= order - 1) & (places > 0) & ((places == order - 1) | (order == ORDER)))
                rows.append((number, hashes, whole, weights[whole]))
                if order < ORDER:
                    longer = np.flatnonzero(places >= order)
                    once = longer[np.unique(hashes[order + 1][longer], return_index=True)[1]]
                    rows.append((number, hashes, once, np.ones(len(once), np.int64)))
            gram, context, suffix = (
                np.concatenate([column(hashes, at) for _, hashes, at, _ in rows])
                for column in (lambda h, at: h[order][at], lambda h, at: h[order - 1][at - 1], lambda h, at: h[order - 1][at])
            )
            keys, first, place = np.unique(gram, return_index=True, return_inverse=True)
            seen = np.zeros((len(keys), len(languages)))
            np.add.at(seen, (place, np.repeat([row[0] for row in rows], [len(row[2]) for row in rows])), np.concatenate([row[3] for row in rows]))
            contexts, of = np.unique(context[first], return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, of, seen)
            np.add.at(kinds, of, seen > 0)
            ones, twos = (seen == 1).sum(axis=0), (seen == 2).sum(axis=0)
            discount = (ones + 0.5) / (ones + 2 * twos + 1)
            left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            if order == 1:
                shorter = np.full((len(keys), len(languages)), 1 / (alphabet + 1))
            else:
                shorter = lower[1][np.searchsorted(lower[0], suffix[first])]
            chance = np.maximum(seen - discount, 0) / np.maximum(total, 1)[of] + left[of] * shorter
            lower = keys, chance
            arrays |= {f"keys{order}": keys, f"log{order}": np.log(chance), f"contexts{order}": contexts, f"left{order}": np.log(left)}
        return cls(languages, arrays)

    def score(self, words: list[str]) -> np.ndarray:
        """Per word: its log-probability in each language, then its letters and end (0 for words without letters)."""
        symbols, places = _letters(words)
        hashes = _hashes(symbols)
        result = np.zeros((len(symbols), len(self.languages)))
        waiting = np.flatnonzero(places > 0)
        for order in range(ORDER, 0, -1):
            long = places[waiting] >= order - 1
            now, later = waiting[long], waiting[~long]
            at, there = _find(self.arrays[f"keys{order}"], hashes[order][now])
            result[now[there]] += self.arrays[f"log{order}"][at[there]]
            now = now[~there]
            at, there = _find(self.arrays[f"contexts{order}"], hashes[order - 1][now - 1])
            result[now[there]] += self.arrays[f"left{order}"][at[there]]
            waiting = np.concatenate([now, later])
        result[waiting] += self.arrays["unseen"]
        starts = np.flatnonzero(places == 0)
        lengths = np.diff(np.r_[starts, len(symbols)]) - 1
        sums = np.add.reduceat(result, starts) if len(starts) else np.empty((0, len(self.languages)))
        return np.column_stack([sums, lengths]) * (lengths > 1)[:, None]

    def save(self, folder: str) -> str:
        file = io.BytesIO()
        np.savez(file, languages=np.array(self.languages, str), **self.arrays)
        return write_file(folder, ".npz", file.getvalue())

    @classmethod
    def load(cls, address: str) -> CharacterModels:
        with np.load(io.BytesIO(read_file(address))) as found:
            arrays = dict(found)
        return cls(arrays.pop("languages").tolist(), arrays)


class ScoreTable(WordTable):
    def __init__(self, models: CharacterModels):
        self.models = models
        super().__init__()

    def describe(self, words: list[str]) -> np.ndarray:
        return self.models.score(words)


def _table(address: str) -> ScoreTable:
    return ScoreTable(CharacterModels.load(address))


def _entropies(docs: DataFrame, address: str) -> DataFrame:
    """Add to ``docs``, whose last column is the text, the closest language, cross-entropy, letters and score, and drop the text."""
    names = docs.columns[:-1]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = remembered(_table, address)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch[start : start + 500]
                texts = [(text or "").split() for text in part.columns[-1].to_pylist()]
                sums = np.array([table.rows[words].sum(axis=0) for words in table.look_up(texts)])
                letters = sums[:, -1]
                entropy = -sums[:, :-1] / np.maximum(letters, 1)[:, None]
                best = entropy.min(axis=1)
                score = 1 / np.exp(-(entropy - best[:, None]) * np.minimum(letters, SCORED_LETTERS)[:, None]).sum(axis=1)
                closest = [table.models.languages[i] if n else UNKNOWN for i, n in zip(entropy.argmin(axis=1), letters)]
                columns = [pa.array(closest, pa.string()), pa.array(best), pa.array(letters.astype(np.int64)), pa.array(np.where(letters > 0, score, 0.0))]
                yield pa.record_batch([*part.columns[:-1], *columns], [*names, "lang_pred", "entropy", "letters", "score"])

    kept = "".join(f"`{name}` {kind}, " for name, kind in docs.dtypes[:-1])
    return docs.mapInArrow(judge, f"{kept}lang_pred string, entropy double, letters long, score double")


def fit(docs: DataFrame, sample: int = SAMPLE) -> tuple[str | None, dict[str, tuple[float, float]]]:
    """Models from labelled ``docs`` (doc_id, text, lang), and the mean and deviation of cross-entropy in each language.

    Uses two samples of about ``sample`` whole documents per language, which have
    none in common; ``None`` stands for the models if no labelled text has a letter.
    """
    labelled = docs.filter("lang is not null and text is not null").select("doc_id", "text", F.col("lang").cast("string"))
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}  # one row per language
    if not sizes:
        return None, {}
    learnt = calibrating = F.lit(0.0)
    for language, size in sizes.items():
        learnt = F.when(F.col("lang") == language, min(1 - CALIBRATION_SHARE, sample / size)).otherwise(learnt)
        calibrating = F.when(F.col("lang") == language, min(max(CALIBRATION_SHARE, 1 - sample / size), sample / size)).otherwise(calibrating)
    place = chance("doc_id", F.xxhash64("text"))
    words = labelled.filter(place < learnt).select("lang", F.explode(F.split("text", r"\s+")).alias("word")).groupBy("lang", "word").count()
    counts: dict[str, dict[str, int]] = {}
    for language, word, count in zip(*(column.to_pylist() for column in words.toArrow().columns)):
        if any(map(str.isalpha, word)):
            counts.setdefault(language, {})[word] = count
    if not counts:
        return None, {}
    address = CharacterModels.fit(counts).save(new_folder(docs.sparkSession, "language-models"))
    known = _entropies(labelled.filter(place >= 1 - calibrating).select("lang", "text"), address).filter(f"lang = lang_pred and letters >= {SCORED_LETTERS}")
    spread = known.groupBy("lang").agg(F.avg("entropy"), F.coalesce(F.stddev("entropy"), F.lit(0.0))).collect()
    return address, {language: (mean, deviation) for language, mean, deviation in spread}


def identify(docs: DataFrame, learn: Column) -> DataFrame:
    """Predict the language of every row of ``docs`` (doc_id, text, lang).

    Learns from labelled rows for which ``learn`` holds. Returns ``doc_id``,
    ``lang_pred`` (``UNKNOWN`` for texts that are null or have no letter, or if
    nothing could be learnt), ``entropy`` (nats per letter), ``letters``,
    ``score`` (0 to 1) and ``accepted``.
    """
    address, spread = fit(docs.filter(learn))
    texts = docs.select("doc_id", F.col("text").cast("string"))
    if address is None:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("entropy"), F.lit(0).cast("long").alias("letters"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    limit = F.lit(float("inf"))
    for language, (mean, deviation) in spread.items():
        limit = F.when(F.col("lang_pred") == language, mean + ACCEPTED_DEVIATIONS * deviation).otherwise(limit)
    accepted = (F.col("letters") > 0) & (F.col("entropy") <= limit + SHORT_TEXT_NATS / F.sqrt("letters"))
    return _entropies(texts, address).withColumn("accepted", F.coalesce(accepted, F.lit(False)))


def known_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, lang, ...), with all their columns, in a language learnt from its labelled rows."""
    return without(docs, identify(docs, F.lit(True)).filter("not accepted"))
