"""Language identification, likelihoods and quality rules: held-out accuracy and plain rewrites."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunelens.llm import fertility, language_id, recurrent_lm

def _learn():
    return F.col("doc_id") % 4 != 2


def _invented(spark):
    """Made-up texts: each language joins syllables of its own."""
    pick = random.Random(1)
    syllables = {"aa": ["ka", "mo", "ri", "tu"], "bb": ["str", "ung", "eich", "pf"], "cc": ["ción", "ll", "ue", "os"]}
    word = lambda of: "".join(pick.choice(of) for _ in range(pick.randrange(1, 4)))
    rows = [(i, " ".join(word(syllables[lang]) for _ in range(40)), lang) for i in range(240) for lang in [pick.choice(list(syllables))]]
    return spark.createDataFrame(rows + [(1000, None, "aa"), (1001, "123 !?", None), (1002, "日本語の文章です" * 20, None)], "doc_id long, text string, lang string")


def test_languages_of_held_out_texts(spark):
    docs = _invented(spark)
    got = {row.doc_id: row for row in language_id.identify(docs, _learn()).collect()}
    held_out = [row for row in docs.collect() if row.doc_id % 4 == 2 and row.doc_id < 1000]
    assert all(got[row.doc_id].lang_pred == row.lang and got[row.doc_id].accepted for row in held_out)
    assert got[1000].lang_pred == got[1001].lang_pred == "und" and not got[1001].accepted
    assert not got[1002].accepted
    assert all(0 <= row.score <= 1 for row in got.values())


def test_rejection_is_calibrated_on_other_documents(spark, monkeypatch):
    parts, fit, judge = [], language_id.CharacterModels.fit, language_id._entropies
    monkeypatch.setattr(language_id.CharacterModels, "fit", lambda counts: parts.append({word for words in counts.values() for word in words}) or fit(counts))
    monkeypatch.setattr(language_id, "_entropies", lambda docs, address: parts.append({row.text for row in docs.collect()}) or judge(docs, address))
    for size, sample in ((300, 500), (300, 60)):
        parts.clear()
        # Every text is one word of its own, made up of letters.
        name = lambda i: "".join("abcdefghij"[int(digit)] for digit in str(i)) * 15
        language_id.fit(spark.createDataFrame([(i, name(i), "xx") for i in range(size)], "doc_id long, text string, lang string"), sample)
        learnt, calibrating = parts
        assert not learnt & calibrating and len(learnt) >= 40 and len(calibrating) >= 40


def test_character_chances_sum_to_one():
    models = language_id.CharacterModels.fit({"x": {"abab": 3, "bac": 1, "ca": 2}, "y": {"ccc": 1}})
    total = np.zeros(2)
    for symbol in ("a", "b", "c", "é"):
        symbols, _ = language_id._letters([symbol])
        total += np.exp(models.arrays["log1"][np.searchsorted(models.arrays["keys1"], language_id._hashes(symbols)[1][1])]) if symbol != "é" else np.exp(models.arrays["unseen"] + models.arrays["left1"][0])
    symbols, _ = language_id._letters([""])
    total += np.exp(models.arrays["log1"][np.searchsorted(models.arrays["keys1"], language_id._hashes(symbols)[1][0])])
    assert np.allclose(total, 1)


def test_network_gradients():
    network, random_state = recurrent_lm.GatedNetwork(), np.random.default_rng(0)
    network.arrays = {name: array.astype(float) for name, array in network.arrays.items()}
    classes, state = random_state.integers(0, 4, (6, 3)), random_state.normal(size=(3, recurrent_lm.STATE))
    gradients = network.gradients(classes, state)[0]
    for name, at in [("inputs", (2, 5)), ("inputs", (1, 20)), ("inputs", (3, 40)), ("state", (3, 4)), ("state", (3, 20)), ("state", (3, 40)), ("outputs", (2, 2)), ("bias", (1,))]:
        array, losses = network.arrays[name], []
        for change in (1e-5, -2e-5):
            array[at] += change
            losses.append(network.gradients(classes, state)[2])
        array[at] += 1e-5
        assert gradients[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-4, abs=1e-8)


def test_network_gradients_inside_classes():
    network, random_state = recurrent_lm.GatedNetwork(), np.random.default_rng(0)
    network.arrays = {name: array.astype(float) for name, array in network.arrays.items()}
    first = 1 + recurrent_lm.OWN_CLASSES
    tokens = first + random_state.integers(0, 2, (9, 4)) + recurrent_lm.CLASSES * random_state.integers(0, 3, (9, 4))
    state = random_state.normal(size=(4, recurrent_lm.STATE))
    gradients = network.gradients(tokens, state)[0]
    for name, at in [("words", (0, 3, 1)), ("words", (1, 5, 0)), ("words", (1, 2, 9)), ("inputs", (tokens[2, 1], 7)), ("inputs", (tokens[0, 0], 40)), ("state", (3, 20))]:
        array, losses = network.arrays[name], []
        for change in (1e-5, -2e-5):
            array[at] += change
            losses.append(network.gradients(tokens, state)[2])
        array[at] += 1e-5
        assert gradients[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-4, abs=1e-8) and gradients[name][at] != 0


def test_words_of_a_class_follow_the_words_before(spark):
    # Made-up texts: "axyz" and "bxyz" share a class by ending, and only the word before tells which of them comes.
    pick, frequent = random.Random(5), [f"w{i}" for i in range(recurrent_lm.OWN_CLASSES)]
    pairs = {"xleft": "axyz", "xright": "bxyz"}
    text = lambda: " ".join(" ".join([*pick.sample(frequent, 6), left, pairs[left]]) for left in pick.choices(list(pairs), k=12))
    texts = [text() for _ in range(600)]
    odd = " ".join(f"xleft {right}" for right in ["bxyz"] * 12), " ".join(f"xleft {right}" for right in ["axyz"] * 12)
    docs = spark.createDataFrame([*enumerate(texts), (1000, odd[0]), (1001, odd[1])], "doc_id long, text string")
    got = {row.doc_id: row for row in recurrent_lm.log_likelihood(docs, F.col("doc_id") < 600).filter("doc_id >= 1000").collect()}
    assert got[1001].score - got[1000].score > got[1001].base_score - got[1000].base_score + 3


def test_likelihoods_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(recurrent_lm, "COMMON_WORDS", 30)
    docs = _invented(spark)
    got = {row.doc_id: row for row in recurrent_lm.log_likelihood(docs, _learn()).collect()}
    texts = {row.doc_id: [*(row.text or "").lower().split(), "\n"] for row in docs.collect()}
    counts = Counter(word for doc_id, words in texts.items() if doc_id % 4 != 2 for word in words)
    total = sum(counts.values())
    for doc_id, words in texts.items():
        base = sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in words)
        row = got[doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(word in counts for word in words), total)
        assert row.base_score == pytest.approx(base)
    held_out = [row for doc_id, row in got.items() if doc_id % 4 == 2]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_quality_counts(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pick = random.Random(2)
    texts = ["\n".join(" ".join(pick.choice("a bb é# c$ ddd".split()) for _ in range(pick.randrange(5))) for _ in range(pick.randrange(30))) for _ in range(40)]
    texts += [None, "", " ".join(f"word{i}" for i in range(80)), "x " * 80, "a\x1cb c"]
    got = {row.doc_id: row for row in fertility.quality(spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "doc_id long, text string, lang string"), vocabulary).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = [word.decode() for word in text.encode().split()]
        windows = [tuple(words[at : at + 3]) for at in range(len(words) - 2)]
        repeated = {at + shift for at, window in enumerate(windows) if windows.count(window) > 1 for shift in range(3)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert got[42].kept and not got[43].kept and not got[40].kept


def test_repeated_words_with_large_numbers():
    for first in (0, 1 << 21, 1 << 30):
        words = np.array([5, 1, 2, 3, 9, 1, 2, 3, 8, 1, 2, 4]) + first
        assert fertility.repeated_words(words) == 6


def test_small_groups_are_judged_by_wider_ones(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pick = random.Random(4)
    words = "the people of this city have many good reasons to read about water and music every other day in their house".split()
    text = lambda: " ".join(pick.choice(words) for _ in range(120))
    # The last text is made up to look wrongly decoded.
    broken = " ".join("".join(pick.choice("ÃÂ¤¶¼Ÿ©¢€™") for _ in range(9)) for _ in range(120))
    docs = [(i, text(), "en") for i in range(150)] + [(200, text(), "xx"), (201, broken, "xx")]
    kept = {row.doc_id: row.kept for row in fertility.quality(spark.createDataFrame(docs, "doc_id long, text string, lang string"), vocabulary).collect()}
    assert kept[200] and not kept[201]


def test_network_learns_from_all_documents(spark, monkeypatch):
    # Made-up texts; every one of them must reach a task, and several tasks' weights are averaged.
    monkeypatch.setattr(recurrent_lm, "TASK_WORDS", 20_000)
    seen, learn = [], recurrent_lm.learn_round
    monkeypatch.setattr(recurrent_lm, "learn_round", lambda network, texts, rate: seen.append(texts) or learn(network, texts, rate))
    docs = spark.createDataFrame([(i, "one two three four " * 10) for i in range(1500)], "doc_id long, text string")
    got = recurrent_lm.log_likelihood(docs, F.lit(True)).agg(F.sum("score"), F.sum("base_score")).first()
    assert seen[0].count() == 1500 and seen[0].select("part").distinct().count() == 4
    assert got[0] > got[1]
