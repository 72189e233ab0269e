"""Periodic runs equal those that a search of every period finds (random texts made up for the test)."""

import random

from tunelens.llm.repetitions import LEAST_WORDS, collapse_repetitions, runs_of_texts


def _every_period(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(LEAST_WORDS, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_search_of_every_period():
    pick, texts = random.Random(2), []
    for _ in range(400):
        words = [b"%d" % pick.randrange(pick.choice([1, 2, 3, 6])) for _ in range(pick.randrange(80))]
        repeated = words[: pick.randrange(1, 30)] * pick.randrange(5)
        texts.append(words + repeated + words[:3])
    found = runs_of_texts(texts)
    assert found == [_every_period(words) for words in texts]
    assert sum(map(len, found)) > 200


def test_long_texts():
    phrase = b"is the same phrase in every line".split()
    lines = [word for i in range(5000) for word in [b"%d" % i, *phrase, b"x%d" % i]]
    assert runs_of_texts([[b"a"] * 50_000, lines, [b"a", b"b"] * 20_000]) == [[(0, 50_000, 1)], [], [(0, 40_000, 2)]]


def test_collapsed_texts_and_odd_rows(spark):
    chorus = "la  la\tlé "
    rows = [(1, "so " + chorus * 5 + "end", 1), (1, "so " + chorus * 5 + "end", 1), (None, None, None), (2, "", 0), (3, chorus * 3, 0), (4, "x" * 2_000_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = [(row.doc_id, row.n_words, [tuple(run) for run in row.runs], row.collapsed) for row in collapse_repetitions(docs).collect()]
    run = (1, 17, [(1, 15, 3)], "so la la lé end")
    assert got == [run, run, (None, 0, [], ""), (2, 0, [], ""), (3, 9, [], " ".join((chorus * 3).split())), (4, 1, [], "x" * 2_000_000)]
    assert collapse_repetitions(docs.limit(0)).collect() == []
