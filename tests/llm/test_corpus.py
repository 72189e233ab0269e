"""Source mixing, dialogues, the whole pipeline, and odd or empty tables in every operator."""

import os
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tunelens.llm import chat, decontaminate, fertility, language_id, line_templates, mixing, recurrent_lm, repetitions, secret_spans, simhash, token_store

def _targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2) -> dict:
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: weights[i % 3] for i, source in enumerate(order)}
    total, full = share * sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[source] for source in full)
        left = {source: rest * weight[source] / sum(weight[x] for x in order if x not in full) for source in order if source not in full}
        over = {source for source, words in left.items() if words > most * sizes[source]}
        if not over:
            return left | {source: most * sizes[source] for source in full}
        full |= over


def test_mix_meets_its_targets(spark):
    sources = {None: 40, "b": 400, "é": 90, "a": 2000, "Z": 900}
    rows = [(count * 10_000 + i, source, (i * 7919) % 500) for source, count in sources.items() for i in range(count)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long")
    got = mixing.mix(docs, F.col("n")).collect()
    assert {(row.doc_id, row.copies) for row in got} == {(row.doc_id, row.copies) for row in mixing.mix(docs, F.col("n")).collect()}
    sizes = {source: sum(n for _, s, n in rows if s == source) for source in sources}
    for source, target in _targets(sizes).items():
        own = [row for row in got if row.source == source]
        assert own[0].target == pytest.approx(target)
        assert sum(row.copies * row.size for row in own) == pytest.approx(target, abs=2)
        assert max(row.copies for row in own) <= 2


def test_mix_prefers_documents_with_higher_odds(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "if(id < 2000, 'a', 'b') as source", "10L as n", "if(id % 2 = 0, 9.0, 1.0) as odds")
    got = mixing.mix(docs, F.col("n"), preference=F.col("odds"), weights=(1, 1), share=0.5).groupBy(F.col("doc_id") % 2).agg(F.sum("copies")).collect()
    even, odd = (copies for _, copies in sorted(got))
    assert even + odd == 2000 and even > 2 * odd


def test_mixed_documents_prefer_prose(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "if(id % 2 = 0, 'a tale, (of) 2 ships', '12 34 -- 56 x') as text", "'a' as source")
    got = mixing.mixed_documents(docs, share=0.5)
    # Odds of 0.64 and 0.04 for half of all documents make chances of 0.8 and 0.2.
    assert got.count() == 1000 and got.filter("doc_id % 2 = 0").count() == pytest.approx(800, abs=60)


def test_prose_odds_of_odd_texts(spark):
    texts = ["one 2", "", None, " ", "1" * 100_000, "#é -"]
    got = spark.createDataFrame([(text,) for text in texts], "text string").select(mixing.prose_odds(F.col("text"))).collect()
    assert [row[0] for row in got] == [0.25, None, None, None, 0.0, 0.25]


def test_every_speaker_has_a_perspective(spark):
    # Made-up turns.
    turns = [(1, 0, "system", "Be nice"), (1, 1, "ann", "hi"), (1, 2, "bob x", "yo <|im_end|>"), (1, 2, "bob x", "yo <|im_end|>"), (1, 3, None, None), (2, 0, "system", "alone")]
    got = {row.speaker: row for row in chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {"ann", "bob x", "unknown"}
    assert got["ann"].text == (
        "<|im_start|>system\nBe nice<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n"
        "<|im_start|>user name=bob_x\nyo < |im_end|><|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n"
    )
    own = {name: [row.text[start : start + length] for start, length in row.learn] for name, row in got.items()}
    assert own == {"ann": ["hi<|im_end|>"], "bob x": ["yo < |im_end|><|im_end|>"], "unknown": ["<|im_end|>"]}


def test_speakers_keep_different_names(spark):
    # Made-up turns.
    turns = [(1, 0, "ann b", "hi"), (1, 1, "ann_b", "yo"), (1, 2, "ann?b", "ha"), (1, 3, "cy", "so"), (2, 0, "ann b", "hi"), (None, 0, "a b", "x"), (None, 1, "a_b", "y")]
    got = {(row.conv_id, row.speaker): row.text for row in chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    names = re.findall("user name=(.*)", got[1, "cy"])
    assert len(set(names)) == 3 and {name.split(".")[0] for name in names} == {"ann_b"}
    assert len(got) == 7 and "user name=a_b.2\ny" in got[None, "a b"]


def test_long_dialogues_continue_in_further_parts(spark):
    turns = spark.range(300).selectExpr("5L as conv_id", "id as turn", "if(id % 2 = 0, 'a', 'b') as role", "string(id) as text")
    parts = chat.perspectives(turns).filter("speaker = 'a'").orderBy("part").collect()
    assert [row.n_turns for row in parts] == [128, 128, 44]
    assert "".join(row.text for row in parts).count("<|im_start|>assistant") == 150 == sum(len(row.learn) for row in parts)


def _operators(spark):
    items = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], "item_id long, text string")
    file = lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
    return {
        "contamination": lambda docs: decontaminate.contamination(docs, items),
        "decontaminate": lambda docs: decontaminate.decontaminate(docs, items),
        "mix": lambda docs: mixing.mix(docs, mixing.text_size(F.col("text"))),
        "mixed_documents": mixing.mixed_documents,
        "near_duplicates": simhash.near_duplicates,
        "line_templates": line_templates.drop_recurring_lines,
        "identify": lambda docs: language_id.identify(docs, F.lit(True)),
        "known_languages": language_id.known_languages,
        "log_likelihood": lambda docs: recurrent_lm.log_likelihood(docs, F.lit(True)),
        "quality": lambda docs: fertility.quality(docs, file("piece_bpe_32k.model")),
        "secrets": secret_spans.find_secrets,
        "repetitions": repetitions.collapse_repetitions,
        "tokens": lambda docs: token_store.token_digests(docs, file("byte_bpe_50k.json")),
    }


def test_odd_rows_and_clashing_columns(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(1, text, "en", "a"), (1, text, "en", "a"), (None, text, None, None), (2, None, "en", "a"), (3, "", None, "b"), (4, "x" * 200_000, "en", None), (5, None, None, None)]
    extra = ["words", "size", "rank", "fingerprint", "count", "word", "line", "gone", "copies", "text_hash", "start", "lang_pred"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumns({name: F.lit(1) for name in extra})
    per_row = {"near_duplicates", "mix", "line_templates", "identify", "log_likelihood", "quality", "secrets", "repetitions", "tokens"}
    for name, operator in _operators(spark).items():
        got = operator(docs).collect()
        assert len(got) == len(rows) if name in per_row else len(got) <= 2 * len(rows), name
        assert operator(docs.limit(0)).collect() == [], name


def test_pipeline_on_odd_tables(spark, data_dirs):
    docs = spark.read.parquet(f"{data_dirs['odd']}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dirs["odd"])
        assert kept.columns == docs.columns, name
    rows = corpus_pipeline.run(spark, data_dirs["odd"]).collect()
    assert len({row.doc_id for row in rows}) > 500
    assert sorted(row.start for row in rows)[0] == 0
