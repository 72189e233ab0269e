"""Decontamination, near-duplicate removal and line templates against plain rewrites of their rules."""

import hashlib
import random
import re

import numpy as np
import xxhash

from tunelens.llm import decontaminate, line_templates, simhash
from tunelens.llm.components import connected_components

DOCS = "doc_id long, text string"


def test_contamination_equals_search_of_every_window(spark):
    pick = random.Random(3)
    text = lambda n: " ".join(pick.choice(["Ab", "cd", "é", "x1", "f,g"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([0, 1, 3, 9, 10, 12, 30])] + [(7, None), (None, text(11))]
    docs = [(i, text(pick.randrange(40))) for i in range(60)] + [(60, None), (61, ""), (62, f"start {items[6][1].replace('b', 'B')} end")]
    # Only long texts repeat by chance here; the shortest items would match everywhere.
    items = [item for item in items if item[0] not in (1, 2)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))
    expected = {}
    for doc_id, doc in docs:
        words, hit, found = split(doc), set(), set()
        for item_id, item in items:
            other = split(item)
            size = min(10, len(other))
            for start in range(len(other) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == other[start : start + size]:
                        hit.update(range(at, at + size))
                        found.update(() if item_id is None else [item_id])
        ids = ",".join(sorted(map(str, found)))
        expected[doc_id] = (len(words), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit))
    got = decontaminate.contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {row[0]: tuple(row[1:]) for row in got.collect()} == expected
    assert expected[62][4]


def test_simhash_counts_bits_of_shingles():
    text = "One two  THREE\tfour\nfive Ünter"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(4)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > 4)
    assert simhash.simhash(text) == expected
    assert simhash.simhash("One two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0


def test_links_join_all_fingerprints_in_reach(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 40)
    pick = np.random.default_rng(5)
    values = set(pick.integers(0, 2**63, 50).tolist())
    for value in list(values)[:6]:
        for _ in range(30):
            value ^= 1 << int(pick.integers(0, 63))
            values.add(value)
    values = sorted(values)
    nodes = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long").select("fingerprint", "node")
    got = {row.node: row.component for row in connected_components(simhash.links(nodes)).collect()}
    label = list(range(len(values)))
    for _ in values:
        for i, x in enumerate(values):
            label[i] = min(label[j] for j, y in enumerate(values) if (x ^ y).bit_count() <= 2)
    assert [got.get(i, i) for i in range(len(values))] == label
    assert len(set(label)) < len(values) / 2


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {row.node: row.component for row in got} == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    docs = spark.createDataFrame([(5, text, 1), (3, text, 2), (9, text + " end", 3), (4, "other words", 4), (1, None, 5), (2, "", 6)], DOCS + ", fingerprint int")
    groups = {row.doc_id: row.component_id for row in simhash.near_duplicates(docs).collect()}
    assert (groups[5], groups[3], groups[4], groups[1], groups[2]) == (3, 3, 4, 1, 1)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {1, 3, 4} | {9} - ({9} if groups[9] == 3 else set())


def test_lines_of_recurring_templates_stay_once(spark):
    names = ["ann", "bob", "eve", "kim"]
    docs = [(i, f"Own line number {'abcd'[i]} with quite different {name} words\nPosted on 2024-01-0{i} by {name} in the travel section today\nYes") for i, name in enumerate(names)]
    docs += [(10, None), (11, "")]
    got = {row.doc_id: row for row in line_templates.drop_recurring_lines(spark.createDataFrame(docs, DOCS)).collect()}
    assert "by ann" in got[0].text and got[0].n_dropped == 0
    for i in (1, 2, 3):
        assert "Posted" not in got[i].text and got[i].text.endswith("Yes")
    assert got[10].text is None and got[10].n_lines == 0 and got[11].text == ""


def test_rows_repeated_in_one_document_are_no_template(spark):
    rows = "\n".join(f"Item {i} of the price list costs {i} coins" for i in range(20))
    got = line_templates.drop_recurring_lines(spark.createDataFrame([(1, rows), (2, "Nothing of the kind is in here")], DOCS)).collect()
    assert sum(row.n_dropped for row in got) == 0


def test_recurring_values_of_variable_fields_are_not_fixed(spark):
    names, sections = [f"name{chr(97 + i)}" for i in range(12)], [f"part{chr(97 + i)}" for i in range(12)]
    pairs = [(name, section) for name in names for section in sections] + [(names[0], sections[0])] * 5
    docs = [(i, f"Posted on 2024-01-01 by {name} in the {section} section today") for i, (name, section) in enumerate(pairs)]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(docs, DOCS)).collect()
    assert {row.doc_id for row in got if not row.n_dropped} == {0}


def test_long_passages_of_two_documents_stay_once(spark):
    long, short = " ".join(f"word{chr(97 + i)}" for i in range(26)), "Only a few words are here"
    got = line_templates.drop_recurring_lines(spark.createDataFrame([(i, f"{long}\n{short}") for i in (1, 2)], DOCS)).collect()
    assert {row.doc_id: row.text for row in got} == {1: f"{long}\n{short}", 2: short}


def test_short_lines_and_scripts_without_spaces(spark):
    # The Chinese lines are made up for this test.
    notice, chinese = "All rights reserved.", "本网站的全部内容未经许可不得转载或者复制"
    docs = [(i, f"{notice}\n\n{chinese}\n{i}\nYes\nOwn{chr(97 + i)}") for i in range(14)]
    got = {row.doc_id: row.text for row in line_templates.drop_recurring_lines(spark.createDataFrame(docs, DOCS)).collect()}
    assert got == {0: docs[0][1]} | {i: f"\n{i}\nYes\nOwn{chr(97 + i)}" for i in range(1, 14)}


def test_sentences_that_start_alike_are_no_template(spark):
    # Made-up sentences, each in one document.
    ends = "why how him her them when where what whom enough yet it".split()
    docs = [(i, f"I do not know {end}\nThe people of the old town came to know {end}") for i, end in enumerate(ends)]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(docs, DOCS))
    assert got.filter("n_dropped > 0").count() == 0
