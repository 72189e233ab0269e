"""The blocked top-k equals a brute-force ranking (random vectors made up for the test)."""

from __future__ import annotations

import numpy as np

from tunelens.operators.blocked import BlockSearch, top_k_inner_product


def brute_force(left, right, k, normalize, exclude_self):
    out = {}
    for lid, lv in left:
        lv = np.asarray(lv, dtype=np.float64)
        if normalize and np.linalg.norm(lv) == 0:
            continue
        scored = []
        for rid, rv in right:
            rv = np.asarray(rv, dtype=np.float64)
            if exclude_self and rid == lid:
                continue
            if normalize:
                if np.linalg.norm(rv) == 0:
                    continue
                s = float(lv @ rv / (np.linalg.norm(lv) * np.linalg.norm(rv)))
            else:
                s = float(lv @ rv)
            scored.append((-s, rid))
        scored.sort()
        out[lid] = [(rid, -s) for s, rid in scored[:k]]
    return out


def run(spark, left, right, k, normalize=False, exclude_self=False, block_rows=7):
    ldf = spark.createDataFrame(left, "user_id long, features array<float>")
    rdf = spark.createDataFrame(right, "track_id long, features array<float>")
    res = top_k_inner_product(ldf, rdf, k, "user_id", "track_id", normalize=normalize, exclude_self=exclude_self, block_rows=block_rows)
    got = {}
    for r in res.orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append((r.track_id, r.score))
    return got


def assert_same(got, want):
    assert set(got) == set(want)
    for key in want:
        assert [t for t, _ in got[key]] == [t for t, _ in want[key]], key
        for (_, a), (_, b) in zip(got[key], want[key]):
            assert abs(a - b) < 1e-9


def test_dot_product_top_k_with_ties(spark):
    rng = np.random.default_rng(7)
    left = [(i, rng.normal(size=4).astype(np.float32).tolist()) for i in range(23)]
    right = [(100 + j, rng.normal(size=4).astype(np.float32).tolist()) for j in range(31)]
    right += [(200, right[0][1]), (150, right[0][1])]  # exact score ties
    want = brute_force([(i, np.float32(v)) for i, v in left], [(j, np.float32(v)) for j, v in right], 5, False, False)
    assert_same(run(spark, left, right, 5), want)


def test_cosine_excludes_self_and_zero_vectors(spark):
    rng = np.random.default_rng(11)
    vecs = [(i, rng.normal(size=3).astype(np.float32).tolist()) for i in range(19)]
    vecs.append((50, [0.0, 0.0, 0.0]))
    want = brute_force([(i, np.float32(v)) for i, v in vecs], [(i, np.float32(v)) for i, v in vecs], 4, True, True)
    ldf = spark.createDataFrame(vecs, "user_id long, features array<float>")
    res = top_k_inner_product(ldf, ldf.withColumnRenamed("user_id", "match_id"), 4, "user_id", "match_id", normalize=True, exclude_self=True, block_rows=5)
    got = {}
    for r in res.orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append((r.match_id, r.score))
    assert 50 not in got
    assert all(50 not in [m for m, _ in v] for v in got.values())
    assert_same(got, want)


def test_small_blocks_groups_and_excluded_pairs(spark):
    rng = np.random.default_rng(3)
    left = [(i, i % 3, rng.normal(size=4).tolist()) for i in range(60)]
    right = [(100 + j, j % 3, rng.normal(size=4).tolist()) for j in range(90)]
    ldf = spark.createDataFrame(left, "user_id long, part int, features array<double>")
    rdf = spark.createDataFrame(right, "track_id long, part int, features array<double>")
    for rows in (2, 11, 100):
        got = top_k_inner_product(ldf, rdf, 3, "user_id", "track_id", group_col="part", block_rows=rows).orderBy("user_id", "rank").collect()
        want = [(i, found) for i, part, v in left for found, _ in brute_force([(i, v)], [(j, w) for j, other, w in right if other == part], 3, False, False)[i]]
        assert [(row.user_id, row.track_id) for row in got] == want
    # Every listener has a list of their own, one of them all tracks but two.
    lists = {i: {100 + (7 * i + j) % 90 for j in range(i % 5)} for i, _, _ in left} | {4: set(range(102, 190))}
    pairs = spark.createDataFrame([(i, j) for i, out in lists.items() for j in out] + [(0, 5000)], "user_id long, track_id long")
    got = top_k_inner_product(ldf, rdf, 3, "user_id", "track_id", excluded=pairs, block_rows=13).orderBy("user_id", "rank").collect()
    want = [(i, found) for i, _, v in left for found, _ in brute_force([(i, v)], [(j, w) for j, _, w in right if j not in lists[i]], 3, False, False)[i]]
    assert [(row.user_id, row.track_id) for row in got] == want


def test_short_vectors_that_cannot_win_are_skipped():
    rng = np.random.default_rng(5)
    left, right = rng.normal(size=(500, 6)), rng.normal(size=(30_000, 6)) / np.arange(1, 30_001)[:, None] ** 0.5
    nothing = np.empty(0, np.int64)
    search = BlockSearch(np.arange(500), left, 10, False, (nothing, nothing))
    for block in np.array_split(rng.permutation(30_000), 4):
        search.add(block, right[block])
    best = np.argsort(-(left @ right.T), axis=1)[:, :10]
    assert np.array_equal(search.found.reshape(500, 10), best)
    assert search.compared < 0.4 * 500 * 30_000
