"""Popularity picks and hit counts against a plain computation; neighbours against an exact search."""

from __future__ import annotations

import random

import numpy as np

from tunelens.operators import backtest, encoding, matching, prepare
from tests.fixtures import golden_tables


def test_popular_tracks_skip_what_was_heard(spark):
    rng = random.Random(5)
    past = {(u, t): float(rng.randint(1, 3)) for u in range(12) for t in rng.sample(range(15), rng.choice([1, 4, 9, 15]))}
    plays: dict[int, float] = {}
    for (_, track), n in past.items():
        plays[track] = plays.get(track, 0) + n
    chart = sorted(plays, key=lambda t: (-plays[t], t))
    want = {(u, t) for u in range(12) for t in [t for t in chart if (u, t) not in past][:4]}
    table = spark.createDataFrame([(*pair, n) for pair, n in past.items()], "user_id long, track_id long, rating double")
    got = backtest.popular_unheard(table, table.select("user_id").distinct(), 4).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_hit_rates(spark):
    pairs = lambda rows: spark.createDataFrame(rows, "user_id long, track_id long")
    new = pairs([(1, 5), (1, 6), (2, 5)])
    assert tuple(backtest.hit_rates(pairs([(1, 5), (1, 7), (2, 8), (2, 9)]), new, "m").first()) == ("m", 2, 3, 1, 0.25, 1 / 3, 0.5)
    assert tuple(backtest.hit_rates(pairs([]), pairs([]), "m").first()) == ("m", 0, 0, 0, None, None, None)


def test_only_new_tracks_of_known_listeners_count(spark):
    facts = prepare.play_facts(*golden_tables(spark))
    past, later = backtest.pairs_around(facts, "2024-01-09")
    assert {tuple(r) for r in past.collect()} == {(0, 10, 3.0), (0, 11, 1.0)}
    assert {tuple(r) for r in backtest.first_plays(past, later).collect()} == {(0, 12)}


def test_similar_tracks_reach_their_recall(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 5))
    factors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, [0.0] * 5)], "track_id long, features array<double>")
    catalogue = spark.createDataFrame([(i, f"t{i}", None) for i in range(600)], "track_id long, title string, artist string")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = unit @ unit.T
    np.fill_diagonal(scores, -2)
    best = -np.sort(-scores, axis=1)[:, :5]
    rows = matching.similar_tracks(factors, catalogue, 5).collect()
    assert all(abs(r.similarity - scores[r.track_id, r.match_id]) < 1e-9 and r.match_title == f"t{r.match_id}" for r in rows)
    assert {r.track_id for r in rows} == set(range(600))
    assert sum(r.similarity >= best[r.track_id, r["rank"] - 1] - 1e-6 for r in rows) >= 0.9 * best.size


def test_full_features_keep_plays_with_gaps(spark):
    plays, tracks, users = golden_tables(spark)
    facts = prepare.play_facts(plays, tracks.replace("Quiet Field", None, "Artist"), users)
    rows = {r.event_id: r for r in encoding.full_feature_table(facts).collect()}
    assert len(rows) == facts.count()
    gap, whole = rows[11], rows[1]
    assert gap.day_of_week is None and gap.artist_index is None
    assert np.isnan(gap.features.toArray()[0]) and gap.features.toArray()[11:].tolist() == [0.0, 0.0]
    assert not np.isnan(whole.features.toArray()).any() and whole.features.toArray()[11 + whole.artist_index] == 1.0
