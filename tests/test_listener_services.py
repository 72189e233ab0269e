"""Folding-in, explained recommendations and lapse prediction against plain NumPy over the small tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunelens.operators import lapses
from tunelens.plans import jobs
from tunelens.plans.workspace import current_path


@pytest.fixture(scope="module")
def small(spark, data_dirs):
    folder = data_dirs["sf0.001"]
    facts = jobs.build_play_facts(spark, folder).select("user_id", "track_id", (F.col("loaded_at") >= F.lit("2024-01-01").cast("timestamp_ntz")).alias("later"))
    return folder, facts.collect()


def _vectors(table) -> dict[int, np.ndarray]:
    return {row[0]: np.array(row[1], float) for row in table.collect()}


def test_recommendations_name_the_closest_played_track(spark, small):
    folder, facts = small
    played = defaultdict(Counter)
    for user, track, _ in facts:
        played[user][track] += 1
    unit = {track: v / np.linalg.norm(v) for track, v in _vectors(jobs.track_taste_vectors(spark, folder)).items()}
    rows = jobs.explain_recommendations(spark, folder).collect()
    assert {(row.user_id, row.rank, row.track_id) for row in rows} == {(row.user_id, row.rank, row.track_id) for row in jobs.recommend_new_tracks(spark, folder).collect()}
    for row in rows:
        others = {track: unit[track] @ unit[row.track_id] for track in played[row.user_id] if track in unit and track != row.track_id}
        if not others:
            assert row.because_track_id is None and row.similarity is None
            continue
        assert row.similarity == pytest.approx(max(others.values())) == others[row.because_track_id]
        assert row.plays == played[row.user_id][row.because_track_id]


def test_folded_in_listeners_get_the_best_tracks(spark, small):
    folder, facts = small
    rows = jobs.fold_in_listeners(spark, folder).collect()
    tracks = _vectors(spark.read.parquet(current_path(spark, "fold-in/track-factors", folder)))
    top = defaultdict(set)
    for row in jobs.top_songs(spark, folder).collect():
        top[row.user_id].add(row.track_id)
    by_user = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["rank"]):
        by_user[row.user_id].append(row)
    later, earlier = ({user for user, _, is_later in facts if is_later == flag} for flag in (True, False))
    assert by_user.keys() <= later
    for user in later:
        plays = Counter(track for other, track, _ in facts if other == user and track in tracks)
        if not plays:
            assert user not in by_user
            continue
        y, r = np.array([tracks[track] for track in plays]), np.array(list(plays.values()), float)
        x = np.linalg.solve(y.T @ y + 0.01 * len(r) * np.eye(y.shape[1]), y.T @ r)
        scores = sorted(((float(v @ x), -track) for track, v in tracks.items() if track not in top[user]), reverse=True)[:10]
        assert [row.score for row in by_user[user]] == pytest.approx([score for score, _ in scores], rel=1e-6, abs=1e-9)
        assert {row.is_new for row in by_user[user]} == {user not in earlier}


def test_lapse_weights_minimise_the_penalised_loss(spark):
    pick = np.random.default_rng(9)
    features = pick.normal(size=(400, 5)) * [1, 2, 3, 4, 5] + 7
    features[:, 3] = 2.0  # the same for everyone
    lapsed = pick.random(400) < 1 / (1 + np.exp(-(features[:, 0] - 7)))
    gaps = [[None if (i + j) % 50 == 0 else float(value) for j, value in enumerate(row)] for i, row in enumerate(features)]
    rows = [(i, "test" if i % 5 == 0 else "train", bool(lapsed[i]), *gaps[i]) for i in range(400)]
    schema = "user_id long, part string, lapsed boolean, " + ", ".join(f"{name} double" for name in lapses.FEATURES)
    listeners = spark.createDataFrame(rows, schema)
    fitted = lapses.fit_lapses(listeners)
    got = {row.user_id: row.lapse_probability for row in lapses.lapse_probabilities(listeners, fitted).collect()}
    x = np.array([[np.nan if value is None else value for value in row] for row in gaps])
    train = np.arange(400) % 5 != 0
    x = np.where(np.isnan(x), np.nanmean(x[train], axis=0), x)
    deviation = x[train].std(axis=0, ddof=1)
    x = (x - x[train].mean(axis=0)) / np.where(deviation > 1e-9, deviation, np.inf)
    weights = np.array(fitted.weights)
    chance = 1 / (1 + np.exp(-(x @ weights + fitted.intercept)))
    assert [got[i] for i in range(400)] == pytest.approx(chance.tolist(), abs=1e-9)
    # At the minimum the gradient vanishes.
    error = (chance - lapsed)[train]
    assert abs(error.mean()) < 1e-6 and np.abs(error @ x[train] / train.sum() + 2 * 0.005 * weights).max() < 1e-6
    assert weights[0] > 0.5 and weights[3] == 0
    same = lapses.lapse_probabilities(listeners, lapses.fit_lapses(listeners.withColumn("lapsed", F.lit(True))))
    assert {row.lapse_probability for row in same.collect()} == {1.0}
