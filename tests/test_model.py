"""Recommender and matching properties on planted taste groups (ratings made up for the test).

Listeners 0-59 rate tracks 0-29: 5 when user_id % 3 == track_id % 3, else 1.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunelens.functions.hashing import md5_bucket
from tunelens.operators import matching, model, recommend
from tunelens.plans.recommender import kept_numbers


@pytest.fixture(scope="module")
def planted(spark):
    rows = [(u, t, 5.0 if u % 3 == t % 3 else 1.0) for u in range(60) for t in range(30)]
    ratings = spark.createDataFrame(rows, "user_id long, track_id long, rating double")
    split = model.split_ratings(ratings, 80, 42)
    train = split.filter(F.col("part") == "train")
    fitted = model.fit_als(train, rank=3, max_iter=10, reg_param=0.05, seed=42, num_blocks=4)
    users = model.user_factors(fitted).persist()
    tracks = model.track_factors(fitted).persist()
    names = spark.createDataFrame([(u, f"listener {u}") for u in range(60)], "user_id long, name string")
    return split, users, tracks, names


def test_split_is_repeatable(planted, spark):
    split, *_ = planted
    again = model.split_ratings(split.select("user_id", "track_id", "rating").repartition(7), 80, 42)
    assert again.select("user_id", "track_id", "part").exceptAll(split.select("user_id", "track_id", "part")).count() == 0
    assert split.filter(F.col("part") == "train").count() == split.filter(F.col("bucket") < 80).count()


def test_matches_stay_in_taste_group(planted):
    _, users, _, names = planted
    matches = matching.similar_listeners(users, names, 5)
    rows = matches.collect()
    assert all(r.user_id != r.match_id for r in rows)
    best = [r for r in rows if r.rank == 1]
    assert len(best) == 60
    assert sum(r.user_id % 3 == r.match_id % 3 for r in best) >= 0.95 * 60
    by_user = {}
    for r in sorted(rows, key=lambda r: (r.user_id, r.rank)):
        by_user.setdefault(r.user_id, []).append(r.similarity)
    assert all(all(a >= b for a, b in zip(v, v[1:])) for v in by_user.values())
    assert all(r.match_name == f"listener {r.match_id}" for r in rows)


def test_recommendations_exclude_and_rank(planted, spark):
    _, users, tracks, _ = planted
    catalogue = spark.createDataFrame([(t, f"t{t}", "a") for t in range(30)], "track_id long, title string, artist string")
    excluded = spark.createDataFrame([(u, t) for u in range(60) for t in range(u % 3, 15, 3)], "user_id long, track_id long")
    recs = recommend.recommend_new_tracks(users, tracks, excluded, catalogue, 5).collect()
    banned = {(u, t) for u in range(60) for t in range(u % 3, 15, 3)}
    assert not any((r.user_id, r.track_id) in banned for r in recs)
    assert sum(r.user_id % 3 == r.track_id % 3 for r in recs) >= 0.95 * len(recs)
    assert len(recs) == 60 * 5
    top = recommend.recommend_tracks(users, tracks, catalogue, 5).collect()
    assert sum(r.user_id % 3 == r.track_id % 3 for r in top) >= 0.95 * len(top)


def test_unknown_targets_give_no_rows(planted, spark):
    _, users, tracks, _ = planted
    targets = spark.createDataFrame([(3,), (3,), (999,)], "user_id long")
    recs = recommend.top_candidates(users, tracks, 4, targets).collect()
    assert {r.user_id for r in recs} == {3}
    assert len(recs) == 4


def test_predictions_are_dot_products(planted):
    split, users, tracks, _ = planted
    test = split.filter(F.col("part") == "test")
    scored = model.predict_pairs(test, users, tracks)
    metrics = model.regression_metrics(scored).first()
    assert metrics["rows_scored"] == scored.count() > 0
    assert metrics["rmse"] >= metrics["mae"] >= 0
    assert metrics["rmse"] < 1.0


def test_approximate_matches_recall(planted):
    _, users, _, names = planted
    exact = {(r.user_id, r.match_id) for r in matching.similar_listeners(users, names, 5).collect()}
    approx_rows = matching.approx_similar_listeners(users, names, 5, clusters=4, probes=2).collect()
    approx = {(r.user_id, r.match_id) for r in approx_rows}
    assert len(exact & approx) >= 0.9 * len(exact)
    assert {r.user_id for r in approx_rows} == {u for u, _ in exact}
    assert all(r.user_id != r.match_id for r in approx_rows)


def test_excluded_pairs_never_return(planted, spark):
    _, users, tracks, _ = planted
    heard = spark.createDataFrame([(u, t) for u in range(60) for t in range(28)], "user_id long, track_id long")
    rows = recommend.top_candidates(users, tracks, 5, excluded=heard).collect()
    assert {(r.user_id, r.track_id) for r in rows} == {(u, t) for u in range(60) for t in (28, 29)}


def test_ids_beyond_32_bits(spark):
    far = 2**40
    rows = [(far + u, far - t, 5.0 if u % 2 == t % 2 else 1.0) for u in range(12) for t in range(8)]
    fitted = model.fit_als(spark.createDataFrame(rows, "user_id long, track_id long, rating double"), rank=2, num_blocks=2)
    assert {r.user_id for r in model.user_factors(fitted).collect()} == {far + u for u in range(12)}
    pairs = spark.createDataFrame(rows, "user_id long, track_id long, rating double")
    scored = model.predict_pairs(pairs, model.user_factors(fitted), model.track_factors(fitted))
    assert model.regression_metrics(scored).first()["rmse"] < 0.5


def test_probes_grow_until_recall_holds(planted):
    _, users, _, names = planted
    exact = {(r.user_id, r.match_id) for r in matching.similar_listeners(users, names, 5).collect()}
    found = {(r.user_id, r.match_id) for r in matching.approx_similar_listeners(users, names, 5, clusters=12, probes=1, recall=1.0).collect()}
    assert found == exact


def test_tuning_takes_the_best_setting_and_no_test_pair(planted, monkeypatch):
    split, *_ = planted
    fitted, fit = [], model.fit_als
    monkeypatch.setattr(model, "fit_als", lambda train, **setting: fitted.append(train.select("user_id", "track_id")) or fit(train, num_blocks=2, **setting))
    train = split.filter("part = 'train'")
    table, best = model.tune_als(train, {"rank": [1, 3], "reg_param": [0.01, 5.0], "max_iter": [8]}, parallelism=1)
    errors = {(row["rank"], row.reg_param): row.validation_rmse for row in table.collect()}
    # Three taste groups need three dimensions, and strong regularisation flattens them.
    assert min(errors, key=errors.get) == (3, 0.01) == (best["rank"], best["reg_param"])
    validating = train.filter(md5_bucket(43, "user_id", "track_id") < 20).select("user_id", "track_id")
    assert len(fitted) == 4 and validating.count() > 100
    for pairs in fitted:
        assert pairs.join(validating.union(split.filter("part = 'test'").select("user_id", "track_id")), ["user_id", "track_id"], "left_semi").count() == 0


def test_folded_in_vectors_minimise_the_regularised_error(planted, spark):
    _, _, tracks, _ = planted
    vectors = {row.track_id: np.array(row.features, float) for row in tracks.collect()}
    pairs = [(1, t, float(1 + t % 3)) for t in range(10)] + [(2, 4, 3.0), (2, 999, 5.0), (3, 999, 1.0)]
    got = {row.user_id: np.array(row.features) for row in model.fold_in(spark.createDataFrame(pairs, "user_id long, track_id long, rating double"), tracks, 0.05).collect()}
    assert set(got) == {1, 2}
    for user, found in got.items():
        y, r = map(np.array, zip(*((vectors[t], rating) for u, t, rating in pairs if u == user and t in vectors)))
        # At the minimum the gradient vanishes.
        assert np.allclose(y.T @ (y @ found - r) + 0.05 * len(r) * found, 0, atol=1e-9)


def test_numbers_are_kept_and_continued(spark, tmp_path):
    pairs = lambda *ids: spark.createDataFrame([(i, 10 * i) for i in ids], "user_id long, track_id long")
    table = lambda numbers: {row.user_id: row.user_number for row in numbers.users.collect()}
    first = table(kept_numbers(pairs(5, 3, 2**40), str(tmp_path)))
    again = table(kept_numbers(pairs(3, 4, 2**50), str(tmp_path)))
    assert sorted(first.values()) == [0, 1, 2] and sorted(again.values()) == [0, 1, 2, 3, 4]
    assert first.items() <= again.items()
