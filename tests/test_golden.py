"""Hand-checked values on the small made-up fixture."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.fixtures import golden_tables
from tunelens.operators import encoding, features, prepare, summaries


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


@pytest.fixture(scope="module")
def facts(tables):
    plays, tracks, users = tables
    return prepare.play_facts(plays, tracks, users).persist()


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_facts_drop_unusable_plays(facts):
    ids = sorted(r.event_id for r in facts.select("event_id").collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7, 8, 9, 11]
    zips = {r.listening_zip for r in facts.filter(F.col("user_id") == 0).collect()}
    assert zips == {"01001"}


def test_orphans_have_reasons(tables):
    reasons = by_key(prepare.orphan_plays(*tables), "event_id")
    assert {k: v["reason"] for k, v in reasons.items()} == {10: "no_length", 12: "unknown_track", 13: "unknown_user"}


def test_user_stats_square_the_counts(facts):
    stats = by_key(summaries.user_stats(facts), "user_id")
    assert (stats[0]["play_count"], stats[0]["total_songs"], stats[0]["total_artists"], stats[0]["total_listens"]) == (7, 3, 2, 17)
    assert (stats[1]["play_count"], stats[1]["total_listens"]) == (2, 2)
    assert (stats[2]["play_count"], stats[2]["total_listens"]) == (1, 1)
    assert 3 not in stats


def test_feature_summary(facts):
    f = by_key(features.user_feature_summary(facts, "2024-02-01"), "user_id")
    assert f[0]["mobile_usage_ratio"] == pytest.approx(4 / 7)
    assert f[0]["user_track_diversity"] == pytest.approx(3 / 7)
    assert f[0]["user_repeat_diversity"] == pytest.approx(7 / 17)
    assert (f[0]["user_tenure"], f[0]["days_since_last_listen"]) == (31, 21)
    assert (f[1]["user_tenure"], f[1]["days_since_last_listen"]) == (32, 19)
    assert f[2]["mobile_usage_ratio"] is None and f[2]["user_tenure"] is None and f[2]["days_since_last_listen"] is None


def test_top_lists_and_both_artist_orders(facts):
    songs = summaries.top_songs(facts, 5).filter(F.col("user_id") == 0).orderBy("rank").collect()
    assert [(r.track_id, r.interaction_count) for r in songs] == [(10, 9), (11, 4), (12, 4)]
    heavy = summaries.top_artists(facts, 5).filter(F.col("user_id") == 0).orderBy("rank").collect()
    assert [(r.artist, r.interaction_count) for r in heavy] == [("North Pier", 9), ("Low-Tide", 8)]
    plain = summaries.top_artists(facts, 5, by="play_count").filter(F.col("user_id") == 0).orderBy("rank").collect()
    assert [(r.artist, r.play_count) for r in plain] == [("Low-Tide", 4), ("North Pier", 3)]


def test_popularity_and_time_features(facts):
    pop = {r.track_id: r.plays for r in summaries.track_popularity(facts).collect()}
    assert pop == {10: 4, 11: 2, 12: 3, 14: 1}
    t = by_key(summaries.play_time_features(facts), "event_id")
    assert (t[1]["day_of_week"], t[1]["hour_of_day"], t[1]["is_weekend"]) == (7, 9, 1)
    assert (t[2]["day_of_week"], t[2]["hour_of_day"], t[2]["is_weekend"]) == (1, 23, 1)
    assert (t[3]["day_of_week"], t[3]["hour_of_day"], t[3]["is_weekend"]) == (2, 0, 0)
    assert (t[11]["day_of_week"], t[11]["hour_of_day"], t[11]["is_weekend"]) == (None, None, 0)


def test_artist_index_and_feature_vector(facts):
    idx = {r.artist: (r.artist_index, r.one_hot_position) for r in encoding.artist_index(facts).collect()}
    assert idx == {"Low-Tide": (0, 0), "North Pier": (1, 1), "Quiet Field": (2, None)}
    table, left_out = encoding.feature_table(facts, "2024-02-01")
    assert [r.event_id for r in left_out.collect()] == [11]
    vec = table.filter(F.col("event_id") == 1).first().features
    assert vec.size == 11 + 2
    assert list(vec.toArray()[11:]) == [0.0, 1.0]
