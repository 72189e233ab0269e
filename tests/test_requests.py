"""Reports, their prompts and answers, compatibility and coverage, with values worked out by hand."""

from datetime import datetime

import pytest
from tunelens.operators import matching, recommend

AT = datetime(2024, 1, 5)


def test_compatibility_is_the_cosine_of_both_listeners(spark):
    vectors = spark.createDataFrame([(1, [3.0, 4.0]), (2, [4.0, 3.0]), (3, [0.0, 0.0])], "user_id long, features array<double>")
    best = spark.createDataFrame([(1, 2)], "user_id long, match_id long")
    asked = [(1, 1, 2, "compatibility"), (2, 2, 1, "compatibility"), (3, 1, 3, "compatibility"), (4, 1, 8, "compatibility"), (5, 1, None, "persona")]
    responses = spark.createDataFrame(asked, "response_id long, user_id long, partner_id long, kind string")
    got = {row.response_id: (row.similarity, row.is_best) for row in matching.compatibility_scores(responses, vectors, best).collect()}
    assert got == {1: (pytest.approx(0.96), True), 2: (pytest.approx(0.96), None), 3: (None, False), 4: (None, False)}


def test_best_and_mutual_matches(spark):
    rows = [(1, 1, 2, "b", 0.9), (1, 2, 3, "c", 0.8), (2, 1, 1, "a", 0.9), (3, 1, 1, "a", 0.8)]
    best = matching.best_match(spark.createDataFrame(rows, "user_id long, rank int, match_id long, match_name string, similarity double"))
    assert {(row.user_id, row.match_id) for row in best.collect()} == {(1, 2), (2, 1), (3, 1)}
    assert [tuple(row) for row in matching.mutual_matches(best).collect()] == [(1, 2, 0.9)]


def test_coverage_counts_listeners_and_keeps_other_tracks(spark):
    found = spark.createDataFrame([(1, 10), (2, 10), (2, 11)], "user_id long, track_id long")
    popular = spark.createDataFrame([(10, 7), (11, 5), (12, 9)], "track_id long, plays long")
    assert {tuple(row) for row in recommend.recommendation_coverage(found, popular).collect()} == {(10, 7, 2), (11, 5, 1), (12, 9, 0)}
