"""Track recommendations for every trained listener from factor tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.vectors import dot, norm
from tunelens.operators.blocked import top_k_inner_product
from tunelens.operators.prepare import select_users


def attach_track_info(candidates: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add title and artist to (user_id, rank, track_id, score) rows."""
    return candidates.join(catalogue.select("track_id", "title", "artist"), "track_id", "left").select(
        "user_id", "rank", "track_id", "score", "title", "artist"
    )


def top_candidates(
    user_factors: DataFrame,
    track_factors: DataFrame,
    k: int = 10,
    targets: DataFrame | None = None,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """The ``k`` highest-scoring trained tracks per listener, but for the ``excluded`` (user_id, track_id) pairs.

    ``targets`` (a table with ``user_id``) restricts scoring to those
    listeners with a semi join before any block is formed, which is the cheap
    path when few listeners are asked for.
    """
    users = user_factors if targets is None else select_users(user_factors, targets)
    return top_k_inner_product(users, track_factors, k, "user_id", "track_id", excluded=excluded)


def recommend_tracks(user_factors: DataFrame, track_factors: DataFrame, catalogue: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` tracks per trained listener with title and artist; played tracks allowed."""
    return attach_track_info(top_candidates(user_factors, track_factors, k), catalogue)


def recommend_new_tracks(
    user_factors: DataFrame,
    track_factors: DataFrame,
    excluded: DataFrame,
    catalogue: DataFrame,
    k: int = 10,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Top ``k`` tracks per listener among those that ``excluded`` doesn't list for them."""
    return attach_track_info(top_candidates(user_factors, track_factors, k, targets, excluded), catalogue)


def recommendation_coverage(recommendations: DataFrame, popularity: DataFrame) -> DataFrame:
    """Per played track: how many listeners it is recommended to (0 when none)."""
    counts = recommendations.groupBy("track_id").agg(F.count_distinct("user_id").alias("recommended_to"))
    return popularity.select("track_id", "plays").join(counts, "track_id", "left").select(
        "track_id", "plays", F.coalesce("recommended_to", F.lit(0)).cast("bigint").alias("recommended_to")
    )


def explain_recommendations(recommendations: DataFrame, plays: DataFrame, track_factors: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Beside each recommended track, the track the listener has played that has the most similar taste vector.

    ``plays`` holds (user_id, track_id, rating) with each pair's number of plays.
    A listener's few recommendations travel together to their plays, so each play
    is read once. Ties go to the smaller track id; the evidence is null if no
    other played track has a vector.
    """
    vectors = track_factors.select("track_id", F.col("features").alias("_v"), norm("features").alias("_n")).filter("_n > 0")
    asked = recommendations.select("user_id", "rank", "track_id").join(vectors, "track_id")
    lists = asked.groupBy("user_id").agg(F.collect_list(F.struct("rank", F.col("track_id").alias("target"), F.col("_v").alias("v"), F.col("_n").alias("n"))).alias("_asked"))
    pairs = plays.join(vectors, "track_id").join(lists, "user_id").withColumn("_to", F.explode("_asked")).filter(F.col("_to.target") != F.col("track_id"))
    similarity = dot("_v", "_to.v") / (F.col("_n") * F.col("_to.n"))
    closest = F.max(F.struct(similarity.alias("similarity"), (-F.col("track_id")).alias("id"), F.col("rating").alias("plays")))
    best = pairs.groupBy("user_id", F.col("_to.rank").alias("rank")).agg(closest.alias("_best"))
    found = best.select("user_id", "rank", (-F.col("_best.id")).alias("because_track_id"), F.col("_best.plays").cast("long").alias("plays"), "_best.similarity")
    labels = catalogue.select(F.col("track_id").alias("because_track_id"), F.col("title").alias("because_title"), F.col("artist").alias("because_artist"))
    return recommendations.join(found.join(labels, "because_track_id", "left"), ["user_id", "rank"], "left").select(
        "user_id", "rank", "track_id", "title", "artist", "because_track_id", "because_title", "because_artist", "plays", "similarity"
    )
