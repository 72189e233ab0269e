"""Behavioural features per listener, per play and per listening slot.

Per-play features that depend on a listener or a track are computed as
aggregates and joined back, never as whole-partition windows: a window keyed
by listener would put a listener holding a third of all plays into one task,
while an aggregate combines map-side and adaptive execution splits the skewed
side of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.dates import day_of_week, days_between, hour_of_day, is_weekend
from tunelens.operators.summaries import label_lists, top_artists
from tunelens.operators.topk import rank_within

DEFAULT_AS_OF = "2024-02-01"


def _pair_aggregates(facts: DataFrame) -> DataFrame:
    """Per (user, track): n, mobile sum, latest play and the user's sign-up date."""
    return facts.groupBy("user_id", "track_id").agg(
        F.count("*").alias("n"),
        F.sum("mobile").alias("mobile_sum"),
        F.max("played_at").alias("last_played"),
        F.any_value("sign_date").alias("sign_date"),
    )


def user_feature_summary(facts: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per listener: play count, mobile share, both diversity ratios, last listen, tenure, recency.

    ``user_track_diversity`` is distinct tracks over plays; ``user_repeat_diversity``
    is Σn over Σn². Null mobile flags stay in the denominator of the mobile share.
    """
    per_user = (
        _pair_aggregates(facts)
        .groupBy("user_id")
        .agg(
            F.sum("n").alias("user_listening_count"),
            F.count("*").alias("_tracks"),
            F.sum(F.col("n") * F.col("n")).alias("_n2"),
            F.sum("mobile_sum").alias("_mobile"),
            F.max("last_played").alias("last_listen"),
            F.any_value("sign_date").alias("_sign_date"),
        )
    )
    count = F.col("user_listening_count")
    return per_user.select(
        "user_id",
        count.cast("bigint").alias("user_listening_count"),
        (F.col("_mobile").cast("double") / count).alias("mobile_usage_ratio"),
        (F.col("_tracks").cast("double") / count).alias("user_track_diversity"),
        (count.cast("double") / F.col("_n2")).alias("user_repeat_diversity"),
        "last_listen",
        days_between("_sign_date", as_of).alias("user_tenure"),
        days_between("last_listen", as_of).alias("days_since_last_listen"),
    )


def listening_slots(facts: DataFrame) -> DataFrame:
    """Per listener, weekday and hour with a timed play: the slot's play count."""
    return (
        facts.filter(F.col("played_at").isNotNull())
        .groupBy("user_id", day_of_week("played_at").alias("day_of_week"), hour_of_day("played_at").alias("hour_of_day"))
        .agg(F.count("*").alias("slot_plays"))
        .withColumn("is_weekend", F.when(F.col("day_of_week").isin(1, 7), 1).otherwise(0))
    )


def listening_patterns(facts: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each listener's weekday-hour slots with counts and user-level mobile and repeat ratios."""
    ratios = user_feature_summary(facts, as_of).select("user_id", "mobile_usage_ratio", "user_repeat_diversity")
    return listening_slots(facts).join(ratios, "user_id", "inner").select(
        "user_id",
        "day_of_week",
        "hour_of_day",
        "is_weekend",
        F.col("slot_plays").cast("bigint"),
        "mobile_usage_ratio",
        "user_repeat_diversity",
    )


def user_preferences(facts: DataFrame, k: int = 5, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per listener: favourite artists by plain plays and the single busiest slot.

    The busiest slot has the most plays, ties to the earlier weekday, then hour.
    """
    favourites = label_lists(top_artists(facts, k, by="play_count"), F.col("artist"), "favourite_artists")
    busiest = rank_within(
        listening_slots(facts),
        ["user_id"],
        [F.col("slot_plays").desc(), F.col("day_of_week").asc(), F.col("hour_of_day").asc()],
        1,
    ).drop("rank")
    ratios = user_feature_summary(facts, as_of).select("user_id", "mobile_usage_ratio", "user_repeat_diversity")
    return (
        ratios.join(favourites, "user_id", "left")
        .join(busiest, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("favourite_artists", F.lit("")).alias("favourite_artists"),
            "day_of_week",
            "hour_of_day",
            "is_weekend",
            F.col("slot_plays").cast("bigint"),
            "mobile_usage_ratio",
            "user_repeat_diversity",
        )
    )


NUMERIC_FEATURES = [
    "day_of_week",
    "hour_of_day",
    "is_weekend",
    "user_listening_count",
    "track_popularity",
    "user_track_interaction_count",
    "mobile_usage_ratio",
    "user_tenure",
    "normalized_length",
    "user_track_diversity",
    "days_since_last_listen",
]


def play_features(facts: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The eleven numeric behavioural features of every play.

    Pair counts are aggregated once; per-user and per-track aggregates are
    derived from them and attached to the (smaller) pair table, and the play
    facts are joined to that table once on (user_id, track_id).
    """
    pairs = _pair_aggregates(facts)
    per_user = user_feature_summary(facts, as_of).select(
        "user_id", "user_listening_count", "mobile_usage_ratio", "user_tenure", "user_track_diversity", "days_since_last_listen"
    )
    per_track = pairs.groupBy("track_id").agg(F.sum("n").cast("bigint").alias("track_popularity"))
    enriched_pairs = (
        pairs.select("user_id", "track_id", F.col("n").cast("bigint").alias("user_track_interaction_count"))
        .join(per_user, "user_id")
        .join(per_track, "track_id")
    )
    plays = facts.select(
        "event_id",
        "user_id",
        "track_id",
        "artist",
        day_of_week("played_at").alias("day_of_week"),
        hour_of_day("played_at").alias("hour_of_day"),
        is_weekend("played_at").alias("is_weekend"),
        (F.col("length").cast("double") / F.lit(1000.0)).alias("normalized_length"),
    )
    return plays.join(enriched_pairs, ["user_id", "track_id"]).select(
        "event_id", "user_id", "track_id", "artist", *NUMERIC_FEATURES
    )
