"""Per-listener, per-track and service-wide summaries of the play facts.

Everything starts from :func:`user_track_totals`, the (user, track) pair
counts: aggregating plays to pairs first shrinks the data before any per-user
or per-track shuffle, and the pair counts feed the squared listen totals, the
top lists, track popularity and the recommender's ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.dates import day_of_week, hour_of_day, is_weekend
from tunelens.operators.topk import rank_within


def user_track_totals(facts: DataFrame) -> DataFrame:
    """Per listener and track: play count n and the squared interaction count n².

    The squared count reproduces how the original service weighted listens:
    a pair's count was copied onto each of its n rows and then summed.
    """
    # title and artist depend on track_id only; grouping on them keeps the
    # aggregation hash-based (a string buffer would force a sort-based one).
    return (
        facts.groupBy("user_id", "track_id", "title", "artist")
        .agg(F.count("*").alias("play_count"))
        .withColumn("interaction_count", F.col("play_count") * F.col("play_count"))
        .select("user_id", "track_id", "title", "artist", "play_count", "interaction_count")
    )


def user_artist_totals(facts: DataFrame) -> DataFrame:
    """Per listener and non-null artist (exact text): plays and squared totals."""
    return (
        user_track_totals(facts)
        .filter(F.col("artist").isNotNull())
        .groupBy("user_id", "artist")
        .agg(
            F.sum("play_count").alias("play_count"),
            F.sum("interaction_count").alias("interaction_count"),
        )
    )


def user_stats(facts: DataFrame) -> DataFrame:
    """Per listener: distinct songs, distinct artists, Σn² and Σn."""
    return (
        user_track_totals(facts)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("total_songs"),
            F.count_distinct("artist").alias("total_artists"),
            F.sum("interaction_count").alias("total_listens"),
            F.sum("play_count").alias("play_count"),
        )
        .select(
            "user_id",
            F.col("total_songs").cast("bigint"),
            F.col("total_artists").cast("bigint"),
            F.col("total_listens").cast("bigint"),
            F.col("play_count").cast("bigint"),
        )
    )


def top_songs(facts: DataFrame, k: int = 5) -> DataFrame:
    """Each listener's k most played tracks, ties to the smaller track id."""
    ranked = rank_within(
        user_track_totals(facts),
        ["user_id"],
        [F.col("interaction_count").desc(), F.col("track_id").asc()],
        k,
    )
    return ranked.select(
        "user_id", F.col("rank").cast("int"), "track_id", "title", "artist", "play_count", "interaction_count"
    )


def top_artists(facts: DataFrame, k: int = 5, by: str = "interaction_count") -> DataFrame:
    """Each listener's k heaviest artists by ``by`` (squared or plain plays), ties by artist."""
    if by not in ("interaction_count", "play_count"):
        raise ValueError("by must be 'interaction_count' or 'play_count'")
    ranked = rank_within(user_artist_totals(facts), ["user_id"], [F.col(by).desc(), F.col("artist").asc()], k)
    return ranked.select("user_id", F.col("rank").cast("int"), "artist", "play_count", "interaction_count")


def played_tracks(facts: DataFrame) -> DataFrame:
    """Distinct (track_id, title, artist) with at least one play."""
    return facts.select("track_id", "title", "artist").distinct()


def active_users(facts: DataFrame) -> DataFrame:
    """Distinct (user_id, name) with at least one usable play: the name lookup."""
    return facts.select("user_id", "name").distinct()


def track_popularity(facts: DataFrame) -> DataFrame:
    """Per played track: plays by everyone and distinct listeners (from pair counts)."""
    return (
        user_track_totals(facts)
        .groupBy("track_id", "title", "artist")
        .agg(
            F.sum("play_count").cast("bigint").alias("plays"),
            F.count("*").cast("bigint").alias("listeners"),
        )
    )


def artist_reach(facts: DataFrame) -> DataFrame:
    """Per non-null artist: plays, distinct listeners and distinct played tracks."""
    return (
        user_track_totals(facts)
        .filter(F.col("artist").isNotNull())
        .groupBy("artist")
        .agg(
            F.sum("play_count").cast("bigint").alias("plays"),
            F.count_distinct("user_id").cast("bigint").alias("listeners"),
            F.count_distinct("track_id").cast("bigint").alias("tracks"),
        )
    )


def top_tracks_overall(facts: DataFrame, k: int = 100) -> DataFrame:
    """The service-wide chart: the k most played tracks, ties to the smaller id.

    ``orderBy().limit()`` runs as a distributed top-k (each task keeps k rows);
    ranks are numbered over the k survivors only.
    """
    top = track_popularity(facts).orderBy(F.col("plays").desc(), F.col("track_id").asc()).limit(k)
    ranked = rank_within(top.withColumn("_all", F.lit(0)), ["_all"], [F.col("plays").desc(), F.col("track_id").asc()], None)
    return ranked.select(F.col("rank").cast("int"), "track_id", "title", "artist", "plays", "listeners")


def play_time_features(facts: DataFrame) -> DataFrame:
    """Per play: weekday (1 Sunday..7 Saturday), hour and weekend flag."""
    return facts.select(
        "event_id",
        "played_at",
        day_of_week("played_at").alias("day_of_week"),
        hour_of_day("played_at").alias("hour_of_day"),
        is_weekend("played_at").alias("is_weekend"),
    )


def weekday_hour_heatmap(facts: DataFrame) -> DataFrame:
    """Plays, listeners and mobile share per weekday and hour over all listeners."""
    timed = facts.filter(F.col("played_at").isNotNull())
    return (
        timed.groupBy(day_of_week("played_at").alias("day_of_week"), hour_of_day("played_at").alias("hour_of_day"))
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
            F.sum("mobile").alias("_mobile"),
        )
        .select(
            "day_of_week",
            "hour_of_day",
            F.col("plays").cast("bigint"),
            F.col("listeners").cast("bigint"),
            (F.col("_mobile").cast("double") / F.col("plays")).alias("mobile_share"),
        )
    )


def label_lists(ranked: DataFrame, label, out_col: str, separator: str = ", ") -> DataFrame:
    """Join each user's ranked labels into one string, in rank order.

    ``ranked`` has ``user_id`` and ``rank`` (bounded by a top-k, so each
    collected list is small); ``label`` is a column expression.
    """
    collected = ranked.groupBy("user_id").agg(F.collect_list(F.struct("rank", label.alias("label"))).alias("_l"))
    return collected.select(
        "user_id",
        F.array_join(F.transform(F.array_sort("_l"), lambda x: x["label"]), separator).alias(out_col),
    )


def song_label(title="title", artist="artist"):
    """'title by artist', a null part printed as empty text."""
    return F.concat(F.coalesce(F.col(title), F.lit("")), F.lit(" by "), F.coalesce(F.col(artist), F.lit("")))


def top_list_labels(facts: DataFrame, k: int = 5) -> DataFrame:
    """Per listener: top songs as 'title by artist' and top artists, comma-joined."""
    songs = label_lists(top_songs(facts, k), song_label(), "songs")
    artists = label_lists(top_artists(facts, k), F.col("artist"), "artists")
    return songs.join(artists, "user_id", "left").select(
        "user_id", "songs", F.coalesce("artists", F.lit("")).alias("artists")
    )


def year_reviews(facts: DataFrame, k: int = 5) -> DataFrame:
    """Per listener and calendar year with a timed play: minutes heard, songs, artists and that year's top lists.

    ``minutes`` counts each play with its track's whole length.
    """
    # The summaries above count per user_id; here that is a listener in one year.
    yearly = facts.filter(F.col("played_at").isNotNull()).withColumn(
        "user_id", F.struct("user_id", F.year("played_at").alias("year"))
    )
    totals = (
        yearly.groupBy("user_id", "name", "track_id", "artist", "length")
        .agg(F.count("*").alias("n"))
        .groupBy("user_id", "name")
        .agg(
            F.sum("n").alias("plays"),
            (F.sum(F.col("n") * F.col("length")) / F.lit(60.0)).alias("minutes"),
            F.count("*").alias("songs"),
            F.count_distinct("artist").alias("artists"),
        )
    )
    labels = top_list_labels(yearly, k).select(
        "user_id", F.col("songs").alias("top_songs"), F.col("artists").alias("top_artists")
    )
    return totals.join(labels, "user_id").select(
        "user_id.user_id", "user_id.year", "name", "plays", "minutes", "songs", "artists", "top_songs", "top_artists"
    )
