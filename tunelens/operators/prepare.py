"""Typing, de-duplication and the star join that produces the play facts.

``facts`` has one row per distinct play (EventID) that joins a known track with
a length and a known customer. Every later summary, feature and model reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions.dates import parse_played_at, parse_sign_date

FACT_COLUMNS = [
    "event_id",
    "user_id",
    "track_id",
    "played_at",
    "mobile",
    "listening_zip",
    "loaded_at",
    "title",
    "artist",
    "length",
    "name",
    "zip",
    "sign_date",
]


def typed_plays(plays: DataFrame) -> DataFrame:
    """Rename the raw play columns to the shared names and type the play time.

    One row per input row, copies included.
    """
    return plays.select(
        F.col("EventID").alias("event_id"),
        F.col("CustID").alias("user_id"),
        F.col("TrackId").alias("track_id"),
        parse_played_at("DateTime").alias("played_at"),
        F.col("Mobile").alias("mobile"),
        F.col("ZipCode").alias("listening_zip"),
        F.col("LoadedAt").alias("loaded_at"),
    )


def typed_tracks(tracks: DataFrame) -> DataFrame:
    """One catalogue line per TrackId with shared column names.

    Lines with equal TrackId are identical copies, so de-duplicating whole
    lines leaves one line per track. Grouping on the line's columns is a hash
    aggregate with a map-side partial step, so a track repeated many times
    never crowds one task.
    """
    return tracks.select(
        F.col("TrackId").alias("track_id"),
        F.col("Title").alias("title"),
        F.col("Artist").alias("artist"),
        F.col("Length").alias("length"),
    ).distinct()


def clean_tracks(tracks: DataFrame) -> DataFrame:
    """Catalogue tracks that have a length (0 stays), one line each."""
    return typed_tracks(tracks).filter(F.col("length").isNotNull())


def typed_users(users: DataFrame) -> DataFrame:
    """Rename the customer columns and type the sign-up date (strict MM/dd/yyyy)."""
    return users.select(
        F.col("CustID").alias("user_id"),
        F.col("Name").alias("name"),
        F.col("zip"),
        parse_sign_date("SignDate").alias("sign_date"),
    )


def first_deliveries(plays: DataFrame, *also: Column) -> DataFrame:
    """One row per EventID: the content of its earliest delivery.

    Rows with equal EventID and LoadedAt are identical, so each column is taken
    with ``min_by(column, LoadedAt)``. Separate aggregate expressions let
    Catalyst drop the ones a query does not use, so a job that needs only ids
    reads only id columns from the scan, and fixed-width columns keep the
    aggregation hash-based. The raw DateTime text is kept as ``raw_datetime``
    for quarantine output and parsed once per play, not once per delivery.
    ``also`` names further aggregates over each play's deliveries.
    """
    at = F.col("LoadedAt")
    first = plays.groupBy(F.col("EventID").alias("event_id")).agg(
        F.min_by("CustID", at).alias("user_id"),
        F.min_by("TrackId", at).alias("track_id"),
        F.min_by("Mobile", at).alias("mobile"),
        F.min_by("ZipCode", at).alias("listening_zip"),
        F.min(at).alias("loaded_at"),
        F.min_by("DateTime", at).alias("raw_datetime"),
        *also,
    )
    return first.withColumn("played_at", parse_played_at("raw_datetime"))


def join_facts(deliveries: DataFrame, tracks: DataFrame, users: DataFrame) -> DataFrame:
    """Inner star join of de-duplicated plays with clean tracks and typed users.

    ``deliveries`` has the columns of :func:`first_deliveries`; ``tracks`` and
    ``users`` are the raw catalogue and customer list. A null or unknown id, or
    a track without length, drops the play. Catalyst chooses the join strategy
    from table statistics (broadcast only under the size threshold); adaptive
    execution splits a skewed listener or chart-hit partition at run time.
    """
    return (
        deliveries.join(clean_tracks(tracks), "track_id", "inner")
        .join(typed_users(users), "user_id", "inner")
        .select(*FACT_COLUMNS)
    )


def play_facts(plays: DataFrame, tracks: DataFrame, users: DataFrame) -> DataFrame:
    """The facts table from the three raw tables."""
    return join_facts(first_deliveries(plays), tracks, users)


ORPHAN_REASONS = ["null_user", "unknown_user", "null_track", "unknown_track", "no_length"]


def classify_deliveries(deliveries: DataFrame, tracks: DataFrame, users: DataFrame) -> DataFrame:
    """Every distinct play with its labels and the reason it fails the star join, or null.

    Left joins keep each delivery; ``reason`` is the first failing check in the
    order null user, unknown user, null track, unknown track, no length. The
    rows without reason are the facts, so one pass gives both.
    """
    known_users = typed_users(users).withColumn("_known_user", F.lit(True))
    known_tracks = typed_tracks(tracks).withColumn("_known_track", F.lit(True))
    joined = deliveries.join(known_tracks, "track_id", "left").join(known_users, "user_id", "left")
    reason = (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("_known_user").isNull(), "unknown_user")
        .when(F.col("track_id").isNull(), "null_track")
        .when(F.col("_known_track").isNull(), "unknown_track")
        .when(F.col("length").isNull(), "no_length")
    )
    return joined.withColumn("reason", reason).drop("_known_user", "_known_track")


def orphan_plays(plays: DataFrame, tracks: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct plays that the facts table drops, each with its reason."""
    classified = classify_deliveries(first_deliveries(plays), tracks, users)
    return classified.filter(F.col("reason").isNotNull()).select(
        "event_id", "user_id", "track_id", "raw_datetime", "reason"
    )


def tracks_missing_length(tracks: DataFrame, plays: DataFrame) -> DataFrame:
    """Catalogue tracks without length, with the raw plays (copies included) they cost."""
    missing = typed_tracks(tracks).filter(F.col("length").isNull()).select("track_id", "title", "artist")
    play_counts = (
        plays.filter(F.col("TrackId").isNotNull())
        .groupBy(F.col("TrackId").alias("track_id"))
        .agg(F.count("*").alias("plays"))
    )
    return (
        missing.join(play_counts, "track_id", "left")
        .select("track_id", "title", "artist", F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"))
    )


def select_users(df: DataFrame, targets: DataFrame | list, key: str = "user_id") -> DataFrame:
    """Keep the rows of ``df`` whose ``key`` is among the targets.

    ``targets`` is a list of ids (a literal ``isin`` filter, pushed to the scan)
    or a DataFrame with a ``user_id`` column (a left semi join: each row is
    kept once however often its user is requested, and unknown ids add nothing).
    """
    if isinstance(targets, list):
        return df.filter(F.col(key).isin(targets))
    ids = targets.select(F.col("user_id").alias(key)).filter(F.col(key).isNotNull())
    return df.join(ids, key, "left_semi").select(*df.columns)
