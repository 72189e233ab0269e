"""One name for every artist, whatever case and spacing the catalogue spells it with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cleaned(value: Column) -> Column:
    """``value`` without outer white space and with single inner spaces."""
    return F.trim(F.regexp_replace(value, r"[ \t\n\r]+", " "))


def one_name_each(tracks: DataFrame) -> DataFrame:
    """Every catalogue track (track_id, artist_key, artist), null and blank artists left out.

    Spellings are one artist if they are equal once cleaned and in upper case. The
    artist's name is the cleaned spelling on most tracks, ties to the smaller text.
    """
    named = tracks.select(F.col("TrackId").alias("track_id"), cleaned(F.col("Artist")).alias("name")).distinct().filter("name <> ''")
    named = named.withColumn("artist_key", F.upper("name"))
    forms = named.groupBy("artist_key", "name").agg(F.count("*").alias("n"))
    names = forms.groupBy("artist_key").agg(F.min(F.struct(-F.col("n"), "name")).alias("first"))
    return named.select("track_id", "artist_key").distinct().join(names.select("artist_key", F.col("first.name").alias("artist")), "artist_key")


def unified_artists(tracks: DataFrame, named: DataFrame, facts: DataFrame) -> DataFrame:
    """Per artist of ``named`` (see :func:`one_name_each`): its spellings, tracks, plays and listeners."""
    stored = tracks.select("Artist", F.upper(cleaned(F.col("Artist"))).alias("artist_key")).distinct()
    spellings = stored.groupBy("artist_key").agg(F.sort_array(F.collect_set("Artist")).alias("spellings"))
    owned = named.groupBy("artist_key", "artist").agg(F.count_distinct("track_id").alias("tracks"))
    # Plays combine by listener and track before they meet the catalogue.
    pairs = facts.groupBy("user_id", "track_id").agg(F.count("*").alias("n")).join(named.select("track_id", "artist_key"), "track_id")
    heard = pairs.groupBy("artist_key", "user_id").agg(F.sum("n").alias("n")).groupBy("artist_key").agg(F.sum("n").alias("plays"), F.count("*").alias("listeners"))
    none = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return owned.join(spellings, "artist_key").join(heard, "artist_key", "left").select("artist", "spellings", "tracks", none("plays"), none("listeners"))
