"""How well recommendations foresee what listeners play next, beside a plain popularity chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelens.operators.topk import global_index


def pairs_around(facts: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """The (user_id, track_id) pairs played before ``cutoff``, with their play count as rating, and those from it on."""
    past = F.col("played_at") < F.lit(cutoff).cast("timestamp_ntz")
    pairs = facts.filter(F.col("played_at").isNotNull()).groupBy("user_id", "track_id").agg(
        F.count_if(past).cast("double").alias("rating"), F.count_if(~past).alias("_later")
    )
    return pairs.filter("rating > 0").drop("_later"), pairs.filter("_later > 0").select("user_id", "track_id")


def first_plays(past: DataFrame, later: DataFrame) -> DataFrame:
    """Later pairs that are new to a listener who has past plays."""
    return later.join(past, ["user_id", "track_id"], "left_anti").join(past, "user_id", "left_semi")


def popular_unheard(past: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """For each of ``users``, the ``k`` tracks with most past plays that they haven't played, ties to the smaller id.

    Tracks get their place in one chart. A listener's j-th unheard place is j
    plus the number of heard places before it, so only heard places with fewer
    than ``k`` unheard ones before them matter, and no listener meets the whole
    chart.
    """
    plays = past.groupBy("track_id").agg(F.sum("rating").alias("plays"))
    chart = global_index(plays, [F.col("plays").desc(), F.col("track_id")], "place").select("track_id", "place")
    by_place = Window.partitionBy("user_id").orderBy("place")
    heard = (
        past.join(users, "user_id", "left_semi")
        .join(chart, "track_id")
        .select("user_id", (F.col("place") - F.row_number().over(by_place) + 1).alias("unheard_before"))
        .filter(F.col("unheard_before") < k)
        .groupBy("user_id", "unheard_before")
        .agg(F.count("*").alias("n"))
        .groupBy("user_id")
        .agg(F.collect_list(F.struct("unheard_before", "n")).alias("heard"))
    )
    skipped = F.aggregate(
        F.filter("heard", lambda h: h["unheard_before"] <= F.col("j")), F.lit(0).cast("long"), lambda total, h: total + h["n"]
    )
    return (
        users.join(heard, "user_id", "left")
        .withColumn("heard", F.coalesce("heard", F.array().cast("array<struct<unheard_before:bigint,n:bigint>>")))
        .withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
        .select("user_id", (F.col("j") + skipped).alias("place"))
        .join(chart, "place")
        .select("user_id", "track_id")
    )


def hit_rates(picks: DataFrame, new: DataFrame, method: str) -> DataFrame:
    """One row: how many of the picked pairs are ``new`` ones, and for how many listeners."""
    hits = picks.join(new.withColumn("_hit", F.lit(1)), ["user_id", "track_id"], "left").agg(
        F.count("*").alias("picks"), F.count("_hit").alias("hits"), F.count_distinct(F.when(F.col("_hit") == 1, F.col("user_id"))).alias("hit_users")
    )
    totals = new.agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("new_tracks"))
    return totals.withColumn("method", F.lit(method)).join(hits.withColumn("method", F.lit(method)), "method").select(
        "method",
        "users",
        "new_tracks",
        "hits",
        F.try_divide("hits", "picks").alias("precision"),
        F.try_divide("hits", "new_tracks").alias("recall"),
        F.try_divide("hit_users", "users").alias("hit_rate"),
    )
