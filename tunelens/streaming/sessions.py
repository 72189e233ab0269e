"""Listening sessions: plays of one listener with no long gap between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelens.streaming.closing import Grouping


def with_session_start(plays: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Give each play the start of its session.

    Sessions follow from a listener's distinct play times, at most one a
    minute, so a listener with very many plays isn't sorted whole in one task.
    """
    in_order = Window.partitionBy("user_id").orderBy("played_at")
    before = F.lag("played_at").over(in_order)
    joins = F.col("played_at") <= before + F.make_interval(mins=F.lit(gap_minutes))
    starts = (
        plays.select("user_id", "played_at")
        .distinct()
        .withColumn("_start", F.when(F.coalesce(joins, F.lit(False)), None).otherwise(F.col("played_at")))
        .select("user_id", "played_at", F.last("_start", ignorenulls=True).over(in_order).alias("session_start"))
    )
    return plays.join(starts, ["user_id", "played_at"])


def listening_sessions(gap_minutes: int = 30, lateness_hours: int = 48) -> Grouping:
    """Sessions with at most ``gap_minutes`` between plays, which count up to ``lateness_hours`` after they began."""
    return Grouping(
        keys=["user_id", "session_start"],
        assign=lambda plays: with_session_start(plays, gap_minutes),
        totals=[
            F.max("played_at").alias("session_end"),
            F.count("*").alias("plays"),
            F.count_distinct("track_id").alias("tracks"),
        ],
        counts_until=F.col("played_at") + F.make_interval(hours=F.lit(lateness_hours)),
        final_after=F.col("session_end") + F.make_interval(hours=F.lit(lateness_hours), mins=F.lit(gap_minutes)),
    )
