"""Plays and listeners per hour or date of the play time."""

from __future__ import annotations

from pyspark.sql import functions as F

from tunelens.streaming.closing import Grouping


def play_periods(period: str, lateness_hours: int) -> Grouping:
    """Every ``hour`` or ``day`` with a play; plays count up to ``lateness_hours`` after its end."""
    start = F.date_trunc(period, "played_at").cast("timestamp_ntz")
    open_for = F.make_interval(hours=F.lit(lateness_hours + {"hour": 1, "day": 24}[period]))
    return Grouping(
        keys=["period_start"],
        assign=lambda plays: plays.withColumn("period_start", start),
        totals=[
            F.count("*").alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
            F.count_distinct("track_id").alias("tracks"),
            F.count_if(F.col("mobile") == 1).alias("mobile_plays"),
        ],
        counts_until=start + open_for,
        final_after=F.col("period_start") + open_for,
    )
