"""Distinct counts estimated with HyperLogLog sketches for fast dashboards.

A sketch starts as a short list and grows to a fixed size at most, so partial
aggregation combines map-side: the many small groups cost a few bytes each, and
a listener or chart hit holding a third of all plays one full sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two to this power registers of a full sketch: a standard error of about 1.3%,
# so well over 95% of estimates lie within 5% of the exact count.
LOG_REGISTERS = 12


def _estimate(values: Column | str) -> Column:
    """Estimated distinct non-null values in a group, 0 if there are none."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(values, F.lit(LOG_REGISTERS))), F.lit(0)).cast("bigint")


def approx_user_stats(facts: DataFrame) -> DataFrame:
    """Per listener: exact play count, estimated distinct songs and artists.

    An estimate is 0 only for listeners whose tracks all lack an artist.
    """
    artist = F.concat(F.lit("="), "artist")  # sketches skip empty text
    return facts.groupBy("user_id").agg(
        F.count("*").cast("bigint").alias("play_count"),
        F.greatest(F.lit(1).cast("bigint"), _estimate("track_id")).alias("approx_songs"),
        F.greatest(F.max(F.col("artist").isNotNull().cast("bigint")), _estimate(artist)).alias("approx_artists"),
    )


def approx_track_reach(facts: DataFrame) -> DataFrame:
    """Per played track: exact plays and estimated distinct listeners, within [1, plays]."""
    plays = F.count("*").cast("bigint")
    reach = F.least(plays, F.greatest(F.lit(1).cast("bigint"), _estimate("user_id")))
    return facts.groupBy("track_id").agg(plays.alias("plays"), reach.alias("approx_listeners"))
