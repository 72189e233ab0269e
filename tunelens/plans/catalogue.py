"""Stored plays brought up to date after the catalogue or the customer list changed.

Every stored play, quarantined ones included, carries the labels it was joined
with and the reason that left it out. One join with the new tables therefore
shows what differs: the play log isn't read or de-duplicated again, and only
plays that changed are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.operators import prepare
from tunelens.sources.sinks import write_table
from tunelens.streaming.upserts import KeyedUpserts

#: What a play takes from the catalogue and the customer list.
LABELS = ["title", "artist", "length", "name", "zip", "sign_date"]
DELIVERY = ["event_id", "user_id", "track_id", "played_at", "mobile", "listening_zip", "loaded_at", "raw_datetime"]


def relabelled(stored: DataFrame, tracks: DataFrame, users: DataFrame) -> DataFrame:
    """The plays of ``stored`` whose labels or reason differ under ``tracks`` and ``users``, with the old ones in ``old``."""
    labels = F.struct(*LABELS, "reason")
    again = prepare.classify_deliveries(stored.select(*DELIVERY, labels.alias("old")), tracks, users)
    return again.filter(~labels.eqNullSafe(F.col("old"))).select(*DELIVERY, *LABELS, "reason", "old")


def fact_changes(changed: DataFrame) -> DataFrame:
    """What :func:`relabelled` plays mean for the facts: each row ``added``, ``updated`` or, with its old labels, ``removed``."""
    was, now = F.col("old.reason").isNull(), F.col("reason").isNull()
    change = F.when(~was, "added").when(~now, "removed").otherwise("updated")
    labels = {name: F.when(now, F.col(name)).otherwise(F.col(f"old.{name}")) for name in LABELS}
    return changed.filter(was | now).select(
        change.alias("change"), *(labels.get(name, F.col(name)).alias(name) for name in prepare.FACT_COLUMNS)
    )


class LabelledPlays:
    """All distinct plays under ``path``, kept in line with the catalogue and the customer list."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.plays = KeyedUpserts(spark, f"{self.path}/plays", ["event_id"])

    def start(self, plays: DataFrame, tracks: DataFrame, users: DataFrame) -> None:
        """Write the first state from the raw tables."""
        self.plays.upsert(prepare.classify_deliveries(prepare.first_deliveries(plays), tracks, users))

    def apply(self, tracks: DataFrame, users: DataFrame) -> DataFrame:
        """Take over new tables; return the written changes of the facts.

        Changes are written before the plays. A run that stopped between the two
        is repeated with the same result; after a whole run nothing is left to change.
        """
        folder = f"{self.path}/changes/after={self.plays.versions()[-1]}"
        write_table(relabelled(self.plays.current(), tracks, users), folder)
        changed = self.spark.read.parquet(folder)
        if not changed.isEmpty():
            self.plays.upsert(changed.drop("old"))
        return fact_changes(changed)

    def facts(self) -> DataFrame:
        return self.plays.current().filter(F.col("reason").isNull()).select(*prepare.FACT_COLUMNS)

    def orphans(self) -> DataFrame:
        """Plays that are no facts, each with its reason."""
        return self.plays.current().filter(F.col("reason").isNotNull()).select("event_id", "user_id", "track_id", "raw_datetime", "reason")
