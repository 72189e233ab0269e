"""Structured Streaming ingestion of the play log into the facts table.

The play log is read as a file stream with its declared schema. Each
micro-batch is merged into the facts table by event id (see
:mod:`tunelens.streaming.merge`) with the micro-batch id as batch key, so a
restart from the checkpoint replays at most the unfinished batch and the merge
makes that replay harmless. After each merge, the listener stats and track
popularity tables are upserted for the keys the batch touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelens.operators.summaries import track_popularity, user_stats
from tunelens.sources.tables import PLAYS_SCHEMA
from tunelens.streaming.merge import FactsTable
from tunelens.streaming.upserts import KeyedUpserts


def read_play_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The raw play log as a stream of Parquet files, oldest file first."""
    return (
        spark.readStream.schema(PLAYS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


class IngestBatch:
    """The ``foreachBatch`` handler: merge plays, then upsert touched stats."""

    def __init__(self, facts: FactsTable, stats: KeyedUpserts | None, popularity: KeyedUpserts | None):
        self.facts = facts
        self.stats = stats
        self.popularity = popularity

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        new = self.facts.merge(batch_df, int(batch_id), skip_applied=False)
        all_facts = self.facts.facts()
        if self.stats is not None:
            touched = new.select("user_id").distinct()
            self.stats.upsert(user_stats(all_facts.join(touched, "user_id", "left_semi")))
        if self.popularity is not None:
            touched = new.select("track_id").distinct()
            self.popularity.upsert(track_popularity(all_facts.join(touched, "track_id", "left_semi")))


def run_ingest(
    spark: SparkSession,
    landing_dir: str,
    tracks: DataFrame,
    users: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
):
    """Start (and, with ``available_now``, finish) the ingestion stream.

    Returns the ``FactsTable`` and the two upserted tables. With
    ``available_now`` the call returns after every file present at start has
    been merged; otherwise the running query is stored on the result.
    """
    facts = FactsTable(spark, out_dir, tracks, users)
    stats = KeyedUpserts(spark, f"{out_dir}/user_stats", ["user_id"])
    popularity = KeyedUpserts(spark, f"{out_dir}/track_popularity", ["track_id"])
    writer = (
        read_play_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(IngestBatch(facts, stats, popularity))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return facts, stats, popularity, query
