"""Groups of plays, such as hours or sessions, each written once when it can no longer change.

The play log arrives in the order of its load times, and a play counts only if
it arrives in time. So the newest arrival tells which groups are final. Each
micro-batch is merged by event id, which lets every play count once; its plays
join those of groups that are still open. Final groups are written, and the
plays of the others wait for the next batch.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.streaming.ingest import read_play_stream
from tunelens.streaming.merge import FactsTable, _has_batches

WAITING_SCHEMA = "user_id long, track_id long, played_at timestamp_ntz, mobile int"


class Grouping(NamedTuple):
    """How plays form groups, and when a group is final."""

    #: Columns that name a group.
    keys: list[str]
    #: Adds these columns to plays.
    assign: Callable[[DataFrame], DataFrame]
    #: Aggregates of a group's plays.
    totals: list[Column]
    #: The latest arrival at which a play counts.
    counts_until: Column
    #: Once a play arrived after this time, the group with these totals is final.
    final_after: Column

    def summarize(self, plays: DataFrame) -> DataFrame:
        return self.assign(plays).groupBy(*self.keys).agg(*self.totals)


class ClosingGroups:
    """The ``foreachBatch`` handler and the tables it keeps under ``root``.

    ``closed`` holds final groups, ``waiting`` the plays of open ones after each
    batch and ``late`` the plays that came too late, each once. A batch that
    runs again after a failure rewrites its own folders with the same rows.
    """

    def __init__(self, facts: FactsTable, root: str, grouping: Grouping):
        self.spark = facts.spark
        self.facts = facts
        self.root = root.rstrip("/")
        self.grouping = grouping

    def _write(self, rows: DataFrame, table: str, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{table}/batch={batch}")

    def _waiting_after(self, batch: int) -> DataFrame:
        if batch < 0:
            return self.spark.createDataFrame([], WAITING_SCHEMA)
        return self.spark.read.schema(WAITING_SCHEMA).parquet(f"{self.root}/waiting/batch={batch}")

    def __call__(self, batch_df: DataFrame, batch: int) -> None:
        g = self.grouping
        new = self.facts.merge(batch_df, batch, skip_applied=False).filter(F.col("played_at").isNotNull())
        late = new.filter(F.col("loaded_at") > g.counts_until)
        self._write(late.select("event_id", "user_id", "track_id", "played_at", "loaded_at"), "late", batch)
        waiting = self._waiting_after(batch - 1)
        plays = g.assign(waiting.unionByName(new.filter(F.col("loaded_at") <= g.counts_until).select(*waiting.columns))).persist()
        newest = F.lit(batch_df.agg(F.max("LoadedAt")).first()[0]).cast("timestamp_ntz")
        groups = plays.groupBy(*g.keys).agg(*g.totals).withColumn("_final", F.coalesce(g.final_after < newest, F.lit(False))).persist()
        self._write(groups.filter("_final").drop("_final"), "closed", batch)
        self._write(plays.join(groups.filter("not _final"), g.keys, "left_semi").select(*waiting.columns), "waiting", batch)
        groups.unpersist()
        plays.unpersist()

    def current(self) -> DataFrame:
        """All groups so far, those still open included."""
        applied = self.facts.applied_batches()
        last = None if applied is None else applied.agg(F.max("batch")).first()[0]
        still_open = self.grouping.summarize(self._waiting_after(-1 if last is None else last))
        if not _has_batches(self.spark, f"{self.root}/closed"):
            return still_open
        closed = self.spark.read.schema(still_open.schema).parquet(f"{self.root}/closed")
        return closed.select(*still_open.columns).unionByName(still_open)


def run_grouping(spark: SparkSession, landing_dir: str, tracks: DataFrame, users: DataFrame, out_dir: str, grouping: Grouping) -> DataFrame:
    """Process all files that arrived in ``landing_dir`` since the last run with ``out_dir``; return the groups so far."""
    tables = ClosingGroups(FactsTable(spark, f"{out_dir}/plays", tracks, users), f"{out_dir}/groups", grouping)
    query = (
        read_play_stream(spark, landing_dir)
        .writeStream.foreachBatch(tables)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return tables.current()
