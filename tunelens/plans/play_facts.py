"""The play log, cleaned and joined once, as a stored table that all jobs read.

Removing repeated deliveries shuffles the whole log, and joining listeners sends
all plays of one listener the same way. Doing both once leaves every later job a
plain scan, whose counts combine before their first shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.operators import prepare
from tunelens.plans.workspace import snapshot_path, stored
from tunelens.sources.sinks import write_table
from tunelens.sources.tables import Tables


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return prepare.classify_deliveries(prepare.first_deliveries(t.plays), t.tracks, t.users)


def _facts(plays: DataFrame) -> DataFrame:
    return plays.filter(F.col("reason").isNull()).select(*prepare.FACT_COLUMNS)


def rebuild_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the plays anew, replacing an earlier table of the same data; return the facts among them.

    Plays are partitioned by the reason that leaves them out, which facts lack.
    """
    write_table(_classified(spark, data_dir), snapshot_path(spark, "plays", data_dir), ["reason"])
    return shared_facts(spark, data_dir)


def shared_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored facts of the current data, written on first use."""
    return _facts(stored(_classified(spark, data_dir), snapshot_path(spark, "plays", data_dir), ["reason"]))


def shared_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored plays that are no facts, each with its reason."""
    plays = stored(_classified(spark, data_dir), snapshot_path(spark, "plays", data_dir), ["reason"])
    return plays.filter(F.col("reason").isNotNull()).select("event_id", "user_id", "track_id", "raw_datetime", "reason")
