"""Merging play batches is idempotent and ends at the batch facts table."""

from __future__ import annotations

import re
from datetime import timedelta

from tests.fixtures import LOADED, golden_tables
from tunelens.plans import jobs
from tunelens.sources.tables import PLAYS_SCHEMA


def test_only_touched_listeners_get_new_stats(spark, tmp_path):
    plays, tracks, users = golden_tables(spark)
    next_day = spark.createDataFrame([(20, 1, 11, "1/20/24 9:05", 1, "10002", LOADED + timedelta(days=1))], PLAYS_SCHEMA)
    for name, table in (("plays", plays), ("tracks", tracks), ("users", users)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    stats = lambda: {r.user_id: (r.play_count, str(r.updated_through)) for r in jobs.upsert_user_stats(spark, str(tmp_path), str(tmp_path / "kept")).collect()}
    before = stats()
    assert before == stats() == {0: (7, "2024-01-20"), 1: (2, "2024-01-20"), 2: (1, "2024-01-20")}
    next_day.write.mode("append").parquet(str(tmp_path / "plays.parquet"))
    assert stats() == before | {1: (3, "2024-01-21")}


def _kept_stats(spark, folder) -> set:
    """The stored stats after a run, which must be those of all plays so far."""
    kept = {tuple(row)[:-1] for row in jobs.upsert_user_stats(spark, str(folder), str(folder / "kept")).collect()}
    assert kept == {tuple(row) for row in jobs.user_stats(spark, str(folder)).collect()}
    return kept


def test_stats_follow_plays_of_days_already_merged_and_of_days_in_between(spark, tmp_path):
    plays, tracks, users = golden_tables(spark)
    hour, day = timedelta(hours=1), timedelta(days=1)
    add = lambda rows: spark.createDataFrame(rows, PLAYS_SCHEMA).write.mode("append").parquet(str(tmp_path / "plays.parquet"))
    for name, table in (("plays", plays), ("tracks", tracks), ("users", users)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    add([(20, 1, 11, "1/20/24 9:05", 1, "10002", LOADED + 3 * day)])
    _kept_stats(spark, tmp_path)
    # A play that loads later on a day already merged.
    add([(21, 2, 10, "1/20/24 9:06", 1, "94103", LOADED + hour)])
    _kept_stats(spark, tmp_path)
    # A day in between arrives last: a listener with a newer day, and one without.
    add([(22, 1, 12, "1/20/24 9:07", 1, "10002", LOADED + day), (23, 0, 12, "1/20/24 9:08", 1, "01001", LOADED + day)])
    assert len(_kept_stats(spark, tmp_path)) == 3
    assert jobs.merge_play_facts(spark, str(tmp_path), str(tmp_path / "kept")).exceptAll(jobs.build_play_facts(spark, str(tmp_path))).count() == 0
