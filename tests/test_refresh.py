"""Profiles refreshed day by day equal those computed for everyone from the same vectors and plays."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunelens.plans import jobs
from tunelens.sources.tables import PLAYS_SCHEMA, Tables


@pytest.fixture(scope="module")
def refreshed(spark, data_dirs, tmp_path_factory):
    """The small tables with a made-up listener whose only plays load after all others, refreshed over three days."""
    folder = tmp_path_factory.mktemp("refresh")
    tables = Tables(spark, data_dirs["sf0.001"])
    last = tables.plays.agg(F.max("LoadedAt")).first()[0]
    heard = [row.track_id for row in jobs.track_popularity(spark, data_dirs["sf0.001"]).orderBy(F.desc("plays")).limit(6).collect()]
    new = [(10**12 + i, 10**9, track, "1/31/24 9:05", 1, "01001", last + timedelta(days=1)) for i, track in enumerate(heard)]
    tables.plays.unionByName(spark.createDataFrame(new, PLAYS_SCHEMA)).write.parquet(str(folder / "plays.parquet"))
    tables.users.unionByName(spark.createDataFrame([(10**9, "New Listener", "01001", "01/31/2024")], tables.users.schema)).write.parquet(str(folder / "users.parquet"))
    tables.tracks.write.parquet(str(folder / "tracks.parquet"))
    tables.responses.write.parquet(str(folder / "responses.parquet"))
    rows = jobs.refresh_profiles_incremental(spark, str(folder), str(folder / "out"), days=3).collect()
    return folder, {row.user_id: row.asDict(recursive=True) for row in rows}


def test_a_new_listener_has_recommendations_and_matches(refreshed):
    _, profiles = refreshed
    new = profiles[10**9]
    assert len(new["recommendations"]) == 5 and len(new["similar_users"]) == 5 and "New Listener" in new["report"]
    assert len({profile["refreshed_in_batch"] for profile in profiles.values()}) > 2


def test_plays_count_as_in_a_full_rebuild(spark, refreshed):
    folder, profiles = refreshed
    full = {row.user_id: row.asDict(recursive=True) for row in jobs.user_profiles(spark, str(folder)).collect()}
    assert full.keys() == profiles.keys()
    by_taste = {"recommendations", "similar_users", "similarity_reason"}
    for user, profile in full.items():
        for column in profile.keys() - by_taste:
            assert profiles[user][column] == profile[column], (user, column)
