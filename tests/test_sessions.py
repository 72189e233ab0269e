"""Sessions and profile answers from streams that stop and resume (plays and requests made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timedelta

from tests.fixtures import golden_tables
from tunelens.sources.tables import LOOKUPS_SCHEMA, PLAYS_SCHEMA
from tunelens.streaming.closing import run_grouping
from tunelens.streaming.requests import run_profile_requests
from tunelens.streaming.periods import play_periods
from tunelens.streaming.sessions import listening_sessions


def play(event, user, track, day, hour, minute, delay_hours=0.0):
    played = datetime(2024, 1, day, hour, minute)
    text = f"1/{day}/24 {hour}:{minute:02d}"
    return (event, user, track, text, 1, "01001", played + timedelta(hours=delay_hours, seconds=1))


def test_sessions_survive_stops_and_late_plays(spark, tmp_path):
    _, tracks, users = golden_tables(spark)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def arrive(rows):
        spark.createDataFrame(rows, PLAYS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        found = run_grouping(spark, landing, tracks, users, out, listening_sessions())
        return sorted((r.user_id, r.session_start.day, r.session_start.minute, r.session_end.minute, r.plays, r.tracks) for r in found.collect())

    first = [play(1, 0, 10, 6, 9, 0), play(2, 0, 10, 6, 9, 50), play(3, 1, 11, 6, 9, 5)]
    assert arrive(first) == [(0, 6, 0, 0, 1, 1), (0, 6, 50, 50, 1, 1), (1, 6, 5, 5, 1, 1)]
    # A play from between them arrives a day later: exactly 30 minutes after one, 20 before the other.
    joined = [(0, 6, 0, 50, 3, 2), (1, 6, 5, 5, 1, 1)]
    assert arrive([play(4, 0, 11, 6, 9, 30, 24)]) == joined
    later = [(2, 12, 0, 0, 1, 1)]
    assert arrive([play(5, 2, 10, 12, 9, 0), play(6, 0, 12, 6, 9, 40, 200)]) == joined + later
    # Another delivery of the late play and of a counted one change nothing.
    assert arrive([play(6, 0, 12, 6, 9, 40, 210), play(4, 0, 11, 6, 9, 30, 210)]) == joined + later
    assert [r.event_id for r in spark.read.parquet(f"{out}/groups/late").collect()] == [6]
    # By the last arrival, on the 15th, no play that still counts can reach any of the three sessions.
    assert spark.read.parquet(f"{out}/groups/closed").count() == 3


def test_hours_close_once(spark, tmp_path):
    _, tracks, users = golden_tables(spark)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def arrive(rows):
        spark.createDataFrame(rows, PLAYS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        found = run_grouping(spark, landing, tracks, users, out, play_periods("hour", 48))
        return sorted((r.period_start.day, r.period_start.hour, r.plays, r.listeners, r.mobile_plays) for r in found.collect())

    assert arrive([play(1, 0, 10, 6, 9, 0), play(2, 0, 10, 6, 9, 50), play(3, 1, 11, 6, 10, 5)]) == [(6, 9, 2, 1, 2), (6, 10, 1, 1, 1)]
    # Play 4 began 48.9 hours before it arrived, within 48 hours of its hour's end; play 5 came later than that.
    counted = [(6, 9, 3, 2, 3), (6, 10, 1, 1, 1)]
    assert arrive([play(4, 1, 11, 6, 9, 1, 48.9)]) == counted
    assert arrive([play(5, 2, 11, 6, 9, 1, 49.1), play(1, 0, 10, 6, 9, 0, 60)]) == counted
    assert [r.event_id for r in spark.read.parquet(f"{out}/groups/late").collect()] == [5]
    assert spark.read.parquet(f"{out}/groups/closed").count() == 2


def test_each_request_is_answered_once(spark, tmp_path):
    _, _, users = golden_tables(spark)
    profiles = spark.createDataFrame([(0, "User Zero")], "user_id long, name string")
    landing, at = str(tmp_path / "requests"), datetime(2024, 1, 1)

    def arrive(rows):
        spark.createDataFrame(rows, LOOKUPS_SCHEMA).write.mode("append").parquet(landing)
        answers = run_profile_requests(spark, landing, profiles, users, str(tmp_path / "out"))
        return sorted((r.request_id, r.status, r.name) for r in answers.collect())

    first = [(1, "ok", "User Zero"), (2, "unknown_user", None)]
    assert arrive([(1, 0, "user", at), (2, 77, "user", at), (3, 0, "report", at)]) == first
    assert arrive([(4, 3, "user", at), (5, 0, "user", at)]) == first + [(4, "no_plays", None), (5, "ok", "User Zero")]
