"""Written outputs: one current version per job, files named by key, and exact date patterns."""

import datetime
import os

from pyspark.sql import functions as F

from tests.fixtures import golden_tables
from tunelens.functions.dates import parse_played_at
from tunelens.operators.approx import approx_user_stats
from tunelens.plans import jobs
from tunelens.sources.sinks import write_text_per_key
from tunelens.sources.tables import read_csv


def test_text_files_are_named_by_key(spark, tmp_path):
    rows = spark.createDataFrame([(7, "seven\nlines"), (12, None)], "request_id long, report string")
    for _ in range(2):
        write_text_per_key(rows, str(tmp_path / "text"), "request_id", "report")
    assert sorted(os.listdir(tmp_path / "text")) == ["12.txt", "7.txt"]
    assert (tmp_path / "text" / "7.txt").read_text() == "seven\nlines"


def test_a_rerun_removes_the_files_of_other_keys(spark, tmp_path):
    rows = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], "user_id long, report string")
    for kept in ("user_id > 0", "user_id = 2"):
        write_text_per_key(rows.filter(kept), str(tmp_path / "text"), "user_id", "report")
    assert os.listdir(tmp_path / "text") == ["2.txt"]


def test_a_rerun_replaces_the_prompts(spark, data_dirs):
    first = jobs.persona_prompts(spark, data_dirs["sf0.001"])
    count, files = first.count(), first.inputFiles()
    again = jobs.persona_prompts(spark, data_dirs["sf0.001"])
    assert again.count() == count > 0
    assert {os.path.dirname(name) for name in again.inputFiles()} == {os.path.dirname(name) for name in files}


def test_play_times_reject_a_trailing_line_feed(spark):
    texts = spark.createDataFrame([("1/6/24 9:05",), ("1/6/24 9:05\n",)], "t string")
    assert [row[0] is None for row in texts.select(parse_played_at("t")).collect()] == [False, True]


def test_estimates_are_at_least_one(spark):
    facts = spark.createDataFrame([(1, 5, "x"), (1, 5, ""), (2, 5, None)], "user_id long, track_id long, artist string")
    got = {row.user_id: tuple(row)[1:] for row in approx_user_stats(facts).select("user_id", F.col("approx_songs"), "approx_artists").collect()}
    assert got == {1: (1, 2), 2: (1, 0)}


def test_estimates_are_close(spark, data_dirs):
    stats, reach = (job(spark, data_dirs["sf0.01"]) for job in (jobs.user_stats, jobs.track_popularity))
    close = lambda found, exact: F.avg((F.abs(F.col(found) - F.col(exact)) <= 0.05 * F.col(exact)).cast("int"))
    users = stats.drop("play_count").join(jobs.approx_user_stats(spark, data_dirs["sf0.01"]), "user_id")
    tracks = reach.drop("plays").join(jobs.approx_track_reach(spark, data_dirs["sf0.01"]), "track_id")
    assert users.count() == stats.count() and tracks.count() == reach.count()
    assert min(users.select(close("approx_songs", "total_songs"), close("approx_artists", "total_artists")).first()) >= 0.95
    assert tracks.select(close("approx_listeners", "listeners")).first()[0] >= 0.95


def test_jobs_read_csv_exports(spark, tmp_path):
    for name, table in zip(("plays", "tracks", "users"), golden_tables(spark)):
        table.write.parquet(str(tmp_path / "parquet" / f"{name}.parquet"))
        table.write.option("header", True).option("escape", '"').csv(str(tmp_path / "csv" / f"{name}.csv"))
    stored, exported = (jobs.build_play_facts(spark, str(tmp_path / kind)).collect() for kind in ("parquet", "csv"))
    assert sorted(stored) == sorted(exported) and len(stored) == 10


def test_csv_keeps_every_text(spark, tmp_path):
    rows = [(1, 'a, "b"', None, 1), (2, " x ", "", 2), (3, "two\nlines\r\n", "\\", None), (4, "Žluť", '"', 0)]
    exported = spark.createDataFrame(rows, "TrackId long, Title string, Artist string, Length int").select("Artist", "Length", "Title", "TrackId")
    exported.write.csv(str(tmp_path / "t"), header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    assert sorted(tuple(r) for r in read_csv(spark, str(tmp_path / "t"), "tracks").collect()) == rows


def test_new_data_reach_every_job(spark, tmp_path):
    plays, tracks, users = golden_tables(spark)
    for name, table in (("plays", plays.filter("EventID < 5")), ("tracks", tracks), ("users", users)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert jobs.active_users(spark, str(tmp_path)).count() == 1
    plays.filter("EventID >= 5").write.mode("append").parquet(str(tmp_path / "plays.parquet"))
    assert jobs.active_users(spark, str(tmp_path)).count() == 3


def test_no_heard_track_is_recommended(spark, data_dirs):
    new = jobs.recommend_new_tracks(spark, data_dirs["sf0.001"], exclude="heard")
    heard = jobs.play_ratings(spark, data_dirs["sf0.001"])
    assert new.count() > 0 and new.join(heard, ["user_id", "track_id"], "left_semi").count() == 0
