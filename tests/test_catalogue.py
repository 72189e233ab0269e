"""Stored plays follow changes of the catalogue and the customer list."""

from pyspark.sql import functions as F

from tests.fixtures import golden_tables
from tunelens.operators import prepare
from tunelens.plans.catalogue import LabelledPlays


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_facts_follow_the_catalogue(spark, tmp_path):
    plays, tracks, users = golden_tables(spark)
    # Before: track 10 was missing, 11 had no title, 13 had a length, and listener 2 was unknown.
    old_tracks = tracks.filter("TrackId != 10").withColumns({"Title": F.when(F.col("TrackId") != 11, F.col("Title")), "Length": F.coalesce("Length", F.lit(200))})
    kept = LabelledPlays(spark, str(tmp_path / "kept"))
    kept.start(plays, old_tracks, users.filter("CustID != 2"))
    before = {row.event_id: row for row in kept.facts().collect()}
    assert set(before) == {4, 5, 6, 7, 9, 10}

    changes = {row.event_id: row for row in kept.apply(tracks, users).collect()}
    assert {key: row.change for key, row in changes.items()} == {
        1: "added", 2: "added", 3: "added", 8: "added", 11: "added", 4: "updated", 5: "updated", 10: "removed"
    }
    assert changes[4].title == "Salt, Stone" and changes[10].length == 200
    assert changes[10][1:] == before[10]
    assert same_rows(kept.facts(), prepare.play_facts(plays, tracks, users))
    assert same_rows(kept.orphans(), prepare.orphan_plays(plays, tracks, users))
    assert kept.apply(tracks, users).isEmpty()


def test_a_play_may_change_its_reason_only(spark, tmp_path):
    plays, tracks, users = golden_tables(spark)
    kept = LabelledPlays(spark, str(tmp_path / "kept"))
    kept.start(plays, tracks.filter("TrackId != 13"), users)
    assert kept.apply(tracks, users).isEmpty()
    assert {row.event_id: row.reason for row in kept.orphans().collect()}[10] == "no_length"
