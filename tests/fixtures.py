"""A small hand-made play log, catalogue and customer list (made up for the tests).

Thirteen plays cover nulls, an unparseable time, an unknown track, an unknown
listener, a track without length and the squared weighting.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tunelens.sources.tables import PLAYS_SCHEMA, TRACKS_SCHEMA, USERS_SCHEMA

LOADED = datetime(2024, 1, 20, 0, 0)

PLAYS = [
    (1, 0, 10, "1/6/24 9:05", 1, "01001", LOADED),
    (2, 0, 10, "1/7/24 23:59", 1, "01001", LOADED),
    (3, 0, 10, "1/8/24 0:00", 0, "01001", LOADED),
    (4, 0, 11, "1/8/24 9:30", 0, "01001", LOADED),
    (5, 0, 11, "1/9/24 9:45", 0, "01001", LOADED),
    (6, 0, 12, "1/10/24 18:00", 1, "01001", LOADED),
    (7, 0, 12, "1/11/24 18:10", 1, "01001", LOADED),
    (8, 1, 10, "1/12/24 7:00", 1, "10002", LOADED),
    (9, 1, 12, "1/13/24 7:15", 1, "10002", LOADED),
    (10, 1, 13, "1/13/24 8:00", 0, "10002", LOADED),
    (11, 2, 14, "not a date", None, "94103", LOADED),
    (12, 2, 99, "1/14/24 12:00", 0, "94103", LOADED),
    (13, 9, 10, "1/15/24 12:00", 1, "60601", LOADED),
]

TRACKS = [
    (10, "Amber Road", "North Pier", 200),
    (11, "Salt, Stone", "Low-Tide", 180),
    (12, "Paper Kite", "Low-Tide", 240),
    (13, "No Length", "North Pier", None),
    (14, "Solo", "Quiet Field", 300),
    (15, "Never Played", "Quiet Field", 210),
]

USERS = [
    (0, "User Zero", "01001", "01/01/2024"),
    (1, "User One", "10002", "12/31/2023"),
    (2, "User Two", "94103", "1/5/2024"),
    (3, "User Three", "73301", "06/15/2020"),
]


def golden_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        spark.createDataFrame(PLAYS, PLAYS_SCHEMA),
        spark.createDataFrame(TRACKS, TRACKS_SCHEMA),
        spark.createDataFrame(USERS, USERS_SCHEMA),
    )
