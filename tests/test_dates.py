"""Parsing of play times."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tunelens.functions.dates import parse_played_at


def test_each_play_time_is_split_once(spark, capsys):
    texts = spark.range(3).select(F.concat(F.lit("1/6/24 9:0"), "id").alias("text"))
    times = texts.select(parse_played_at("text").alias("time"))
    times.explain("codegen")
    assert capsys.readouterr().out.count(".split(") == 1
    assert [row.time for row in times.orderBy("time").collect()] == [datetime(2024, 1, 6, 9, minute) for minute in range(3)]


def test_other_texts_have_no_play_time(spark):
    texts = ["13/1/24 9:05", "2/30/24 9:05", "1/6/24 24:00", " 1/6/24 9:05", "1/6/24 9:05\n", "1/6/2024 9:05", "1/6/24", "", None]
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select(parse_played_at("text").alias("time")).collect()
    assert [row.time for row in rows] == [None] * len(texts)
