"""Multi-party dialogues rendered once from the perspective of every participant.

The chosen speaker is the assistant, everybody else a named user, and only the
assistant's own words are learnt from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Role that frames the dialogue and takes no part in it; name of speakers without one.
SYSTEM, NAMELESS = "system", "unknown"
START, END = "<|im_start|>", "<|im_end|>"
#: Turns in one row of the result; longer dialogues continue in further rows.
PART_TURNS = 128


def _safe(name: Column) -> Column:
    return F.regexp_replace(name, r"[^\p{L}\p{N}_-]+", "_")


def _header(speaker: Column, name: Column) -> Column:
    safe = F.coalesce(F.col("numbered")[name], _safe(name))
    other = F.when(name == SYSTEM, F.lit(f"{START}{SYSTEM}\n")).otherwise(F.concat(F.lit(f"{START}user name="), safe, F.lit("\n")))
    return F.when(name == speaker, F.lit(f"{START}assistant\n")).otherwise(other)


def perspectives(turns: DataFrame) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) for each of a dialogue's speakers.

    Returns ``conv_id``, ``speaker``, ``part``, ``n_turns``, ``text`` and
    ``learn``, the character ranges (start, length) of the speaker's own words with
    the mark that closes them. A dialogue's text is that of its parts in order; a
    part holds at most ``PART_TURNS`` turns, so no dialogue has to fit into one row.

    Repeated rows count once; turns with equal numbers are ordered by role and
    text, those without a number come first. Null texts are empty, null roles are
    one speaker, ``NAMELESS``. Names keep letters, digits, ``_`` and ``-``; speakers whose
    names would become equal are told apart by a point and a number. Dialogues with system turns only have no speaker
    and no rows. Marks inside a text are broken up.
    """
    body = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|", "< |")
    read = turns.select("conv_id", "turn", F.coalesce("role", F.lit(NAMELESS)).alias("name"), body.alias("body")).distinct()
    section = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-(2**30)))
    place = F.row_number().over(Window.partitionBy("conv_id", "section").orderBy("turn", "name", "body"))
    parts = (
        read.withColumn("section", section).withColumn("place", place)
        .groupBy("conv_id", "section", F.floor((F.col("place") - 1) / PART_TURNS).alias("piece"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "name", "body"))).alias("turns"))
    )
    speakers = read.filter(F.col("name") != SYSTEM).select(F.col("conv_id").alias("of"), F.col("name").alias("speaker")).distinct()
    # A dialogue's speakers are few beside its turns; most dialogues have no equal names and no row here.
    alike = speakers.withColumn("number", F.row_number().over(Window.partitionBy("of", _safe(F.col("speaker"))).orderBy("speaker"))).filter("number > 1")
    names = F.struct("speaker", F.concat_ws(".", _safe(F.col("speaker")), "number"))
    numbered = alike.groupBy(F.col("of").alias("in")).agg(F.map_from_entries(F.collect_list(names)).alias("numbered"))
    speakers = speakers.join(numbered, F.col("of").eqNullSafe(F.col("in")), "left").drop("in")
    rows = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of"))).withColumn(
        "rendered",
        F.transform("turns", lambda t: F.struct(
            _header(F.col("speaker"), t["name"]).alias("header"), F.concat(t["body"], F.lit(END)).alias("words"), (t["name"] == F.col("speaker")).alias("own"),
        )),
    )
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("ranges"))

    def add(so_far: Column, turn: Column) -> Column:
        start, length = so_far["at"] + F.length(turn["header"]), F.length(turn["words"])
        own = F.array(F.struct(start.alias("start"), length.alias("length")))
        ranges = F.when(turn["own"], F.concat(so_far["ranges"], own)).otherwise(so_far["ranges"])
        return F.struct((start + length + 1).alias("at"), ranges.alias("ranges"))

    return rows.select(
        "conv_id", "speaker", F.struct("section", "piece").alias("part"), F.size("turns").alias("n_turns"),
        F.array_join(F.transform("rendered", lambda t: F.concat(t["header"], t["words"], F.lit("\n"))), "").alias("text"),
        F.aggregate("rendered", nothing, add, lambda x: x["ranges"]).alias("learn"),
    )
