"""Tables that operators write once and read several times, and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.plans.workspace import output_path

#: Largest table, in rows, that ``broadcast_if_small`` sends to every executor.
SMALL_ROWS = 100_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so later steps don't compute it again."""
    path = output_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """Hint a broadcast if ``df``, a cheap table to count, has at most ``rows`` rows; else leave the join to Spark."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def spread(df: DataFrame, rows: int) -> DataFrame:
    """Deal out a table whose rows are short but much work each: about ``rows`` of them to a task."""
    return df.repartition(max(1, -(-df.count() // rows)))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def chance(*keys) -> Column:
    """A number between 0 and 1, both excluded, that depends on ``keys`` alone."""
    return (F.pmod(F.xxhash64(*keys), F.lit(2**52)) + 0.5) / float(2**52)


def about(docs: DataFrame, rows: int, *keys) -> DataFrame:
    """A sample of about ``rows`` rows of ``docs`` that depends on ``keys`` alone; all rows if there are fewer."""
    return docs.filter(chance(*keys) * max(1, docs.count()) < rows)


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose doc_id isn't in ``ids`` (doc_id); rows without one stay."""
    found = saved(ids.select(F.col("doc_id").alias("gone")).distinct(), "left-out")
    return docs.join(broadcast_if_small(found), docs["doc_id"] == found["gone"], "left_anti")
