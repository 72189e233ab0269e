"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. Where the target exceeds the
source, all its documents are taken whole as often as they fit; what remains is
drawn without replacement: documents are ranked by random odds divided by
their inclusion odds and taken in that order until the words are used up.

The random numbers are hashes of document ids, so reruns agree. The rank at
which a source is full comes from sums over about sqrt(n) rank buckets and one
running sum inside a single bucket, so no source is ever sorted in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens.llm.tables import broadcast_if_small, chance, saved

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Target words of every source in ``sizes`` (source, size).

    Sources in code-point order, null last, take ``weights`` in turn and divide
    ``share`` of all words by weight. No target exceeds ``most`` times its source;
    the excess is divided again among the others. Works on one row per source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1)
    capped = by_source.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # Sources reach their caps in order of cap / weight; the level is the words per weight of those that don't.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "weight", "source")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    filled = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) * F.lit(share) - filled) / open_weight
    levels = capped.withColumn("level", level)
    fits = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return levels.select(
        "source", "source_size", F.coalesce(F.least("cap", fits * F.col("weight")), F.col("cap")).alias("target")
    )


def mix(docs: DataFrame, size: Column, seed: int = 1, preference: Column | None = None, **targets) -> DataFrame:
    """How often the mix takes each document.

    Returns a row per row of ``docs`` (doc_id, source, ...): ``doc_id``,
    ``source``, ``size``, ``source_size``, ``target`` (words wanted from its
    source) and ``copies``. ``preference`` (default 1, never below 0.001)
    multiplies a document's inclusion odds. The last place of a source goes to
    the document that fits the words left best. Documents without words or of a
    source without words are taken as often as whole copies fit; null is a
    source of its own. Rows that repeat a doc_id are taken together.
    """
    odds = F.greatest(F.coalesce(preference.cast("double"), F.lit(1.0)), F.lit(0.001)) if preference is not None else F.lit(1.0)
    sizes = saved(docs.select("doc_id", "source", size.cast("long").alias("size"), odds.alias("preference")), "sizes")
    buckets = max(1, math.isqrt(sizes.count()))

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = saved(
        source_targets(sizes, **targets)
        .withColumn("whole", F.floor(rate + 1e-12))
        .withColumn("share", F.greatest(rate - F.col("whole"), F.lit(0.0)))
        .withColumn("rest", F.col("share") * F.col("source_size")),
        "targets",
    )
    same_source = lambda other: F.col("s.source").eqNullSafe(F.col(f"{other}.source"))
    random_odds = F.col("chance") / (1 - F.col("chance"))
    inclusion_odds = F.col("share") / (1 - F.col("share")) * F.col("preference")
    even = random_odds / F.col("preference")
    ranked = (
        sizes.withColumn("chance", chance("doc_id", F.lit(seed))).alias("s")
        .join(broadcast_if_small(wanted).alias("w"), same_source("w"))
        .select("s.*", "source_size", "target", "whole", "rest", F.when(F.col("share") > 0, random_odds / inclusion_odds).alias("rank"))
        .withColumn("bucket", F.floor(even / (1 + even) * buckets))
    )
    drawn = ranked.filter("rank is not null")

    sums = drawn.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    cut = (
        sums.withColumn("so_far", so_far).filter("so_far > rest")
        .groupBy("source").agg(F.min_by(F.struct("bucket", (F.col("rest") - F.col("so_far") + F.col("words")).alias("room")), "bucket").alias("cut"))
        .select("source", "cut.*")
    )
    cut = saved(cut, "cut-buckets")
    place = F.struct("rank", "doc_id")
    inside = (
        drawn.alias("s").join(broadcast_if_small(cut).alias("c"), same_source("c") & (F.col("s.bucket") == F.col("c.bucket")))
        .select("s.*", "room")
        .withColumn("so_far", F.sum("size").over(Window.partitionBy("source").orderBy("rank", "doc_id")))
        .groupBy("source", F.col("bucket").alias("cut_bucket"))
        .agg(
            F.max(F.when(F.col("so_far") <= F.col("room"), place)).alias("last"),
            (F.first("room") - F.coalesce(F.max(F.when(F.col("so_far") <= F.col("room"), F.col("so_far"))), F.lit(0))).alias("left"),
        )
    )
    inside = saved(inside, "cut-ranks")
    taken = (F.col("s.bucket") < F.col("cut_bucket")) | ((F.col("s.bucket") == F.col("cut_bucket")) & (place <= F.col("last")))
    judged = ranked.alias("s").join(broadcast_if_small(inside).alias("c"), same_source("c"), "left").select(
        "s.*", "left", F.when(F.col("rank").isNull(), False).otherwise(F.coalesce(taken, F.col("cut_bucket").isNull())).alias("taken")
    )
    misfit = F.abs(F.col("size") - F.col("left"))
    extra = saved(
        judged.filter("not taken and left is not null").filter(misfit < F.col("left"))
        .groupBy("source").agg(F.min(F.struct(misfit.alias("misfit"), "rank", "doc_id")).alias("extra")),
        "last-places",
    )
    is_extra = F.coalesce(F.col("extra.doc_id") == F.col("s.doc_id"), F.lit(False)) & ~F.col("taken")
    return judged.alias("s").join(broadcast_if_small(extra).alias("e"), same_source("e"), "left").select(
        "s.doc_id", "s.source", "size", "source_size", "target",
        (F.col("whole") + (F.col("taken") | is_extra).cast("long")).alias("copies"),
    )


def text_size(text: Column) -> Column:
    """Words of ``text`` between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def prose_odds(text: Column) -> Column:
    """Odds by the share of words that hold a letter: lists of numbers and rows of symbols are taken less often.

    Null if ``text`` is null or has no words.
    """
    lettered = F.regexp_count(text, F.lit(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D\pL]*+\pL"))
    return F.pow(F.try_divide(lettered, text_size(text)), 2)


def mixed_documents(docs: DataFrame, **targets) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, repeated as often as the mix takes them, prose preferred."""
    taken = mix(docs, text_size(F.col("text")), preference=prose_odds(F.col("text")), **targets).filter("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    taken = taken.select(F.col("doc_id").alias("taken_id"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken["taken_id"])).select(docs["*"])
