"""Listeners with similar taste: exact and approximate top-k cosine matches."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.vectors import cosine, norm
from tunelens.operators.blocked import top_k_inner_product
from tunelens.operators.prepare import select_users


def attach_match_names(matches: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``match_name`` (the match's customer name) to match rows."""
    return matches.join(
        names.select(F.col("user_id").alias("match_id"), F.col("name").alias("match_name")), "match_id", "left"
    ).select("user_id", "rank", "match_id", "match_name", "similarity")


def similar_listeners(user_factors: DataFrame, names: DataFrame, k: int = 5, targets: DataFrame | None = None) -> DataFrame:
    """For each trained listener, or each of ``targets``, the ``k`` other listeners with the highest cosine.

    Exact over all pairs (blocked, see :mod:`tunelens.operators.blocked`); zero
    vectors take part in no pair; ties go to the smaller match id.
    """
    candidates = user_factors.withColumnRenamed("user_id", "match_id")
    users = user_factors if targets is None else select_users(user_factors, targets)
    matches = top_k_inner_product(
        users, candidates, k, "user_id", "match_id", normalize=True, exclude_self=True
    ).withColumnRenamed("score", "similarity")
    return attach_match_names(matches, names)


def affected_by(moved: DataFrame, user_factors: DataFrame, matches: DataFrame, k: int = 5) -> DataFrame:
    """The listeners (user_id) whose ``matches`` may differ now that the vectors of ``moved`` listeners changed.

    These are the moved listeners, those who had one as a match, and those to
    whom one is now as similar as their last match. Everyone is compared with
    the moved listeners only, not with all.
    """
    moved = moved.select("user_id").distinct()
    losing = matches.join(moved.withColumnRenamed("user_id", "match_id"), "match_id", "left_semi").select("user_id")
    nearest = top_k_inner_product(
        user_factors, select_users(user_factors, moved).withColumnRenamed("user_id", "match_id"), 1, "user_id", "match_id", normalize=True, exclude_self=True
    )
    last = matches.filter(F.col("rank") == k).select("user_id", F.col("similarity").alias("_last"))
    # Equal products may differ in their last digits.
    gaining = nearest.join(last, "user_id", "left").filter(F.col("_last").isNull() | (F.col("score") >= F.col("_last") - 1e-9)).select("user_id")
    return moved.union(losing).union(gaining).distinct()


def best_match(matches: DataFrame) -> DataFrame:
    """Each listener's rank-1 match; it need not be mutual."""
    return matches.filter(F.col("rank") == 1).select("user_id", "match_id", "match_name", "similarity")


def mutual_matches(best: DataFrame) -> DataFrame:
    """Unordered pairs a < b that are each other's best match."""
    a = best.select(F.col("user_id").alias("user_a"), F.col("match_id").alias("user_b"), "similarity")
    b = best.select(F.col("user_id").alias("user_b"), F.col("match_id").alias("user_a"))
    return a.filter(F.col("user_a") < F.col("user_b")).join(b, ["user_a", "user_b"], "left_semi")


def compatibility_scores(responses: DataFrame, user_factors: DataFrame, best: DataFrame) -> DataFrame:
    """Cosine of the two listeners behind each compatibility text, and whether it is the best match."""
    comp = responses.filter(F.col("kind") == "compatibility").select("response_id", "user_id", "partner_id")
    uf = user_factors.select("user_id", F.col("features").alias("_a"))
    pf = user_factors.select(F.col("user_id").alias("partner_id"), F.col("features").alias("_b"))
    bm = best.select("user_id", F.col("match_id").alias("_best"))
    scored = comp.join(uf, "user_id", "left").join(pf, "partner_id", "left").join(bm, "user_id", "left")
    is_best = F.when(F.col("_best").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.col("partner_id") == F.col("_best"), F.lit(False))
    )
    return scored.select(
        "response_id", "user_id", "partner_id", cosine("_a", "_b").alias("similarity"), is_best.alias("is_best")
    )


def _nearest_centres(centres: np.ndarray, probes: int):
    """A mapInPandas function giving each vector its ``probes`` nearest centres by cosine."""

    def assign(batches):
        for pdf in batches:
            if pdf.empty:
                yield pd.DataFrame({"id": [], "centre": [], "probe": []}).astype("int64")
                continue
            v = np.vstack(pdf["_v"].to_numpy()).astype(np.float64)
            sims = v @ centres.T
            order = np.argsort(-sims, axis=1, kind="stable")[:, :probes]
            n, p = order.shape
            yield pd.DataFrame(
                {
                    "id": np.repeat(pdf["id"].to_numpy(dtype=np.int64), p),
                    "centre": order.ravel().astype(np.int64),
                    "probe": np.tile(np.arange(p, dtype=np.int64), n),
                }
            )

    return assign


def _recall(found: DataFrame, exact: DataFrame) -> float:
    """Share of the ``exact`` rows that ``found`` matches at the same rank with no lower score; 1 if there are none."""
    pairs = exact.join(found.select("id", "rank", F.col("score").alias("_found")), ["id", "rank"], "left")
    hit = F.coalesce(F.col("_found") >= F.col("score") - 1e-6, F.lit(False))
    return pairs.agg(F.coalesce(F.avg(hit.cast("int")), F.lit(1.0))).first()[0]


def approx_neighbours(
    factors: DataFrame,
    k: int = 5,
    clusters: int | None = None,
    probes: int = 6,
    recall: float = 0.95,
    sample: int = 400,
    seed: int = 42,
) -> DataFrame:
    """Approximate top-``k`` cosine matches among (id, features) rows, with an inverted-file index.

    Returns (id, rank, match_id, score). Unit-length vectors are clustered with MLlib k-means (about sqrt(n)/2
    centres); every vector is stored under its nearest centre and searched
    under its ``probes`` nearest centres, so each is compared with
    roughly ``probes * n / clusters`` others instead of n. About ``sample``
    vectors are first searched exactly too, and ``probes`` doubles until
    their ``recall`` is reached. Similarities of returned pairs are exact
    cosines. Vectors left with fewer than ``k`` matches are searched again
    under four times as many centres, and those still short of it exactly, so
    everyone with a non-zero partner gets matches.
    """
    unit = (
        factors.withColumn("_n", norm("features"))
        .filter(F.col("_n") > 0)
        .select("id", F.transform("features", lambda x: x.cast("double") / F.col("_n")).alias("_v"))
        .checkpoint()
    )
    n = unit.count()
    if n == 0:
        return factors.sparkSession.createDataFrame([], "id long, rank int, match_id long, score double")
    c = min(n, clusters or max(1, round(math.sqrt(n) / 2)))
    km = KMeans(k=c, seed=seed, maxIter=20, featuresCol="_vec").fit(unit.withColumn("_vec", array_to_vector("_v")))
    centres = np.array([np.asarray(x, dtype=np.float64) for x in km.clusterCenters()])
    lengths = np.linalg.norm(centres, axis=1, keepdims=True)
    centres = centres / np.where(lengths > 0, lengths, 1.0)

    def under_centres(vectors: DataFrame, count: int) -> DataFrame:
        near = vectors.mapInPandas(_nearest_centres(centres, min(count, len(centres))), "id long, centre long, probe long")
        return near.join(vectors, "id").select("id", "centre", "_v")

    home = under_centres(unit, 1).withColumnRenamed("id", "match_id")
    everyone = unit.withColumnRenamed("id", "match_id")

    def search(queries: DataFrame, count: int) -> DataFrame:
        found = top_k_inner_product(
            under_centres(queries, count), home, k, "id", "match_id", vector_col="_v", group_col="centre", exclude_self=True
        )
        return found.checkpoint()

    def search_exactly(queries: DataFrame) -> DataFrame:
        return top_k_inner_product(queries, everyone, k, "id", "match_id", vector_col="_v", exclude_self=True)

    def without_complete(queries: DataFrame, found: DataFrame) -> DataFrame:
        return queries.join(found.filter(F.col("rank") == k), "id", "left_anti")

    tried = unit.filter(F.pmod(F.xxhash64("id"), F.lit(max(1, n // sample))) == 0)
    truth = search_exactly(tried).checkpoint()
    while probes < len(centres) and _recall(search(tried, probes), truth) < recall:
        probes *= 2
    first = search(unit, probes)
    short = without_complete(unit, first)
    second = search(short, 4 * probes)
    rest = without_complete(short, second)
    return (
        first.join(short, "id", "left_anti")
        .unionByName(second.join(rest, "id", "left_anti"))
        .unionByName(search_exactly(rest))
    )


def approx_similar_listeners(user_factors: DataFrame, names: DataFrame, k: int = 5, **search) -> DataFrame:
    """Like :func:`similar_listeners`, but by :func:`approx_neighbours`, which takes the ``search`` options."""
    found = approx_neighbours(user_factors.withColumnRenamed("user_id", "id"), k, **search)
    return attach_match_names(found.withColumnsRenamed({"id": "user_id", "score": "similarity"}), names)


def similar_tracks(track_factors: DataFrame, catalogue: DataFrame, k: int = 5) -> DataFrame:
    """For each trained track, the ``k`` tracks with the most similar taste vectors, by :func:`approx_neighbours`."""
    found = approx_neighbours(track_factors.withColumnRenamed("track_id", "id"), k)
    labels = catalogue.select(
        F.col("track_id").alias("match_id"), F.col("title").alias("match_title"), F.col("artist").alias("match_artist")
    )
    return found.join(labels, "match_id", "left").select(
        F.col("id").alias("track_id"), "rank", "match_id", "match_title", "match_artist", F.col("score").alias("similarity")
    )
