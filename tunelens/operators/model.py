"""Ratings, the repeatable split, and explicit matrix factorisation (MLlib ALS).

Downstream jobs take factor tables, not a model object: the factors are
written once and every recommendation, prediction and match reads the same
vectors, scored in double precision with JVM array expressions.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.hashing import md5_bucket
from tunelens.functions.vectors import dot
from tunelens.operators.topk import global_index


class IdNumbers(NamedTuple):
    """Numbers of listeners (user_id, user_number) and tracks (track_id, track_number).

    MLlib keeps ids as 32-bit integers; numbers, counted from 0, fit whatever the ids are.
    """

    users: DataFrame
    tracks: DataFrame


class FittedFactors(NamedTuple):
    """A fitted model over numbers, and the ids behind them."""

    als: ALSModel
    numbers: IdNumbers


def ratings(facts: DataFrame, grain: str = "pair") -> DataFrame:
    """User-track ratings, rating = the pair's play count as double.

    ``grain='pair'`` gives one row per pair. ``grain='event'`` repeats the pair's
    rating on each of its plays, keeping ``event_id``.
    """
    pairs = facts.groupBy("user_id", "track_id").agg(F.count("*").cast("double").alias("rating"))
    if grain == "pair":
        return pairs
    if grain == "event":
        return facts.select("event_id", "user_id", "track_id").join(pairs, ["user_id", "track_id"]).select(
            "event_id", "user_id", "track_id", "rating"
        )
    raise ValueError("grain must be 'pair' or 'event'")


def split_ratings(pairs: DataFrame, train_share: int = 80, seed: int = 42) -> DataFrame:
    """Add ``bucket`` (MD5 of seed and ids, mod 100) and ``part`` ('train' below the share)."""
    bucket = md5_bucket(seed, "user_id", "track_id")
    return pairs.withColumn("bucket", bucket).withColumn(
        "part", F.when(F.col("bucket") < train_share, "train").otherwise("test")
    )


def new_numbers(pairs: DataFrame, key: str, number: str, known: DataFrame | None = None) -> DataFrame:
    """Rows (``key``, ``number``) for the ids of ``pairs`` that ``known`` lacks, counted on from its largest number."""
    ids, first = pairs.select(key).distinct(), 0
    if known is not None:
        ids = ids.join(known, key, "left_anti")
        first = known.agg(F.coalesce(F.max(number) + 1, F.lit(0))).first()[0]
    return global_index(ids, [F.col(key)], number).withColumn(number, F.col(number) + first)


def number_ids(pairs: DataFrame) -> IdNumbers:
    """Numbers for all ids of ``pairs``."""
    return IdNumbers(new_numbers(pairs, "user_id", "user_number"), new_numbers(pairs, "track_id", "track_number"))


def with_numbers(pairs: DataFrame, numbers: IdNumbers) -> DataFrame:
    """``pairs`` with ``user_number`` and ``track_number``."""
    return pairs.join(numbers.users, "user_id").join(numbers.tracks, "track_id")


def fit_als(
    train: DataFrame,
    rank: int = 10,
    max_iter: int = 5,
    reg_param: float = 0.01,
    seed: int = 42,
    num_blocks: int | None = None,
    numbers: IdNumbers | None = None,
) -> FittedFactors:
    """Explicit-feedback ALS on (user_id, track_id, rating); factors may be negative.

    ``num_blocks`` sets how many tasks share each half-step, by default the cluster's parallelism.
    ``numbers`` are those of the ids, which ``train`` may have as columns already; without them ids are numbered here.
    """
    num_blocks = num_blocks or train.sparkSession.sparkContext.defaultParallelism
    numbers = numbers or number_ids(train)
    if "user_number" not in train.columns:
        train = with_numbers(train, numbers)
    als = ALS(
        userCol="user_number",
        itemCol="track_number",
        ratingCol="rating",
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        implicitPrefs=False,
        nonnegative=False,
        seed=seed,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        coldStartStrategy="drop",
    )
    return FittedFactors(als.fit(train.select("user_number", "track_number", "rating")), numbers)


def user_factors(fitted: FittedFactors) -> DataFrame:
    """Every trained listener's factor vector as (user_id bigint, features array<float>)."""
    return fitted.als.userFactors.join(fitted.numbers.users.withColumnRenamed("user_number", "id"), "id").select("user_id", "features")


def track_factors(fitted: FittedFactors) -> DataFrame:
    """Every trained track's factor vector as (track_id bigint, features array<float>)."""
    return fitted.als.itemFactors.join(fitted.numbers.tracks.withColumnRenamed("track_number", "id"), "id").select("track_id", "features")


def fold_in(pairs: DataFrame, tracks: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Taste vectors (user_id, features array<double>) that fit the listeners' ratings to fixed track vectors.

    This is the step by which the model itself fits a listener, so new listeners
    and new plays need no refit. ``pairs`` holds (user_id, track_id, rating) with
    all ratings of each listener; tracks without a vector are ignored, and
    listeners left without any get no row. A vector x minimises the squared errors plus
    ``reg_param`` times the number of ratings times |x|².
    """
    rank = tracks.select(F.max(F.size("features"))).first()[0] or 0
    rated = pairs.join(tracks, "track_id").withColumn("_y", F.transform("features", lambda value: value.cast("double")))
    places = [(i, j) for i in range(rank) for j in range(i, rank)]
    # Sums combine before the shuffle, so a listener with very many tracks costs no task more than others.
    products = [F.sum(F.col("_y")[i] * F.col("_y")[j]) for i, j in places]
    targets = [F.sum(F.col("_y")[i] * F.col("rating")) for i in range(rank)]
    sums = rated.groupBy("user_id").agg(F.count("*").alias("n"), F.array(*products).alias("products"), F.array(*targets).alias("targets"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, columns = map(list, zip(*places))
        for batch in batches:
            n, products, targets = (batch.column(name) for name in ("n", "products", "targets"))
            left = np.zeros((len(batch), rank, rank))
            left[:, rows, columns] = left[:, columns, rows] = products.flatten().to_numpy().reshape(len(batch), -1)
            left += reg_param * n.to_numpy()[:, None, None] * np.eye(rank)
            found = np.linalg.solve(left, targets.flatten().to_numpy().reshape(len(batch), rank, 1))[:, :, 0]
            yield pa.record_batch([batch.column("user_id"), pa.array(list(found), pa.list_(pa.float64()))], ["user_id", "features"])

    return sums.mapInArrow(solve, "user_id long, features array<double>")


def predict_pairs(pairs: DataFrame, users: DataFrame, tracks: DataFrame) -> DataFrame:
    """Score (user_id, track_id, ...) pairs whose user and track both have factors.

    ``prediction`` is the double-precision dot product of the two vectors;
    pairs with an untrained user or track give no row.
    """
    u = users.select("user_id", F.col("features").alias("_u"))
    t = tracks.select("track_id", F.col("features").alias("_t"))
    return pairs.join(u, "user_id").join(t, "track_id").withColumn("prediction", dot("_u", "_t")).drop("_u", "_t")


def regression_metrics(predictions: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: rows scored, RMSE and MAE."""
    err = F.col(prediction) - F.col(label)
    return predictions.agg(
        F.count("*").cast("bigint").alias("rows_scored"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )


DEFAULT_GRID = {
    "rank": [10, 20, 30, 40],
    "reg_param": [0.001, 0.01, 0.05, 0.1],
    "max_iter": [5, 10, 20, 50],
}


def tune_als(
    train: DataFrame,
    grid: dict | None = None,
    validation_share: int = 20,
    seed: int = 43,
    fit_seed: int = 42,
    parallelism: int = 4,
    numbers: IdNumbers | None = None,
) -> tuple[DataFrame, dict]:
    """Grid search on a repeatable validation part of the training pairs.

    Training pairs whose MD5 bucket under ``seed`` is below ``validation_share``
    validate; the rest fit. Settings are fitted concurrently (each fit is a
    distributed Spark job). Returns the per-setting validation RMSE table and
    the best setting (lowest RMSE, ties to smaller rank, reg_param, max_iter).
    """
    grid = grid or DEFAULT_GRID
    spark = train.sparkSession
    numbers = numbers or number_ids(train)
    if "user_number" not in train.columns:
        train = with_numbers(train, numbers)
    bucketed = train.withColumn("_vb", md5_bucket(seed, "user_id", "track_id"))
    fit_part = bucketed.filter(F.col("_vb") >= validation_share).drop("_vb").persist()
    valid_part = bucketed.filter(F.col("_vb") < validation_share).drop("_vb").persist()
    settings = list(itertools.product(grid["rank"], grid["reg_param"], grid["max_iter"]))

    def evaluate(setting):
        rank, reg, iters = setting
        model = fit_als(fit_part, rank=rank, max_iter=iters, reg_param=reg, seed=fit_seed, numbers=numbers)
        scored = predict_pairs(valid_part, user_factors(model), track_factors(model))
        row = regression_metrics(scored).first()
        return (int(rank), float(reg), int(iters), row["rmse"])

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(evaluate, settings))
    fit_part.unpersist()
    valid_part.unpersist()
    table = spark.createDataFrame(results, "rank int, reg_param double, max_iter int, validation_rmse double")
    scored = [r for r in results if r[3] is not None]
    best = min(scored, key=lambda r: (r[3], r[0], r[1], r[2]))
    return table, {"rank": best[0], "reg_param": best[1], "max_iter": best[2]}
