"""Train the recommender once per input and share its outputs.

``train_recommender`` writes the split ratings, both factor tables, the scored
hold-out pairs and the metrics row. Every downstream job (recommendations,
matches, profiles, reports) reads those written factors, so all outputs use
exactly the same vectors and the fit's long lineage is cut at the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.operators import model
from tunelens.plans.play_facts import shared_facts
from tunelens.plans.workspace import current_path, ensure_checkpoint_dir, is_complete, snapshot_path, stored
from tunelens.sources.sinks import write_table

DEFAULT_PARAMS = {"rank": 10, "max_iter": 5, "reg_param": 0.01, "seed": 42, "split_seed": 42, "train_share": 80}


def kept_numbers(pairs: DataFrame, folder: str) -> model.IdNumbers:
    """Numbers of all ids of ``pairs``, from a dictionary in ``folder`` that only grows.

    An id keeps its number for good; only ids met for the first time are numbered
    and appended. One training at a time may extend a dictionary.
    """
    spark, tables = pairs.sparkSession, []
    for key, number in (("user_id", "user_number"), ("track_id", "track_number")):
        path = f"{folder}/{key}"
        known = spark.read.parquet(path) if is_complete(spark, path) else None
        model.new_numbers(pairs, key, number, known).write.mode("append").parquet(path)
        tables.append(spark.read.parquet(path))
    return model.IdNumbers(*tables)


def train_recommender(facts: DataFrame, out_dir: str, numbers_dir: str | None = None, **params) -> None:
    """Build ratings, split, fit ALS, score the hold-out pairs and write everything.

    Writes the tables ratings (with the ids' numbers), user_factors,
    track_factors, predictions and, last of all, metrics. ``numbers_dir`` holds
    the dictionary of numbers, by default one of this training's own.
    """
    p = {**DEFAULT_PARAMS, **params}
    spark = facts.sparkSession
    paths = {name: f"{out_dir}/{name}" for name in ["ratings", "user_factors", "track_factors", "predictions", "metrics"]}
    split = model.split_ratings(model.ratings(facts), p["train_share"], p["split_seed"])
    numbers = kept_numbers(facts, numbers_dir or f"{out_dir}/numbers")
    write_table(model.with_numbers(split, numbers), paths["ratings"])
    split = spark.read.parquet(paths["ratings"])
    train = split.filter(F.col("part") == "train")
    fitted = model.fit_als(train, rank=p["rank"], max_iter=p["max_iter"], reg_param=p["reg_param"], seed=p["seed"], numbers=numbers)
    write_table(model.user_factors(fitted), paths["user_factors"])
    write_table(model.track_factors(fitted), paths["track_factors"])
    users = spark.read.parquet(paths["user_factors"])
    tracks = spark.read.parquet(paths["track_factors"])
    test = split.filter(F.col("part") == "test").select("user_id", "track_id", "rating")
    predictions = model.predict_pairs(test, users, tracks).select("user_id", "track_id", "rating", "prediction")
    write_table(predictions, paths["predictions"])
    scored = model.regression_metrics(spark.read.parquet(paths["predictions"]))
    counts = split.agg(
        F.count_if(F.col("part") == "train").cast("bigint").alias("train_rows"),
        F.count_if(F.col("part") == "test").cast("bigint").alias("test_rows"),
    )
    metrics = counts.withColumn("_k", F.lit(0)).join(scored.withColumn("_k", F.lit(0)), "_k").select(
        "train_rows", "test_rows", "rows_scored", "rmse", "mae"
    )
    write_table(metrics, paths["metrics"])


class TrainedRecommender:
    """Read access to the tables one training run wrote."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def derived(self, name: str, df: DataFrame) -> DataFrame:
        """A table computed from this run's outputs, written beside them on first use."""
        return stored(df, f"{self.folder}/{name}")

    @property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @property
    def numbers(self) -> model.IdNumbers:
        """The numbers of all rated ids."""
        return model.IdNumbers(self.ratings.select("user_id", "user_number").distinct(), self.ratings.select("track_id", "track_number").distinct())

    @property
    def user_factors(self) -> DataFrame:
        return self.table("user_factors")

    @property
    def track_factors(self) -> DataFrame:
        return self.table("track_factors")

    @property
    def predictions(self) -> DataFrame:
        return self.table("predictions")

    @property
    def metrics(self) -> DataFrame:
        return self.table("metrics")


def shared_recommender(spark: SparkSession, data_dir: str) -> TrainedRecommender:
    """The recommender trained on the current data of ``data_dir``, training it on first use."""
    ensure_checkpoint_dir(spark)
    folder = snapshot_path(spark, "recommender", data_dir)
    if not is_complete(spark, f"{folder}/metrics"):
        train_recommender(shared_facts(spark, data_dir), folder, current_path(spark, "id-numbers", data_dir))
    return TrainedRecommender(spark, folder)
