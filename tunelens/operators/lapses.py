"""Which listeners stop listening: a logistic regression on their behaviour before a cutoff."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.hashing import md5_bucket
from tunelens.operators.features import user_feature_summary

FEATURES = ["log_plays", "mobile_usage_ratio", "user_track_diversity", "user_tenure", "days_since_last_listen"]


class LapseModel(NamedTuple):
    """Per feature: mean and deviation over training listeners, and the weight of the scaled feature."""

    means: list[float]
    deviations: list[float]
    weights: list[float]
    intercept: float


def listeners_before(facts: DataFrame, cutoff: str, train_share: int = 80, seed: int = 42) -> DataFrame:
    """Every listener with plays before ``cutoff``: ``FEATURES`` as of then, ``part``, and whether they ``lapsed`` after it."""
    past = F.col("played_at") < F.lit(cutoff).cast("timestamp_ntz")
    known = user_feature_summary(facts.filter(past), cutoff).withColumn("log_plays", F.log("user_listening_count"))
    active = facts.filter(~past).select("user_id").distinct().withColumn("_active", F.lit(True))
    part = F.when(md5_bucket(seed, "user_id") < train_share, "train").otherwise("test")
    return known.join(active, "user_id", "left").select(
        "user_id", part.alias("part"), F.col("_active").isNull().alias("lapsed"), *[F.col(name).cast("double").alias(name) for name in FEATURES]
    )


def fit_lapses(listeners: DataFrame, penalty: float = 0.005) -> LapseModel:
    """Fit the training part of ``listeners``, minimising mean log loss plus ``penalty`` times the squared weights.

    Gaps take the feature's mean. If all training listeners agree, the intercept alone decides.
    """
    train = listeners.filter("part = 'train'")
    means = [mean or 0.0 for mean in train.agg(*[F.avg(name) for name in FEATURES]).first()]
    filled = train.fillna(dict(zip(FEATURES, means)))
    lapsed, *deviations = filled.agg(F.avg(F.col("lapsed").cast("int")), *[F.coalesce(F.stddev_samp(name), F.lit(0.0)) for name in FEATURES]).first()
    # A feature that is the same for everyone says nothing; rounding may leave it a tiny deviation.
    deviations = [deviation if deviation > 1e-12 * max(1.0, abs(mean)) else 0.0 for mean, deviation in zip(means, deviations)]
    if lapsed in (None, 0.0, 1.0):
        return LapseModel(means, deviations, [0.0] * len(FEATURES), float("inf") if lapsed == 1.0 else float("-inf"))
    scaled = filled.select(F.col("lapsed").cast("double").alias("label"), array_to_vector(F.array(*_scaled(means, deviations))).alias("features"))
    fitted = LogisticRegression(regParam=2 * penalty, elasticNetParam=0.0, standardization=False, maxIter=500, tol=1e-12).fit(scaled)
    return LapseModel(means, deviations, fitted.coefficients.tolist(), fitted.intercept)


def _scaled(means: list[float], deviations: list[float]) -> list:
    filled = [F.coalesce(name, F.lit(mean)) for name, mean in zip(FEATURES, means)]
    return [(value - mean) / deviation if deviation else F.lit(0.0) for value, mean, deviation in zip(filled, means, deviations)]


def lapse_probabilities(listeners: DataFrame, fitted: LapseModel) -> DataFrame:
    """``user_id``, ``part``, ``lapsed`` and the predicted ``lapse_probability`` of every listener."""
    score = F.lit(fitted.intercept)
    for value, weight in zip(_scaled(fitted.means, fitted.deviations), fitted.weights):
        score = score + value * weight
    return listeners.select("user_id", "part", "lapsed", (1 / (1 + F.exp(-score))).alias("lapse_probability"))


def log_loss(predictions: DataFrame) -> DataFrame:
    """One row: listeners of the test part and the mean log loss of their predictions."""
    right = F.when(F.col("lapsed"), F.col("lapse_probability")).otherwise(1 - F.col("lapse_probability"))
    return predictions.filter("part = 'test'").agg(F.count("*").alias("listeners"), F.avg(-F.log(F.greatest(right, F.lit(1e-300)))).alias("log_loss"))
