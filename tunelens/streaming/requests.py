"""Answers profile requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.sources.tables import LOOKUPS_SCHEMA


def answer_profile_requests(requests: DataFrame, profiles: DataFrame, users: DataFrame) -> DataFrame:
    """Each request for a profile with the listener's profile, or a status that says why there is none.

    ``requests`` may be a stream; ``profiles`` has one row per listener and
    ``users`` is the raw customer list.
    """
    asked = requests.filter(F.col("endpoint") == "user").select("request_id", "user_id", "requested_at")
    known = users.select(F.col("CustID").alias("user_id"), F.lit(True).alias("_known"))
    status = F.when(F.col("_has_profile"), "ok").when(F.col("_known"), "no_plays").otherwise("unknown_user")
    return (
        asked.join(profiles.withColumn("_has_profile", F.lit(True)), "user_id", "left")
        .join(known, "user_id", "left")
        .select("request_id", "user_id", "requested_at", status.alias("status"), *[c for c in profiles.columns if c != "user_id"])
    )


def run_profile_requests(spark: SparkSession, landing_dir: str, profiles: DataFrame, users: DataFrame, out_dir: str) -> DataFrame:
    """Answer all requests that have arrived since the last run with ``out_dir``; return all answers so far.

    The file sink's log commits each micro-batch once, so a restart neither loses nor repeats an answer.
    """
    requests = spark.readStream.schema(LOOKUPS_SCHEMA).parquet(landing_dir)
    answers = answer_profile_requests(requests, profiles, users)
    query = (
        answers.writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start(f"{out_dir}/answers")
    )
    query.awaitTermination()
    return spark.read.schema(answers.schema).parquet(f"{out_dir}/answers")
