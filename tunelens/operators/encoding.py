"""Artist numbering, one-hot encoding and the per-play feature vector.

The artist index follows MLlib's ``StringIndexer`` with ``frequencyDesc``
order (ties alphabetical); it is computed with a distributed global index, so
the label dictionary is a table and never passes through the driver. The
one-hot block drops the last category, as ``OneHotEncoder(dropLast=True)`` does.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.operators.features import DEFAULT_AS_OF, NUMERIC_FEATURES, play_features
from tunelens.operators.topk import global_index


def artist_index(facts: DataFrame) -> DataFrame:
    """Played artists numbered from 0 by plays descending, ties by artist; and the one-hot slot."""
    counts = facts.filter(F.col("artist").isNotNull()).groupBy("artist").agg(F.count("*").cast("bigint").alias("plays"))
    indexed = global_index(counts, [F.col("plays").desc(), F.col("artist").asc()], "artist_index")
    # One row holding the artist count, attached to every artist by a
    # broadcast equi-join on a constant key.
    size = indexed.agg(F.count("*").alias("_size")).withColumn("_k", F.lit(0))
    return indexed.withColumn("_k", F.lit(0)).join(F.broadcast(size), "_k").select(
        "artist",
        "plays",
        F.col("artist_index").cast("int").alias("artist_index"),
        F.when(F.col("artist_index") < F.col("_size") - 1, F.col("artist_index")).cast("int").alias("one_hot_position"),
    )


def feature_table(facts: DataFrame, as_of: str = DEFAULT_AS_OF, artists: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Per-play features with the assembled vector, and the plays left out.

    Returns ``(features, left_out)``. Counts use all plays; a play with any
    null feature (including a null artist) is then left out of ``features``
    and listed in ``left_out`` by event id.
    """
    artists = artists if artists is not None else artist_index(facts)
    base = play_features(facts, as_of).join(
        artists.select("artist", "artist_index"), "artist", "left"
    )
    any_null = F.lit(False)
    for c in NUMERIC_FEATURES + ["artist_index"]:
        any_null = any_null | F.col(c).isNull()
    flagged = base.withColumn("_has_null", any_null)
    complete = flagged.filter(~F.col("_has_null")).drop("_has_null")
    left_out = flagged.filter(F.col("_has_null")).select("event_id")
    return _assembled(complete, artists, "error"), left_out


def full_feature_table(facts: DataFrame, as_of: str = DEFAULT_AS_OF, artists: DataFrame | None = None) -> DataFrame:
    """Like the features of :func:`feature_table`, but with every play, for models that tolerate gaps.

    A missing number is null in its column and NaN in the vector. The artist
    block has a place for every artist and is all zero for a null one.
    """
    artists = artists if artists is not None else artist_index(facts)
    plays = play_features(facts, as_of).join(artists.select("artist", "artist_index"), "artist", "left")
    return _assembled(plays, artists, "keep")


def _assembled(plays: DataFrame, artists: DataFrame, invalid: str) -> DataFrame:
    """Add the feature vector; ``invalid`` says whether missing values are an ``error`` or ``keep`` their play."""
    encoder = OneHotEncoder(inputCols=["_artist"], outputCols=["_artist_vec"], dropLast=True, handleInvalid=invalid)
    # The encoder's width is the artist count; fitting reads it from the
    # artist table (one row per artist) rather than from the play table.
    encoder_model = encoder.fit(artists.select(F.col("artist_index").cast("double").alias("_artist")))
    # The first number past the artists stands for a missing one, which the encoder drops as its last category.
    number = F.coalesce(F.col("artist_index"), F.lit(encoder_model.categorySizes[0])).cast("double")
    encoded = encoder_model.transform(plays.withColumn("_artist", number))
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + ["_artist_vec"], outputCol="features", handleInvalid=invalid)
    return assembler.transform(encoded).select("event_id", "user_id", "track_id", *NUMERIC_FEATURES, "artist_index", "features")
