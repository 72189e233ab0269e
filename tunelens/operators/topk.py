"""Per-group top-k ranking and a distributed global index.

``rank_within`` is ``row_number`` over a per-group window filtered to k rows;
Spark plans it with a partial ``WindowGroupLimit`` before the shuffle, so each
map task ships at most k rows per group and a listener with a third of all rows
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    k: int | None,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered from 1.

    ``order`` must break every tie (end it with a unique column) so results
    do not depend on partitioning. ``k=None`` numbers all rows.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.filter(F.col(rank_col) <= k)
    return ranked


def global_index(df: DataFrame, order: Sequence[Column], index_col: str = "index", partitions: int | None = None) -> DataFrame:
    """Number every row 0, 1, ... in ``order`` without a single-task window.

    The rows are range-partitioned on the order and sorted inside each
    partition; the low bits of Spark's increasing ids number the rows of a
    partition, and a small table of partition sizes (one row per partition,
    broadcast) turns these into global numbers. The partitions are checkpointed
    first, as recomputing them could cut the ranges elsewhere. ``order`` must be
    a total order for the numbering to be repeatable.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    local = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1)))
        .checkpoint()
    )
    sizes = local.groupBy("_pid").agg(F.count("*").alias("_size"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(w), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(index_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_pid", "_local", "_offset")
    )
