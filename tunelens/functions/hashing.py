"""Repeatable hash buckets for splitting tables independently of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(seed: int, *keys: Column | str, buckets: int = 100) -> Column:
    """First 8 hex digits of MD5('<seed>:<key1>:<key2>...') as an unsigned integer, mod ``buckets``."""
    parts = [F.lit(str(seed))] + [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys]
    head = F.substring(F.md5(F.concat_ws(":", *parts)), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(buckets)).cast("int")
