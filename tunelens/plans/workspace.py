"""Where jobs write their tables.

Outputs go under the shared folder that the cluster names in
``spark.checkpoint.dir``, which every executor can reach. The same folder
serves as the RDD checkpoint directory that cuts long lineages (for example
the iterations of matrix factorisation).
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.sources.sinks import write_table
from tunelens.sources.tables import path_exists, table_path


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster the folder must be named in ``spark.checkpoint.dir``. In local
    mode, where driver and executors share one machine, a fresh scratch folder
    is created and recorded in the session when none is named.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="tunelens-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the session's checkpoint folder the RDD checkpoint directory too."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path for job outputs under the shared checkpoint folder."""
    return "/".join([ensure_checkpoint_dir(spark), "tunelens", *parts])


def current_path(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where ``job`` over ``data_dir`` writes: the same folder each time, so a rerun replaces or extends its output."""
    return output_path(spark, job, hashlib.sha256(data_dir.encode()).hexdigest()[:12])


def snapshot_path(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where ``job`` keeps what it derives from the current plays, tracks and users.

    The folder's name comes from the path, time and length of every input file,
    so new data never meet old results, and any application finds results that
    another one wrote. Only the files' listing is read.
    """
    paths = [table_path(spark, data_dir, table) for table in ("plays", "tracks", "users")]
    files = spark.read.format("binaryFile").load(paths)
    version = files.agg(F.hex(F.bit_xor(F.xxhash64("path", "modificationTime", "length")))).first()[0]
    return output_path(spark, job, version.lower())


def stored(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """``df`` as a table at ``path``, written only if no finished write lies there."""
    if not is_complete(df.sparkSession, path):
        write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` was committed."""
    return path_exists(spark, f"{path}/_SUCCESS")
