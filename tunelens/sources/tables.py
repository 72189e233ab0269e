"""Declared schemas and readers for the raw tables.

The raw play log, catalogue and customer list keep the column names of their
original CSV exports. Types are declared, never inferred: inference would turn a
ZIP such as ``01001`` into the number 1001 and costs an extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PLAYS_SCHEMA = StructType(
    [
        StructField("EventID", LongType()),
        StructField("CustID", LongType()),
        StructField("TrackId", LongType()),
        StructField("DateTime", StringType()),
        StructField("Mobile", IntegerType()),
        StructField("ZipCode", StringType()),
        StructField("LoadedAt", TimestampNTZType()),
    ]
)

TRACKS_SCHEMA = StructType(
    [
        StructField("TrackId", LongType()),
        StructField("Title", StringType()),
        StructField("Artist", StringType()),
        StructField("Length", IntegerType()),
    ]
)

USERS_SCHEMA = StructType(
    [
        StructField("CustID", LongType()),
        StructField("Name", StringType()),
        StructField("zip", StringType()),
        StructField("SignDate", StringType()),
    ]
)

LOOKUPS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("user_id", LongType()),
        StructField("endpoint", StringType()),
        StructField("requested_at", TimestampNTZType()),
    ]
)

RESPONSES_SCHEMA = StructType(
    [
        StructField("response_id", LongType()),
        StructField("user_id", LongType()),
        StructField("partner_id", LongType()),
        StructField("kind", StringType()),
        StructField("text", StringType()),
        StructField("created_at", TimestampNTZType()),
    ]
)

SCHEMAS = {
    "plays": PLAYS_SCHEMA,
    "tracks": TRACKS_SCHEMA,
    "users": USERS_SCHEMA,
    "lookups": LOOKUPS_SCHEMA,
    "responses": RESPONSES_SCHEMA,
}


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw table stored as Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw table exported as CSV with a header line.

    Column order in the exports is not fixed, so every column is read as text
    and then cast by name with ``try_cast``: a malformed number becomes null
    instead of failing the job, and text columns keep leading zeros and spaces.
    Quoted values may span lines; ``""`` is empty text and a bare blank is null.
    Columns not in the declared schema pass through as text.
    """
    # Blanks are read as the null marker, a character that text files don't hold; left empty, it would match "" too.
    raw = spark.read.csv(path, header=True, inferSchema=False, escape='"', multiLine=True, nullValue="\0")
    schema = SCHEMAS[table]
    declared = []
    for field in schema.fields:
        if field.name in raw.columns:
            declared.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            declared.append(F.lit(None).cast(field.dataType).alias(field.name))
    extra = [F.col(c) for c in raw.columns if c not in schema.fieldNames()]
    return raw.select(*declared, *extra)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on whatever store ``path`` names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match ``pattern`` on whatever store it names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hadoop_path)
    return [status.getPath().toString() for status in found or []]


def table_path(spark: SparkSession, folder: str, table: str) -> str:
    """Where a table lies: ``<table>.csv`` if the folder has only that, else ``<table>.parquet``."""
    parquet, csv = (f"{folder.rstrip('/')}/{table}.{fmt}" for fmt in ("parquet", "csv"))
    return csv if not path_exists(spark, parquet) and path_exists(spark, csv) else parquet


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table, stored as Parquet or CSV, with its declared schema."""
    path = table_path(spark, folder, table)
    return (read_csv if path.endswith(".csv") else read_parquet)(spark, path, table)


class Tables:
    """Lazy access to the raw tables of one data folder.

    Each attribute is a fresh DataFrame over the stored file; nothing is read
    until an action runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.folder, table)

    @property
    def plays(self) -> DataFrame:
        return self._read("plays")

    @property
    def tracks(self) -> DataFrame:
        return self._read("tracks")

    @property
    def users(self) -> DataFrame:
        return self._read("users")

    @property
    def lookups(self) -> DataFrame:
        return self._read("lookups")

    @property
    def responses(self) -> DataFrame:
        return self._read("responses")
