"""Writers for the jobs' outputs. Every write replaces its target folder."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing any earlier output; vectors keep their type."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, null fields written as null rather than omitted."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_text_per_key(df: DataFrame, path: str, key: str, text_col: str) -> None:
    """Write each row's text to the file ``<path>/<key>.txt``, on any store that Arrow can reach.

    Keys are unique and not null. Files of earlier runs are replaced, those of other keys too.
    """
    # Spark's overwriting writer empties the folder; a table without partitions leaves no file in it.
    nothing = df.sparkSession.createDataFrame([], "text string, part int").write.mode("overwrite").partitionBy("part")
    nothing.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).text(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)
        store.create_dir(folder)
        for batch in batches:
            for name, text in zip(*(column.to_pylist() for column in batch.columns)):
                with store.open_output_stream(f"{folder}/{name}.txt") as file:
                    file.write((text or "").encode())
            yield pa.record_batch([pa.array([len(batch)])], ["files"])

    df.select(key, text_col).mapInArrow(write, "files long").write.format("noop").mode("overwrite").save()
