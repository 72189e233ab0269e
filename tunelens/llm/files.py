"""Files that tasks write to and read from the shared folder, on any store that Arrow can reach."""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from tunelens.plans.workspace import output_path


def new_folder(spark: SparkSession, name: str) -> str:
    """Create an empty folder for the files of one run and return its address."""
    folder = output_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    store, path = _open(folder)
    store.create_dir(path)
    return folder


def _open(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(address) if ":" in address else (fs.LocalFileSystem(), address)


def write_file(folder: str, suffix: str, content) -> str:
    """Write a new file and return its address.

    Every attempt of a task writes a file of its own; only those whose addresses
    the finished job returns count.
    """
    address = posixpath.join(folder, uuid.uuid4().hex + suffix)
    store, path = _open(address)
    with store.open_output_stream(path, compression=None) as out:
        out.write(content)
    return address


def read_file(address: str, start: int = 0, length: int | None = None) -> bytes:
    """``length`` bytes of a file from ``start``; a negative start counts from the end."""
    store, path = _open(address)
    with store.open_input_file(path) as file:
        file.seek(start if start >= 0 else file.size() + start)
        return file.read(length)


def remove_folder(address: str) -> None:
    """Remove a folder that this run made with ``new_folder``."""
    store, path = _open(address)
    store.delete_dir(path)
