"""Helpers for Spark tasks that read and write custom file formats directly on shared storage."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from reelkin.sources import filesystem


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of `folder`, which must be missing or empty to prevent overwrites."""
    entry = filesystem.find_name_without_prefixes(spark, folder, ())
    if entry is not None:
        raise FileExistsError(f"{folder} is not empty: it holds {entry!r}.")
    return filesystem.qualify_path(spark, folder)


def partition_file_name(suffix: str) -> str:
    """Return the current task's output file name. Names sort in partition order."""
    return f"part-{TaskContext.get().partitionId():07d}{suffix}"


@contextmanager
def publishing(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this attempt, then rename it to `uri` on success.

    Readers never see output from failed attempts, and a retry replaces the file with identical content.
    """
    arrow_fs, path = _resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    arrow_fs.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    try:
        with arrow_fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
    except Exception:
        arrow_fs.delete_file(temp_path)
        raise
    arrow_fs.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    arrow_fs, path = _resolve_filesystem(uri)
    return arrow_fs.open_input_file(path)
