"""File utilities for any Hadoop-compatible file system available to the Spark session.

PySpark has no API for these operations, so they call into the JVM. No other module does.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _get_hadoop_fs_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for `path`."""
    hadoop_path = _get_hadoop_fs_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory. Some file systems reject lookups of paths under a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def count_input_files(table: DataFrame) -> int:
    """Return the number of input files for `table`."""
    return len(table._jdf.inputFiles())


def input_file_sizes(table: DataFrame) -> Iterator[int]:
    """Lazily yield the size in bytes of each input file of `table`."""
    for uri in table._jdf.inputFiles():
        fs, hadoop_path = _get_fs_and_path(table.sparkSession, unquote(uri))
        yield fs.getFileStatus(hadoop_path).getLen()


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a Hadoop glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def find_name_without_prefixes(
    spark: SparkSession, path: str, prefixes: tuple[str, ...]
) -> str | None:
    """List the file or directory at `path` and return the first name with none of `prefixes`, if any."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return next((name for name in names if not name.startswith(prefixes)), None)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path with a scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_lines(spark: SparkSession, path: str, lines: list[str]) -> None:
    """Atomically write `lines` to a small UTF-8 file using `write_bytes`."""
    write_bytes(spark, path, "".join(f"{line}\n" for line in lines).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically write a single small file at `path`, so readers never see a partial write."""
    fs, target_path = _get_fs_and_path(spark, path)
    if fs.getUri().getScheme() == "file":
        # Skip the checksum sidecar file, which a manual edit would invalidate.
        fs = (
            _get_hadoop_fs_class(spark, "FileSystem")
            .getLocal(fs.getConf())
            .getRawFileSystem()
        )
    temp_path = _get_hadoop_fs_class(spark, "Path")(
        target_path.getParent(), f".draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename_enum = _get_hadoop_fs_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    _get_hadoop_fs_class(spark, "FileUtil").rename(fs, temp_path, target_path, options)


def make_session_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/reelkin-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory that is deleted when the context exits."""
    path = make_session_folder(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
