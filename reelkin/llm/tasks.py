"""Helpers for running this package's kernels in Spark tasks, on Arrow batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import reelkin
from reelkin.llm.kernels.arrays import iter_slices
from reelkin.sources import filesystem
from reelkin.sources.scratch import get_checkpoint_dir

Batches = Iterator[list[pa.Array]]

# With Spark's default, each of a task's Python workers can hold several 64 MB batches in memory.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_shipped_to: set[str] = set()
_shipping_lock = Lock()


def _ship_package(spark: SparkSession) -> None:
    """Ship the package sources to the executors, unless the package was imported from an archive."""
    root = Path(reelkin.__file__).parent
    if not root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(root.rglob("*.py")):
            archive.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    path = f"{filesystem.make_session_folder(spark, get_checkpoint_dir(spark))}/{root.name}-sources.zip"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def prepare_workers(spark: SparkSession) -> None:
    """Make the kernels importable on executors, and cap the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    app_id = spark.sparkContext.applicationId
    with _shipping_lock:
        if app_id not in _shipped_to:
            _ship_package(spark)
            _shipped_to.add(app_id)


def map_partitions(
    df: DataFrame, kernel: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `kernel` to each non-empty partition. It takes an iterator of batches and yields lists of columns."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch_slice
            for batch in batches
            for batch_slice in iter_slices(*batch.columns)
        )
        if first_slice := next(slices, None):
            for columns in kernel(chain([first_slice], slices)):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused and would otherwise retain the peak memory of the kernels they have run.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def map_batches(
    df: DataFrame, kernel: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Apply `kernel` to the columns of each batch. It returns output columns with any number of rows."""
    return map_partitions(
        df, lambda batches: (kernel(*batch) for batch in batches), schema
    )


def make_batch_udf(
    spark: SparkSession, kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF of `return_type` from a `kernel` that returns one value per row of a batch."""
    prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(*columns: pa.Array) -> pa.Array:
        chunks = [
            kernel(*batch_slice).cast(arrow_type)
            for batch_slice in iter_slices(*columns)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(run, return_type)
