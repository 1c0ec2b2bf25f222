"""Read and write token ids as Huffman-coded binary files, sorted by document id.

A single Huffman code is built from the global token frequencies. Documents are encoded before sorting,
so the only large shuffle moves compressed bytes. Each task then writes one file (see
`kernels.token_format`). A Parquet index of the frames is written last, so a folder without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm import files
from reelkin.llm.kernels import token_format
from reelkin.llm.kernels.arrays import (
    binary_column,
    flatten_bytes,
    flatten_values,
    list_column,
    lengths_to_offsets,
)
from reelkin.llm.kernels.huffman import (
    MAX_CODE_BITS,
    BlockLayout,
    EncodedDocuments,
    HuffmanCode,
)
from reelkin.llm.tasks import Batches, map_partitions, map_batches
from reelkin.sources import filesystem
from reelkin.sources.scratch import materialize, new_scratch_path, scratch_scope
from reelkin.sources.tables import ROW_ADDRESS, with_row_address

MAX_BITS = 18

# Exclusive upper bound on token ids. Limits the size of the collected counts and the broadcast code.
ID_LIMIT = 1 << 22

# Target number of compressed bytes per read task.
TASK_BYTES = 16 << 20

_ENCODED_SCHEMA = "doc_id bigint, n_ids bigint, checkpoints binary, data binary"
_INDEX_SCHEMA = "file string, position bigint, n_bytes bigint, n_documents bigint, n_ids bigint, start bigint"


def _flatten_and_validate_ids(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened, range-checked ids and list offsets, dropping nulls (which arrive as NaN)."""
    if pa.types.is_list(lists.type):
        ids, offsets = flatten_values(lists)
    else:
        data, byte_offsets = flatten_bytes(
            lists.fill_null(b"") if lists.null_count else lists
        )
        ids, offsets = data.view("<i4"), byte_offsets // 4
    if ids.dtype.kind == "f":
        not_null = ~np.isnan(ids)
        ids = ids[not_null].astype(np.int64)
        offsets = lengths_to_offsets(not_null)[offsets]
    if len(ids) and not 0 <= ids.min() <= ids.max() < ID_LIMIT:
        raise ValueError(f"Token ids must lie from 0 to {ID_LIMIT - 1}.")
    return ids, offsets


def _count_partition(parts: Batches) -> Iterator[list[np.ndarray]]:
    totals = np.zeros(0, np.int64)
    for (lists,) in parts:
        counts = np.bincount(_flatten_and_validate_ids(lists)[0], minlength=len(totals))
        counts[: len(totals)] += totals
        totals = counts
    yield [np.flatnonzero(totals), totals[totals > 0]]


def count_token_ids(tokens: DataFrame) -> DataFrame:
    """Return ``id, n``, the frequency of each token id across the ``ids`` column."""
    partial_counts = map_partitions(
        tokens.select("ids"), _count_partition, "id int, n bigint"
    )
    return partial_counts.groupBy("id").agg(F.sum("n").alias("n"))


def fit_huffman_code(tokens: DataFrame, max_bits: int = MAX_BITS) -> HuffmanCode:
    """Build the optimal length-limited Huffman code for ``ids``, with at most `max_bits` per codeword."""
    if not 1 <= max_bits <= MAX_CODE_BITS:
        raise ValueError(f"max_bits must lie from 1 to {MAX_CODE_BITS}.")
    counts = count_token_ids(tokens).toArrow()
    return HuffmanCode.from_counts(
        counts["id"].to_numpy(), counts["n"].to_numpy(), max_bits
    )


def _encode_batch(code: Broadcast, doc_ids: pa.Array, lists: pa.Array) -> list:
    ids, offsets = _flatten_and_validate_ids(lists)
    encoded = code.value.encode(ids, offsets)
    checkpoints = binary_column(encoded.checkpoints, BlockLayout.of(offsets).offsets)
    return [
        doc_ids,
        np.diff(offsets),
        checkpoints,
        binary_column(encoded.data, encoded.byte_offsets),
    ]


def _write_file(folder: str, header: Broadcast, parts: Batches) -> Iterator[list]:
    """Write a sorted partition as one frame per batch and yield its index, with file-relative token offsets."""
    file_name = files.partition_file_name(".tokens")
    index = []
    start = 0
    with files.publishing(f"{folder}/{file_name}") as file:
        position = file.write(header.value)
        for doc_ids, n_ids, checkpoints, data in parts:
            offsets = lengths_to_offsets(n_ids.to_numpy())
            encoded = EncodedDocuments(
                *flatten_bytes(data), flatten_bytes(checkpoints)[0].view("<u4")
            )
            n_bytes = file.write(
                token_format.serialize_frame(
                    token_format.Frame(doc_ids, offsets, encoded)
                )
            )
            index.append(
                (file_name, position, n_bytes, len(doc_ids), int(offsets[-1]), start)
            )
            position, start = position + n_bytes, start + int(offsets[-1])
    yield map(list, zip(*index))


def _with_global_offsets(frames: DataFrame) -> DataFrame:
    """Convert ``start`` to a global token offset. Only per-file totals (one per task) are collected."""
    totals = (
        frames.groupBy("file")
        .agg(F.sum("n_ids").alias("n_ids"))
        .toArrow()
        .sort_by("file")
    )
    file_offsets = pa.table(
        {
            "file": totals["file"],
            "before": lengths_to_offsets(totals["n_ids"].to_numpy())[:-1],
        }
    )
    joined = frames.join(
        F.broadcast(frames.sparkSession.createDataFrame(file_offsets)), "file"
    )
    return joined.withColumn("start", F.col("start") + F.col("before")).drop("before")


def write_token_files(tokens: DataFrame, folder: str, max_bits: int = MAX_BITS) -> None:
    """Write ``doc_id, ids`` rows to a new `folder`, sorted by ascending ``doc_id`` with nulls last.

    ``ids`` is an array, or binary holding little-endian 32-bit integers. A null value is written as an
    empty document, and null elements are skipped. Duplicate rows are preserved, and ties on ``doc_id``
    are broken by content. Other columns are ignored. Empty input produces only an empty index.
    """
    spark = tokens.sparkSession
    folder = files.prepare_output_folder(spark, folder)
    with scratch_scope(spark):
        encoded_path = new_scratch_path(spark, "coded")
        with scratch_scope(spark):
            tokens = materialize(tokens.select("doc_id", "ids"))
            code = fit_huffman_code(tokens, max_bits)
            encode = partial(_encode_batch, spark.sparkContext.broadcast(code))
            map_batches(tokens, encode, _ENCODED_SCHEMA).write.parquet(encoded_path)
        # The row address breaks ties, so range partitioning can split any number of duplicates.
        encoded = with_row_address(
            spark.read.schema(_ENCODED_SCHEMA).parquet(encoded_path)
        )
        ordered = encoded.orderBy(
            F.asc_nulls_last("doc_id"), "n_ids", F.xxhash64("data"), *ROW_ADDRESS
        )
        write = partial(
            _write_file,
            folder,
            spark.sparkContext.broadcast(token_format.serialize_header(code)),
        )
        frames = materialize(
            map_partitions(ordered.drop(*ROW_ADDRESS), write, _INDEX_SCHEMA)
        )
        _with_global_offsets(frames).write.parquet(f"{folder}/index")


def _read_frames(folder: str, as_column: Callable, parts: Batches) -> Iterator[list]:
    rows = chain.from_iterable(
        zip(*(column.to_pylist() for column in batch)) for batch in parts
    )
    for file_name, frames in groupby(rows, itemgetter(0)):
        with files.open_file(f"{folder}/{file_name}") as file:
            code = token_format.read_header(file)
            for _, position, start in frames:
                file.seek(position)
                doc_ids, offsets, encoded = token_format.read_frame(file)
                yield [
                    doc_ids,
                    start + offsets[:-1],
                    as_column(code.decode(encoded, offsets), offsets),
                ]


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read ``doc_id, start, ids`` for every document, where ``start`` is its global token offset.

    ``ids`` is an array or, if `packed`, binary holding little-endian 32-bit integers. Frames are
    distributed across tasks regardless of file boundaries. A checksum mismatch in any frame fails the job.
    """
    folder = filesystem.qualify_path(spark, folder)
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    n_frames, n_bytes = index.agg(F.count("*"), F.sum("n_bytes")).first()
    n_tasks = max(
        (n_bytes or 0) // TASK_BYTES + 1,
        min(n_frames, spark.sparkContext.defaultParallelism),
    )
    frames = index.select("file", "position", "start").repartitionByRange(
        n_tasks, "file", "position"
    )
    frames = frames.sortWithinPartitions("file", "position")
    as_column, ids_type = (
        (binary_column, "binary") if packed else (list_column, "array<int>")
    )
    read = partial(_read_frames, folder, as_column)
    return map_partitions(frames, read, f"doc_id bigint, start bigint, ids {ids_type}")
