"""Brute-force checks for Huffman codes and exact round-trip tests for token files."""

import zlib
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from reelkin.llm import queries
from reelkin.llm.json_tokenizer import tokenize
from reelkin.llm.kernels.arrays import lengths_to_offsets
from reelkin.llm.kernels.huffman import IDS_PER_BLOCK, HuffmanCode, limited_code_lengths
from reelkin.llm.tables import vocabulary_path
from reelkin.llm.token_files import read_token_files, write_token_files
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assign_doc_ids,
    make_edge_case_documents,
    write_tables,
)

SCHEMA = "doc_id long, ids array<int>"


@pytest.mark.parametrize("max_bits", [3, 4, 7])
@pytest.mark.parametrize(
    "counts", [[21, 13, 8, 5, 3, 2, 1, 1], [4] * 5, [10**15, 1, 1]]
)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    candidates = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    min_cost = min(
        np.dot(counts, candidate)
        for candidate in candidates
        if sum(2.0**-n for n in candidate) <= 1
    )
    lengths = limited_code_lengths(np.array(counts), max_bits).tolist()
    assert (np.dot(counts, lengths), sum(2.0**-n for n in lengths)) == (min_cost, 1)
    assert max(lengths) <= max_bits


def test_rejects_too_many_ids_for_max_bits():
    with pytest.raises(ValueError, match="do not fit"):
        limited_code_lengths(np.ones(9), 3)


def test_codes_are_canonical():
    code = HuffmanCode.from_counts(np.array([9, 4, 7, 5]), np.array([1, 1, 8, 4]), 8)
    encoded = code.encode(np.array([7, 5, 4, 9]), np.array([0, 4]))
    assert "".join(map(str, np.unpackbits(encoded.data))).startswith(
        "0" + "10" + "110" + "111"
    )


def test_block_decodes_independently_from_checkpoint():
    offsets = lengths_to_offsets([0, 1, IDS_PER_BLOCK, 0, 3 * IDS_PER_BLOCK + 5, 0])
    ids = np.random.default_rng(0).zipf(1.3, offsets[-1]) % 5_000
    code = HuffmanCode.from_counts(*np.unique(ids, return_counts=True), 9)
    encoded = code.encode(ids, offsets)
    assert (code.decode(encoded, offsets) == ids).all()
    start_bits = 8 * encoded.byte_offsets[[4]] + encoded.checkpoints[4]
    third_block = code.decode_blocks(
        encoded.data, start_bits, np.array([IDS_PER_BLOCK])
    )
    assert (third_block == ids[offsets[4] + 2 * IDS_PER_BLOCK :][:IDS_PER_BLOCK]).all()


@pytest.mark.parametrize("file_name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_on_full_texts(spark, file_name):
    fragments = [
        " ",
        " ",
        "\n",
        "the",
        "É",
        "'s",
        "'",
        ".",
        ",",
        "1",
        " ",
        "<|endoftext|>",
    ]
    texts = [
        "".join(sample)
        for sample in np.random.default_rng(1).choice(fragments, (3_000, 7))
    ] + EDGE_CASE_TEXTS
    tokenizer = Tokenizer.from_file(vocabulary_path(file_name))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    documents_df = spark.createDataFrame(
        assign_doc_ids(texts), "doc_id long, text string"
    ).coalesce(1)
    assert_same_rows(
        tokenize(documents_df, vocabulary_path(file_name)), assign_doc_ids(expected)
    )


def test_edge_case_documents_round_trip_in_order(spark, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.TOKENIZER_FILE))
    encodings = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False))
        for doc_id, text in make_edge_case_documents()
    ]
    rows = [(doc_id, [*encoding.ids, 2]) for doc_id, encoding in encodings]
    rows.sort(key=lambda row: (row[0] is None, row[0], len(row[1])))
    offsets = accumulate((len(ids) for _, ids in rows), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(rows, offsets)
    ]
    data_dir = write_tables(tmp_path, documents=make_edge_case_documents())
    assert_same_rows(queries.token_file_round_trip(spark, data_dir), expected)


def test_duplicate_rows_are_distributed_across_files_at_one_bit_per_token(
    spark, tmp_path
):
    output_dir = tmp_path / "with space 100%"
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    duplicates_df = session.range(600).selectExpr(
        "7L AS doc_id", "array_repeat(5, 4000) AS ids"
    )
    write_token_files(duplicates_df, str(output_dir))
    file_sizes = [path.stat().st_size for path in output_dir.glob("*.tokens")]
    assert max(file_sizes) < sum(file_sizes) / 2 and sum(file_sizes) < 600 * 4_000 / 6
    expected = [(7, 4_000 * n, [5] * 4_000) for n in range(600)]
    assert sorted(collect_rows(read_token_files(spark, str(output_dir)))) == expected


def test_treats_nulls_as_empty_rejects_overwrite_and_detects_corruption(
    spark, tmp_path
):
    tokens_df = spark.createDataFrame(
        [(2, None), (1, [3, None, 4]), (3, [4])], SCHEMA
    ).coalesce(1)
    write_token_files(tokens_df, str(tmp_path))
    assert_same_rows(
        read_token_files(spark, str(tmp_path)),
        [(1, 0, [3, 4]), (2, 2, []), (3, 2, [4])],
    )
    with pytest.raises(FileExistsError):
        write_token_files(tokens_df, str(tmp_path))
    # Deliberately corrupt the file by flipping a bit in the last byte.
    token_file = next(tmp_path.glob("*.tokens"))
    *leading_bytes, last_byte = token_file.read_bytes()
    token_file.write_bytes(bytes([*leading_bytes, last_byte ^ 1]))
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()
