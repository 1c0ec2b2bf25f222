"""Test byte-level BPE against the pre-tokenization regex and tiktoken."""

import hashlib
import random
import sys
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from reelkin.llm import queries
from reelkin.llm.byte_bpe import ByteBpe, read_ranks
from reelkin.llm.kernels import piece_cache
from reelkin.llm.kernels.pair_merging import MergeTable
from reelkin.llm.kernels.pretokenize import split_pieces
from reelkin.llm.tables import vocabulary_path
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assign_doc_ids,
    make_edge_case_documents,
    write_tables,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path(queries.RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encode(ranks):
    cache = piece_cache.PieceCache(MergeTable(ranks).merge)

    def encode_texts(texts: list[str]) -> list[list[int]]:
        ids, offsets = cache.ids(*split_pieces(pa.array(texts)))
        return [ids[start:end].tolist() for start, end in pairwise(offsets)]

    return encode_texts


def test_split_pieces_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("' \nsrelé1.", repeat=length)
    ]
    pieces, offsets = split_pieces(pa.array(texts))
    pieces = pieces.cast(pa.string()).to_pylist()
    expected = list(map(regex.compile(PATTERN).findall, texts))
    assert [pieces[start:end] for start, end in pairwise(offsets)] == expected


def test_encoding_matches_tiktoken_across_unicode_range(encode, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, sys.maxunicode + 1, 23),
    ]
    texts = [
        f"a{chr(code_point)}'s 1{chr(code_point)}  {chr(code_point)}."
        for code_point in code_points
    ]
    assert encode(texts) == list(map(library.encode_ordinary, texts))


def test_merges_match_tiktoken_for_long_pieces_and_tied_pairs(
    encode, library, monkeypatch
):
    monkeypatch.setattr(piece_cache, "CACHED_PIECES", 10)
    rng = random.Random(0)
    for alphabet in ("a", "=-", " ", "the", "éa語"):
        texts = [
            "".join(rng.choices(alphabet, k=length))
            for length in (*range(70), 500, 3_001)
        ]
        assert encode(texts) == list(map(library.encode_ordinary, texts))


def test_edge_case_documents_match_tiktoken_and_round_trip(spark, tmp_path, library):
    expected = []
    for doc_id, text in make_edge_case_documents():
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (ids, (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    data_dir = write_tables(tmp_path, documents=make_edge_case_documents())
    assert_same_rows(queries.byte_bpe_round_trip(spark, data_dir), expected)


def test_offsets_support_decoding_arbitrary_byte_ranges(spark, ranks, library):
    tokenizer = ByteBpe(spark, ranks)
    documents = spark.createDataFrame(
        assign_doc_ids(EDGE_CASE_TEXTS), "doc_id int, text string"
    )
    encoded = tokenizer.encode(documents.coalesce(1))
    ranges = encoded.selectExpr("*", "explode(sequence(0, 40)) AS start")
    decoded = ranges.withColumn(
        "part", tokenizer.decode_range(F.col("start"), F.col("start") + 7)
    )
    for doc_id, ids, offsets, start, part in collect_rows(decoded):
        assert (
            offsets
            == list(accumulate(map(len, library.decode_tokens_bytes(ids)), initial=0))[
                :-1
            ]
        )
        assert part == (EDGE_CASE_TEXTS[doc_id] or "").encode()[start : start + 7]


def test_invalid_utf8_and_unknown_ids_decode_to_replacement_characters(spark, ranks):
    tokenizer = ByteBpe(spark, ranks)
    # The bytes are deliberately invalid UTF-8.
    malformed = tokenizer.encode(
        spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    ).select("ids")
    ids = malformed.union(
        spark.sql("SELECT * FROM VALUES (array(-1, NULL, 9999999)), (NULL)")
    )
    assert_same_rows(
        ids.select(tokenizer.decode().cast("string")), [("a�",), ("�" * 3,), ("",)]
    )


def test_vocabulary_must_cover_every_byte(spark):
    with pytest.raises(ValueError, match="256"):
        ByteBpe(spark, {b"a": 0})
