"""Tests for token alignment against a byte-level comparison of both libraries' tokens. All texts are synthetic."""

from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise
from math import isnan
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelkin.llm import queries, token_alignment
from reelkin.llm.tables import vocabulary_path
from reelkin.llm.token_alignment import (
    align_tokens,
    project_token_values,
    count_pairs,
    score_links,
)
from reelkin.sources.scratch import materialize
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assign_doc_ids,
    make_edge_case_documents,
    table,
    words,
    write_tables,
)

# SentencePiece converts the U+2581 marker in the first text to a space, so that text does not round-trip.
TOKENIZER_EDGE_CASES = [
    "a ▁ mark",
    " ",
    "ends in a space ",
    "  two  spaces  ",
    "<s> </s> <unk> <0x41>",
    "\x7f�",
]


def get_tokenizer_paths() -> list[str]:
    return [
        vocabulary_path(name) for name in (queries.TOKENIZER_FILE, queries.PIECES_FILE)
    ]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    hf_tokenizer = Tokenizer.from_file(get_tokenizer_paths()[0])
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer, SentencePieceProcessor(model_file=get_tokenizer_paths()[1])


@cache
def plain_alignment(text: str | None) -> tuple[list, list, list, str]:
    """Return both tokenizers' IDs and end offsets, the aligned index pairs, and the serialized groups."""
    if not text or "▁" in text:
        return [[], []], [[], []], [], ""
    hf_tokenizer, sp_tokenizer = libraries()
    encoding_a = hf_tokenizer.encode(f" {text}", add_special_tokens=False)
    ids_b = sp_tokenizer.encode(text)
    pieces = (
        (
            "?"
            if sp_tokenizer.is_byte(n)
            else sp_tokenizer.id_to_piece(n).replace("▁", " ")
        )
        for n in ids_b
    )
    byte_lengths = [
        [len(token) for token in encoding_a.tokens],
        [len(piece.encode()) for piece in pieces],
    ]
    ids = [encoding_a.ids, ids_b]
    ends = [list(accumulate(side)) for side in byte_lengths]
    byte_to_token = [
        [index for index, length in enumerate(side) for _ in range(length)]
        for side in byte_lengths
    ]
    groups = (
        "|".join(
            ",".join(map(str, side_ids[lookup[start] : lookup[end - 1] + 1]))
            for side_ids, lookup in zip(ids, byte_to_token)
        )
        for start, end in pairwise([0, *sorted(set(ends[0]) & set(ends[1]))])
    )
    return ids, ends, sorted(set(zip(*byte_to_token, strict=True))), ";".join(groups)


def get_aligned_token_ids(text: str | None) -> list[tuple[int, int]]:
    (ids_a, ids_b), _, links, _ = plain_alignment(text)
    return [(ids_a[i], ids_b[j]) for i, j in links]


def reference_report(rows: list[tuple]) -> list[tuple]:
    counts = Counter(
        pair for _, text in rows for pair in set(get_aligned_token_ids(text))
    )
    max_counts = Counter()
    for (id_a, _), count in counts.items():
        max_counts[id_a] = max(max_counts[id_a], count)
    report = []
    for doc_id, text in rows:
        (ids, _, _, groups), pairs = plain_alignment(text), get_aligned_token_ids(text)
        sums = sum(counts[pair] == max_counts[pair[0]] for pair in pairs), sum(
            counts[pair] for pair in pairs
        )
        digest = groups and sha256(groups.encode()).hexdigest()
        report.append(
            (doc_id, *map(len, ids), groups.count("|"), len(pairs), *sums, digest)
        )
    return report


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rows = [
        *make_edge_case_documents(),
        *assign_doc_ids(TOKENIZER_EDGE_CASES, first_id=100),
    ]
    longest_text = max((text or "" for _, text in rows), key=len)
    return [*rows, (200, f"{longest_text} ▁")]


def test_positions_and_groups_match_byte_level_reference(spark, tmp_path, odd_rows):
    aligned_df = align_tokens(
        table(spark, tmp_path, "documents", odd_rows), *get_tokenizer_paths()
    )
    expected = []
    for doc_id, text in odd_rows:
        ids, ends, links, groups = plain_alignment(text)
        positions = ([link[side] for link in links] for side in (0, 1))
        expected.append(
            (doc_id, "▁" not in (text or ""), groups, *ids, *ends, *positions)
        )
    assert_same_rows(
        aligned_df.select("doc_id", "is_aligned", "groups", *aligned_df.columns[-6:]),
        expected,
    )


@pytest.mark.parametrize("size", ["small", "large"])
def test_scores_edge_case_rows_using_corpus_wide_counts(
    spark, tmp_path, odd_rows, size, request, monkeypatch
):
    if size == "large":
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", 40)
    report_df = queries.tokenizer_alignment(
        spark, write_tables(tmp_path, documents=odd_rows)
    )
    assert_same_rows(report_df.drop("is_aligned"), reference_report(odd_rows))


def test_sample_documents_match_reference_tokenizers(spark, sample_dir):
    rows = collect_rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    assert_same_rows(
        queries.tokenizer_alignment(spark, sample_dir).drop("is_aligned"),
        reference_report(rows),
    )


def test_scores_links_using_counts_from_another_corpus(spark, tmp_path):
    texts = ["the cat", "the the", "the dog"]
    aligned_df = materialize(
        align_tokens(
            table(spark, tmp_path, "documents", assign_doc_ids(texts)),
            *get_tokenizer_paths()[::-1],
        )
    )
    counts_df = materialize(count_pairs(aligned_df.filter("doc_id < 2")))
    (the_a, the_b), (cat_a, cat_b) = get_aligned_token_ids("the cat")
    assert_same_rows(
        counts_df.drop("pair"), [(the_b, the_a, 2, True), (cat_b, cat_a, 1, True)]
    )
    scored_df = score_links(
        aligned_df.selectExpr("doc_id", "'kept' AS scores", "pairs", "pair_links"),
        counts_df,
    )
    assert_same_rows(
        scored_df, [(0, "kept", 2, 3), (1, "kept", 2, 4), (2, "kept", 1, 2)]
    )


def reference_pooled_values(
    values: list[int], source_ends: list[int], target_ends: list[int], pooling: str
) -> list[float]:
    """Expand source token values to per-byte values, then pool them for each target token."""
    byte_lengths = [end - start for start, end in pairwise([0, *source_ends])]
    byte_values = [
        value / n if pooling == "sum" else value
        for value, n in zip(values, byte_lengths)
        for _ in range(n)
    ]
    pool_fn = {"sum": sum, "mean": fmean, "max": max}[pooling]
    return [
        pool_fn(byte_values[start:end]) for start, end in pairwise([0, *target_ends])
    ]


@pytest.fixture(scope="module")
def odd_alignments(spark, tmp_path_factory):
    rows = [
        *assign_doc_ids([*EDGE_CASE_TEXTS, *TOKENIZER_EDGE_CASES, words(1, 5_000)]),
        (None, "twice"),
        (None, "twice"),
    ]
    documents_df = table(spark, tmp_path_factory.mktemp("aligned"), "documents", rows)
    return materialize(align_tokens(documents_df, *get_tokenizer_paths()))


@pytest.mark.parametrize(
    ("pooling", "giver", "to"), [("sum", *"ab"), ("mean", *"ba"), ("max", *"ab")]
)
def test_projected_values_match_byte_level_pooling(odd_alignments, pooling, giver, to):
    input_df = odd_alignments.selectExpr(
        "*", f"transform(ids_{giver}, id -> id % 7 - 3) AS score"
    )
    result_df = project_token_values(input_df, "score", pooling, to)
    actual = collect_rows(
        result_df.select("score", f"ids_{giver}", f"ends_{giver}", f"ends_{to}")
    )
    assert (
        result_df.columns == input_df.columns and len(actual) == odd_alignments.count()
    )
    for scores, ids, *ends in actual:
        assert scores == pytest.approx(
            reference_pooled_values([n % 7 - 3 for n in ids], *ends, pooling), abs=1e-9
        )


def test_missing_values_propagate_only_to_overlapping_tokens(spark, tmp_path):
    aligned_df = align_tokens(
        table(spark, tmp_path, "documents", assign_doc_ids(["the 42 cat"] * 4)),
        *get_tokenizer_paths(),
    )
    score_expr = (
        "array(NULL, array(1, 2), array(1, NULL, 3), array(1, 6, 3))[doc_id] AS score"
    )
    input_df = aligned_df.selectExpr("*", score_expr)
    actual = dict(
        collect_rows(project_token_values(input_df, "score").select("doc_id", "score"))
    )
    assert [actual[0], actual[1], actual[3]] == [None, None, [1, 2, 2, 2, 3]]
    assert [isnan(value) for value in actual[2]] == [False, True, True, True, False]
    assert project_token_values(input_df.filter("doc_id < 0"), "score").collect() == []
    with pytest.raises(ValueError, match="sum, mean, max"):
        project_token_values(input_df, "score", "median")


def test_empty_table_returns_no_alignments(spark, tmp_path):
    assert queries.tokenizer_alignment(spark, write_tables(tmp_path)).collect() == []


def test_rejects_unsupported_tokenizer_format(spark, tmp_path):
    with pytest.raises(ValueError, match="neither"):
        align_tokens(
            table(spark, tmp_path, "documents", []),
            get_tokenizer_paths()[0],
            vocabulary_path(queries.RANKS_FILE),
        )
