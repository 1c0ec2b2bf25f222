"""Test prefix token counts against the SentencePiece library's encoding of each prefix. All texts are synthetic."""

import random
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from reelkin.llm import token_counts
from reelkin.llm.kernels import sections
from reelkin.llm.kernels.arrays import list_column
from reelkin.llm.kernels.prefix_pieces import PieceCounter, apply_merges
from reelkin.llm.tables import vocabulary_path
from reelkin.llm.vocabularies import SPACE_MARK
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assign_doc_ids,
    make_edge_case_documents,
    table,
    write_tables,
)

FRAGMENTS = [
    *(
        " ",
        "  ",
        " " * 17,
        "\n",
        "\r\n",
        "\t",
        "\0",
        "\xa0",
        SPACE_MARK,
        ";",
        "a",
        "aaaa",
        "the",
        "under",
    ),
    *(
        "stand",
        "ing",
        "é",
        "語",
        "😀",
        "\U00020000",
        "2024",
        ".",
        "--",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
    ),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=14).map(
    "".join
)


def get_model_path() -> str:
    return vocabulary_path("piece_bpe_32k.model")


@cache
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_model_path())


@cache
def counter() -> PieceCounter:
    return token_counts.read_counter_factory(get_model_path())()


def n_tokens(text: str | None) -> int:
    return len(library().encode(text or ""))


def assert_prefix_counts_match(
    piece_counter: PieceCounter, texts: list[str], count_tokens=n_tokens
) -> None:
    actual = list_column(
        *piece_counter.counts(pa.array(texts, pa.string()))
    ).to_pylist()
    assert actual == [
        [count_tokens(text[: i + 1]) for i in range(len(text))] for text in texts
    ]


@settings(deadline=None, derandomize=True, database=None, max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_prefix_counts_match_sentencepiece(texts):
    assert_prefix_counts_match(counter(), texts)


def test_prefix_counts_handle_long_words_and_section_boundaries(monkeypatch):
    monkeypatch.setattr(sections, "SECTION_BYTES", 20)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(alphabet, k=200))
        for alphabet in (FRAGMENTS, "ACGT", "etaoinsé", " ;\r", "-=")
    ]
    assert_prefix_counts_match(counter(), [*texts, "", "a" * 400, " " * 400, "-" * 400])


@pytest.mark.parametrize("seed", range(6))
def test_prefix_counts_handle_tied_and_non_monotonic_merge_scores(seed):
    rng = random.Random(seed)
    pieces = [
        " " * rng.randrange(2) + "".join(rng.choices("ab", k=rng.randint(1, 5)))
        for _ in range(50)
    ]
    scores = {piece: -rng.randrange(8) for piece in (*pieces, " ", "a", "b")}
    texts = ["".join(rng.choices("aaabbb ", k=rng.randrange(50))) for _ in range(40)]
    piece_counter = PieceCounter(scores, SPACE_MARK)
    assert_prefix_counts_match(
        piece_counter, texts, lambda text: len(apply_merges(f" {text}", scores))
    )


@pytest.mark.parametrize("method", ["normalize", "encode"])
def test_rejects_normalizing_or_non_bpe_models(monkeypatch, method):
    monkeypatch.setattr(SentencePieceProcessor, method, lambda _, text: text.lower())
    with pytest.raises(ValueError, match="plain SentencePiece"):
        token_counts.read_piece_scores(get_model_path())


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_document_token_counts_match_sentencepiece(spark, sample_dir, tmp_path, tables):
    edge_case_rows = make_edge_case_documents() if tables == "odd" else []
    data_dir = (
        sample_dir
        if tables == "sample"
        else write_tables(tmp_path, documents=edge_case_rows)
    )
    path = f"{data_dir}/documents.parquet"
    expected = [
        (doc_id, n_tokens(text))
        for doc_id, text in collect_rows(
            pq.read_table(path, columns=["doc_id", "text"])
        )
    ]
    counts_df = token_counts.count_prefixes(spark.read.parquet(path), get_model_path())
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), expected)


def test_truncation_keeps_longest_prefix_within_token_budget(spark, tmp_path):
    documents_df = table(spark, tmp_path, "documents", assign_doc_ids(EDGE_CASE_TEXTS))
    expected = []
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        prefixes = ((text or "")[:end] for end in range(len(text or "") + 1))
        expected.append(
            (
                doc_id,
                max((prefix for prefix in prefixes if n_tokens(prefix) <= 4), key=len),
            )
        )
    truncated_df = token_counts.truncate(
        token_counts.count_prefixes(documents_df, get_model_path()), 4
    )
    assert_same_rows(truncated_df.select("doc_id", "text"), expected)
