"""Tests that prefix token counts match encoding each prefix separately with `tokenizers`. All texts are synthetic."""

import json
import random
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelkin.llm import queries, token_counts
from reelkin.llm.kernels import arrays, prefix_bpe, sections
from reelkin.llm.kernels.arrays import list_column
from reelkin.llm.kernels.prefix_counts import PrefixCounter
from reelkin.llm.tables import vocabulary_path
from reelkin.sources.scratch import materialize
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
        "\n",
        "\n\n",
        "\t",
        "\xa0",
        "　",
        "'",
        "'ll",
        "'re",
        "'s",
        "l",
        "ve",
        "a",
        "aaaa",
        "the",
    ),
    *(
        "under",
        "stand",
        "ing",
        "é",
        "語",
        "😀",
        "0",
        "2024",
        ".",
        "--",
        "<|endoftext|>",
        "<|end",
        "|>",
    ),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=14).map(
    "".join
)


def default_tokenizer_path() -> str:
    return vocabulary_path(queries.TOKENIZER_FILE)


@cache
def library(path: str, as_text: bool = False) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = as_text
    return tokenizer


def n_tokens(text: str | None, path: str | None = None, as_text: bool = False) -> int:
    return len(
        library(path or default_tokenizer_path(), as_text).encode(
            text or "", add_special_tokens=False
        )
    )


@cache
def counter(path: str, as_text: bool) -> PrefixCounter:
    return PrefixCounter(*token_counts.read_coder(path, as_text))


def assert_prefix_counts_match(
    texts: list[str], path: str, as_text: bool = False
) -> None:
    actual = list_column(
        *counter(path, as_text).counts(pa.array(texts, pa.string()))
    ).to_pylist()
    assert actual == [
        [n_tokens(text[: n + 1], path, as_text) for n in range(len(text))]
        for text in texts
    ]


@settings(deadline=None, derandomize=True, database=None, max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=4), st.booleans())
def test_prefix_counts_match_encoding_each_prefix(texts, as_text):
    assert_prefix_counts_match(texts, default_tokenizer_path(), as_text)


def test_long_pieces_and_section_boundaries_do_not_affect_counts(monkeypatch):
    monkeypatch.setattr(sections, "SECTION_BYTES", 20)
    monkeypatch.setattr(prefix_bpe, "_BLOCK_BYTES", 150)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=200))
        for fragments in (FRAGMENTS, "ACGT", "etaoinsé", " \n", "-=")
    ]
    assert_prefix_counts_match(
        [*texts, "", "a" * 400, "-" * 400, "<|endo", "ftext|>"],
        default_tokenizer_path(),
    )


@pytest.mark.parametrize("few_pieces", [1, 40, 1_000])
def test_vectorized_and_sequential_counts_match(monkeypatch, few_pieces):
    """Scripts without spaces and horizontal rules produce pieces too long to cache."""
    monkeypatch.setattr(prefix_bpe, "FEW_PIECES", few_pieces)
    monkeypatch.setattr(prefix_bpe, "_BLOCK_BYTES", 150)
    monkeypatch.setattr(arrays, "SLICE_BYTES", 8_000)
    rng = random.Random(few_pieces)
    alphabets = ["的一是不了人我在語", "กขคงจ", "etaoins", "-", "=-", "0129"]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(90)))
        for alphabet in alphabets * 30
    ]
    assert_prefix_counts_match(texts, default_tokenizer_path())


@pytest.mark.parametrize("few_pieces", [1, 1_000])
@pytest.mark.parametrize("seed", range(6))
def test_respects_arbitrary_bpe_merge_order(tmp_path, monkeypatch, seed, few_pieces):
    """Use random merges over a small alphabet so tokens overlap, repeat and are often unreachable."""
    monkeypatch.setattr(prefix_bpe, "FEW_PIECES", few_pieces)
    rng, tokens, merges = random.Random(seed), ["a", "l", "'"], []
    for _ in range(60):
        if (merge := rng.choices(tokens, k=2)) not in merges and len(
            token := "".join(merge)
        ) < 7:
            merges.append(merge)
            tokens += [token] if token not in tokens else []
            if tokens[-1] != token:
                merges.pop()
    with open(default_tokenizer_path(), encoding="utf-8") as file:
        tokenizer_config = json.load(file) | {"added_tokens": []}
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(sorted({*ByteLevel.alphabet(), *tokens}))
    }
    tokenizer_config["model"] |= {"vocab": vocabulary, "merges": merges}
    (path := tmp_path / "made_up.json").write_text(json.dumps(tokenizer_config))
    texts = ["".join(rng.choices("aaalll'", k=rng.randrange(60))) for _ in range(60)]
    assert_prefix_counts_match([*texts, "".join(rng.choices("al", k=200))], str(path))


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="plain byte-level"):
        token_counts.read_coder(vocabulary_path("word_bpe_49k.json"))


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_document_token_counts_match_reference_tokenizer(
    spark, sample_dir, tmp_path, tables
):
    boundary_rows = assign_doc_ids([" a" * 1_024, " a" * 1_025], first_id=100)
    edge_case_rows = (
        [*make_edge_case_documents(), *boundary_rows] if tables == "odd" else []
    )
    data_dir = (
        sample_dir
        if tables == "sample"
        else write_tables(tmp_path, documents=edge_case_rows)
    )
    rows = collect_rows(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (doc_id, len((text or "").encode()), count := n_tokens(text), count > 1_024)
        for doc_id, text in rows
    ]
    assert_same_rows(queries.document_token_counts(spark, data_dir), expected)


SHORT_TEXTS = [*EDGE_CASE_TEXTS, " internationalisation", " internationalisation"]


@pytest.fixture(scope="module")
def counted(spark, tmp_path_factory):
    documents_df = table(
        spark,
        tmp_path_factory.mktemp("counted"),
        "documents",
        assign_doc_ids(SHORT_TEXTS),
    )
    return materialize(
        token_counts.count_prefixes(documents_df, default_tokenizer_path())
    )


def longest_prefix_within_budget(text: str | None, budget: int) -> str:
    prefixes = ((text or "")[:n] for n in range(len(text or "") + 1))
    return max(
        (prefix for prefix in prefixes if n_tokens(prefix) <= budget),
        key=len,
        default="",
    )


@pytest.mark.parametrize("budget", [-1, 0, 1, 6])
def test_truncation_keeps_longest_prefix_within_budget(counted, budget, capsys):
    truncated_df = token_counts.truncate(
        counted.withColumn("n_chars", F.lit("kept")), budget
    )
    truncated_df.explain()
    assert "Arrow" not in capsys.readouterr().out
    expected = []
    for doc_id, text in enumerate(SHORT_TEXTS):
        prefix = longest_prefix_within_budget(text, budget)
        expected.append(
            (
                doc_id,
                prefix,
                len(prefix.encode()),
                n_tokens(prefix),
                "kept",
                prefix != (text or ""),
            )
        )
    assert_same_rows(truncated_df.drop("counts"), expected)


def test_longer_prefix_can_fit_budget_when_shorter_prefix_does_not(counted):
    columns = [
        *map(token_counts.tokens_in_prefix, (0, 9, 14, 2**40)),
        token_counts.longest_prefix_within(1),
    ]
    assert tuple(
        counted.filter("text = ' internationalisation'").select(columns).first()
    ) == (0, 2, 1, 2, 14)


def test_budget_report_uses_precomputed_counts(counted):
    texts = [text or "" for text in SHORT_TEXTS]
    expected = []
    for budget in (1, 7, 99):
        prefixes = [longest_prefix_within_budget(text, budget) for text in texts]
        sizes = [
            (sum(map(size_fn, prefixes)), sum(map(size_fn, texts)))
            for size_fn in (n_tokens, len)
        ]
        n_over_budget = sum(n_tokens(text) > budget for text in texts)
        retained_and_dropped = [
            n for retained, total in sizes for n in (retained, total - retained)
        ]
        expected.append((budget, len(texts), n_over_budget, *retained_and_dropped))
    assert_same_rows(token_counts.budget_report(counted, [7, 1, 99, 7]), expected)
    assert_same_rows(token_counts.budget_report(counted.limit(0), [5]), [(5, *[0] * 6)])
