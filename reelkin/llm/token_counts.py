"""Exact token counts for texts and all their prefixes, with truncation and token budget reporting.

Truncating a text changes its last tokens, so a prefix's token count cannot be derived from the encoding
of the full text, and may even decrease as the prefix grows. `count_prefixes` computes all prefix counts
in one pass. Its result can be persisted, and the downstream functions then need only Spark, with no
tokenizer or re-encoding.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelkin.llm.json_tokenizer import read_definition, token_sizes
from reelkin.llm.kernels.arrays import flatten_bytes, list_column
from reelkin.llm.kernels.prefix_bpe import PrefixCoder
from reelkin.llm.kernels.prefix_counts import PrefixCounter
from reelkin.llm.kernels.prefix_pieces import PieceCounter, apply_merges
from reelkin.llm.rows import unique_column_name, sanitize_text
from reelkin.llm.tasks import Batches, map_partitions
from reelkin.llm.vocabularies import SPACE_MARK, byte_level_tokens
from reelkin.operators.reports import fill_missing_rows

_BUDGET_TOTALS = [
    "n_documents",
    "n_over",
    "tokens_kept",
    "tokens_lost",
    "chars_kept",
    "chars_lost",
]

# Covers what normalizers modify: extra or unusual whitespace, uppercase, accents and compatibility forms.
_NORMALIZATION_PROBE_TEXT = (
    "  A\t\n\xa0e\N{COMBINING ACUTE ACCENT}  \N{LATIN SMALL LIGATURE FI} "
)


def read_coder(
    path: str, special_strings_as_text: bool = False
) -> tuple[PrefixCoder, list[str]]:
    """The merges of a plain byte-level BPE in a ``.json`` file, and the strings that are single tokens."""
    definition = json.loads(read_definition(path))
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    special = [
        token["content"]
        for token in added_tokens
        if not (special_strings_as_text and token["special"])
    ]
    if (
        token_sizes(definition) is None
        or model.get("ignore_merges")
        or any(
            token["single_word"] or token["content"].split() != [token["content"]]
            for token in added_tokens
        )
        or any(token in other for token, other in permutations(special, 2))
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        [model["vocab"][token] for token in (left, right, left + right)]
        for left, right in pairs
    ]
    return (
        PrefixCoder(
            byte_level_tokens(definition), np.array(merges, np.int64).reshape(-1, 3)
        ),
        special,
    )


def read_piece_scores(path: str) -> dict[str, float]:
    """Load the piece scores of a SentencePiece BPE model with identity normalization and byte fallback."""
    model = SentencePieceProcessor(model_proto=read_definition(path))
    ids = range(model.get_piece_size())
    text_piece_ids = [
        i
        for i in ids
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
    ]
    scores = {
        model.id_to_piece(i).replace(SPACE_MARK, " "): model.get_score(i)
        for i in text_piece_ids
    }

    # The model type is not exposed, but anything other than plain BPE splits some of its pieces differently.
    def matches_bpe_count(piece: str) -> bool:
        sizes = (
            1 if token in scores else len(token.encode())
            for token in apply_merges(f" {piece}", scores)
        )
        return sum(sizes) == len(model.encode(piece))

    if (
        sum(map(model.is_byte, ids)) != 256
        or model.normalize(_NORMALIZATION_PROBE_TEXT)
        != f" {_NORMALIZATION_PROBE_TEXT}".replace(" ", SPACE_MARK)
        or any(" " in piece.lstrip(" ") for piece in scores)
        or not all(map(matches_bpe_count, scores))
    ):
        raise ValueError(
            f"{path} is not a plain SentencePiece BPE model with byte fallback."
        )
    return scores


def read_counter_factory(path: str, special_strings_as_text: bool = False) -> Callable:
    """Return a factory that tasks call to build the counter for a local ``.json`` or ``.model`` file."""
    if path.endswith(".model"):
        return partial(PieceCounter, read_piece_scores(path), SPACE_MARK)
    return partial(PrefixCounter, *read_coder(path, special_strings_as_text))


def count_prefixes(
    documents: DataFrame, path: str, special_strings_as_text: bool = False
) -> DataFrame:
    """Return ``doc_id, text, n_bytes, n_tokens, counts`` for each ``doc_id, text`` row, without a shuffle.

    The n-th element of ``counts`` is the token count of the first n code points encoded on their own,
    with no special tokens added. Counts match `tokenizers` for ``.json`` files and `sentencepiece` for
    ``.model`` files. With `tokenizers`, a special token's string counts as that token (the library's
    default) unless `special_strings_as_text` is set. With `sentencepiece`, it is always plain text.

    Null text is treated as empty, with no counts and zero tokens. Every row is processed regardless of
    its id, including duplicates. Long texts are processed in chunks, so memory use is dominated by the
    result. Other columns are ignored, and empty input returns no rows.
    """
    counter_factory = documents.sparkSession.sparkContext.broadcast(
        read_counter_factory(path, special_strings_as_text)
    )

    def count_partition(parts: Batches) -> Iterator[list[pa.Array]]:
        counter = counter_factory.value()
        for doc_ids, texts in parts:
            yield [
                doc_ids,
                texts,
                np.diff(flatten_bytes(texts)[1]),
                list_column(*counter.counts(texts)),
            ]

    schema = "doc_id bigint, text string, n_bytes bigint, counts array<int>"
    prefix_counts = map_partitions(
        documents.select("doc_id", sanitize_text("text")), count_partition, schema
    )
    n_tokens = tokens_in_prefix(F.array_size("counts")).alias("n_tokens")
    return prefix_counts.select("doc_id", "text", "n_bytes", n_tokens, "counts")


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Look up the token count of the first `n_chars` code points, or of the full text if it is shorter."""
    index = F.least(F.lit(n_chars), F.array_size("counts")).cast("int") - 1
    return F.coalesce(F.get("counts", index), F.lit(0)).cast("long")


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the length, in code points, of the longest prefix with at most `budget` tokens in ``counts``."""
    n_chars, budget = F.array_size("counts"), F.lit(budget)
    valid_lengths = F.transform(
        "counts", lambda count, i: F.when(count <= budget, i + 1).otherwise(0)
    )
    max_length = F.coalesce(F.array_max(valid_lengths), F.lit(0))
    return F.when(tokens_in_prefix(n_chars) <= budget, n_chars).otherwise(max_length)


def truncate(prefix_counts: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate each text to its longest prefix within `budget` tokens and update its counts.

    Adds ``is_truncated`` and preserves all rows and other columns.
    """
    length_col = unique_column_name(prefix_counts, "n_chars")
    text = F.substr("text", F.lit(1), F.col(length_col))
    updates = {
        "text": text,
        "n_bytes": F.octet_length(text).cast("long"),
        "n_tokens": tokens_in_prefix(F.col(length_col)),
        "counts": F.slice("counts", 1, F.col(length_col)),
        "is_truncated": F.col(length_col) < F.array_size("counts"),
    }
    return (
        prefix_counts.withColumn(length_col, longest_prefix_within(budget))
        .withColumns(updates)
        .drop(length_col)
    )


def budget_report(prefix_counts: DataFrame, budgets: Sequence[int]) -> DataFrame:
    """Summarize the tokens and characters that truncation would keep and drop at each token budget.

    Returns one ``budget, n_documents, n_over, tokens_kept, tokens_lost, chars_kept, chars_lost`` row
    per distinct budget, with zero totals for empty input.
    """
    budgets = sorted(set(budgets))
    lengths = F.array(*map(longest_prefix_within, budgets)).alias("chars")
    cutoffs = prefix_counts.select("n_tokens", "counts", lengths).select(
        "n_tokens",
        F.array_size("counts").alias("n_chars"),
        F.arrays_zip(
            F.lit(budgets).cast("array<bigint>"),
            "chars",
            F.transform("chars", tokens_in_prefix),
        ),
    )
    cutoffs = cutoffs.toDF("n_tokens", "n_chars", "cuts").selectExpr(
        "*", "inline(cuts) AS (budget, chars, tokens)"
    )
    terms = [
        "1",
        "int(n_tokens > budget)",
        "tokens",
        "n_tokens - tokens",
        "chars",
        "n_chars - chars",
    ]
    totals = (
        F.expr(f"sum({term}) AS {name}") for term, name in zip(terms, _BUDGET_TOTALS)
    )
    return fill_missing_rows(
        cutoffs.groupBy("budget").agg(*totals), {"budget": budgets}, _BUDGET_TOTALS
    )
