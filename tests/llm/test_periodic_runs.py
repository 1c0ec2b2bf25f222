"""Test suffix-index run detection against a brute-force search over all periods. All texts are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm.kernels import periods
from reelkin.llm.kernels.periods import RunRule, find_runs
from reelkin.llm.kernels.suffix_index import WaveletTree, sort_suffixes
from reelkin.llm.periodic_runs import collapse_runs, report_runs
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, assign_doc_ids, table, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")

HYPOTHESIS_SETTINGS = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)
RULES = st.builds(RunRule, st.integers(1, 20), st.integers(3, 6))

# Nested repeats separated by a few random symbols.
NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 2), max_size=4),
    lambda parts: st.builds(
        lambda a, b, n, m: (a * n + b) * m, parts, parts, *[st.integers(1, 8)] * 2
    ),
    max_leaves=5,
).map(lambda symbols: symbols[:600])


def reference_runs(
    symbols: list, rule: RunRule = RunRule()
) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for each maximal run, using its smallest period."""
    encoded = np.unique(np.array(symbols, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(encoded) // rule.min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(encoded[period:] == encoded[:-period], prepend=False, append=False)
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end + period - start >= max(rule.min_length, rule.min_repeats * period):
                period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def kept_words(all_words: list[str], runs: list[tuple]) -> list[str]:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(all_words) if i not in dropped_indices]


def actual_runs(symbols: list[int], rule: RunRule = RunRule()) -> list[tuple]:
    return list(
        zip(
            *(
                column.tolist()
                for column in find_runs(np.array(symbols, np.int64), rule)
            )
        )
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 2), max_size=70))
def test_repeated_blocks_map_to_suffix_array_ranges(symbols):
    suffix_array, blocks = sort_suffixes(np.array(symbols, np.int64))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )
    expected = {}
    for size in (1, 2, 4, 8, 16, 32, 64):
        for start in range(0, len(symbols) - size + 1, size):
            positions = [
                i
                for i in range(len(symbols))
                if symbols[i:][:size] == symbols[start:][:size]
            ]
            if len(positions) > 1:
                expected[start, size] = positions
    assert {
        (start, size): sorted(suffix_array[low:high])
        for start, size, low, high in zip(*blocks)
    } == expected


@pytest.mark.parametrize("size", [1, 63, 64, 65, 1_000])
def test_range_successors_match_linear_scan(size):
    rng = np.random.default_rng(size)
    values = rng.permutation(size)
    starts, ends = np.sort(rng.integers(size + 1, size=(2, 500)), axis=0)
    min_values, max_values = np.sort(rng.integers(2 * size, size=(2, 500)), axis=0)
    expected = [
        min(
            (value for value in values[start:end] if min_value <= value <= max_value),
            default=-1,
        )
        for start, end, min_value, max_value in zip(
            starts, ends, min_values, max_values
        )
    ]
    assert (
        WaveletTree(values).successors(starts, ends, min_values, max_values).tolist()
        == expected
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(NESTED_REPEATS, max_size=3), RULES)
def test_runs_match_brute_force_reference(parts, rule):
    symbols = [symbol for part in parts for symbol in part]
    assert actual_runs(symbols, rule) == reference_runs(symbols, rule)


@pytest.mark.parametrize("repeats", [3, 4])
def test_detects_runs_of_nearly_periodic_patterns_at_any_offset(repeats, monkeypatch):
    monkeypatch.setattr(periods, "_BLOCKS_AT_ONCE", 50)
    rng, rule = random.Random(0), RunRule(6, repeats)
    for _ in range(150):
        pattern = ([0, 1, 2][: rng.randint(1, 3)] * 30)[: rng.randint(1, 30)] + [3]
        shortest_run = (pattern * 9)[rng.randrange(len(pattern)) :][
            : repeats * len(pattern)
        ]
        symbols = [*range(10, 10 + rng.randrange(64)), *shortest_run, 9]
        assert actual_runs(symbols, rule) == reference_runs(symbols, rule) != []


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="three"):
        RunRule(min_repeats=2)


def test_reports_runs_per_row_for_edge_case_documents(spark, tmp_path):
    repetitive_texts = [
        "a a a",
        "a a a",
        "a a a a a",
        "a a a a a a",
        "a b a b a b a",
        "A a " * 4,
        "x\xa0x " * 7,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *(words(n, 300, vocabulary=2) for n in range(20)),
    ]
    rows = [
        *assign_doc_ids(texts),
        (None, repetitive_texts[3]),
        (3, repetitive_texts[3]),
        (3, repetitive_texts[3]),
    ]
    expected = []
    for doc_id, text in rows:
        doc_words = WORD.findall(text or "")
        retained_words = kept_words(doc_words, runs := reference_runs(doc_words))
        expected.append(
            (
                doc_id,
                len(doc_words),
                runs,
                len(doc_words) - len(retained_words),
                " ".join(retained_words),
            )
        )
    report_df = report_runs(table(spark, tmp_path, "documents", rows), separator=" ")
    actual = [
        (*row[:2], [tuple(run.values())[:3] for run in row[2]], *row[3:])
        for row in collect_rows(report_df)
    ]
    assert_same_rows(actual, expected)


def test_detects_runs_throughout_very_long_text(spark, tmp_path):
    phrase = words(5, 60_000)
    text = f"once {' '.join([phrase] * 4)} then {'ha ' * 100_000}end"
    report = report_runs(table(spark, tmp_path, "documents", [(1, text)])).first()
    assert [run[:3] for run in report.runs] == [
        (1, 240_000, 60_000),
        (240_002, 100_000, 1),
    ]
    assert report.collapsed == f"once {phrase} then ha end"


def test_collapse_preserves_whitespace_and_other_columns(spark, tmp_path):
    run_text = "é 😀\té 😀  é 😀\né 😀 é"
    cases = {
        f" Ünd\n\n{run_text}\nend ": " Ünd\n\né 😀\nend ",
        "a  b\n": "a  b\n",
        "": "",
        None: None,
    }
    documents_df = table(spark, tmp_path, "documents", assign_doc_ids([*cases, *cases]))
    collapsed_df = collapse_runs(documents_df)
    assert collapsed_df.columns == documents_df.columns
    assert_same_rows(
        collapsed_df.select("doc_id", "text"), assign_doc_ids([*cases.values()] * 2)
    )
    [run] = report_runs(documents_df).filter("doc_id = 4").first().runs
    assert next(iter(cases))[run.start_char : run.end_char] == run_text


def test_empty_table_returns_no_rows(spark, tmp_path):
    documents_df = table(spark, tmp_path, "documents", [])
    assert (
        report_runs(documents_df).collect()
        == collapse_runs(documents_df).collect()
        == []
    )
