"""Test that spaced seeds find the same overlaps as a brute-force comparison of all windows."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from reelkin.llm import decontamination, queries
from reelkin.llm.kernels import sections
from reelkin.llm.kernels.spaced_seeds import SeedScheme, Words
from reelkin.llm.tables import read_table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assign_doc_ids,
    make_edge_case_documents,
    words,
    write_tables,
)


def replace_words(text: str, positions) -> str:
    return " ".join(
        "other" if pos in positions else word for pos, word in enumerate(text.split())
    )


SCHEMES = [
    *map(SeedScheme().narrowed, range(1, 14)),
    SeedScheme(20, 3, 6),
    SeedScheme(8, 0, 1),
]


@pytest.mark.parametrize("scheme", SCHEMES)
def test_every_allowed_substitution_set_has_a_disjoint_mask(scheme):
    mask_positions = [
        {pos for group in mask for pos in scheme.groups[group]} for mask in scheme.masks
    ]
    for substitutions in combinations(range(scheme.window), scheme.max_substitutions):
        assert any(mask.isdisjoint(substitutions) for mask in mask_positions)


@pytest.mark.parametrize("size", ["small", "large"])
def test_contamination_flags_match_brute_force(
    spark, tmp_path, size, request, monkeypatch
):
    if size == "large":
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 1)
    rng = random.Random(0)
    items = [words(n, 13 + n, vocabulary=4) for n in range(6)]
    mutated_items = (
        replace_words(items[n % 6], rng.sample(range(16), n % 7)) for n in range(120)
    )
    texts = [
        f"{words(100 + n, n % 5, 4)} {item} {words(300 + n, n % 3, 4)}"
        for n, item in enumerate(mutated_items)
    ]
    item_windows = np.concatenate(
        [sliding_window_view(np.array(item.split()), 13) for item in items]
    )
    doc_windows = (sliding_window_view(np.array(text.split()), 13) for text in texts)
    expected = [
        bool(((windows[:, None] != item_windows).sum(axis=2) <= 2).any())
        for windows in doc_windows
    ]
    assert 30 < sum(expected) < 100
    data_dir = write_tables(
        tmp_path, documents=assign_doc_ids(texts), benchmark=assign_doc_ids(items)
    )
    assert_same_rows(
        queries.benchmark_contamination(spark, data_dir).drop("overlaps"),
        assign_doc_ids(expected),
    )


LONG = words(50, 30)
SHORT = words(51, 9)
TINY = words(52, 7)
UNSPACED = "天地玄黄宇宙洪荒日月盈昃辰宿列张"
RESTYLED = LONG.upper().replace(" ", ",\n")
ALTERED = replace_words(LONG, [4, 12, 20])
CONTAMINATED_DOCS = {
    100: (f"é😀 {LONG} and again {ALTERED}", [(LONG, 1, True), (ALTERED, 1, False)]),
    101: (f"{words(7, 200_000)} {RESTYLED}!", [(RESTYLED, 1, True)]),
    102: (f"so {SHORT}", [(SHORT, 3, True)]),
    103: (f"前{UNSPACED}后", [(UNSPACED, None, True)]),
    104: (
        f"{replace_words(SHORT, [8])} {TINY}",
        [(replace_words(SHORT, [8]), 3, False), (TINY, 4, True)],
    ),
    107: (f"{replace_words(SHORT, [0, 8])} {' '.join(TINY.split()[:6])}", []),
    105: (" ".join(LONG.split()[:10]), []),
    106: (" ".join(LONG.split()[10:20]), []),
}


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return a data directory and its documents with expected overlaps. IDs 3 and null also have clean rows."""
    rows = [(doc_id, text, []) for doc_id, text in make_edge_case_documents()] + [
        (doc_id, *case) for doc_id, case in CONTAMINATED_DOCS.items()
    ]
    rows += [
        (3, *CONTAMINATED_DOCS[102]),
        (None, *CONTAMINATED_DOCS[102]),
        (102, *CONTAMINATED_DOCS[102]),
    ]
    items = [
        (2, LONG),
        (1, LONG),
        (1, LONG),
        (3, SHORT),
        (4, TINY),
        (5, None),
        (6, ""),
        (None, UNSPACED),
    ]
    documents = [row[:2] for row in rows]
    return (
        write_tables(
            tmp_path_factory.mktemp("planted"), documents=documents, benchmark=items
        ),
        rows,
    )


def test_locates_overlaps_in_edge_case_documents(spark, planted):
    data_dir, rows = planted
    expected = [
        (
            doc_id,
            bool(overlaps),
            [
                (text.index(span), len(span), item_id, is_verbatim)
                for span, item_id, is_verbatim in overlaps
            ],
        )
        for doc_id, text, overlaps in rows
    ]
    actual = [
        (
            doc_id,
            is_contaminated,
            [
                (o["start"], o["end"] - o["start"], o["item_id"], o["is_verbatim"])
                for o in overlaps
            ],
        )
        for doc_id, is_contaminated, overlaps in collect_rows(
            queries.benchmark_contamination(spark, data_dir)
        )
    ]
    assert_same_rows(actual, expected)


def test_drop_contaminated_preserves_clean_rows(spark, planted):
    data_dir, rows = planted
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    clean_docs = decontamination.drop_contaminated(documents, benchmark)
    assert clean_docs.columns == documents.columns
    assert_same_rows(
        clean_docs.select("doc_id", "text"),
        [(doc_id, text) for doc_id, text, overlaps in rows if not overlaps],
    )


def test_empty_benchmark_produces_no_overlaps(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=[(1, LONG), (2, None)])
    assert_same_rows(
        queries.benchmark_contamination(spark, data_dir),
        [(1, False, []), (2, False, [])],
    )


def reference_overlaps(text: str, items: list[str]) -> list[tuple]:
    """Find the best-matching item window at each word, then merge overlapping or adjacent spans per item."""
    doc_words, spans_by_item = text.split(), {}
    windows = [
        (item_id, item.split()[pos:][:13])
        for item_id, item in enumerate(items)
        for pos in range(len(item.split()))
    ]
    windows = [
        (item_id, window)
        for item_id, window in windows
        if len(window) == min(13, len(items[item_id].split()))
    ]
    for pos in range(len(doc_words)):
        matches = [
            (-sum(map(str.__eq__, doc_words[pos:], window)), item_id, len(window))
            for item_id, window in windows
        ]
        matches = [
            m
            for m in matches
            if pos + m[2] <= len(doc_words) and m[0] + m[2] <= 2 * m[2] // 13
        ]
        if matches:
            neg_match_count, item_id, window_size = min(matches)
            spans = spans_by_item.setdefault(item_id, [])
            start, _, is_verbatim = (
                spans.pop() if spans and spans[-1][1] >= pos else (pos, pos, True)
            )
            spans.append(
                (
                    start,
                    pos + window_size,
                    is_verbatim and window_size == -neg_match_count,
                )
            )
    return sorted(
        (
            len(" ".join([*doc_words[:start], ""])),
            len(" ".join(doc_words[:end])),
            item_id,
            end - start,
            is_verbatim,
        )
        for item_id, spans in spans_by_item.items()
        for start, end, is_verbatim in spans
    )


def test_spans_match_brute_force_for_all_item_lengths(spark, tmp_path):
    rng = random.Random(1)
    items = [words(n, n, vocabulary=400) for n in range(1, 19)]
    item_pairs = [
        [replace_words(rng.choice(items), rng.sample(range(18), n % 4)) for _ in "ab"]
        for n in range(150)
    ]
    texts = [
        " ".join(f"{a} {words(n, n % 3)} {b}".split())
        for n, (a, b) in enumerate(item_pairs)
    ]
    data_dir = write_tables(
        tmp_path, documents=assign_doc_ids(texts), benchmark=assign_doc_ids(items)
    )
    report = collect_rows(queries.benchmark_contamination(spark, data_dir))
    actual = [
        (doc_id, [tuple(overlap.values()) for overlap in overlaps])
        for doc_id, _, overlaps in report
    ]
    assert_same_rows(
        actual, assign_doc_ids([reference_overlaps(text, items) for text in texts])
    )


def test_reports_skipped_benchmark_items(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path,
        documents=[(1, "yes")],
        benchmark=assign_doc_ids(["Yes!", "...", TINY]),
    )
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    assert_same_rows(
        decontamination.item_coverage(benchmark),
        [(0, 1, True), (1, 0, False), (2, 7, True)],
    )
    assert (
        decontamination.drop_contaminated(
            documents, benchmark, SeedScheme(shortest_item=3)
        ).count()
        == 1
    )
    assert "2 benchmark items" in caplog.text


def test_splitting_into_sections_yields_one_complete_window_per_word(monkeypatch):
    texts = pa.array(
        [
            "",
            words(0, 90),
            "é 😀 " * 40,
            "a",
            " - " * 50 + UNSPACED * 3 + " ß x " * 30,
            "",
        ]
    )

    def collect_windows() -> list[tuple]:
        match_all_filter = np.full(2, 2**64 - 1, np.uint64)
        keys = pa.array(range(len(texts)))
        return [
            row
            for section in Words.in_sections(texts, 13)
            for columns in [
                decontamination._filter_candidate_windows(
                    section, SCHEMES[:13:6], match_all_filter, keys
                )
            ]
            for row in zip(*(pa.array(column).to_pylist() for column in columns))
        ]

    unsplit_windows = collect_windows()
    monkeypatch.setattr(sections, "SECTION_BYTES", 40)
    assert collect_windows() == unsplit_windows and len(unsplit_windows) == len(
        Words(texts).starts
    )
