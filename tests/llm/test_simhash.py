"""Tests for SimHash fingerprints, the trie self-join and grouping against reference implementations."""

import random
import re

import numpy as np
import pytest
import xxhash

from reelkin.llm import queries, simhash
from reelkin.llm.kernels import hamming_trie
from reelkin.sources.scratch import materialize
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import make_edge_case_documents, table, words, write_tables


def reference_fingerprint(text: str | None) -> int:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & (1 << bit)) > len(hashes)
    )


def reference_components(
    fingerprints: set[int], max_distance: int = 3
) -> set[frozenset]:
    unvisited, components = set(fingerprints), set()
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            members += neighbors
            unvisited -= neighbors
        components.add(frozenset(members))
    return components


def make_clustered_fingerprints(count: int) -> set[int]:
    """Generate chains and clusters of signed fingerprints, most within a few bits of an earlier one."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 5, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return set(np.array(fingerprints, np.uint64).view(np.int64).tolist())


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_self_join_yields_each_close_pair_once_per_trie(budget, monkeypatch):
    monkeypatch.setattr(hamming_trie, "STEP_PAIRS", 200)
    fingerprints = sorted(make_clustered_fingerprints(400))
    trie_ids = np.repeat([0, 1, 2], [len(fingerprints), 1, 50])
    leaves = np.array(fingerprints + fingerprints[:1] + fingerprints[:50])
    batches = hamming_trie.TrieForest(
        leaves, trie_ids[1:] == trie_ids[:-1]
    ).close_pairs(budget)
    is_match = (
        np.bitwise_count((leaves[:, None] ^ leaves).view(np.uint64)) <= budget
    ) & (trie_ids[:, None] == trie_ids)
    actual = sorted(sorted(pair) for batch in batches for pair in zip(*batch))
    assert actual == np.argwhere(np.triu(is_match, 1)).tolist()


def test_splitting_oversized_subtrees_preserves_connected_components(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "SUBTREE_LEAVES", 8)
    fingerprints = make_clustered_fingerprints(300) | set(range(40))
    fingerprints_df = materialize(
        spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    )
    sizes_df = (
        simhash._build_subtrees(fingerprints_df, 3)
        .distinct()
        .groupBy("path", "node")
        .count()
    )
    assert sizes_df.groupBy().max("count").first()[0] <= 8
    groups = {}
    for value, component in collect_rows(
        simhash.fingerprint_components(fingerprints_df)
    ):
        groups.setdefault(component, set()).add(value)
    assert set(map(frozenset, groups.values())) == {
        c for c in reference_components(fingerprints) if len(c) > 1
    }


@pytest.fixture(scope="module")
def rows():
    long_text = words(9, 3_000)
    near_duplicates = [(100 + n, f"{long_text} {words(n, n)}") for n in range(8)]
    uppercase_and_null_id_rows = [
        (90, words(2, 60).upper().replace(" ", "\n")),
        (None, words(2, 60)),
        (None, words(4, 30)),
    ]
    return [*make_edge_case_documents(), *near_duplicates, *uppercase_and_null_id_rows]


@pytest.fixture(scope="module")
def groups(rows):
    """Return the (doc_id, fingerprint) pairs and minimum doc_id of each near-duplicate group."""
    hashed_rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    members = [
        [row for row in hashed_rows if row[1] in c]
        for c in reference_components({row[1] for row in hashed_rows})
    ]
    return [
        (
            group,
            min((doc_id for doc_id, _ in group if doc_id is not None), default=None),
        )
        for group in members
    ]


def test_assigns_fingerprint_and_group_min_id_to_each_row(
    spark, tmp_path, rows, groups
):
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for group, min_id in groups
        for doc_id, fingerprint in group
    ]
    assert any(
        len({fingerprint for _, fingerprint in group}) > 1 for group, _ in groups
    )
    assert_same_rows(
        queries.simhash_groups(spark, write_tables(tmp_path, documents=rows)), expected
    )


@pytest.mark.parametrize("size", ["small", "large"])
def test_deduplication_keeps_one_complete_row_per_group(
    spark, tmp_path, rows, groups, size, request
):
    if size == "large":
        request.getfixturevalue("as_if_large")
    documents_df = table(spark, tmp_path, "documents", rows + rows[-3:] * 9)
    deduplicated = simhash.drop_near_duplicates(documents_df).toArrow()
    assert deduplicated.schema.names == documents_df.columns
    assert_same_rows(
        deduplicated.select(["doc_id", "row_key"]),
        [(min_id, "clash") for _, min_id in groups],
    )
