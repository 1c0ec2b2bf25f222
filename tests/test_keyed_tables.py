"""Tests for keyed tables: precedence, failed upserts, shard splitting and data skipping in lookups."""

import random
from itertools import pairwise

import pytest
from pyspark.errors import PySparkException

from reelkin.jobs.ingest import merge_exports
from reelkin.operators import joins
from reelkin.operators.ratings import LINK_KEYS
from reelkin.operators.reports import create_summary_table
from reelkin.sources import filesystem, keyed_table, shards
from reelkin.sources.keyed_table import KeyedTable
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import SCHEMAS
from tests.comparison import assert_same_rows
from tests.costs import measure_bytes_read, get_parquet_size
from tests.made_up import GUEST_USER_ID, write_table

SCHEMA = "key bigint, version bigint, value string"


@pytest.fixture
def empty_table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], ["version"])


@pytest.fixture
def table(spark, empty_table):
    empty_table.upsert(
        create_summary_table(
            spark, [(1, 5, "a"), (1, 4, "b"), (2, 5, "c"), (3, 5, "d")], SCHEMA
        )
    )
    return empty_table


def make_keyed_df(spark, start: int, end: int, step: int = 1, version: int = 0):
    value_expr = f"md5(string(id)) || {version} AS value"
    return spark.range(start, end, step).selectExpr(
        "id AS key", f"{version}L AS version", value_expr
    )


def test_upserts_respect_precedence_after_merge(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_OPEN_CHANGES", 1)
    for row in [(1, 3, "stale"), (2, 5, "tie"), (4, 1, "new")]:
        table.upsert(create_summary_table(spark, [row], SCHEMA))
    assert len(table.read().inputFiles()) < len(list(tmp_path.rglob("*.parquet")))
    assert_same_rows(
        table.read(), [(1, 5, "a"), (2, 5, "tie"), (3, 5, "d"), (4, 1, "new")]
    )
    assert_same_rows(
        table.read(before=2, matching=spark.range(2, 5).toDF("key")),
        [(2, 5, "c"), (3, 5, "d")],
    )


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(
    spark, table, tmp_path
):
    original_rows = table.read().collect()
    updates_df = create_summary_table(spark, [(3, 6, "e")], SCHEMA)
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(
            updates_df.selectExpr(
                "key", "version", "string(raise_error('lost')) AS value"
            )
        )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(filesystem, "write_lines", None)
        table.upsert(
            updates_df.selectExpr("key", "version", "'never published' AS value")
        )
    assert len(list(tmp_path.glob("run-*/_SUCCESS"))) == 2
    assert_same_rows(table.read(), original_rows)

    table.upsert(updates_df, 1)
    table.upsert(create_summary_table(spark, [(3, 7, "replayed")], SCHEMA), 1)
    assert_same_rows(table.read(), [(1, 5, "a"), (2, 5, "c"), (3, 6, "e")])


def test_lookup_handles_empty_inputs_and_boundary_keys(spark, empty_table):
    keys_df = create_summary_table(
        spark, [(None,), (-(2**63),), (2**63 - 1,)], "key bigint"
    )
    empty_table.upsert(make_keyed_df(spark, 0, 0))
    assert empty_table.exists() and empty_table.read(matching=keys_df).collect() == []
    empty_table.upsert(
        create_summary_table(spark, [(-(2**63), 0, "low"), (0, 0, "zero")], SCHEMA)
    )
    assert empty_table.read(matching=keys_df.limit(0)).collect() == []
    assert_same_rows(empty_table.read(matching=keys_df), [(-(2**63), 0, "low")])


def test_disjoint_key_ranges_are_read_without_shuffle(
    spark, empty_table, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    for start in (100, 0, 200):
        empty_table.upsert(make_keyed_df(spark, start, start + 100))
    empty_table.read().explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_same_rows(empty_table.read(), make_keyed_df(spark, 0, 300))


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_read_deduplicates_only_overlapping_shards(
    spark, empty_table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(shards, "SHARD_ROWS", 100)
    base_df = make_keyed_df(spark, 0, 1_000)
    updates_df = make_keyed_df(spark, 299, 401, version=1)
    for batch_df in (base_df, updates_df, make_keyed_df(spark, 400, 401, version=-1)):
        empty_table.upsert(batch_df)
    input_counts = []
    deduplicate = empty_table._winners
    monkeypatch.setattr(
        empty_table,
        "_winners",
        lambda df: input_counts.append(df.count()) or deduplicate(df),
    )
    assert_same_rows(
        empty_table.read(),
        base_df.filter("key NOT BETWEEN 299 AND 400").union(updates_df),
    )
    assert sum(input_counts) <= 300 + 103


def test_shard_size_stays_bounded_as_table_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(shards, "SHARD_ROWS", 5_000)
    monkeypatch.setattr(keyed_table, "MAX_OPEN_CHANGES", 1)
    rng, latest_by_key = random.Random(0), {}
    for start, end in pairwise([0, 100, 1_000, 10_000, 50_000, 105_000]):
        users = {
            n: GUEST_USER_ID if n % 3 == 0 else rng.randrange(2**40, 2**40 + 900)
            for n in range(start, end)
        }
        rows = [
            (user, rng.randrange(200_000), 3.0, n, n, "all.csv")
            for n, user in users.items()
        ]
        latest_by_key |= {row[:2]: row for row in rows}
        lines = [(*row[4:], ",".join(map(str, row[:4]))) for row in rows]
        load_path = write_table(tmp_path / f"{start}.parquet", "rating_lines", lines)
        merged_df = merge_exports(spark, load_path, f"{tmp_path}/table")
    assert_same_rows(merged_df, list(latest_by_key.values()))

    [run] = KeyedTable(spark, f"{tmp_path}/table", SCHEMAS["ratings"], LINK_KEYS).runs()
    assert sum(shard.n_rows for shard in run) == len(latest_by_key) > 100_000
    assert max(shard.n_rows for shard in run) <= 5_000 and len(run) < 30
    assert all(left.high <= right.low for left, right in pairwise(run))
    assert sum(shard.low == shard.high == GUEST_USER_ID for shard in run) >= 5


def test_small_upserts_do_not_scan_or_rewrite_large_run(
    spark, empty_table, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_OPEN_CHANGES", 2)
    empty_table.upsert(make_keyed_df(spark, 0, 100_000), one_per_key=True)
    [large_run] = empty_table.runs()

    def apply_small_upserts() -> None:
        for version in range(1, 6):
            empty_table.upsert(
                make_keyed_df(spark, 0, 100_000, 20_000, version), one_per_key=True
            )

    assert (
        measure_bytes_read(spark, apply_small_upserts) < get_parquet_size(tmp_path) / 20
    )
    assert empty_table.runs()[0] == large_run and len(empty_table.runs()) <= 3
    assert_same_rows(
        empty_table.read().filter("version > 0"),
        make_keyed_df(spark, 0, 100_000, 20_000, 5),
    )


def test_merge_rewrites_only_shards_overlapping_new_keys(
    spark, empty_table, monkeypatch
):
    monkeypatch.setattr(shards, "SHARD_ROWS", 100)
    monkeypatch.setattr(keyed_table, "MAX_OPEN_CHANGES", 0)
    empty_table.upsert(make_keyed_df(spark, 0, 2_000, 2))
    [before] = empty_table.runs()
    empty_table.upsert(make_keyed_df(spark, 800, 1_000, version=1))
    [after] = empty_table.runs()
    overlapping = {shard for shard in before if shard.high >= 800 and shard.low < 1_000}
    assert set(before) - set(after) == overlapping and len(after) > len(
        before
    ) >= 3 * len(overlapping)
    unchanged_df = make_keyed_df(spark, 0, 2_000, 2).filter(
        "key NOT BETWEEN 800 AND 999"
    )
    assert_same_rows(
        empty_table.read(),
        unchanged_df.union(make_keyed_df(spark, 800, 1_000, version=1)),
    )


def test_lookup_reads_small_fraction_after_table_grows(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(shards, "SHARD_ROWS", 50_000)
    table.upsert(make_keyed_df(spark, 10, 1_000_000), one_per_key=True)

    def measure_fraction_read(df) -> float:
        keys_df = materialize(df.selectExpr("int(key) AS key"))
        expected = df.collect()
        n_bytes = measure_bytes_read(
            spark, lambda: assert_same_rows(table.read(matching=keys_df), expected)
        )
        return n_bytes / get_parquet_size(tmp_path)

    sparse_df = make_keyed_df(spark, 10, 1_000_000, 9_973)
    clustered_df = make_keyed_df(spark, 10, 30_000, 7)
    assert 0.01 < measure_fraction_read(sparse_df) < 0.08
    assert 0.01 < measure_fraction_read(clustered_df) < 0.08


def test_lookup_skips_pages_when_keys_exceed_pushdown_limit(
    spark, empty_table, tmp_path, monkeypatch
):
    monkeypatch.setattr(shards, "MAX_PUSHED_VALUES", 10)
    monkeypatch.setattr(shards, "ROWS_PER_SOUGHT_KEY", 1_000)
    empty_table.upsert(make_keyed_df(spark, 0, 600_000), one_per_key=True)
    expected_df = make_keyed_df(spark, 5, 600_000, 9_973)
    keys_df = materialize(expected_df.select("key"))
    n_bytes = measure_bytes_read(
        spark, lambda: assert_same_rows(empty_table.read(matching=keys_df), expected_df)
    )
    assert n_bytes < get_parquet_size(tmp_path) / 10


def test_scans_return_each_row_once_when_key_spans_dense_and_sparse_shards(
    spark, tmp_path, monkeypatch
):
    limits = {
        "SHARD_ROWS": 300,
        "PAGE_ROWS": 20,
        "MAX_PUSHED_VALUES": 4,
        "ROWS_PER_SOUGHT_KEY": 1,
    }
    for name, value in limits.items():
        monkeypatch.setattr(shards, name, value)
    df = spark.range(3_000).selectExpr("if(id % 3 = 0, 1000, id) AS key", "id AS part")
    store = shards.SortedRunStore(
        spark, str(tmp_path), "key bigint, part bigint", ["key", "part"]
    )
    runs = [store.write(df), store.write(df.filter("part % 50 = 0"))]
    keys = [*range(940, 1_001), *range(1_000, 3_100, 70), -1]
    keys_df = materialize(
        create_summary_table(spark, [(key,) for key in keys], "key bigint")
    )
    expected = [row for row in store.read(runs).collect() if row.key in keys]
    assert_same_rows(store.read(runs, keys_df), expected)
    monkeypatch.setattr(shards, "MAX_SOUGHT_KEYS", 5)
    assert_same_rows(store.read(runs, keys_df), expected)


@pytest.mark.parametrize("open_changes", [1, 8])
def test_changes_match_diff_between_snapshots(
    spark, empty_table, monkeypatch, open_changes
):
    monkeypatch.setattr(keyed_table, "MAX_OPEN_CHANGES", open_changes)
    rng, snapshots = random.Random(0), [{}]
    for _ in range(4):
        rows = [
            (key, rng.randrange(2), rng.choice(["a", None]))
            for key in rng.sample(range(40), 25)
        ]
        empty_table.upsert(create_summary_table(spark, rows, SCHEMA))
        snapshots.append(
            snapshots[-1]
            | {
                row[0]: row
                for row in rows
                if row[1] >= snapshots[-1].get(row[0], row)[1]
            }
        )
    for since, before in [(0, 1), (1, 3), (3, 4), (4, 4)]:
        old, new = snapshots[since], snapshots[before]
        actual = {
            row[:3]: row.previous
            for row in empty_table.changes(since, before).collect()
        }
        assert actual == {
            row: old.get(key) for key, row in new.items() if row != old.get(key)
        }


def test_compaction_avoids_read_shuffle_and_preserves_commit_numbers(
    spark, table, capsys
):
    table.upsert(create_summary_table(spark, [(1, 3, "stale"), (2, 6, "new")], SCHEMA))
    table.compact()
    table.read().explain()
    assert "Exchange" not in capsys.readouterr().out and table.next_number() == 2
    assert_same_rows(table.read(), [(1, 5, "a"), (2, 6, "new"), (3, 5, "d")])
    assert_same_rows(table.changes(1).select("key", "previous.value"), [(2, "c")])


def test_compaction_aborts_on_concurrent_upsert(spark, table, tmp_path, monkeypatch):
    table.upsert(create_summary_table(spark, [(2, 6, "new")], SCHEMA))
    writer = KeyedTable.found_at(spark, str(tmp_path))
    merge = table._merged
    concurrent_df = create_summary_table(spark, [(9, 1, "late")], SCHEMA)
    monkeypatch.setattr(
        table, "_merged", lambda runs: writer.upsert(concurrent_df) or merge(runs)
    )
    with pytest.raises(RuntimeError, match="changed meanwhile"):
        table.compact()
    assert_same_rows(
        table.read(), [(1, 5, "a"), (2, 6, "new"), (3, 5, "d"), (9, 1, "late")]
    )
