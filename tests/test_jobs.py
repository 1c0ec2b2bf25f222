"""Test batch job outputs, reruns and resumption on real files, mostly through the CLI."""

import csv
import logging
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest

from reelkin.cli import COMMANDS, build_parser, main
from reelkin.jobs import ingest, twins, updates
from reelkin.plans import correlation, factors, loading, similarity, splits
from reelkin.sources.ratings_csv import read_lines, read_ordered_lines
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import table_path
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.made_up import GUEST_USER_ID, HEADER, write_table, write_tables


@pytest.fixture(scope="module")
def exports(tmp_path_factory, odd_tables) -> Path:
    """Write the edge-case rating lines to a directory of CSV files."""
    export_dir = tmp_path_factory.mktemp("exports")
    for _, name, text in sorted(odd_tables["rating_lines"]):
        with open(export_dir / name, "a", encoding="utf-8", newline="") as file:
            file.write(text + "\n")
    return export_dir


@pytest.fixture
def command(spark):
    return lambda *args: main([str(arg) for arg in args])


def get_mtimes(*paths: Path) -> list[int]:
    return [path.stat().st_mtime_ns for path in paths]


@pytest.mark.parametrize("name", [None, *COMMANDS])
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"] if name else ["--help"])
    assert "usage: reelkin" in capsys.readouterr().out


def test_lines_are_numbered_per_file_across_input_partitions(
    spark, exports, odd_tables
):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        lines = collect_rows(read_lines(spark, str(exports)))
        ordered_lines = collect_rows(
            materialize(read_ordered_lines(spark, str(exports))).orderBy("line_id")
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    source_lines = [line[1:] for line in sorted(odd_tables["rating_lines"])]
    lines_by_file = groupby(source_lines, key=lambda line: line[0])
    expected = [
        (n, *line)
        for _, file_lines in lines_by_file
        for n, line in enumerate(file_lines, start=1)
    ]
    assert_same_rows([(n, Path(name).name, text) for n, name, text in lines], expected)
    assert [(Path(name).name, text) for _, name, text in ordered_lines] == source_lines


def test_ingest_quarantines_bad_lines_and_rerun_overwrites_both_outputs(
    spark, command, exports, tmp_path
):
    # The malformed line is synthetic test data.
    (tmp_path / "small.csv").write_text(f"{HEADER}\n1,2,3.5,4\n1,x,3.5,4")
    for source in (exports, tmp_path / "small.csv"):
        command("ingest", source, tmp_path / "out")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/ratings"),
        [(2, 1, 2, 3.5, 4, f"file:{source}")],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").filter(
        "endswith(file_name, 'small.csv')"
    )
    assert_same_rows(
        quarantine_df.drop("file_name"),
        [(1, HEADER, "header"), (3, "1,x,3.5,4", "bad_id")],
    )


def test_merge_exports_is_idempotent_and_order_independent(
    spark, odd_dir, odd_tables, exports, tmp_path
):
    file_names = sorted(path.name for path in exports.iterdir())
    for name in [*reversed(file_names), file_names[1]]:
        lines = [line for line in odd_tables["rating_lines"] if line[1] == name]
        batch_path = write_table(tmp_path / f"{name}.parquet", "rating_lines", lines)
        from_parquet_df = ingest.merge_exports(spark, batch_path, f"{tmp_path}/a")
        from_csv_df = ingest.merge_exports(spark, str(exports / name), f"{tmp_path}/b")
    assert_matches_sql(from_parquet_df, loading.MERGE_CSV_EXPORTS_SQL, odd_dir)
    assert_same_rows(
        *(df.drop("line_id", "file_name") for df in (from_csv_df, from_parquet_df))
    )


def test_line_numbers_are_stable_across_loads_and_appended_rating_takes_precedence(
    spark, tmp_path
):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(
        f"{HEADER}\n" + "1,10,1.0,9\n" * 10 + "2,10,3.0,9\n"
    )
    (export_dir / "b.csv").write_text(f"{HEADER}\n1,10,2.0,5\n")

    def load(path: Path) -> list[tuple]:
        return sorted(
            collect_rows(
                ingest.merge_exports(spark, str(path), f"{tmp_path}/table").drop(
                    "file_name"
                )
            )
        )

    assert load(export_dir / "b.csv") == [(1, 10, 2.0, 5, 2)]
    assert (
        load(export_dir)
        == load(export_dir / "a.csv")
        == [(1, 10, 2.0, 5, 2), (2, 10, 3.0, 9, 12)]
    )
    with open(export_dir / "b.csv", "a") as file:
        file.write("1,10,5.0,4\n")
    assert load(export_dir / "b.csv")[0] == (1, 10, 5.0, 4, 3)


def test_parquet_import_accepts_both_naming_conventions_and_reports_missing_columns(
    spark, command, tmp_path
):
    export_df = spark.sql(
        "SELECT 9 AS timestamp, 4.5F AS rating, 8589934592 AS movieId, 1 AS userId"
    )
    export_df.union(export_df).write.parquet(f"{tmp_path}/delivery")
    history_path = write_table(
        tmp_path / "history.parquet", "ratings", [(1, 2**33, 4.5, 9), (1, 2, 7.0, 9)]
    )
    command("import-ratings", tmp_path / "out", tmp_path / "delivery", history_path)
    expected = [
        (origin, 1, 2**33, 4.5, 9) for origin in ("export", "export", "history")
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)
    for column in export_df.columns:
        export_df.drop(column).write.parquet(f"{tmp_path}/short", mode="overwrite")
        with pytest.raises(ValueError, match=f"no column .*{column}"):
            command("import-ratings", tmp_path / "out", tmp_path / "short")


def test_timestamp_ties_prefer_feed_over_history_then_later_event(spark, tmp_path):
    history = [
        (1, 1, 5.0, 100),
        (1, 2, 5.0, 101),
        (1, 3, 2.0, 100),
        (1, 3, 3.0, 100),
        (1, 4, 5.0, 100),
    ]
    events = [
        (1, 1.0, "rate"),
        (2, 1.0, "rate"),
        (4, None, "remove"),
        (5, 4.0, "rate"),
        (5, 2.0, "rate"),
    ]
    feed = [
        (n, 1, movie, rating, 100, kind, 100)
        for n, (movie, rating, kind) in enumerate(events)
    ]
    merged_df = loading.merge_rating_feed(
        spark, write_tables(tmp_path, ratings=history, rating_feed=feed)
    )
    expected = [
        (1, 1.0, "feed"),
        (2, 5.0, "history"),
        (3, 3.0, "history"),
        (5, 2.0, "feed"),
    ]
    assert_same_rows(merged_df.select("movie_id", "rating", "origin"), expected)


@pytest.fixture
def feed_parts(odd_tables, tmp_path) -> list[str]:
    """Write the edge-case feed as two batches and return their paths, replaying the first at the end."""
    feed = odd_tables["rating_feed"]
    first_path, second_path = (
        write_table(tmp_path / f"feed{n}.parquet", "rating_feed", feed[n::2])
        for n in (0, 1)
    )
    return [first_path, second_path, first_path]


def test_incremental_feed_merge_matches_full_merge(
    spark, odd_dir, feed_parts, tmp_path
):
    for feed_path in feed_parts:
        merged_df = updates.merge_feed(
            spark, table_path(odd_dir, "ratings"), feed_path, f"{tmp_path}/table"
        )
    assert_matches_sql(merged_df, loading.MERGE_RATING_FEED_SQL, odd_dir)


def test_incremental_split_refresh_matches_full_recompute(
    spark, odd_dir, odd_tables, feed_parts, tmp_path
):
    history_path = table_path(odd_dir, "ratings")
    for feed_path in feed_parts:
        changes_df = updates.refresh_split(
            spark, history_path, feed_path, f"{tmp_path}/table", f"{tmp_path}/changes"
        )
    assert_same_rows(changes_df.select("change_kind").distinct(), [("same",)])
    events = {
        event[0]: event[1:5]
        for event in odd_tables["rating_feed"]
        if event[5] == "rate"
    }
    combined_dir = write_tables(
        tmp_path / "all", ratings=[*odd_tables["ratings"], *events.values()]
    )
    stored_df = updates.read_refreshed_split(spark, f"{tmp_path}/table").filter(
        "split <> 'waiting'"
    )
    assert_matches_sql(
        stored_df.drop("source_file", "source_row"),
        splits.CHRONOLOGICAL_SPLIT_SQL,
        combined_dir,
    )


def test_replayed_feed_leaves_stored_sets_unchanged(spark, command, odd_dir, tmp_path):
    input_paths = (table_path(odd_dir, name) for name in ("ratings", "rating_feed"))
    update_args = (
        "update-twins",
        *input_paths,
        tmp_path / "sets",
        tmp_path / "changes",
    )
    command(*update_args)
    assert not spark.read.parquet(f"{tmp_path}/changes").isEmpty()
    files_before = sorted((tmp_path / "sets").rglob("*"))
    command(*update_args)
    assert spark.read.parquet(f"{tmp_path}/changes").isEmpty()
    assert sorted((tmp_path / "sets").rglob("*")) == files_before


def test_each_split_partition_is_readable_even_if_empty_after_rerun(
    spark, command, exports, odd_dir, tmp_path
):
    def count_split_rows() -> list[int]:
        partition_dirs = (
            f"{tmp_path}/splits/split={name}"
            for name in ("train", "validation", "test")
        )
        return [
            spark.read.parquet(partition_dir).count()
            for partition_dir in partition_dirs
        ]

    command("split", exports, tmp_path / "splits")
    stored_df = spark.read.parquet(f"{tmp_path}/splits").drop("line_id")
    assert_matches_sql(
        stored_df,
        f"SELECT * EXCLUDE (line_id) FROM ({splits.SPLIT_RATINGS_SQL})",
        odd_dir,
    )
    n_train, _, n_users = count_split_rows()
    assert (tmp_path / "splits/_report.txt").read_text().splitlines() == [
        f"Users processed: {n_users}",
        f"Rows: train {n_train}, validation {n_users}, test {n_users}",
    ]
    (tmp_path / "none.csv").write_text(HEADER)
    command("split", tmp_path / "none.csv", tmp_path / "splits")
    assert count_split_rows() == [0, 0, 0]


def test_published_twin_list_and_report_match_query_results(spark, odd_dir):
    twins_df = similarity.find_user_twins(spark, odd_dir).drop("pos")
    assert_same_rows(similarity.published_twin_list(spark, odd_dir), twins_df)
    summary = correlation.validate_twin_correlation(spark, odd_dir).first()
    lines = [
        f"Average correlation for top 100 similar pairs: {summary.twin_mean_r:.4f}",
        f"Average correlation for 100 random pairs: {summary.random_mean_r:.4f}",
    ]
    expected = [(name, line) for name in twins.REPORT_FILES for line in lines]
    assert_same_rows(correlation.twin_correlation_report(spark, odd_dir), expected)


def test_validate_twins_samples_from_twin_pool_and_handles_null_cohort_means(
    spark, exports, tmp_path
):
    (tmp_path / "pairs.csv").write_text(
        "user1,user2,jaccard\n900,901,1.0\n902,901,0.5\n"
    )
    pairs_df = twins.validate_twins(
        spark, f"{tmp_path}/pairs.csv", str(exports), str(tmp_path), pool="twins"
    )
    assert twins.summarize_cohorts(pairs_df).first() == (
        2,
        0,
        None,
        3,
        0,
        None,
        ["900:901", "900:902", "901:902"],
    )
    assert (tmp_path / "validation_stats.txt").read_text().splitlines() == [
        "No valid twin correlations computed.",
        "No valid random correlations computed.",
    ]


def test_model_trained_on_chronological_split_serves_new_users(
    spark, command, odd_dir, tmp_path
):
    command("split-by-time", table_path(odd_dir, "ratings"), tmp_path / "splits")
    command("train-als", tmp_path / "splits", tmp_path / "model", "--rank", 3)
    command(
        "recommend-new",
        tmp_path / "model",
        table_path(odd_dir, "rating_feed"),
        tmp_path / "lists",
    )
    recs_by_user = dict(
        collect_rows(spark.read.parquet(f"{tmp_path}/lists").drop("scores"))
    )
    assert GUEST_USER_ID not in recs_by_user
    assert len(recs_by_user[510]) == len(set(recs_by_user[511])) == 100


def test_tuning_without_users_selects_first_grid_point_with_null_metrics(
    spark, empty_dir
):
    grid = [(rank, reg) for rank in (10, 20, 50) for reg in (0.01, 0.05, 0.1)]
    expected = [
        (n, *params, 0, 0, None, n == 1, *[None] * 5)
        for n, params in enumerate(grid, start=1)
    ]
    assert_same_rows(factors.als_tune_and_evaluate(spark, empty_dir), expected)


def test_query_runs_from_cli(spark, command, odd_dir, tmp_path):
    command("query", "latest_ratings", odd_dir, "--output", tmp_path)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), loading.LATEST_RATINGS_SQL, odd_dir
    )
    with pytest.raises(SystemExit, match="latest_ratings"):
        command("query", "latest", odd_dir)
