"""Tests for using tables maintained by merge and streaming jobs as input to downstream jobs."""

import logging

import pytest

from reelkin.cli import main
from reelkin.jobs.ingest import merge_exports
from reelkin.jobs.updates import merge_feed
from reelkin.sources.artifacts import read_pairs_csv
from reelkin.sources.rating_source import open_ratings
from reelkin.streaming.charts import DailyTrending
from reelkin.streaming.users import RecentHistories, UserSets
from tests.comparison import assert_same_rows
from tests.feeding import MicroBatchRunner, make_rating_event
from tests.made_up import write_table


def write_export(path, rows: list[tuple]) -> str:
    path.write_text(
        "\n".join(
            ["userId,movieId,rating,timestamp", *(",".join(map(str, r)) for r in rows)]
        )
    )
    return str(path)


def make_user_ratings(user_id: int, movie_ids) -> list[tuple]:
    return [
        (user_id, movie_id, 1.0 + movie_id % 4, 100 + movie_id // 2)
        for movie_id in movie_ids
    ]


def test_split_of_merged_exports_matches_split_of_latest_ratings(spark, tmp_path):
    first = make_user_ratings(1, range(8)) + make_user_ratings(2, range(4))
    second = [(1, 0, 5.0, 900), (2, 9, 2.0, 50)]
    for name, rows in (("a.csv", first), ("b.csv", second)):
        main(
            ["merge-exports", write_export(tmp_path / name, rows), f"{tmp_path}/merged"]
        )
    write_table(tmp_path / "plain.parquet", "ratings", first[1:] + second)

    def run_split(source: str):
        main(["split", f"{tmp_path}/{source}", f"{tmp_path}/split-{source}"])
        return spark.read.parquet(f"{tmp_path}/split-{source}")

    merged_df = run_split("merged")
    assert_same_rows(merged_df, run_split("plain.parquet").select(merged_df.columns))
    assert_same_rows(
        merged_df.filter("split = 'test'").select("user_id", "movie_id"),
        [(1, 0), (2, 3)],
    )


def test_twin_study_picks_up_new_load_in_merged_table(spark, tmp_path):
    loads = {
        "a.csv": make_user_ratings(1, range(6)) + make_user_ratings(2, range(6)),
        "b.csv": make_user_ratings(3, range(6)),
    }
    for (name, rows), pairs in zip(loads.items(), ([(1, 2)], [(1, 2), (1, 3), (2, 3)])):
        main(
            ["merge-exports", write_export(tmp_path / name, rows), f"{tmp_path}/merged"]
        )
        main(["twin-study", f"{tmp_path}/merged", f"{tmp_path}/study"])
        assert_same_rows(
            read_pairs_csv(spark, f"{tmp_path}/study/top_pairs.csv"),
            [(*p, 1.0) for p in pairs],
        )


def test_deleted_rating_is_excluded_from_ratings_and_ids(spark, tmp_path):
    history_path = write_table(
        tmp_path / "history.parquet", "ratings", [(1, 1, 4.0, 10), (1, 2, 4.0, 10)]
    )
    events = [(1, 1, 1, None, 20, "remove", 20), make_rating_event(2, 1, 3, 20)]
    merge_feed(
        spark,
        history_path,
        write_table(tmp_path / "feed.parquet", "rating_feed", events),
        f"{tmp_path}/t",
    )
    source = open_ratings(spark, f"{tmp_path}/t")
    assert_same_rows(source.ratings, [(1, 2, 4.0, 10), (1, 3, 3.0, 20)])
    assert_same_rows(source.ids.select("movie_id"), [(2,), (3,)])


def test_merge_rejects_load_with_different_precedence(spark, tmp_path):
    merge_exports(
        spark, write_export(tmp_path / "a.csv", [(1, 1, 4.0, 10)]), f"{tmp_path}/merged"
    )
    lines_path = write_table(
        tmp_path / "lines.parquet", "rating_lines", [(7, "0.csv", "1,1,2.0,10")]
    )
    with pytest.raises(ValueError, match="was begun with precedence"):
        merge_exports(spark, lines_path, f"{tmp_path}/merged")


def test_export_logs_offset_for_next_incremental_export(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "reelkin")
    table_path = f"{tmp_path}/merged"
    output_path = f"{tmp_path}/output"
    main(
        [
            "merge-exports",
            write_export(tmp_path / "a.csv", [(1, 1, 4.0, 10), (1, 2, 3.0, 10)]),
            table_path,
        ]
    )
    main(["export-table", table_path, output_path])
    assert spark.read.parquet(output_path).count() == 2 and "--since 1." in caplog.text
    main(
        [
            "merge-exports",
            write_export(tmp_path / "b.csv", [(1, 2, 5.0, 20), (2, 2, 1.0, 20)]),
            table_path,
        ]
    )
    main(["merge-exports", f"{tmp_path}/a.csv", table_path])
    main(["export-table", table_path, output_path, "--since", "1"])
    changes_df = spark.read.parquet(output_path).selectExpr(
        "user_id", "rating", "previous.rating AS earlier"
    )
    assert_same_rows(changes_df, [(1, 5.0, 3.0), (2, 1.0, None)])
    with pytest.raises(FileNotFoundError, match="keeps a table"):
        main(["export-table", f"{tmp_path}/a.csv", output_path])


def test_find_twins_reads_user_sets_from_stream_resumed_after_compaction(
    spark, tmp_path
):
    runner = MicroBatchRunner(spark, tmp_path, UserSets)
    sets_path = f"{tmp_path}/job/sets"
    runner.deliver(make_user_ratings(1, range(5)) + make_user_ratings(2, range(3)))
    runner.deliver(make_user_ratings(1, [5]))
    main(["compact-table", sets_path])
    assert len(runner.job.sets.runs()) == 1
    runner.deliver(make_user_ratings(2, range(3, 6)))
    main(["find-twins", sets_path, f"{tmp_path}/signatures", f"{tmp_path}/pairs.csv"])
    assert_same_rows(read_pairs_csv(spark, f"{tmp_path}/pairs.csv"), [(1, 2, 1.0)])


def test_stream_resumes_only_with_same_job_type_and_config(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, RecentHistories, k=2)
    runner.deliver([make_rating_event(n, 1, n, n) for n in (1, 2, 3)])
    original_job = runner.job
    for job_type, k, expected_error in [
        (RecentHistories, 3, "k 2, not 3"),
        (DailyTrending, 2, "job Recent"),
    ]:
        runner.job = job_type(spark, original_job.path, k)
        with pytest.raises(ValueError, match=expected_error):
            runner.deliver([make_rating_event(4, 1, 4, 4)])
    runner.job = original_job
    runner.deliver([make_rating_event(5, 1, 5, 5)])
    assert_same_rows(original_job.result().select("pos", "movie_id"), [(1, 5), (2, 4)])
