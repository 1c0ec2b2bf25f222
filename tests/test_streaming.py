"""Tests that streaming jobs produce the same results regardless of batching, failures and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from reelkin.cli import main
from reelkin.plans import streams
from reelkin.sources.commits import CommitLog
from reelkin.sources.tables import table_path
from reelkin.streaming.charts import DailyTrending, TopMovies
from reelkin.streaming.landing import FeedLanding
from reelkin.streaming.list_hits import ListHits
from reelkin.streaming.runner import read_stream, replay
from reelkin.streaming.users import RecentHistories, TwinMatches, UserSets
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.made_up import sets_to_ratings, ratings_to_sets, write_table, write_tables

SQL_BY_JOB = {
    FeedLanding: streams.STREAM_INGEST_FEED_SQL,
    TopMovies: streams.STREAM_TOP_MOVIES_SQL,
    DailyTrending: streams.STREAM_DAILY_TRENDING_SQL,
    UserSets: streams.STREAM_USER_MOVIE_SETS_SQL,
    RecentHistories: streams.STREAM_RECENT_HISTORY_SQL,
    ListHits: streams.STREAM_LIST_HITS_SQL,
}


@pytest.mark.parametrize("job_type", SQL_BY_JOB)
def test_output_is_exactly_once_after_mid_batch_failure(
    spark, odd_dir, odd_tables, tmp_path, job_type
):
    def write_inputs(part: int) -> None:
        for name in job_type.inputs:
            write_table(
                tmp_path / name / f"{part}.parquet", name, odd_tables[name][part::2]
            )

    def run_job():
        input_streams = (
            read_stream(spark, str(tmp_path / name), name) for name in job_type.inputs
        )
        return job_type(spark, str(tmp_path / "job")).catch_up(*input_streams)

    def commit_then_fail(*args, commit=CommitLog.commit):
        commit(*args)
        raise RuntimeError("stopped after the first write")

    write_inputs(1)
    run_job()
    write_inputs(0)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(CommitLog, "commit", commit_then_fail)
        run_job()
    assert_matches_sql(run_job().drop("arrived_ts"), SQL_BY_JOB[job_type], odd_dir)


def test_list_hit_window_includes_serve_time_and_excludes_one_week_later(
    spark, tmp_path
):
    served_ts, week_seconds = 1_000_000, 604_800
    lists = [
        (
            1,
            5,
            "chart",
            served_ts,
            [{"movie_id": movie, "score": 1.0} for movie in (10, 11, 12, 13)],
        )
    ]
    delays = {10: -1, 11: week_seconds, 12: week_seconds - 1, 13: 0}
    feed = [
        (movie, 5, movie, 3.0, served_ts + delay, "rate", 1)
        for movie, delay in delays.items()
    ]
    data_dir = write_tables(tmp_path, served_lists=lists, rating_feed=feed)
    assert_same_rows(
        streams.stream_list_hits(spark, data_dir), [(1, "chart", 2, 3, served_ts)]
    )


def test_similar_user_recall_is_at_least_90_percent_for_new_users(spark, tmp_path):
    existing_sets = {user: range(100 * user, 100 * user + 17) for user in range(80)}
    new_sets = {
        1_000 + user: [*movies[3:], -1, -2, -3]
        for user, movies in existing_sets.items()
    }
    feed = [
        (i, *user_movie, 3.0, 1, "rate", 1)
        for i, (*user_movie, _, _) in enumerate(sets_to_ratings(new_sets))
    ]
    data_dir = write_tables(
        tmp_path, ratings=sets_to_ratings(existing_sets), rating_feed=feed
    )
    matches = collect_rows(streams.stream_twin_matches(spark, data_dir))
    assert (
        sum(match == (match[0], 17, match[0] - 1_000, 0.7) for match in matches)
        >= 0.9 * 80
    )


def test_replay_runs_multiple_batches_and_quarantines_invalid_events(
    spark, odd_dir, tmp_path
):
    job = FeedLanding(spark, str(tmp_path))
    original_conf = spark.conf.getAll
    job.catch_up(replay(spark, odd_dir, "rating_feed"), state_partitions=2)
    assert spark.conf.getAll == original_conf
    assert sorted(
        path.name for path in (tmp_path / "checkpoint/state/0").glob("[0-9]")
    ) == ["0", "1"]
    assert job.events.numbers() == [0, 1, 2]
    assert_same_rows(job.quarantine.read().select("status").distinct(), [("invalid",)])
    assert_same_rows(
        job.events.read().select("status").distinct(), [("ok",), ("early",), ("late",)]
    )


def test_new_users_match_most_similar_existing_user(spark, odd_dir, odd_tables):
    existing_sets = ratings_to_sets(odd_tables["ratings"])
    existing_ids = {row[0] for row in odd_tables["ratings"]}
    events = [
        e[1:3]
        for e in odd_tables["rating_feed"]
        if e[5] == "rate" and e[1] not in existing_ids
    ]
    expected = []
    for user, movies in ratings_to_sets(events).items():
        jaccard, negated_id = max(
            (len(movies & other) / len(movies | other), -other_id)
            for other_id, other in existing_sets.items()
        )
        expected.append(
            (
                user,
                len(movies),
                *((-negated_id, jaccard) if jaccard >= 0.5 else (None, None)),
            )
        )
    assert (510, 6, 50, 1.0) in expected
    assert_same_rows(streams.stream_twin_matches(spark, odd_dir), expected)


def test_match_is_cleared_when_similarity_drops_below_threshold(
    spark, odd_dir, odd_tables, tmp_path
):
    def process_ratings(part: int, movies) -> list[tuple]:
        events = [
            (100 * part + i, 600, movie, None, None, "rate", 1)
            for i, movie in enumerate(movies)
        ]
        write_table(tmp_path / f"inbox/{part}.parquet", "rating_feed", events)
        dirs = [f"{tmp_path}/job", f"{tmp_path}/inbox"]
        main(
            [
                "stream",
                "twin-matches",
                *dirs,
                "--history",
                table_path(odd_dir, "ratings"),
            ]
        )
        return collect_rows(TwinMatches(spark, dirs[0]).result())

    assert process_ratings(0, ratings_to_sets(odd_tables["ratings"])[64]) == [
        (600, 7, 48, 1.0)
    ]
    assert process_ratings(1, range(7_000, 7_008)) == [(600, 15, None, None)]
