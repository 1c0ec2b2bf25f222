"""Test that each micro-batch of a keyed stream reads only the stored state for its own keys."""

import random

import pytest

from reelkin.functions.keyed_state import Highest
from reelkin.plans import streams
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import table_path
from reelkin.streaming.charts import TopMovies
from reelkin.streaming.list_hits import ListHits
from reelkin.streaming.users import RecentHistories, TwinMatches, UserSets
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.costs import measure_bytes_read, get_parquet_size
from tests.feeding import MicroBatchRunner, make_rating_event
from tests.made_up import GUEST_USER_ID, write_tables


def test_micro_batch_reads_only_sets_for_its_users(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, UserSets)
    rng = random.Random(0)
    sets = {user: rng.sample(range(2**40), 5) for user in range(60_000)}
    runner.deliver(
        [(user, movie, 3.0, 1) for user, movies in sets.items() for movie in movies]
    )
    bytes_read = runner.deliver([(user, -1, 3.0, 1) for user in range(0, 60_000, 60)])
    runner.assert_touched_only(1_000, of=60_000)
    assert bytes_read < get_parquet_size(tmp_path / "job/sets") / 10
    expected_sets = {
        user: sorted(movies + [-1] * (user % 60 == 0)) for user, movies in sets.items()
    }
    assert_same_rows(
        runner.job.result(),
        [(user, len(movies), movies) for user, movies in expected_sets.items()],
    )


def test_late_event_is_inserted_into_bounded_history_in_event_time_order(
    spark, tmp_path
):
    runner = MicroBatchRunner(spark, tmp_path, RecentHistories, k=3)
    runner.deliver(
        [
            make_rating_event(100 * user + ts, user, ts, ts)
            for user in range(300)
            for ts in (10, 20, 30, 40)
        ]
    )
    late = make_rating_event(-1, 1, 99, 25)
    too_old = make_rating_event(-2, 2, 99, 15)
    redelivered = make_rating_event(330, 3, 30, 30)
    runner.deliver(
        [late, late, too_old, redelivered, make_rating_event(110, 1, 10, 10)]
    )
    runner.assert_touched_only(1, of=300)
    assert [shard.n_rows for shard in runner.job.histories.runs()[-1]] == [1]
    ts_by_user = {1: (40, 30, 25), 2: (40, 30, 20), 3: (40, 30, 20)}
    expected = [
        (user, pos, ts)
        for user, timestamps in ts_by_user.items()
        for pos, ts in enumerate(timestamps, 1)
    ]
    histories_df = runner.job.result().filter("user_id IN (1, 2, 3)")
    assert_same_rows(histories_df.select("user_id", "pos", "ts"), expected)


def test_updated_and_deleted_ratings_are_retracted(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, TopMovies)
    runner.deliver([make_rating_event(user, user, 5, 100, 4.0) for user in range(200)])
    updated = make_rating_event(200, 1, 5, 101, 1.0)
    stale = make_rating_event(201, 2, 5, 99, 1.0)
    runner.deliver([updated, stale, (202, 3, 5, None, 100, "remove", 1)])
    runner.assert_touched_only(2, of=200)
    assert_same_rows(runner.job.result(), [(5, 199, (198 * 4 + 1) / 199, 1)])
    runner.deliver(
        [
            updated,
            make_rating_event(3, 3, 5, 100, 4.0),
            make_rating_event(203, 1, 5, 101, 4.0),
        ]
    )
    assert_same_rows(runner.job.result(), [(5, 199, 4.0, 1)])


def test_map_side_pruning_emits_only_top_k_per_hot_key(spark):
    table = (
        spark.range(50_000).selectExpr("id % 2 AS user_id", "id div 4 AS ts").toArrow()
    )
    pruned_batches = Highest(n_keys=1, n_values=1, n_grouped=0, k=3).thin_out(
        iter(table.to_batches(10_000))
    )
    latest_ts_bytes = b"".join(
        ts.to_bytes(8, "little") for ts in (12_499, 12_498, 12_497)
    )
    assert [row for batch in pruned_batches for row in collect_rows(batch)] == [
        (1, latest_ts_bytes),
        (0, latest_ts_bytes),
    ]


@pytest.mark.parametrize(
    "query", [streams.stream_top_movies, streams.stream_recent_history]
)
def test_extreme_values_preserve_sort_order_for_hot_key(spark, tmp_path, query):
    rng = random.Random(0)
    extremes = [-(2**63), -1, 0, 2**53, 2**53 + 1, 2**63 - 1]
    users = [GUEST_USER_ID, GUEST_USER_ID, 2**63 - 1, 2**63 - 2]
    events = [
        make_rating_event(
            n, rng.choice(users), *rng.choices(extremes, k=2), 0.5 + n % 9 / 2
        )
        for n in range(900)
    ]
    session = spark.newSession()
    data_dir = write_tables(tmp_path, rating_feed=events)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    assert_matches_sql(
        query(session, data_dir),
        getattr(streams, f"{query.__name__.upper()}_SQL"),
        data_dir,
    )


def test_matching_new_user_reads_small_fraction_of_existing_users(spark, tmp_path):
    history_df = spark.range(30_000 * 6).selectExpr(
        "id div 6 AS user_id", "xxhash64(id) AS movie_id"
    )
    history_df.write.parquet(table_path(tmp_path, "ratings"))
    runner = MicroBatchRunner(spark, tmp_path, TwinMatches)
    runner.job.index_history(spark.read.parquet(table_path(tmp_path, "ratings")))
    movies = [movie for _, movie in history_df.filter("user_id = 12345").collect()]
    bytes_read = runner.deliver(
        [
            make_rating_event(movie ^ user, user, movie, 1)
            for movie in movies
            for user in (-1, 7)
        ]
    )
    assert_same_rows(runner.job.result(), [(-1, 6, 12_345, 1.0)])
    assert bytes_read < get_parquet_size(tmp_path / "job/established") / 10


def test_small_rating_batch_reads_small_fraction_of_served_list_state(spark, tmp_path):
    job = ListHits(spark, str(tmp_path))
    users_df = spark.range(30_000).selectExpr("id AS user_id", "9L AS ts")
    recs_expr = "transform(sequence(1, 20), n -> named_struct('movie_id', xxhash64(user_id, n), 'score', 1F))"
    served_lists_df = users_df.selectExpr(
        "user_id",
        "user_id AS list_id",
        "'a' AS model_name",
        "ts AS served_ts",
        f"{recs_expr} AS recs",
    )
    events_df = users_df.selectExpr(
        "*",
        "user_id AS event_id",
        "xxhash64(user_id, 3) AS movie_id",
        "4D AS rating",
        "'rate' AS event_kind",
    )
    job.apply(materialize(job.prepare(served_lists_df, events_df.limit(0))), 0)
    batch_df = materialize(
        job.prepare(served_lists_df.limit(0), events_df.filter("user_id % 10000 = 7"))
    )
    assert (
        measure_bytes_read(spark, lambda: job.apply(batch_df, 1))
        < get_parquet_size(tmp_path) / 5
    )
    assert_same_rows(
        job.result().filter("n_hits > 0"),
        [(n, "a", 1, 3, 9) for n in (7, 10_007, 20_007)],
    )
