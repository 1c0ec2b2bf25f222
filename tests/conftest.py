"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelkin.operators import (
    copies,
    correlation,
    crowds,
    joins,
    least_squares,
    link_blocks,
    movie_neighbours,
    popularity,
    scoring,
    set_join,
)
from reelkin.sources import keyed_table, shards
from tests import made_up

JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xms2g -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark():
    """Create a small local session tuned for many short queries."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset of about 70,000 ratings, enough to train models on."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[tuple]]:
    return made_up.generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables) -> str:
    """Return a directory of small edge-case tables with nulls, duplicates, ties and extreme values."""
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def side_by_side(spark):
    """Yield a helper that runs ``func(spark, *args)`` in a thread pool, as short queries leave cores idle."""

    def run_with_session(func, *args):
        return func(SparkSession.builder.getOrCreate(), *args)

    pool = ThreadPoolExecutor(4)
    yield partial(pool.submit, run_with_session)
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower all size thresholds so that small tables exercise the large-table code paths."""
    overrides = {
        joins: {
            "BROADCAST_BYTES": 0,
            "HOT_KEY_ROWS": 6,
            "TILE_ROWS": 3,
            "PROFILE_SHARE": 1.0,
        },
        copies: {"CHUNK_USERS": 3},
        correlation: {"PAGE_MOVIES": 3},
        crowds: {"MIN_CROWD": 2, "CHUNK_SETS": 7},
        set_join: {"RARE_MOVIE_SETS": 4},
        movie_neighbours: {"TILE_MOVIES": 25, "SHARD_LINKS": 300},
        scoring: {"BLOCK_VALUES": 100, "SHARD_QUERIES": 25},
        least_squares: {"PARTIAL_TOTALS": 2},
        link_blocks: {"PIECE_ROWS": 10, "BLOCK_LINKS": 64, "BAND_KEYS": 8},
        popularity: {"HEAD_BITS": 7},
        keyed_table: {"MAX_OPEN_CHANGES": 1},
        shards: {"SHARD_ROWS": 200, "MAX_PUSHED_VALUES": 3},
    }
    for module, constants in overrides.items():
        for name, value in constants.items():
            monkeypatch.setattr(module, name, value)
