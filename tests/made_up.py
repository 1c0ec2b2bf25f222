"""Small test tables. All rows, including the malformed CSV lines, are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelkin.defaults import DAY_SECONDS, WEEK_SECONDS

LONG = pa.int64()
TEXT = pa.string()
DOUBLE = pa.float64()
RATING_COLUMN_TYPES = {"user_id": LONG, "movie_id": LONG, "rating": DOUBLE, "ts": LONG}
TABLE_SCHEMAS = {
    "ratings": RATING_COLUMN_TYPES,
    "rating_lines": {"line_id": LONG, "file_name": TEXT, "raw_line": TEXT},
    "rating_feed": {
        "event_id": LONG,
        **RATING_COLUMN_TYPES,
        "event_kind": TEXT,
        "arrived_ts": LONG,
    },
    "user_pairs": {"user1": LONG, "user2": LONG, "cohort": TEXT},
    "served_lists": {
        "list_id": LONG,
        "user_id": LONG,
        "model_name": TEXT,
        "served_ts": LONG,
        "recs": pa.list_(pa.struct({"movie_id": LONG, "score": pa.float32()})),
    },
    "movie_tags": {"user_id": LONG, "movie_id": LONG, "tag_text": TEXT, "ts": LONG},
    "movies": {"movie_id": LONG, "title": TEXT, "genres": TEXT},
    "tag_relevance": {"movie_id": LONG, "tag_id": LONG, "relevance": DOUBLE},
}

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
GUEST_USER_ID = 7
MOVIES = [2**33, -4, 0, *range(1, 138)]
VALID_RATING_VALUES = [0.5, 2.0, 2.25, 3.0, 3.5, 4.0, 5.0]
INVALID_RATING_VALUES = [None, float("nan"), float("inf"), 0.0, -1.0, 5.5]
FEED_START = 1_700_006_400
HEADER = "userId,movieId,rating,timestamp"

EDGE_CASE_LINES = [
    *(
        "",
        ' "\r',
        ",,,",
        "5",
        "5,6",
        "5,6,4.0",
        "5,6,4.0,9,note",
        "5;6;4.0;9",
        '5,6,"3,5",9',
    ),
    *(
        HEADER + "\r",
        '"userId", movieId ,rating,timestamp',
        HEADER.lower(),
        HEADER + ",",
    ),
    *('"5"," 007 ","4.50","+9"\r', "-5,-0,5,-9", f"{LARGEST},{SMALLEST},0.5,{LARGEST}"),
    *(
        f"{LARGEST + 1},6,4.0,9",
        "5,１２,4.0,9",
        "5.0,6,4.0,9",
        "5,6 ,4.0,9",
        "5,\t6,4.0,9",
        "+,6,4,9",
    ),
    *(
        "5,6,NaN,9",
        "5,6,4.,9",
        "5,6,.5,9",
        "5,6,+4,9",
        "5,6,4e0,9",
        "5,6,5.01,9",
        "5,6,0.49,9",
    ),
    *("5,6,4.0,", "5,6,4.0,2019-03-07", "5,6,4.0,9.0", f"5,6,4.0,{SMALLEST - 1}"),
]


def write_table(path: Path, name: str, rows: list[tuple]) -> str:
    """Write rows to a single Parquet file using the schema of table `name`."""
    records = [dict(zip(TABLE_SCHEMAS[name], row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[name])), path)
    return str(path)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all tables to `data_dir`; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def sets_to_ratings(movie_sets: dict[int, object]) -> list[tuple]:
    """Expand per-user movie sets into one rating row per (user, movie) pair."""
    return [
        (user, movie, 3.0, 1) for user, movies in movie_sets.items() for movie in movies
    ]


def ratings_to_sets(ratings: list[tuple], min_movies: int = 5) -> dict[int, frozenset]:
    """Return the movie set of each user who rated at least `min_movies` distinct movies."""
    movie_sets = {}
    for user, movie, *_ in ratings:
        if user is not None and movie is not None:
            movie_sets.setdefault(user, set()).add(movie)
    return {
        user: frozenset(movies)
        for user, movies in movie_sets.items()
        if len(movies) >= min_movies
    }


def _random_movie_id(rng: random.Random) -> int:
    return MOVIES[int(len(MOVIES) * rng.random() ** 2.5)]


def _maybe_inject_null(rng: random.Random, row: tuple, columns: range) -> tuple:
    """Return the row, with a 6% chance of one of `columns` being set to null."""
    null_index = rng.choice(columns) if rng.random() < 0.06 else None
    return tuple(
        None if index == null_index else value for index, value in enumerate(row)
    )


def _random_rating(rng: random.Random) -> float | None:
    return rng.choice(
        INVALID_RATING_VALUES if rng.random() < 0.05 else VALID_RATING_VALUES
    )


def _generate_movie_sets(rng: random.Random) -> dict[int, set]:
    """Generate a guest set with every movie, random sets, exact and near duplicates, and an overlapping chain."""
    movie_sets = {GUEST_USER_ID: set(MOVIES), LARGEST: set(MOVIES[:120])}
    for user in [-3, 0, 2**40, *range(10, 45)]:
        movie_sets[user] = {
            _random_movie_id(rng)
            for _ in range(rng.choice([1, 4, 5, 6, 9, 16, 30, 60]))
        }
    movie_sets |= {user: set(MOVIES[:6]) for user in range(50, 63)}
    movie_sets |= {user: set(MOVIES[:7]) for user in (48, 64, 65)}
    movie_sets |= {user: set(MOVIES[100:104]) for user in (66, 67, 68)}
    movie_sets |= {
        user + 100: movie_sets[user] | {_random_movie_id(rng), _random_movie_id(rng)}
        for user in range(10, 25)
    }
    movie_sets |= {
        300 - step: set(MOVIES[60 + 2 * step : 66 + 2 * step]) for step in range(10)
    }
    return movie_sets


def _generate_history(rng: random.Random) -> list[tuple]:
    timestamps = [
        0,
        -1,
        LARGEST,
        4_102_444_799,
        4_102_444_800,
        *range(1_400_000_000, 1_700_000_000, 4_000_000),
    ]
    rows = [
        (
            user,
            movie,
            5.0 if user == 50 else _random_rating(rng),
            rng.choice(timestamps),
        )
        for user, movies in _generate_movie_sets(rng).items()
        for movie in sorted(movies)
    ]
    rows += [
        (
            GUEST_USER_ID,
            _random_movie_id(rng),
            _random_rating(rng),
            rng.choice(timestamps),
        )
        for _ in range(600)
    ]
    rows += [_maybe_inject_null(rng, row, range(4)) for row in rng.sample(rows, 400)]
    rows += [(400, 1, 4.0, 9)] * 7 + [(401, None, None, None)] * 5
    rows += [(402, movie, 4.0, movie) for movie in (1, 2, 3, 9_001, 9_002)]
    rng.shuffle(rows)
    return rows


def _generate_csv_lines(rng: random.Random, history: list[tuple]) -> list[tuple]:
    raw_lines = [
        ",".join("" if value is None else str(value) for value in row)
        for row in history
    ]
    raw_lines += EDGE_CASE_LINES * 2
    rng.shuffle(raw_lines)
    lines = [
        (3 * n, f"export_{n // 900}.csv", text)
        for n, text in enumerate([HEADER, *raw_lines])
    ]
    rng.shuffle(lines)
    return lines


def _generate_feed(
    rng: random.Random, history: list[tuple], users: list[int]
) -> list[tuple]:
    def random_timestamp() -> int:
        return FEED_START + rng.randrange(20) * DAY_SECONDS - rng.choice([0, 0, 1])

    user_pool = [*users[:25], *[GUEST_USER_ID] * 15, 500, 501, 502]
    event_kinds = ["rate"] * 12 + ["remove", "remove", "Rate", "skip"]
    actions = [
        _maybe_inject_null(
            rng,
            (
                rng.choice(user_pool),
                _random_movie_id(rng),
                _random_rating(rng),
                random_timestamp(),
                rng.choice(event_kinds),
            ),
            range(4),
        )
        for _ in range(600)
    ]
    for user, movie, _, ts in rng.sample(history, 60):
        actions.append(
            (user, movie, _random_rating(rng), ts, rng.choice(["rate", "remove"]))
        )
    actions += [
        (user, movie, 4.0, random_timestamp(), "rate")
        for user in (510, 511)
        for movie in MOVIES[:6]
    ]
    actions += [
        (user, MOVIES[104], 4.0, random_timestamp(), "rate") for user in (66, 67)
    ]
    actions += [
        (
            rng.choice(users),
            8_000 + n % 4,
            _random_rating(rng),
            random_timestamp(),
            "rate",
        )
        for n in range(30)
    ]
    actions.append((10, 1, 3.0, SMALLEST, "rate"))
    delays = [0, 5, 5, DAY_SECONDS, DAY_SECONDS + 1, -1]
    events = [
        (
            event_id,
            *action,
            min(max(action[3] or 0, FEED_START - 1), 2 * FEED_START)
            + rng.choice(delays),
        )
        for event_id, action in enumerate(actions, start=-5)
    ]
    events += rng.sample(events, 120)
    rng.shuffle(events)
    return events


def _generate_served_lists(rng: random.Random, users: list[int]) -> list[tuple]:
    def random_recommendation() -> dict | None:
        movie = rng.choice(
            [_random_movie_id(rng), _random_movie_id(rng), rng.randrange(9_000), None]
        )
        return (
            None
            if rng.random() < 0.03
            else {"movie_id": movie, "score": rng.choice([None, 0.5])}
        )

    served_lists = [(0, 999, "pilot", FEED_START, None)]
    for list_id in range(1, 140):
        length = rng.choice([None, 0, 3, 30, 100, 130])
        user = rng.choice([*users[:30], *[GUEST_USER_ID] * 8, 500, 501, None])
        served_ts = (
            FEED_START
            + rng.randrange(-1, 3) * WEEK_SECONDS
            + rng.choice([0, DAY_SECONDS])
        )
        recs = (
            None if length is None else [random_recommendation() for _ in range(length)]
        )
        served_lists.append(
            (list_id, user, rng.choice(["chart", "Personal", "étude"]), served_ts, recs)
        )
    return served_lists


def generate_edge_case_tables(seed: int = 5) -> dict[str, list[tuple]]:
    """Generate all eight tables, with about 2,500 ratings skewed so a guest account has over a third."""
    rng = random.Random(seed)
    history = _generate_history(rng)
    users = sorted(ratings_to_sets(history, min_movies=1))
    user_pool = [*users, *[GUEST_USER_ID] * 30, 999]
    cohorts = ["friend", "Friend", "referral", "club"]
    pairs = [
        _maybe_inject_null(
            rng, (*rng.choices(user_pool, k=2), rng.choice(cohorts)), range(3)
        )
        for _ in range(260)
    ]
    pairs += [(user2, user1, cohort) for user1, user2, cohort in pairs[:30]]
    pairs += [(50, 51, "household"), (51, 52, "pair of one")]
    tags = [
        "Slow Burn",
        " slow  burn ",
        "café",
        "café",
        "CAFÉ",
        "",
        "  ",
        "\tx",
        "🎬",
        "～",
        "z" * 3000,
    ]
    genres = [
        None,
        "",
        "Drama",
        "Drama|Drama",
        "drama|Heist",
        "|Fable|",
        "Heist|Road Trip|Drama",
        " Drama",
    ]
    relevances = [0.0, 0.0, 0.125, 0.25, 0.5, 0.5, 1.0, 1.5, -0.5, float("nan")]
    return {
        "ratings": history,
        "rating_lines": _generate_csv_lines(rng, history),
        "rating_feed": _generate_feed(rng, history, users),
        "user_pairs": pairs,
        "served_lists": _generate_served_lists(rng, users),
        "movie_tags": [
            _maybe_inject_null(
                rng,
                (
                    rng.choice(users),
                    _random_movie_id(rng),
                    rng.choice([*tags, *"abcdefgh"]),
                    1,
                ),
                range(4),
            )
            for _ in range(600)
        ],
        "movies": [
            (movie, f"Film {movie} ", rng.choice(genres))
            for movie in [*MOVIES[1:-9], 8_000]
        ],
        "tag_relevance": [
            (movie, tag, rng.choice(relevances))
            for movie in [*MOVIES[:70], *range(8_000, 8_004)]
            for tag in (-1, 2, 5, 2**35)
            if rng.random() < 0.9
        ],
    }
