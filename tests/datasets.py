"""Small synthetic datasets that exercise the edge cases of every query."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

WEDNESDAY_NOON = datetime(2020, 1, 1, 12)

EDGE_CASE_MOVIES = [
    (-7, "a, The, The", 1999, "Drama"),
    (0, "Up, Then Down", 2022, "Drama|Drama"),
    (2**40, None, 1950, ""),
    (2**40 + 1, "Line\u2028break, The", 1987, "Drama|"),
    (101, "", None, "Farce|Drama"),
    (102, "Same", 2023, "Drama|Farce"),
    (103, "Same", 2030, " drama"),
    (104, ' "Θάλασσα" ', 2001, None),
    (105, "Never rated", 1921, "Drama"),
]


def write_tables(
    folder: Path, schemas: dict[str, str] = SCHEMAS, **tables: list[tuple]
) -> str:
    """Write one Parquet file per schema. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in schemas.items():
        schema = pa.schema(
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def awkward() -> dict[str, list[tuple]]:
    """Build a skewed dataset with hot movie and user keys, nulls, ties, and extreme ids and timestamps."""
    rng = random.Random(11)
    genres = ["Drama"] * 5 + ["Farce", "Farce|Épopée|Heist"]
    generated_movies = [
        (200 + 3 * n, f"Film {n}", rng.randint(2010, 2022), rng.choice(genres))
        for n in range(150)
    ]
    movies = EDGE_CASE_MOVIES + generated_movies
    movie_ids = [movie[0] for movie in movies if movie[1] != "Never rated"] + [
        900_001,
        900_002,
    ]
    users = [-3, 2**45, *range(1, 1100)]

    pairs = {(user, -7) for user in users} | {(2**45, movie) for movie in movie_ids}
    pairs |= {(-3, movie) for movie in movie_ids[:-8]} | {
        (1, movie) for movie in movie_ids[:-20]
    }
    pairs |= {
        (rng.choice(users[:400]), movie_ids[int(rng.random() ** 3 * len(movie_ids))])
        for _ in range(2500)
    }

    def generate_rating() -> float | None:
        return (
            None
            if rng.random() < 0.02
            else rng.choice([1, 4, 5, 6, 6, 7, 8, 8, 9, 10, 10]) / 2
        )

    def generate_timestamp() -> datetime | None:
        edge_timestamps = [
            None,
            WEDNESDAY_NOON,
            WEDNESDAY_NOON - timedelta(seconds=1),
            datetime(2019, 9, 29, 2, 30),
        ]
        week = rng.choice([*range(30), *range(45, 60)])
        regular_timestamp = WEDNESDAY_NOON + timedelta(
            weeks=week, hours=rng.randint(0, 99)
        )
        return rng.choice(edge_timestamps) if rng.random() < 0.05 else regular_timestamp

    ratings = [
        (user, movie, generate_rating(), generate_timestamp())
        for user, movie in sorted(pairs)
    ]

    events = []
    for event_id in range(400):
        user, movie, _, rated_at = rng.choice(ratings[:300])
        event = [
            event_id,
            user,
            movie,
            generate_rating(),
            rng.choice([rated_at, WEDNESDAY_NOON, generate_timestamp()]),
        ]
        column_index, value = rng.choice(
            [
                (1, None),
                (1, 5000),
                (2, None),
                (2, 105),
                (2, 777_777),
                (3, 5.5),
                (3, 0.0),
            ]
        )
        if rng.random() < 0.2:
            event[column_index] = value
        events += [
            (*event, datetime(2022, 7, 1) + timedelta(hours=rng.randint(0, 2000)))
        ] * rng.choice([1, 1, 1, 3])

    timestamps = [
        None,
        datetime(1969, 12, 30),
        WEDNESDAY_NOON,
        datetime(2020, 9, 13),
        datetime(2040, 1, 1),
    ]
    cases = [
        (user, movie, ts)
        for user in (None, 1, 5000)
        for movie in (None, -7, 101, 104, 105, 9)
        for ts in timestamps
    ]
    requests = [
        (request_id, *case) for request_id, case in enumerate(cases + cases[:3])
    ]
    return {
        "ratings": ratings,
        "movies": movies,
        "rating_feed": events,
        "score_requests": requests,
    }


def uniform() -> dict[str, list[tuple]]:
    """Build a dataset where every user-movie pair has the same rating and timestamp, so everything ties."""
    return {
        "ratings": [
            (user, movie, 3.5, datetime(1969, 12, 30))
            for user in range(12)
            for movie in range(7)
        ],
        "movies": [(movie, "Same", 2000, "Drama") for movie in range(7)],
        "score_requests": [(1, 1, 1, WEDNESDAY_NOON)],
    }


def lone_rating() -> dict[str, list[tuple]]:
    """Build a dataset with a single non-null rating, too few for a holdout, train or test split."""
    return {
        "ratings": [(1, -7, 4.0, None), (2, -7, None, WEDNESDAY_NOON)],
        "movies": EDGE_CASE_MOVIES,
        "rating_feed": [(1, 1, -7, 4.0, WEDNESDAY_NOON, WEDNESDAY_NOON)],
        "score_requests": [(1, 1, -7, WEDNESDAY_NOON)],
    }


DATASETS = {
    "awkward": awkward,
    "uniform": uniform,
    "lone_rating": lone_rating,
    "empty": dict,
}
