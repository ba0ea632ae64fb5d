"""A small edge-case dataset with ties, hot keys, duplicates and malformed rows.

All data here, including the corrupted CSV lines, is synthetic.
"""

import random
from datetime import datetime
from pathlib import Path

from couchvote.operators.strategies import STRATEGIES
from tests.helpers import write_table

NAN = float("nan")
GUEST_USER_ID = 1
USERS = [GUEST_USER_ID, *range(2, 36), -7, 2**62]
MOVIES = [*range(100, 128), -3, 2**61]
# Group ID to size. SILENT_GROUP's members have no ratings, and four users have no group.
GROUP_SIZES = {0: 15, 5: 10, 2**40: 5, 7: 2, -2: 1}
SILENT_GROUP, SILENT_USERS = 9, [900, 901]
TITLES = [
    'A "B", The (1999)',
    "back\\slash\\",
    " padded ",
    "Same",
    "Same",
    "same",
    "Caf\u00e9",
    "Cafe\u0301",
    "\U0001f3ac Take Two",
    "\uff21 wide",
    None,
    "",
    "#1 `dotted.name`",
]
GENRES = ["Drama|Comedy", "Drama|Drama", "", None, "|Horror||", " Drama", "Comedy"]

RATING_LINES = [
    "\ufeffuserId,movieId,rating,timestamp",
    "1,100,4.5,17",
    "1,100,4.5,17",
    '"2","101","3","18"\r',
    "3,102,0.50,",
    '3,102,005,""',
    "000000000000000004,999999999999999999,5.0,0",
    "userId,movieId,rating,timestamp",
    None,
    "",
    "\r",
    "1,100,4.5",
    "1,100,4.5,17,",
    "1,100,4.5,17\r\r",
    " 1,100,4.5,17",
    "12.0,100,4.5,17",
    "-1,100,4.5,17",
    "\u0661,100,4.5,17",
    "1234567890123456789,100,4.5,17",
    '1,"100,4.5,17',
    '1,1"00,4.5,17',
    '"1"2,100,4.5,17',
    *(
        f"1,100,{rating},17"
        for rating in ("5.5", "0", "4.", ".5", "1e0", "NaN", "4d", "")
    ),
    "1,100,4.5,soon",
    ",,,",
]
MOVIE_LINES = [
    "movieId,title,genres",
    '100,"A ""B"", The (1999)",Drama',
    "101,first try,Drama",
    '101,"second\\",',
    '500, spaced ,""\r',
    '501,"""",Comedy|Drama',
    '"502","""""",a\\b',
    "503,carriage\rreturn,null",
    "102,,Drama",
    '102,"",Drama',
    "103,too,many,fields",
    '104,"unclosed,Drama',
    '105,stray"quote,Drama',
    "#106,comment,Drama",
    None,
]
MAPPING_LINES = [
    "userId,groupId",
    *("2,5", "2,0", "3,77", '"600","5"\r', "600,5"),
    *("4,", "5,1,2", None),
]


def _make_vector(rng: random.Random) -> tuple[float, list[float]]:
    """Return a bias and factors in steps of 0.25, so estimates are exact and often tie or clip."""
    return rng.randint(-6, 6) / 4, [rng.randint(-3, 3) / 4 for _ in range(3)]


def _make_ratings(
    rng: random.Random, n: int, users: list[int], movies: list[int]
) -> list[tuple]:
    rating_values = [i / 2 for i in range(1, 11)] * 4 + [
        None,
        NAN,
        0.0,
        -1.0,
        5.5,
        99.0,
        3.25,
    ]
    timestamps = [None, 0, -1, 86_399, 86_400, 86_400, 1_700_000_000_000]
    rows = [
        (
            GUEST_USER_ID if rng.random() < 1 / 3 else rng.choice([*users, None]),
            rng.choice([*movies, None]),
            rng.choice(rating_values),
            rng.choice(timestamps),
        )
        for _ in range(n)
    ]
    return rows + rows[:20] + [(GUEST_USER_ID, MOVIES[0], 4.0, 5)] * (n // 10)


def _make_requests(rng: random.Random) -> list[tuple]:
    limits = [1, 3, 10, 10, 10, 5000, 2**31 - 1, 0, -1, None]
    user_lists = [
        None,
        [],
        [None],
        [3, 3, None, 2],
        [777],
        USERS,
        *(rng.sample(USERS, 4),) * 4,
    ]
    strategy_names = [*STRATEGIES, *STRATEGIES, None, "AVERAGE", "average "]
    requests = [
        ("member", None, rng.choice(user_lists), name) for name in strategy_names * 4
    ]
    requests += [("member", None, USERS[::-1], name) for name in STRATEGIES]
    requests += [
        ("group", group, None, None) for group in [*GROUP_SIZES, 404, None] * 3
    ]
    requests += [(None, 0, [2], "average")]
    rows = [
        (i, datetime(2024, 7, 1), *req, rng.choice(limits))
        for i, req in enumerate(requests)
    ]
    return rows + rng.sample(rows, 25)


def _make_csv_lines() -> list[tuple]:
    files = [
        ("ratings_a.csv", "ratings", RATING_LINES),
        ("ratings_b.csv", "ratings", ["9,109,2.0,1", "broken"]),
        ("ratings_c.csv", "ratings", RATING_LINES[:1]),
        ("movies.csv", "movies", MOVIE_LINES),
        ("mapping.csv", "mapping", MAPPING_LINES),
    ]
    rows = [
        (name, kind, *line)
        for name, kind, lines in files
        for line in enumerate(lines, 1)
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(20)
    memberships = [
        (group, i // 2) for group, size in GROUP_SIZES.items() for i in range(size)
    ]
    members = rng.sample(USERS[1:-6], len(USERS) - 7) + USERS[-2:]
    members.insert(20, GUEST_USER_ID)
    estimates = [i / 4 for i in range(2, 21)] + [3.0] * 6 + [None, NAN, 0.25, 7.0]
    predictions = [
        (user, movie, rating, rng.choice(estimates))
        for user, movie, rating, _ in _make_ratings(rng, 600, USERS, MOVIES)
        if user is not None and movie is not None
    ]
    updates = _make_ratings(rng, 240, [*USERS, 700, 701], [*MOVIES, 800])
    return {
        "ratings": _make_ratings(rng, 260, USERS, MOVIES[1:]),
        "rating_updates": [(*row, rng.choice([0, 2, 3])) for row in updates],
        "movies": [
            (movie, (TITLES + [f"Movie {movie}"] * 30)[i], GENRES[i % len(GENRES)])
            for i, movie in enumerate([*MOVIES[:-4], *MOVIES[-2:], 555])
        ],
        "user_groups": [
            (user, *entry) for user, entry in zip(members, memberships, strict=True)
        ]
        + [
            (user, SILENT_GROUP, position) for position, user in enumerate(SILENT_USERS)
        ],
        "member_predictions": predictions
        + predictions[:30]
        + [(GUEST_USER_ID, 101, 5.0, 5.0)] * 450,
        "csv_lines": _make_csv_lines(),
        "saved_models": [("member", 3.25, 3), ("group", 3.5, 3)],
        "user_factors": [(user, *_make_vector(rng)) for user in USERS if user % 9 != 4],
        "group_factors": [(group, *_make_vector(rng)) for group in (0, 2**40, -2, 404)],
        "movie_factors": [
            (movie, model_name, *_make_vector(rng))
            for model_name, excluded_remainder in (("member", 3), ("group", 5))
            for movie in MOVIES
            if movie % 11 != excluded_remainder
        ],
        "rec_requests": _make_requests(rng),
    }


def make_minimal_tables() -> dict[str, list[tuple]]:
    """Return tables with ratings for at most three movies, no model factors and no new input."""
    tables = make_edge_case_tables()
    reference_tables = {
        name: tables[name] for name in ("movies", "user_groups", "saved_models")
    }
    ratings = [row for row in tables["ratings"] if row[1] in MOVIES[:3]]
    return {name: [] for name in tables} | reference_tables | {"ratings": ratings}


def write_data_dir(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        write_table(folder, name, rows[::2], "even")
        write_table(folder, name, rows[1::2], "odd")
    return str(folder)
