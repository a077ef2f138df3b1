"""Small edge-case tables, each skewed so that one hot key holds about a third of the rows.

All data, including the corrupt text, is synthetic.
"""

import json
import math
from random import Random

from filmyard.plans.page_keys import ALIASES
from tests.building import (
    make_film_id,
    make_catalogue_row,
    make_page_row,
    make_rating_row,
)

N_FILMS = 90
DELIVERIES = (-1, 2, 7)

AMOUNTS = [
    "$21.5 million",
    "$ 7 Million",
    "$4.5 millon",
    "$1.250 billion",
    "$3\xa0million",
    "$1,234,567",
    "$1,234.56",
    ["$8 million", "[2]"],
    "$10–12 million",
    "$10—$12 million",
    "$0 million",
    "$3 million (re-release)",
    "$5 million (1990–1991)",
    "$1-\n$2 million",
    "$1\r-2 million",
    "$20[1] million",
    "HK$3 million",
    "£3 million",
    "about €2 or US$3 million",
    "$950",
    "$1,234 million",
    "$1,234,567 million",
    "$1,234,567  million",
    "$1.234",
    "$1.234.567",
    "",
    "$٣ million",
    "₹5 crore",
    '["$1 million"]',
    [],
    ["$2 million", None],
    ["$2", 5],
    12,
    True,
    None,
    {"gross": "$9 million"},
    "x" * 5000 + " $6 million",
]
DATES = [
    "July 11, 2006",
    "2006-07-11",
    "2006/07/11",
    "2006507511",
    "July 2006",
    "11 July 1990",
    "1996",
    "July 4, 1990",
    "july 11, 1990",
    ["July\xa011,\xa02010", "(", "2010-07-11", ")"],
    "TBA",
    "0000",
    "1989 (festival) March 16, 1990",
    "February 30, 1991",
    "1999-19-39",
    "1066",
    "9999",
    1990,
    None,
    "January 10, 1996",
    "",
]
DURATIONS = [
    "102 minutes",
    "102 min",
    "1 hour 42 minutes",
    "1h 42m",
    "2 hours",
    "1 hour, 42 minutes",
    "1.5 hours",
    "90–95 minutes",
    [
        "88 minutes",
        "120 minutes",
    ],
    "102 Minutes",
    "minutes\n",
    "unknown",
    "0 min",
    "",
    [],
    95,
    None,
    "9" * 30 + " m",
]
PEOPLE = [
    "Ann Lee",
    "Ann Lee",
    "ANN LEE",
    "Ann Lee[1] ",
    "Bo Ek",
    "Bo Ek (uncredited)",
    "Cé Dø",
    "[3]",
    "",
    None,
    "\tDi Fox",
    "Ed Gil, Jr.",
    "𝒵oe 😀",
]
TITLES = [
    "Harbour",
    "harbor (film)",
    "Harbours ",
    "The Harbour (1990) (film)",
    "Hárbour",
    "Hárbour",
    "A",
    "Ab",
    "abc",
    "😀😀x",
    "😀y",
    "(film)",
    "",
    " ",
    None,
    "Night Train",
    "Night Trains 2",
]
LIST_CELLS = [
    "[{'id': 1, 'name': 'Drama'}]",
    str([{"id": 2, "name": "Kids' Own, Too"}, *[{"id": 1, "name": "Drama"}] * 2]),
    "[{'name': 'two\nlines', 'id': 3}, {'name': '', 'id': 4}, {'name': 'cut",
    "[]",
    "prose",
    None,
]
RARE_FIELDS = [
    "French",
    "Hangul",
    "McCune–Reischauer",
    "No. of episodes",
    "imdb_id",
    "alt_titles",
    "budget",
    "Budget ",
    "rec_no",
    "record",
    "",
    "a.b`c",
    "한글",
    "😀",
    "Ａ",
]
MALFORMED_RECORDS = [
    '{"Director": "cut',
    "[]",
    "null",
    "",
    '"text"',
    "{'Director': 1}",
    '{"a": 1} and more',
]


def _random_film_number(rng: Random) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randrange(N_FILMS)


def _random_record(rng: Random) -> dict:
    link = f"https://films.example/{make_film_id(_random_film_number(rng))}{rng.choice(['/', '9/'])}"
    values_by_field = {"Release date": DATES, "Running time": DURATIONS}

    def random_credit() -> object:
        return rng.choice([rng.choice(PEOPLE), rng.choices(PEOPLE, k=rng.randrange(5))])

    common_fields = {
        "url": rng.choice(
            [f"https://pages.example/{rng.randrange(500)}"] * 9 + [None, 5]
        ),
        "title": rng.choice([*TITLES, ["A"]]),
        "year": rng.choice([1989, 1990, 1991, 1993, "1990", 1990.5, None, 10**12]),
        "imdb_link": rng.choice(
            [link] * 20 + [None, "/name/nm1/", "TT0000002", [link]]
        ),
        "Directed by": random_credit(),
        "Box office": rng.choice(AMOUNTS),
        "Budget": rng.choice(AMOUNTS),
        "Release date": rng.choice(DATES),
        "Running time": rng.choice(DURATIONS),
        "Language": rng.choice(
            ["French", ["French"], ["French", "Irish"], [], "", None, 3]
        ),
        "Starring": random_credit(),
        "Title": "differs from another key only in case",
    }
    rare_fields = {
        key: (
            rng.choice(values_by_field[field])
            if field in values_by_field
            else random_credit()
        )
        for field, aliases in ALIASES.items()
        for key in (field, *aliases)
    } | {key: rng.choice(["x", ["x", "y"], None, 7]) for key in RARE_FIELDS}
    record = {key: value for key, value in common_fields.items() if rng.random() < 0.9}
    return record | {
        key: value for key, value in rare_fields.items() if rng.random() < 0.06
    }


def pages() -> list[dict]:
    rng = Random(1)
    json_texts = [
        json.dumps(_random_record(rng), ensure_ascii=rng.random() < 0.5)
        for _ in range(400)
    ]
    duplicate_key_texts = [
        text[:-1] + ', "Budget": "$1 million", "Budget": ["$2 million"]}'
        for text in json_texts[:9]
    ]
    json_texts += [*duplicate_key_texts, *MALFORMED_RECORDS, "{}", *json_texts[:5]]
    rec_nos = rng.sample(range(-50, 2000), len(json_texts))
    rows = [
        make_page_row(rec_no, text, rng.choice(DELIVERIES))
        for rec_no, text in zip(rec_nos, json_texts)
    ]
    return [
        *rows,
        make_page_row(5000, {"Born": "a delivery without films"}, delivery=9),
    ]


def catalogue() -> list[dict]:
    rng = Random(2)
    integer_values = [
        "0",
        "0",
        "15000000",
        " +7 ",
        "-3",
        "2.5",
        "1,200",
        "\t4",
        "9" * 19,
        "9" * 18,
        "",
        None,
    ]
    decimal_values = [
        "0",
        "0.0",
        "-0.0",
        "97.0",
        "10.5",
        "2e8",
        " .5 ",
        "5.",
        "NaN",
        "3d",
        "1e999",
        "",
        None,
    ]
    dates = [
        "1990-06-01",
        "1991-01-01",
        "1953-08-05",
        "1965-01-01",
        " 1964-12-31 ",
        "1994-02-30",
        "1990",
        "0000-01-01",
        "1400-01-01",
        None,
    ]

    def random_row(row_no: int) -> dict:
        film_number = _random_film_number(rng)
        return make_catalogue_row(
            row_no,
            film_number,
            delivery=rng.choice(DELIVERIES),
            adult=rng.choice(
                ["False"] * 14 + ["True", "True", "false", "False ", None, "prose"]
            ),
            video=rng.choice(["False", "False", "True", "yes", "", None]),
            id=rng.choice([film_number] * 12 + [None, rng.randrange(N_FILMS)]),
            imdb_id=rng.choice(
                [make_film_id(film_number)] * 12
                + [None, "0", f"{make_film_id(film_number)}\n"]
            ),
            title=rng.choice(TITLES),
            overview=rng.choice(
                ['A "quoted"\nstory', "ü" * 40_000, "storm at sea", " ", "", None]
            ),
            original_language=rng.choice(["en", "fr", "", None]),
            release_date=rng.choice(dates),
            **{name: rng.choice(integer_values) for name in ("budget", "vote_count")},
            **{
                name: rng.choice(decimal_values)
                for name in ("popularity", "revenue", "runtime", "vote_average")
            },
            **{
                name: rng.choice(LIST_CELLS)
                for name in ("genres", "production_companies")
            },
        )

    valid_rows = [
        make_catalogue_row(5000 + n, n, delivery=8, budget=f" {n}") for n in (3, 4)
    ]
    return [*map(random_row, rng.sample(range(-50, 2000), 300)), *valid_rows]


def ratings() -> list[dict]:
    rng = Random(3)
    rating_values = [half_stars / 2 for half_stars in range(1, 11)] * 6 + [
        None,
        0.0,
        3.7,
        -2.0,
        math.nan,
        math.inf,
    ]
    boundary_timestamps = [
        None,
        0,
        -1,
        4_102_444_799,
        4_102_444_800,
        9_223_372_036,
        -9_223_372_037,
        2**63 - 1,
    ]

    def random_row() -> dict:
        user_id = 1 if rng.random() < 1 / 3 else rng.choice([None, -5, *range(60)])
        movie_id = rng.choice([_random_film_number(rng)] * 20 + [None, 2**40])
        typical_timestamp = 1_700_000_000 + 900 * rng.randrange(300) + rng.randrange(2)
        rated_at = rng.choice([typical_timestamp] * 99 + boundary_timestamps)
        return make_rating_row(
            user_id,
            movie_id,
            rng.choice(rating_values),
            rated_at,
            rng.choice(DELIVERIES),
        )

    rows = [random_row() for _ in range(3000)]
    duplicate_rows = [
        {**original, "delivery": rng.choice(DELIVERIES)} for original in rows[:200]
    ]
    similar_user_rows = [
        make_rating_row(100 + user_offset, movie_id, delivery=2)
        for user_offset, n_films in enumerate([12, 12, 12, 11, 20, 21, 9])
        for movie_id in range(10, 10 + n_films)
    ]
    return (
        rows
        + duplicate_rows
        + similar_user_rows
        + [make_rating_row(2, 2, delivery=2)] * 300
    )


def make_fuzzed_pages() -> list[dict]:
    """Generate pages whose free-text fields are random sequences of tokens the parsing regexes match."""
    rng = Random(7)
    whitespace = [" ", " ", "\xa0", "\n", "\r", " "]
    amount_tokens = [
        "$",
        "$",
        "1",
        "25",
        ",000",
        ".500",
        ".",
        "-",
        "–",
        "a",
        "A",
        "[1]",
        "million",
        "Billon",
    ]
    date_tokens = ["July", "may", "11", "31", "04", ",", "-", "1990", "0000", "2", "é"]
    duration_tokens = [
        "1",
        "42",
        "0",
        "h",
        "hours",
        "hr",
        "m",
        "minutes",
        "M",
        ",",
        ".",
    ]
    tokens_by_field = {
        "Box office": amount_tokens,
        "Budget": amount_tokens,
        "Release date": date_tokens,
        "Running time": duration_tokens,
    }

    def make_fuzzed_record() -> dict:
        return {
            key: "".join(rng.choices(tokens + whitespace, k=rng.randrange(12)))
            for key, tokens in tokens_by_field.items()
        }

    return [make_page_row(rec_no, make_fuzzed_record()) for rec_no in range(20_000)]
