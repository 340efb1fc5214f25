"""Generate small tables of edge cases that the schemas allow but clean data does not cover.

All rows are synthetic, including the deliberately malformed lines. Keys are skewed: one movie, one
user and one review each account for about a third of the rows. IDs include the 64-bit min and max.
"""

import math
import random
import unicodedata
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starsift.sources.tables import SCHEMAS

SYNONYMS = ("dwa", "dwe")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}
_EXTREME_IDS = [2**63 - 1, -(2**63), 0, -7]
_MOVIE_IDS = [2**40, *_EXTREME_IDS, *range(10, 55)]
_USER_IDS = [2**33, *_EXTREME_IDS, *range(10, 130)]
_BATCH_NUMBERS = [-3, 2, 10]
_START_TS = 1_704_067_200

_TITLES = [
    "",
    "Same (1999)",
    "Same (1999)",
    "same (1999)",
    " Padded (2001) ",
    "A",
    "A B",
    "A!",
]
_TITLES += [
    "～ wide (1987)",
    "\U0001f3ac (1975)",
    "Cut, The (2003)",
    '"Q" \\ %s (0042)',
    None,
]
_GENRES = [
    "Noir",
    "Noir|Farce",
    "Farce|Saga|Noir",
    "Saga|Saga",
    "|Noir",
    "Farce||Quest|",
    "||",
    "",
]
_GENRES += [" Noir | quest ", "Quest| ", "Saga\t", None]
_GENDERS = [*"MMMFFFmfX", "", " M", "Male", None]
_AGES = [-1, 0, 18, 19, 25, 35, 36, 50, 51, 2**31 - 1, -(2**31), None]
_ZIP_CODES = [
    "01234",
    "01299",
    "01234-5678",
    " 98765 ",
    "9876",
    "98765-1",
    "١٢٣٤٥",
    "",
    None,
]
_WORDS = [
    "zom",
    "vlat",
    "krun",
    "mlek",
    "tlin",
    "đrổt",
    "drot",
    "drốt",
    "ΛΑΜ",
    "жук",
    "×",
]
_WORDS += [
    "sa",
    "sa",
    "ti",
    "nu",
    "ko",
    "pa ro",
    "pa ro",
    unicodedata.normalize("NFD", "đrổt"),
]
_WORD_SEPARATORS = [
    " ",
    " ",
    " ",
    ", ",
    "  ",
    "-",
    "\t",
    " 5* ",
    "\xa0",
    "霧",
    " ́ ",
    '"',
    "\\",
]
_STOPWORDS = ["sa", "sa", "zom", "Ti", "nu ", "ti nu", "nu ko ko", "ko  ko", "sa pa"]
_STOPWORDS += ["b2", "", None]
_CATEGORIES = ["OVERALL", "OVERALL", "OVERALL", "COST", "COST ", "a\tb", "", None]
_ASPECTS = [
    "STAFF",
    "STAFF",
    "BEDS",
    "MEALS&BAR",
    "beds",
    "POOL",
    "LIFT",
    "\U0001f3e8",
    None,
]
_SENTIMENTS = (
    ["positive"] * 5 + ["negative"] * 3 + ["neutral", "Negative", "positive ", "", None]
)


def write_table(data_dir: Path, name: str, rows: list[tuple]) -> None:
    """Write `rows` as Parquet table `name`, with row groups small enough to split across tasks."""
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=True)) for r in rows], schema
    )
    pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=500)


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Generate all nine tables and write them to `data_dir`."""
    rng = random.Random(seed)
    tables = {
        "ratings": _ratings(rng),
        "movies": _add_line_numbers(_generate_movies(rng)),
        "users": _add_line_numbers(_generate_users(rng)),
        "reviews": _add_line_numbers(
            _reviews(rng, [*_WORD_SEPARATORS, ";", "\n", "\r\n"])
        ),
        "stopwords": [(word,) for word in _STOPWORDS],
        "rating_lines": _add_line_numbers(_generate_rating_lines(rng)),
        "movie_lines": _add_line_numbers(
            [(_generate_raw_line(rng, row, ", "),) for row in _generate_movies(rng)]
        ),
        "user_lines": _add_line_numbers(
            [(_generate_raw_line(rng, row, ", "),) for row in _generate_users(rng)]
        ),
        "review_lines": _add_line_numbers(
            [
                (_generate_raw_line(rng, row[:5], ";"),)
                for row in _reviews(rng, _WORD_SEPARATORS)
            ]
        ),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(data_dir, name, rows)


def _add_line_numbers(rows: list[tuple]) -> list[tuple]:
    return [(2**32 * index - 5, *row) for index, row in enumerate(rows)]


def _sample_skewed_id(rng: random.Random, ids: list[int]) -> int | None:
    return ids[0] if rng.random() < 1 / 3 else rng.choice([*ids, None])


def _ratings(rng: random.Random) -> list[tuple]:
    edge_case_ratings = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 10.0, 3.25]
    edge_case_timestamps = [
        None,
        0,
        -5,
        4_000_000_001,
        _START_TS * 1000,
        2**63 - 1,
        -(2**63),
    ]
    rows = []
    for _ in range(3000):
        batch_index = rng.randrange(len(_BATCH_NUMBERS))
        day = 90 * batch_index + rng.choice(
            [0, 1, 2, 6, 7, 8, 28, 29, 30, -67, -68, -85]
        )
        ts = (
            _START_TS
            + 86_400 * day
            + rng.choice([0, 1, 1800, 3600, 3601, 5402, 86_399])
        )
        rating = (
            rng.choice(edge_case_ratings)
            if rng.random() < 0.05
            else min(rng.randint(1, 13), 10) / 2
        )
        ts = rng.choice(edge_case_timestamps) if rng.random() < 0.05 else ts
        rows.append(
            (
                _sample_skewed_id(rng, _USER_IDS),
                _sample_skewed_id(rng, _MOVIE_IDS),
                rating,
                ts,
                _BATCH_NUMBERS[batch_index],
            )
        )
    duplicates = [
        (11, 12, 4.5, _START_TS, batch_no) for batch_no in _BATCH_NUMBERS
    ] * 100
    long_tail = [
        (_USER_IDS[0], 1000 + index, 4.0, _START_TS + index, 2) for index in range(600)
    ]
    disconnected_ratings = [
        (900, 901, 2.0, 1, -3),
        (900, 902, 3.0, 4_000_000_000, 10),
        (901, 900, 1.0, 1, 2),
    ]
    return [*rows, *duplicates, *long_tail, *disconnected_ratings]


def _sample_ids_with_duplicates(rng: random.Random, ids: list[int]) -> list[int | None]:
    return [
        ids[0],
        *rng.sample(ids, len(ids) - 4),
        *(_sample_skewed_id(rng, ids) for _ in range(40)),
    ]


def _generate_movies(rng: random.Random) -> list[tuple]:
    return [
        (
            movie_id,
            rng.choice([*_TITLES, *[f"Film {movie_id} (2011)"] * 13]),
            rng.choice(_GENRES),
        )
        for movie_id in _sample_ids_with_duplicates(rng, _MOVIE_IDS)
    ]


def _generate_users(rng: random.Random) -> list[tuple]:
    attributes = (_GENDERS, _AGES, ["0", "7", "", "other", None], _ZIP_CODES)
    return [
        (user_id, *map(rng.choice, attributes))
        for user_id in _sample_ids_with_duplicates(rng, _USER_IDS)
    ]


def _reviews(rng: random.Random, separators: list[str]) -> list[tuple]:
    def generate_text(n_words: int) -> str:
        text = "".join(
            rng.choice(_WORDS) + rng.choice(separators) for _ in range(n_words)
        )
        return rng.choice([text, text, text.upper()])

    ids = [2**35, *_EXTREME_IDS, *range(1, 150)]
    texts = [generate_text(rng.randrange(25)) for _ in range(400)]
    texts += [None, "", " ", "123 !", "sa sa", "vlat mlek"] * 15 + [generate_text(3000)]
    labels = (_CATEGORIES, _ASPECTS, _SENTIMENTS, _BATCH_NUMBERS)
    rows = [(_sample_skewed_id(rng, ids), review) for review in texts]
    rows += [
        (500 + n, f"{generate_text(2)}be bi {SYNONYMS[n % 2]} bo bu") for n in range(30)
    ]
    return [(*row, *map(rng.choice, labels)) for row in rows]


def _generate_rating_lines(rng: random.Random) -> list[tuple]:
    file_names = dict(
        zip(_BATCH_NUMBERS, ["007", "_a b+c%20[1].txt", "x/y=z:é"], strict=True)
    )
    return [
        (file_names[row[4]], _generate_raw_line(rng, row[:4], ", "))
        for row in _ratings(rng)
    ]


def _generate_raw_line(rng: random.Random, values: tuple, separator: str) -> str:
    fields = ["" if value is None else str(value) for value in values]
    if rng.random() < 0.75:
        return separator.join(fields)
    edge_case_numbers = [
        "n/a",
        "4,5",
        "1e1",
        "4.",
        ".5",
        "+4",
        "04.50",
        "4d",
        "٤",
        "2147483648",
        "4 ",
    ]
    return rng.choice(
        [
            separator.join(fields[: rng.randrange(len(fields))]),
            separator.join([*fields, "surplus"]),
            separator.join([*fields[:2], "shifted", *fields[2:]]),
            separator.join(f"\t{field} " for field in fields),
            separator.join([f"0{fields[0]}", *fields[1:]]),
            separator.join([f"{fields[0]}0", *fields[1:]]),
            separator.join([*fields[:2], rng.choice(edge_case_numbers), *fields[3:]]),
            "::".join(fields),
            rng.choice(["", " \t", separator]),
        ]
    )
