"""Small edge-case versions of the standard tables, each shuffled and split across several files.

All text here is synthetic test data, including the deliberately malformed lines.
"""

import math
import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from flowtally.sources.collection import as_struct, to_arrow_columns
from flowtally.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
MIDNIGHT = datetime(2024, 3, 10, tzinfo=UTC)

_WORDS = [
    *["the"] * 12,
    *(
        "The",
        "cat",
        "CAT",
        "cat,",
        "cat.",
        "hat",
        "a|b",
        "a\\b",
        "a\tb",
        "a\rb",
        "it's",
        '"q"',
    ),
    *(
        "ÉTÉ",
        "été",
        "e\N{COMBINING ACUTE ACCENT}",
        "Straße",
        "ЖУК",
        "ΑΛΦΑ",
        "null",
        "%s",
        "\\N",
    ),
    *("词", "Ａ", "～", "😀", "a，b", "", "", " ", "\t", " x ", "\x01y\x1f"),
    *("\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}z", "p\N{LINE SEPARATOR}q"),
]
_NUMBERS = ["1", "-2.5", "+3.", ".5", "1e1", "2.5E-1", "007", "40.25", "-38.5", "-0.0"]
_EDGE_CASE_POINT_LINES = [
    *(
        None,
        "",
        " ",
        "x y",
        "1",
        "1 2 3",
        "1  2",
        " 1 2",
        "1 2 ",
        "1 ",
        "1\t2",
        "1,5 2",
        "1 2\r",
    ),
    *(
        '"1" "2"',
        "nan 1",
        "+Infinity 1",
        "Inf 1",
        "1d 2",
        "0x1p3 2",
        "1e 2",
        ". 2",
        "１ ２",
    ),
    *("NaN 1", "Infinity -Infinity", "1.0E200 3", "1e999 1e-999", "1 2" * 500),
]
_INVALID_POSITIONS = [
    (None, 1.0),
    (2.0, None),
    (NAN, 4.0),
    (INF, 0.0),
    (-INF, 0.0),
    (1e200, 3.0),
]


def write_edge_case_tables(data_dir: Path) -> None:
    """Write an edge-case version of every standard table to `data_dir`."""
    chance = random.Random(7)
    generators = {
        "text_lines": _generate_text_lines,
        "text_files": _generate_text_files,
        "feed_lines": _generate_feed_lines,
        "word_records": _generate_word_records,
        "word_lists": _generate_word_lists,
        "points": _generate_points,
        "point_lines": _generate_point_lines,
        "centroids": _generate_centroids,
        "centroid_lines": _generate_centroid_lines,
        "embeddings": _generate_embeddings,
    }
    for name, generate in generators.items():
        rows = generate(chance)
        chance.shuffle(rows)
        for part in range(3):
            write_rows(
                data_dir / f"{name}.parquet" / f"{part}.parquet",
                SCHEMAS[name],
                rows[part::3],
            )


def write_rows(path: Path, schema: str, rows: Sequence[tuple]) -> None:
    """Write a Parquet file atomically by renaming a hidden temporary file."""
    arrow_schema = to_arrow_schema(as_struct(schema))
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(
        pa.table(to_arrow_columns(rows, arrow_schema), schema=arrow_schema), temp_path
    )
    temp_path.rename(path)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `MIDNIGHT`."""
    return MIDNIGHT + timedelta(seconds=seconds)


def _generate_line(chance: random.Random, delimiter: str) -> str | None:
    n_words = chance.choice([0, 1, 2, 3, 5, 8, 40, None])
    return (
        None if n_words is None else delimiter.join(chance.choices(_WORDS, k=n_words))
    )


def _generate_text_lines(chance):
    folders = ["news", "News", "", None]
    rows = [
        (file_id, line_no, folders[file_id % 4], _generate_line(chance, " "))
        for file_id in range(-2, 22)
        for line_no in range(1, 60 if file_id == 5 else 5)
    ]
    return [
        *rows,
        (90, 1, "wordless", None),
        (90, 2, "wordless", "  "),
        (5, 99, "other", "the"),
    ]


def _generate_text_files(chance):
    def generate_text():
        line_endings = chance.choices(
            ["\n", "\r\n", "\r\r\n", "\n\n", "\r", ""], k=chance.randrange(5)
        )
        return "".join(
            (_generate_line(chance, " ") or "") + ending for ending in line_endings
        )

    paths = ["hot.txt"] * 4 + ["Hot.txt", "a b.txt", "文.txt", "c", "d", "e", "f"]
    timestamps = [at(0), at(-1e-6), at(3600), at(3 * 86400)]
    rows = [
        (
            i,
            chance.choice(paths),
            chance.choice(timestamps),
            None if i % 7 == 0 else generate_text(),
        )
        for i in range(40)
    ]
    return [
        *rows,
        (50, "marked", at(0), "\N{BYTE ORDER MARK}marked start\n"),
        (51, "gone", at(-5), "vanishing"),
        (52, "gone", at(5), None),
        (53, "blank", at(5), "\n"),
    ]


def _generate_feed_lines(chance):
    boundaries = [
        -3600,
        -60,
        -30,
        -5,
        -1e-6,
        0,
        0,
        4.999999,
        5,
        30,
        60,
        90.000001,
        179.999999,
        180,
    ]
    rows = []
    for line_id in range(260):
        arrival = (
            chance.choice(boundaries)
            if line_id % 2
            else round(chance.uniform(-70, 70), 3)
        )
        delay = chance.choice([0, 0.2, 5, 9.999999, 10, 15, 7200, -20, None])
        sent_at = None if delay is None else at(arrival - delay)
        sender = chance.choice([1, 1, 1, 1, None, -2, *range(3, 9), line_id % 40])
        port = chance.choice([9999, 8888, 9009])
        rows.append(
            (line_id, sender, port, at(arrival), sent_at, _generate_line(chance, ","))
        )
    gap_arrivals = enumerate([300, 330, 360.000001], start=900)
    rows += [
        (line_id, 77, 9999, at(seconds), None, None)
        for line_id, seconds in gap_arrivals
    ]
    return rows + rows[:10] + rows[3:4] * 90


def _generate_word_records(chance):
    counts = [1, 1, 0, -1, None, 2**31 - 1]
    rows = [
        (
            chance.choice([None, *_WORDS]),
            chance.choice(counts),
            at(chance.choice([-1e-6, 0, 5])),
        )
        for _ in range(200)
    ]
    return [*rows, ("unknown", None, at(60)), ("even", 4, at(60)), ("even", -4, at(61))]


def _generate_word_lists(chance):
    stop_words = ["THE", "the", " cat", None, "absent", ""]
    watch_words = ["Cat", "cat", "x", " hat ", None, "ÉTÉ", "absent", ""]
    return [("stop", word) for word in stop_words] + [
        ("watch", word) for word in watch_words
    ]


def _generate_points(chance):
    cluster_means = {
        "east": (40, 5),
        "East": (35, 45),
        " west": (-40, 0),
        "south": (0, -45),
    }
    points = [(0.0, 0.0, None)] * 110 + [(300.0, -20.0, None), (-0.0, 0.0, "")]
    points += [(x, y, "east") for x, y in _INVALID_POSITIONS]
    for label, (x, y) in cluster_means.items():
        labels = chance.choices([label, label, "south", None, None], k=55)
        points += [
            (chance.gauss(x, 6), chance.gauss(y, 6), point_label)
            for point_label in labels
        ]
    timestamps = [at(-1e-6), at(0), at(3599.999999), at(3600), at(3 * 86400)]
    rows = [
        (
            n - 3,
            chance.choice([1, 1, 1, None, -4, 10 + n % 9]),
            chance.choice(timestamps),
            *point,
        )
        for n, point in enumerate(chance.sample(points, len(points)))
    ]
    return [
        *rows,
        (900, 50, at(0), 7.0, 8.0, None),
        (901, 51, at(86400), NAN, NAN, "lost"),
    ]


def _generate_point_lines(chance):
    valid_lines = [
        f"{chance.choice(_NUMBERS)} {chance.uniform(-50, 50):.2f}" for _ in range(60)
    ]
    files = {
        1: valid_lines[:40],
        2: valid_lines[40:] + _EDGE_CASE_POINT_LINES + valid_lines[:3],
        3: [None, ""],
    }
    return [
        (file, line_no, text)
        for file, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]


def _generate_centroids(chance):
    def sample_centroids(k):
        return [
            (n, chance.uniform(-60, 60), chance.uniform(-60, 60))
            for n in range(1, k + 1)
        ]

    equidistant = [(7, 3.0, -2.0), (3, -3.0, 2.0)]
    shared_id = [(4, 50.0, 0.0)]
    duplicated = [(-8, 0.0, -60.0)]
    centroid_sets = {
        "main": [
            *equidistant,
            *shared_id,
            (4, 30.0, 60.0),
            *duplicated * 2,
            (1, NAN, 1.0),
            (99, 9e5, 9e5),
        ],
        "served": [
            *equidistant,
            (-1, 42.0, 3.0),
            (0, 33.0, 47.0),
            *duplicated * 2,
            (5, -38.0, 2.0),
        ],
        "small": sample_centroids(4),
        "fine": sample_centroids(120) + equidistant + [(500, INF, 0.0)],
        "trial_a": sample_centroids(3),
        "trial_b": sample_centroids(3) * 2,
        "trial_c": [*sample_centroids(8), (9, NAN, NAN)],
        "trialX": sample_centroids(2),
    }
    return [
        (name, *centroid)
        for name, centroids in centroid_sets.items()
        for centroid in centroids
    ]


def _generate_centroid_lines(chance):
    files = {
        "start.txt": [
            "+1 5 5",
            "002 -30 -30",
            "",
            None,
            "2 30 -3e1",
            "-7 5.0E5 0",
            "id x y",
        ],
        "i d.txt": [
            "2147483647 1 2",
            "2147483648 1 2",
            "-2147483648 NaN -Infinity",
            "1.0 1 2",
        ],
        "broken.txt": [
            None if text is None else f"1 {text}" for text in _EDGE_CASE_POINT_LINES
        ],
    }
    return [
        (file, line_no, text)
        for file, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]


def _generate_embeddings(chance):
    valid = [[chance.gauss(i % 3, 1) for _ in range(64)] for i in range(50)]
    invalid = [None, [], valid[0][:63], valid[0] + [1.0]]
    invalid += [
        [invalid_value, *valid[0][1:]] for invalid_value in (None, NAN, INF, -INF)
    ]
    return list(enumerate([*invalid, valid[0], *valid], start=-4))
