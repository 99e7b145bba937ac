"""Small site datasets with edge-case rows. All data, including the malformed lines, is synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from threadlens import DEFAULT_LANGUAGES
from threadlens.sources.dataset import SCHEMAS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
MONDAY = datetime(2024, 3, 4, tzinfo=UTC)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", tz="UTC"),
}

EDGE_CASE_TAGS = (
    None,
    "",
    "java",
    " Java\t",
    "Java|Scala",
    "C",
    "Has\u212aell",
    "Ｃ＃",
    "🐍",
    "z" * 3000,
)

EDGE_CASE_LINES = (
    "\ufeff1,16,,,0,Java",
    "",
    "   ",
    ",,,,,",
    "type,id,accepted,parent,score,tag",
    "1,12,,",
    "1,12,,,,Java",
    "1,x,,,0,Java",
    "1, 12,,,0,Java",
    "1,12,NULL,,0,Java",
    "2,12,,\\N,0",
    "2;12;;1;0",
    '"2","12","","1","0"',
    "2,12,,1,1.0",
    "2,12,,1,\u22121",
    "2,12,,1,\u0663",
    "2,12,,1,+",
    "2,12,,1,5\u2028",
    f"2,12,,1,{INT_MAX + 1}",
    f"{INT_MAX + 1},12,,1,0",
    f"2,{LONG_MAX + 1},,1,0",
    f"2,{LONG_MIN},,{LONG_MAX},{INT_MIN}",
    "+01,+000000000000000000000012,,,-0,Java,,,",
    "1,13,,,3,,x",
    '1,14,,,3,"Java,Scala"',
    "1,15,,,3,Java\u2028,",
)


class Posting(NamedTuple):
    id: int
    posting_type: int
    accepted_answer: int | None
    parent_id: int | None
    score: int
    tag: str | None


def question(posting_id, tag="Java", score=0, accepted=None):
    return Posting(posting_id, 1, accepted, None, score, tag)


def answer(posting_id, parent_id, score=0):
    return Posting(posting_id, 2, None, parent_id, score, None)


def change(change_id, hours, operation, posting, delay=timedelta()):
    """Build a change feed row with an event time ``hours`` hours after ``MONDAY``."""
    event_time = MONDAY + timedelta(hours=hours)
    return (change_id, event_time, event_time + delay, operation, *posting)


def as_line(posting):
    fields = (posting.posting_type, posting.id, *posting[2:])
    return ",".join("" if field is None else str(field) for field in fields)


def land(site_dir, table_name, rows):
    """Append ``rows`` to a table in ``site_dir`` as a new Parquet file."""
    fields = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
    )
    table_dir = Path(site_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_site(site_dir, tables, files=1):
    for table_name, rows in tables.items():
        for part in range(files):
            land(site_dir, table_name, rows[part::files])
    return str(site_dir)


def _random_score(rng):
    return rng.choice(
        [-3, -1, 0, 0, 0, 1, 1, 2, 3, 8, 68, int(rng.paretovariate(0.7)) % 5000]
    )


def _tag(rng):
    return rng.choice(EDGE_CASE_TAGS if rng.random() < 0.2 else DEFAULT_LANGUAGES[:12])


def _random_posting(rng, posting_id):
    def pick_foreign_key():
        return rng.choice([None, 7, rng.randrange(330), rng.randrange(1000, 1700)])

    posting_type = rng.choice([1, 1, 2, 2, 2, 0, 7])
    return Posting(
        posting_id,
        posting_type,
        pick_foreign_key(),
        pick_foreign_key(),
        _random_score(rng),
        _tag(rng),
    )


def edge_case_postings():
    """Generate postings with duplicates, conflicts, dangling references and boundary values.

    One large thread and one heavily duplicated row add data skew.
    """
    rng = random.Random(1)
    answers = [
        answer(1000 + n, rng.randrange(320), _random_score(rng)) for n in range(600)
    ]
    accepted_ids = {row.parent_id: row.id for row in answers if rng.random() < 0.5}
    rows = [
        question(
            posting_id, _tag(rng), _random_score(rng), accepted_ids.get(posting_id)
        )
        for posting_id in range(300)
    ]
    rows += answers
    rows += [_random_posting(rng, rng.choice(rows).id) for _ in range(150)]
    rows += rng.sample(rows, 80)
    rows += [answer(5000 + n % 550, 7, _random_score(rng)) for n in range(900)]
    rows += [answer(6000, 8, 4)] * 700
    rows += [
        question(7, "PHP"),
        question(8, "Java"),
        answer(400, 400),
        answer(401, None),
    ]
    rows += [
        question(LONG_MAX, "MATLAB", INT_MIN, LONG_MIN),
        answer(LONG_MIN, LONG_MAX, INT_MIN),
    ]
    rows += [
        answer(402, LONG_MAX, INT_MAX),
        question(403, "MATLAB", INT_MAX),
        answer(404, 403, -9),
    ]
    rows += [question(405, "Clojure"), answer(406, 405, 2), question(407, "Groovy")]
    rng.shuffle(rows)
    return rows


def edge_case_feed():
    """Generate late, duplicate and simultaneous change events, many exactly an hour or a day apart."""
    rng = random.Random(2)
    posting_ids = [*range(0, 330, 3), *range(1000, 1700, 7), 7, 6000, LONG_MAX]
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    rows = [
        change(
            change_id,
            rng.choice([rng.randrange(8) * 12, rng.uniform(0, 96), 400]),
            rng.choice(["create", "create", "create", "edit", "delete"]),
            _random_posting(rng, rng.choice(posting_ids)),
            rng.choice([microsecond, hour, hour + microsecond, 100 * hour]),
        )
        for change_id in range(700)
    ]
    rows += rng.sample(rows, 60)
    rng.shuffle(rows)
    return rows


def edge_case_points():
    """Generate points with frequent, tied, off-axis and 32-bit boundary coordinates."""
    rng = random.Random(3)
    coords = [(50_000 * (n % 15), _random_score(rng)) for n in range(400)] + [
        (0, 0)
    ] * 200
    coords += [
        (x, y)
        for x in (-50_000, -7, 25_000, 49_999, 150_000, 750_000)
        for y in (-4, -1, 8)
    ]
    coords += [(x, y) for x in (INT_MIN, 0, INT_MAX) for y in (INT_MIN, 9, INT_MAX)]
    rng.shuffle(coords)
    return [(LONG_MAX - 3 * n, x, y) for n, (x, y) in enumerate(coords)]


def _centre_sets():
    rng = random.Random(4)

    def generate_centres(count):
        return [
            (50_000 * rng.randrange(15) + rng.randrange(-2, 3), rng.randrange(-5, 300))
            for _ in range(count)
        ]

    centre_sets = {
        "tiers": [(50_000 * index, y) for index in range(15) for y in (1, 15, 121)],
        "coarse": [
            (25_000, 2),
            (25_000, -4),
            (125_000, 4),
            *[(175_000, 4)] * 2,
            (0, INT_MAX),
        ],
        "fine": generate_centres(800),
        **{f"restart_{index}": generate_centres(12) for index in range(1, 5)},
        **{f"size_{count:03d}": generate_centres(count) for count in (5, 15, 30)},
    }
    centre_sets["restart_5"] = centre_sets["restart_4"]
    rows = [
        (name, 7 * index - 20, *centre)
        for name, centres in centre_sets.items()
        for index, centre in enumerate(centres)
    ]
    rng.shuffle(rows)
    return rows


def _fixed_tables():
    return {
        "languages": sorted(
            (lang, index) for index, lang in enumerate(DEFAULT_LANGUAGES)
        ),
        "centroids": _centre_sets(),
        "run_settings": [
            ("narrow", 499, 30, 20.0, 4),
            ("one_update", 1, 15, 0.0, -1),
            ("wide", 500, 15, 20.0, 120),
            ("flat", 0, 44, 20.0, 120),
            ("uneven", 10, 44, 20.0, 120),
            ("negative", 10, -15, 20.0, 120),
            ("oversized", 10, 1_500_000_000, 20.0, 120),
        ],
    }


def odd_site(threads_per_language=0):
    """Build the tables for an edge-case site.

    Some languages have too few points to seed centres unless ``threads_per_language`` adds regular threads.
    """
    postings = edge_case_postings()
    for question_id, language in enumerate(
        DEFAULT_LANGUAGES * threads_per_language, start=9000
    ):
        postings += [
            question(question_id, language),
            answer(-question_id, question_id, question_id % 7),
        ]
    lines = [*map(as_line, postings), *EDGE_CASE_LINES * 2]
    return _fixed_tables() | {
        "postings": postings,
        "posting_lines": [
            (n, f"dump {n % 4}.csv", line) for n, line in enumerate(lines)
        ],
        "posting_feed": edge_case_feed(),
        "points": edge_case_points(),
        "point_feed": [
            (point_id, (-1, 2, 10)[point_id % 5 // 2], x, y)
            for point_id, x, y in edge_case_points()
        ],
    }


def empty_site():
    return _fixed_tables() | {
        "postings": [],
        "posting_lines": [],
        "posting_feed": [],
        "points": [],
    }
