"""Small input tables for the tests. All rows are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from eventfeat.sources.schemas import (
    CLICKS,
    DELIVERIES,
    FEEDS,
    LOAN_SUMS,
    LOANS,
    ORDERS,
    SCHEMAS,
    USERS,
)

Tables = Mapping[str, Sequence[tuple]]

parse_datetime = datetime.fromisoformat
parse_date = date.fromisoformat

HOT_UID = 1


def masked(amount: int) -> float:
    return math.log(1 + amount, 5)


def write_tables(data_dir: Path, tables: Tables, partition: str = "") -> str:
    """Append one Parquet file to each of the given tables under `data_dir`."""
    for name, rows in tables.items():
        schema = to_arrow_schema(SCHEMAS[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        output_dir = data_dir / f"{name}.parquet" / partition
        output_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table, output_dir / f"part-{len(list(output_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


def get_file_mtimes(root_dir: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under `root_dir`."""
    return {
        path: path.stat().st_mtime_ns for path in root_dir.rglob("*") if path.is_file()
    }


# Small enough to verify by hand. Masked values 2, 3, 4 and 5 decode to 24, 124, 624 and 3124.
WORKED_EXAMPLE: Tables = {
    USERS: [
        (1, 25, 1, parse_date("2016-01-01"), 4.0),
        (2, 30, 2, parse_date("2016-07-15"), 3.0),
        (3, 35, 1, parse_date("2016-10-01"), 5.0),
        (4, 40, 2, parse_date("2016-03-10"), 2.0),
    ],
    LOANS: [
        (1, parse_datetime("2016-08-05 09:00:00"), 3.0, 1),
        (1, parse_datetime("2016-09-10 13:30:00"), 4.0, 3),
        (1, parse_datetime("2016-10-28 00:00:00"), 2.0, 6),
        (1, parse_datetime("2016-10-28 22:00:00"), 5.0, 12),
        (1, parse_datetime("2016-10-31 05:00:00"), 2.0, 1),
        (2, parse_datetime("2016-09-20 17:00:00"), 3.0, 1),
        (1, parse_datetime("2016-11-03 10:00:00"), 3.0, 1),
        (1, parse_datetime("2016-11-20 10:00:00"), 3.0, 3),
        (4, parse_datetime("2016-11-01 00:00:00"), 2.0, 1),
    ],
    CLICKS: [
        (1, parse_datetime("2016-08-15 08:00:00"), 1, 1),
        (1, parse_datetime("2016-10-22 12:00:00"), 1, 2),
        (1, parse_datetime("2016-10-23 23:59:59"), 2, 1),
        (2, parse_datetime("2016-10-31 03:00:00"), 2, 2),
        (2, parse_datetime("2016-11-07 10:00:00"), 1, 1),
    ],
    ORDERS: [
        (1, parse_date("2016-08-20"), 3.0, 2, 7, 2.0),
        (1, parse_date("2016-10-25"), 2.0, 1, 7, 3.0),
        (2, parse_date("2016-09-01"), None, 1, 9, 0.0),
        (2, parse_date("2016-10-30"), 3.0, 1, 9, 0.0),
    ],
    LOAN_SUMS: [(1, 11, masked(248)), (4, 11, 2.0)],
}

# Month, band and week boundaries, the same months a year earlier, and timestamps that fall in
# a daylight saving time gap in the test session's time zone.
BOUNDARY_TIMESTAMPS = [
    parse_datetime("2016-07-31 23:59:59"),
    parse_datetime("2016-08-01 00:00:00"),
    parse_datetime("2016-08-08 00:00:00"),
    parse_datetime("2016-08-08 00:00:01"),
    parse_datetime("2016-09-30 23:59:59"),
    parse_datetime("2016-10-01 00:00:00"),
    parse_datetime("2016-10-16 00:00:00"),
    parse_datetime("2016-10-16 00:30:00"),
    parse_datetime("2016-10-28 00:00:00"),
    parse_datetime("2016-10-28 00:00:01"),
    parse_datetime("2016-10-31 00:00:00"),
    parse_datetime("2016-10-31 23:59:59"),
    parse_datetime("2016-11-01 00:00:00"),
    parse_datetime("2016-11-01 00:00:01"),
    parse_datetime("2016-11-30 23:59:59"),
    parse_datetime("2016-12-01 00:00:00"),
    parse_datetime("2015-09-15 12:00:00"),
    parse_datetime("2015-11-15 12:00:00"),
]

# Synthetic CSV fields that are deliberately malformed or unusual.
EDGE_CASE_FIELDS = [
    "",
    "NaN",
    " NaN ",
    '""',
    "nan",
    "inf",
    " 7 ",
    '" 7 "',
    "\t7",
    "+7",
    "-7",
    "007",
    "7.0",
    "7.",
    ".7",
    "1e1",
    "12.0",
    "12.01",
    '"4,5"',
    '"7"""',
    "１２",
    "2147483648",
    "9223372036854775808",
    "2016-8-3",
    "2016-02-30",
    "0000-01-01",
    "2016/08/03",
    "2016-8-3 9:5:0",
    "2016-08-03 24:00:00",
    "2016-08-03 23:59:60",
    "2016-08-03T09:05:00",
    "2016-08-03 09:05:00.5",
    "2016-08-03 09:05",
]


def make_edge_case_tables(seed: int = 7) -> Tables:
    """Generate random tables with nulls, duplicates, ties and edge cases.

    The data is skewed: about a third of the events belong to `HOT_UID`.
    """
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def random_uid():
        return HOT_UID if rng.random() < 1 / 3 else rng.choice([*range(2, 66), 2**40])

    def random_timestamp():
        if rng.random() < 0.2:
            return rng.choice(BOUNDARY_TIMESTAMPS)
        return parse_datetime("2016-08-01") + timedelta(
            seconds=rng.randrange(122 * 86400)
        )

    def random_date():
        return maybe_null(random_timestamp().date())

    def random_amount():
        return maybe_null(
            masked(rng.choice([0, 100, 500, 500, 1000, rng.randrange(5**12)]))
        )

    def random_choice(*choices):
        return maybe_null(rng.choice(choices))

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 10)

    row_factories = {
        USERS: lambda uid: (
            uid,
            random_choice(18, 30, 72),
            random_choice(0, 1, 2),
            random_date(),
            random_amount(),
        ),
        LOANS: lambda uid: (
            uid,
            maybe_null(random_timestamp()),
            random_amount(),
            random_choice(1, 1, 3, 6, 12, 0, -1, 2, 24),
        ),
        CLICKS: lambda uid: (
            uid,
            maybe_null(random_timestamp()),
            random_choice(1, 2, 3, -4),
            random_choice(0, 0, 5, 42),
        ),
        ORDERS: lambda uid: (
            uid,
            random_date(),
            random_amount(),
            random_choice(1, 2, 0, -1, 3000),
            random_choice(1, 2),
            random_amount(),
        ),
        LOAN_SUMS: lambda uid: (uid, 11, random_amount()),
    }
    tables = {
        USERS: [row_factories[USERS](uid) for uid in range(-5, 60)],
        LOAN_SUMS: add_duplicates(
            [row_factories[LOAN_SUMS](uid) for uid in range(20, 70)]
        ),
        **{
            event_table: add_duplicates(
                [row_factories[event_table](random_uid()) for _ in range(500)]
            )
            for event_table in (LOANS, CLICKS, ORDERS)
        },
    }
    tables[CLICKS] += [
        (2, parse_datetime("2016-08-02 10:00:00"), 8, 8),
        (2, parse_datetime("2016-11-02 10:00:00"), 9, 9),
    ]

    def make_delivery(feed):
        rows = [
            row_factories[feed](random_uid()) for _ in range(rng.choice([0, 3, 40]))
        ]
        return feed, _make_csv_text(rng, SCHEMAS[feed].names, add_duplicates(rows))

    files = [make_delivery(feed) for feed in FEEDS for _ in range(10)]
    tables[DELIVERIES] = [
        (
            file_id,
            feed,
            parse_datetime("2016-10-01") + timedelta(hours=rng.randrange(4)),
            text,
        )
        for file_id, (feed, text) in enumerate(files + files[::3])
    ]
    return tables


def _make_csv_text(
    rng: random.Random, columns: Sequence[str], rows: Sequence[tuple]
) -> str:
    header = [
        name
        for name in (*columns, "remark", "pid")
        if name == "uid" or rng.random() < 0.85
    ]
    header = rng.sample(sorted(set(header)), len(set(header)))
    quote = '"' if rng.random() < 0.3 else ""

    def make_field(name, values):
        if name == "remark":
            return rng.choice(
                ["", "très bien", '"a, ""b"", c"', '",""' + 'x"",' * 3000 + '"']
            )
        if rng.random() < 0.12:
            return rng.choice(EDGE_CASE_FIELDS)
        return "" if values.get(name) is None else f"{quote}{values[name]}{quote}"

    header_line = ",".join(f"{quote}{name}{quote}" for name in header)
    lines = [
        ",".join(make_field(name, dict(zip(columns, row))) for name in header)
        for row in rows
    ]
    if lines:
        lines += ["", " ", header_line, lines[0] + ",", "5"]
        rng.shuffle(lines)
    line_ending = rng.choice(["\n", "\r\n"])
    bom = rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"])
    return bom + line_ending.join([header_line, *lines]) + rng.choice(["", line_ending])
