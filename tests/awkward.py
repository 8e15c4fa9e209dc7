"""Synthetic edge-case events and event files. Values are sampled from small sets to force key collisions."""

import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import HEADER, event, raw_arrow, record

# The second timestamp falls in a daylight saving gap in America/New_York.
_BASE_TIMES = (
    datetime(2024, 3, 3, 23, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 17, 2, 30),
    datetime(2024, 3, 24, 23, 59, 59),
    datetime(1969, 12, 31, 23, 30),
)
_TIME_OFFSETS = tuple(
    timedelta(seconds=seconds)
    for seconds in (0, 0, 1e-6, -1e-6, 1, 59, 60, 1800, 3600, 604_800)
)
_CHOICES = {
    "event_type": (
        "view",
        "view",
        "view",
        "VIEW",
        "cart",
        "Cart",
        "remove_from_cart",
        "purchase",
        " view",
        "",
        None,
    ),
    "product_id": (1, 1, 2, 3, 4, 0, -5, 2**63 - 1, -(2**63), None),
    "category_id": (5, 5, 10, 9, 0, -1, 2000000000000000001, 2000000000000000002, None),
    "category_code": (
        "a",
        "a.b",
        "a.b.c",
        "a.",
        ".b",
        "..",
        "A.b",
        "a>b",
        "～.x",
        "\U0001f600.x",
        "",
        None,
    ),
    "brand": ("acme", " ACME ", "Émile", "～", "\U0001f600", " ", "", None, None),
    "price": (
        2.5,
        2.5,
        0.125,
        19.99,
        0.0,
        -3.0,
        float("nan"),
        float("inf"),
        float("-inf"),
        None,
    ),
    "user_id": (1, 1, 2, 3, 4, 5, 2**63 - 1, 0, -1, None),
    "user_session": (
        *"abcdefghijklmnopqrstuvwxyz",
        "A",
        " a",
        "1:a",
        "é" * 1100,
        "",
        None,
    ),
    "load_no": (1, 14, 15, 21, 22, 28, 29, 42, 50),
}
_FILES = {
    "a b+c%20é.csv": [
        "",
        HEADER,
        record(1),
        "",
        record(1),
        "2024-03-10 02:30:00,cart",
        ",,,,,,,,",
    ],
    "quoted.csv": [
        '"brand",event_time,note',
        '"a, ""b""",2024-03-04T15:00:00.5+03:00,x',
        '"NA",junk,"y,z"',
        'c\\,"",',
    ],
    "ids.csv": [
        HEADER,
        record("9223372036854775807.9"),
        record("-9223372036854775808.9"),
        record("-0.9"),
    ],
    "overflow.csv": [HEADER, record(1), record("9223372036854775808")],
    "surplus.csv": [HEADER, record("x") + ",", record(2, "2024-02-30 10:00:00")],
    "_hidden.csv": [HEADER, record(11)],
    ".sub/folder=1.csv.gz": [HEADER, record(12)],
    "blank.csv": ["", ""],
}


def edge_case_events(count: int = 1500) -> list[dict]:
    rng = random.Random(7)
    events = []
    for _ in range(count):
        event_time = (
            rng.choice(_BASE_TIMES)
            + rng.choice(_TIME_OFFSETS)
            + rng.choice(_TIME_OFFSETS)
        )
        fields = {name: rng.choice(options) for name, options in _CHOICES.items()}
        events += [
            {"event_time": event_time if rng.random() > 0.02 else None, **fields}
        ] * rng.choice((1, 1, 1, 2))
    return events


def session_cap_boundary_events() -> list[dict]:
    """Build sessions of 5000 and 5001 valid events, in one load or across many, plus a far-future event."""
    start = datetime(2024, 3, 30, 22)
    session_specs = (
        ("at-cap", 5000, 41),
        ("over-cap", 5001, 41),
        ("over-cap-spread", 5001, None),
    )
    events = [
        event(
            "view",
            start + timedelta(seconds=index),
            user_session=name,
            load_no=load_no or 1 + index % 42,
        )
        for name, size, load_no in session_specs
        for index in range(size)
    ]
    future_event = event("view", datetime(2106, 2, 7, 6, 28, 16), load_no=50)
    return [
        *events,
        event("refund", user_session="at-cap"),
        event("view", None, user_session="at-cap"),
        future_event,
    ]


def write_edge_case_tables(source: Path, target: Path) -> None:
    """Copy the tables from `source` to `target`, appending the edge-case rows."""
    csv_lines = [
        {"file_name": name, "line_no": 2 * index + 3, "line_text": line}
        for name, lines in _FILES.items()
        for index, line in enumerate(lines)
    ]
    edge_case_tables = {
        "raw_events": raw_arrow(edge_case_events() + session_cap_boundary_events()),
        "csv_lines": pa.Table.from_pylist(csv_lines),
    }
    for name, extra_rows in edge_case_tables.items():
        source_table = pq.read_table(source / f"{name}.parquet").cast(extra_rows.schema)
        pq.write_table(
            pa.concat_tables([source_table, extra_rows]),
            target / f"{name}.parquet",
            row_group_size=4000,
        )
    for name in ("hwm_store", "session_labels"):
        shutil.copyfile(source / f"{name}.parquet", target / f"{name}.parquet")
