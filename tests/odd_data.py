"""A small test dataset with many edge cases. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dayfold.functions.instants import (
    DAY_MS,
    MIN_TIMESTAMP_MS,
    HOUR_MS,
    MAX_TIMESTAMP_MS,
    MINUTE_MS,
)
from dayfold.sources.dataset import TABLES

FEB_26_MS = 1_708_905_600_000
MAX_LONG = 2**63 - 1

IDS = [
    "a",
    "a ",
    " a",
    "A",
    "b",
    "b,c",
    'it\'s "x"',
    "探头",
    "𝒳",
    "￮",
    "c\r\n",
    "d\\",
    "",
    "null",
    "e" * 400,
    None,
]
TEMPERATURES = [
    60.5,
    60.51,
    60.49,
    0.0,
    -0.0,
    5e-4,
    1e7,
    -999.0,
    200.0,
    math.nan,
    math.inf,
    -math.inf,
    None,
]
TIMESTAMPS = [
    None,
    0,
    -1,
    MIN_TIMESTAMP_MS,
    MIN_TIMESTAMP_MS - 1,
    MAX_TIMESTAMP_MS,
    MAX_TIMESTAMP_MS + 1,
    MAX_LONG,
    -MAX_LONG - 1,
    515_523_600_000,
]
TIMESTAMP_STRINGS = [
    "",
    "-1",
    "+5",
    "1.5",
    " 5",
    "٣",
    "9" * 25,
    "0" * 30 + "7",
    "'7'",
    "'+7'",
    "--1",
    str(MAX_TIMESTAMP_MS + 1),
]
CLIENTS = [
    "c1",
    "'c1'",
    "C1",
    "' c1'",
    "'two words'",
    "'it''s'",
    "d'x",
    "''",
    "",
    "a,b",
    'q"q',
    "l\\",
    "'x\ny'",
    "手机",
]
MALFORMED_MESSAGES = [
    None,
    "",
    "\r\n",
    "\r\n\r\n",
    "    ",
    "1 a b",
    "1 a b c d e",
    "1 a b c d\n",
    "1 a b c d\r",
    "1 a b 'c d",
    "1 a b 'c'x d",
    "1 a b ''' d",
    "1 a b '''' d",
    "1 a b '\r' '\r\n'",
    "1\ta\tb\tc\td",
    '# a \\N null ""',
    "1 a b c d\r\n2 a b c d\r\n",
    f"{FEB_26_MS} a b c d\r\n{FEB_26_MS}999\ta\tb\tc\td",
    f"{FEB_26_MS} a b c d\r\ncut",
    " 2024-02-26T00:00:00Z a b c d",
    "2024-02-30T00:00:00Z a b c d",
    "1 a b '" + "x''" * 5_000 + "' d",
]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[sql_type])
            for i, (name, sql_type) in enumerate(fields)
        }
    )


def write_table(path: Path, rows: Sequence[tuple], schema: str) -> None:
    pq.write_table(arrow_table(rows, schema), path)


def write_empty_data_set(output_dir: Path) -> str:
    for name, schema in TABLES.items():
        write_table(output_dir / f"{name}.parquet", [], schema)
    return str(output_dir)


def write_edge_case_data_set(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    messages = generate_edge_case_messages(rng)
    tables = {
        "readings": generate_edge_case_readings(rng),
        "log_messages": messages,
        "landed_log": _generate_landed_log(rng, messages),
        "reading_lines": _generate_reading_lines(rng),
        "events": _generate_events(),
        **_generate_lookup_tables(rng),
        "message_senders": [
            (offset, partition, offset % 3 or None)
            for partition, offset, *_ in messages[50:] * 2
        ],
    }
    for name, rows in tables.items():
        write_table(
            output_dir / f"{name}.parquet", rng.sample(rows, len(rows)), TABLES[name]
        )
    return str(output_dir)


def generate_edge_case_readings(rng: random.Random, count: int = 600) -> list[tuple]:
    """Generate readings in arrival order, about half from one sensor, with timestamps clustered at window boundaries."""
    rows = []
    arrived_ms = FEB_26_MS - HOUR_MS
    for i in range(count):
        arrived_ms += rng.choices(
            [0, 5 * MINUTE_MS, HOUR_MS, 12 * HOUR_MS], [60, 40, 5, 0.5]
        )[0]
        lag_ms = rng.choice(
            [0, 0, 0, HOUR_MS, -10 * MINUTE_MS, 6 * HOUR_MS]
        ) + rng.choice([-1, 0, 0, 1])
        edge_case_timestamps = [
            *TIMESTAMPS,
            arrived_ms // 1000,
            arrived_ms * 1000 + 999,
            arrived_ms - 7 * DAY_MS,
        ]
        measurement = (
            "a" if rng.random() < 0.5 else rng.choice(IDS),
            (
                rng.choice(edge_case_timestamps)
                if rng.random() < 0.1
                else arrived_ms - lag_ms
            ),
            (
                rng.choice(TEMPERATURES)
                if rng.random() < 0.2
                else rng.randint(4_500, 7_500) / 100
            ),
        )
        if rows and rng.random() < 0.15:
            measurement = rng.choice(rows)[1:4]
        rows.append((i**3 - 1_000, *measurement, arrived_ms))
    return rows


def generate_edge_case_messages(rng: random.Random, count: int = 600) -> list[tuple]:
    """Generate log messages in arrival order, skewed towards one partition, client and ad."""
    rows = []
    offsets = {0: -3, 1: 2**40, 2: 0}
    appended_ms = FEB_26_MS - HOUR_MS
    for i in range(count):
        appended_ms += (
            6 * DAY_MS
            if i == count * 2 // 3
            else rng.choices([0, 30 * MINUTE_MS], [4, 1])[0]
        )
        event_time_ms = (
            appended_ms
            - rng.choice([0, 0, 30 * MINUTE_MS, HOUR_MS, DAY_MS])
            + rng.choice([-1, 0, 0, 1])
        )
        fields = [
            (
                rng.choice(
                    [*TIMESTAMP_STRINGS, str(MIN_TIMESTAMP_MS), str(MAX_TIMESTAMP_MS)]
                )
                if rng.random() < 0.1
                else str(event_time_ms)
            ),
            rng.choice(["7"] * 9 + ["'7'", "07", "+8", "null", "", "2147483648"]),
            rng.choice(["1", "2", "-2147483648", "x"]),
            "c1" if rng.random() < 0.5 else rng.choice(CLIENTS),
            rng.choice(["1", "1", "1", "2", "2", "'2'", "3", "02", ""]),
        ]
        value = " ".join(fields) + rng.choice(["\r\n", "\r\n", ""])
        if rng.random() < 0.1:
            value = rng.choice(MALFORMED_MESSAGES)
        elif rows and rng.random() < 0.1:
            value = rng.choice(rows)[3]
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choices([1, 2, 10**6], [20, 2, 1])[0]
        rows.append((partition, offsets[partition], appended_ms, value))
    return rows


def _generate_landed_log(rng: random.Random, messages: Sequence[tuple]) -> list[tuple]:
    values = [value for *_, value in messages if value is not None]
    partition_values = [
        *[f"202402{day}" for day in (23, 24, 25, 26, 27, 29)],
        "00000000",
        "2024-02",
        "20240226\n",
    ]
    return [
        (
            value if rng.random() < 0.05 else value.removesuffix("\r\n"),
            rng.choice(partition_values),
            rng.choice("xyz"),
        )
        for value in rng.choices(values, k=400)
    ]


def _generate_reading_lines(rng: random.Random) -> list[tuple]:
    templates = {
        "comma": "{0},{2},{1}",
        "record": "SensorReading({0},{1},{2})",
        "spaced": "{0} {1} {2}",
    }
    temperature_strings = [
        "61.0",
        "-0.0",
        "5.0E-4",
        "null",
        "NaN",
        "-Infinity",
        "61",
        "+1.0",
        "1.0e3",
        "1,5",
        "1.0d",
        "",
    ]
    rows = [("", layout, "f") for layout in templates] + [
        ("SensorReading(", "record", "f")
    ]
    for _ in range(400):
        layout = rng.choice(list(templates))
        raw_timestamp = (
            rng.choice([*TIMESTAMP_STRINGS, "null"])
            if rng.random() < 0.3
            else FEB_26_MS + rng.randint(-1, 0)
        )
        line = templates[layout].format(
            rng.choice(IDS), raw_timestamp, rng.choice(temperature_strings)
        )
        declared_layout = rng.choices([layout, "comma", "other"], [18, 1, 1])[0]
        rows.append(
            (
                line + rng.choices(["", " ", ",x", "\r\n"], [17, 1, 1, 1])[0],
                declared_layout,
                "f",
            )
        )
    return rows


def _generate_events() -> list[tuple]:
    timestamps = [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999_001),
        datetime(2024, 3, 10, 2, 30, 0, 999_999),
    ]
    return [
        (1, ts, user, "view", value, "{}")
        for ts in timestamps
        for user in (None, -7)
        for value in TEMPERATURES
    ]


def _generate_lookup_tables(rng: random.Random) -> dict[str, list[tuple]]:
    labels = [
        None,
        "",
        "61.0",
        "-5",
        "1.0E-4",
        "1.",
        "1e5",
        "5\n",
        "day",
        "Day ",
        "𝒳",
        "￮",
        "l" * 40_000,
    ]
    filter_ids = [
        "a",
        "a",
        "a ",
        "B",
        "b,c",
        "探头",
        "𝒳\t",
        "c\r\n",
        "d\\",
        'it\'s "x"',
        "",
        "unused",
        None,
    ]
    load_times = [
        FEB_26_MS - 9 * DAY_MS,
        FEB_26_MS + HOUR_MS,
        FEB_26_MS + DAY_MS,
        FEB_26_MS + 3 * DAY_MS,
        FEB_26_MS + 99 * DAY_MS,
    ]
    stored_sensor_ids = ["a", "a", "A", "b ", "", "gone", None, None]
    city_ids = [1, 1, 2, 3, 99, None]
    dept_ids = [None, *range(1, 25)]
    return {
        "filter_id": [(rng.choice(filter_ids), rng.choice(labels)) for _ in range(60)],
        "filter_loads": [(FEB_26_MS + 2 * DAY_MS, None)]
        + [(ms, rng.choice(filter_ids)) for ms in load_times * 12],
        "temperatures": [
            (sensor, rng.choice(TEMPERATURES)) for sensor in stored_sensor_ids
        ],
        "sensor_registry": [
            (sensor, rng.choice(city_ids), rng.choice(dept_ids)) for sensor in IDS[:-3]
        ],
        "dept": [
            (rng.choice(dept_ids), rng.choice(labels), rng.choice([*dept_ids, 99]), 1)
            for _ in range(40)
        ],
        "city": [
            (1, "Twin"),
            (2, "Twin"),
            (3, None),
            (-MAX_LONG - 1, ""),
            (MAX_LONG, ' 北京, "x" '),
        ],
    }
