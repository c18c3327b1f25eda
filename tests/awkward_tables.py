"""Schema-conforming input tables that cover as many edge cases as possible.

All rows, including the corrupted payloads, are synthetic test data.
"""

import json
import math
from collections.abc import Iterator
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from rackgauge.functions.clock import MIN_VALID_EPOCH_MILLIS, MAX_VALID_EPOCH_MILLIS
from tests.builders import START_MS, Record, at, reading

RACKS = [f"site-{site}-rack-{number}" for site in "AB" for number in range(3)]
# The history crosses a year boundary, and the topic continues from the end of the history.
HISTORY_MINUTES = range(-4 * 1440, 5 * 1440, 30)
TOPIC_MINUTES = range(5 * 1440 - 360, 7 * 1440, 20)

# Per sensor: unit, baseline and daily amplitude. The cycles cross the alert thresholds.
_SIGNALS = {
    "temperature": ("C", 32, 5),
    "humidity": ("%", 86, 7),
    "pressure": ("hPa", 1010, 24),
}
_EDGE_CASE_FIELDS = {
    "sensor": [
        None,
        "",
        " ",
        "co2",
        "Temperature",
        "a/b=c",
        "007",
        "..",
        "温度",
        "x" * 300,
        "50%",
    ],
    "value": [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -100.0,
        2000.0,
        0.0,
        -5.5,
        35.0,
        90.0,
        990.0,
    ],
    "unit": [None, "", "F", "kPa", " c", 'line\nbreak "quoted"'],
    "source": [
        None,
        "",
        "-rack-",
        "site-A-rack-1 ",
        "site-A-rack-1-rack-2",
        "loose",
        "ü-rack-😀",
    ],
    "anomaly": [None, True],
    "timestamp": [
        None,
        0,
        -1,
        -1500,
        86_400_000,
        START_MS // 1000,
        START_MS * 10**6,
        -(2**63),
    ],
}
_EDGE_TIMES = [
    MIN_VALID_EPOCH_MILLIS - 1,
    MIN_VALID_EPOCH_MILLIS,
    MAX_VALID_EPOCH_MILLIS,
    MAX_VALID_EPOCH_MILLIS + 1,
]
_BAD_PAYLOADS = [
    None,
    "",
    "{}",
    "null",
    "[1, 2]",
    "not json",
    '{"sensor": "temperature", "value": 4',
    '{"sensor": "temperature", "value": 50, "timestamp": 1}],"x":[',
    '{"sensor": "temperature", "value": 50, "timestamp": 1}],"complete":true} junk',
    '],"readings":[{"sensor": "temperature", "value": 50, "timestamp": 1}',
    '{"sensor": 4, "value": 20, "timestamp": 1.5, "anomaly": "yes"}',
    '{"sensor": "humidity", "value": "95", "timestamp": 1736208000000}',
    '{"extra": {"value": 1},\n "value": 36, "sensor": "temperature"}',
]
_SENSOR_TYPES = {
    "sensor": ["temperature", "humidity", "pressure", "co2", "unused"],
    "unit": ["C", "%", "hPa", "ppm", "mm"],
    "nominal_low": [15.0, 30.0, 980.0, 350.0, 0.0],
    "nominal_high": [45.0, 95.0, 1040.0, 1400.0, 1.0],
    "alert_low": [None, 80.0, 990.0, None, None],
    "alert_high": [36.0, None, 1030.0, 1000.0, None],
}
_UNIT_CONVERSIONS = {
    "sensor": ["temperature", "pressure", "humidity", "co2"],
    "unit": ["F", "kPa", "ratio", "ratio"],
    "unit_offset": [-32.0, 0.0, 0.0, 0.0],
    "unit_factor": [5 / 9, 10.0, 100.0, 1e6],
}


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all input tables as Parquet, using a fixed seed for reproducibility."""
    random = Random(7)
    history = [
        *_generate_readings(random, HISTORY_MINUTES),
        *(reading(timestamp=ms) for ms in _EDGE_TIMES),
    ]
    history += [reading(600, 36.5)] * (len(history) // 2)
    streamed = list(_generate_readings(random, TOPIC_MINUTES)) + random.sample(
        history[:3000], 30
    )
    random.shuffle(history)
    tables = {
        "sensor_readings": pa.Table.from_pylist(history),
        "sensor_messages": pa.Table.from_pylist(
            list(_generate_messages(random, streamed))
        ),
        "posted_readings": pa.Table.from_pylist(
            list(_generate_posts(random.sample(streamed, 300)))
        ),
        "lookup_requests": pa.Table.from_pylist(list(_generate_requests(random))),
        "fault_reports": pa.Table.from_pylist(list(_generate_reports(random))),
        "sensor_types": pa.table(_SENSOR_TYPES),
        "unit_conversions": pa.table(_UNIT_CONVERSIONS),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _generate_readings(random: Random, minutes: range) -> Iterator[Record]:
    """Yield daily cycles with gaps, flatlines, tied timestamps, duplicates and corrupted fields."""
    for rack_index, rack in enumerate(RACKS):
        for sensor, (unit, baseline, amplitude) in _SIGNALS.items():
            value = float(baseline)
            for minute in minutes:
                segment = (minute // 240 + 3 * rack_index) % 17
                if segment == 0:
                    continue
                if segment != 8:
                    cycle = math.sin(minute / 1440 * math.tau + rack_index // 2)
                    value = round(
                        baseline + amplitude * (cycle + random.gauss(0, 0.1)), 2
                    )
                event_minute = minute + random.choice([0, 0, 0, 0.0101, 4.9999])
                row = reading(
                    event_minute, value, sensor=sensor, unit=unit, source=rack
                )
                yield row
                field = random.choice(list(_EDGE_CASE_FIELDS))
                corrupted = row | {field: random.choice(_EDGE_CASE_FIELDS[field])}
                extras = [row, row | {"value": float(baseline)}, corrupted, corrupted]
                yield from (extra for extra in extras if random.random() < 0.04)


def _generate_messages(random: Random, readings: list[Record]) -> Iterator[Record]:
    first, last = TOPIC_MINUTES[0], TOPIC_MINUTES[-1]
    arrivals = [
        (random.randrange(first, last), None, payload) for payload in _BAD_PAYLOADS * 2
    ]
    for row in readings:
        minute = ((row["timestamp"] or 0) - START_MS) / 60_000
        delay = random.choice([0, 0, 0, 0, 1, 2, 7, 7.001, 90, 1500, -20])
        arrivals.append(
            (min(max(minute + delay, first), last), row["sensor"], json.dumps(row))
        )
    offset = 16_000
    for minute, sensor, payload in sorted(arrivals, key=lambda arrival: arrival[0]):
        offset += random.choice([1, 1, 1, 1, 40])
        key = random.choice([sensor] * 20 + [None, "other"])
        yield {
            "msg_offset": offset,
            "msg_partition": random.choice([0, 0, 0, 0, 1, 5]),
            "arrived_at": at(minute),
            "msg_key": None if key is None else key.encode(),
            "msg_value": (
                None
                if payload is None
                else payload.encode().replace(b"not", b"\xff\xfe")
            ),
        }


def _generate_posts(readings: list[Record]) -> Iterator[Record]:
    for post_id, body in enumerate([*map(json.dumps, readings), *_BAD_PAYLOADS]):
        yield {"post_id": post_id, "received_at": at(post_id), "body": body}


def _generate_requests(random: Random) -> Iterator[Record]:
    for lookup_id in range(300):
        start, end = _random_period(random)
        jitter = timedelta(microseconds=random.choice([0, 0, -1, 999]))
        yield {
            "lookup_id": lookup_id,
            "requested_at": at(random.choice(HISTORY_MINUTES)) + jitter,
            "route": random.choice(
                ["latest", "anomalies"] * 4 + ["health", "Latest", None]
            ),
            "sensor": random.choice([*_SIGNALS, *_SIGNALS, "co2", "", None]),
            "range_start": start,
            "range_end": end,
        }


def _generate_reports(random: Random) -> Iterator[Record]:
    for report_id in range(200):
        start, end = _random_period(random)
        yield {
            "report_id": report_id,
            "sensor": random.choice([*_SIGNALS] * 4 + ["", None]),
            "source": random.choice(RACKS[:4] * 3 + ["SITE-A-RACK-1", None]),
            "started_at": start,
            "ended_at": end,
            "cause": random.choice(["bias", "stuck", "drift", "", None]),
        }


def _random_period(random: Random) -> list:
    start = random.choice(HISTORY_MINUTES) + random.choice([0, 0, 0.001])
    end = start + random.choice([-60, 0, 30, 120, 600, 3000])
    return [None if random.random() < 0.1 else at(minute) for minute in (start, end)]
