"""Helpers for building small test inputs and collecting results as Python values."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rackgauge import schemas
from rackgauge.operators.cleaning import enrich
from rackgauge.session import create_local_df
from rackgauge.sources.lake import Lake
from rackgauge.sources.topic import FolderTopic

Record = Mapping[str, Any]

START = datetime(2025, 1, 1, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000
RACK = "site-A-rack-1"
NORMAL, HOT = 20.0, 40.0

_offsets = count()


def at(minute: float) -> datetime:
    """Return the timestamp ``minute`` minutes after ``START``."""
    return START + timedelta(minutes=minute)


def reading(minute: float = 0, value: float | None = NORMAL, **fields: Any) -> Record:
    """Build a temperature reading for ``RACK``, with ``fields`` overriding the defaults."""
    defaults = {"sensor": "temperature", "unit": "C", "source": RACK, "anomaly": False}
    return (
        defaults
        | {"value": value, "timestamp": START_MS + round(minute * 60_000)}
        | fields
    )


def make_message(payload: Record | bytes | None, **fields: Any) -> Record:
    """Build a message at the next offset, with a reading or raw bytes as its payload."""
    encoded = json.dumps(payload).encode() if isinstance(payload, Mapping) else payload
    metadata = {"msg_partition": 0, "msg_offset": next(_offsets), "arrived_at": START}
    return metadata | {"msg_key": b"temperature", "msg_value": encoded} | fields


def make_raw_readings(spark: SparkSession, readings: Iterable[Record]) -> DataFrame:
    """Build a DataFrame of unprocessed readings."""
    return create_local_df(spark, list(readings), schemas.READING_SCHEMA)


def make_flagged_readings(spark: SparkSession, readings: Iterable[Record]) -> DataFrame:
    """Build a DataFrame of enriched readings, the input that most operators expect."""
    return enrich(make_raw_readings(spark, readings))


def messages(
    spark: SparkSession, payloads: Iterable[Record | bytes | None]
) -> DataFrame:
    return create_local_df(
        spark, [make_message(payload) for payload in payloads], schemas.MESSAGE_SCHEMA
    )


def publish_payloads(topic: FolderTopic, *payloads: Record | bytes | None) -> None:
    """Append the payloads to the topic as a single file."""
    topic.append(messages(topic.spark, payloads).coalesce(1))


def delete_last_commit(lake: Lake, job: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(lake.checkpoint(job), "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values (tuples for multiple columns), with nulls first and UTC timestamps."""
    records = [tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()]
    records.sort(key=lambda record: [(value is not None, value) for value in record])
    return [record[0] for record in records] if len(columns) == 1 else records
