"""Streaming jobs that ingest the topic into the data lake.

Each zone is written by a separate query with exactly-once semantics. The zones commit
independently, so they are eventually consistent with each other.
"""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rackgauge.operators.cleaning import (
    nullify_blank_sensor,
    curate,
    with_ingest_partitions,
)
from rackgauge.operators.messages import (
    filter_valid,
    parse_readings,
    validate,
    parse_extra_fields,
)
from rackgauge.sources.repairs import RepairLog
from rackgauge.streaming.runner import Stream, await_all
from rackgauge.streaming.windows import closed_window_stats


def run_ingest(stream: Stream, drop_replays: bool = False) -> None:
    """Ingest into the raw, curated and consumption zones, failing as soon as any query fails."""
    await_all(*start_ingest(stream, drop_replays))


def start_ingest(
    stream: Stream, drop_replays: bool = False, validate_by: DataFrame | None = None
) -> list[StreamingQuery]:
    """Start the three zone queries, plus the quarantine query if validation rules are given."""
    start_fns = [
        partial(start_raw_zone, stream),
        partial(start_curated_zone, stream, validate_by),
        partial(start_consumption_zone, stream, drop_replays, validate_by),
    ]
    if validate_by is not None:
        start_fns.append(partial(start_quarantine, stream, validate_by))
    return _start_all(*start_fns)


def start_raw_zone(stream: Stream) -> StreamingQuery:
    """Append valid readings to the raw zone, tagged with their ingestion time."""
    readings = with_ingest_partitions(stream.readings("raw"))
    return stream.start("raw", stream.lake.raw.stream_writer(readings))


def start_curated_zone(
    stream: Stream, validate_by: DataFrame | None = None
) -> StreamingQuery:
    """Append valid readings to the curated zone, including late arrivals.

    If a ``validate_by`` rule table is given, readings that belong in the quarantine are excluded.
    Readings backfilled by a repair while the stream was down are always skipped.
    """
    zone = stream.lake.curated
    repair_log = RepairLog(stream.lake)
    zone.create()

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        zone.append_batch(repair_log.unrepaired(batch), batch_id)

    parsed = filter_valid(parse_readings(stream.messages("curated")), validate_by)
    readings = parse_extra_fields(
        curate(parsed, stream.catalog), stream.lake.added_fields
    )
    return stream.start(
        "curated", zone.conform(readings).writeStream.foreachBatch(append_batch)
    )


def start_consumption_zone(
    stream: Stream, drop_replays: bool = False, validate_by: DataFrame | None = None
) -> StreamingQuery:
    """Append aggregates of curated readings to the consumption zone as each window closes."""
    readings = nullify_blank_sensor(
        stream.credible_readings("consumption", validate_by)
    )
    window_stats = closed_window_stats(
        readings, stream.window_size, stream.lateness, drop_replays
    )
    writer = stream.lake.consumption.stream_writer(window_stats)
    return stream.start("consumption", writer, large_state=drop_replays)


def start_archive(stream: Stream) -> StreamingQuery:
    """Append every message, valid or not, to the archive from which the zones can be rebuilt."""
    messages = with_ingest_partitions(stream.messages("archive"))
    return stream.start("archive", stream.lake.archive.stream_writer(messages))


def start_quarantine(stream: Stream, sensor_types: DataFrame) -> StreamingQuery:
    """Append invalid messages to the quarantine with their original payload and rejection reason."""
    validated = validate(
        parse_readings(stream.messages("quarantine")), sensor_types, check_time=True
    )
    rejected = validated.withColumnRenamed("reject_reason", "reason").dropna(
        subset="reason"
    )
    return stream.start("quarantine", stream.lake.quarantine.stream_writer(rejected))


def start_validated_ingest(
    stream: Stream, sensor_types: DataFrame
) -> list[StreamingQuery]:
    """Route each message to either the curated zone or the quarantine."""
    return _start_all(
        partial(start_curated_zone, stream, sensor_types),
        partial(start_quarantine, stream, sensor_types),
    )


def _start_all(*start_fns: Callable[[], StreamingQuery]) -> list[StreamingQuery]:
    """Start all queries. If one fails to start, stop those already running."""
    with ExitStack() as cleanup:
        queries = []
        for start_fn in start_fns:
            queries.append(start_fn())
            cleanup.callback(queries[-1].stop)
        cleanup.pop_all()
    return queries
