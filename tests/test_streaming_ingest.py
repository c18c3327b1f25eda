"""Test streaming ingest jobs across micro-batches, restarts and failures."""

import json
import logging
import time
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from rackgauge.session import temporary_settings
from rackgauge.sources.table import MaintainedTable
from rackgauge.streaming import ingest
from rackgauge.streaming.monitor import LagMonitor, offset_backlog
from rackgauge.streaming.runner import await_all, running
from tests.builders import (
    HOT,
    at,
    publish_payloads,
    delete_last_commit,
    reading,
    make_raw_readings,
    values,
)


def read_window_counts(stream):
    return values(stream.lake.consumption.read(), "window_start", "obs_count")


def run_window_aggregation(stream, *batches, drop_replays=False):
    for minutes in batches:
        publish_payloads(stream.topic, *map(reading, minutes))
        await_all(ingest.start_consumption_zone(stream, drop_replays))
    return read_window_counts(stream)


def test_zones_use_expected_file_formats_and_partition_layout(stream, lake):
    start_time = datetime.now(UTC) - timedelta(seconds=1)
    publish_payloads(
        stream.topic, reading(0, HOT), reading(10), reading(0, 2000.0), b""
    )
    ingest.run_ingest(stream)

    day_partition = "sensor=temperature/event_year=2025/event_month=1/event_day=1"
    assert list(Path(lake.curated.path, day_partition).glob("*.snappy.parquet"))
    assert list(Path(lake.consumption.path, "sensor=temperature").glob("*.parquet"))
    (raw_file,) = Path(lake.raw.path).rglob("*.json")
    records = [json.loads(line) for line in raw_file.read_text().splitlines()]
    assert [record["is_anomaly"] for record in records] == [True, False]
    ingest_time = datetime.fromisoformat(records[0]["ingest_time"])
    assert start_time <= ingest_time <= datetime.now(UTC)
    parts = ("year", "month", "day", "hour")
    assert raw_file.parts[-5:-1] == tuple(
        f"ingest_{part}={getattr(ingest_time, part)}" for part in parts
    )


def test_late_readings_are_counted_until_window_closes(stream):
    assert run_window_aggregation(stream, [0, 6.99]) == []
    assert run_window_aggregation(stream, [1, 7]) == [(at(0), 2)]
    assert run_window_aggregation(stream, [2, 5, 12]) == [(at(0), 2), (at(5), 3)]


def test_deduplicates_across_restarts(stream):
    assert run_window_aggregation(stream, [0, 0, 1], [1, 2, 30], drop_replays=True) == [
        (at(0), 3)
    ]


@pytest.mark.parametrize("drop_replays", [False, True])
def test_state_store_retains_only_open_window(stream, drop_replays):
    publish_payloads(stream.topic, *map(reading, range(0, 100, 10)))
    query = ingest.start_consumption_zone(stream, drop_replays)
    await_all(query)
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 1


def test_max_clock_lead_prevents_future_timestamps_from_closing_windows(stream):
    guarded_stream = replace(stream, max_clock_lead=timedelta(hours=1))
    assert run_window_aggregation(guarded_stream, [0, 10**6], [1, 30]) == [(at(0), 2)]


def test_batch_replay_after_crash_is_idempotent(stream, lake):
    publish_payloads(stream.topic, reading(0), reading(10))
    ingest.run_ingest(stream)
    for job in ("raw", "curated", "consumption"):
        delete_last_commit(lake, job)
    publish_payloads(stream.topic, reading(11), reading(30))
    ingest.run_ingest(stream)
    assert lake.raw.read().count() == lake.curated.read().count() == 4
    assert read_window_counts(stream) == [(at(0), 1), (at(10), 2)]


def test_zone_failure_stops_ingest_and_rerun_recovers(spark, stream, lake, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("no space left")

    publish_payloads(stream.topic, reading(0), reading(10))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="no space"
    ):
        patch.setattr(MaintainedTable, "append_batch", raise_disk_full)
        ingest.run_ingest(stream)
    assert not spark.streams.active
    ingest.run_ingest(stream)
    assert lake.raw.read().count() == lake.curated.read().count() == 2
    assert read_window_counts(stream) == [(at(0), 1)]


def simulate_partial_offset_write(lake, job):
    """Simulate an interrupted offset log write with a synthetic, truncated temp file."""
    offsets_dir = Path(lake.checkpoint(job), "offsets")
    offsets_dir.mkdir(parents=True)
    partial_file = offsets_dir / ".0.00000000-0000-0000-0000-000000000000.tmp"
    partial_file.write_text("v1")
    return partial_file


def test_job_restarts_after_interrupted_first_offset_write(spark, stream, lake):
    publish_payloads(stream.topic, reading(0), reading(10))
    partial_file = simulate_partial_offset_write(lake, "consumption")
    original_conf = spark.conf.getAll
    ingest.run_ingest(stream)
    assert read_window_counts(stream) == [(at(0), 1)]
    assert partial_file.exists() and spark.conf.getAll == original_conf


def test_rejects_checkpoint_with_state_but_no_offsets(stream, lake):
    publish_payloads(stream.topic, reading(0), reading(10))
    simulate_partial_offset_write(lake, "consumption")
    Path(lake.checkpoint("consumption"), "state", "0").mkdir(parents=True)
    with pytest.raises(StreamingQueryException, match="CHECKPOINT_LOCATION_NOT_EMPTY"):
        await_all(ingest.start_consumption_zone(stream))


def test_each_message_is_either_curated_or_quarantined_intact(stream, lake, rule_table):
    malformed_payload = b"\xff\x00 made up\n"
    publish_payloads(
        stream.topic, reading(), reading(sensor="lux"), malformed_payload, None
    )
    for _ in range(2):
        await_all(*ingest.start_validated_ingest(stream, rule_table))
    assert values(lake.curated.read(), "sensor") == ["temperature"]
    quarantined = values(lake.quarantine.read(), "reason", "msg_value")
    assert quarantined[:2] == [("malformed", None), ("malformed", malformed_payload)]
    assert [reason for reason, _ in quarantined[2:]] == ["unknown_sensor"]


def test_jobs_with_trigger_interval_run_concurrently_on_two_lakes(stream, lake):
    publish_payloads(stream.topic, reading())
    lakes = [lake, replace(lake, root=f"{lake.root}-copy")]
    streams = [
        replace(stream, lake=target_lake, interval=timedelta(0))
        for target_lake in lakes
    ]
    with running(*map(ingest.start_archive, streams)) as queries:
        for query in queries:
            query.processAllAvailable()
            assert query.isActive
    assert [target_lake.archive.read().count() for target_lake in lakes] == [1, 1]


def test_job_leaves_session_conf_unchanged(spark, stream):
    original_conf = spark.conf.getAll
    publish_payloads(stream.topic, reading())
    query = ingest.start_consumption_zone(
        replace(stream, state_partitions=2), drop_replays=True
    )
    await_all(query)
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert spark.conf.getAll == original_conf


def test_lag_monitor_warns_of_growing_backlog_across_restarts(stream, caplog):
    limited_stream = replace(stream, max_per_batch=2)
    for n_messages in (2, 6):
        publish_payloads(limited_stream.topic, *[reading()] * n_messages)
        monitor = LagMonitor(limited_stream)
        with caplog.at_level(logging.WARNING, "rackgauge"):
            monitor.watch(ingest.start_raw_zone(limited_stream))
    assert values(monitor.table.read(), "batch_id", "backlog") == [
        (0, 0),
        (1, 4),
        (2, 2),
        (3, 0),
    ]
    assert caplog.messages == ["The backlog of raw has grown to 4"]


def test_lag_monitor_counts_files_once_and_retains_expired_file_counts(stream):
    monitor = LagMonitor(stream)
    for n_messages in (3, 2):
        publish_payloads(stream.topic, *[reading()] * n_messages)
        monitor.watch(ingest.start_raw_zone(stream))
        for file in Path(stream.topic.path).rglob("*.parquet"):
            file.unlink()
    assert values(monitor.table.read(), "messages_read", "backlog") == [(3, 0), (5, 0)]


def test_toggling_rate_limit_preserves_windows_for_out_of_order_backlog(stream):
    assert run_window_aggregation(stream, [0, 10]) == [(at(0), 1)]
    limited_stream = replace(stream, max_per_batch=7)
    publish_payloads(stream.topic, *map(reading, Random(1).sample(range(30), 30)))
    query = ingest.start_consumption_zone(limited_stream)
    await_all(query)
    assert max(progress.numInputRows for progress in query.recentProgress) <= 7
    closed_windows = [(at(0), 1), (at(5), 5), (at(10), 6), (at(15), 5), (at(20), 5)]
    assert read_window_counts(stream) == closed_windows
    assert run_window_aggregation(stream, [26, 40]) == [*closed_windows, (at(25), 6)]


def test_rate_limited_ingest_emits_windows_for_all_sensors(spark, stream, lake):
    sensors = ("humidity", "pressure", "temperature")
    rows = [
        reading(minute, sensor=sensor) for sensor in sensors for minute in range(18)
    ]
    stream.topic.publish(make_raw_readings(spark, rows))
    await_all(ingest.start_consumption_zone(replace(stream, max_per_batch=18)))
    assert values(lake.consumption.read(), "sensor", "obs_count") == sorted(
        (sensor, 5) for sensor in sensors * 3
    )


def test_only_windowed_jobs_sort_rate_limited_backlog(spark, stream, lake):
    publish_payloads(stream.topic, *map(reading, (20, 10, 0)))
    ingest.run_ingest(replace(stream, max_per_batch=9))
    arrival_offsets = values(stream.topic.read(), "msg_offset")

    def read_staged_offsets(job):
        (segment,) = Path(lake.checkpoint(job), "intake").rglob("*.parquet")
        return [row.msg_offset for row in spark.read.parquet(str(segment)).collect()]

    assert (
        read_staged_offsets("raw") == read_staged_offsets("curated") == arrival_offsets
    )
    assert read_staged_offsets("consumption") == arrival_offsets[::-1]
    assert lake.raw.read().count() == lake.curated.read().count() == 3
    assert read_window_counts(stream) == [(at(0), 1), (at(10), 1)]


def test_interrupted_rate_limited_run_writes_rows_exactly_once(
    stream, lake, monkeypatch
):
    original_append_batch = MaintainedTable.append_batch

    def fail_after_second_batch(table, batch_df, batch_id):
        original_append_batch(table, batch_df, batch_id)
        assert batch_id < 1

    publish_payloads(stream.topic, *map(reading, range(24)))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MaintainedTable, "append_batch", fail_after_second_batch)
        await_all(ingest.start_curated_zone(replace(stream, max_per_batch=6)))
    with pytest.raises(ValueError, match="segments of 2 messages"):
        ingest.start_curated_zone(replace(stream, max_per_batch=1))
    await_all(ingest.start_curated_zone(replace(stream, max_per_batch=5)))
    assert values(lake.curated.read(), "event_time") == list(map(at, range(24)))


def test_running_rate_limited_job_consumes_new_messages(stream, lake):
    limited_stream = replace(stream, max_per_batch=3, interval=timedelta(0))
    with running(ingest.start_archive(limited_stream)) as (query,):
        publish_payloads(stream.topic, *[reading()] * 5)
        deadline = time.monotonic() + 60
        while sum(batch_sizes := [p.numInputRows for p in query.recentProgress]) < 5:
            assert time.monotonic() < deadline
            time.sleep(0.1)
    assert max(batch_sizes) == 3
    assert lake.archive.read().count() == 5


def test_state_partitions_default_to_session_shuffle_partitions(spark, stream):
    publish_payloads(stream.topic, reading())
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "5"}, override=True
    ):
        query = ingest.start_consumption_zone(stream)
    await_all(query)
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 5


def test_quarantined_sensor_is_excluded_from_windows(stream, lake, rule_table):
    publish_payloads(stream.topic, reading(), reading(sensor="lux"), reading(10))
    await_all(*ingest.start_ingest(stream, validate_by=rule_table))
    assert values(lake.consumption.read(), "sensor") == ["temperature"]


def test_kafka_backlog_is_computed_from_offsets():
    source_progress = {
        "latestOffset": {"t": {"0": 10, "1": 7}},
        "endOffset": {"t": {"0": 4}},
    }
    assert offset_backlog(source_progress) == 13
    assert offset_backlog({"latestOffset": {"logOffset": 3}}) is None
