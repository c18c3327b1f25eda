"""Streaming ingestion of the recorded topic into the data lake zones."""

import math
from dataclasses import replace
from datetime import UTC, datetime
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackgauge.functions.clock import utc_date
from rackgauge.jobs.end_to_end import run_report_pipeline
from rackgauge.jobs.reporting import summarize_zones
from rackgauge.operators.reports import group_by_sensor_day
from rackgauge.operators.windows import ALLOWED_LATENESS
from rackgauge.plans.inputs import (
    lake_after_daily_runs,
    create_lake,
    create_topic,
    create_recorded_stream,
)
from rackgauge.schemas import POSITION_KEYS
from rackgauge.sources.dataset import Dataset
from rackgauge.sources.lake import INGEST_KEYS
from rackgauge.streaming import ingest
from rackgauge.streaming.monitor import LagMonitor
from rackgauge.streaming.replay import replay_in_stages
from rackgauge.streaming.runner import Stream, await_all


def stream_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into the raw, curated and consumption zones and summarize each by sensor type."""
    stream = create_recorded_stream(spark, data_dir)
    ingest.run_ingest(stream)
    return summarize_zones(stream.lake, by=["sensor"])


def stream_to_lake_restart(
    spark: SparkSession,
    data_dir: str,
    stopped_at: datetime = datetime(2025, 1, 7, tzinfo=UTC),
) -> DataFrame:
    """Return zone counts after each of three ingestion runs.

    The runs process the messages before ``stopped_at``, the remaining messages, and no new data.
    """
    lake = create_lake(spark)
    stream = Stream(create_topic(lake), lake)
    messages = Dataset(spark, data_dir).topic().read()
    is_before_stop = F.col("arrived_at") < stopped_at
    run_summaries = []
    for run, new_messages in enumerate(
        [messages.filter(is_before_stop), messages.filter(~is_before_stop), None], 1
    ):
        if new_messages is not None:
            stream.topic.append(new_messages)
        ingest.run_ingest(stream)
        summary = summarize_zones(lake)
        run_summaries.append(
            summary.select(F.lit(run).alias("run"), "zone", "n_rows", "n_readings")
        )
    return reduce(DataFrame.unionByName, run_summaries)


def stream_schema_upgrade(
    spark: SparkSession,
    data_dir: str,
    upgraded_at: datetime = datetime(2025, 1, 7, tzinfo=UTC),
) -> DataFrame:
    """Evolve the curated schema with firmware and battery fields and summarize old and new rows."""
    lake = create_lake(spark)
    stream = Stream(create_topic(lake), lake)
    messages = Dataset(spark, data_dir).messages()
    stream.topic.append(messages.filter(F.col("arrived_at") < upgraded_at))
    await_all(ingest.start_curated_zone(stream))

    lake.add_fields("fw string, battery struct<value double, unit string>")
    stream.topic.append(messages.filter(F.col("arrived_at") >= upgraded_at))
    await_all(ingest.start_curated_zone(stream))
    battery_level = F.col("battery.value")
    summary = group_by_sensor_day(lake.curated.read(), "fw").agg(
        F.count("*").alias("n_readings"),
        F.avg("value").alias("mean_val"),
        F.min(F.when(F.abs(battery_level) < math.inf, battery_level)).alias(
            "min_battery"
        ),
    )
    return summary.select("sensor", "dt", "fw", "n_readings", "mean_val", "min_battery")


def raw_zone_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write flagged readings as JSON Lines partitioned by ingestion hour and read them back."""
    stream = create_recorded_stream(spark, data_dir)
    await_all(ingest.start_raw_zone(stream))
    return stream.lake.raw.read().drop("ingest_time", *INGEST_KEYS)


def curated_zone_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write flagged readings as Parquet partitioned by sensor and event date and read them back."""
    stream = create_recorded_stream(spark, data_dir)
    await_all(ingest.start_curated_zone(stream))
    return stream.lake.curated.read().drop(*POSITION_KEYS)


def consumption_zone_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 5-minute statistics per sensor type as each window is finalized and read them back."""
    stream = create_recorded_stream(spark, data_dir)
    await_all(ingest.start_consumption_zone(stream))
    return stream.lake.consumption.read()


def stream_deduplicated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized windows computed from deduplicated readings."""
    stream = create_recorded_stream(spark, data_dir)
    await_all(ingest.start_consumption_zone(stream, drop_replays=True))
    return stream.lake.consumption.read()


def stream_late_data_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized windows from a daily replay, where the watermark drops late readings."""
    return lake_after_daily_runs(
        spark, data_dir, ingest.start_consumption_zone
    ).consumption.read()


def stream_clock_guarded_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily replay windows, preventing fast sender clocks from finalizing them early."""
    lake = lake_after_daily_runs(
        spark, data_dir, ingest.start_consumption_zone, ALLOWED_LATENESS
    )
    return lake.consumption.read()


def raw_payload_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every message byte for byte and return the stored metadata with payload checksums."""
    stream = create_recorded_stream(spark, data_dir)
    await_all(ingest.start_archive(stream))
    return stream.lake.archive.read().select(
        *POSITION_KEYS,
        "arrived_at",
        F.lower(F.hex("msg_key")).alias("key_hex"),
        F.octet_length("msg_value").cast("bigint").alias("n_bytes"),
        F.sha2("msg_value", 256).alias("payload_sha256"),
    )


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stream and return the quarantined messages with their rejection reasons."""
    stream = create_recorded_stream(spark, data_dir)
    await_all(
        *ingest.start_validated_ingest(stream, Dataset(spark, data_dir).sensor_types())
    )
    n_bytes = F.octet_length("msg_value").cast("bigint").alias("n_bytes")
    return stream.lake.quarantine.read().select(
        *POSITION_KEYS, "arrived_at", "reason", n_bytes
    )


def stream_backlog_drain(
    spark: SparkSession, data_dir: str, share: float = 0.25
) -> DataFrame:
    """Drain a backlog in rate-limited micro-batches and summarize readings per topic partition."""
    stream = create_recorded_stream(spark, data_dir)
    stream = replace(stream, max_per_batch=_batch_cap(stream.topic.read(), share))
    monitor = LagMonitor(stream)
    monitor.watch(ingest.start_curated_zone(stream))
    batch_size = F.col("n_messages")
    n_batches, max_batch_size = (
        monitor.table.read().agg(F.count_if(batch_size > 0), F.max(batch_size)).first()
    )
    return (
        stream.lake.curated.read()
        .groupBy("msg_partition")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if("is_anomaly").alias("n_anomalies"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.lit(n_batches).cast("bigint").alias("n_batches"),
            F.lit(max_batch_size).cast("bigint").alias("largest_batch"),
        )
    )


def stream_lag_monitor(
    spark: SparkSession, data_dir: str, share: float = 0.25
) -> DataFrame:
    """Return each zone's lag, throughput and state size per batch, before and after an outage.

    The jobs process the first day of messages, then restart with the remaining days as a backlog.
    """
    messages = Dataset(spark, data_dir).messages()
    lake = create_lake(spark)
    stream = Stream(create_topic(lake), lake, max_per_batch=_batch_cap(messages, share))
    monitor = LagMonitor(stream)
    arrival_date = utc_date("arrived_at")
    first_date = messages.agg(F.min(arrival_date)).first()[0]
    for _ in replay_in_stages(
        messages, stream.topic, (arrival_date > F.lit(first_date)).cast("int")
    ):
        monitor.watch(*ingest.start_ingest(stream))
    return monitor.table.read()


def outage_catch_up(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.2,
    stopped_at: datetime = datetime(2025, 1, 6, tzinfo=UTC),
) -> DataFrame:
    """Summarize the three zones after recovering from an outage in rate-limited micro-batches."""
    lake = create_lake(spark)
    stream = Stream(create_topic(lake), lake)
    messages = Dataset(spark, data_dir).messages()
    stream.topic.append(messages.filter(F.col("arrived_at") < stopped_at))
    ingest.run_ingest(stream)

    backlog = messages.filter(F.col("arrived_at") >= stopped_at)
    stream.topic.append(backlog)
    monitor = LagMonitor(stream)
    monitor.watch(
        *ingest.start_ingest(replace(stream, max_per_batch=_batch_cap(backlog, share)))
    )
    summary = summarize_zones(lake, by=["sensor"])
    return summary.select(
        "zone", "sensor", "n_rows", "n_readings", _largest_batch(monitor)
    )


def history_replay(spark: SparkSession, data_dir: str, share: float = 0.2) -> DataFrame:
    """Replay the history in time order using rate-limited micro-batches and return its windows."""
    readings = Dataset(spark, data_dir).readings()
    lake = create_lake(spark)
    stream = Stream(create_topic(lake), lake, max_per_batch=_batch_cap(readings, share))
    stream.topic.publish(readings, decimals=None)
    monitor = LagMonitor(stream)
    monitor.watch(ingest.start_consumption_zone(stream))
    return lake.consumption.read().select("*", _largest_batch(monitor))


def readings_to_report_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from posted readings and sender messages to the sensor report."""
    dataset = Dataset(spark, data_dir)
    lake = create_lake(spark)
    topic = create_topic(lake)
    topic.append(dataset.topic().read())
    return run_report_pipeline(
        Stream(topic, lake), dataset.posts(), dataset.sensor_types()
    ).read()


def _batch_cap(messages: DataFrame, share: float) -> int:
    return max(math.ceil(messages.count() * Fraction(str(share))), 1)


def _largest_batch(monitor: LagMonitor) -> Column:
    max_batch_size = monitor.table.read().agg(F.max("n_messages")).first()[0]
    return F.lit(max_batch_size).cast("bigint").alias("largest_batch")
