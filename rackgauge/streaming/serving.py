"""Small serving tables for dashboards, updated incrementally from the stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rackgauge.operators.cleaning import filter_with_series_key, filter_with_event_time
from rackgauge.operators.summaries import SOURCE_COUNTERS_SCHEMA, count_frequent_sources
from rackgauge.schemas import DEDUP_KEYS, SERIES_KEYS
from rackgauge.sources.lake import Lake
from rackgauge.sources.snapshots import Snapshots
from rackgauge.streaming.runner import Stream

LATEST_READING_SCHEMA = (
    "sensor string, source string, timestamp bigint, value double, "
    "is_anomaly boolean, n_readings bigint"
)


def latest_readings_table(lake: Lake) -> Snapshots:
    """Return the table with the latest reading and total reading count for each series."""
    return Snapshots(
        lake.spark, lake.path("serving/latest_readings"), LATEST_READING_SCHEMA
    )


def anomaly_counters_table(lake: Lake) -> Snapshots:
    """Return the counter table for racks with the most anomalies; rank it with ``summaries.top_sources``."""
    return Snapshots(
        lake.spark, lake.path("serving/anomaly_counters"), SOURCE_COUNTERS_SCHEMA
    )


def start_latest_readings(stream: Stream) -> StreamingQuery:
    """Upsert each series' latest reading after every batch. Late data never overwrites a newer reading."""

    def upsert(existing: DataFrame, batch: DataFrame) -> DataFrame:
        latest_reading = F.max(F.struct("timestamp", "value", "is_anomaly")).alias(
            "newest"
        )
        grouped = existing.unionByName(batch).groupBy(*SERIES_KEYS)
        aggregated = grouped.agg(
            latest_reading, F.sum("n_readings").alias("n_readings")
        )
        return aggregated.select(*SERIES_KEYS, "newest.*", "n_readings")

    readings = filter_with_event_time(
        filter_with_series_key(stream.readings("latest_readings"))
    )
    updates = readings.select(*DEDUP_KEYS, "is_anomaly", F.lit(1).alias("n_readings"))
    return _start_snapshot_merge(
        stream, "latest_readings", updates, latest_readings_table(stream.lake), upsert
    )


def start_anomaly_counters(stream: Stream, capacity: int = 2000) -> StreamingQuery:
    """Track the racks with the most anomalies using ``capacity`` counters, regardless of fleet size."""

    def update_counters(existing: DataFrame, batch: DataFrame) -> DataFrame:
        return count_frequent_sources(existing, batch, capacity)

    anomalies = (
        stream.readings("anomaly_counters")
        .filter("is_anomaly")
        .select("source")
        .dropna()
    )
    return _start_snapshot_merge(
        stream,
        "anomaly_counters",
        anomalies,
        anomaly_counters_table(stream.lake),
        update_counters,
    )


def _start_snapshot_merge(
    stream: Stream,
    name: str,
    updates: DataFrame,
    table: Snapshots,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> StreamingQuery:
    """Merge each batch into the table exactly once, using the batch ID as the snapshot version."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.advance(batch_id, lambda existing: merge_fn(existing, batch))

    return stream.start(name, updates.writeStream.foreachBatch(process_batch))
