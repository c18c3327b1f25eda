"""Serving queries for latest readings, anomalies and sensor previews."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackgauge.catalog import DEFAULT_CATALOG
from rackgauge.jobs.backfill import backfill_consumption, backfill_curated
from rackgauge.jobs.serving import preview_sensor, read_anomalies
from rackgauge.operators import lookups
from rackgauge.operators.cleaning import filter_with_event_time
from rackgauge.plans.inputs import history, create_history_lake, create_lake
from rackgauge.schemas import READING_FIELDS
from rackgauge.sources.dataset import Dataset


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each sensor type."""
    return lookups.latest_reading(history(spark, data_dir)).select(
        "sensor", "source", "timestamp", "event_time", "value", "unit", "is_anomaly"
    )


def list_anomalies(
    spark: SparkSession,
    data_dir: str,
    sensor: str | None = "temperature",
    start: datetime | None = datetime(2024, 12, 30, 6, tzinfo=UTC),
    end: datetime | None = datetime(2025, 1, 2, 18, tzinfo=UTC),
) -> DataFrame:
    """Read curated anomalies for a sensor type and time range, using partition pruning."""
    anomalies = read_anomalies(create_history_lake(spark, data_dir), sensor, start, end)
    return anomalies.select(*READING_FIELDS, "event_time")


def sensor_stats_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each built-in sensor's first five rows as JSON, before and after a window backfill."""
    lake = create_lake(spark)

    def preview_all_sensors() -> list[DataFrame]:
        return [
            preview_sensor(lake, sensor_type.sensor) for sensor_type in DEFAULT_CATALOG
        ]

    backfill_curated(lake, filter_with_event_time(Dataset(spark, data_dir).readings()))
    curated_previews = preview_all_sensors()
    backfill_consumption(lake, lake.curated.read())
    return reduce(DataFrame.unionByName, curated_previews + preview_all_sensors())


def latest_lookups_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each logged latest-reading request as of its request time."""
    requests = (
        Dataset(spark, data_dir).lookup_requests().filter(F.col("route") == "latest")
    )
    return lookups.answer_latest_requests(
        requests, filter_with_event_time(history(spark, data_dir))
    )


def anomaly_lookups_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and timing of anomalies in each logged anomaly request's time range."""
    requests = (
        Dataset(spark, data_dir).lookup_requests().filter(F.col("route") == "anomalies")
    )
    return lookups.answer_anomaly_requests(
        requests, filter_with_event_time(history(spark, data_dir))
    )


def lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly request counts per route, including rejection counts by reason."""
    return lookups.request_outcomes(Dataset(spark, data_dir).lookup_requests())
