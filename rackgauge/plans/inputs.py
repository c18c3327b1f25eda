"""Input loaders and setup helpers shared by the queries."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rackgauge.jobs.backfill import backfill_curated
from rackgauge.operators.cleaning import (
    filter_with_series_key,
    nullify_blank_sensor,
    enrich,
    filter_with_event_time,
)
from rackgauge.operators.messages import parse_readings
from rackgauge.sources.dataset import Dataset
from rackgauge.sources.lake import Lake
from rackgauge.sources.scratch import scratch_folder
from rackgauge.sources.topic import DEFAULT_TOPIC, FolderTopic
from rackgauge.streaming.replay import replay_by_day
from rackgauge.streaming.runner import Stream, await_all


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load plausible, flagged historical readings as the curated zone would return them."""
    return nullify_blank_sensor(enrich(Dataset(spark, data_dir).readings()))


def load_series_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load plausible, flagged historical readings that have an event time, a sensor and a rack."""
    return filter_with_event_time(
        filter_with_series_key(enrich(Dataset(spark, data_dir).readings()))
    )


def load_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load plausible, flagged readings from the recorded topic, with their arrival times."""
    return nullify_blank_sensor(
        enrich(parse_readings(Dataset(spark, data_dir).topic().read()))
    )


def create_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in a scratch directory."""
    return Lake(spark, scratch_folder(spark, "lake"))


def create_history_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake and backfill its curated zone with the historical readings."""
    lake = create_lake(spark)
    backfill_curated(lake, Dataset(spark, data_dir).readings())
    return lake


def create_topic(lake: Lake) -> FolderTopic:
    """Return the default file-based topic under the lake root. It is empty in a new lake."""
    return FolderTopic(lake.spark, lake.path(f"topics/{DEFAULT_TOPIC}"))


def create_recorded_stream(spark: SparkSession, data_dir: str) -> Stream:
    """Create a stream that reads the recorded topic as a single backlog into a new lake."""
    return Stream(Dataset(spark, data_dir).topic(), create_lake(spark))


def lake_after_daily_runs(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[[Stream], StreamingQuery],
    max_clock_lead: timedelta | None = None,
) -> Lake:
    """Replay the recorded topic into a new lake, running the job once per arrival date."""
    lake = create_lake(spark)
    stream = Stream(create_topic(lake), lake, max_clock_lead=max_clock_lead)
    for _ in replay_by_day(Dataset(spark, data_dir).topic().read(), stream.topic):
        await_all(start_job(stream))
    return lake
