"""Topic publishing, message decoding and delivery audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackgauge.jobs.publishing import read_with_sequence_numbers, submit_posts
from rackgauge.operators import delivery
from rackgauge.operators.messages import profile_fields, parse_readings
from rackgauge.plans.inputs import load_arrivals, create_lake, create_topic
from rackgauge.schemas import POSITION_KEYS, READING_FIELDS
from rackgauge.sources.dataset import Dataset


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history in time order per sensor type, then read it back and decode it."""
    topic = create_topic(create_lake(spark))
    topic.publish(Dataset(spark, data_dir).readings())
    published = parse_readings(read_with_sequence_numbers(topic))
    return published.select(F.col("msg_key").cast("string"), "seq", *READING_FIELDS)


def submit_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate posted readings, publish the valid ones and report rejection reasons."""
    dataset = Dataset(spark, data_dir)
    results = submit_posts(
        dataset.posts(), dataset.sensor_types(), create_topic(create_lake(spark))
    )
    return results.select(
        "post_id", "sensor", "value", "timestamp", "source", "accepted", "reject_reason"
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into a typed reading or flag it as malformed."""
    parsed = parse_readings(Dataset(spark, data_dir).topic().read())
    return parsed.select(*POSITION_KEYS, *READING_FIELDS, "malformed")


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed payload fields and JSON types, and the data lost during decoding."""
    return profile_fields(Dataset(spark, data_dir).messages())


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit topic partitions for offset gaps, duplicates, key mismatches and out-of-order data."""
    return delivery.audit_delivery(Dataset(spark, data_dir).topic().read())


def topic_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volume, peak rate and partition skew to size partitions and batch limits."""
    return delivery.compute_peak_load(Dataset(spark, data_dir).messages())


def arrival_lag_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival lag per rack to identify late delivery and clocks that run ahead."""
    return delivery.arrival_lag(load_arrivals(spark, data_dir))


def watermark_delay_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that window aggregation would drop at each watermark delay."""
    return delivery.lateness_loss(load_arrivals(spark, data_dir))
