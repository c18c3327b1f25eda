"""Data quality checks for historical readings, senders and alert rules."""

from pyspark.sql import DataFrame, SparkSession

from rackgauge.operators import quality
from rackgauge.operators.cleaning import (
    nullify_blank_sensor,
    flag_with_rules,
    filter_plausible,
)
from rackgauge.operators.copies import deduplicate
from rackgauge.operators.mending import correction_impact
from rackgauge.plans.inputs import history
from rackgauge.schemas import DEDUP_KEYS
from rackgauge.sources.dataset import Dataset


def flag_with_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag plausible readings using the rule table instead of the built-in catalog."""
    dataset = Dataset(spark, data_dir)
    flagged = flag_with_rules(
        filter_plausible(dataset.readings()), dataset.sensor_types()
    )
    return flagged.select(*DEDUP_KEYS, "listed", "is_anomaly")


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plausible readings with duplicates from sender retries removed."""
    return deduplicate(filter_plausible(Dataset(spark, data_dir).readings()))


def sensor_catalog_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare readings with the catalog to find unused types, unknown types and unit mismatches."""
    dataset = Dataset(spark, data_dir)
    return quality.catalog_usage(
        nullify_blank_sensor(dataset.readings()), dataset.sensor_types()
    )


def source_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rack's unusable rows, bad timestamps, incorrect labels and duplicates."""
    dataset = Dataset(spark, data_dir)
    return quality.source_quality(dataset.readings(), dataset.sensor_types())


def sender_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sender-reported anomaly flags with the alert rule for each sensor type."""
    return quality.flag_agreement(history(spark, data_dir))


def alert_threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current alert thresholds with those that would flag 0.1%, 1% or 5% in each tail."""
    dataset = Dataset(spark, data_dir)
    readings = filter_plausible(dataset.readings())
    return quality.calibrate_thresholds(readings, dataset.sensor_types())


def sender_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings with a correctable name, unit or clock error, and the alarms affected."""
    dataset = Dataset(spark, data_dir)
    return correction_impact(
        dataset.readings(), dataset.sensor_types(), dataset.unit_conversions()
    )
