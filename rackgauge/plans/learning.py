"""Models trained on historical readings."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackgauge.catalog import get_sensor_type
from rackgauge.models import baselines, changes, classifiers, clusters, forecast
from rackgauge.operators.cleaning import (
    filter_with_series_key,
    filter_nominal,
    filter_plausible,
)
from rackgauge.plans.inputs import load_series_history
from rackgauge.sources.dataset import Dataset

# Start of the holdout period for the classifiers and the forecast, respectively.
SCORED_FROM = datetime(2025, 1, 2, tzinfo=UTC)
FORECAST_FROM = datetime(2025, 1, 5, tzinfo=UTC)


def clipped_series_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rack sensor's baseline level and spread, excluding outliers."""
    readings = filter_with_series_key(
        filter_plausible(Dataset(spark, data_dir).readings())
    )
    return baselines.fit_clipped_baselines(readings)


def cusum_shift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained level shifts per rack sensor with CUSUM, even within alert thresholds."""
    return changes.detect_level_shifts(load_series_history(spark, data_dir))


def series_drift_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rack sensor's drift per day for recalibration planning."""
    return changes.estimate_drift(load_series_history(spark, data_dir))


def joint_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score multivariate outliers in temperature, humidity and pressure per rack and hour."""
    return changes.score_multivariate_outliers(load_series_history(spark, data_dir))


def rack_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group racks into four clusters by the shape of their daily temperature profile."""
    temperatures = filter_nominal(
        load_series_history(spark, data_dir), get_sensor_type("temperature")
    )
    return clusters.cluster_profiles(clusters.build_daily_profiles(temperatures))


def temperature_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_FROM
) -> DataFrame:
    """Return each rack's day-ahead hourly temperature forecast with the actual values."""
    temperatures = load_series_history(spark, data_dir).filter(
        F.col("sensor") == "temperature"
    )
    return forecast.forecast_hours(temperatures, start)


def fault_hour_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = SCORED_FROM
) -> DataFrame:
    """Predict each rack sensor's hourly fault probability, using staff reports as labels."""
    reports = Dataset(spark, data_dir).fault_reports()
    return classifiers.score_fault_hours(
        load_series_history(spark, data_dir), reports, cutoff
    )


def fault_cause_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = SCORED_FROM
) -> DataFrame:
    """Predict the root cause of each reported fault from the readings during the fault."""
    reports = Dataset(spark, data_dir).fault_reports()
    return classifiers.predict_causes(
        load_series_history(spark, data_dir), reports, cutoff
    )
