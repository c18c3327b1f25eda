"""Time series queries per rack sensor and across the sensors of a rack or site."""

from pyspark.sql import DataFrame, SparkSession

from rackgauge.catalog import get_sensor_type
from rackgauge.operators import correlation, series, windows
from rackgauge.operators.cleaning import filter_nominal
from rackgauge.plans.inputs import history, load_series_history


def rolling_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 5-minute statistics for each second in which a sensor type reported."""
    return windows.rolling_stats(history(spark, data_dir))


def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each rack sensor to 5-minute intervals, filling gaps of up to two hours."""
    return series.resample(load_series_history(spark, data_dir))


def aligned_rack_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each temperature reading to the latest humidity and pressure on the same rack."""
    return series.align(load_series_history(spark, data_dir))


def time_in_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rack sensor's daily alarm duration, independent of its sampling rate."""
    return series.time_in_alarm(load_series_history(spark, data_dir))


def sensor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between sensor types on each rack."""
    return correlation.correlate_sensors(load_series_history(spark, data_dir))


def correlated_rack_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each site's racks into thermal zones by temperature correlation."""
    temperatures = filter_nominal(
        load_series_history(spark, data_dir), get_sensor_type("temperature")
    )
    return correlation.group_correlated_racks(temperatures)
