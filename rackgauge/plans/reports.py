"""Reports on historical readings."""

from pyspark.sql import DataFrame, SparkSession

from rackgauge.jobs.backfill import backfill_source_sketches, source_sketches_table
from rackgauge.operators import reports, summaries
from rackgauge.operators.cleaning import enrich, filter_with_event_time
from rackgauge.plans.inputs import history, create_lake, load_series_history
from rackgauge.sources.dataset import Dataset


def sensor_global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, range, standard deviation and anomaly rate for each sensor type."""
    return reports.sensor_stats(history(spark, data_dir)).drop("n_readings")


def top_anomaly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hours of the day with the most anomalies."""
    return reports.top_anomaly_hours(history(spark, data_dir))


def temperature_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean temperature and temperature anomaly count."""
    return reports.daily_trend(enrich(Dataset(spark, data_dir).readings()))


def anomaly_rate_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensor types by descending anomaly rate to prioritize maintenance."""
    return reports.anomaly_rate_rank(history(spark, data_dir))


def site_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensor report per rack, with site subtotals and grand totals."""
    return reports.site_rollup(history(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical value and spread by sensor type, site and hour of day."""
    return reports.hour_of_day_profile(load_series_history(spark, data_dir))


def peak_hour_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten contributing rack sensors for each of the five peak anomaly hours."""
    return reports.peak_hour_sources(filter_with_event_time(history(spark, data_dir)))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily and all-time percentiles of each sensor type's values."""
    return summaries.value_quantiles(
        summaries.daily_value_sketches(history(spark, data_dir))
    )


def approx_active_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of racks with readings and with anomalies by hour, day and month."""
    lake = create_lake(spark)
    backfill_source_sketches(lake, load_series_history(spark, data_dir))
    return summaries.active_sources(source_sketches_table(lake).read())
