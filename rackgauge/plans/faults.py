"""Queries that detect faults in historical data and isolate the affected readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackgauge.jobs.backfill import backfill_tagged
from rackgauge.operators import faults
from rackgauge.operators.reports import group_by_sensor_day
from rackgauge.plans.inputs import create_lake, load_series_history
from rackgauge.sources.dataset import Dataset


def anomaly_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the consecutive anomalies in a series as of each reading."""
    return faults.consecutive_anomalies(load_series_history(spark, data_dir))


def sustained_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of two hours or more in which a rack sensor sent only anomalies."""
    return faults.sustained_faults(load_series_history(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors stuck on one value for two hours or more, which threshold checks miss."""
    return faults.stuck_runs(load_series_history(spark, data_dir))


def site_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping faults per site to distinguish a site-wide event from a broken sensor."""
    return faults.site_incidents(sustained_faults(spark, data_dir))


def fault_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store faulty readings separately and return daily means with and without them."""
    lake = create_lake(spark)
    backfill_tagged(
        lake, faults.add_fault_quality_tag(load_series_history(spark, data_dir))
    )
    quality = F.col("quality")
    return group_by_sensor_day(lake.tagged.read()).agg(
        *(
            F.count_if(quality == tag).alias(f"n_{tag}")
            for tag in ("ok", "anomaly", "fault")
        ),
        F.avg("value").alias("mean_all"),
        F.avg(F.when(quality != "fault", F.col("value"))).alias("mean_without_faults"),
    )


def fault_report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the alert rule detected each staff-reported fault, and with what delay."""
    reports = Dataset(spark, data_dir).fault_reports()
    return faults.report_coverage(reports, load_series_history(spark, data_dir))


def unreported_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sustained faults that staff never reported, as a list of racks to inspect."""
    reports = Dataset(spark, data_dir).fault_reports()
    return faults.find_unreported_faults(sustained_faults(spark, data_dir), reports)


def site_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MTBF and MTTR (mean time to recovery) of sustained faults by site and sensor type."""
    return faults.reliability_metrics(load_series_history(spark, data_dir))
