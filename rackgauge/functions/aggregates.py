"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part * 100.0, total)


def value_summary_aggs() -> list[Column]:
    """Return count, mean, min, max, sample stddev and anomaly rate for flagged readings."""
    return [
        F.count("*").alias("n_readings"),
        F.avg("value").alias("mean_val"),
        F.min("value").alias("min_val"),
        F.max("value").alias("max_val"),
        F.stddev_samp("value").alias("std_dev"),
        percent(F.count_if("is_anomaly"), F.count("*")).alias("anomaly_rate_pct"),
    ]


def window_metric_aggs() -> list[Column]:
    """Return the five consumption zone aggregates for a group of flagged readings."""
    return [
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.count("*").alias("obs_count"),
        F.count_if("is_anomaly").alias("anomaly_count"),
    ]


def window_rollup_aggs() -> list[Column]:
    """Return rollups of the window metrics, equivalent to aggregating the underlying readings."""
    return [
        (F.sum(F.col("mean") * F.col("obs_count")) / F.sum("obs_count")).alias("mean"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.sum("obs_count").alias("obs_count"),
        F.sum("anomaly_count").alias("anomaly_count"),
    ]
