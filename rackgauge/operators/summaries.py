"""Mergeable, bounded-size summaries for incremental aggregation without rescanning old readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackgauge.functions import clock
from rackgauge.functions.aggregates import percent

MOMENTS_SCHEMA = (
    "sensor string, n_readings bigint, n_anomalies bigint, "
    "mean_val double, min_val double, max_val double, squared_deviations double"
)
SOURCE_SKETCHES_SCHEMA = "sensor string, hour_start timestamp, n_readings bigint, active binary, anomalous binary"
SOURCE_COUNTERS_SCHEMA = "source string, credit bigint, n_seen bigint"

# 2^14 registers give a standard error of 0.8% in at most 8 KB.
_SKETCH_BITS = 14
# This size keeps the rank error within about 0.15% in roughly 50 KB.
_VALUE_SKETCH_SIZE = 2048


def sensor_moments(readings: DataFrame) -> DataFrame:
    """Compute the moments needed to update each sensor type's statistics incrementally."""
    return readings.groupBy("sensor").agg(
        F.count("*").alias("n_readings"),
        F.count_if("is_anomaly").alias("n_anomalies"),
        F.avg("value").alias("mean_val"),
        F.min("value").alias("min_val"),
        F.max("value").alias("max_val"),
        (F.var_pop("value") * F.count("*")).alias("squared_deviations"),
    )


def merge_moments(first: DataFrame, second: DataFrame) -> DataFrame:
    """Merge the moments of two sets of readings.

    Tracks squared deviations from the mean (Chan, Golub and LeVeque), because a plain sum of
    squares is numerically unstable for large, low-variance values such as pressure.
    """
    n, mean = F.col("n_readings"), F.col("mean_val")
    sensor_window = Window.partitionBy("sensor")
    partials = first.unionByName(second).withColumn(
        "joint_mean", F.sum(n * mean).over(sensor_window) / F.sum(n).over(sensor_window)
    )
    deviations = F.col("squared_deviations") + n * (mean - F.col("joint_mean")) ** 2
    return partials.groupBy("sensor").agg(
        F.sum(n).alias("n_readings"),
        F.sum("n_anomalies").alias("n_anomalies"),
        F.max("joint_mean").alias("mean_val"),
        F.min("min_val").alias("min_val"),
        F.max("max_val").alias("max_val"),
        F.sum(deviations).alias("squared_deviations"),
    )


def stats_from_moments(moments: DataFrame) -> DataFrame:
    """Derive the sensor report columns from moments."""
    n = F.col("n_readings")
    derived = {
        "std_dev": F.sqrt(F.try_divide("squared_deviations", n - 1)),
        "anomaly_rate_pct": percent(F.col("n_anomalies"), n),
    }
    return moments.withColumns(derived).drop("n_anomalies", "squared_deviations")


def daily_value_sketches(readings: DataFrame) -> DataFrame:
    """Build a KLL sketch (Karnin, Lang and Liberty) of the values per sensor type and day."""
    return (
        readings.filter(clock.is_valid_time())
        .groupBy("sensor", clock.utc_date("event_time").alias("dt"))
        .agg(F.kll_sketch_agg_double("value", _VALUE_SKETCH_SIZE).alias("sketch"))
    )


def value_quantiles(
    sketches: DataFrame, percentiles: Sequence[int] = (1, 50, 95, 99)
) -> DataFrame:
    """Estimate percentiles per sensor type and day, and across all days (with null ``dt``).

    Each estimate is an observed value. The sketch is randomized, so estimates vary between runs.
    """
    merged = sketches.groupingSets([["sensor", "dt"], ["sensor"]], "sensor", "dt").agg(
        F.kll_merge_agg_double("sketch", _VALUE_SKETCH_SIZE).alias("sketch")
    )
    estimates = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(pct / 100)).alias(f"p{pct:02}")
        for pct in percentiles
    ]
    n_readings = F.kll_sketch_get_n_double("sketch").alias("n_readings")
    return merged.select("sensor", "dt", n_readings, *estimates)


def hourly_source_sketches(readings: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the active and anomalous racks per sensor type and hour."""
    hour_start = clock.floor_time("event_time", clock.HOUR).alias("hour_start")
    # Hash the rack names because the sketch would ignore an empty string.
    racks = readings.groupBy(
        "sensor", hour_start, F.xxhash64("source").alias("rack")
    ).agg(F.count("*").alias("n"), F.bool_or("is_anomaly").alias("had_anomaly"))
    anomalous_rack = F.when(F.col("had_anomaly"), F.col("rack"))
    return racks.groupBy("sensor", "hour_start").agg(
        F.sum("n").alias("n_readings"),
        F.hll_sketch_agg("rack", _SKETCH_BITS).alias("active"),
        F.hll_sketch_agg(anomalous_rack, _SKETCH_BITS).alias("anomalous"),
    )


def active_sources(sketches: DataFrame) -> DataFrame:
    """Estimate distinct rack counts per hour, day and month, using only the hourly sketches."""
    return (
        sketches.select("*", clock.explode_calendar_periods("hour_start"))
        .groupBy("grain", "sensor", "period_start")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.hll_sketch_estimate(F.hll_union_agg("active")).alias("active_sources"),
            F.hll_sketch_estimate(F.hll_union_agg("anomalous")).alias(
                "anomalous_sources"
            ),
        )
    )


def count_frequent_sources(
    counters: DataFrame, readings: DataFrame, capacity: int
) -> DataFrame:
    """Merge readings into at most ``capacity`` heavy-hitter counters for the most frequent racks.

    Uses the mergeable Misra-Gries summary (Agarwal et al.): when capacity is exceeded, every
    ``credit`` is decremented by the highest evicted one. ``n_seen`` counts a rack's readings
    since its counter was created, and undercounts by at most 1/capacity of all readings.
    """
    increments = readings.select(
        "source", F.lit(1).alias("credit"), F.lit(1).alias("n_seen")
    )
    ranking = [F.desc("credit"), F.desc("n_seen"), F.col("source")]
    candidates = (
        counters.unionByName(increments)
        .groupBy("source")
        .agg(F.sum("credit").alias("credit"), F.sum("n_seen").alias("n_seen"))
        .orderBy(*ranking)
        .limit(capacity + 1)
        .withColumn("stays", F.row_number().over(Window.orderBy(*ranking)) <= capacity)
    )
    decrement = F.max(F.when(F.col("stays"), 0).otherwise(F.col("credit"))).over(
        Window.partitionBy()
    )
    return (
        candidates.withColumn("credit", F.col("credit") - decrement)
        .filter("stays")
        .drop("stays")
    )


def top_sources(counters: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` racks by count, as ``place`` (the rank), ``source`` and ``n_seen``."""
    ranking = [F.desc("n_seen"), F.col("source")]
    rank = F.row_number().over(Window.orderBy(*ranking)).alias("place")
    return counters.orderBy(*ranking).limit(k).select(rank, "source", "n_seen")
