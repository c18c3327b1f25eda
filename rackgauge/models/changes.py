"""Detect changes that fixed alert bounds miss: level shifts, drift and multivariate outliers.

Readings are aggregated by hour or day first, so the data a task holds per series is bounded by
the time range rather than by the rack's reading volume.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackgauge.functions import clock, kernels
from rackgauge.operators import quantiles
from rackgauge.operators.series import hourly_means
from rackgauge.schemas import SERIES_KEYS

# Standard deviations and determinants below this are treated as zero.
_DEGENERACY_TOLERANCE = 1e-6
# Drift this small is treated as floating-point error.
_DRIFT_TOLERANCE = 1e-9
# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
OUTLIER_THRESHOLD = 16.27

_ALARMS_SCHEMA = "array<struct<hour_start timestamp, direction string, score double>>"


def detect_level_shifts(
    readings: DataFrame, slack: float = 1.0, threshold: float = 4.0, min_hours: int = 48
) -> DataFrame:
    """Return the alarms from a two-sided CUSUM chart (Page) on each series' hourly means.

    Daily seasonality is removed first. ``slack`` and ``threshold`` are in standard deviations of
    the residuals. Both cumulative sums reset after an alarm.
    """
    hour_of_day_window = Window.partitionBy(*SERIES_KEYS, clock.utc_hour("hour_start"))
    residuals = (
        hourly_means(readings)
        .repartition(*SERIES_KEYS)
        .withColumn("residual", F.col("mean") - F.avg("mean").over(hour_of_day_window))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.stddev_samp("residual").alias("deviation"),
            F.sort_array(F.collect_list(F.struct("hour_start", "residual"))).alias(
                "hours"
            ),
        )
        .where(
            (F.size("hours") >= min_hours)
            & (F.col("deviation") >= _DEGENERACY_TOLERANCE)
        )
    )
    zero = F.lit(0.0)

    def build_state(up: Column, down: Column, alarms: Column) -> Column:
        return F.struct(up.alias("up"), down.alias("down"), alarms.alias("alarms"))

    def update_state(state: Column, hour: Column) -> Column:
        z = hour["residual"] / F.col("deviation")
        up = F.greatest(zero, state["up"] + z - slack)
        down = F.greatest(zero, state["down"] - z - slack)
        score = F.greatest(up, down)
        alarm = F.struct(
            hour["hour_start"].alias("hour_start"),
            F.when(up > threshold, "up").otherwise("down").alias("direction"),
            score.alias("score"),
        )
        reset_state = build_state(zero, zero, F.array_append(state["alarms"], alarm))
        return F.when(score > threshold, reset_state).otherwise(
            build_state(up, down, state["alarms"])
        )

    empty_alarms = F.array().cast(_ALARMS_SCHEMA)
    final_state = F.aggregate(
        "hours", build_state(zero, zero, empty_alarms), update_state
    )
    return residuals.select(*SERIES_KEYS, F.inline(final_state["alarms"]))


def estimate_drift(readings: DataFrame, min_days: int = 5) -> DataFrame:
    """Estimate each series' drift per day as the Theil-Sen slope of its exact daily medians.

    Using medians at both steps is robust to short faults and to spurious dates from clock errors.
    """

    @F.pandas_udf("double")
    def median_slope(days: pd.Series, daily_medians: pd.Series) -> pd.Series:
        return pd.Series(
            map(kernels.median_slope, days, daily_medians), dtype="float64"
        )

    readings_with_day = readings.withColumn(
        "day", F.unix_date(clock.utc_date("event_time"))
    )
    trends = (
        quantiles.ranked_values(readings_with_day, [*SERIES_KEYS, "day"])
        .groupBy(*SERIES_KEYS, "day")
        .agg(quantiles.median().alias("level"))
        .groupBy(*SERIES_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct("day", "level"))).alias("days"))
        .where(F.size("days") >= max(min_days, 2))
        .withColumn("slope", median_slope("days.day", "days.level"))
    )
    return trends.select(
        *SERIES_KEYS,
        F.size("days").cast("bigint").alias("n_days"),
        F.date_from_unix_date(F.array_min("days.day")).alias("first_day"),
        F.date_from_unix_date(F.array_max("days.day")).alias("last_day"),
        F.when(F.abs("slope") > _DRIFT_TOLERANCE, F.col("slope"))
        .otherwise(0.0)
        .alias("drift_per_day"),
    )


def score_multivariate_outliers(
    readings: DataFrame,
    sensors: Sequence[str] = ("temperature", "humidity", "pressure"),
    min_hours: int = 48,
) -> DataFrame:
    """Compute a multivariate outlier score per rack and hour from the means of three sensor types.

    ``score`` is the squared Mahalanobis distance under the rack's own mean and covariance. Racks
    with too few complete hours, or whose sensors are constant or collinear, are excluded.
    """
    sensor_by_axis = dict(zip("xyz", sensors, strict=True))
    mean_exprs = [
        F.avg(F.when(F.col("sensor") == sensor, F.col("value"))).alias(axis)
        for axis, sensor in sensor_by_axis.items()
    ]
    points = (
        readings.where(F.col("sensor").isin(*sensors))
        .groupBy(
            "source", clock.floor_time("event_time", clock.HOUR).alias("hour_start")
        )
        .agg(*mean_exprs)
        .dropna(subset=list(sensor_by_axis))
    )
    window = Window.partitionBy("source")

    def standardise(axis: str) -> Column:
        std_dev = F.stddev_samp(axis).over(window)
        return F.when(
            std_dev >= _DEGENERACY_TOLERANCE,
            (F.col(axis) - F.avg(axis).over(window)) / std_dev,
        )

    def correlation(left: Column, right: Column) -> Column:
        return F.try_divide(F.sum(left * right).over(window), F.col("n_hours") - 1)

    x, y, z, xy, xz, yz = map(F.col, ["x", "y", "z", "xy", "xz", "yz"])
    z_scores = {axis: standardise(axis) for axis in sensor_by_axis}
    fitted = (
        points.withColumns({"n_hours": F.count("*").over(window), **z_scores})
        .where(F.col("n_hours") >= min_hours)
        .withColumns(
            {"xy": correlation(x, y), "xz": correlation(x, z), "yz": correlation(y, z)}
        )
    )
    # The inverse of the correlation matrix is its adjugate divided by its determinant.
    determinant = 1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz
    diagonal_terms = (
        (1 - yz * yz) * x * x + (1 - xz * xz) * y * y + (1 - xy * xy) * z * z
    )
    cross_terms = (
        (xz * yz - xy) * x * y + (xy * yz - xz) * x * z + (xy * xz - yz) * y * z
    )
    score = F.try_divide(diagonal_terms + 2 * cross_terms, determinant)
    return (
        fitted.where(determinant >= _DEGENERACY_TOLERANCE)
        .select("source", "hour_start", score.alias("score"))
        .withColumn("is_outlier", F.col("score") > OUTLIER_THRESHOLD)
    )
