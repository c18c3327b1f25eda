"""Batch aggregations over event-time windows. For streaming, see ``streaming.windows``."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackgauge.functions import clock
from rackgauge.functions.aggregates import window_rollup_aggs, window_metric_aggs
from rackgauge.operators.cleaning import filter_with_event_time

# Window size and allowed lateness for the consumption zone.
WINDOW_SIZE = timedelta(minutes=5)
ALLOWED_LATENESS = timedelta(minutes=2)

WINDOW_KEYS = ("sensor", "window_start", "window_end")

_WINDOWS_PER_SLICE = 24


def window_end(size: timedelta = WINDOW_SIZE) -> Column:
    """Return the exclusive end of the epoch-aligned window that contains a reading."""
    return clock.shift_time(clock.floor_time("event_time", size), size)


def window_stats(
    readings: DataFrame,
    size: timedelta = WINDOW_SIZE,
    keys: Sequence[str] = ("sensor",),
) -> DataFrame:
    """Compute the mean, range and counts per key and epoch-aligned tumbling window.

    Readings without an event time are excluded.
    """
    start = clock.floor_time("event_time", size).alias("window_start")
    end = clock.shift_time("window_start", size).alias("window_end")
    windowed = filter_with_event_time(readings).select("*", start)
    return windowed.groupBy(*keys, "window_start").agg(end, *window_metric_aggs())


def windows_by_lateness(
    readings: DataFrame,
    size: timedelta = WINDOW_SIZE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute window statistics grouped by ``is_late``: arrival after the allowed lateness."""
    is_late = F.col("arrived_at") > clock.shift_time(window_end(size), lateness)
    return window_stats(
        readings.withColumn("is_late", is_late), size, ("sensor", "is_late")
    )


def late_corrections(partials: DataFrame) -> DataFrame:
    """Merge ``windows_by_lateness`` output into full statistics for windows with late readings.

    ``action`` is 'inserted' if all of a window's readings were late, and 'updated' otherwise.
    """
    action = F.when(F.bool_and("is_late"), "inserted").when(
        F.bool_or("is_late"), "updated"
    )
    merged = partials.groupBy(*WINDOW_KEYS).agg(
        *window_rollup_aggs(), action.alias("action")
    )
    return merged.filter(F.col("action").isNotNull())


def roll_up(windows: DataFrame) -> DataFrame:
    """Roll up stored windows to hours, days and months, weighted by reading count."""
    return (
        windows.select("*", clock.explode_calendar_periods("window_start"))
        .groupBy("grain", "sensor", "period_start")
        .agg(F.count("*").alias("n_windows"), *window_rollup_aggs())
    )


def rolling_stats(readings: DataFrame, size: timedelta = WINDOW_SIZE) -> DataFrame:
    """Compute statistics over the trailing ``size`` for each second a sensor type reported in.

    Readings are pre-aggregated to one row per second, then partitioned into overlapping slices.
    Each slice gets a copy of the last rows of the previous one, so it can be processed alone.
    """
    lookback_seconds = clock.to_seconds(size) - 1
    slice_width = _WINDOWS_PER_SLICE * clock.to_seconds(size)
    per_second = (
        filter_with_event_time(readings)
        .groupBy("sensor", clock.to_epoch_seconds().alias("second"))
        .agg(F.sum("value").alias("sum"), *window_metric_aggs())
    )
    own_slice = clock.floor_to(F.col("second"), slice_width)
    last_affected_slice = clock.floor_to(
        F.col("second") + lookback_seconds, slice_width
    )
    slices = F.explode(F.sequence(own_slice, last_affected_slice, F.lit(slice_width)))
    trailing_window = (
        Window.partitionBy("slice", "sensor")
        .orderBy("second")
        .rangeBetween(-lookback_seconds, 0)
    )
    stats = per_second.withColumn("slice", slices).select(
        "sensor",
        F.timestamp_seconds("second").alias("event_time"),
        (
            F.sum("sum").over(trailing_window)
            / F.sum("obs_count").over(trailing_window)
        ).alias("mean"),
        F.min("min").over(trailing_window).alias("min"),
        F.max("max").over(trailing_window).alias("max"),
        F.sum("obs_count").over(trailing_window).alias("obs_count"),
        F.sum("anomaly_count").over(trailing_window).alias("anomaly_count"),
        (F.col("slice") == own_slice).alias("is_own"),
    )
    return stats.filter("is_own").drop("is_own")
