"""Resampling, as-of alignment and time-weighted metrics for irregular time series.

Input readings must have an event time and belong to a series. Windows that span a whole series
run over one pre-aggregated row per calendar period, regardless of the number of readings.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackgauge.functions import clock
from rackgauge.functions.aggregates import percent
from rackgauge.operators.copies import count_duplicates, expand_duplicates
from rackgauge.operators.scans import Total, running_totals
from rackgauge.operators.slices import build_slicer
from rackgauge.operators.windows import WINDOW_SIZE
from rackgauge.schemas import SERIES_KEYS

# How long a reading stays valid for its rack when no newer one follows.
STALE_AFTER = timedelta(hours=2)


def hourly_means(readings: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Compute the ``mean`` value per key and clock hour (``hour_start``)."""
    hour_start = clock.floor_time("event_time", clock.HOUR).alias("hour_start")
    return readings.groupBy(*keys, hour_start).agg(F.avg("value").alias("mean"))


def resample(
    readings: DataFrame, step: timedelta = WINDOW_SIZE, max_gap: timedelta = STALE_AFTER
) -> DataFrame:
    """Compute each series' mean per ``step``, linearly interpolating gaps up to ``max_gap``."""
    start = clock.floor_to(clock.to_epoch_seconds(), clock.to_seconds(step)).alias(
        "start"
    )
    buckets = readings.groupBy(*SERIES_KEYS, start).agg(
        F.count("*").alias("obs_count"), F.avg("value").alias("mean")
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("start")
    with_deltas = buckets.withColumns(
        {
            "gap": F.lead("start").over(series_window) - F.col("start"),
            "rise": F.lead("mean").over(series_window) - F.col("mean"),
        }
    )
    gap, offset = F.col("gap"), F.col("offset")
    last_offset = F.when(
        gap <= clock.to_seconds(max_gap), gap - clock.to_seconds(step)
    ).otherwise(0)
    offsets = F.explode(
        F.sequence(F.lit(0), last_offset, F.lit(clock.to_seconds(step)))
    )
    return with_deltas.withColumn("offset", offsets).select(
        *SERIES_KEYS,
        F.timestamp_seconds(F.col("start") + offset).alias("window_start"),
        F.when(offset == 0, F.col("obs_count")).otherwise(0).alias("obs_count"),
        (F.col("mean") + F.coalesce(F.col("rise") * offset / gap, F.lit(0))).alias(
            "mean"
        ),
    )


def align(
    readings: DataFrame,
    base_sensor: str = "temperature",
    other_sensors: Sequence[str] = ("humidity", "pressure"),
    max_age: timedelta = STALE_AFTER,
) -> DataFrame:
    """As-of join ``base_sensor`` readings to the rack's latest value and age per other sensor."""
    slicer = build_slicer(readings, ["source"])
    points = slicer(
        count_duplicates(
            readings.filter(F.col("sensor").isin(base_sensor, *other_sensors))
        )
    )
    # Including the count makes the slice totals depend on the same columns as the rows, so Spark
    # computes both from one scan and one shuffle.
    point = F.struct("timestamp", "value", "n_copies")
    last_seen = {
        name: Total(F.max, F.when(F.col("sensor") == name, point))
        for name in other_sensors
    }
    timeline = running_totals(
        points.withColumn("is_lead", F.col("sensor") == base_sensor),
        ["source"],
        ["timestamp", "is_lead"],
        F.col("slice"),
        last_seen,
    )
    columns = [F.col("value").alias(base_sensor)]
    for sensor in other_sensors:
        age = F.col("timestamp") - F.col(sensor)["timestamp"]
        is_fresh = age <= clock.to_millis(max_age)
        columns.append(F.when(is_fresh, F.col(sensor)["value"]).alias(sensor))
        columns.append(F.when(is_fresh, age).alias(f"{sensor}_age_ms"))
    aligned = timeline.filter("is_lead").select(
        "source", "timestamp", *columns, "n_copies"
    )
    return expand_duplicates(aligned).drop("copy")


def time_in_alarm(readings: DataFrame, max_age: timedelta = STALE_AFTER) -> DataFrame:
    """Compute how long each series was covered by any reading, and by an anomalous one, per day.

    A reading is valid until the next one in its series, for at most ``max_age``, so a sensor that
    reports often is weighted no more than one that reports rarely.
    """

    def capped_duration(start: Column, end: Column) -> Column:
        return F.least(
            F.coalesce(end - start, F.lit(0)), F.lit(clock.to_millis(max_age))
        )

    # When timestamps tie, only the last reading in sort order (the largest value) has a duration.
    per_timestamp = readings.groupBy(*SERIES_KEYS, "timestamp").agg(
        F.max_by("is_anomaly", "value").alias("is_anomaly")
    )
    slice_window = Window.partitionBy(*SERIES_KEYS, "slice").orderBy("timestamp")
    slicer = build_slicer(readings)
    slice_totals = (
        slicer(per_timestamp)
        .withColumn(
            "held",
            capped_duration(F.col("timestamp"), F.lead("timestamp").over(slice_window)),
        )
        .groupBy(*SERIES_KEYS, "slice")
        .agg(
            F.sum("held").alias("covered_ms"),
            F.sum(F.when(F.col("is_anomaly"), F.col("held")).otherwise(0)).alias(
                "alarm_ms"
            ),
            F.min("timestamp").alias("first_ms"),
            F.max("timestamp").alias("last_ms"),
            F.max_by("is_anomaly", "timestamp").alias("ends_in_alarm"),
        )
    )

    # Add the duration of each slice's last reading, the only one that can cross midnight.
    day_ms = clock.to_millis(clock.DAY)
    last_ms = F.col("last_ms")
    day_start = F.col("midnight")
    next_ms = F.lead("first_ms").over(Window.partitionBy(*SERIES_KEYS).orderBy("slice"))
    with_expiry = slice_totals.withColumn(
        "until_ms", last_ms + capped_duration(last_ms, next_ms)
    )
    day_starts = F.sequence(clock.floor_to(last_ms, day_ms), "until_ms", F.lit(day_ms))
    tail_ms = F.least("until_ms", day_start + day_ms) - F.greatest(last_ms, day_start)

    def sum_daily_duration(duration_col: str, include_tail: Column) -> Column:
        in_slice_ms = F.when(day_start <= last_ms, F.col(duration_col)).otherwise(0)
        return F.sum(in_slice_ms + F.when(include_tail, tail_ms).otherwise(0)).alias(
            duration_col
        )

    return (
        with_expiry.withColumn("midnight", F.explode(day_starts))
        .groupBy(
            *SERIES_KEYS, clock.utc_date(F.timestamp_millis(day_start)).alias("dt")
        )
        .agg(
            sum_daily_duration("covered_ms", F.lit(True)),
            sum_daily_duration("alarm_ms", F.col("ends_in_alarm")),
        )
        .filter(F.col("covered_ms") > 0)
        .withColumn("alarm_pct", percent(F.col("alarm_ms"), F.col("covered_ms")))
    )
