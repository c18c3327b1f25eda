"""Fault detection features, normalised to be comparable across sensor types."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackgauge.functions import clock
from rackgauge.functions.readings import extract_site
from rackgauge.schemas import SERIES_KEYS
from rackgauge.sources.scratch import materialize

FAULT_FEATURES = (
    "offset",
    "site_offset",
    "own_offset",
    "own_size",
    "jump",
    "spread",
    "frozen",
    "scaling",
)

# Measurement resolution, which is also the lower bound on the normalisation scale.
_RESOLUTION = 0.01
# With fewer racks than this, a single rack can dominate the site median.
_MIN_PEERS = 3


def extract_fault_features(readings: DataFrame, step: timedelta) -> DataFrame:
    """Compute ``n_readings`` and the ``FAULT_FEATURES`` per series and period of length ``step``.

    - ``offset``: the period mean minus the series' median for that hour of day.
    - ``site_offset``: the part of the offset shared across the site's racks (environmental effects).
    - ``own_offset`` and ``own_size``: the remaining offset, signed and absolute (bias and drift).
    - ``jump`` and ``spread``: change from the previous period and variation within this one (noise).
    - ``frozen``: 1 if the value is unchanged since the previous period.
    - ``scaling``: the absolute log ratio of the mean to the hour-of-day median (unit errors).
    """
    series_features = materialize(
        _compute_series_features(readings, step), "symptoms"
    ).withColumns(
        {
            "site": extract_site(),
            "hour": clock.period_number("period_start", clock.HOUR),
        }
    )
    site_stats = (
        series_features.groupBy("sensor", "site", "hour", "source")
        .agg(F.avg("offset").alias("offset"))
        .groupBy("sensor", "site", "hour")
        .agg(
            F.percentile_approx("offset", 0.5, 200).alias("shared"),
            F.count("*").alias("n_racks"),
        )
        .filter(F.col("n_racks") >= _MIN_PEERS)
    )
    site_offset = F.coalesce("shared", F.lit(0.0))
    own_offset = _symlog((F.col("offset") - site_offset) / F.col("scale"))
    return series_features.join(site_stats, ["sensor", "site", "hour"], "left").select(
        *SERIES_KEYS,
        "period_start",
        "n_readings",
        _symlog(F.col("offset") / F.col("scale")).alias("offset"),
        _symlog(site_offset / F.col("scale")).alias("site_offset"),
        own_offset.alias("own_offset"),
        F.abs(own_offset).alias("own_size"),
        _symlog(F.col("jump") / F.col("scale")).alias("jump"),
        _symlog(F.col("spread") / F.col("scale")).alias("spread"),
        "frozen",
        "scaling",
    )


def _compute_series_features(readings: DataFrame, step: timedelta) -> DataFrame:
    """Compute the single-series features, in sensor units, and the normalisation ``scale``."""
    periods = readings.groupBy(
        *SERIES_KEYS, clock.floor_time("event_time", step).alias("period_start")
    )
    series_window = Window.partitionBy(*SERIES_KEYS)
    hour_of_day_window = Window.partitionBy(
        *SERIES_KEYS, clock.utc_hour("period_start")
    )
    mean = F.col("mean")
    seasonal_median = F.col("usual")
    period_stats = (
        periods.agg(
            F.count("*").alias("n_readings"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("spread"),
        )
        .withColumn(
            "jump",
            F.abs(mean - F.lag("mean").over(series_window.orderBy("period_start"))),
        )
        .withColumn("usual", F.median("mean").over(hour_of_day_window))
    )
    is_frozen = F.col("jump") + F.col("spread") < _RESOLUTION / 100
    ratio = (F.abs(mean) + _RESOLUTION) / (F.abs(seasonal_median) + _RESOLUTION)
    return period_stats.select(
        *SERIES_KEYS,
        "period_start",
        "n_readings",
        (mean - seasonal_median).alias("offset"),
        (
            F.median(F.abs(mean - seasonal_median)).over(series_window) + _RESOLUTION
        ).alias("scale"),
        F.coalesce("jump", F.lit(0.0)).alias("jump"),
        "spread",
        F.when(is_frozen, 1.0).otherwise(0.0).alias("frozen"),
        F.abs(F.log(ratio)).alias("scaling"),
    )


def _symlog(value: Column) -> Column:
    """Apply a symmetric log transform (linear near zero) so one spike can't dominate an average."""
    return F.asinh(value)
