"""Event-time window aggregations over a stream of readings with anomaly flags.

A window is emitted once, when the watermark (the maximum event time minus the allowed ``lateness``)
reaches its end. Its state is then evicted, and late readings for that window are dropped.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackgauge.functions import clock
from rackgauge.functions.aggregates import window_metric_aggs
from rackgauge.operators.cleaning import filter_with_event_time
from rackgauge.operators.windows import ALLOWED_LATENESS, WINDOW_SIZE
from rackgauge.schemas import DEDUP_KEYS, SERIES_KEYS

# Spark's watermark starts at the Unix epoch, so readings up to then would be dropped as late. To
# avoid this, event times are shifted forward exactly 2000 years: a date in 4025 means that in 2025.
STREAM_TIME_OFFSET = timedelta(days=5 * 146_097)


def with_event_watermark(
    readings: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Drop readings without an event time and add the watermarked ``stream_time`` column."""
    stream_time = clock.shift_time("event_time", STREAM_TIME_OFFSET)
    with_stream_time = filter_with_event_time(readings).withColumn(
        "stream_time", stream_time
    )
    return with_stream_time.withWatermark("stream_time", clock.interval(lateness))


def closed_window_stats(
    readings: DataFrame,
    size: timedelta = WINDOW_SIZE,
    lateness: timedelta = ALLOWED_LATENESS,
    drop_replays: bool = False,
) -> DataFrame:
    """Compute the mean, range and counts per sensor type and tumbling window.

    If ``drop_replays`` is set, readings are deduplicated first. This uses an aggregation instead
    of ``dropDuplicates`` because it combines duplicates before the shuffle and keeps a reading in
    state for exactly as long as its window is open.
    """
    df = with_event_watermark(readings, lateness)
    window = _window(size)
    if drop_replays:
        df = df.groupBy(window, *DEDUP_KEYS).agg(
            F.bool_or("is_anomaly").alias("is_anomaly")
        )
        window = F.col("window")
    return _with_bounds(df.groupBy("sensor", window).agg(*window_metric_aggs()))


def sliding_anomalies(
    readings: DataFrame,
    size: timedelta = timedelta(hours=2),
    slide: timedelta = timedelta(minutes=30),
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Count readings and anomalies per series and sliding window. Also supports batch DataFrames."""
    counts = (
        with_event_watermark(readings, lateness)
        .groupBy(*SERIES_KEYS, _window(size, slide))
        .agg(
            F.count("*").alias("obs_count"),
            F.count_if("is_anomaly").alias("anomaly_count"),
        )
    )
    return _with_bounds(counts)


def hot_and_humid_windows(
    readings: DataFrame,
    size: timedelta = WINDOW_SIZE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Return the windows in which a rack had both a temperature and a humidity anomaly."""
    is_hot = F.col("is_anomaly") & (F.col("sensor") == "temperature")
    is_humid = F.col("is_anomaly") & (F.col("sensor") == "humidity")
    # Other readings must still advance the watermark, but can share one state row per window.
    rack_key = F.when(is_hot | is_humid, F.col("source")).alias("source")
    window_stats = (
        with_event_watermark(readings, lateness)
        .groupBy(rack_key, _window(size))
        .agg(
            F.count_if(is_hot).alias("n_hot"),
            F.count_if(is_humid).alias("n_humid"),
            F.max(F.when(is_hot, F.col("value"))).alias("max_temperature"),
            F.max(F.when(is_humid, F.col("value"))).alias("max_humidity"),
        )
    )
    return _with_bounds(
        window_stats.filter((F.col("n_hot") > 0) & (F.col("n_humid") > 0))
    )


def silences(
    readings: DataFrame,
    limit: timedelta = timedelta(hours=2),
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Return one row each time a series is inactive for longer than ``limit``.

    Inactivity is detected when a session window closes, even if the series never resumes.
    """
    # Event times are whole seconds. The extra half second keeps a reading at the limit in the session.
    gap = clock.interval(limit + timedelta(seconds=0.5))
    sessions = (
        with_event_watermark(readings, lateness)
        .groupBy(*SERIES_KEYS, F.session_window("stream_time", gap))
        .agg(F.max("event_time").alias("last_seen"))
    )
    alert_time = clock.shift_time("last_seen", limit).alias("alert_time")
    return sessions.select(*SERIES_KEYS, "last_seen", alert_time)


def _window(size: timedelta, slide: timedelta | None = None) -> Column:
    """Build a window expression on ``stream_time``, aligned to the epoch in unshifted event time."""
    slide = slide or size
    return F.window(
        "stream_time", *map(clock.interval, (size, slide, STREAM_TIME_OFFSET % slide))
    )


def _with_bounds(df: DataFrame) -> DataFrame:
    """Replace the ``window`` column with its start and end in unshifted event time."""
    window_index = df.columns.index("window")
    return df.select(
        *df.columns[:window_index],
        clock.shift_time("window.start", -STREAM_TIME_OFFSET).alias("window_start"),
        clock.shift_time("window.end", -STREAM_TIME_OFFSET).alias("window_end"),
        *df.columns[window_index + 1 :],
    )
