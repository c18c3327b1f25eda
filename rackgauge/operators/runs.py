"""Run detection (gaps and islands): consecutive readings of a series that share a state.

A series is ordered by timestamp, then value, but is never sorted as a whole. It is partitioned
into time slices, and each slice into segments of equal state. Only the first and last segments of
a slice can be part of a longer run, so only those two are linked across slices.

The input rows are *points*: deduplicated readings with their ``n_copies`` count and a ``slice``
column added by a slicer. ``state_col`` is the name of a non-null column of these rows.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackgauge.functions import clock
from rackgauge.operators.copies import count_duplicates
from rackgauge.operators.joins import mark_matches
from rackgauge.operators.slices import time_slice
from rackgauge.schemas import SERIES_KEYS

_POSITION_TYPE = "struct<timestamp bigint, value double>"
_SEGMENT_KEYS = (*SERIES_KEYS, "slice", "piece")
_RUN_KEYS = (*SERIES_KEYS, "lane", "run")


@dataclass(frozen=True)
class RunLength:
    """The minimum reading count and event-time duration for a run to qualify."""

    min_count: int = 3
    min_duration: timedelta = timedelta(hours=2)

    def is_reached(self, count: Column, first_ms_col: str, last_ms_col: str) -> Column:
        duration = clock.to_epoch_seconds(last_ms_col) - clock.to_epoch_seconds(
            first_ms_col
        )
        return (count >= self.min_count) & (
            duration >= clock.to_seconds(self.min_duration)
        )


SUSTAINED = RunLength()


def fault_points(readings: DataFrame, length: RunLength) -> DataFrame:
    """Reduce readings to the points needed to detect anomaly runs of at least ``length``.

    Keeps all anomalies, plus the first and last normal reading of each time bucket, so a healthy
    fleet yields few rows. Buckets are too short to contain a qualifying run. Normal values lie
    within the bounds and anomalous ones outside, so all normal readings with the same timestamp
    sort to the same position relative to the anomalies.
    """
    is_anomaly = F.col("is_anomaly")
    bucket = clock.floor_to(
        F.col("timestamp"), max(clock.to_millis(length.min_duration) - 1000, 1)
    )
    groups = readings.groupBy(
        *SERIES_KEYS,
        "is_anomaly",
        F.when(is_anomaly, F.col("timestamp")).otherwise(bucket),
        F.when(is_anomaly, F.col("value")),
    ).agg(
        F.struct(F.min("timestamp"), F.min_by("value", "timestamp"))
        .cast(_POSITION_TYPE)
        .alias("first"),
        F.struct(F.max("timestamp"), F.max_by("value", "timestamp"))
        .cast(_POSITION_TYPE)
        .alias("last"),
        F.when(is_anomaly, F.count("*")).otherwise(1).alias("n_copies"),
    )
    endpoints = F.inline(F.array_distinct(F.array("first", "last")))
    return groups.select(*SERIES_KEYS, endpoints, "is_anomaly", "n_copies")


def streak_points(readings: DataFrame) -> DataFrame:
    """Return the points needed to detect all anomaly runs, with one per anomaly-free hour."""
    sliced = readings.withColumn("slice", time_slice())
    anomalous_slices = sliced.filter("is_anomaly").select(*SERIES_KEYS, "slice")
    is_normal_slice = ~F.col("is_troubled")
    placeholders = {
        "timestamp": F.when(is_normal_slice, F.col("slice")).otherwise(
            F.col("timestamp")
        ),
        "value": F.when(is_normal_slice, 0.0).otherwise(F.col("value")),
    }
    marked = mark_matches(sliced, anomalous_slices, "is_troubled")
    return count_duplicates(marked.withColumns(placeholders), "is_anomaly")


def long_runs(points: DataFrame, state_col: str, length: RunLength) -> DataFrame:
    """Return the state, start, end and ``n_readings`` of each run of at least ``length``."""
    runs = (
        _link_segments(
            _aggregate_segments(_assign_segments(points, state_col), state_col),
            state_col,
            length,
        )
        .groupBy(*_RUN_KEYS, state_col)
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            F.sum("n").alias("n_readings"),
        )
    )
    return runs.filter(
        length.is_reached(F.col("n_readings"), "first_ms", "last_ms")
    ).select(
        *SERIES_KEYS,
        clock.event_time("first_ms").alias("run_start"),
        clock.event_time("last_ms").alias("run_end"),
        state_col,
        "n_readings",
    )


def long_run_extents(points: DataFrame, state_col: str, length: RunLength) -> DataFrame:
    """Return the boundaries of runs of at least ``length``, one row per run and ``slice``.

    ``first`` and ``last`` are the (timestamp, value) of the run's boundary readings in that slice.
    """
    run_window = Window.partitionBy(*_RUN_KEYS)
    segments = _link_segments(
        _aggregate_segments(_assign_segments(points, state_col), state_col),
        state_col,
        length,
    ).withColumns(
        {
            "run_first_ms": F.min("first_ms").over(run_window),
            "run_last_ms": F.max("last_ms").over(run_window),
            "run_n": F.sum("n").over(run_window),
        }
    )
    return segments.filter(
        length.is_reached(F.col("run_n"), "run_first_ms", "run_last_ms")
    ).select(
        *SERIES_KEYS,
        "slice",
        state_col,
        F.struct("first_ms", "first_value").alias("first"),
        F.struct("last_ms", "last_value").alias("last"),
    )


def positions_in_runs(points: DataFrame, flag_col: str) -> DataFrame:
    """Return the points where ``flag_col`` is true, each with its position within its run.

    ``run_id`` identifies the run within its series, ``run_first_ms`` is the run's first timestamp
    and ``n_before`` counts the run's readings before this point.
    """
    segmented = _assign_segments(points, flag_col)
    run_window = Window.partitionBy(*_RUN_KEYS).orderBy("slice", "piece")
    carryover = (
        _link_segments(_aggregate_segments(segmented, flag_col), flag_col)
        .filter(flag_col)
        .select(
            *_SEGMENT_KEYS,
            F.first(F.struct("slice", "piece")).over(run_window).alias("run_id"),
            F.first("first_ms").over(run_window).alias("run_first_ms"),
            (F.sum("n").over(run_window) - F.col("n")).alias("n_inherited"),
        )
        .filter(F.col("n_inherited") > 0)
        .drop("piece")
    )

    def get_carryover(name: str) -> Column:
        return F.when(F.col("piece") == 1, F.col(name))

    segment_window = (
        Window.partitionBy(*_SEGMENT_KEYS)
        .orderBy("timestamp", "value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    segment_offset = F.sum("n_copies").over(segment_window) - F.col("n_copies")
    segment_first_ms = F.first("timestamp").over(segment_window)
    flagged = segmented.filter(flag_col).join(
        carryover, [*SERIES_KEYS, "slice"], "left"
    )
    return flagged.select(
        *points.columns,
        F.coalesce(get_carryover("run_id"), F.struct("slice", "piece")).alias("run_id"),
        F.coalesce(get_carryover("run_first_ms"), segment_first_ms).alias(
            "run_first_ms"
        ),
        (F.coalesce(get_carryover("n_inherited"), F.lit(0)) + segment_offset).alias(
            "n_before"
        ),
    )


def _assign_segments(points: DataFrame, state_col: str) -> DataFrame:
    """Add ``piece``, the 1-based number of each point's segment within its slice."""
    slice_window = Window.partitionBy(*SERIES_KEYS, "slice").orderBy(
        "timestamp", "value"
    )
    prev_state = F.lag(state_col).over(slice_window)
    next_state = F.lead(state_col).over(slice_window)
    with_transitions = points.withColumns(
        {"opens": ~prev_state.eqNullSafe(F.col(state_col)), "next_state": next_state}
    )
    cumulative_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    return with_transitions.withColumn(
        "piece", F.count_if("opens").over(cumulative_window)
    )


def _aggregate_segments(segmented: DataFrame, state_col: str) -> DataFrame:
    is_segment_end = ~F.col("next_state").eqNullSafe(F.col(state_col))
    return segmented.groupBy(*_SEGMENT_KEYS, state_col).agg(
        F.sum("n_copies").alias("n"),
        F.min("timestamp").alias("first_ms"),
        F.max("timestamp").alias("last_ms"),
        F.max(F.when(F.col("opens"), F.col("value"))).alias("first_value"),
        F.max(F.when(is_segment_end, F.col("value"))).alias("last_value"),
        F.bool_or(F.col("next_state").isNull()).alias("ends_slice"),
    )


def _link_segments(
    segments: DataFrame, state_col: str, min_inner_length: RunLength | None = None
) -> DataFrame:
    """Assign the same ``lane`` and ``run`` to all segments of a run.

    ``lane`` is a window partition key, shared by all of a series' segments at slice boundaries.
    An inner segment is already a complete run: it stays partitioned by its slice, and is kept
    only if ``min_inner_length`` is set and reached.
    """
    is_first_segment = F.col("piece") == 1
    is_boundary = should_keep = is_first_segment | F.col("ends_slice")
    if min_inner_length is not None:
        should_keep = is_boundary | min_inner_length.is_reached(
            F.col("n"), "first_ms", "last_ms"
        )
    link_window = Window.partitionBy(*SERIES_KEYS, "lane").orderBy("slice", "piece")
    continues_run = is_first_segment & F.lag(state_col).over(link_window).eqNullSafe(
        F.col(state_col)
    )
    return (
        segments.filter(should_keep)
        .withColumn("lane", F.when(~is_boundary, F.col("slice")))
        .withColumn("opens_run", ~continues_run)
        .withColumn("run", F.count_if("opens_run").over(link_window))
    )
