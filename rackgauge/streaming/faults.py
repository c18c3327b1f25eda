"""Streaming alerts for sustained faults, raised while the fault is still active.

Keyed state would put a rack's entire backlog into one task and one state row. Instead, each batch
uses the sliced run detection in ``operators.runs``, and state is passed between batches in a small
table of points. It holds the readings that are too recent for their order to be final, plus two
weighted points summarizing each open run.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rackgauge.functions import clock
from rackgauge.operators.cleaning import filter_with_series_key, filter_with_event_time
from rackgauge.operators.runs import (
    SUSTAINED,
    RunLength,
    fault_points,
    positions_in_runs,
)
from rackgauge.operators.slices import build_slicer
from rackgauge.schemas import DEDUP_KEYS, SERIES_KEYS
from rackgauge.sources.lake import Lake
from rackgauge.sources.scratch import temporary_scratch
from rackgauge.sources.snapshots import Snapshots
from rackgauge.sources.table import MaintainedTable
from rackgauge.streaming.runner import Stream

FAULT_ALERT_SCHEMA = "sensor string, source string, fault_start timestamp, alert_time timestamp, n_readings bigint"
_POINT_SCHEMA = (
    "sensor string, source string, timestamp bigint, value double, "
    "is_anomaly boolean, n_copies bigint"
)
_JOB = "alerts_faults"


def fault_alert_table(lake: Lake) -> MaintainedTable:
    """Return the table with one row per sustained fault, recorded at the triggering reading."""
    return MaintainedTable(lake.spark, lake.path("alerts/faults"), FAULT_ALERT_SCHEMA)


def start_fault_alerts(stream: Stream, length: RunLength = SUSTAINED) -> StreamingQuery:
    """Start a job that alerts once per run of anomalies, when the run first reaches ``length``.

    Readings are processed in event-time order once they fall behind the watermark (the maximum
    event time minus the stream's ``lateness``). Readings that arrive behind it are dropped.
    """
    state_table = Snapshots(
        stream.lake.spark, f"{stream.lake.checkpoint(_JOB)}/points", _POINT_SCHEMA
    )
    detector = _FaultDetector(
        fault_alert_table(stream.lake), state_table, length, stream.lateness
    )
    detector.alerts.create()
    readings = filter_with_event_time(
        filter_with_series_key(stream.credible_readings(_JOB))
    ).select(*DEDUP_KEYS, "is_anomaly")
    return stream.start(_JOB, readings.writeStream.foreachBatch(detector.process))


@dataclass(frozen=True)
class _FaultDetector:
    alerts: MaintainedTable
    carried: Snapshots
    length: RunLength
    lateness: timedelta

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's alerts, then the state for the next batch. Both writes are idempotent."""
        if batch_id in self.carried.versions():
            return
        previous_state = self.carried.read()
        previous_watermark = self._horizon(previous_state)
        on_time_readings = batch.filter(clock.to_epoch_seconds() >= previous_watermark)
        points = (
            previous_state.unionByName(fault_points(on_time_readings, self.length))
            .groupBy(*DEDUP_KEYS, "is_anomaly")
            .agg(F.sum("n_copies").alias("n_copies"))
            .persist()
        )
        try:
            is_finalized = clock.to_epoch_seconds() < self._horizon(points)
            finalized = points.filter(is_finalized)
            # The summary points of a run that already alerted would trigger a duplicate alert.
            is_new = F.unix_seconds("alert_time") >= previous_watermark
            with temporary_scratch(batch.sparkSession):
                self.alerts.append_batch(
                    first_alerts(finalized, self.length).filter(is_new), batch_id
                )
            next_state = points.filter(~is_finalized).unionByName(_open_runs(finalized))
            self.carried.advance(batch_id, lambda _: next_state)
        finally:
            points.unpersist()

    def _horizon(self, points: DataFrame) -> int:
        """Return the watermark in epoch seconds. Points before it are final."""
        max_event_seconds = F.coalesce(
            F.max(clock.to_epoch_seconds()), F.lit(clock.MIN_VALID_EPOCH_MILLIS // 1000)
        )
        return points.agg(max_event_seconds).first()[0] - clock.to_seconds(
            self.lateness
        )


def first_alerts(points: DataFrame, length: RunLength = SUSTAINED) -> DataFrame:
    """Return one alert per run of anomalies, at the first reading where it reaches ``length``."""
    running_count = F.col("n_before") + F.col("n_copies")
    slicer = build_slicer(points.filter("is_anomaly"))
    return (
        positions_in_runs(slicer(points), "is_anomaly")
        .filter(length.is_reached(running_count, "run_first_ms", "timestamp"))
        .groupBy(
            *SERIES_KEYS,
            "run_id",
            clock.event_time("run_first_ms").alias("fault_start"),
        )
        .agg(
            F.min(clock.event_time()).alias("alert_time"),
            F.greatest(F.min("n_before") + 1, F.lit(length.min_count)).alias(
                "n_readings"
            ),
        )
        .drop("run_id")
    )


def _open_runs(points: DataFrame) -> DataFrame:
    """Summarize the anomalies after each series' last normal reading as weighted first and last points."""
    sort_key = F.struct("timestamp", "value")
    last_normal = (
        points.filter(~F.col("is_anomaly"))
        .groupBy(*SERIES_KEYS)
        .agg(F.max(sort_key).alias("end"))
    )
    runs = (
        points.filter("is_anomaly")
        .join(last_normal, list(SERIES_KEYS), "left")
        .filter(F.col("end").isNull() | (sort_key > F.col("end")))
        .groupBy(*SERIES_KEYS, "is_anomaly")
        .agg(
            F.min("timestamp").alias("first_ms"),
            F.max("timestamp").alias("last_ms"),
            F.max("value").alias("value"),
            F.sum("n_copies").alias("n"),
        )
    )
    endpoints = F.array(
        F.struct(F.col("first_ms").alias("timestamp"), F.lit(1).alias("n_copies")),
        F.struct(
            F.col("last_ms").alias("timestamp"), (F.col("n") - 1).alias("n_copies")
        ),
    )
    return runs.select(*SERIES_KEYS, "value", "is_anomaly", F.inline(endpoints)).filter(
        F.col("n_copies") > 0
    )
