"""Fault detection for rack sensors: anomaly streaks, stuck values and site-level incidents.

Input readings must be flagged, have an event time and belong to a series.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackgauge.functions import clock
from rackgauge.functions.readings import extract_site
from rackgauge.operators import runs
from rackgauge.operators.cleaning import with_quality_tag
from rackgauge.operators.copies import expand_duplicates
from rackgauge.operators.joins import look_up, mark_matches
from rackgauge.operators.runs import SUSTAINED, RunLength
from rackgauge.operators.scans import (
    Total,
    running_totals,
    sum_in_period,
    totals_as_of,
    totals_at_period_ends,
)
from rackgauge.operators.slices import SLICE, build_slicer
from rackgauge.schemas import DEDUP_KEYS, SERIES_KEYS
from rackgauge.sources.scratch import materialize


def consecutive_anomalies(readings: DataFrame) -> DataFrame:
    """Return each reading's ``streak``: the running count of consecutive anomalies, 0 if normal."""
    add_slice = build_slicer(readings)
    positions = runs.positions_in_runs(
        add_slice(runs.streak_points(readings)), "is_anomaly"
    )
    anomalous = expand_duplicates(
        positions.select(*DEDUP_KEYS, "n_before", "n_copies")
    ).select(*DEDUP_KEYS, (F.col("n_before") + F.col("copy")).alias("streak"))
    normal = readings.filter(~F.col("is_anomaly")).select(
        *DEDUP_KEYS, F.lit(0).alias("streak")
    )
    return anomalous.unionByName(normal)


def sustained_faults(readings: DataFrame, length: RunLength = SUSTAINED) -> DataFrame:
    """Find sustained runs of anomalies in each series. Only a normal reading ends a run."""
    add_slice = build_slicer(readings.filter("is_anomaly"))
    long_runs = runs.long_runs(
        add_slice(runs.fault_points(readings, length)), "is_anomaly", length
    )
    return long_runs.filter("is_anomaly").select(
        *SERIES_KEYS,
        F.col("run_start").alias("fault_start"),
        F.col("run_end").alias("fault_end"),
        "n_readings",
    )


def stuck_runs(readings: DataFrame, length: RunLength = SUSTAINED) -> DataFrame:
    """Find sustained runs of a constant value in each series, ignoring duplicate readings."""
    points = readings.select(*DEDUP_KEYS).distinct().withColumn("n_copies", F.lit(1))
    add_slice = build_slicer(readings)
    return runs.long_runs(add_slice(points), "value", length)


def add_fault_quality_tag(
    readings: DataFrame, length: RunLength = SUSTAINED
) -> DataFrame:
    """Add ``quality``: 'fault' inside a sustained fault, otherwise 'anomaly' or 'ok'."""
    add_slice = build_slicer(readings.filter("is_anomaly"))
    points = add_slice(runs.fault_points(readings, length))
    extents = runs.long_run_extents(points, "is_anomaly", length)
    # Faults are long, so the lists stay small: at most one per slice end with the default length.
    faults = (
        extents.filter("is_anomaly")
        .groupBy(*SERIES_KEYS, "slice")
        .agg(F.collect_list(F.struct("first", "last")).alias("faults"))
    )
    sort_key = F.struct("timestamp", "value")
    in_fault = F.exists(
        "faults", lambda fault: sort_key.between(fault["first"], fault["last"])
    )
    joined = look_up(
        add_slice(with_quality_tag(readings)), faults, [*SERIES_KEYS, "slice"]
    )
    quality = F.when(in_fault, "fault").otherwise(F.col("quality"))
    return joined.select(*readings.columns, quality.alias("quality"))


def site_incidents(faults: DataFrame) -> DataFrame:
    """Merge each site's overlapping or touching sustained faults into incidents.

    Many sources and a high ``peak_faults`` suggest a site-wide problem; a single source suggests
    one device. A sweep line over the interval endpoints avoids pairwise comparisons: it counts
    the open faults, and a new incident begins when a fault starts while none is open.
    """
    intervals = faults.select(
        extract_site().alias("site"),
        "source",
        F.unix_seconds("fault_start").alias("start"),
        F.unix_seconds("fault_end").alias("end"),
    )
    intervals = materialize(intervals.filter(F.col("site").isNotNull()), "site-faults")
    endpoints = (
        intervals.select(
            "site", F.posexplode(F.array("start", "end")).alias("is_end", "time")
        )
        .groupBy("site", "time")
        .agg(
            F.sum(1 - F.col("is_end")).alias("n_starting"),
            F.sum("is_end").alias("n_ending"),
        )
    )

    def sweep(df: DataFrame, **totals: Total) -> DataFrame:
        return running_totals(
            df, ["site"], ["time"], clock.to_seconds(clock.DAY), totals
        )

    starts = (
        sweep(
            endpoints, n_left_open=Total(F.sum, F.col("n_starting") - F.col("n_ending"))
        )
        .filter(F.col("n_starting") > 0)
        .withColumn("n_open", F.col("n_left_open") + F.col("n_ending"))
    )
    onset_time = F.when(F.col("n_open") == F.col("n_starting"), F.col("time"))
    labelled = sweep(starts, incident=Total(F.max, onset_time)).withColumnRenamed(
        "time", "start"
    )
    return (
        intervals.join(labelled, ["site", "start"])
        .groupBy("site", F.timestamp_seconds("incident").alias("incident_start"))
        .agg(
            F.timestamp_seconds(F.max("end")).alias("incident_end"),
            F.count("*").alias("n_faults"),
            F.count_distinct("source").alias("n_sources"),
            F.max("n_open").alias("peak_faults"),
        )
    )


def report_coverage(reports: DataFrame, readings: DataFrame) -> DataFrame:
    """Count readings and anomalies per staff report period, with the delay to the first anomaly.

    A report with a missing series, start or end matches no readings. Readings are aggregated
    per second only in slices that contain a report boundary, and per slice elsewhere.
    """
    has_period = F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    periods = reports.select(
        "report_id",
        "cause",
        *SERIES_KEYS,
        F.when(has_period, F.unix_micros("started_at")).otherwise(0).alias("start"),
        F.when(has_period, F.unix_micros("ended_at")).otherwise(0).alias("end"),
    )
    width = clock.to_micros(SLICE)
    event_micros = F.unix_micros("event_time")
    boundary_slices = F.array(
        *(clock.floor_to(F.col(bound), width) for bound in ("start", "end"))
    )
    marked = mark_matches(
        readings.withColumn("slice", clock.floor_to(event_micros, width)),
        periods.select(*SERIES_KEYS, F.explode(boundary_slices).alias("slice")),
        "is_cut",
    )
    time_bucket = (
        F.when(F.col("is_cut"), event_micros).otherwise(F.col("slice")).alias("time")
    )
    counts = marked.groupBy(*SERIES_KEYS, time_bucket).agg(
        F.count("*").alias("n_readings"),
        F.count_if("is_anomaly").alias("n_anomalies"),
        F.min(F.when(F.col("is_anomaly"), event_micros)).alias("first_anomaly"),
    )
    totals = {
        "n_readings": Total(F.sum, F.col("n_readings")),
        "n_anomalies": Total(F.sum, F.col("n_anomalies")),
        "next_anomaly": Total(F.min, F.col("first_anomaly"), "from"),
    }
    period_totals = totals_at_period_ends(periods, counts, SERIES_KEYS, width, totals)
    first_anomaly = F.col("at_start.next_anomaly")
    delay_seconds = F.floor((first_anomaly - F.col("start")) / 1_000_000)
    return period_totals.select(
        "report_id",
        "cause",
        sum_in_period("n_readings").alias("n_readings"),
        sum_in_period("n_anomalies").alias("n_anomalies"),
        F.when(first_anomaly < F.col("end"), delay_seconds).alias("delay_seconds"),
    )


def find_unreported_faults(faults: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the sustained faults that don't overlap any staff report for the same series.

    An overlap exists if and only if, among reports that start at or before the fault's end, the
    latest end time is after the fault's start.
    """
    starts = (
        reports.filter(F.col("started_at") < F.col("ended_at"))
        .groupBy(*SERIES_KEYS, F.unix_micros("started_at").alias("time"))
        .agg(F.max("ended_at").alias("ended_at"))
    )
    probes = materialize(faults, "faults").withColumn(
        "time", F.unix_micros("fault_end") + 1
    )
    totals = {"reported_until": Total(F.max, F.col("ended_at"))}
    joined = totals_as_of(
        probes, starts, SERIES_KEYS, clock.to_micros(clock.DAY), totals
    )
    until = F.col("reported_until")
    return joined.filter(until.isNull() | (until <= F.col("fault_start"))).select(
        *faults.columns
    )


def reliability_metrics(
    readings: DataFrame,
    length: RunLength = SUSTAINED,
    period: tuple[datetime, datetime] = clock.PLAUSIBLE_TIME_RANGE,
) -> DataFrame:
    """Compute fault frequency and mean time to recovery per site and sensor type.

    ``rack_days`` counts each rack's days with readings, which normalizes for site size. Only
    readings in ``period`` are included, to exclude spurious days from incorrect clocks.
    ``hours_to_recover`` is the mean time from the start of a fault to the next normal reading.
    It excludes faults that haven't recovered yet, which are counted in ``n_open_faults``.
    """
    readings = readings.filter(F.col("event_time").between(*period))
    active_days = readings.select(*SERIES_KEYS, clock.utc_date("event_time")).distinct()
    day_counts = active_days.groupBy(*SERIES_KEYS).agg(F.count("*").alias("n_days"))

    # A fault is longer than a fault_points time bucket, so the points include its recovery reading.
    normal = runs.fault_points(readings.filter(~F.col("is_anomaly")), length)
    normal_times = normal.select(
        *SERIES_KEYS, clock.to_epoch_seconds().alias("time")
    ).distinct()
    probes = sustained_faults(readings, length).withColumn(
        "time", F.unix_seconds("fault_end")
    )
    totals = {"recovered": Total(F.min, F.col("time"), "from")}
    slice_width = clock.to_seconds(clock.DAY)
    fault_stats = (
        totals_as_of(
            materialize(probes, "faults"),
            normal_times,
            SERIES_KEYS,
            slice_width,
            totals,
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("n_faults"),
            F.count("recovered").alias("n_recovered"),
            F.sum(F.col("recovered") - F.unix_seconds("fault_start")).alias(
                "seconds_down"
            ),
        )
    )
    n_faults, n_recovered = (
        F.zeroifnull(F.sum(name)) for name in ("n_faults", "n_recovered")
    )
    downtime_hours = F.sum("seconds_down") / clock.to_seconds(clock.HOUR)
    return (
        day_counts.join(fault_stats, list(SERIES_KEYS), "left")
        .groupBy(extract_site().alias("site"), "sensor")
        .agg(
            F.count("*").alias("n_racks"),
            F.count("n_faults").alias("n_faulty_racks"),
            F.sum("n_days").alias("rack_days"),
            n_faults.alias("n_faults"),
            (n_faults - n_recovered).alias("n_open_faults"),
            F.try_divide(F.sum("n_days"), n_faults).alias("days_between_faults"),
            F.try_divide(downtime_hours, n_recovered).alias("hours_to_recover"),
        )
    )
