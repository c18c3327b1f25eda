"""Reports and ad hoc SQL queries over the data lake."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, time
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackgauge.catalog import DEFAULT_CATALOG, Rules
from rackgauge.functions.clock import DAY
from rackgauge.operators import reports, summaries
from rackgauge.operators.cleaning import nullify_blank_sensor, enrich
from rackgauge.operators.messages import parse_readings
from rackgauge.session import run_in_parallel
from rackgauge.sources.lake import Lake
from rackgauge.sources.scratch import materialize
from rackgauge.sources.snapshots import Snapshots
from rackgauge.sources.table import Table, csv_export
from rackgauge.sources.topic import Topic

_EPOCH = date(1970, 1, 1)


def export_reports(
    lake: Lake, output_dir: str, sensor: str = "temperature"
) -> dict[str, Table]:
    """Write the four standard reports as CSV under ``output_dir``, overwriting previous exports.

    ``sensor`` selects the sensor type for the daily trend and the pruned count. Raises
    ``MissingTableError`` if the lake has no curated zone.
    """
    curated = lake.curated.read()
    report_dfs = {
        "top_hours": reports.top_anomaly_hours(curated),
        "global_stats": reports.sensor_stats(curated).drop("n_readings"),
        "temp_daily": reports.daily_trend(curated, sensor),
        "pruning": _compute_pruning_counts(lake, curated, sensor, above=0.0),
    }
    exports = [
        partial(csv_export, df, f"{output_dir}/{name}")
        for name, df in report_dfs.items()
    ]
    return dict(zip(report_dfs, run_in_parallel(lake.spark, exports)))


def compute_pruning_counts(
    lake: Lake, sensor: str = "temperature", above: float = 0.0
) -> DataFrame:
    """Count values above a threshold in the full curated zone and in one sensor's latest year.

    The latest year is taken from the partition paths and passed to the second count as a literal,
    so partition pruning skips the files of all other sensors and years.
    """
    return _compute_pruning_counts(lake, lake.curated.read(), sensor, above)


def _compute_pruning_counts(
    lake: Lake, curated: DataFrame, sensor: str, above: float
) -> DataFrame:
    years = [
        row.event_year for row in reports.distinct_years(lake.curated.files()).collect()
    ]
    latest_year = max(years, default=None)
    return reports.full_scan_count(curated, above).select(
        F.lit(len(years)).cast("bigint").alias("n_years"),
        F.lit(latest_year).cast("int").alias("latest_year"),
        F.col("n").alias("n_all"),
        reports.pruned_count(curated, sensor, latest_year, above)
        .scalar()
        .alias("n_pruned"),
    )


def run_lake_sql(
    lake: Lake, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Register the curated zone as temp view ``curated`` and run SQL with ``:name`` parameters."""
    lake.curated.read().createOrReplaceTempView("curated")
    return lake.spark.sql(statement, args=dict(parameters or {}))


def summarize_zones(lake: Lake, by: Sequence[str] = ()) -> DataFrame:
    """Summarize the current raw, curated and consumption zones for reconciliation.

    Returns the row count, underlying reading and anomaly counts, and maximum value per ``zone``.
    """
    reading_aggs = [F.count("*"), F.count_if("is_anomaly"), F.max("value")]
    window_counts = [
        F.zeroifnull(F.sum(name)) for name in ("obs_count", "anomaly_count")
    ]
    window_aggs = [*window_counts, F.max("max")]
    zones = [
        ("raw", nullify_blank_sensor(lake.raw.read()), reading_aggs),
        ("curated", lake.curated.read(), reading_aggs),
        ("consumption", lake.consumption.read(), window_aggs),
    ]
    totals = [
        df.groupBy(*by).agg(F.count("*"), *aggs).select(F.lit(zone), "*")
        for zone, df, aggs in zones
    ]
    columns = ["zone", *by, "n_rows", "n_readings", "n_anomalies", "max_value"]
    return reduce(DataFrame.union, totals).toDF(*columns)


def load_day(
    lake: Lake, topic: Topic, day: date, catalog: Rules = DEFAULT_CATALOG
) -> None:
    """Incrementally merge the messages received on one UTC day into the per-sensor summary.

    Days must be loaded in order. Reloading a day, or loading a day with no plausible readings,
    is a no-op.
    """
    day_start = datetime.combine(day, time(), UTC)
    messages = topic.read((day_start, day_start + DAY))
    readings = nullify_blank_sensor(enrich(parse_readings(messages), catalog))
    moments = materialize(summaries.sensor_moments(readings), "moments")
    if not moments.isEmpty():
        merge_fn = partial(summaries.merge_moments, moments)
        _sensor_summary_snapshots(lake).advance((day - _EPOCH).days, merge_fn)


def sensor_stats_by_load(lake: Lake) -> DataFrame:
    """Return the per-sensor statistics as of each ``load_day`` snapshot."""
    history = summaries.stats_from_moments(_sensor_summary_snapshots(lake).history())
    load_date = F.date_from_unix_date(F.col("version").cast("int")).alias("load_date")
    return history.select(load_date, "*").drop("version")


def _sensor_summary_snapshots(lake: Lake) -> Snapshots:
    return Snapshots(
        lake.spark, lake.path("summaries/sensors"), summaries.MOMENTS_SCHEMA, keep=None
    )
