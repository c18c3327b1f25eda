"""Batch loading, querying and maintenance of the data lake."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackgauge.functions.aggregates import value_summary_aggs
from rackgauge.functions.clock import utc_date
from rackgauge.jobs import layout, maintenance, reporting
from rackgauge.jobs.backfill import backfill_consumption, backfill_tagged, rebuild_zones
from rackgauge.operators import windows
from rackgauge.operators.cleaning import curate, with_quality_tag
from rackgauge.operators.joins import null_safe_join
from rackgauge.operators.messages import parse_readings
from rackgauge.operators.reports import daily_counts, group_by_sensor_day
from rackgauge.plans.inputs import (
    load_arrivals,
    history,
    create_history_lake,
    lake_after_daily_runs,
    create_lake,
    create_topic,
    create_recorded_stream,
)
from rackgauge.sources.dataset import Dataset
from rackgauge.sources.scratch import materialize
from rackgauge.streaming import ingest
from rackgauge.streaming.runner import Stream, await_all

# Ad hoc analyst query: each rack's share of the monthly anomalies for one sensor type.
MONTHLY_ANOMALY_SHARES = """
    WITH per_rack AS (
        SELECT source, event_year, event_month,
               count(*) AS n_readings, count_if(is_anomaly) AS n_anomalies, avg(value) AS mean_val
        FROM curated
        WHERE sensor = :sensor
        GROUP BY source, event_year, event_month
    ),
    per_month AS (
        SELECT event_year, event_month, count_if(is_anomaly) AS n_in_month
        FROM curated
        WHERE sensor = :sensor
        GROUP BY event_year, event_month
    )
    SELECT source, event_year, event_month, n_readings, n_anomalies, mean_val,
           try_divide(100D * n_anomalies, n_in_month) AS share_pct
    FROM per_rack JOIN per_month USING (event_year, event_month)
"""

_SENSOR_DAY_KEYS = ["sensor", "dt"]


def lake_reports_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four standard reports as CSV and read them back as one long-format table."""
    lake = create_history_lake(spark, data_dir)
    exported = reporting.export_reports(lake, lake.path("reports"))
    reports = {name: table.read() for name, table in exported.items()}
    counts = reports["pruning"].select("n_all", "n_pruned").toDF("all", "pruned")
    reports["pruning"] = counts.unpivot([], None, "scan", "n")
    return reduce(
        DataFrame.unionByName, (_unpivot_report(*report) for report in reports.items())
    )


def partition_pruned_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive values in the full curated zone and in the latest year's temperatures."""
    return reporting.compute_pruning_counts(create_history_lake(spark, data_dir))


def lake_sql_query(
    spark: SparkSession, data_dir: str, sensor: str = "pressure"
) -> DataFrame:
    """Query the curated zone with SQL for each rack's share of the monthly anomalies."""
    lake = create_history_lake(spark, data_dir)
    return reporting.run_lake_sql(lake, MONTHLY_ANOMALY_SHARES, {"sensor": sensor})


def window_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the consumption zone from the full history in one batch and read it back."""
    lake = create_lake(spark)
    backfill_consumption(lake, history(spark, data_dir))
    return lake.consumption.read()


def consumption_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored 5-minute windows to hourly, daily and monthly grain."""
    rollups = windows.roll_up(window_stats_backfill(spark, data_dir))
    count_cols = ["n_windows", "obs_count", "anomaly_count"]
    value_cols = ["mean", "min", "max"]
    return rollups.select("grain", "sensor", "period_start", *count_cols, *value_cols)


def quality_tagged_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store anomalous and normal readings separately and summarize both by sensor and day."""
    lake = create_lake(spark)
    backfill_tagged(lake, with_quality_tag(history(spark, data_dir)))
    summary = group_by_sensor_day(lake.tagged.read(), "quality").agg(
        *value_summary_aggs()
    )
    return summary.drop("std_dev", "anomaly_rate_pct")


def namespaced_lake_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zones under source, domain and use-case prefixes and count rows per partition."""
    messages = Dataset(spark, data_dir).topic().read()
    zones = layout.write_namespaced_lake(messages, create_lake(spark).root)
    counts = [
        layout.count_rows_per_partition(table).select(F.lit(zone).alias("zone"), "*")
        for zone, table in zones.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def incremental_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor report after each incremental daily load, without rescanning older data."""
    dataset = Dataset(spark, data_dir)
    lake = create_lake(spark)
    arrival_dates = (
        dataset.messages().agg(F.collect_set(utc_date("arrived_at"))).first()[0]
    )
    for arrival_date in sorted(arrival_dates):
        reporting.load_day(lake, dataset.topic(), arrival_date)
    return reporting.sensor_stats_by_load(lake)


def curated_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a topic replay into the backfilled curated zone without inserting duplicates."""
    lake = create_history_lake(spark, data_dir)
    replayed = curate(parse_readings(Dataset(spark, data_dir).topic().read()))
    staged = materialize(replayed.select(*lake.curated.columns), "offered")
    before = lake.curated.read()
    inserted = maintenance.merge_into_curated(lake, staged)
    after = lake.curated.read()
    return daily_counts(
        n_before=before, n_offered=staged, n_inserted=inserted, n_after=after
    )


def late_window_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write windows for on-time readings, then upsert corrections for late-arriving readings."""
    zone = create_lake(spark).consumption
    partial_aggs = materialize(
        windows.windows_by_lateness(load_arrivals(spark, data_dir)), "window-parts"
    )
    zone.overwrite(partial_aggs.filter(~F.col("is_late")))
    corrections = windows.late_corrections(partial_aggs)
    maintenance.upsert(zone, corrections, windows.WINDOW_KEYS)
    actions = corrections.select(*windows.WINDOW_KEYS, "action")
    corrected = null_safe_join(zone.read(), actions, windows.WINDOW_KEYS, "left")
    return corrected.fillna({"action": "kept"})


def streamed_window_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the curated zone to correct windows that missed late data during a daily replay."""
    lake = lake_after_daily_runs(spark, data_dir, ingest.start_consumption_zone)
    await_all(ingest.start_curated_zone(Stream(create_topic(lake), lake)))
    missed_counts = maintenance.correct_windows(lake).select(
        *windows.WINDOW_KEYS, "n_missed"
    )
    return null_safe_join(lake.consumption.read(), missed_counts, windows.WINDOW_KEYS)


def zones_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic, rebuild the other zones from the archive alone and return the windows."""
    stream = create_recorded_stream(spark, data_dir)
    await_all(ingest.start_archive(stream))
    rebuild_zones(stream.lake)
    return stream.lake.consumption.read()


def new_sensor_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute curated anomaly flags for new sensor types and report the rewritten partitions."""
    lake = create_history_lake(spark, data_dir)
    changes = maintenance.reflag_curated(lake, Dataset(spark, data_dir).sensor_types())
    after = group_by_sensor_day(lake.curated.read()).agg(
        F.count("*").alias("n_readings"),
        F.count_if("is_anomaly").alias("anomalies_after"),
    )
    return null_safe_join(after, changes, _SENSOR_DAY_KEYS).select(
        *_SENSOR_DAY_KEYS,
        "n_readings",
        "anomalies_before",
        "anomalies_after",
        "n_changed",
        (F.col("n_changed") > 0).alias("rewritten"),
    )


def curated_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic by day, compact the small files and return file counts before and after."""
    zone = lake_after_daily_runs(spark, data_dir, ingest.start_curated_zone).curated
    before = group_by_sensor_day(zone.read_by_file()).agg(
        F.count_distinct("file").alias("files_before")
    )
    before = materialize(before, "files-before")
    maintenance.compact(zone)
    after = group_by_sensor_day(zone.read_by_file()).agg(
        F.count("*").alias("n_readings"),
        F.count_if("is_anomaly").alias("n_anomalies"),
        F.avg("value").alias("mean_val"),
        F.count_distinct("file").alias("files_after"),
    )
    return null_safe_join(after, before, _SENSOR_DAY_KEYS).select(
        *_SENSOR_DAY_KEYS,
        "n_readings",
        "n_anomalies",
        "mean_val",
        "files_before",
        "files_after",
    )


def _unpivot_report(name: str, report: DataFrame) -> DataFrame:
    """Unpivot a report to one row per item and metric. The first column identifies the item."""
    item_col, *metric_cols = report.columns
    typed = report.select(
        F.lit(name).alias("report"),
        F.col(item_col).cast("string").alias("item"),
        *(F.col(metric).cast("double") for metric in metric_cols),
    )
    return typed.unpivot(["report", "item"], metric_cols, "metric", "amount")
