"""Tests that write tasks do not buffer readings in memory."""

import json
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from rackgauge.plans import inputs
from rackgauge.plans.directory import discover_queries
from rackgauge.schemas import READING_SCHEMA
from rackgauge.session import create_local_df, temporary_settings
from tests.builders import HOT, NORMAL, reading, values

N_HOT_READINGS = 20_000
N_SPARSE_DAYS = 12
MINUTES_PER_DAY = 24 * 60
# Simulate a large table: many shuffle partitions, coalesced by AQE up to the advisory size.
LARGE_JOB_CONF = {
    "spark.sql.shuffle.partitions": "201",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}


@contextmanager
def task_metrics(spark, folder):
    """Yield a list that is populated on exit with event log metrics for each task in the block."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    tasks = []
    folder.mkdir()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield tasks
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "tasks").read_text().splitlines())
    tasks.extend(event["Task Metrics"] for event in events if "Task Metrics" in event)


def count_output_rows(task):
    shuffle_records = task["Shuffle Write Metrics"]["Shuffle Records Written"]
    return shuffle_records + task["Output Metrics"]["Records Written"]


@pytest.fixture
def run_unbuffered(spark, lake, rule_table, tmp_path, monkeypatch):
    """Return a query runner over data skewed to one day that fails if a task buffers that day."""
    sparse_rows = [
        reading(-MINUTES_PER_DAY * (day + 1)) for day in range(N_SPARSE_DAYS)
    ]
    readings_df = create_local_df(
        spark, sparse_rows + [reading(value=HOT)] * N_HOT_READINGS, READING_SCHEMA
    )
    readings_df.coalesce(1).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    relaxed_rules_df = rule_table.withColumn("alert_high", F.lit(HOT))
    relaxed_rules_df.write.parquet(str(tmp_path / "sensor_types.parquet"))
    monkeypatch.setattr(inputs, "scratch_folder", lambda *_: lake.root)

    def run_query(name, *columns, **kwargs):
        with (
            temporary_settings(spark, LARGE_JOB_CONF, override=True),
            task_metrics(spark, tmp_path / "events") as tasks,
        ):
            result = values(
                discover_queries()[name](spark, str(tmp_path), **kwargs), *columns
            )
        memory_peaks = [
            task["Peak On Heap Execution Memory"]
            for task in tasks
            if count_output_rows(task) >= N_HOT_READINGS
        ]
        assert len(memory_peaks) >= 2 and set(memory_peaks) == {0}, memory_peaks
        assert lake.curated.files().count() == N_SPARSE_DAYS + 1
        return result

    return run_query


def test_report_export_does_not_buffer_readings(run_unbuffered):
    report_rows = run_unbuffered("lake_reports_export", "report", "item", "amount")
    counts = {
        item: amount for report, item, amount in report_rows if report == "pruning"
    }
    assert counts == {"all": N_HOT_READINGS + N_SPARSE_DAYS, "pruned": N_HOT_READINGS}


def test_sql_query_does_not_buffer_readings(run_unbuffered):
    columns = ("event_month", "n_readings", "share_pct")
    monthly_stats = run_unbuffered("lake_sql_query", *columns, sensor="temperature")
    assert monthly_stats == [(1, N_HOT_READINGS, 100.0), (12, N_SPARSE_DAYS, None)]


def test_list_anomalies_does_not_buffer_readings(run_unbuffered):
    assert run_unbuffered("list_anomalies", "value") == [HOT] * N_HOT_READINGS


def test_new_sensor_backfill_does_not_buffer_readings(run_unbuffered):
    daily_stats = run_unbuffered(
        "new_sensor_backfill", "n_readings", "n_changed", "anomalies_after"
    )
    assert daily_stats == [(1, 0, 0)] * N_SPARSE_DAYS + [
        (N_HOT_READINGS, N_HOT_READINGS, 0)
    ]


def test_partition_pruned_counts_does_not_buffer_readings(run_unbuffered):
    counts = run_unbuffered("partition_pruned_counts", "n_years", "n_all", "n_pruned")
    assert counts == [(2, N_HOT_READINGS + N_SPARSE_DAYS, N_HOT_READINGS)]


def test_sensor_stats_lookup_does_not_buffer_readings(run_unbuffered):
    preview_rows = run_unbuffered("sensor_stats_lookup", "zone", "max_value")
    assert preview_rows == [("consumption", NORMAL)] * 5 + [("curated", NORMAL)] * 5
