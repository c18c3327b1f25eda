"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from rackgauge.jobs.backfill import backfill_curated, backfill_tagged
from rackgauge.jobs.serving import get_latest_reading, preview_sensor, read_anomalies
from rackgauge.models import baselines
from rackgauge.operators import joins, reports, runs
from rackgauge.operators.cleaning import with_quality_tag
from rackgauge.plans.directory import discover_queries
from rackgauge.plans.inputs import load_arrivals
from rackgauge.session import temporary_settings
from tests.builders import (
    HOT,
    at,
    make_flagged_readings,
    reading,
    make_raw_readings,
    values,
)

MINUTES_PER_DAY = 1440
SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def explain(capsys):
    def get_plan_text(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan_text


@pytest.fixture
def plan(spark, fleet_dir, explain):
    return lambda name: explain(discover_queries()[name](spark, fleet_dir))


def plan_nodes(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def count_files_read(df):
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    listings = (scans.apply(i).selectedPartitions() for i in range(scans.size()))
    return sum(listing.totalNumberOfFiles() for listing in listings)


def test_reports_prune_columns_and_push_down_filters(plan):
    stats_plan = plan("sensor_global_stats")
    assert "ReadSchema: struct<sensor:string,value:double>" in stats_plan
    assert "GreaterThan(value,-100.0), LessThan(value,2000.0)" in stats_plan
    assert "EqualTo(sensor,temperature)" in plan("temperature_daily_trend")
    assert "GreaterThan(value,35.0)" in plan("top_anomaly_hours")


@pytest.mark.parametrize(
    "name",
    [
        "sensor_global_stats",
        "top_anomaly_hours",
        "latest_reading",
        "deduplicate_readings",
    ],
)
def test_simple_aggregates_shuffle_once(plan, name):
    assert plan_nodes(plan(name)).count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    [
        "aligned_rack_readings",
        "anomaly_lookups_by_range",
        "anomaly_streaks",
        "fault_report_coverage",
        "hour_of_day_profile",
        "latest_lookups_as_of",
        "rolling_sensor_stats",
        "stuck_sensor_runs",
        "sustained_faults",
        "time_in_alarm",
        "topic_delivery_audit",
    ],
)
def test_ordered_queries_partition_by_slice_and_avoid_cross_joins(plan, name):
    plan_text = plan(name)
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Pandas", plan_text
    )
    assert re.search(r"hashpartitioning\(.*slice", plan_text)


def test_rule_table_is_broadcast_only_when_small(spark, plan, monkeypatch):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        small_table_nodes = plan_nodes(plan("flag_with_rule_table"))
        monkeypatch.setattr(joins, "MAX_BROADCAST_RULES", 2)
        large_table_nodes = plan_nodes(plan("flag_with_rule_table"))
    assert "BroadcastHashJoin" in small_table_nodes
    assert "Exchange" not in small_table_nodes
    assert "BroadcastHashJoin" not in large_table_nodes


def test_skewed_key_is_spread_across_partitions_when_lookup_is_not_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(30_000, numPartitions=16).select(skewed_key.alias("id"))
    with temporary_settings(spark, SHUFFLE_JOIN_SETTINGS, override=True):
        marked_df = joins.mark_matches(df, spark.range(3), "is_listed")
        assert marked_df.where("is_listed").count() == 10_002
        partition_sizes_df = marked_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max("is_listed")
        )
        assert max(size for _, size, _ in partition_sizes_df.collect()) < 5_000


def test_skewed_rack_without_history_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rack = F.when(F.col("id") % 3 == 0, "new").otherwise(F.col("id").cast("string"))
    columns = {"sensor": F.lit("temperature"), "source": rack, "value": F.lit(20.0)}
    readings_df = spark.range(30_000, numPartitions=16).withColumns(columns)
    limits_df = baselines.fit_percentile_limits(
        readings_df.where("source = '1'"), min_readings=1
    )
    with temporary_settings(spark, SHUFFLE_JOIN_SETTINGS, override=True):
        classified_df = baselines.apply_limits(readings_df, limits_df)
        partition_sizes_df = classified_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max("verdict")
        )
        assert max(size for _, size, _ in partition_sizes_df.collect()) < 5_000


def test_delivery_audit_does_not_shuffle_payloads(plan):
    assert "msg_value" not in plan("topic_delivery_audit")


def test_alignment_scans_readings_once(spark, fleet_dir, explain):
    aligned_df = discover_queries()["aligned_rack_readings"](spark, fleet_dir)
    aligned_df.toArrow()
    final_plan = explain(aligned_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


def test_filters_do_not_duplicate_payload_parsing(spark, fleet_dir, explain):
    assert (
        explain(load_arrivals(spark, fleet_dir).where("is_anomaly")).count(
            "from_json(Array"
        )
        == 1
    )


def test_dense_stable_series_is_reduced_before_sorting(spark):
    rows = [reading(second / 60) for second in range(3000)] + [reading(1, HOT)] * 3000
    assert (
        runs.fault_points(make_flagged_readings(spark, rows), runs.SUSTAINED).count()
        <= 5
    )


def test_lookups_prune_partitions(spark, lake):
    sensors = ("temperature", "humidity", "温度")
    rows = [
        reading(day * MINUTES_PER_DAY, 99.0, sensor=name)
        for day in (-1, 0, 1, 2)
        for name in sensors
    ]
    backfill_curated(lake, make_raw_readings(spark, rows))
    curated_df = lake.curated.read()
    assert count_files_read(reports.full_scan_count(curated_df)) == 12
    assert count_files_read(preview_sensor(lake, "humidity")) == 4
    assert count_files_read(reports.pruned_count(curated_df, "temperature", 2025)) == 3
    assert (
        count_files_read(
            read_anomalies(lake, "temperature", at(0), at(2 * MINUTES_PER_DAY))
        )
        == 2
    )
    assert count_files_read(get_latest_reading(lake, "temperature")) == 1


def test_preview_scans_only_earliest_day_partitions(spark, lake):
    rows = [reading(day * MINUTES_PER_DAY, float(day)) for day in range(-3, 6)]
    backfill_curated(lake, make_raw_readings(spark, [*rows, reading(timestamp=None)]))
    assert count_files_read(preview_sensor(lake, "temperature", n=2)) == 2
    assert values(preview_sensor(lake, "temperature", n=2), "max_value") == [-3.0, -2.0]
    assert preview_sensor(lake, "temperature", n=10).count() == 10


def test_quality_filter_prunes_partitions(spark, lake):
    backfill_tagged(
        lake,
        with_quality_tag(make_flagged_readings(spark, [reading(), reading(0, HOT)])),
    )
    assert count_files_read(lake.tagged.read().where(F.col("quality") == "ok")) == 1
