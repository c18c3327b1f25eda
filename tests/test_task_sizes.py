"""Tests that task sizes stay bounded regardless of the session's input split settings."""

import pytest
from pyspark.sql import functions as F

from rackgauge import session
from rackgauge.jobs.backfill import backfill_tagged
from rackgauge.operators.cleaning import enrich, with_quality_tag
from rackgauge.operators.quality import source_quality
from rackgauge.plans import inputs
from rackgauge.plans.directory import discover_queries
from rackgauge.sources.dataset import Dataset
from tests.builders import START_MS, reading, values

N_READINGS = 40_000
SINGLE_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.minPartitionNum": "1",
}


@pytest.fixture
def history(spark, tmp_path, monkeypatch):
    """Yield readings from one file read as a single split, with the partition ID in ``source``."""
    monkeypatch.setattr(session, "MAX_SPLIT_BYTES", 2**14, raising=False)
    fields = {name: F.lit(value) for name, value in reading().items()}
    df = spark.range(N_READINGS, numPartitions=1).withColumns(fields)
    df = df.withColumn("timestamp", START_MS + F.col("id") % 30_000).drop("id")
    df.write.option("parquet.block.size", 2**13).parquet(
        path := str(tmp_path / "history")
    )
    with session.temporary_settings(spark, SINGLE_SPLIT_CONF, override=True):
        yield spark.read.parquet(path).withColumn(
            "source", F.spark_partition_id().cast("string")
        )
        assert SINGLE_SPLIT_CONF.items() <= spark.conf.getAll.items()


def get_max_task_size(zone):
    sizes = values(zone.read().groupBy("source").count(), "count")
    assert sum(sizes) == N_READINGS
    return max(sizes)


def test_backfill_writes_tagged_zone_from_small_splits(lake, history):
    backfill_tagged(lake, with_quality_tag(enrich(history)))
    assert get_max_task_size(lake.tagged) < N_READINGS / 4


@pytest.mark.parametrize(
    "name",
    [
        "lake_reports_export",
        "lake_sql_query",
        "list_anomalies",
        "new_sensor_backfill",
        "partition_pruned_counts",
        "sensor_stats_lookup",
    ],
)
def test_query_writes_curated_zone_from_small_splits(
    spark, lake, history, rule_table, monkeypatch, name
):
    monkeypatch.setattr(Dataset, "readings", lambda _: history)
    monkeypatch.setattr(Dataset, "sensor_types", lambda _: rule_table)
    monkeypatch.setattr(inputs, "scratch_folder", lambda *_: lake.root)
    discover_queries()[name](spark, "unused").collect()
    assert get_max_task_size(lake.curated) < N_READINGS / 4


def test_duplicate_count_parallelism_scales_with_input_size(
    spark, history, rule_table, monkeypatch
):
    monkeypatch.setattr(session, "MAX_TASK_ROWS", N_READINGS // 50, raising=False)
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    scores_df = source_quality(history.withColumn("source", F.lit("rack")), rule_table)
    assert values(scores_df, "n_rows", "n_resent") == [(N_READINGS, 10_000)]
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert 50 in {stage.numTasks for stage in stages if stage}
