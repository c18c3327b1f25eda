"""Test that incrementally merged summaries agree with the underlying data."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from rackgauge.operators import summaries
from rackgauge.operators.reports import sensor_stats
from rackgauge.session import create_local_df
from tests.builders import make_flagged_readings, reading, make_raw_readings, values
from tests.compare import assert_same_rows


def test_merged_moments_are_numerically_stable_for_large_low_variance_values(spark):
    first_batch = [reading(0, 1000 + n * 1e-6, sensor="pressure") for n in range(5)] + [
        reading()
    ]
    second_batch = [
        reading(0, 1000 - 4e-6, sensor=name) for name in ("pressure", None, None)
    ]
    moment_dfs = (
        summaries.sensor_moments(make_flagged_readings(spark, rows))
        for rows in (first_batch, second_batch)
    )
    merged_df = summaries.stats_from_moments(summaries.merge_moments(*moment_dfs))
    assert_same_rows(
        merged_df,
        sensor_stats(make_flagged_readings(spark, first_batch + second_batch)),
    )


def test_heavy_hitter_counts_stay_within_error_bound(spark):
    rng = Random(2)
    capacity = 20
    exact_counts = Counter()
    counters_df = create_local_df(spark, [], summaries.SOURCE_COUNTERS_SCHEMA)
    for batch in range(4):
        racks = [f"rack-{int(rng.paretovariate(0.5)) + batch % 2}" for _ in range(500)]
        exact_counts.update(racks)
        readings_df = make_raw_readings(spark, (reading(source=rack) for rack in racks))
        counters_df = summaries.count_frequent_sources(
            counters_df, readings_df, capacity
        )
    estimated_counts = dict(values(counters_df, "source", "n_seen"))
    assert len(estimated_counts) == capacity < len(exact_counts)
    for rack, n in exact_counts.items():
        assert 0 <= n - estimated_counts.get(rack, 0) <= exact_counts.total() / capacity


def test_daily_distinct_count_deduplicates_racks_across_hours(spark):
    n_racks = 30_000
    readings_df = spark.range(3 * n_racks).select(
        F.lit("temperature").alias("sensor"),
        (F.col("id") % n_racks).cast("string").alias("source"),
        F.timestamp_seconds(F.col("id") % 7 * 3600).alias("event_time"),
        F.lit(False).alias("is_anomaly"),
    )
    periods_df = summaries.active_sources(summaries.hourly_source_sketches(readings_df))
    daily_row = periods_df.filter("grain = 'day'").first()
    assert daily_row.active_sources == pytest.approx(n_racks, rel=0.03)
    assert (daily_row.n_readings, daily_row.anomalous_sources) == (3 * n_racks, 0)
