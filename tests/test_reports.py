"""Test reports, lookups and windows on inputs small enough to verify by hand."""

from datetime import date, timedelta

import pytest

from rackgauge.operators import lookups, reports, series, windows
from rackgauge.operators.cleaning import curate
from tests.builders import (
    HOT,
    NORMAL,
    START_MS,
    at,
    make_flagged_readings,
    reading,
    make_raw_readings,
    values,
)


def test_sensor_stats_use_sample_stddev(spark):
    rows = [reading(0, value) for value in (20.0, 30.0, 40.0)] + [
        reading(sensor="humidity")
    ]
    stats_df = reports.sensor_stats(make_flagged_readings(spark, rows))
    assert values(stats_df, "sensor", "mean_val", "std_dev", "anomaly_rate_pct") == [
        ("humidity", 20.0, None, 0.0),
        ("temperature", 30.0, 10.0, pytest.approx(100 / 3)),
    ]


def test_top_anomaly_hours_aggregate_across_days_and_break_ties_by_earliest_hour(spark):
    rows = [reading(60 * hour, HOT) for hour in (10, 34, 7, 3)] + [
        reading(0, HOT, timestamp=None)
    ]
    top_df = reports.top_anomaly_hours(
        make_flagged_readings(spark, [*rows, reading(0, NORMAL)]), k=3
    )
    assert top_df.collect() == [(10, 2), (3, 1), (7, 1)]


def test_daily_trend_splits_at_utc_midnight(spark):
    rows = [
        reading(0, HOT),
        reading(timestamp=START_MS - 1),
        reading(sensor="humidity"),
    ]
    trend_df = reports.daily_trend(make_flagged_readings(spark, rows))
    assert trend_df.collect() == [
        (date(2024, 12, 31), NORMAL, 0),
        (date(2025, 1, 1), HOT, 1),
    ]


def test_anomaly_rate_rank_skips_ranks_after_ties(spark):
    rows = [
        reading(0, 95.0, sensor=name)
        for name in ("temperature", "humidity", "lux", None)
    ]
    ranks = values(
        reports.anomaly_rate_rank(make_flagged_readings(spark, rows)),
        "sensor",
        "rate_rank",
    )
    assert ranks == [(None, 3), ("humidity", 1), ("lux", 3), ("temperature", 1)]


def test_latest_reading_uses_millisecond_precision(spark):
    rows = [
        reading(0, 1.0, source="z"),
        reading(0, 2.0, timestamp=START_MS + 1, source="a"),
        reading(0, 3.0, timestamp=START_MS + 1, source=None),
        reading(0, 4.0, timestamp=START_MS * 1000),
    ]
    assert values(
        lookups.latest_reading(make_flagged_readings(spark, rows)), "value"
    ) == [2.0]


def test_time_range_includes_start_and_excludes_end(spark):
    curated_df = curate(
        make_raw_readings(
            spark, [reading(minute, HOT) for minute in (-1, 0, 1440)] + [reading(5)]
        )
    )

    def get_anomaly_times(**filters):
        return values(lookups.list_anomalies(curated_df, **filters), "event_time")

    assert get_anomaly_times() == [at(-1), at(0), at(1440)]
    assert get_anomaly_times(start=at(0), end=at(1440)) == [at(0)]
    assert get_anomaly_times(start=at(0).replace(tzinfo=None)) == [at(0), at(1440)]
    assert get_anomaly_times(sensor="humidity") == []


def test_rollup_means_are_weighted_by_reading_count(spark):
    rows = [reading(0, 10.0), reading(4.99, 10.0), reading(5, HOT)]
    stats_df = windows.window_stats(make_flagged_readings(spark, rows))
    assert values(stats_df, "window_end", "obs_count") == [(at(5), 2), (at(10), 1)]
    assert values(windows.roll_up(stats_df), "n_windows", "mean") == [(2, 20.0)] * 3


def test_rolling_window_excludes_lower_bound(spark):
    rolling_df = windows.rolling_stats(
        make_flagged_readings(spark, [reading(-3), reading(1.5), reading(2)])
    )
    assert values(rolling_df, "event_time", "obs_count") == [
        (at(-3), 1),
        (at(1.5), 2),
        (at(2), 2),
    ]


def test_resample_interpolates_only_short_gaps(spark):
    readings_df = make_flagged_readings(
        spark, [reading(0, 10.0), reading(15, 40.0), reading(35, 0.0)]
    )
    resampled_df = series.resample(readings_df, max_gap=timedelta(minutes=15))
    assert values(resampled_df, "window_start", "obs_count", "mean") == [
        (at(0), 1, 10.0),
        (at(5), 0, 20.0),
        (at(10), 0, 30.0),
        (at(15), 1, 40.0),
        (at(35), 1, 0.0),
    ]


def test_aligned_value_expires_after_two_hours(spark):
    humidity_rows = [
        reading(0, value, sensor="humidity") for value in (50.0, 60.0, 60.0)
    ]
    aligned_df = series.align(
        make_flagged_readings(
            spark, [*humidity_rows, *map(reading, (-1, 0, 120, 120, 121))]
        )
    )
    humidities = [
        humidity for _, humidity in values(aligned_df, "timestamp", "humidity")
    ]
    assert humidities == [None, 60.0, 60.0, 60.0, None]


def test_time_in_alarm_is_split_at_midnight_and_capped(spark):
    alarm_df = series.time_in_alarm(
        make_flagged_readings(spark, [reading(-30, HOT), reading(600), reading(630)])
    )
    assert values(alarm_df, "dt", "covered_ms", "alarm_pct") == [
        (date(2024, 12, 31), 30 * 60_000, 100.0),
        (date(2025, 1, 1), 120 * 60_000, 75.0),
    ]
