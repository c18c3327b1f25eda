"""Tests for run and incident detection, using a sequential reference implementation."""

from datetime import timedelta
from itertools import groupby
from operator import itemgetter
from random import Random

import pytest

from rackgauge.operators import faults
from rackgauge.operators.runs import RunLength
from rackgauge.schemas import DEDUP_KEYS
from tests.builders import HOT, NORMAL, at, make_flagged_readings, reading, values

RUN_LENGTHS = [
    RunLength(),
    RunLength(2, timedelta(minutes=7)),
    RunLength(1, timedelta(0)),
]
dedup_key = itemgetter(*DEDUP_KEYS)


@pytest.fixture(scope="module")
def rows():
    """Readings for three racks with timestamp ties, duplicates, long gaps and high/low anomalies."""
    rng = Random(3)
    return [
        reading(
            rng.choice([rng.randrange(300), rng.randrange(0, 9000, 60)]),
            rng.choice(
                [980.0, 1040.0] if rng.random() < anomaly_rate else [1000.0, 1020.0]
            ),
            sensor="pressure",
            source=f"rack-{anomaly_rate}",
        )
        for anomaly_rate in (0.1, 0.6, 0.95)
        for _ in range(400)
    ]


def is_anomalous(row):
    return not 990 <= row["value"] <= 1030


def reference_runs(rows, state_fn):
    sorted_rows = sorted(rows, key=dedup_key)
    return [
        list(run)
        for _, run in groupby(sorted_rows, lambda row: (row["source"], state_fn(row)))
    ]


def meets_run_length(run, length):
    duration = timedelta(milliseconds=run[-1]["timestamp"] - run[0]["timestamp"])
    return len(run) >= length.min_count and duration >= length.min_duration


def outline(run):
    return (
        run[0]["source"],
        run[0]["timestamp"] / 1000,
        run[-1]["timestamp"] / 1000,
        len(run),
    )


def run_summaries(runs_df, start_col, end_col):
    runs = values(runs_df, "source", start_col, end_col, "n_readings")
    return [
        (source, start.timestamp(), end.timestamp(), n)
        for source, start, end, n in runs
    ]


def test_streaks_match_reference(spark, rows):
    expected = [
        (*dedup_key(row), position * is_anomalous(row))
        for run in reference_runs(rows, is_anomalous)
        for position, row in enumerate(run, 1)
    ]
    streaks_df = faults.consecutive_anomalies(make_flagged_readings(spark, rows))
    assert values(streaks_df, *DEDUP_KEYS, "streak") == expected


@pytest.mark.parametrize("length", RUN_LENGTHS)
def test_faults_match_reference(spark, rows, length):
    anomalous_runs = [
        run for run in reference_runs(rows, is_anomalous) if is_anomalous(run[0])
    ]
    long_runs = [run for run in anomalous_runs if meets_run_length(run, length)]
    assert long_runs
    faults_df = faults.sustained_faults(make_flagged_readings(spark, rows), length)
    assert run_summaries(faults_df, "fault_start", "fault_end") == sorted(
        map(outline, long_runs)
    )

    tagged_df = faults.add_fault_quality_tag(make_flagged_readings(spark, rows), length)
    assert tagged_df.count() == len(rows)
    fault_keys = values(tagged_df.filter("quality = 'fault'"), *DEDUP_KEYS)
    assert fault_keys == [dedup_key(row) for run in long_runs for row in run]


@pytest.mark.parametrize("length", RUN_LENGTHS)
def test_stuck_runs_match_reference(spark, rows, length):
    distinct_rows = {dedup_key(row): row for row in rows}.values()
    long_runs = [
        run
        for run in reference_runs(distinct_rows, itemgetter("value"))
        if meets_run_length(run, length)
    ]
    assert long_runs
    stuck_runs_df = faults.stuck_runs(make_flagged_readings(spark, rows), length)
    assert run_summaries(stuck_runs_df, "run_start", "run_end") == sorted(
        map(outline, long_runs)
    )


def test_each_duplicate_anomaly_increments_streak(spark):
    streaks_df = faults.consecutive_anomalies(
        make_flagged_readings(spark, [reading(0, HOT)] * 2500)
    )
    assert values(streaks_df, "streak") == list(range(1, 2501))


def test_fault_requires_three_readings_and_two_full_hours(spark):
    minutes_by_rack = {
        "enough": (0, 60, 120),
        "too-short": (0, 60, 119.99),
        "too-few": (0, 500),
    }
    rows = [
        reading(minute, HOT, source=rack)
        for rack in minutes_by_rack
        for minute in minutes_by_rack[rack]
    ]
    rows += [reading(minute, NORMAL, source="enough") for minute in (0, 120.001)]
    assert values(
        faults.sustained_faults(make_flagged_readings(spark, rows)), "source"
    ) == ["enough"]


def test_overlapping_or_adjacent_faults_merge_into_one_incident(spark):
    start_by_rack = {
        "s-rack-1": 0,
        "s-rack-2": 120,
        "s-rack-3": 200,
        "s-rack-4": 321,
        "no-site": 0,
    }
    rows = [
        reading(start + minute, HOT, source=rack)
        for rack, start in start_by_rack.items()
        for minute in (0, 60, 120)
    ]
    incidents_df = faults.site_incidents(
        faults.sustained_faults(make_flagged_readings(spark, rows))
    )
    assert values(
        incidents_df, "incident_start", "incident_end", "n_faults", "peak_faults"
    ) == [
        (at(0), at(320), 3, 2),
        (at(321), at(441), 1, 1),
    ]


def test_recovery_time_ends_at_next_normal_reading_and_is_null_for_open_faults(spark):
    def make_fault_rows(rack):
        return [reading(minute, HOT, source=rack) for minute in (0, 60, 120)]

    recovery_rows = [reading(minute, source="a-rack-1") for minute in (300, 310, 1500)]
    unset_clock_row = reading(timestamp=5000, source="b-rack-1")
    rows = [
        *make_fault_rows("a-rack-1"),
        *recovery_rows,
        *make_fault_rows("a-rack-2"),
        *make_fault_rows("b-rack-1"),
        unset_clock_row,
    ]
    columns = "site", "rack_days", "n_faults", "n_open_faults", "hours_to_recover"
    actual = values(
        faults.reliability_metrics(make_flagged_readings(spark, rows)), *columns
    )
    assert actual == [("a", 3, 2, 1, 5.0), ("b", 1, 1, 1, None)]
