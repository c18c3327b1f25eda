"""Test the sensor catalog and row-level cleaning of readings."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from rackgauge import catalog
from rackgauge.functions.clock import MIN_VALID_EPOCH_MILLIS, MAX_VALID_EPOCH_MILLIS
from rackgauge.operators import cleaning
from rackgauge.operators.mending import correct_readings, correction_impact
from rackgauge.schemas import READING_FIELDS
from rackgauge.sources.dataset import Dataset
from rackgauge.sources.lake import EVENT_KEYS, INGEST_KEYS
from tests.builders import (
    START_MS,
    at,
    make_flagged_readings,
    reading,
    make_raw_readings,
    values,
)
from tests.compare import assert_same_rows

BOUNDARY_CASES = [
    (None, 1500.0, False),
    ("Temperature", 1500.0, False),
    ("humidity", 10.0, False),
    ("humidity", 90.0, False),
    ("humidity", 90.01, True),
    ("pressure", 989.99, True),
    ("pressure", 990.0, False),
    ("pressure", 1030.0, False),
    ("pressure", 1030.01, True),
    ("temperature", 35.0, False),
    ("temperature", 35.01, True),
]


def test_filter_plausible_keeps_only_values_strictly_within_range(spark):
    raw_values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -100.0,
        -99.99,
        0.0,
        1999.99,
        2000.0,
    ]
    readings_df = make_raw_readings(
        spark, (reading(value=value) for value in raw_values)
    )
    assert values(cleaning.filter_plausible(readings_df), "value") == [
        -99.99,
        0.0,
        1999.99,
    ]


def test_anomaly_thresholds_are_strict_and_source_flag_is_ignored(spark):
    rows = (
        reading(0, value, sensor=name, anomaly=True)
        for name, value, _ in BOUNDARY_CASES
    )
    readings_df = make_raw_readings(spark, rows)
    catalog_flagged_df = cleaning.flag_anomalies(readings_df)
    rule_flagged_df = cleaning.flag_with_rules(
        readings_df, catalog.build_sensor_catalog(spark)
    )
    assert values(catalog_flagged_df, "sensor", "value", "is_anomaly") == BOUNDARY_CASES
    assert values(rule_flagged_df, "sensor", "value", "is_anomaly") == BOUNDARY_CASES


def test_new_sensor_type_only_requires_catalog_entry(spark):
    co2 = catalog.SensorType("co2", "ppm", 350.0, 1400.0, alert_high=1000.0)
    extended_catalog = (*catalog.DEFAULT_CATALOG, co2)
    assert (
        catalog.get_sensor_type(
            "co2", catalog.build_sensor_catalog(spark, extended_catalog)
        )
        == co2
    )
    readings_df = make_raw_readings(
        spark, [reading(0, 1000.0, sensor="co2"), reading(0, 1500.0, sensor="co2")]
    )
    flags = values(
        cleaning.flag_anomalies(readings_df, extended_catalog), "value", "is_anomaly"
    )
    assert flags == [(1000.0, False), (1500.0, True)]


def test_catalog_and_rule_table_support_150_sensor_types(spark, unit_tables):
    sensor_types = [
        catalog.SensorType(f"s{n}", "C", 0.0, 1.0, 0.0, n + 1.0) for n in range(150)
    ]
    rules_df = catalog.build_sensor_catalog(spark, sensor_types)
    readings_df = make_raw_readings(
        spark, (reading(0, 140.5, sensor=entry.sensor) for entry in sensor_types)
    )
    rule_flagged_df = cleaning.flag_anomalies(readings_df, rules_df)
    assert_same_rows(
        rule_flagged_df, cleaning.flag_anomalies(readings_df, sensor_types)
    )
    assert rule_flagged_df.filter("is_anomaly").count() == 140
    uppercased_df = readings_df.withColumn("sensor", F.upper("sensor"))
    impact_df = correction_impact(uppercased_df, rules_df, unit_tables[1])
    assert values(impact_df, "n_missed_alarms") == [0] * 10 + [1] * 140
    with pytest.raises(catalog.UnknownSensorError, match="s150"):
        catalog.get_sensor_type("s150", rules_df)


def test_event_time_truncates_toward_zero_and_is_null_when_out_of_range(spark):
    expected_seconds = {
        None: None,
        MIN_VALID_EPOCH_MILLIS - 1: None,
        MIN_VALID_EPOCH_MILLIS: datetime(1, 1, 1, tzinfo=UTC).timestamp(),
        -1999: -1,
        1999: 1,
        MAX_VALID_EPOCH_MILLIS: datetime(
            9999, 12, 31, 23, 59, 59, tzinfo=UTC
        ).timestamp(),
        MAX_VALID_EPOCH_MILLIS + 1: None,
    }
    readings_df = make_flagged_readings(
        spark, (reading(timestamp=millis) for millis in expected_seconds)
    )
    seconds_df = readings_df.withColumn("second", F.unix_seconds("event_time"))
    assert dict(values(seconds_df, "timestamp", "second")) == expected_seconds


def test_partition_columns_use_utc(spark):
    readings_df = make_flagged_readings(
        spark, [reading(timestamp=START_MS - 1), reading(timestamp=START_MS)]
    )
    event_partitions_df = cleaning.with_event_partitions(readings_df)
    assert values(event_partitions_df, *EVENT_KEYS) == [(2024, 12, 31), (2025, 1, 1)]
    ingest_partitions_df = cleaning.with_ingest_partitions(readings_df, now=at(-1))
    assert values(ingest_partitions_df, *INGEST_KEYS) == [(2024, 12, 31, 23)] * 2


@pytest.fixture(scope="module")
def unit_tables(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    return dataset.sensor_types(), dataset.unit_conversions()


def test_correction_normalizes_sensor_names_units_and_timestamps(spark, unit_tables):
    raw_rows = [
        reading(0, 95.0, sensor=" Temperature", unit="F"),
        reading(0, 101.3, sensor="pressure", unit="kPa", timestamp=START_MS // 1000),
        reading(
            0, 0.67, sensor="humidity", unit="ratio", timestamp=START_MS * 10**6 + 999
        ),
    ]
    expected_rows = [
        reading(0, 35.0),
        reading(0, 1013.0, sensor="pressure", unit="hPa"),
        reading(0, 67.0, sensor="humidity", unit="%"),
    ]
    corrected_df = correct_readings(make_raw_readings(spark, raw_rows), *unit_tables)
    assert_same_rows(
        corrected_df.select(*READING_FIELDS), make_raw_readings(spark, expected_rows)
    )


def test_correction_leaves_unrecognized_values_unchanged(spark, unit_tables):
    rows = [
        reading(0, 20.123),
        reading(sensor="lux", unit="F", timestamp=12_345),
        reading(unit="kPa", timestamp=2**63 - 1),
        dict.fromkeys(READING_FIELDS),
    ]
    corrected_df = correct_readings(make_raw_readings(spark, rows), *unit_tables)
    assert_same_rows(
        corrected_df.select(*READING_FIELDS), make_raw_readings(spark, rows)
    )
    assert set(values(corrected_df, "renamed", "converted", "retimed")) == {
        (False, False, False)
    }
