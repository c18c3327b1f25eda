"""Tests that batch jobs on the lake are idempotent and leave unrelated data unchanged."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from shutil import rmtree

import pytest
from pyspark.sql import functions as F

from rackgauge.catalog import (
    DEFAULT_CATALOG,
    SensorType,
    UnknownSensorError,
    build_sensor_catalog,
)
from rackgauge.jobs import layout, maintenance, reporting, retention, serving
from rackgauge.jobs.backfill import backfill_consumption, backfill_curated
from rackgauge.operators.cleaning import curate
from rackgauge.operators.messages import parse_readings
from rackgauge.operators.windows import WINDOW_KEYS, window_stats
from rackgauge.sources.table import MaintainedTable, MissingTableError
from rackgauge.streaming.ingest import (
    start_archive,
    start_consumption_zone,
    start_curated_zone,
    start_quarantine,
)
from rackgauge.streaming.runner import await_all
from rackgauge.streaming.serving import latest_readings_table, start_latest_readings
from tests.builders import (
    HOT,
    RACK,
    at,
    publish_payloads,
    make_flagged_readings,
    messages,
    reading,
    make_raw_readings,
    values,
)

MINUTES_PER_DAY = 1440


def files(table):
    return set(values(table.files(), "file"))


def test_repair_appends_only_missing_rows(stream, lake):
    publish_payloads(stream.topic, reading(0), reading(MINUTES_PER_DAY))
    backfill_curated(lake, parse_readings(stream.topic.read()))
    publish_payloads(
        stream.topic, reading(MINUTES_PER_DAY), reading(MINUTES_PER_DAY, 9999.0)
    )
    await_all(start_archive(stream))
    files_before = files(lake.curated)

    assert values(maintenance.repair_curated(lake), "event_time") == [
        at(MINUTES_PER_DAY)
    ]
    assert maintenance.repair_curated(lake).isEmpty()
    assert values(lake.curated.read(), "event_time") == [
        at(0),
        at(MINUTES_PER_DAY),
        at(MINUTES_PER_DAY),
    ]
    assert len(files(lake.curated) ^ files_before) == 1


@pytest.mark.parametrize("repair_finishes", [True, False])
def test_stream_resumed_after_repair_writes_each_offset_exactly_once(
    stream, lake, monkeypatch, repair_finishes
):
    publish_payloads(stream.topic, reading(0), reading(1))
    await_all(start_curated_zone(stream))
    publish_payloads(stream.topic, reading(2), reading(2))
    await_all(start_archive(stream))
    with monkeypatch.context() as patch:
        if not repair_finishes:
            patch.setattr(MaintainedTable, "append_once", lambda *_: None)
        maintenance.repair_curated(lake)
    publish_payloads(stream.topic, reading(3))
    await_all(start_curated_zone(stream))
    assert values(lake.curated.read(), "event_time") == list(map(at, (0, 1, 2, 2, 3)))


def test_repair_excludes_invalid_and_quarantined_rows(stream, lake, rule_table):
    publish_payloads(stream.topic, reading(), reading(sensor="lux"))
    await_all(start_archive(stream))
    maintenance.repair_curated(lake, validate_by=rule_table)
    await_all(start_quarantine(stream, rule_table))
    maintenance.repair_curated(lake)
    assert values(lake.curated.read(), "sensor") == ["temperature"]


def test_merge_inserts_each_new_reading_once(spark, lake):
    null_timestamp_row = reading(timestamp=None, source=None)
    backfill_curated(
        lake, make_raw_readings(spark, [reading(0), reading(0), null_timestamp_row])
    )
    incoming_df = curate(
        make_raw_readings(
            spark,
            [
                reading(0, unit=None),
                null_timestamp_row,
                reading(MINUTES_PER_DAY),
                reading(MINUTES_PER_DAY),
            ],
        )
    )
    files_before = files(lake.curated)

    assert values(maintenance.merge_into_curated(lake, incoming_df), "event_time") == [
        at(MINUTES_PER_DAY)
    ]
    assert maintenance.merge_into_curated(lake, incoming_df).isEmpty()
    assert lake.curated.read().count() == 4
    assert len(files(lake.curated) ^ files_before) == 1


def test_merge_prunes_unaffected_day_partitions(spark, lake):
    backfill_curated(
        lake,
        make_raw_readings(
            spark, [reading(0), reading(MINUTES_PER_DAY), reading(timestamp=None)]
        ),
    )
    for file in Path(lake.curated.path).rglob("*.parquet"):
        if file.parent.name != "event_day=1":
            # Corrupt the file so that the merge fails if it reads it.
            file.write_text("not Parquet")
    incoming_df = curate(
        make_raw_readings(spark, [reading(0), reading(1), reading(2 * MINUTES_PER_DAY)])
    )
    inserted_df = maintenance.merge_into_curated(lake, incoming_df)
    assert values(inserted_df, "event_time") == [at(1), at(2 * MINUTES_PER_DAY)]


def test_reflagging_rewrites_only_files_with_changed_flags(spark, lake):
    co2_rows = [
        reading(0, 1200.0, sensor="co2"),
        reading(MINUTES_PER_DAY, 400.0, sensor="co2"),
    ]
    backfill_curated(lake, make_raw_readings(spark, [*co2_rows, reading(0, HOT)]))
    rules_df = build_sensor_catalog(
        spark, [*DEFAULT_CATALOG, SensorType("co2", "ppm", 0, 1, None, 1000)]
    )
    files_before = files(lake.curated)

    assert sum(values(maintenance.reflag_curated(lake, rules_df), "n_changed")) == 1
    assert sum(values(maintenance.reflag_curated(lake, rules_df), "n_changed")) == 0
    flags = values(lake.curated.read(), "value", "is_anomaly")
    assert flags == [(HOT, True), (400.0, False), (1200.0, True)]
    assert len(files_before - files(lake.curated)) == 1


def test_window_correction_skips_open_windows_and_those_before_cutoff(spark, lake):
    backfill_consumption(
        lake, make_flagged_readings(spark, [reading(-1), reading(0), reading(10)])
    )
    backfill_curated(
        lake, make_raw_readings(spark, map(reading, (-1, -1, 0, 1, 5, 10, 15)))
    )

    corrected_df = maintenance.correct_windows(lake, since=date(2025, 1, 1))
    assert values(corrected_df, "window_start", "n_missed") == [(at(0), 1), (at(5), 1)]
    assert maintenance.correct_windows(lake, since=date(2025, 1, 1)).isEmpty()
    counts = values(lake.consumption.read(), "window_start", "obs_count")
    assert counts == [(at(-5), 1), (at(0), 2), (at(5), 1), (at(10), 1)]


def test_restores_windows_dropped_after_clock_skew_advances_watermark(stream, lake):
    for minutes in ((0, 1, 600), (10, 11, 20, 30)):
        publish_payloads(stream.topic, *map(reading, minutes))
        await_all(start_curated_zone(stream), start_consumption_zone(stream))
    restored_windows = [(at(10), 2), (at(20), 1), (at(30), 1)]
    assert (
        values(maintenance.correct_windows(lake), "window_start", "n_missed")
        == restored_windows
    )
    assert values(lake.consumption.read(), "window_start", "obs_count") == [
        (at(0), 2),
        *restored_windows,
    ]


def test_upsert_matches_null_keys_and_is_idempotent(spark, lake):
    backfill_consumption(
        lake, make_flagged_readings(spark, [reading(sensor=None), reading()])
    )
    updates_df = window_stats(
        make_flagged_readings(
            spark, [reading(minute, sensor=None) for minute in (0, 1, 5)]
        )
    )
    files_before = files(lake.consumption)
    for _ in range(2):
        maintenance.upsert(lake.consumption, updates_df, WINDOW_KEYS)
        stored_rows = values(
            lake.consumption.read(), "sensor", "window_start", "obs_count"
        )
        assert stored_rows == [
            (None, at(0), 2),
            (None, at(5), 1),
            ("temperature", at(0), 1),
        ]
    assert len(files_before & files(lake.consumption)) == 1


def test_stream_resumes_after_compaction(spark, stream, lake):
    for minute in range(3):
        publish_payloads(stream.topic, reading(minute))
        await_all(start_curated_zone(stream))
        maintenance.compact(lake.curated)
        assert len(files(lake.curated)) == 1
    assert values(spark.read.parquet(lake.curated.path), "event_time") == [
        at(0),
        at(1),
        at(2),
    ]


def test_schema_evolution_preserves_existing_files_and_survives_maintenance(
    spark, stream, lake
):
    def ingest(minute):
        publish_payloads(stream.topic, reading(minute, fw="2.1"))
        await_all(start_curated_zone(stream))
        return files(lake.curated)

    files_before = ingest(0)
    for fields_ddl in ("fw string", "fw string, rssi double"):
        lake.add_fields(fields_ddl)
    assert files_before < ingest(1)
    maintenance.merge_into_curated(lake, curate(make_raw_readings(spark, [reading(2)])))
    maintenance.compact(lake.curated)
    stored_rows = values(lake.curated.read(), "event_time", "fw")
    assert stored_rows == [(at(0), None), (at(1), "2.1"), (at(2), None)]
    for conflicting_field in ("fw double", "Sensor string", "msg_key binary"):
        with pytest.raises(ValueError, match="in use"):
            lake.add_fields(conflicting_field)


def test_compaction_respects_target_file_size(spark, lake):
    for minute in range(4):
        lake.curated.append(curate(make_raw_readings(spark, [reading(minute)])))
    total_bytes = sum(values(lake.curated.files(), "n_bytes"))
    maintenance.compact(lake.curated, target_bytes=int(0.45 * total_bytes))
    assert len(files(lake.curated)) == 2
    assert lake.curated.read().count() == 4


def test_jobs_resume_after_obsolete_folders_are_deleted(stream, lake):
    rate_limited_stream = replace(stream, max_per_batch=9)

    def run_jobs(minute):
        publish_payloads(stream.topic, reading(minute))
        await_all(
            start_curated_zone(rate_limited_stream), start_latest_readings(stream)
        )

    run_jobs(0)
    run_jobs(1)
    maintenance.compact(lake.curated)
    obsolete_df = retention.find_obsolete_folders(lake, versions_kept=1)
    assert values(obsolete_df, "kind") == [
        "old version",
        *["read backlog"] * 2,
        "replaced files",
    ]
    for path in values(obsolete_df, "path"):
        rmtree(path.removeprefix("file:"))
    run_jobs(2)
    assert values(lake.curated.read(), "event_time") == [at(0), at(1), at(2)]
    assert values(latest_readings_table(lake).read(), "n_readings") == [3]


def test_reports_require_curated_zone(lake, tmp_path):
    with pytest.raises(MissingTableError, match="curated"):
        reporting.export_reports(lake, str(tmp_path / "reports"))


def test_exported_reports_are_sorted_and_overwrite_previous_exports(
    spark, lake, tmp_path
):
    for minutes in ([0], [MINUTES_PER_DAY + 120, 120, 60]):
        backfill_curated(
            lake, make_raw_readings(spark, (reading(minute, HOT) for minute in minutes))
        )
        reporting.export_reports(lake, str(tmp_path))

    def read_report_lines(name):
        (file,) = (tmp_path / name).glob("*.csv")
        return file.read_text().splitlines()

    assert read_report_lines("top_hours") == ["h,count", "2,2", "1,1"]
    assert read_report_lines("temp_daily")[1:] == [
        "2025-01-01,40.0,2",
        "2025-01-02,40.0,1",
    ]


def test_pruning_counts_are_zero_for_empty_zone(spark, lake):
    backfill_curated(lake, make_raw_readings(spark, []))
    assert reporting.compute_pruning_counts(lake).collect() == [(0, None, 0, 0)]


def test_sql_parameter_binding_prevents_injection(spark, lake):
    backfill_curated(lake, make_raw_readings(spark, [reading()]))
    statement = "SELECT * FROM curated WHERE sensor = :sensor"
    assert (
        reporting.run_lake_sql(lake, statement, {"sensor": "temperature"}).count() == 1
    )
    assert (
        reporting.run_lake_sql(lake, statement, {"sensor": "x' OR 'a' = 'a"}).count()
        == 0
    )


def test_daily_load_is_idempotent(spark, lake, topic):
    first_df = messages(spark, [reading()])
    second_df = messages(spark, [reading(0, HOT)])
    topic.append(
        first_df.union(
            second_df.withColumn("arrived_at", F.lit(at(2 * MINUTES_PER_DAY)))
        )
    )
    for day in (1, 1, 2, 3, 3, 1):
        reporting.load_day(lake, topic, date(2025, 1, day))
    assert values(
        reporting.sensor_stats_by_load(lake), "load_date", "n_readings", "mean_val"
    ) == [
        (date(2025, 1, 1), 1, 20.0),
        (date(2025, 1, 3), 2, 30.0),
    ]


def test_preview_falls_back_to_curated_zone_when_no_windows_exist(spark, lake):
    def get_preview_zones(sensor="temperature"):
        return values(serving.preview_sensor(lake, sensor), "zone")

    backfill_curated(lake, make_raw_readings(spark, [reading()]))
    assert get_preview_zones() == ["curated"]
    lake.consumption.create()
    assert get_preview_zones() == ["curated"]
    backfill_consumption(lake, lake.curated.read())
    assert get_preview_zones() == ["consumption"]
    assert get_preview_zones("humidity") == []
    with pytest.raises(UnknownSensorError, match="lux"):
        get_preview_zones("lux")


def test_second_batch_updates_namespaced_windows(spark, tmp_path):
    for minute in (0, 1):
        zones = layout.write_namespaced_lake(
            messages(spark, [reading(minute)]), str(tmp_path)
        )
    assert values(zones["consumption"].read(), "obs_count") == [2]
    assert values(zones["curated"].read(), "source") == [RACK, RACK]
    hour_partition = (
        "source=kafka/topic=sensor-events/year=2025/month=01/day=01/hour=00"
    )
    assert len(list(Path(tmp_path, "raw", hour_partition).glob("*.json"))) == 2
