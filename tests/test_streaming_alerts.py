"""Test streaming alerts and serving tables across micro-batches and restarts."""

from datetime import timedelta
from random import Random

from rackgauge.operators.copies import count_duplicates
from rackgauge.operators.runs import RunLength
from rackgauge.streaming import alerts, faults, serving
from rackgauge.streaming.runner import await_all
from tests.builders import (
    HOT,
    NORMAL,
    RACK,
    at,
    publish_payloads,
    make_flagged_readings,
    delete_last_commit,
    reading,
    make_raw_readings,
    values,
)
from tests.compare import assert_same_rows


def make_heartbeat_reading(minute):
    """Build a reading from another rack to advance the watermark."""
    return reading(minute, source="clock")


def test_ongoing_fault_alerts_once(stream, lake):
    def publish_and_get_alerts(*readings):
        publish_payloads(stream.topic, *readings)
        await_all(faults.start_fault_alerts(stream))
        alerts_df = faults.fault_alert_table(lake).read()
        return values(alerts_df, "fault_start", "alert_time", "n_readings")

    assert (
        publish_and_get_alerts(*(reading(minute, HOT) for minute in (60, 0, 30, 120)))
        == []
    )
    alert = (at(0), at(120), 5)
    late_reading = reading(100, NORMAL)
    assert publish_and_get_alerts(
        reading(119, HOT), late_reading, make_heartbeat_reading(130)
    ) == [alert]
    delete_last_commit(lake, "alerts_faults")
    assert publish_and_get_alerts(reading(300, HOT), make_heartbeat_reading(400)) == [
        alert
    ]


def test_fault_alerts_are_independent_of_batch_boundaries(spark, stream, lake):
    rng = Random(8)
    run_length = RunLength(4, timedelta(minutes=20))
    rows = [
        reading(minute, HOT if rng.random() < 0.85 else NORMAL, source=f"rack-{rack}")
        for minute in range(0, 200, 2)
        for rack in rng.choices(range(20), k=8)
    ]
    for batch in (
        rows[:195],
        rows[195:210],
        rows[210:500],
        [*rows[500:], make_heartbeat_reading(999)],
    ):
        publish_payloads(stream.topic, *batch)
        await_all(faults.start_fault_alerts(stream, run_length))
    expected_df = faults.first_alerts(
        count_duplicates(make_flagged_readings(spark, rows), "is_anomaly"), run_length
    )
    assert expected_df.count() > 20
    assert_same_rows(faults.fault_alert_table(lake).read(), expected_df)


def test_silence_alerts_once_even_if_rack_never_resumes(stream, lake):
    def publish_and_get_last_seen(*readings):
        publish_payloads(stream.topic, *readings)
        await_all(alerts.start_silence_alerts(stream))
        alerts_df = alerts.alert_table(lake, "silences").read()
        return values(alerts_df.filter(alerts_df.source == RACK), "last_seen")

    assert (
        publish_and_get_last_seen(reading(0), reading(120), make_heartbeat_reading(242))
        == []
    )
    assert publish_and_get_last_seen(make_heartbeat_reading(242.02)) == [at(120)]
    assert publish_and_get_last_seen(make_heartbeat_reading(999)) == [at(120)]


def test_batch_replay_does_not_duplicate_rule_alerts(stream, lake, rule_table):
    publish_payloads(
        stream.topic, reading(0, HOT), reading(0, 980.0, sensor="pressure"), reading()
    )
    for _ in range(2):
        await_all(alerts.start_rule_alerts(stream, rule_table))
        delete_last_commit(lake, "alerts_rules")
    alerts_df = alerts.alert_table(lake, "rules").read()
    assert values(alerts_df, "side", "bound") == [("high", 35.0), ("low", 990.0)]


def test_learned_limits_are_strict_and_per_rack(spark, stream, lake):
    alerts.learn_limits(
        lake,
        make_raw_readings(spark, (reading(0, float(value)) for value in range(100))),
    )
    publish_payloads(
        stream.topic,
        *(reading(0, value) for value in (0.5, 1.0, 98.0, 98.5)),
        make_heartbeat_reading(0),
    )
    await_all(alerts.start_limit_verdicts(stream))
    verdicts = dict(values(alerts.verdict_table(lake).read(), "value", "verdict"))
    assert verdicts == {
        0.5: "low",
        1.0: "ok",
        98.0: "ok",
        98.5: "high",
        NORMAL: "no_model",
    }


def test_latest_readings_table_handles_late_data_and_replays(stream, lake):
    for minute in (10, 5):
        publish_payloads(stream.topic, reading(minute, float(minute)))
        await_all(serving.start_latest_readings(stream))
        delete_last_commit(lake, "latest_readings")
    assert values(
        serving.latest_readings_table(lake).read(), "value", "n_readings"
    ) == [(10.0, 2)]


def test_anomaly_counters_stay_bounded_across_restarts(stream, lake):
    for batch in range(2):
        other_rack_rows = [
            reading(0, HOT, source=f"rack-{batch}-{n}") for n in range(5)
        ]
        publish_payloads(stream.topic, *other_rack_rows, *[reading(0, HOT)] * 4)
        await_all(serving.start_anomaly_counters(stream, capacity=3))
    counters = dict(
        values(serving.anomaly_counters_table(lake).read(), "source", "n_seen")
    )
    assert (len(counters), counters[RACK]) == (3, 8)
