"""Tests for the models on synthetic signals, including groups too large for a single task."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rackgauge import schemas
from rackgauge.functions import kernels
from rackgauge.models import baselines, changes, classifiers, clusters, forecast
from rackgauge.operators.correlation import group_correlated_racks
from rackgauge.plans.inputs import load_series_history
from rackgauge.plans.learning import FORECAST_FROM, SCORED_FROM, fault_hour_classifier
from rackgauge.session import create_local_df
from rackgauge.sources.dataset import Dataset
from tests.builders import at, publish_payloads, make_flagged_readings, reading, values
from tests.compare import assert_same_rows


def make_daily_cycle_readings(rack, phase, hours=48):
    return [
        reading(60 * hour, 25 + 5 * math.sin(hour / 24 * math.tau + phase), source=rack)
        for hour in range(hours)
    ]


def test_sigma_clipping_removes_outliers_iteratively(spark):
    rng = Random(4)
    inliers = [rng.gauss(20, 1) for _ in range(100)]
    rows = [reading(0, value) for value in [*inliers, 30.0, 90.0, 900.0]]
    rows += [reading(source="single")] + [reading(0, 0.1, source="constant")] * 7
    baselines_df = baselines.fit_clipped_baselines(make_flagged_readings(spark, rows))
    assert values(
        baselines_df, "n_readings", "n_kept", "n_rounds", "mean_val", "std_dev"
    ) == [
        (1, 1, 0, 20.0, None),
        (7, 7, 0, 0.1, 0.0),
        (
            103,
            100,
            3,
            pytest.approx(np.mean(inliers)),
            pytest.approx(np.std(inliers, ddof=1)),
        ),
    ]


@pytest.mark.parametrize(("sigmas", "max_passes"), [(3.0, 20), (1.5, 2), (3.0, 0)])
def test_distributed_clipping_matches_single_task(
    spark, monkeypatch, sigmas, max_passes
):
    rng = Random(5)
    series = {
        "long tail": [round(rng.lognormvariate(0, 1), 1) for _ in range(200)],
        "on the limit": [*[0.0] * 9, 1.0, 10.0],
        "ends constant": [*[0.1] * 30, 7.0],
        "narrow": [5.0],
        None: [1.0, 2.0],
    }
    readings_df = make_flagged_readings(
        spark, (reading(0, v, source=rack) for rack in series for v in series[rack])
    )
    single_task_df = baselines.fit_clipped_baselines(readings_df, sigmas, max_passes)
    monkeypatch.setattr(baselines, "MAX_VALUES_IN_TASK", 1)
    assert_same_rows(
        baselines.fit_clipped_baselines(readings_df, sigmas, max_passes), single_task_df
    )
    assert single_task_df.count() == 4


def test_spark_job_count_does_not_scale_with_clipping_rounds(spark):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup

    def count_jobs(n_rounds):
        outliers = [reading(0, 4.0**-power) for power in range(n_rounds)]
        readings_df = make_flagged_readings(
            spark, [reading(0, 0.0)] * 20 + outliers
        ).coalesce(1)
        readings_df.count()
        previous_job_id = max(get_job_ids())
        assert values(baselines.fit_clipped_baselines(readings_df), "n_rounds") == [
            n_rounds
        ]
        return max(get_job_ids()) - previous_job_id

    assert count_jobs(12) < count_jobs(1) + 5


@pytest.mark.parametrize("size", [2, 4, 5, 200, 302, 1500, 1600])
def test_blockwise_selection_returns_exact_median_of_pairwise_slopes(size):
    rng = np.random.default_rng(size)
    x = np.sort(rng.choice(5000, size, replace=False))
    y = 0.01 * x + rng.normal(size=size).round(1)
    i, j = np.triu_indices(size, k=1)
    slopes = (y[j] - y[i]) / (x[j] - x[i])
    assert kernels.median_slope(x, y) == np.median(slopes)
    assert kernels.median_slope(x, np.zeros(size)) == 0


def test_drift_is_robust_to_outlier_day_and_bad_timestamp(spark):
    rows = [
        reading(1440 * day, 500.0 if day == 3 else 20 + day / 4) for day in range(9)
    ]
    drift_df = changes.estimate_drift(
        make_flagged_readings(spark, [*rows, reading(timestamp=0)])
    )
    assert values(drift_df, "n_days", "drift_per_day") == [(10, 0.25)]


def test_level_shift_within_alert_bounds_raises_alarms_only_during_shift(spark):
    rows = [
        reading(60 * hour, 23.0 if 100 <= hour < 106 else 20.0) for hour in range(240)
    ]
    alarms = values(
        changes.detect_level_shifts(make_flagged_readings(spark, rows)),
        "hour_start",
        "direction",
    )
    assert alarms
    assert all(
        at(6000) <= hour < at(6360) and direction == "up" for hour, direction in alarms
    )


@pytest.mark.parametrize("block_size", [2, 400])
def test_rack_groups_are_connected_components_within_site(spark, block_size):
    phases = {f"a-rack-{n}": 0.6 * n for n in range(5)} | {
        "a-rack-9": 4.2,
        "b-rack-0": 0.0,
    }
    rows = [
        row
        for rack, phase in phases.items()
        for row in make_daily_cycle_readings(rack, phase)
    ]
    rows += [reading(60 * hour, source="a-rack-flat") for hour in range(48)]
    rows += make_daily_cycle_readings("a-rack-short", 0.0, hours=23)
    groups_df = group_correlated_racks(
        make_flagged_readings(spark, rows), block_size=block_size
    )
    connected_racks = [
        (f"a-rack-{n}", "a-rack-0", 5, 1 if n in (0, 4) else 2) for n in range(5)
    ]
    isolated_racks = [
        (rack, rack, 1, 0)
        for rack in ("a-rack-9", "a-rack-flat", "a-rack-short", "b-rack-0")
    ]
    assert (
        values(groups_df, "source", "group_id", "group_size", "n_links")
        == connected_racks + isolated_racks
    )


def test_racks_with_the_same_cycle_share_a_cluster(spark):
    phases = {
        f"{group}-{n}": 1.5 * group + 0.02 * n for group in range(4) for n in range(3)
    }
    rows = [
        row
        for rack, phase in phases.items()
        for row in make_daily_cycle_readings(rack, phase)
    ]
    profiles_df = clusters.build_daily_profiles(
        make_flagged_readings(
            spark, rows + make_daily_cycle_readings("lacks-an-hour", 0.0, 23)
        )
    )
    assignments = values(clusters.cluster_profiles(profiles_df), "source", "cluster")
    assert [rack for rack, _ in assignments] == list(phases)
    assert len({(rack[0], cluster) for rack, cluster in assignments}) == 4
    assert len({cluster for _, cluster in assignments}) == 4


def test_forecast_does_not_leak_future_data(spark, awkward_dir):
    readings_df = load_series_history(spark, awkward_dir).filter(
        "sensor = 'temperature'"
    )
    history_df = readings_df.filter(F.col("event_time") < FORECAST_FROM)
    with_future_df, without_future_df = (
        forecast.forecast_hours(df, FORECAST_FROM) for df in (readings_df, history_df)
    )
    assert_same_rows(with_future_df.drop("actual"), without_future_df.drop("actual"))


def test_classifiers_do_not_train_on_held_out_reports(spark, awkward_dir):
    readings_df = load_series_history(spark, awkward_dir)
    held_out_df = (
        Dataset(spark, awkward_dir)
        .fault_reports()
        .filter(F.col("started_at") >= SCORED_FROM)
    )
    scored_hours_df = classifiers.score_fault_hours(
        readings_df, held_out_df, SCORED_FROM
    )
    assert set(values(scored_hours_df, "reported", "fault_score")) == {
        (False, 0.0),
        (True, 0.0),
    }
    predictions_df = classifiers.predict_causes(readings_df, held_out_df, SCORED_FROM)
    assert values(predictions_df, "predicted_cause") == [None] * held_out_df.count()


def test_rarest_of_150_causes_can_be_predicted(spark):
    def make_report(cause, minute, source):
        period = {"started_at": at(minute), "ended_at": at(minute + 180)}
        return {"sensor": "temperature", "source": source, "cause": cause} | period

    training_reports = [
        make_report(f"cause {n}", 0, "silent") for n in range(149) for _ in range(9)
    ]
    training_reports += [make_report("rare", 0, "live")] * 8
    rows = [
        row | {"report_id": n}
        for n, row in enumerate([*training_reports, make_report(None, 1440, "live")])
    ]
    reports_df = create_local_df(spark, rows, schemas.FAULT_REPORT_SCHEMA)
    predictions_df = classifiers.predict_causes(
        make_flagged_readings(spark, make_daily_cycle_readings("live", 0.0)),
        reports_df,
        at(1440),
    )
    assert values(predictions_df, "predicted_cause") == ["rare"]


def test_fault_hours_are_scored_after_publishing_in_same_session(
    spark, topic, fleet_dir
):
    publish_payloads(topic, reading())
    scores = values(fault_hour_classifier(spark, fleet_dir), "fault_score")
    assert 0 <= scores[0] < scores[-1] <= 1
