"""Check queries with no single exact result against exact counts, their input or held-out data."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from rackgauge.plans import alerts, ingest, lake, learning, lookups, reports, topic
from rackgauge.plans.sql import prepend_shared_inputs
from rackgauge.schemas import READING_FIELDS
from rackgauge.sources.dataset import Dataset
from tests.compare import assert_same_rows, run_sql


def run_exact_query(query, data_dir):
    return run_sql(prepend_shared_inputs(query), data_dir)


def index_rows_by_key(table, *keys):
    return {tuple(row[key] for key in keys): row for row in table.to_pylist()}


def test_published_readings_round_trip_in_time_order(spark, data_dir):
    published = topic.publish_readings(spark, data_dir).toArrow()
    assert_same_rows(
        published.select(READING_FIELDS), Dataset(spark, data_dir).readings()
    )
    assert published["msg_key"].equals(published["sensor"])
    timestamps_by_key = {}
    for row in published.sort_by("seq").to_pylist():
        timestamps = timestamps_by_key.setdefault(row["msg_key"], [])
        timestamps.append(-math.inf if row["timestamp"] is None else row["timestamp"])
        assert row["seq"] == len(timestamps)
    assert all(
        timestamps == sorted(timestamps) for timestamps in timestamps_by_key.values()
    )


def test_backlog_is_drained_in_rate_limited_batches(spark, data_dir):
    result_df = ingest.stream_backlog_drain(spark, data_dir)
    expected_sql = """
        SELECT msg_partition, count(*) AS n_readings, count(*) FILTER (is_anomaly) AS n_anomalies,
               min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
        FROM streamed GROUP BY ALL"""
    assert_same_rows(
        result_df.drop("n_batches", "largest_batch"),
        run_exact_query(expected_sql, data_dir),
    )
    n_messages = Dataset(spark, data_dir).messages().count()
    run_stats = result_df.first()
    assert run_stats.largest_batch <= math.ceil(n_messages / 4)
    assert run_stats.n_batches * run_stats.largest_batch >= n_messages


def test_rate_limited_history_replay_emits_all_closed_windows(spark, data_dir):
    replayed = ingest.history_replay(spark, data_dir).toArrow()
    expected_sql = """
        SELECT sensor, window_start, window_end, avg(value) AS mean, min(value) AS min,
               max(value) AS max, count(*) AS obs_count,
               count(*) FILTER (is_anomaly) AS anomaly_count
        FROM history WHERE window_end <= (SELECT max(event_time) - INTERVAL 2 MINUTE FROM history)
        GROUP BY ALL"""
    assert_same_rows(
        replayed.drop(["largest_batch"]), run_exact_query(expected_sql, data_dir)
    )
    n_readings = Dataset(spark, data_dir).readings().count()
    assert replayed["largest_batch"][0].as_py() <= math.ceil(n_readings / 5)


def test_rate_limited_catch_up_matches_single_batch(spark, data_dir):
    zones = ingest.outage_catch_up(spark, data_dir).toArrow()
    expected_sql = """
        WITH closed AS (
            SELECT max(event_time) FILTER (arrived_at < '2025-01-06') - INTERVAL 2 MINUTE AS before,
                   max(event_time) - INTERVAL 2 MINUTE AS finally
            FROM streamed
        )
        SELECT unnest(['raw', 'curated']) AS zone, sensor, count(*) AS n_rows, n_rows AS n_readings
        FROM streamed GROUP BY sensor
        UNION ALL
        SELECT 'consumption', sensor, count(DISTINCT window_start), count(*) FROM streamed, closed
        WHERE window_end <= finally AND (arrived_at < '2025-01-06' OR window_end > before)
        GROUP BY sensor"""
    assert_same_rows(
        zones.drop(["largest_batch"]), run_exact_query(expected_sql, data_dir)
    )
    backlog = run_exact_query(
        "SELECT count(*) FROM messages WHERE arrived_at >= '2025-01-06'", data_dir
    )
    assert zones["largest_batch"][0].as_py() <= math.ceil(backlog[0][0].as_py() / 5)


def test_lag_monitor_detects_outage_and_recovery(spark, awkward_dir):
    batches = (
        ingest.stream_lag_monitor(spark, awkward_dir).toPandas().sort_values("batch_id")
    )
    n_messages = Dataset(spark, awkward_dir).messages().count()
    assert set(batches.zone) == {"raw", "curated", "consumption"}
    for zone, zone_batches in batches.groupby("zone"):
        assert (
            zone_batches.n_messages.sum()
            == zone_batches.messages_read.iloc[-1]
            == n_messages
        )
        assert zone_batches.backlog_growing.sum() == 1
        assert zone_batches.backlog.iloc[-1] == 0
        assert (zone_batches.state_rows.max() > 0) == (zone == "consumption")


def test_compaction_preserves_rows_and_leaves_one_file_per_partition(spark, data_dir):
    partitions = lake.curated_compaction(spark, data_dir).toArrow()
    expected_sql = """
        SELECT sensor, dt, count(*) AS n_readings, count(*) FILTER (is_anomaly) AS n_anomalies,
               avg(value) AS mean_val
        FROM streamed GROUP BY ALL"""
    assert_same_rows(
        partitions.drop(["files_before", "files_after"]),
        run_exact_query(expected_sql, data_dir),
    )
    assert set(partitions["files_after"].to_pylist()) == {1}
    assert max(partitions["files_before"].to_pylist()) > 1


def test_stats_lookup_returns_earliest_rows_per_zone(spark, data_dir):
    result = lookups.sensor_stats_lookup(spark, data_dir).toArrow()
    expected_sql = """
        SELECT * EXCLUDE (moment) FROM (
            SELECT zone, sensor,
                   row_number() OVER (PARTITION BY zone, sensor ORDER BY moment, max_value)::INT
                       AS place,
                   row_time, max_value, obs_count, moment
            FROM (
                SELECT 'curated' AS zone, sensor, "timestamp" AS moment, event_time AS row_time,
                       value AS max_value, 1::BIGINT AS obs_count
                FROM history
                UNION ALL
                SELECT 'consumption', sensor, epoch_ms(window_start), window_start, max(value),
                       count(*)
                FROM history GROUP BY sensor, window_start
            )
            WHERE row_time IS NOT NULL AND sensor IN ('temperature', 'humidity', 'pressure')
        ) WHERE place <= 5"""
    assert_same_rows(result.drop(["record"]), run_exact_query(expected_sql, data_dir))
    for row in result.drop(["row_time"]).to_pylist():
        record = json.loads(row["record"])
        assert record["sensor"] == row["sensor"]
        assert (
            record["value" if row["zone"] == "curated" else "max"] == row["max_value"]
        )


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    estimates = index_rows_by_key(
        reports.approx_value_quantiles(spark, data_dir).toArrow(), "sensor", "dt"
    )
    values_sql = """
        SELECT sensor, dt, list(value) AS vals FROM history WHERE dt IS NOT NULL
        GROUP BY GROUPING SETS ((sensor, dt), (sensor))"""
    groups = index_rows_by_key(run_exact_query(values_sql, data_dir), "sensor", "dt")
    assert estimates.keys() == groups.keys()
    for key, row in estimates.items():
        values = np.array(groups[key]["vals"])
        assert row["n_readings"] == len(values)
        for percentile in (1, 50, 95, 99):
            estimate = row[f"p{percentile:02}"]
            assert estimate in values
            assert (values <= estimate).mean() >= percentile / 100 - 0.005
            assert (values < estimate).mean() <= percentile / 100 + 0.005


def test_approx_active_sources_are_close_to_exact_counts(spark, data_dir):
    keys = ["grain", "sensor", "period_start"]
    sort_order = [(key, "ascending") for key in keys]
    expected_sql = """
        SELECT grain, sensor, date_trunc(grain, event_time)::TIMESTAMP AS period_start,
               count(*) AS n_readings, count(DISTINCT source) AS active_sources,
               count(DISTINCT source) FILTER (is_anomaly) AS anomalous_sources
        FROM history_series, (VALUES ('hour'), ('day'), ('month')) grains(grain) GROUP BY ALL"""
    estimates = (
        reports.approx_active_sources(spark, data_dir).toArrow().sort_by(sort_order)
    )
    expected = run_exact_query(expected_sql, data_dir).sort_by(sort_order)
    assert_same_rows(
        estimates.select([*keys, "n_readings"]), expected.select([*keys, "n_readings"])
    )
    for column in ("active_sources", "anomalous_sources"):
        estimated = estimates[column].to_numpy()
        exact = expected[column].to_numpy()
        assert (abs(estimated - exact) <= np.maximum(0.05 * exact, 2)).all()
        assert ((estimated == 0) == (exact == 0)).all()


def test_top_anomaly_sources_are_exact_within_counter_capacity(spark, data_dir):
    expected_sql = """
        SELECT row_number() OVER (ORDER BY count(*) DESC, source)::INT AS place, source,
               count(*) AS est_anomalies
        FROM streamed WHERE is_anomaly AND source IS NOT NULL GROUP BY source
        QUALIFY place <= 20"""
    assert_same_rows(
        alerts.approx_top_anomaly_sources(spark, data_dir),
        run_exact_query(expected_sql, data_dir),
    )


@pytest.fixture(scope="module")
def large_dir(data_root):
    """Return the path to a dataset with enough racks and reports to measure model accuracy."""
    return str(data_root / "sf0.1")


def test_clusters_explain_most_profile_variance(spark, large_dir):
    hourly_sql = """
        SELECT source, hour(event_time) AS h, avg(value) AS mean FROM history_series
        WHERE sensor = 'temperature' AND value BETWEEN 15 AND 45 GROUP BY ALL"""
    means = (
        run_exact_query(hourly_sql, large_dir)
        .to_pandas()
        .pivot(index="source", columns="h")
        .dropna()
    )
    profiles = means.sub(means.mean(axis=1), axis=0)
    racks = (
        learning.rack_profile_clusters(spark, large_dir).toPandas().set_index("source")
    )
    assert sorted(racks.index) == sorted(profiles.index)

    racks = racks.loc[profiles.index]
    centroids = profiles.groupby(racks.cluster).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    np.testing.assert_allclose(racks.swing, profiles.max(axis=1) - profiles.min(axis=1))
    np.testing.assert_allclose(
        racks.distance, distances[np.arange(len(racks)), racks.cluster]
    )
    assert (distances.argmin(axis=1) == racks.cluster).mean() >= 0.95
    assert (
        racks.distance.sum()
        <= 0.5 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_forecast_beats_mean_baseline_on_held_out_day(spark, data_dir):
    predictions = learning.temperature_forecast(spark, data_dir).toPandas()
    assert (predictions.groupby("source").size() == 24).all()
    assert np.isfinite(predictions.forecast).all()
    errors = (
        predictions[["forecast", "baseline"]]
        .sub(predictions.actual, axis=0)
        .abs()
        .median()
    )
    assert errors.forecast <= 0.9 * errors.baseline


def test_fault_hour_classifier_meets_auc_threshold(spark, large_dir):
    predictions = learning.fault_hour_classifier(spark, large_dir).toArrow()
    ranks = pd.Series(predictions["fault_score"].to_numpy()).rank()
    pos_ranks = ranks[predictions["reported"].to_numpy()]
    roc_auc = (pos_ranks.mean() - (len(pos_ranks) + 1) / 2) / (
        len(ranks) - len(pos_ranks)
    )
    assert roc_auc >= 0.75


def test_every_held_out_hour_is_labelled_and_scored(spark, awkward_dir):
    predictions = learning.fault_hour_classifier(spark, awkward_dir).toArrow()
    expected_sql = """
        SELECT *, EXISTS (
            FROM fault_reports r
            WHERE r.sensor = h.sensor AND r.source = h.source AND started_at < ended_at
              AND epoch_us(started_at) < epoch_us(hour_start) + 3600000000
              AND epoch_us(ended_at) > epoch_us(hour_start)
        ) AS reported
        FROM (
            SELECT sensor, source, hour_start, count(*) AS n_readings FROM history_series
            WHERE hour_start >= '2025-01-02' GROUP BY ALL
        ) h"""
    assert_same_rows(
        predictions.drop(["fault_score"]), run_exact_query(expected_sql, awkward_dir)
    )
    assert all(0 <= score <= 1 for score in predictions["fault_score"].to_pylist())


def test_fault_cause_classifier_beats_majority_class_baseline(spark, large_dir):
    predictions = (
        learning.fault_cause_classifier(spark, large_dir)
        .toPandas()
        .dropna(subset="cause")
    )
    baseline_accuracy = predictions.cause.value_counts(normalize=True).max()
    assert (
        predictions.predicted_cause == predictions.cause
    ).mean() >= baseline_accuracy + 0.1


def test_every_held_out_report_gets_a_known_cause(spark, awkward_dir):
    predictions = learning.fault_cause_classifier(spark, awkward_dir).toArrow()
    expected_sql = """
        SELECT report_id, cause FROM fault_reports WHERE started_at >= '2025-01-02 00:00:00Z'"""
    assert_same_rows(
        predictions.drop(["predicted_cause"]),
        run_exact_query(expected_sql, awkward_dir),
    )
    assert set(predictions["predicted_cause"].to_pylist()) <= {
        "bias",
        "stuck",
        "drift",
        "",
    }
