"""Test that splitting dense hours into finer slices and salting hot keys preserve results."""

import pytest

from rackgauge.operators import joins, slices
from rackgauge.plans import sql
from rackgauge.plans.directory import discover_queries
from tests.builders import RACK, make_flagged_readings, reading, values
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(autouse=True)
def low_density_limit(monkeypatch):
    """Treat three readings in an hour as dense, so small inputs also get fine-grained slices."""
    monkeypatch.setattr(slices, "DENSE_ROWS", 2)


def test_only_dense_rack_hours_are_sliced_by_second(spark):
    dense_rows = [reading(tick / 120) for tick in range(200)]
    sparse_rows = [
        reading(61),
        reading(62),
        reading(0, source="calm"),
        reading(1, source="calm"),
    ]
    readings_df = make_flagged_readings(spark, dense_rows + sparse_rows)
    sizes_df = (
        slices.build_slicer(readings_df)(readings_df).groupBy("source", "slice").count()
    )
    assert values(sizes_df, "source", "count") == [("calm", 2)] + [(RACK, 2)] * 101


@pytest.mark.parametrize(
    "name",
    [
        "aligned_rack_readings",
        "anomaly_streaks",
        "fault_isolation",
        "fault_report_coverage",
        "stream_fault_alerts",
        "stream_learned_limits",
        "stuck_sensor_runs",
        "sustained_faults",
        "time_in_alarm",
    ],
)
def test_fine_slices_and_salted_joins_preserve_results(
    spark, awkward_dir, name, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    result_df = discover_queries()[name](spark, awkward_dir)
    assert_same_rows(result_df, run_sql(sql.statement(name), awkward_dir))
