"""Test that sliced operators match a single sort per key, regardless of slice width."""

import statistics
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rackgauge.operators import quantiles
from rackgauge.operators.components import connected_components
from rackgauge.operators.scans import (
    Total,
    running_totals,
    sum_in_period,
    totals_at_period_ends,
)
from rackgauge.session import create_local_df
from tests.builders import values
from tests.compare import assert_same_rows

KEYS = ("a", "b", None)


@pytest.fixture(scope="module")
def facts():
    rng = Random(5)
    times = rng.sample(range(-200, 200), 151)
    return [
        {"key": rng.choice(KEYS), "time": time, "value": rng.randrange(-20, 20) / 4}
        for time in times
    ]


@pytest.fixture(scope="module")
def fact_rows(spark, facts):
    return create_local_df(spark, facts, "key string, time bigint, value double")


@pytest.mark.parametrize("slice_width", [1, 17, 10_000])
def test_running_totals_match_window_functions(fact_rows, slice_width):
    value_col = F.col("value")
    key_window = Window.partitionBy("key")
    totals = {
        "so_far": Total(F.sum, value_col),
        "least_to_come": Total(F.min, value_col, "from"),
        "overall": Total(F.sum, value_col, "all"),
    }
    expected_cols = {
        "so_far": F.sum(value_col).over(key_window.orderBy("time")),
        "least_to_come": F.min(value_col).over(key_window.orderBy(F.desc("time"))),
        "overall": F.sum(value_col).over(key_window),
    }
    result_df = running_totals(fact_rows, ["key"], ["time"], slice_width, totals)
    assert_same_rows(result_df, fact_rows.withColumns(expected_cols))


def test_sums_over_unbounded_empty_and_reversed_periods(spark, facts, fact_rows):
    bounds = [None, -300, facts[0]["time"], 0, 17, 300]
    periods = [
        {"key": k, "start": a, "end": b}
        for k in (*KEYS, "c")
        for a in bounds
        for b in bounds
    ]

    def compute_expected_sum(key, start, end):
        times = range(-999 if start is None else start, 999 if end is None else end)
        return sum(
            fact["value"]
            for fact in facts
            if fact["key"] == key and fact["time"] in times
        )

    periods_df = create_local_df(spark, periods, "key string, start bigint, end bigint")
    totals = {"sum": Total(F.sum, F.col("value"))}
    totals_df = totals_at_period_ends(periods_df, fact_rows, ["key"], 17, totals)
    sums = totals_df.select("key", "start", "end", sum_in_period("sum")).collect()
    assert len(sums) == len(periods)
    assert all(total == compute_expected_sum(*period) for *period, total in sums)


def test_order_statistics_are_exact(facts, fact_rows):
    ranked_df = quantiles.ranked_values(fact_rows, ["key"])
    actual = (
        ranked_df.groupBy("key")
        .agg(quantiles.median(), quantiles.percentile(10))
        .collect()
    )
    assert len(actual) == len(KEYS)
    for key, median, p10 in actual:
        sorted_values = sorted(fact["value"] for fact in facts if fact["key"] == key)
        assert median == statistics.median(sorted_values)
        assert p10 == sorted_values[(len(sorted_values) - 1) // 10]


def test_connected_components_resolve_long_chains(spark):
    chain = Random(1).sample(range(40), 40)
    pairs = [*zip(chain, chain[1:]), (101, 100), (100, 101), (200, 200)]
    edges_df = create_local_df(
        spark, [{"a": a, "b": b} for a, b in pairs], "a int, b int"
    )
    roots = dict(values(connected_components(edges_df), "node", "root"))
    assert roots == dict.fromkeys(range(1, 40), 0) | {101: 100}
