"""Skew-resistant running totals and as-of lookups that never sort a whole key in one task.

A plain window sends all rows of a key to one task, and one sensor type or one rack can hold a
third of the data. Instead, each key is range-partitioned into slices. Each slice is sorted
independently, with one extra carryover row that holds the aggregates of the other slices.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackgauge.operators.joins import null_safe_join

# Sentinels for unbounded periods: far beyond any real timestamp, yet safe from overflow.
_EARLIEST, _LATEST = -(2**62), 2**62


class Total(NamedTuple):
    """A window aggregate: the function ``fold`` applied to the column ``of``.

    ``over`` sets the frame: the rows 'up_to' or 'from' the current one, or 'all'. The function
    must give the same result on partial aggregates, as ``sum``, ``min`` and ``max`` do.
    """

    fold: Callable[[str], Column]
    of: Column
    over: Literal["up_to", "from", "all"] = "up_to"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: float | Column,
    totals: Mapping[str, Total],
) -> DataFrame:
    """Add the running ``totals`` per key, including the current row.

    The first ``order_by`` column must be numeric and non-null. ``slice_by`` is either the slice
    width in that column's units, or a column that numbers each key's slices in sort order.
    """
    if not isinstance(slice_by, Column):
        slice_by = F.floor(F.col(order_by[0]) / slice_by)
    inputs = {name: total.of for name, total in totals.items()}
    sliced = df.withColumns({"_slice": slice_by, **inputs})

    key_window = Window.partitionBy(*keys)
    carryover_windows = {
        "up_to": key_window.orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1
        ),
        "from": key_window.orderBy(F.desc("_slice")).rowsBetween(
            Window.unboundedPreceding, -1
        ),
        "all": key_window,
    }
    carryover = (
        sliced.groupBy(*keys, "_slice")
        .agg(*(total.fold(name).alias(name) for name, total in totals.items()))
        .withColumns(
            {
                name: t.fold(name).over(carryover_windows[t.over])
                for name, t in totals.items()
            }
        )
    )

    slice_window = Window.partitionBy(*keys, "_slice").rowsBetween(
        Window.unboundedPreceding, 0
    )
    forward_window = slice_window.orderBy("_is_row", *order_by)
    backward_window = slice_window.orderBy("_is_row", *map(F.desc, order_by))
    frames = {"up_to": forward_window, "from": backward_window, "all": forward_window}
    carryover_only_cols = [
        name for name, total in totals.items() if total.over == "all"
    ]
    return (
        sliced.drop(*carryover_only_cols)
        .withColumn("_is_row", F.lit(True))
        .unionByName(
            carryover.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
        )
        .withColumns(
            {name: t.fold(name).over(frames[t.over]) for name, t in totals.items()}
        )
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )


def totals_as_of(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    slice_width: float,
    totals: Mapping[str, Total],
) -> DataFrame:
    """As-of join each probe row to the ``totals`` of its key's facts, on a numeric ``time``.

    'up_to' covers the facts strictly before the probe and 'from' covers the rest. ``facts`` should
    be aggregated to one row per key and time. Probes and facts are unioned rather than joined
    pairwise, so the cost grows with the sum of their row counts rather than the product.
    """
    probe_times = probes.select(
        *keys, "time", F.lit(False).alias("_is_fact")
    ).distinct()
    inputs = [total.of.alias(name) for name, total in totals.items()]
    timeline = facts.select(
        *keys, "time", F.lit(True).alias("_is_fact"), *inputs
    ).unionByName(probe_times, allowMissingColumns=True)
    timeline_totals = {
        name: total._replace(of=F.col(name)) for name, total in totals.items()
    }
    with_totals = running_totals(
        timeline, keys, ["time", "_is_fact"], slice_width, timeline_totals
    )
    probe_totals = with_totals.filter(~F.col("_is_fact")).drop("_is_fact")
    return null_safe_join(probes, probe_totals, [*keys, "time"])


def totals_at_period_ends(
    periods: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    slice_width: float,
    totals: Mapping[str, Total],
) -> DataFrame:
    """Add ``at_start`` and ``at_end`` structs with the ``totals_as_of`` each period boundary.

    ``periods`` must have distinct rows with numeric ``start`` and ``end``; null means unbounded.
    """
    bounds = F.array(
        F.coalesce("start", F.lit(_EARLIEST)), F.coalesce("end", F.lit(_LATEST))
    )
    probes = periods.select("*", F.posexplode(bounds).alias("_side", "time"))

    def get_totals_at(side: int) -> Column:
        matches_side = F.col("_side") == side
        return F.struct(
            *(F.max(F.when(matches_side, F.col(name))).alias(name) for name in totals)
        )

    with_totals = totals_as_of(probes, facts, keys, slice_width, totals)
    return with_totals.groupBy(*periods.columns).agg(
        get_totals_at(0).alias("at_start"), get_totals_at(1).alias("at_end")
    )


def sum_in_period(name: str) -> Column:
    """Return the change in a running sum from ``at_start`` to ``at_end``, or 0 if start > end."""
    delta = F.coalesce(f"at_end.{name}", F.lit(0)) - F.coalesce(
        f"at_start.{name}", F.lit(0)
    )
    return F.when(F.col("start") > F.col("end"), 0).otherwise(delta)
