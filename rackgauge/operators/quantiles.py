"""Exact order statistics for groups of any size.

Spark's exact ``percentile`` buffers a group's values in a single task's memory. This module instead
counts and ranks them in range buckets (bands), and provides aggregates that select values by rank.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackgauge.operators.scans import Total, running_totals

# Measurements are ranked in bands of this width: 2100 bands cover all plausible values.
VALUE_BAND = 1.0


def ranked_values(
    df: DataFrame, keys: Sequence[str], band: float = VALUE_BAND
) -> DataFrame:
    """Build a cumulative histogram with one row per group and distinct ``value``.

    ``n`` is the value's row count, ``n_up_to`` the cumulative count up to and including it, and
    ``n_all`` the group's total row count.
    """
    histogram = df.groupBy(*keys, "value").agg(F.count("*").alias("n"))
    totals = {
        "n_up_to": Total(F.sum, F.col("n")),
        "n_all": Total(F.sum, F.col("n"), "all"),
    }
    return running_totals(histogram, keys, ["value"], band, totals)


def value_at_rank(rank: Column) -> Column:
    """Aggregate ranked values to the value at ``rank`` (1-based, ascending)."""
    return F.min(F.when(F.col("n_up_to") >= rank, F.col("value")))


def percentile(pct: int) -> Column:
    """Aggregate ranked values to the nearest-rank percentile ``pct`` (0 to 100)."""
    return value_at_rank(F.col("n_all") * pct / 100)


def median() -> Column:
    """Aggregate ranked values to their median, averaging the middle two for an even count."""
    return (
        value_at_rank(F.col("n_all") / 2) + value_at_rank((F.col("n_all") + 1) / 2)
    ) / 2


def is_within_trimmed_range(tail_size: Column) -> Column:
    """Check whether a ranked value remains after trimming ``tail_size`` rows from each tail."""
    n_below = F.col("n_up_to") - F.col("n")
    return (F.col("n_up_to") > tail_size) & (n_below < F.col("n_all") - tail_size)


def count_where(condition: Column) -> Column:
    """Aggregate ranked values to the number of original rows that satisfy ``condition``."""
    return F.sum(F.when(condition, F.col("n")).otherwise(0))
