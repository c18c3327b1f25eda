"""Partitioning of time series into slices that are small enough for one task to sort."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackgauge.functions import clock
from rackgauge.operators.joins import mark_matches
from rackgauge.schemas import SERIES_KEYS
from rackgauge.sources.scratch import materialize

# Both lengths divide a day evenly, so no slice spans midnight.
SLICE = timedelta(hours=1)
DENSE_SLICE = timedelta(seconds=1)
# An hour in which one key has more readings than this is split into the shorter slices.
DENSE_ROWS = 200_000

# Expected sample size for an hour that is exactly at the density threshold.
_SAMPLED_ROWS = 100

Slicer = Callable[[DataFrame], DataFrame]


def time_slice(length: timedelta = SLICE) -> Column:
    """Return the start of the slice that contains a reading, in epoch milliseconds."""
    return clock.floor_to(F.col("timestamp"), clock.to_millis(length))


def build_slicer(readings: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> Slicer:
    """Build a function that adds ``slice`` to these readings, or to rows derived from them.

    A slice covers one hour of one key, or one second if that hour is dense. Density is estimated
    from a sample, which affects only the partitioning and never the results.
    """

    def slice_by_hour(df: DataFrame) -> DataFrame:
        return df.withColumn("slice", time_slice())

    fraction = min(_SAMPLED_ROWS / DENSE_ROWS, 1.0)
    counts = (
        slice_by_hour(readings.sample(fraction, seed=0)).groupBy(*keys, "slice").count()
    )
    dense_hours = materialize(
        counts.filter(F.col("count") > DENSE_ROWS * fraction), "dense-hours"
    )
    if dense_hours.isEmpty():
        return slice_by_hour

    def slice_by_density(df: DataFrame) -> DataFrame:
        marked = mark_matches(slice_by_hour(df), dense_hours.drop("count"), "is_dense")
        start = F.when(F.col("is_dense"), time_slice(DENSE_SLICE)).otherwise(
            F.col("slice")
        )
        return marked.withColumn("slice", start).drop("is_dense")

    return slice_by_density
