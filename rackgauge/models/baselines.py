"""Per-series baselines for rack sensors, fitted on each series' plausible readings."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackgauge.functions import kernels
from rackgauge.operators import quantiles
from rackgauge.operators.joins import look_up
from rackgauge.schemas import SERIES_KEYS
from rackgauge.session import bounded_tasks
from rackgauge.sources.scratch import materialize

LIMITS_SCHEMA = "sensor string, source string, n_learned bigint, low_limit double, high_limit double"
_CLIPPED_FIT_SCHEMA = (
    "n_readings bigint, n_kept bigint, n_rounds int, mean_val double, std_dev double"
)

MAX_VALUES_IN_TASK = 100_000


def fit_percentile_limits(
    readings: DataFrame, tail_pct: int = 1, min_readings: int = 100
) -> DataFrame:
    """Compute each series' exact min and max after trimming ``tail_pct`` percent from each tail."""
    in_range = quantiles.is_within_trimmed_range(
        F.floor(F.col("n_all") * tail_pct / 100)
    )
    return (
        quantiles.ranked_values(readings, SERIES_KEYS)
        .where(in_range & (F.col("n_all") >= min_readings))
        .groupBy(*SERIES_KEYS, F.col("n_all").alias("n_learned"))
        .agg(F.min("value").alias("low_limit"), F.max("value").alias("high_limit"))
    )


def apply_limits(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Add the series' limits and a ``verdict``: 'low', 'high', 'ok' or 'no_model'.

    Limits are filtered to the series present in ``readings``, so a small batch avoids a shuffle
    regardless of fleet size. ``readings`` is scanned more than once.
    """
    batch_series = materialize(readings.select(*SERIES_KEYS).distinct(), "series")
    batch_limits = limits.join(batch_series, list(SERIES_KEYS), "semi")
    verdict = (
        F.when(F.col("low_limit").isNull(), "no_model")
        .when(F.col("value") < F.col("low_limit"), "low")
        .when(F.col("value") > F.col("high_limit"), "high")
        .otherwise("ok")
    )
    return look_up(readings, batch_limits, SERIES_KEYS).withColumn("verdict", verdict)


def fit_clipped_baselines(
    readings: DataFrame, sigmas: float = 3.0, max_iter: int = 20
) -> DataFrame:
    """Compute each series' mean and standard deviation with iterative sigma clipping at ``sigmas``.

    Readings are aggregated into a histogram. A series with up to ``MAX_VALUES_IN_TASK`` distinct
    values runs all iterations in one task. The few with higher cardinality stay distributed. In
    both cases a histogram is shuffled at most once, regardless of the number of iterations.
    """
    if sigmas < 1:
        raise ValueError(
            "Clipping at less than one deviation could discard every value"
        )
    readings = readings.select(*SERIES_KEYS, F.col("value").cast("double")).dropna()
    with bounded_tasks(readings.sparkSession, readings.count()):
        histogram = materialize(
            readings.groupBy(*SERIES_KEYS, "value").count(), "histograms"
        )
        cardinalities = histogram.groupBy(*SERIES_KEYS).count()
        large_series = materialize(
            cardinalities.where(F.col("count") > MAX_VALUES_IN_TASK), "wide-series"
        )
        large_series = F.broadcast(large_series.select(*SERIES_KEYS))
        small_histograms = histogram.join(large_series, list(SERIES_KEYS), "anti")
        fits = materialize(
            _sigma_clip_per_task(small_histograms, sigmas, max_iter), "clipping"
        )
    if large_series.isEmpty():
        return fits
    large_histograms = materialize(
        histogram.join(large_series, list(SERIES_KEYS), "semi"), "histograms"
    )
    return fits.unionByName(_sigma_clip_distributed(large_histograms, sigmas, max_iter))


def _sigma_clip_per_task(
    histogram: DataFrame, sigmas: float, max_iter: int
) -> DataFrame:
    @F.pandas_udf(_CLIPPED_FIT_SCHEMA)
    def sigma_clip(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        fits = [
            kernels.fit_sigma_clipped(*bins, sigmas, max_iter)
            for bins in zip(values, counts)
        ]
        return pd.DataFrame(fits)

    bins = F.sort_array(F.collect_list(F.struct("value", "count")))
    series_bins = histogram.groupBy(*SERIES_KEYS).agg(bins.alias("bars"))
    fitted = series_bins.select(
        *SERIES_KEYS, sigma_clip("bars.value", "bars.count").alias("fit")
    )
    return fitted.select(*SERIES_KEYS, "fit.*")


def _sigma_clip_distributed(
    histogram: DataFrame, sigmas: float, max_iter: int
) -> DataFrame:
    """Sigma-clip by broadcasting unconverged fits each iteration and aggregating bins map-side."""
    value, n, min_value, max_value = map(F.col, ("value", "count", "least", "greatest"))

    def is_outlier(candidate: Column) -> Column:
        return F.abs(candidate - F.col("mean_val")) > sigmas * F.col("std_dev")

    def refit(fits: DataFrame, keep_condition: Column) -> DataFrame:
        """Recompute the fits, centring on the previous mean for numerical stability with large values."""
        offset = value - F.col("mean_val")
        mean_shift = F.sum(n * offset) / F.sum(n)
        raw_sum_squares = (
            F.sum(n * offset * offset) - F.sum(n) * mean_shift * mean_shift
        )
        sum_squares = F.when(
            F.min(value) < F.max(value), F.abs(raw_sum_squares)
        ).otherwise(0.0)
        return (
            histogram.join(F.broadcast(fits), list(SERIES_KEYS))
            .where(value.between(min_value, max_value) & keep_condition)
            .groupBy(*SERIES_KEYS, "n_readings", "n_rounds")
            .agg(
                F.sum(n).alias("n_kept"),
                (F.max("mean_val") + mean_shift).alias("mean_val"),
                F.sqrt(F.try_divide(sum_squares, F.sum(n) - 1)).alias("std_dev"),
                F.min(value).alias("least"),
                F.max(value).alias("greatest"),
            )
        )

    initial_stats = histogram.groupBy(*SERIES_KEYS).agg(
        F.sum(n).alias("n_readings"),
        F.lit(0).alias("n_rounds"),
        (F.sum(n * value) / F.sum(n)).alias("mean_val"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
    )
    has_outliers = (min_value < max_value) & (
        is_outlier(min_value) | is_outlier(max_value)
    )
    fits = materialize(
        refit(materialize(initial_stats, "clipping"), F.lit(True)), "clipping"
    )
    for iteration in range(1, max_iter + 1):
        unconverged = fits.where(has_outliers).withColumn("n_rounds", F.lit(iteration))
        if unconverged.isEmpty():
            break
        clipped = refit(unconverged, ~is_outlier(value))
        fits = materialize(fits.where(~has_outliers).unionByName(clipped), "clipping")
    final_fits = refit(fits, F.lit(True))
    return final_fits.select(
        *SERIES_KEYS, "n_readings", "n_kept", "n_rounds", "mean_val", "std_dev"
    )
