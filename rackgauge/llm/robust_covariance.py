"""Minimum covariance determinant (MCD) estimation for many cohorts at once, in Spark SQL.

The estimate is the mean and covariance of the subset of a cohort whose covariance has the smallest
determinant. It is found with the concentration steps (C-steps) of Rousseeuw and Van Driessen:
select the points nearest to the current estimate and refit. As in the regularised form of Boudt et
al., a fixed diagonal is added to the covariance, so a feature may be constant across most points.

Points have a ``cohort`` and the features ``x0``, ``x1`` and so on. A model has the centre
``m0``, ``m1``, ..., the precision matrix ``p0_0``, ``p0_1``, ... and the ``log_determinant`` of
the covariance.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackgauge.llm.runtime import store

# Points are aggregated into narrow distance bins to find the nearest without sorting a cohort.
_BINS_PER_DOUBLING = 32
_CONVERGENCE_TOLERANCE = 0.01
_INLIER_QUANTILE = 0.975


def fit_mcd(
    points: DataFrame,
    min_stddevs: Sequence[float],
    support: float = 0.75,
    max_steps: int = 20,
) -> DataFrame:
    """Fit one model per cohort, based on the fraction ``support`` of its points.

    ``min_stddevs`` holds one standard deviation per feature, whose square is added to its variance.
    C-steps run from both the mean and the median until no log-determinant decreases by more than
    0.01, or for ``max_steps``. The fit with the smaller determinant is selected and then
    reweighted: it is refitted on all of its inliers, which makes it more precise.
    """
    n_dims = len(min_stddevs)
    centres = {"mean": "avg(x{})", "median": "approx_percentile(x{}, 0.5)"}
    initial_centres = (
        F.struct(
            F.lit(init).alias("start"),
            *_alias_expressions({f"m{i}": sql.format(i) for i in range(n_dims)}),
        )
        for init, sql in centres.items()
    )
    initial_precision = {
        f"p{i}_{j}": F.lit((i == j) / min_stddevs[i] ** 2)
        for i, j in _upper_triangle_indices(n_dims)
    }
    models = points.groupBy("cohort").agg(F.array(*initial_centres).alias("starts"))
    models = models.select("cohort", F.inline("starts")).withColumns(initial_precision)
    models = store(models.withColumn("log_determinant", F.lit(math.inf)), "covariances")
    for _ in range(max_steps):
        moments = _moments_of_nearest(_join_models(points, models), n_dims, support)
        covariances = _covariances(moments, min_stddevs, support)
        models = store(_invert(covariances, n_dims), "covariances")
        if models.filter(
            F.col("before") - F.col("log_determinant") > _CONVERGENCE_TOLERANCE
        ).isEmpty():
            break
    rank_window = Window.partitionBy("cohort").orderBy("log_determinant", "start")
    best = models.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") == 1
    )
    is_inlier = squared_distance(n_dims) <= chi_square_quantile(
        _INLIER_QUANTILE, n_dims
    )
    inliers = (
        _join_models(points, store(best, "covariances"))
        .filter(is_inlier)
        .groupBy("fit")
    )
    moments = inliers.agg(
        *_alias_expressions(
            {name: f"avg({term})" for name, term in _moment_expressions(n_dims).items()}
        )
    )
    moments = moments.select("fit.cohort", *_moment_expressions(n_dims))
    return _invert(_covariances(moments, min_stddevs, _INLIER_QUANTILE), n_dims)


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance for rows with both point and model columns."""
    terms = (
        f"{2 - (i == j)} * p{i}_{j} * (x{i} - m{i}) * (x{j} - m{j})"
        for i, j in _upper_triangle_indices(n_dims)
    )
    return F.expr(" + ".join(terms))


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF at ``value`` using the incomplete gamma series."""
    shape, x = dof / 2, value / 2
    powers = (shape + step for step in range(int(value) + 200))
    return sum(math.exp(p * math.log(x) - x - math.lgamma(p + 1)) for p in powers)


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _upper_triangle_indices(n_dims: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(n_dims), 2))


def _alias_expressions(expressions: dict[str, str]) -> list[Column]:
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def _join_models(points: DataFrame, models: DataFrame) -> DataFrame:
    """Join each point to every model of its cohort. The ``fit`` column identifies the model.

    Group the result by ``fit``, so Spark can split a skewed cohort and partially aggregate it.
    Grouping by the join key would keep each cohort in a single task.
    """
    return points.join(models.withColumn("fit", F.struct("cohort", "start")), "cohort")


def _moment_expressions(n_dims: int) -> dict[str, str]:
    """Map each model column to the expression to average: a feature or a pairwise product."""
    products = {f"p{i}_{j}": f"x{i} * x{j}" for i, j in _upper_triangle_indices(n_dims)}
    return {f"m{i}": f"x{i}" for i in range(n_dims)} | products


def _moments_of_nearest(joined: DataFrame, n_dims: int, support: float) -> DataFrame:
    """Compute first and second moments of the nearest points. The last bin gets partial weight."""
    terms = _moment_expressions(n_dims)
    distance_bin = F.floor(F.log2(1 + squared_distance(n_dims)) * _BINS_PER_DOUBLING)
    keys = "fit", F.col("log_determinant").alias("before"), distance_bin.alias("ring")
    sums = _alias_expressions(
        {"n": "count(*)"} | {name: f"sum({term})" for name, term in terms.items()}
    )
    fit_window = Window.partitionBy("fit")
    n_remaining = (
        support * F.sum("n").over(fit_window)
        - F.sum("n").over(fit_window.orderBy("ring"))
        + F.col("n")
    )
    return (
        joined.groupBy(*keys)
        .agg(*sums)
        .withColumn("share", F.least(n_remaining / F.col("n"), F.lit(1.0)))
        .filter(F.col("share") > 0)
        .groupBy("fit", "before")
        .agg(
            *_alias_expressions(
                {name: f"sum(share * {name}) / sum(share * n)" for name in terms}
            )
        )
        .select("fit.*", "before", *terms)
    )


def _covariances(
    moments: DataFrame, min_stddevs: Sequence[float], support: float
) -> DataFrame:
    """Compute regularised covariance matrices from the moments.

    A trimmed sample underestimates variance. The consistency factor corrects this for normal data.
    """
    n_dims = len(min_stddevs)
    correction = support / chi_square_cdf(
        chi_square_quantile(support, n_dims), n_dims + 2
    )
    entries = {
        f"p{i}_{j}": F.expr(f"p{i}_{j} - m{i} * m{j}") * correction
        + (i == j) * min_stddevs[i] ** 2
        for i, j in _upper_triangle_indices(n_dims)
    }
    return moments.withColumns(entries)


def _invert(matrices: DataFrame, n_dims: int) -> DataFrame:
    """Invert each matrix and compute its log-determinant with the sweep operator.

    Sweeping every pivot yields the negated inverse, so the sign is flipped at the end.
    """

    def entry(i: int, j: int) -> str:
        return f"p{min(i, j)}_{max(i, j)}"

    def sweep_entry(i: int, j: int, k: int) -> str:
        if i == j == k:
            return f"-1 / {entry(k, k)}"
        if k in (i, j):
            return f"{entry(i, j)} / {entry(k, k)}"
        return f"{entry(i, j)} - {entry(i, k)} * {entry(k, j)} / {entry(k, k)}"

    matrices = matrices.withColumn("log_determinant", F.lit(0.0))
    for k in range(n_dims):
        entries = {
            entry(i, j): F.expr(sweep_entry(i, j, k))
            for i, j in _upper_triangle_indices(n_dims)
        }
        log_determinant = F.expr(f"log_determinant + ln({entry(k, k)})")
        matrices = matrices.withColumns({**entries, "log_determinant": log_determinant})
    return matrices.withColumns(
        {
            entry(i, j): F.expr(f"-{entry(i, j)}")
            for i, j in _upper_triangle_indices(n_dims)
        }
    )
