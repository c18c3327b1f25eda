"""Filter out documents whose statistics are outliers for their language and source.

Everything here runs as DataFrame operations. Assessment scans the texts once and never shuffles
them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackgauge.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_distance,
)
from rackgauge.llm.runtime import store, summary
from rackgauge.llm.text_statistics import COUNT_COLUMNS, compute_text_statistics

# Maps each statistic, transformed to be closer to normal, to its minimum standard deviation. The
# minimums are about as low as possible without rejecting clean documents. Most texts have no
# repetition, so a cohort shows no variance in the last two, although a clean text may repeat a
# quarter of its lines or words. Adding 2 to the line count smooths the ratio for short texts.
_STATISTICS = {
    "ln(word_chars / n_words)": 0.03,
    "asin(sqrt(n_symbols / word_chars))": 0.02,
    "asin(sqrt(n_capitals / word_chars))": 0.02,
    "asin(sqrt(n_dup_lines / (n_lines + 2)))": 0.13,
    "asin(sqrt(n_repeat_words / n_words))": 0.14,
}


@dataclass(frozen=True)
class QualityRules:
    """Two fixed rules, and a robust outlier test for the documents that pass them.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated windows. The rest are compared with the minimum
    covariance determinant estimate of their *cohort*, and are outliers if their squared Mahalanobis
    distance exceeds the ``confidence`` quantile of the chi-square distribution.

    Cohorts are formed by grouping on the ``by`` columns, with null treated as a value. A cohort
    with fewer than ``min_cohort`` distinct texts falls back to a coarser one by dropping the last
    column, repeatedly if needed. If even the whole corpus is too small, only the base rules apply.
    Texts are deduplicated before fitting, so heavy duplication can't bias the estimate.
    """

    by: Sequence[str] = ("lang", "source")
    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.75
    confidence: float = 0.9999
    min_cohort: int = 50

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``distance`` per row.

        Null and empty texts fail the base rules. ``distance`` is null where no estimate was used.
        Ids don't affect the result, so they may be null or duplicated.
        """
        return self._verdicts(docs).select(
            "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance"
        )

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """Return the input rows that ``assess`` marks as ``kept``, unchanged."""
        rejected = (
            self._verdicts(docs).filter(~F.col("kept")).select("identity").distinct()
        )
        keyed = docs.select(self._identity(), F.struct("*").alias("row"))
        return keyed.join(summary(rejected, "rejected"), "identity", "anti").select(
            "row.*"
        )

    def _identity(self) -> Column:
        """Build a join key that distinguishes rows whose results may differ, even with equal ids."""
        content_hash = F.xxhash64(self._cohorts(), "text").alias("content")
        return F.struct("doc_id", content_hash).alias("identity")

    def _cohorts(self) -> Column:
        """Return a row's cohort keys, from finest to coarsest."""
        prefixes = (self.by[:length] for length in range(len(self.by), -1, -1))
        group_keys = (F.struct(F.lit(len(columns)), *columns) for columns in prefixes)
        return F.array(*(F.xxhash64(F.to_json(key)) for key in group_keys)).alias(
            "cohorts"
        )

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        stats = compute_text_statistics(
            docs, "doc_id", self._identity(), self._cohorts()
        )
        too_repetitive = 100 * F.col(
            "n_repeat_words"
        ) > self.max_repeat_percent * F.col("n_words")
        base_failed = (F.col("n_words") < max(self.min_words, 1)) | too_repetitive
        features = {
            f"x{i}": F.when(~base_failed, F.expr(e)) for i, e in enumerate(_STATISTICS)
        }
        featurized = store(stats, "statistics").withColumns(
            {"base_failed": base_failed, "narrowest": F.col("cohorts")[0], **features}
        )
        base_passed = featurized.filter(~F.col("base_failed"))
        deduped = base_passed.select(
            "identity.content", "narrowest", "cohorts", *features
        ).distinct()
        models = self._models(summary(deduped.drop("content"), "vectors"))
        joined = featurized.join(models, "narrowest", "left")
        distance_sq = squared_distance(len(features))
        is_inlier = distance_sq <= chi_square_quantile(self.confidence, len(features))
        is_accepted = ~F.col("base_failed") & F.coalesce(is_inlier, F.lit(True))
        return joined.withColumns(
            {"kept": is_accepted, "distance": F.sqrt(F.abs(distance_sq))}
        )

    def _models(self, vectors: DataFrame) -> DataFrame:
        """Fit a model for each ``narrowest`` cohort at the finest level that has enough texts."""
        points = vectors.select("*", F.posexplode("cohorts").alias("width", "cohort"))
        counts = summary(
            points.groupBy("narrowest", "width", "cohort").count(), "cohorts"
        )
        sizes = counts.groupBy("cohort").agg(F.sum("count").alias("size"))
        eligible = counts.join(sizes.filter(F.col("size") >= self.min_cohort), "cohort")
        finest = eligible.groupBy("narrowest").agg(
            F.min_by("cohort", "width").alias("cohort")
        )
        cohort_map = summary(finest, "cohorts")
        training = points.drop("narrowest", "cohorts", "width").join(
            cohort_map, "cohort", "semi"
        )
        models = fit_mcd(
            summary(training, "vectors"), list(_STATISTICS.values()), self.support
        )
        return store(cohort_map.join(models, "cohort"), "models")
