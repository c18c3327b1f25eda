"""Test text statistics against Python and SQL, and outlier detection on injected outliers."""

import re
from random import Random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from rackgauge.llm import queries
from rackgauge.llm.quality_rules import QualityRules
from rackgauge.llm.robust_covariance import chi_square_quantile, fit_mcd
from rackgauge.llm.text_statistics import (
    COUNT_COLUMNS,
    TEXT_STATISTICS_SQL,
    compute_text_statistics,
)
from rackgauge.session import create_local_df
from tests.builders import values
from tests.compare import assert_same_rows
from tests.llm import brute_force, corpora
from tests.llm.corpora import make_documents, sort_rows, generate_text

BASE_COUNTS = COUNT_COLUMNS[:5]


def test_counts_match_python_reference_without_shuffle_or_udfs(spark, capsys):
    rng = Random(1)
    repetitive_texts = (" ".join(rng.choices("ab", k=length)) for length in range(80))
    docs = corpora.with_edge_case_rows(repetitive_texts)
    stats_df = compute_text_statistics(
        make_documents(spark, docs).coalesce(2), "doc_id"
    )
    expected = sort_rows(
        (doc_id, *brute_force.base_counts(text)) for doc_id, text in docs
    )
    assert values(stats_df, "doc_id", *BASE_COUNTS) == expected
    stats_df.explain()
    assert not re.search("Exchange|Python|Pandas", capsys.readouterr().out)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-4)
    assert chi_square_quantile(0.9999, 5) == pytest.approx(25.7448, abs=1e-4)


def test_mcd_estimate_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(2)
    covariance = np.array([[4.0, 1.5], [1.5, 1.0]])
    cohorts = {
        "clean": rng.multivariate_normal([0, 0], covariance, 5000),
        "spoiled": rng.multivariate_normal([5, -5], covariance, 5000),
        "constant": np.full((100, 2), 3.0),
    }
    cohorts["spoiled"][:1000] += [-6, 6]
    rows = [
        {"cohort": name, "x0": x, "x1": y}
        for name, xy in cohorts.items()
        for x, y in xy
    ]
    points_df = create_local_df(spark, rows, "cohort string, x0 double, x1 double")
    clean, constant, contaminated = sorted(fit_mcd(points_df, [0.01, 0.01]).collect())

    estimate = np.linalg.inv([[clean.p0_0, clean.p0_1], [clean.p0_1, clean.p1_1]])
    assert estimate == pytest.approx(covariance, rel=0.1)
    assert clean.log_determinant == pytest.approx(np.log(np.linalg.det(estimate)))
    assert (contaminated.m0, contaminated.m1) == pytest.approx((5, -5), abs=0.15)
    assert contaminated.p0_1 < 0
    assert (constant.m0, constant.p0_0) == pytest.approx((3, 1e4))


def test_outlier_detection_uses_source_cohort_or_falls_back_to_broader_cohort(spark):
    rng = Random(3)

    def make_plain(ids):
        return [(doc_id, generate_text(rng, 80)) for doc_id in ids]

    def make_tabular(ids):
        return [(doc_id, text.replace(" ", " | ")) for doc_id, text in make_plain(ids)]

    duplicates = [
        (doc_id, text) for _, text in make_tabular([0]) for doc_id in range(1000, 1400)
    ]
    docs_df = (
        make_documents(spark, make_plain(range(300)) + duplicates, source="essays")
        .union(
            make_documents(
                spark,
                make_tabular(range(300, 360)) + make_plain([2000]),
                source="tables",
            )
        )
        .union(
            make_documents(
                spark, make_plain([360]) + make_tabular([2001]), source="small"
            )
        )
        .union(
            make_documents(
                spark, make_plain([361, None]) + make_tabular([361, None]), lang=None
            )
        )
    )
    accepted_df = QualityRules().keep_accepted(
        corpora.with_conflicting_columns(docs_df)
    )
    assert values(accepted_df, "doc_id") == [None, *range(362)]
    corpora.assert_conflicting_columns_preserved(accepted_df)


def test_outlier_tolerance_scales_with_cohort_variance(spark):
    rng = Random(4)

    def make_capitalized_text(n_capitals):
        words = generate_text(rng, 200).split()
        return " ".join(
            "K" + word[1:] if n < n_capitals else word for n, word in enumerate(words)
        )

    low_variance = [(doc_id, make_capitalized_text(50)) for doc_id in range(100)]
    high_variance = [(100 + n, make_capitalized_text(n)) for n in range(100)]
    atypical_text = make_capitalized_text(150)
    docs_df = make_documents(
        spark, [*low_variance, (201, atypical_text)], source="narrow"
    )
    docs_df = docs_df.union(
        make_documents(spark, [*high_variance, (200, atypical_text)], source="wide")
    )
    assert values(QualityRules().assess(docs_df).where("kept"), "doc_id") == list(
        range(201)
    )


def test_only_base_rules_apply_to_small_corpus(spark):
    def make_numbered_text(*id_ranges):
        return " ".join(f"w{n}" for id_range in id_ranges for n in id_range)

    texts = [
        None,
        make_numbered_text(range(19)),
        make_numbered_text(range(20)).replace("w", "#"),
    ]
    texts += [make_numbered_text(range(n_words), range(15)) for n_words in (84, 85)]
    assessed_df = QualityRules().assess(make_documents(spark, enumerate(texts)))
    assert values(assessed_df, "doc_id", "base_failed", "kept", "distance") == [
        (doc_id, not passes, passes, None)
        for doc_id, passes in enumerate([False, False, True, False, True])
    ]


def test_empty_input_returns_no_assessments(spark):
    assert QualityRules().assess(make_documents(spark, [])).collect() == []


def test_query_matches_sql_counts_and_quality_labels(spark, fleet_dir):
    assessed_df = queries.evaluate_quality_rules(spark, fleet_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{fleet_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(TEXT_STATISTICS_SQL).to_arrow_table()
    assert_same_rows(assessed_df.select("doc_id", *BASE_COUNTS), expected)

    labelled_df = assessed_df.join(
        queries.read_table(spark, fleet_dir, "labels"), "doc_id"
    )
    by_quality = labelled_df.where(~F.col("base_failed")).groupBy("quality")
    acceptance_rates = dict(by_quality.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert acceptance_rates[0] < 0.1
    assert acceptance_rates[1] > 0.99
