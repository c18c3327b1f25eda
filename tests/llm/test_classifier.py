"""Tests for the quality classifier, evaluated on held-out labels."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rackgauge.llm import queries
from rackgauge.llm.classifier import Ftrl, fit_classifier
from rackgauge.llm.mixing import train_and_average
from rackgauge.session import create_local_df
from tests.builders import values
from tests.llm import corpora
from tests.llm.corpora import make_documents, generate_text


def labels(spark, pairs):
    rows = [{"doc_id": doc_id, "label": label} for doc_id, label in pairs]
    return create_local_df(spark, rows, "doc_id long, label int")


def test_ftrl_matches_adagrad_without_regularisation():
    optimiser = Ftrl(alpha=0.3, beta=1.0, l1=0.0, l2=0.0)
    state = np.zeros((2, 1))
    weight = squared_gradient_sum = 0.0
    for value, label in [(1.0, 1), (0.5, 0), (2.0, 1), (1.5, 0)]:
        optimiser.update(state, np.array([0]), np.array([value]), label)
        gradient = (1 / (1 + math.exp(-weight * value)) - label) * value
        squared_gradient_sum += gradient**2
        weight -= 0.3 * gradient / (1 + math.sqrt(squared_gradient_sum))
        assert optimiser.weights(*state) == pytest.approx([weight])
    assert Ftrl(l1=10.0).weights(*state) == [0]


def test_shard_state_average_is_weighted_by_example_count(spark):
    def add_shard_mean(state, shard):
        state += shard["id"].to_numpy().mean()
        return shard.num_rows

    df = spark.range(1000).withColumn("shard", F.floor(F.sqrt("id")))
    assert train_and_average(
        df, 100, np.ones(2, np.float32), add_shard_mean
    ) == pytest.approx(500.5)


def test_learns_word_order_and_scores_edge_case_rows(spark):
    random = Random(1)
    phrases = ["night day ", "day night "]
    texts = [
        " ".join(phrases[n % 2] + generate_text(random, 5) for _ in range(6))
        for n in range(400)
    ]
    docs_df = make_documents(
        spark, [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    )
    noisy_labels = [(None, 1), (2, None), (4, 0), (6, 1), (10**9, 1)]
    model = fit_classifier(
        docs_df, labels(spark, [*((n, n % 2) for n in range(300)), *noisy_labels])
    )

    held_out_df = corpora.with_conflicting_columns(docs_df.filter("doc_id >= 300"))
    accepted_df = model.keep_accepted(held_out_df)
    assert values(accepted_df, "doc_id") == list(range(301, 400, 2))
    corpora.assert_conflicting_columns_preserved(accepted_df)

    edge_case_docs = corpora.with_edge_case_rows(texts[:2])
    scores = values(model.score(make_documents(spark, edge_case_docs)), "text", "score")
    assert len(scores) == len(edge_case_docs)
    assert len(set(scores)) == len({text for _, text in edge_case_docs})
    assert all(0 < score < 1 for _, score in scores)


def test_training_respects_max_examples(spark):
    docs_df = make_documents(spark, ((n, f"word{n}") for n in range(50)))
    model = fit_classifier(
        docs_df, labels(spark, ((n, 1) for n in range(50))), max_examples=3
    )
    assert np.count_nonzero(model.weights) == 3 * 2 + 2 + 1


def test_empty_training_set_gives_neutral_scores(spark):
    model = fit_classifier(make_documents(spark, []), labels(spark, []))
    assert values(
        model.score(make_documents(spark, [(1, "a")])), "score", "predicted"
    ) == [(0.5, 1)]
    assert model.score(make_documents(spark, [])).collect() == []


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, fleet_dir, tmp_path
):
    labels_df = queries.read_table(spark, fleet_dir, "labels")
    scores_df = queries.score_quality(spark, fleet_dir)
    outcomes = values(
        scores_df.filter("held_out").join(labels_df, "doc_id"), "quality", "predicted"
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    predicted == quality
                    for label, predicted in outcomes
                    if label == quality
                ]
            )
            > 0.85
        )

    flipped = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{fleet_dir}/documents.parquet")
    rescored_df = queries.score_quality(spark, str(tmp_path))
    assert values(rescored_df, "doc_id", "score") == values(
        scores_df, "doc_id", "score"
    )
