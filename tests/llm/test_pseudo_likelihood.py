"""Test the masked language model's probabilities, gradients and training."""

import math
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest

from rackgauge.llm import pseudo_likelihood, queries
from rackgauge.llm.arrays import Ragged, prefix_sums
from rackgauge.llm.mixing import train_and_average
from rackgauge.llm.pseudo_likelihood import count_vocabulary, fit_masked_model
from rackgauge.llm.window_network import NetworkShape, WindowNetwork
from tests.builders import values
from tests.llm import brute_force, corpora
from tests.llm.corpora import make_documents, generate_text

N_WORDS = 30


def make_ragged_texts(rows):
    return Ragged(
        np.concatenate(rows).astype(int), prefix_sums(np.array(list(map(len, rows))))
    )


@pytest.fixture
def network():
    return WindowNetwork(1000 // np.arange(1, N_WORDS + 1), NetworkShape(n_classes=6))


@pytest.fixture
def state(network):
    state = network.initial_state().reshape(2, -1)
    state[0] += np.random.default_rng(1).normal(0, 0.3, state.shape[1])
    return state.ravel()


def test_word_probabilities_at_a_position_sum_to_one(network, state):
    texts = make_ragged_texts([[3, 9, word, 4, 20] for word in range(N_WORDS)])
    log_probs = network.log_probabilities(state, texts)
    assert sum(math.exp(row[2]) for row in log_probs) == pytest.approx(1, abs=1e-5)


def test_context_window_is_bidirectional_and_stops_at_document_boundaries(
    network, state
):
    words = np.random.default_rng(2).integers(1, N_WORDS, 200)

    def get_affected_positions(position):
        modified = np.where(np.arange(200) == position, 0, words)
        before, after = (
            make_ragged_texts(np.split(row, [100, 100])) for row in (words, modified)
        )
        log_probs = [
            network.log_probabilities(state, texts).values for texts in (before, after)
        ]
        return np.flatnonzero(~np.isclose(*log_probs, atol=1e-5)).tolist()

    assert get_affected_positions(64) == [62, 63, 64, 65, 66]
    assert get_affected_positions(99) == [97, 98, 99]


def test_training_step_matches_numerical_gradient(network, state):
    rng = np.random.default_rng(3)
    texts = make_ragged_texts(
        [rng.integers(N_WORDS, size=length) for length in (150, 0, 3)]
    )
    trained_state = state.copy()
    network.train(trained_state, texts)
    (before, _), (after, squared_grads) = state.reshape(2, -1), trained_state.reshape(
        2, -1
    )
    gradient = (after - before) * np.sqrt(squared_grads) / network.shape.learning_rate
    for direction in rng.normal(0, 1e-3, (5, len(state))).astype(np.float32):
        plus, minus = (
            network.log_probabilities(state + d, texts) for d in (direction, -direction)
        )
        central_diff = (plus.values - minus.values).sum() / 2
        assert central_diff == pytest.approx(
            gradient @ direction[: len(gradient)], abs=1e-4
        )


def test_vocabulary_counts_cover_all_corpus_words(spark):
    docs = corpora.with_edge_case_rows([generate_text(Random(4), 100)] * 2)
    counts = Counter(word for _, text in docs for word in brute_force.split_words(text))
    vocabulary = count_vocabulary(make_documents(spark, docs), 50)
    n_forms = len(vocabulary.counts) - 50
    assert vocabulary.counts[n_forms:].tolist() == [
        n for _, n in counts.most_common(50)
    ]
    assert vocabulary.counts.sum() - n_forms == counts.total()
    assert vocabulary.n_sharing.sum() - n_forms == len(counts)


def test_model_prefers_held_out_text_to_shuffled_text_and_scores_edge_cases(spark):
    rng = Random(5)
    texts = [
        " ".join(f"w{(start + n) % 40}" for n in range(60)) for start in range(300)
    ]
    train_df = make_documents(spark, enumerate([*texts, *corpora.EDGE_CASE_TEXTS]))
    model = fit_masked_model(
        train_df, 100, NetworkShape(batch_words=128), shard_words=2500
    )

    held_out_words = [f"w{n % 40}" for n in range(7, 207)]
    eval_docs = [
        (0, " ".join(held_out_words)),
        (1, " ".join(rng.sample(held_out_words, 200))),
    ]
    ordered, shuffled = sorted(model.score(make_documents(spark, eval_docs)).collect())
    assert ordered.perplexity < 3
    assert shuffled.perplexity > 40

    edge_case_docs = corpora.with_edge_case_rows(texts[:2])
    scored_df = model.score(
        corpora.with_conflicting_columns(make_documents(spark, edge_case_docs))
    )
    corpora.assert_conflicting_columns_preserved(scored_df)
    rows = values(scored_df, "text", "n_words", "log_likelihood", "perplexity")
    assert len(rows) == len(edge_case_docs)
    for text, n_words, log_likelihood, perplexity in rows:
        assert n_words == len(brute_force.split_words(text))
        assert log_likelihood < 0 if n_words else log_likelihood == 0
        assert perplexity == (
            pytest.approx(math.exp(-log_likelihood / n_words)) if n_words else None
        )


def test_rare_words_of_same_form_have_probability_proportional_to_smoothed_count(spark):
    # Synthetic words that all share the same word form.
    counts = {"kalo": 93, "mine": 5, "suta": 1, "xqzv": 0}
    texts = [f"a a {word}" for word, n in counts.items() for _ in range(n)]
    model = fit_masked_model(
        make_documents(spark, enumerate(texts)), vocabulary_size=1, mixings=1
    )
    eval_df = make_documents(spark, enumerate([*counts, "kalo"]))
    probabilities = np.exp(values(model.score(eval_df), "doc_id", "log_likelihood"))[
        :, 1
    ]
    assert probabilities / probabilities[3] == pytest.approx(
        [94, 6, 2, 1, 94], rel=1e-4
    )


def test_rare_words_of_same_form_predict_different_neighbours(spark):
    # Synthetic words. Only "A" and "B" are frequent enough to be in the vocabulary.
    train_df = make_documents(spark, enumerate(["A kalo A", "B mine B"] * 500))
    model = fit_masked_model(
        train_df, 2, NetworkShape(reach=1, batch_words=64), mixings=1
    )
    eval_df = make_documents(spark, enumerate(["A kalo A", "A mine A"]))
    original, swapped = sorted(model.score(eval_df).collect())
    assert original.log_likelihood > swapped.log_likelihood + 2


def test_joins_only_counts_not_held_in_memory_without_changing_scores(
    spark, monkeypatch
):
    # The words are synthetic.
    texts = ["a a a a a kalo", "kalo kalo mine", "mine suta"]
    model = fit_masked_model(
        make_documents(spark, enumerate(texts)), vocabulary_size=1, mixings=1
    )
    eval_df = make_documents(spark, enumerate([*texts, "a xqzv kalo"]))
    scores = []
    lookup_sizes = []
    original_look_up = pseudo_likelihood.look_up

    def spy_look_up(rows, table, keys):
        lookup_sizes.append(table.count())
        return original_look_up(rows, table, keys)

    monkeypatch.setattr(pseudo_likelihood, "look_up", spy_look_up)
    for max_held_counts in (0, 3, 4):
        monkeypatch.setattr(
            pseudo_likelihood, "MAX_HELD_COUNTS", max_held_counts, raising=False
        )
        scores.append(dict(values(model.score(eval_df), "doc_id", "log_likelihood")))
    assert lookup_sizes == [4, 2, 1]
    assert scores == [pytest.approx(scores[0], rel=1e-12)] * 3


def test_training_step_leaves_no_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*")
        }

    def train(state, shard):
        state += shard["shard"][0].as_py()
        return shard.num_rows

    files_before = list_shuffle_files()
    averaged = train_and_average(
        spark.range(11).toDF("shard"), 11, np.ones(2, np.float32), train
    )
    assert averaged.tolist() == [6, 6]
    assert list_shuffle_files() <= files_before


def test_empty_input_fits_model_and_returns_no_scores(spark):
    empty_df = make_documents(spark, [])
    assert fit_masked_model(empty_df).score(empty_df).collect() == []


def test_query_scores_every_word_of_every_document(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = values(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    scored_df = queries.score_pseudo_likelihood(spark, data_dir).filter(
        "perplexity > 1"
    )
    assert values(scored_df, "doc_id", "n_words") == [
        (i, len(text.split())) for i, text in docs
    ]
