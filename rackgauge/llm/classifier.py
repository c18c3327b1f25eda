"""A text classifier: logistic regression over hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches".
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackgauge.llm.arrays import Ragged, run_start_mask, mix64
from rackgauge.llm.mixing import train_and_average
from rackgauge.llm.runtime import make_arrow_udf, shard_count, hash_shard, store, utf8
from rackgauge.llm.words import find_words, hash_ngrams

_SHARD_BYTES = 8 * 2**20
_EXAMPLES_PER_BATCH = 256

# Character class per byte: lowercase and non-ASCII map to "a", uppercase to "A", digits to "0".
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class NgramFeatures:
    """N-grams of up to ``max_words`` words, hashed into ``2 ** hash_bits`` features.

    Each n-gram is counted once verbatim and once by its word shapes, which generalise to words not
    seen in training. A shape encodes the character classes of the first and last characters, and
    whether the word repeats the previous one. Feature ``2 ** hash_bits`` is the intercept.
    """

    max_words: int = 2
    hash_bits: int = 18

    @property
    def size(self) -> int:
        return 2**self.hash_bits + 1

    def of(self, texts: pa.Array | pa.ChunkedArray) -> tuple[Ragged, Ragged]:
        """Return each text's feature indices and values. A value is sqrt(count / word count)."""
        word_spans = find_words(texts)
        words = word_spans.hashes()
        is_run_start = run_start_mask(words.values, words.owners)
        first = _BYTE_CLASSES[word_spans.data[word_spans.starts]]
        last = _BYTE_CLASSES[word_spans.data[word_spans.ends - 1]]
        shapes = Ragged(mix64(first << 9 | last << 1 | is_run_start), words.offsets)
        ngram_sizes = range(1, self.max_words + 1)
        hashes = [
            hash_ngrams(tokens, n).values
            for tokens in (words, shapes)
            for n in ngram_sizes
        ]
        indices = np.column_stack(
            [(h >> 64 - self.hash_bits).astype(np.int32) for h in hashes]
        )
        features, counts = Ragged(indices.ravel(), words.offsets * len(hashes)).tally()
        values = np.sqrt(counts / np.repeat(words.lengths, features.lengths))
        ends = features.offsets[1:]
        offsets = features.offsets + np.arange(len(words) + 1)
        with_intercept = np.insert(features.values, ends, self.size - 1)
        return Ragged(with_intercept, offsets), Ragged(
            np.insert(values, ends, 1.0), offsets
        )


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader (FTRL) optimiser with per-feature learning rates."""

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return weights minimising the cumulative linearised loss. Rare features get exactly 0."""
        thresholded = z - np.clip(z, -self.l1, self.l1)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state`` in place for one example. Its rows are the sums ``z`` and ``n``."""
        z, n = state[:, indices]
        weights = self.weights(z, n)
        gradient = (_logistic(weights @ values) - label) * values
        new_n = n + gradient**2
        state[0, indices] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, indices] = new_n


@dataclass(frozen=True, eq=False)
class TextClassifier:
    """A fitted logistic regression model with one weight per feature."""

    features: NgramFeatures
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= 0.5``).

        The full text is the only input. Null or empty texts are scored by the intercept alone.
        """
        spark, features = docs.sparkSession, self.features
        broadcast_weights = spark.sparkContext.broadcast(self.weights)

        def predict_proba(texts: pa.Array) -> pa.Array:
            indices, values = features.of(texts)
            products = broadcast_weights.value[indices.values] * values.values
            return pa.array(_logistic(np.add.reduceat(products, indices.offsets[:-1])))

        score = make_arrow_udf(spark, predict_proba, "double")(utf8("text"))
        scored = docs.withColumn("score", score)
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose predicted label is 1, with their columns unchanged."""
        scored = self.score(docs.select("text", F.struct("*").alias("row")))
        return scored.filter(F.col("predicted") == 1).select("row.*")


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    epochs: int = 3,
    features: NgramFeatures = NgramFeatures(),
    learner: Ftrl = Ftrl(),
) -> TextClassifier:
    """Fit a classifier on the ``doc_id``s that have a binary ``label`` (0 or 1) in ``labels``.

    At most ``max_examples`` labelled ids are sampled by hash. Null ids and labels are ignored, and
    the labels of a duplicate id are averaged. With no training examples, every score is 0.5.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("label").cast("double"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", utf8("text").alias("text"))
    examples = store(
        texts.join(F.broadcast(sampled_labels), "doc_id").distinct(), "examples"
    )
    n_shards = shard_count(examples, F.length("text"), _SHARD_BYTES)

    def train(state: np.ndarray, shard: pa.Table) -> int:
        for batch in shard.sort_by("draw").to_batches(_EXAMPLES_PER_BATCH):
            for example in zip(*features.of(batch["text"]), batch["label"].to_numpy()):
                learner.update(state.reshape(2, -1), *example)
        return shard.num_rows

    state = np.zeros(2 * features.size, np.float32)
    for epoch in range(epochs):
        hashed = examples.withColumn("draw", F.xxhash64(F.lit(epoch), "doc_id", "text"))
        shards = hashed.withColumn("shard", hash_shard(n_shards, "draw"))
        state = train_and_average(shards, n_shards, state, train)
    return TextClassifier(features, learner.weights(*state.reshape(2, -1)))


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
