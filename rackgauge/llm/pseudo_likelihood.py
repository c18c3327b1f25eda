"""Score documents with a masked language model trained on the corpus itself.

A document's pseudo-log-likelihood (Besag; Salazar et al.) is the sum, over all its words, of the
log-probability of the word given its left and right context.

The network predicts common words directly and only the word form of rare words. The probability of
a word within its form comes from the word count table, which grows with the corpus. The most
frequent entries cover most of the text and are broadcast. The rest are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackgauge.llm.arrays import Ragged, prefix_sums
from rackgauge.llm.mixing import train_and_average
from rackgauge.llm.runtime import (
    make_arrow_udf,
    prepare_workers,
    hash_shard,
    store,
    utf8,
)
from rackgauge.llm.window_network import NetworkShape, WindowNetwork
from rackgauge.llm.words import find_words
from rackgauge.operators.joins import look_up

_WORDS_PER_COUNT_BATCH = 2**22
_TEXTS_PER_LOOKUP = 256
# Maximum number of word counts to broadcast, at 16 bytes each. Does not affect the scores.
MAX_HELD_COUNTS = 2**19

# A word's form combines the classes of its first and last characters with its length bucket.
_BYTE_CLASSES = np.full(256, 3, np.uint64)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = 0
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = 1
_BYTE_CLASSES[ord(".")] = 2
_N_KINDS, _N_LENGTHS = 4, 8
_N_FORMS = _N_KINDS**2 * _N_LENGTHS


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A case-sensitive vocabulary. ``word_counts`` holds the count ``n`` of each ``word`` key.

    For the network, each common word has its own token id and rare words share the id of their
    form. Form ids come first. ``counts`` holds the frequency of each id, and ``n_sharing`` the
    number of distinct words mapped to it. For forms, both include one extra for unseen words.
    """

    common_keys: pa.Array
    counts: np.ndarray
    n_sharing: np.ndarray
    word_counts: DataFrame


@dataclass(frozen=True, eq=False)
class _LogWeightLookup:
    """An in-memory lookup table from word ``keys`` to log-weights."""

    keys: pd.Index
    log_weights: np.ndarray

    def look_up(
        self, keys: np.ndarray, is_rare: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return log-weights (0 for common or missing words) and a mask of missing rare words."""
        indices = np.full(len(keys), -1)
        indices[is_rare] = self.keys.get_indexer(keys[is_rare])
        log_weights = np.zeros(len(keys))
        is_found = indices >= 0
        log_weights[is_found] = self.log_weights[indices[is_found]]
        return log_weights, is_rare & ~is_found


@dataclass(frozen=True, eq=False)
class MaskedModel:
    """A trained network and its vocabulary, with counts stored in the session's shared folder."""

    vocabulary: Vocabulary
    network: WindowNetwork
    state: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``log_likelihood`` and per-word ``perplexity`` for each text.

        A form's probability is split among its rare words by weight. A word's weight is its count
        plus one, so unseen words are the least likely. A text with no words gets a log-likelihood
        of 0 and a null perplexity.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(
            self._held_weights()
        )
        totals = self._totals(docs.sparkSession, broadcast_weights).alias("totals")
        keyed = docs.select(_text_key(), F.struct("*").alias("row"), totals)
        joined = look_up(
            keyed, self._mean_log_weights(docs, broadcast_weights), ["text_key"]
        )
        log_weights = F.col("totals.n_joined") * F.zeroifnull("mean_log_weight")
        n_words = F.col("totals.n_words")
        log_likelihood = F.col("totals.as_unseen") + log_weights
        perplexity = F.exp(F.try_divide(-log_likelihood, n_words))
        scores = {
            "n_words": n_words,
            "log_likelihood": log_likelihood,
            "perplexity": perplexity,
        }
        columns = {name: F.col("row")[name] for name in docs.columns} | scores
        return joined.select(*(column.alias(name) for name, column in columns.items()))

    def _held_weights(self) -> _LogWeightLookup:
        """Collect the log-weights of up to ``MAX_HELD_COUNTS`` of the most frequent words."""
        counts = self.vocabulary.word_counts
        # Safe to collect: a corpus of N words has fewer than sqrt(2N) distinct counts.
        histogram = sorted(counts.groupBy("n").count().collect(), reverse=True)
        ranks = accumulate(n_distinct for _, n_distinct in histogram)
        tail_counts = (
            n for (n, _), rank in zip(histogram, ranks) if rank > MAX_HELD_COUNTS
        )
        top = counts.where(F.col("n") > next(tail_counts, 0)).toArrow()
        return _LogWeightLookup(
            pd.Index(top["word"].to_numpy()), np.log(top["n"].to_numpy() + 1)
        )

    def _totals(self, spark: SparkSession, held: Broadcast) -> Column:
        """Return each text's word count, number of words needing a join, and log-likelihood.

        Rare words missing from the broadcast lookup ``held`` need the join. Here they are scored
        as unseen.
        """
        vocabulary = self.vocabulary
        log_norms = np.zeros(len(vocabulary.counts))
        log_norms[:_N_FORMS] = np.log(vocabulary.counts + vocabulary.n_sharing - 1)[
            :_N_FORMS
        ]
        model_parts = vocabulary.common_keys, log_norms, self.network, self.state
        broadcast_model = spark.sparkContext.broadcast(model_parts)

        def score_batch(texts: pa.Array) -> pa.Array:
            common_keys, log_norms, network, state = broadcast_model.value
            keys = _word_keys(texts)
            ids, hashes = _encode_keys(keys.values, common_keys)
            scores = network.log_probabilities(
                state, Ragged(ids, keys.offsets), hashes
            ).values
            log_weights, needs_join = held.value.look_up(keys.values, hashes >= 0)
            totals = np.bincount(
                keys.owners, scores - log_norms[ids] + log_weights, len(keys)
            )
            n_joined = np.diff(prefix_sums(needs_join)[keys.offsets])
            fields = [keys.lengths, n_joined, totals.astype(np.float64)]
            return pa.StructArray.from_arrays(
                fields, ["n_words", "n_joined", "as_unseen"]
            )

        return_type = "n_words long, n_joined long, as_unseen double"
        return make_arrow_udf(spark, score_batch, return_type)(utf8("text"))

    def _mean_log_weights(self, docs: DataFrame, held: Broadcast) -> DataFrame:
        """Average the log-weights of the rare words missing from ``held``, per distinct text.

        Unlike a sum, the mean is unaffected by duplicate texts.
        """
        common_keys = self.vocabulary.common_keys

        def find_keys_to_join(texts: pa.Array) -> pa.Array:
            keys = _word_keys(texts)
            is_rare = ~pc.is_in(keys.values, common_keys).to_numpy(zero_copy_only=False)
            _, needs_join = held.value.look_up(keys.values, is_rare)
            return Ragged(
                keys.values[needs_join], prefix_sums(needs_join)[keys.offsets]
            ).to_lists()

        words = make_arrow_udf(docs.sparkSession, find_keys_to_join, "array<long>")(
            utf8("text")
        )
        return (
            docs.select(_text_key(), words.alias("words"))
            .select("text_key", F.explode("words").alias("word"))
            .join(self.vocabulary.word_counts, "word", "left")
            .groupBy("text_key")
            .agg(F.avg(F.log(F.zeroifnull("n") + 1)).alias("mean_log_weight"))
        )


def fit_masked_model(
    docs: DataFrame,
    vocabulary_size: int = 4096,
    shape: NetworkShape = NetworkShape(),
    epochs: int = 1,
    mixings: int = 4,
    shard_words: int = 1_000_000,
) -> MaskedModel:
    """Build the vocabulary and train on all texts for ``epochs`` epochs.

    Each epoch splits the corpus randomly into ``mixings`` rounds. A round trains in parallel on
    shards of about ``shard_words`` words and then averages their parameters. Rows are not
    deduplicated. A corpus with no words gives a model that is uniform over forms. The top
    ``vocabulary_size`` words get their own network output; counts are kept for all words.
    """
    texts = docs.select("doc_id", utf8("text").alias("text"))
    vocabulary = count_vocabulary(texts, vocabulary_size)
    network = WindowNetwork(vocabulary.counts, shape)
    common_keys = vocabulary.common_keys
    n_shards = math.ceil(vocabulary.counts.sum() / mixings / shard_words)

    def train_shard(state: np.ndarray, shard: pa.Table) -> int:
        words, hashes = _encode_texts(shard.sort_by("draw")["text"], common_keys)
        network.train(state, words, hashes)
        return len(words.values)

    state = network.initial_state()
    for epoch in range(epochs):
        hashed = texts.select(
            "text", F.xxhash64(F.lit(epoch), "doc_id", "text").alias("draw")
        )
        sharded = hashed.withColumn("shard", hash_shard(n_shards, "draw"))
        for round_index in range(mixings):
            shards = sharded.where(F.pmod("draw", F.lit(mixings)) == round_index)
            state = train_and_average(shards, n_shards, state, train_shard)
    return MaskedModel(vocabulary, network, state)


def count_vocabulary(docs: DataFrame, size: int) -> Vocabulary:
    """Count all words and assign ids to the top ``size``, breaking ties by ascending hash."""
    prepare_workers(docs.sparkSession)
    partial_counts = docs.select(utf8("text").alias("text")).mapInArrow(
        _preaggregate_word_counts, "word long, n long"
    )
    totals = store(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    common = totals.orderBy(F.desc("n"), "word").limit(size).toArrow()
    keys = common["word"].combine_chunks()
    common_counts = common["n"].to_numpy()

    counts, n_sharing = np.ones((2, _N_FORMS), np.int64)
    by_form = totals.groupBy(F.pmod("word", F.lit(_N_FORMS))).agg(
        F.sum("n"), F.count("*")
    )
    for form, n_words, n_distinct in by_form.collect():
        is_common = keys.to_numpy() % _N_FORMS == form
        counts[form] += n_words - common_counts[is_common].sum()
        n_sharing[form] += n_distinct - is_common.sum()
    counts = np.append(counts, common_counts)
    n_sharing = np.append(n_sharing, [1] * len(keys))
    return Vocabulary(keys, counts, n_sharing, totals)


def _text_key() -> Column:
    return F.xxhash64(utf8("text")).alias("text_key")


def _encode_texts(
    texts: pa.Array | pa.ChunkedArray, common_keys: pa.Array
) -> tuple[Ragged, np.ndarray]:
    """Return each word's token id and hash (-1 for common words). Requires at least one text."""
    values, hashes, lengths = [], [], []
    for start in range(0, len(texts), _TEXTS_PER_LOOKUP):
        keys = _word_keys(texts[start : start + _TEXTS_PER_LOOKUP])
        ids, rare_hashes = _encode_keys(keys.values, common_keys)
        values.append(ids)
        hashes.append(rare_hashes)
        lengths.append(keys.lengths)
    offsets = prefix_sums(np.concatenate(lengths))
    return Ragged(np.concatenate(values), offsets), np.concatenate(hashes)


def _encode_keys(
    keys: np.ndarray, common_keys: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ranks = pc.index_in(keys, common_keys).fill_null(-1).to_numpy()
    ids = np.where(ranks < 0, keys % _N_FORMS, ranks + _N_FORMS)
    return ids, np.where(ranks < 0, np.abs(keys // _N_FORMS), -1)


def _word_keys(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Return a signed 64-bit hash of each word, with its form encoded in the lowest bits."""
    words = find_words(texts)
    classes = (
        _BYTE_CLASSES[words.data[words.starts]] * _N_KINDS
        + _BYTE_CLASSES[words.data[words.ends - 1]]
    )
    length_buckets = np.minimum(
        (words.ends - words.starts - 1) // 2, _N_LENGTHS - 1
    ).view(np.uint64)
    keys = words.hashes().values * _N_FORMS + classes * _N_LENGTHS + length_buckets
    return Ragged(keys.view(np.int64), words.offsets)


def _preaggregate_word_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts before the shuffle, a few million words at a time."""
    keys = (_word_keys(batch["text"]).values for batch in batches)
    for first_chunk in keys:
        buffer = [first_chunk]
        while (
            sum(map(len, buffer)) < _WORDS_PER_COUNT_BATCH
            and (chunk := next(keys, None)) is not None
        ):
            buffer.append(chunk)
        words, counts = np.unique(np.concatenate(buffer), return_counts=True)
        yield pa.record_batch({"word": words, "n": counts})
