"""Build training batches that minimise padding for a given number of length buckets."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackgauge.llm.arrays import Ragged, prefix_sums, concat_ranges
from rackgauge.llm.runtime import make_arrow_udf, hash_shard, store, utf8
from rackgauge.llm.tokens import TextEncoder, unpack_ids
from rackgauge.operators.scans import Total, running_totals


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    eos_id: int,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 32768,
) -> DataFrame:
    """Encode documents into token sequences and assign each sequence to a batch slot.

    A document's token ids plus ``eos_id`` are split into sequences of ``max_length`` and a shorter
    remainder, so nothing is truncated and a null or empty text yields only ``eos_id``. Every input
    row is packed, even with a null or duplicate id. The result has one row per sequence:
    ``doc_id``, ``token_start`` (the offset in the document), ``n_tokens``, the columns added by
    ``assign_batches``, and the unpadded ``token_ids``.
    """
    if not 0 < max_length <= token_budget:
        raise ValueError("max_length must be positive and fit into token_budget")
    sequences = store(_encode_sequences(docs, encoder, eos_id, max_length), "sequences")
    batched = assign_batches(sequences, n_buckets, token_budget)
    token_ids = unpack_ids(docs.sparkSession, "packed_ids", encoder.dtype)
    return batched.withColumn("token_ids", token_ids).drop("packed_ids")


def assign_batches(
    sequences: DataFrame, n_buckets: int, token_budget: int
) -> DataFrame:
    """Add ``bucket``, ``padded_length``, ``batch_id`` and ``slot`` based on ``n_tokens``.

    A batch holds as many padded sequences from one bucket as fit into ``token_budget``; only a
    bucket's last batch may be partial. Batch ids are consecutive from 0. Sequences within a bucket
    are ordered by a hash of ``doc_id`` and ``token_start``, which shuffles the corpus independently
    of its partitioning. Raises ``ValueError`` if a length is outside 1 to ``token_budget``.
    """
    valid_length = F.when(F.col("n_tokens").between(1, token_budget), F.col("n_tokens"))
    histogram = dict(sequences.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} sequences don't have 1 to {token_budget} tokens"
        )
    boundaries = np.array(optimal_boundaries(histogram, n_buckets) or [1])
    bucket_sizes = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    batch_sizes = token_budget // boundaries
    batch_offsets = prefix_sums(-(-bucket_sizes // batch_sizes))

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return F.lit(values.tolist()).cast("array<long>")[F.col("bucket")]

    exceeded_bounds = F.filter(
        F.lit(boundaries.tolist()), lambda bound: bound < F.col("n_tokens")
    )
    keyed = sequences.select(
        F.size(exceeded_bounds).alias("bucket"),
        hash_shard(2**40, "doc_id", "token_start", "n_tokens").alias("draw"),
        F.struct("*").alias("sequence"),
    )
    n_partitions = int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    totals = {"count": Total(F.sum, F.lit(1))}
    ranked = running_totals(
        keyed, ["bucket"], ["draw", "sequence"], 2**40 / n_partitions, totals
    )
    rank = F.col("count") - 1
    batch_size = lookup_by_bucket(batch_sizes)
    batch_cols = {
        "bucket": F.col("bucket"),
        "padded_length": lookup_by_bucket(boundaries),
        "batch_id": lookup_by_bucket(batch_offsets)
        + F.call_function("div", rank, batch_size),
        "slot": rank % batch_size,
    }
    input_cols = {name: F.col("sequence")[name] for name in sequences.columns}
    return ranked.select(
        *(col.alias(name) for name, col in (input_cols | batch_cols).items())
    )


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` ascending bucket upper bounds that minimise total padding.

    Uses dynamic programming: ``cost[k, j]`` is the minimum padded token count when ``k`` buckets
    cover the ``j`` shortest lengths, and ``split[k, j]`` is the optimal start of the last bucket.
    """
    if n_buckets < 1:
        raise ValueError("n_buckets must be at least 1")
    lengths = sorted(histogram)
    cumulative_counts = prefix_sums(
        np.array([histogram[length] for length in lengths], np.int64)
    )
    n_buckets = min(n_buckets, len(lengths))
    cost = np.full((n_buckets + 1, len(lengths) + 1), 2**62)
    cost[0, 0] = 0
    split = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        split_costs = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        cost[1:, end], split[1:, end] = split_costs.min(axis=1), split_costs.argmin(
            axis=1
        )
    boundaries, end = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = split[bucket, end]
    return boundaries[::-1]


def build_padded_batches(packed: DataFrame, pad_id: int) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into one row per batch, in ``slot`` order.

    The columns are ``batch_id``, ``padded_length``, ``doc_ids``, ``lengths`` and ``input_ids``,
    whose sequences are padded to equal length.
    """
    n_pads = (F.col("padded_length") - F.col("n_tokens")).cast("int")
    padded_ids = F.concat("token_ids", F.array_repeat(F.lit(pad_id), n_pads))
    sequence = F.struct("slot", "doc_id", "n_tokens", padded_ids.alias("ids"))
    batches = packed.groupBy("batch_id", "padded_length")
    return batches.agg(F.sort_array(F.collect_list(sequence)).alias("members")).select(
        "batch_id",
        "padded_length",
        F.col("members.doc_id").alias("doc_ids"),
        F.col("members.n_tokens").alias("lengths"),
        F.col("members.ids").alias("input_ids"),
    )


def _encode_sequences(
    docs: DataFrame, encoder: TextEncoder, eos_id: int, max_length: int
) -> DataFrame:
    """Return sequences with binary-packed token ids, which halves storage and shuffle size."""
    spark = docs.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode(texts: pa.Array) -> pa.Array:
        ids = broadcast_encoder.value.encode_documents(texts, eos_id)
        n_sequences = -(-ids.lengths // max_length)
        starts = (
            np.repeat(ids.offsets[:-1], n_sequences)
            + concat_ranges(0, n_sequences) * max_length
        )
        packed = Ragged(ids.values, np.append(starts, ids.offsets[-1])).to_binary()
        return pa.ListArray.from_arrays(
            pa.array(prefix_sums(n_sequences), pa.int32()), packed
        )

    encoded = make_arrow_udf(spark, encode, "array<binary>")(utf8("text"))
    bytes_per_token = np.dtype(encoder.dtype).itemsize
    return (
        docs.select("doc_id", encoded.alias("sequences"))
        .select("doc_id", F.posexplode("sequences").alias("number", "packed_ids"))
        .select(
            "doc_id",
            (F.col("number").cast("long") * max_length).alias("token_start"),
            (F.length("packed_ids") / bytes_per_token).cast("long").alias("n_tokens"),
            "packed_ids",
        )
    )
