"""Shared Spark helpers for the corpus operators: Arrow UDFs, materialization and sharding."""

from collections.abc import Callable
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import rackgauge
from rackgauge.session import temporary_settings
from rackgauge.sources.scratch import repartition_per_core, materialize

# Kernels need up to a hundred bytes of working memory for each byte of text in a batch.
BATCH_BYTES = 2 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_BLOOM_FILTER_WORDS = 2**20

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size for Python workers, unless the session already sets a limit.

    In local mode, also ship this package to the workers, as ``--py-files`` does on a cluster.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local" and sc not in _prepared_contexts:
        sc.addFile(str(Path(rackgauge.__file__).parent), recursive=True)
        _prepared_contexts.add(sc)


def make_arrow_udf(
    spark: SparkSession, kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that runs ``kernel`` on batches of Arrow arrays."""
    prepare_workers(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        return kernel(*columns)

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for every reference.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared folder, read them back, and clean up upstream shuffle files."""
    with temporary_settings(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize(rows, purpose)


def summary(rows: DataFrame, purpose: str) -> DataFrame:
    """Repartition a narrow DataFrame and ``store`` it in a small number of files.

    Spark can split skewed keys in a join with the stored result, but not in one with an aggregate.
    """
    return store(repartition_per_core(rows), purpose)


def utf8(text: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def shard_count(rows: DataFrame, row_size: Column, shard_size: int) -> int:
    """Return how many shards of ``shard_size`` the total ``row_size`` requires, at least one."""
    total = rows.agg(F.sum(row_size)).first()[0] or 1
    return -(-total // shard_size)


def hash_shard(n_shards: int | Column, *keys: str | Column) -> Column:
    """Hash the keys to a deterministic shard id in ``[0, n_shards)``."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_shards))


def bloom_prefilter(rows: DataFrame, build_side: DataFrame, key: str) -> DataFrame:
    """Filter to rows whose ``key`` may be in ``build_side``, without shuffling ``rows``.

    Broadcasts a fixed-size Bloom filter, so the false positive rate grows with the number of keys.
    """
    word_index = hash_shard(_BLOOM_FILTER_WORDS, key)
    bit_mask = F.expr(f"shiftleft(1L, pmod(hash({key}), 64))")
    bloom_filter = build_side.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    might_contain = (word_index == F.col("word")) & (
        bit_mask.bitwiseAND(F.col("bits")) != 0
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "semi")
