"""Read and write a corpus as flat files of token ids that a training job can memory-map.

A folder holds three little-endian files for each shard of consecutive documents:

- ``NAME.tokens``: the ids as unsigned integers, 16 bits wide if the vocabulary allows, else 32;
- ``NAME.offsets``: unsigned 64-bit token offsets, one per document plus a final end offset;
- ``NAME.doc_ids``: the signed 64-bit id of each document.

The Parquet table ``index`` lists the shards. A shard's ``token_base`` and ``doc_base`` are prefix
sums over the preceding shards, so write tasks run independently. Each task attempt uses a unique
file name, and files from failed attempts are left out of the index.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackgauge.llm.arrays import Ragged, run_start_mask
from rackgauge.llm.runtime import BATCH_BYTES, prepare_workers, utf8
from rackgauge.llm.tokens import TextEncoder
from rackgauge.sources.filesystem import FileSystem

_SHARD_SCHEMA = "shard long, name string, dtype string, n_docs long, n_without_id long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, packed_ids binary"


def write_token_files(
    docs: DataFrame, folder: str, encoder: TextEncoder, end_id: int
) -> None:
    """Tokenize each text, append ``end_id`` and write the documents sorted by ``doc_id``.

    Null ids sort first. Rows with duplicate ids are all written, sorted by text, and a null or
    empty text is encoded as just ``end_id``. ``folder`` must not already contain a corpus. At most
    one shard is written per shuffle partition.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    location = FileSystem(spark, folder).qualified(folder)
    write_partition = partial(
        _write_shard, location, spark.sparkContext.broadcast(encoder), end_id
    )
    shards = (
        docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
        .repartitionByRange("doc_id", F.when(F.isnull("doc_id"), F.xxhash64("text")))
        .sortWithinPartitions(
            "doc_id", F.when(F.isnull("doc_id"), F.xxhash64("text")), "text"
        )
        .mapInArrow(write_partition, _SHARD_SCHEMA)
    )
    running_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    base_offsets = {
        "doc_base": F.sum("n_docs").over(running_window) - F.col("n_docs"),
        "token_base": F.sum("n_tokens").over(running_window) - F.col("n_tokens"),
    }
    shards.withColumns(base_offsets).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``packed_ids``.

    Token ids are returned as little-endian unsigned 32-bit integers, regardless of stored width.
    """
    prepare_workers(spark)
    index = spark.read.parquet(f"{folder}/index")
    read_partition = partial(_read_shards, FileSystem(spark, folder).qualified(folder))
    return index.repartition(max(index.count(), 1)).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a URI, mapping Hadoop's ``s3a://`` to ``s3://``."""
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _write_shard(
    location: str, encoder: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    filesystem, folder = _resolve_filesystem(location)
    filesystem.create_dir(folder)
    partition_id = TaskContext.get().partitionId()
    name = f"shard-{partition_id:06d}-{uuid4().hex}"
    n_docs = n_without_id = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{folder}/{name}.tokens") as token_file,
        filesystem.open_output_stream(f"{folder}/{name}.offsets") as offset_file,
        filesystem.open_output_stream(f"{folder}/{name}.doc_ids") as id_file,
    ):
        offset_file.write(bytes(8))
        for batch in chain([first_batch], batches):
            ids = encoder.value.encode_documents(batch["text"], end_id)
            token_file.write(ids.values.tobytes())
            offset_file.write((n_tokens + ids.offsets[1:]).astype("<u8").tobytes())
            id_file.write(
                batch["doc_id"].fill_null(0).to_numpy().astype("<i8").tobytes()
            )
            n_docs += len(ids)
            n_without_id += batch["doc_id"].null_count
            n_tokens += len(ids.values)
    counts = {"n_docs": n_docs, "n_without_id": n_without_id, "n_tokens": n_tokens}
    shard = {
        "shard": partition_id,
        "name": name,
        "dtype": encoder.value.dtype,
        **counts,
    }
    yield pa.RecordBatch.from_pylist([shard])


def _read_shards(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _resolve_filesystem(location)
    # Only locally mounted files can be memory-mapped. Other filesystems use range reads.
    open_file = (
        pa.memory_map if filesystem.type_name == "local" else filesystem.open_input_file
    )
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        stem = f"{folder}/{shard['name']}"
        itemsize = np.dtype(shard["dtype"]).itemsize
        with (
            open_file(f"{stem}.tokens") as token_file,
            open_file(f"{stem}.offsets") as offset_file,
            open_file(f"{stem}.doc_ids") as id_file,
        ):
            offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
            doc_ids = np.frombuffer(id_file.read_buffer(), "<i8")
            batch_starts = np.flatnonzero(
                run_start_mask(offsets[:-1] * itemsize // BATCH_BYTES)
            )
            for start, end in pairwise([*batch_starts, len(doc_ids)]):
                bounds = offsets[start : end + 1] - offsets[start]
                values = np.frombuffer(
                    token_file.read_buffer(bounds[-1] * itemsize), shard["dtype"]
                )
                ids = Ragged(values, bounds).astype("<u4")
                null_mask = np.arange(start, end) < shard["n_without_id"]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids[start:end], mask=null_mask),
                        "start": shard["token_base"] + offsets[start:end],
                        "n_tokens": ids.lengths,
                        "packed_ids": ids.to_binary(),
                    }
                )
