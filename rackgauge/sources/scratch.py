"""Working space on the storage that the cluster shares, named by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rackgauge.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_process_scratch_dirs: list[str] = []
_allocated_dirs = ContextVar("handed_out", default=_process_scratch_dirs)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Allocate a unique scratch path that all executors can access."""
    scratch_dir = (
        f"{_shared_folder(spark).rstrip('/')}/rackgauge/{prefix}-{uuid4().hex}"
    )
    _allocated_dirs.get().append(scratch_dir)
    return scratch_dir


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch directory and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so later joins broadcast the result if and only if it is small.
    """
    spark = df.sparkSession
    scratch_dir = scratch_folder(spark, prefix)
    df.write.parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def repartition_per_core(df: DataFrame) -> DataFrame:
    """Repartition round-robin into one partition per core.

    Intended for aggregates, which would otherwise write one small file per shuffle partition.
    The input must be bit-for-bit deterministic across task retries; floating-point sums are not.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def release_scratch(spark: SparkSession) -> None:
    """Delete the allocated scratch directories. Call only once their data is no longer needed."""
    scratch_dirs = _allocated_dirs.get()
    while scratch_dirs:
        scratch_dir = scratch_dirs.pop()
        FileSystem(spark, scratch_dir).remove(scratch_dir)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread allocated inside the block."""
    token = _allocated_dirs.set([])
    try:
        yield
    finally:
        release_scratch(spark)
        _allocated_dirs.reset(token)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="rackgauge-")).as_uri())
    return sc.getCheckpointDir()
