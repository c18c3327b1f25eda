"""SparkSession creation and utilities."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A task that sorts or groups readings needs about 30 times their Parquet size in memory.
MAX_SPLIT_BYTES = 8 * 2**20
MAX_TASK_ROWS = 1_000_000

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session that defaults to UTC. Master and resources are left to ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Recording the Python call site of every column expression doubles planning time.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str], override: bool = False
) -> Iterator[None]:
    """Temporarily apply ``settings``. Values already set take precedence unless ``override``."""
    original_values = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if override or original_values[key] is None]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if original_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_values[key])


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the input split size to ``MAX_SPLIT_BYTES`` for jobs run within the context."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    exceeds_limit = parse_bytes(spark.conf.get(_SPLIT_SETTING)) > MAX_SPLIT_BYTES
    settings = {_SPLIT_SETTING: str(MAX_SPLIT_BYTES)} if exceeds_limit else {}
    return temporary_settings(spark, settings, override=True)


@contextmanager
def bounded_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily size input splits and shuffle partitions to group ``n_rows`` in small tasks.

    Adaptive query execution only coalesces shuffle partitions, based on their compressed size.
    When needed, this increases the partition count and disables coalescing.
    """
    n_tasks = math.ceil(n_rows / MAX_TASK_ROWS)
    settings = {}
    if n_tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        settings["spark.sql.shuffle.partitions"] = str(n_tasks)
    if n_tasks > spark.sparkContext.defaultParallelism:
        settings["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
    with limit_split_size(spark), temporary_settings(spark, settings, override=True):
        yield


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It is very large if unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
