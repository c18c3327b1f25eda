"""Handle duplicate readings, which sender retries can produce in unbounded numbers.

Partitioning by rack or time can't spread duplicates out. Operators that sort therefore collapse them
into one weighted row before the shuffle, and expand that row again if they return every reading.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from rackgauge.schemas import DEDUP_KEYS, READING_FIELDS, SERIES_KEYS

_MIN_CHUNK = 1000


def count_duplicates(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Group readings by the deduplication keys and ``extra_keys``, counting rows as ``n_copies``."""
    return readings.groupBy(*DEDUP_KEYS, *extra_keys).agg(
        F.count("*").alias("n_copies")
    )


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Repeat each row ``n_copies`` times with a 1-based ``copy`` index, distributed across tasks."""
    # Chunk size grows with the square root of the count to keep both sequences below short.
    chunk_size = F.greatest(F.lit(_MIN_CHUNK), F.ceil(F.sqrt("n_copies")))
    chunks = df.withColumn(
        "first_copy", F.explode(F.sequence(F.lit(1), "n_copies", chunk_size))
    )
    last_copy = F.least(F.col("first_copy") + chunk_size - 1, F.col("n_copies"))
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("copy", F.explode(F.sequence("first_copy", last_copy)))
        .drop("first_copy", "n_copies")
    )


def deduplicate(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and add ``n_copies``. ``unit`` and ``anomaly`` come from the same row."""
    deduplicated = _group_by_dedup_key(readings).agg(
        F.max(F.struct("unit", "anomaly")).alias("kept"), F.count("*").alias("n_copies")
    )
    return deduplicated.select("*", "kept.*").select(*READING_FIELDS, "n_copies")


def find_new_readings(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the deduplicated ``incoming`` readings not in ``existing``, using a single shuffle."""
    existing_keys = existing.select(*DEDUP_KEYS, F.lit(True).alias("is_known"))
    non_key_cols = [name for name in incoming.columns if name not in DEDUP_KEYS]
    # max() prefers an existing row because is_known is null for incoming rows.
    max_row = F.max(F.struct("is_known", *non_key_cols)).alias("best")
    merged = _group_by_dedup_key(
        incoming.unionByName(existing_keys, allowMissingColumns=True)
    ).agg(max_row)
    return (
        merged.select("*", "best.*")
        .filter(F.isnull("is_known"))
        .select(*incoming.columns)
    )


def _group_by_dedup_key(readings: DataFrame) -> GroupedData:
    """Group readings by the deduplication keys.

    Spark uses sort-based aggregation for structs, which is fastest with a high-cardinality first key.
    """
    return readings.groupBy("timestamp", "value", *SERIES_KEYS)
