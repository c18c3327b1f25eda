"""Join helpers shared across operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackgauge.session import estimated_bytes
from rackgauge.sources.scratch import materialize

MAX_BROADCAST_RULES = 10_000
# The byte limit applies to Parquet size, which on its own is a poor estimate of in-memory size.
MAX_BROADCAST_BYTES = 16 * 2**20
MAX_BROADCAST_ROWS = 1_000_000

# Size each salt bucket of a hot key to a fraction of a task, as several can hash to the same task.
_TASK_FRACTION_PER_SALT = 0.25
_SAMPLE_FRACTION = 0.01


def join_rules(
    readings: DataFrame, rules: DataFrame, on: Sequence[str] = ("sensor",)
) -> DataFrame:
    """Left join a rules table that has one row per join key ``on``. Unmatched keys get nulls.

    Readings are heavily skewed towards a few sensor types, making them a poor shuffle key. The
    rules are counted so that a small table is broadcast even when Spark has no size estimate.
    """
    if rules.limit(MAX_BROADCAST_RULES + 1).count() <= MAX_BROADCAST_RULES:
        rules = F.broadcast(rules)
    return readings.join(rules, list(on), "left")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the left key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def look_up(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a lookup table that has one row per join key. Unmatched keys get nulls.

    The table is materialized, measured and broadcast if it is small. Otherwise hot keys are
    salted, because adaptive query execution detects skew by byte size and misses large numbers of
    duplicates, which compress very well. Key frequencies are estimated from a sample of ``rows``.
    """
    keys, lookup = list(keys), materialize(table, "lookup")
    if (
        estimated_bytes(lookup) <= MAX_BROADCAST_BYTES
        and lookup.count() <= MAX_BROADCAST_ROWS
    ):
        return rows.join(F.broadcast(lookup), keys, "left")

    key_counts = rows.sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    hot_keys = F.broadcast(_hot_keys(key_counts))
    n_salts = F.coalesce("n_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, keys, "left").withColumn("salt", salt).drop("n_salts")

    # Salt by partition ID, since duplicate rows differ only in their input split.
    salted_rows = add_salt(rows, F.spark_partition_id() % n_salts)
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_rows.join(replicated_lookup, [*keys, "salt"], "left").drop("salt")


def mark_matches(rows: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean ``flag_column`` marking rows that match a row of ``keys`` on all its columns."""
    matches = keys.distinct().withColumn(flag_column, F.lit(True))
    return look_up(rows, matches, keys.columns).fillna({flag_column: False})


def _hot_keys(counts: DataFrame) -> DataFrame:
    """Return the keys that need salting, at most a few per task, with their ``n_salts``."""
    n_tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = F.col("count") / counts.agg(F.sum("count")).scalar()
    salts = counts.withColumn(
        "n_salts", F.ceil(fraction * n_tasks / _TASK_FRACTION_PER_SALT)
    )
    return materialize(salts.filter(F.col("n_salts") > 1).drop("count"), "hot-keys")
