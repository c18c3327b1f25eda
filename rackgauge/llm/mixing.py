"""Data-parallel training with iterative parameter mixing (McDonald, Hall and Mann)."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackgauge.llm.runtime import prepare_workers, store
from rackgauge.sources.scratch import temporary_scratch

# Trains on one shard, updating a copy of the state in place, and returns the number of examples.
Trainer = Callable[[np.ndarray, pa.Table], int]

_FAN_IN = 8
_TRAINED_STATE_SCHEMA = "shard long, n_examples long, state binary"


def train_and_average(
    df: DataFrame, n_shards: int, state: np.ndarray, train: Trainer
) -> np.ndarray:
    """Train ``state`` on each ``shard`` and average the results, weighted by example count.

    The state is a float32 vector. Averaging uses tree aggregation, so each task receives only a few
    states regardless of the shard count, and the driver receives just one. Scratch files are
    deleted afterwards, so a full training run needs no more disk space than a single step.
    """
    spark = df.sparkSession
    prepare_workers(spark)
    broadcast_state = spark.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        local_state = broadcast_state.value.copy()
        return _as_row(
            shard["shard"][0].as_py(), train(local_state, shard), local_state
        )

    def merge_states(group: pa.Table) -> pa.Table:
        return _as_row(
            group["parent"][0].as_py(), *_average_states(group, broadcast_state.value)
        )

    trained_states = df.groupBy("shard").applyInArrow(
        train_shard, _TRAINED_STATE_SCHEMA
    )
    while n_shards > 1:
        n_shards = -(-n_shards // _FAN_IN)
        grouped = trained_states.withColumn(
            "parent", F.col("shard") % n_shards
        ).groupBy("parent")
        trained_states = grouped.applyInArrow(merge_states, _TRAINED_STATE_SCHEMA)
    with temporary_scratch(spark):
        _, averaged_state = _average_states(
            store(trained_states, "mixed-state").toArrow(), state
        )
    broadcast_state.destroy()
    return averaged_state


def _as_row(shard_id: int, n_examples: int, state: np.ndarray) -> pa.Table:
    return pa.table(
        {"shard": [shard_id], "n_examples": [n_examples], "state": [state.tobytes()]}
    )


def _average_states(
    trained_states: pa.Table, initial_state: np.ndarray
) -> tuple[int, np.ndarray]:
    n_examples = 0
    total = np.zeros(len(initial_state))
    for row in trained_states.sort_by("shard").to_pylist():
        n_examples += row["n_examples"]
        total += np.frombuffer(row["state"], np.float32) * np.float64(row["n_examples"])
    return n_examples, (
        (total / n_examples).astype(np.float32) if n_examples else initial_state
    )
