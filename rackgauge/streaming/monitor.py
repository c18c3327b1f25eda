"""Consumer lag monitoring for streaming jobs."""

import json
import logging
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import cache
from typing import Any
from urllib.parse import unquote

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rackgauge import schemas
from rackgauge.session import create_local_df
from rackgauge.sources.table import MaintainedTable
from rackgauge.streaming.runner import Stream, await_all, job_name

BATCH_RECORD_SCHEMA = (
    "zone string, batch_id bigint, started_at timestamp, duration_ms bigint, "
    "n_messages bigint, messages_read bigint, backlog bigint, backlog_growing boolean, "
    "input_per_second double, processed_per_second double, "
    "state_rows bigint, state_bytes bigint, n_dropped_late bigint"
)

logger = logging.getLogger(__name__)


class LagMonitor:
    """Records metrics per job and batch in ``table``, and warns when a job's backlog grows.

    ``backlog`` is the number of messages still unread after the batch. Kafka reports it with each
    batch. For a folder topic it is computed when the batch is recorded, so call ``record`` often.
    """

    def __init__(self, stream: Stream) -> None:
        lake = stream.lake
        self.table = MaintainedTable(
            lake.spark, lake.path("monitoring/batches"), BATCH_RECORD_SCHEMA
        )
        self._topic = stream.topic
        self._latest = self._latest_stored()
        self._counted_files: set[str] = set()
        self._n_counted = 0
        self.table.create()

    def watch(self, *queries: StreamingQuery, poll_seconds: float = 10.0) -> None:
        """Wait for the queries with ``await_all``, recording batch metrics on each poll."""
        await_all(
            *queries, poll_seconds=poll_seconds, on_poll=lambda: self.record(queries)
        )

    def record(self, queries: Iterable[StreamingQuery]) -> None:
        """Write metrics for the batches completed since the last call."""
        reports = [
            json.loads(progress.json)
            for query in queries
            for progress in query.recentProgress
        ]
        get_topic_size = cache(self._folder_size)
        records = []
        for progress in reports:
            job = job_name(progress["name"])
            previous = self._latest.get(job, {})
            was_idle = "addBatch" not in progress["durationMs"]
            if was_idle or progress["batchId"] <= previous.get("batch_id", -1):
                continue
            messages_read = previous.get("messages_read", 0) + progress["numInputRows"]
            backlog = offset_backlog(progress["sources"][0])
            if backlog is None:
                backlog = get_topic_size() - messages_read
            is_growing = backlog > previous.get("backlog", backlog)
            if is_growing:
                logger.warning("The backlog of %s has grown to %d", job, backlog)
            lag_metrics = {
                "messages_read": messages_read,
                "backlog": backlog,
                "backlog_growing": is_growing,
            }
            records.append(_parse_progress(progress) | lag_metrics)
            self._latest[job] = records[-1]
        if records:
            self.table.append(
                create_local_df(
                    self.table.spark, records, BATCH_RECORD_SCHEMA
                ).coalesce(1)
            )

    def _folder_size(self) -> int:
        """Return the folder topic's cumulative message count, reading each file only once."""
        if new_files := set(self._topic.read().inputFiles()) - self._counted_files:
            reader = self.table.spark.read.schema(schemas.MESSAGE_SCHEMA)
            self._n_counted += reader.parquet(*map(unquote, new_files)).count()
            self._counted_files |= new_files
        return self._n_counted

    def _latest_stored(self) -> dict[str, dict[str, Any]]:
        """Load the latest record for each job so that counts resume after a restart."""
        if not self.table.exists():
            return {}
        latest_record = F.max(F.struct("batch_id", "messages_read", "backlog"))
        latest_per_job = self.table.read().groupBy("zone").agg(latest_record)
        return {job: record.asDict() for job, record in latest_per_job.collect()}


def offset_backlog(source_progress: Mapping[str, Any]) -> int | None:
    """Return a source's total offset lag, or None if it reports no per-partition offsets."""
    latest_offsets = source_progress.get("latestOffset")
    end_offsets = source_progress.get("endOffset") or {}
    if not latest_offsets or not all(
        isinstance(partitions, dict) for partitions in latest_offsets.values()
    ):
        return None
    return sum(
        offset - end_offsets.get(topic, {}).get(partition, 0)
        for topic, partitions in latest_offsets.items()
        for partition, offset in partitions.items()
    )


def _parse_progress(progress: Mapping[str, Any]) -> dict[str, Any]:
    def sum_state_metric(metric: str) -> int:
        return sum(operator[metric] for operator in progress["stateOperators"])

    return {
        "zone": job_name(progress["name"]),
        "batch_id": progress["batchId"],
        "started_at": datetime.fromisoformat(progress["timestamp"]),
        "duration_ms": progress["batchDuration"],
        "n_messages": progress["numInputRows"],
        "input_per_second": progress.get("inputRowsPerSecond", 0.0),
        "processed_per_second": progress.get("processedRowsPerSecond", 0.0),
        "state_rows": sum_state_metric("numRowsTotal"),
        "state_bytes": sum_state_metric("memoryUsedBytes"),
        "n_dropped_late": sum_state_metric("numRowsDroppedByWatermark"),
    }
