"""Shared configuration and query lifecycle helpers for streaming jobs."""

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rackgauge.catalog import DEFAULT_CATALOG, Rules
from rackgauge.functions import clock
from rackgauge.operators.cleaning import enrich
from rackgauge.operators.messages import filter_valid, parse_readings
from rackgauge.operators.windows import ALLOWED_LATENESS, WINDOW_SIZE
from rackgauge.session import temporary_settings
from rackgauge.sources.checkpoints import Checkpoint
from rackgauge.sources.lake import Lake
from rackgauge.sources.table import UNSORTED_WRITE_SETTINGS
from rackgauge.sources.topic import FolderTopic, KafkaTopic, Topic
from rackgauge.streaming.intake import TopicStagingArea

# Use RocksDB to keep state that scales with fleet size on executor disks instead of the heap.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Spark mistakes a partially written first offset file for another query's checkpoint and won't start.
_FAILED_START_RECOVERY_SETTINGS = {
    "spark.sql.streaming.verifyCheckpointDirectoryEmptyOnStart": "false"
}
# These jobs write each message independently, however late, so batching does not affect their output.
_ORDER_INDEPENDENT_JOBS = ("archive", "curated", "quarantine", "raw")


@dataclass(frozen=True)
class Stream:
    """The source topic, target lake and runtime settings for streaming jobs.

    Without an ``interval``, a job processes all available messages and stops. Otherwise it keeps
    running and triggers a batch at that interval, or back to back if the interval is zero.

    The watermark follows the maximum event time, so one producer whose clock runs far ahead makes
    all other readings late. ``max_clock_lead`` guards against this clock skew: readings timestamped
    more than this after their arrival still reach the raw and curated zones, but are excluded from
    windows and fault alerts.

    ``max_per_batch`` limits the number of messages per batch. Kafka delivers them in offset order;
    a folder topic is read through a ``TopicStagingArea`` so that the limit does not affect results.

    ``state_partitions`` is fixed permanently on a job's first run and defaults to the session's
    number of shuffle partitions.
    """

    topic: Topic
    lake: Lake
    catalog: Rules = DEFAULT_CATALOG
    window_size: timedelta = WINDOW_SIZE
    lateness: timedelta = ALLOWED_LATENESS
    max_per_batch: int | None = None
    interval: timedelta | None = None
    max_clock_lead: timedelta | None = None
    state_partitions: int | None = None

    def messages(self, job: str) -> DataFrame:
        """Stream the topic's unparsed messages. ``job`` must match the name passed to ``start``."""
        if staging_area := self._intake(job):
            return staging_area.stream()
        if isinstance(self.topic, KafkaTopic):
            return self.topic.stream(self.max_per_batch)
        return self.topic.stream()

    def readings(self, job: str, validate_by: DataFrame | None = None) -> DataFrame:
        """Parse the topic's messages and return the valid readings with anomaly flags.

        If a ``validate_by`` rule table is given, readings that belong in the quarantine are excluded.
        """
        return enrich(
            filter_valid(parse_readings(self.messages(job)), validate_by), self.catalog
        )

    def credible_readings(
        self, job: str, validate_by: DataFrame | None = None
    ) -> DataFrame:
        """Return the readings that may advance the watermark, applying ``max_clock_lead`` if set."""
        readings = self.readings(job, validate_by)
        if self.max_clock_lead is None:
            return readings
        max_timestamp = F.unix_millis("arrived_at") + clock.to_millis(
            self.max_clock_lead
        )
        return readings.filter(F.col("timestamp") <= max_timestamp)

    def start(
        self, name: str, writer: DataStreamWriter, large_state: bool = False
    ) -> StreamingQuery:
        """Start the named job, resuming from its checkpoint in this lake if one exists."""
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=clock.interval(self.interval))
        writer = writer.queryName(f"{name}@{self.lake.root}")
        spark = self.lake.spark
        defaults = {
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
            **UNSORTED_WRITE_SETTINGS,
            **(_LARGE_STATE_SETTINGS if large_state else {}),
        }
        n_partitions = self.state_partitions
        overrides = (
            {"spark.sql.shuffle.partitions": str(n_partitions)} if n_partitions else {}
        )
        with temporary_settings(spark, defaults), temporary_settings(
            spark, overrides, override=True
        ):
            query = self._resume(writer, self.lake.checkpoint(name))
        if self.interval is not None and (staging_area := self._intake(name)):
            staging_area.keep_filled(query, self.interval)
        return query

    def _resume(self, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
        if not Checkpoint(self.lake.spark, checkpoint).is_false_start():
            return writer.start(checkpointLocation=checkpoint)
        with temporary_settings(self.lake.spark, _FAILED_START_RECOVERY_SETTINGS):
            query = writer.start(checkpointLocation=checkpoint)
            # The query verifies its checkpoint on its own thread, after start() has returned.
            while query.isActive and query.status["message"].startswith("Initializing"):
                time.sleep(0.05)
        return query

    def _intake(self, job: str) -> TopicStagingArea | None:
        if not isinstance(self.topic, FolderTopic):
            return None
        ordered = job not in _ORDER_INDEPENDENT_JOBS
        staging_area = TopicStagingArea(
            self.topic, self.lake.checkpoint(job), self.max_per_batch, ordered
        )
        return staging_area if staging_area.is_needed() else None


def job_name(query_name: str) -> str:
    """Return the job name passed to ``Stream.start``, without the lake suffix."""
    return query_name.partition("@")[0]


@contextmanager
def running(*queries: StreamingQuery) -> Iterator[Sequence[StreamingQuery]]:
    """Stop the queries when the context exits, even on error."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def await_all(
    *queries: StreamingQuery,
    poll_seconds: float = 1.0,
    on_poll: Callable[[], None] | None = None,
) -> None:
    """Wait until all queries have finished. If one fails, stop the others and raise its error."""
    with running(*queries):
        while True:
            active = [query for query in queries if query.isActive]
            for query in queries:
                if error := query.exception():
                    raise error
            if on_poll:
                on_poll()
            if not active:
                return
            active[0].awaitTermination(poll_seconds)
