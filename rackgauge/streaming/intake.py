"""Batch size limits for folder topics, independent of file size and row order.

A file stream reads whole files, so by itself it cannot enforce a row limit or avoid closing windows
that still have readings in later files. A rate-limited job therefore reads a staged copy of its
backlog, sorted by event time and split into small segments. No batch can then advance the watermark
past unread readings in the same backlog, so the output matches that of a single unlimited batch.
Jobs without windows only need the segments and skip the sort.
"""

import json
import logging
import re
import time
from collections import defaultdict
from datetime import timedelta
from threading import Lock, Thread
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rackgauge import schemas
from rackgauge.functions.payloads import peek_timestamp
from rackgauge.sources.checkpoints import Checkpoint, plain_path
from rackgauge.sources.filesystem import FileSystem
from rackgauge.sources.topic import FolderTopic

_MANIFEST = "_backlog.json"
_MIN_PAUSE_SECONDS = 1.0

logger = logging.getLogger(__name__)

# When a job restarts, the refill thread from its previous run may still be active.
_refill_locks: dict[str, Lock] = defaultdict(Lock)


class _Backlog(NamedTuple):
    """Manifest of the topic ``files`` staged together and the ``segments`` written from them."""

    files: list[str]
    segments: list[str]
    segment_size: int
    last_modified: int


class TopicStagingArea:
    """A per-job staged copy of a topic, stored in the job's ``checkpoint`` directory.

    Only files the job has not read directly from the topic are staged, so a batch size limit can be
    added on any restart. The job must then keep using the staging area, even without a limit.
    """

    def __init__(
        self,
        topic: FolderTopic,
        checkpoint: str,
        max_per_batch: int | None,
        ordered: bool = True,
    ) -> None:
        if max_per_batch is not None and max_per_batch < 1:
            raise ValueError("max_per_batch must be at least 1")
        self._topic = topic
        self._cap = max_per_batch
        self._ordered = ordered
        self._folder = f"{checkpoint}/intake"
        self._fs = FileSystem(topic.spark, checkpoint)
        self._progress = Checkpoint(topic.spark, checkpoint)
        self._loaded: dict[str, _Backlog] = {}
        self._segment_size = topic.segment_size
        if max_per_batch is not None:
            rows_per_core = max(
                max_per_batch // topic.spark.sparkContext.defaultParallelism, 1
            )
            self._segment_size = min(rows_per_core, topic.segment_size)

    def is_needed(self) -> bool:
        return self._cap is not None or self._fs.exists(self._folder)

    def stream(self) -> DataFrame:
        """Stage new files and stream as many segments per batch as the size limit allows."""
        self.refill()
        reader = self._topic.spark.readStream.schema(schemas.MESSAGE_SCHEMA)
        if self._cap is not None:
            consumed = {
                path.rpartition("/")[2] for path in self._progress.files_taken()
            }
            pending_sizes = (
                b.segment_size
                for b in self._backlogs()
                if not consumed.issuperset(b.segments)
            )
            max_segment_size = max([self._segment_size, *pending_sizes])
            if max_segment_size > self._cap:
                raise ValueError(
                    f"An unfinished run left segments of {max_segment_size} messages; "
                    f"finish it with a cap of at least that, not {self._cap}"
                )
            reader = reader.option("maxFilesPerTrigger", self._cap // max_segment_size)
        return reader.option("recursiveFileLookup", "true").parquet(self._folder)

    def refill(self) -> None:
        """Atomically stage the topic's new files as a single backlog."""
        with _refill_locks[self._folder]:
            self._fs.make_folder(self._folder)
            seen_paths = set(self._progress.files_taken()).union(
                *(b.files for b in self._backlogs())
            )
            topic_urls = self._topic.read().inputFiles() if self._topic.exists() else []
            if new_urls := [
                url for url in topic_urls if plain_path(url) not in seen_paths
            ]:
                self._add_backlog(new_urls)

    def keep_filled(self, query: StreamingQuery, interval: timedelta) -> None:
        """Periodically stage new files in a background thread while the query is active."""

        def refill_while_active() -> None:
            while query.isActive:
                try:
                    self.refill()
                except Exception:
                    logger.exception(
                        "Could not take in %s; trying again", self._topic.path
                    )
                time.sleep(max(interval.total_seconds(), _MIN_PAUSE_SECONDS))

        Thread(target=refill_while_active, daemon=True).start()

    def _backlogs(self) -> list[_Backlog]:
        for name in self._fs.children(self._folder):
            if name.startswith("backlog-") and name not in self._loaded:
                manifest = self._fs.read_text(f"{self._folder}/{name}/{_MANIFEST}")
                self._loaded[name] = _Backlog(**json.loads(manifest))
        return list(self._loaded.values())

    def _add_backlog(self, urls: list[str]) -> None:
        temp_dir = f"{self._folder}/_staged/{uuid4().hex}"
        segments = self._write_segments(urls, f"{temp_dir}/segments")
        # A file stream reads files in order of modification time.
        mtime_ms = max(
            [time.time_ns() // 10**6, *(b.last_modified for b in self._backlogs())]
        )
        for mtime_ms, name in enumerate(segments, mtime_ms + 1):
            self._fs.set_modified(f"{temp_dir}/segments/{name}", mtime_ms)
        backlog = _Backlog(
            list(map(plain_path, urls)), segments, self._segment_size, mtime_ms
        )
        self._fs.write_text(f"{temp_dir}/{_MANIFEST}", json.dumps(backlog._asdict()))
        self._fs.move(temp_dir, f"{self._folder}/backlog-{mtime_ms}")

    def _write_segments(self, urls: list[str], output_dir: str) -> list[str]:
        """Rewrite the given files as segments and return the segment file names in read order."""
        escaped_paths = (
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(url)) for url in urls
        )
        messages = self._topic.spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(
            *escaped_paths
        )
        df = messages
        sort_keys = ("timestamp", *schemas.POSITION_KEYS)
        if self._ordered:
            timestamped = messages.withColumn("timestamp", peek_timestamp("msg_value"))
            df = timestamped.repartitionByRange(*sort_keys).sortWithinPartitions(
                *sort_keys
            )
        writer = df.select(messages.columns).write
        writer.option("maxRecordsPerFile", self._segment_size).parquet(output_dir)
        matches = (
            re.fullmatch(r"part-(\d+)-.+c(\d+)\..+", n)
            for n in self._fs.children(output_dir)
        )
        return [
            name
            for *_, name in sorted((int(m[1]), int(m[2]), m[0]) for m in matches if m)
        ]
