"""Utilities for reading streaming query progress from a Spark checkpoint directory."""

import json
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

from rackgauge.sources.filesystem import FileSystem


class Checkpoint:
    """Reader for the logs under ``folder``. Each file has a version header, then JSON lines."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._fs = FileSystem(spark, folder)

    def last_commit(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return max(map(_batch_number, self._log_files("commits")), default=-1)

    def is_false_start(self) -> bool:
        """Return True if the job stopped while writing its first offsets, before any batch ran."""
        offsets, commits, state = (
            self._fs.children(f"{self._folder}/{subdir}")
            for subdir in ("offsets", "commits", "state")
        )
        has_only_temp_offsets = bool(offsets) and all(
            name.startswith((".0.", "..0.")) for name in offsets
        )
        return has_only_temp_offsets and not commits and not state

    def watermark_millis(self) -> int:
        """Return the last committed batch's watermark in milliseconds, or 0 if there is none."""
        if (batch_id := self.last_commit()) < 0:
            return 0
        return json.loads(self._entries(f"offsets/{batch_id}")[0])["batchWatermarkMs"]

    def files_taken(self) -> dict[str, int]:
        """Map the ``plain_path`` of each file read by the file stream source to its batch ID."""
        batch_id_by_path = {}
        for name in reversed(self._log_files("sources/0")):
            entries = map(json.loads, self._entries(f"sources/0/{name}"))
            batch_id_by_path |= {
                plain_path(entry["path"]): entry["batchId"] for entry in entries
            }
            if name.endswith(".compact"):
                break
        return batch_id_by_path

    def _log_files(self, log_dir: str) -> list[str]:
        filenames = self._fs.children(f"{self._folder}/{log_dir}")
        return sorted(
            (name for name in filenames if name[0].isdigit()), key=_batch_number
        )

    def _entries(self, log_file: str) -> list[str]:
        return self._fs.read_text(f"{self._folder}/{log_file}").split("\n")[1:]


def plain_path(url: str) -> str:
    """Normalize a file URL to its decoded path so that equivalent URLs compare equal."""
    return unquote(urlsplit(url).path)


def _batch_number(name: str) -> int:
    return int(name.partition(".")[0])
