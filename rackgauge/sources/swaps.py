"""Crash-safe commit protocol for swapping Spark output files into a live directory.

New files are staged under ``_changes``, which readers ignore. A single rename commits them, and
they are then moved into place. Moves are idempotent, so any process can complete an interrupted
swap. Replaced files are moved to ``_retired`` and never deleted.

Files are replaced one partition at a time. A reader that is unaware of this protocol therefore
never sees duplicate rows, and can only miss rows from the partition currently being swapped.
"""

import json
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from uuid import uuid4

from rackgauge.sources.filesystem import FileSystem

_MANIFEST = "_manifest.json"
_PARALLEL_MOVES = 8


class FileSwaps:
    """Commits file changes under ``root``. Added and replaced paths are relative to ``root``."""

    def __init__(self, fs: FileSystem, root: str) -> None:
        self._fs = fs
        self._root = root
        self._receipts: dict[str, str] = {}

    def staging_folder(self) -> str:
        """Return a unique staging path for a new swap."""
        return self._folder("staged", uuid4().hex)

    def commit(
        self, staging_dir: str, added: Sequence[str], replaced: Sequence[str] = ()
    ) -> None:
        """Commit the staged ``added`` files and retire the live ``replaced`` files."""
        swap_id = uuid4().hex
        self._commit(swap_id, staging_dir, {"added": added, "replaced": replaced})
        self._fs.remove(self._folder("done", swap_id))

    def commit_batch(
        self, stream_id: str, batch_id: int, staging_dir: str, added: Sequence[str]
    ) -> None:
        """Commit a micro-batch's staged files and leave a commit marker for ``has_batch``."""
        swap_id = f"{stream_id}-{batch_id}"
        self._commit(swap_id, staging_dir, {"added": added, "replaced": []})
        # Only a stream's latest batch can be replayed, so the previous marker is no longer needed.
        if stream_id in self._receipts:
            self._fs.remove(self._receipts[stream_id])
        self._receipts[stream_id] = self._folder("done", swap_id)

    def has_batch(self, stream_id: str, batch_id: int) -> bool:
        """Return whether a stream's batch has already been committed."""
        self.complete_pending()
        return self._fs.exists(self._folder("done", f"{stream_id}-{batch_id}"))

    def complete_pending(self) -> None:
        """Roll forward any swaps that are committed but not yet fully applied."""
        for swap_id in self._fs.children(self._folder("pending")):
            pending_dir = self._folder("pending", swap_id)
            try:
                self._complete(
                    swap_id,
                    json.loads(self._fs.read_text(f"{pending_dir}/{_MANIFEST}")),
                )
            except OSError:
                # The original writer may have completed the swap concurrently.
                if self._fs.exists(pending_dir):
                    raise

    def _commit(
        self, swap_id: str, staging_dir: str, manifest: Mapping[str, Sequence[str]]
    ) -> None:
        self._fs.write_text(f"{staging_dir}/{_MANIFEST}", json.dumps(manifest))
        self._fs.move(staging_dir, self._folder("pending", swap_id))
        self._complete(swap_id, manifest)

    def _complete(self, swap_id: str, manifest: Mapping[str, Sequence[str]]) -> None:
        pending_dir = self._folder("pending", swap_id)
        added = _group_by_partition(manifest["added"])
        for partition, replaced in _group_by_partition(manifest["replaced"]).items():
            self._move_all(replaced, self._root, f"{self._root}/_retired/{swap_id}")
            self._move_all(added.pop(partition, []), pending_dir, self._root)
        self._move_all(
            list(chain.from_iterable(added.values())), pending_dir, self._root
        )
        self._fs.move(pending_dir, self._folder("done", swap_id))

    def _move_all(
        self, relative_paths: Sequence[str], source_dir: str, target_dir: str
    ) -> None:
        def move(relative_path: str) -> None:
            self._fs.move(
                f"{source_dir}/{relative_path}", f"{target_dir}/{relative_path}"
            )

        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(pool.map(move, relative_paths))

    def _folder(self, state: str, swap_id: str = "") -> str:
        return f"{self._root}/_changes/{state}/{swap_id}"


def _group_by_partition(files: Sequence[str]) -> dict[str, list[str]]:
    files_by_partition: dict[str, list[str]] = {}
    for file in files:
        files_by_partition.setdefault(file.rpartition("/")[0], []).append(file)
    return files_by_partition
