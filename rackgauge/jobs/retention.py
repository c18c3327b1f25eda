"""Identify obsolete lake data that is eligible for cleanup.

This module deletes nothing. The lake's owner decides how long to retain data for in-flight readers
and rollbacks, and can pass the listed paths to their storage tooling for deletion.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from rackgauge.session import create_local_df
from rackgauge.sources.checkpoints import Checkpoint
from rackgauge.sources.filesystem import FileSystem
from rackgauge.sources.lake import Lake


def find_obsolete_folders(lake: Lake, versions_kept: int = 3) -> DataFrame:
    """Return the ``path``, ``kind`` and ``n_bytes`` of each folder that no job will read again."""
    if versions_kept < 1:
        raise ValueError("The latest version of a table is always needed")
    fs = FileSystem(lake.spark, lake.root)
    folders_by_kind = {
        "replaced files": _find_retired_folders(fs, lake),
        "old version": _find_expired_versions(fs, lake, versions_kept),
        "read backlog": _find_consumed_backlogs(fs, lake),
    }
    rows = [
        {"path": path, "kind": kind, "n_bytes": fs.size(path)}
        for kind, paths in folders_by_kind.items()
        for path in paths
    ]
    return create_local_df(lake.spark, rows, "path string, kind string, n_bytes bigint")


def _find_retired_folders(fs: FileSystem, lake: Lake) -> Iterator[str]:
    for folder in fs.matches(lake.path("{*,*/*}/_retired/*")):
        table_path, _, swap_id = folder.rpartition("/_retired/")
        if not fs.exists(f"{table_path}/_changes/pending/{swap_id}"):
            yield folder


def _find_expired_versions(
    fs: FileSystem, lake: Lake, versions_kept: int
) -> Iterator[str]:
    for table_path in fs.matches(lake.path("{serving/*,checkpoints/*/points}")):
        for version in fs.numbered_children(table_path, "version")[:-versions_kept]:
            yield f"{table_path}/version={version}"


def _find_consumed_backlogs(fs: FileSystem, lake: Lake) -> Iterator[str]:
    for intake_path in fs.matches(lake.checkpoint("*/intake")):
        checkpoint = Checkpoint(lake.spark, intake_path.removesuffix("/intake"))
        last_commit, batches = checkpoint.last_commit(), checkpoint.files_taken()
        committed = {
            p.rpartition("/")[2] for p, batch in batches.items() if batch <= last_commit
        }
        for segments_path in fs.matches(f"{intake_path}/backlog-*/segments"):
            if committed.issuperset(
                n for n in fs.children(segments_path) if n.startswith("part-")
            ):
                yield segments_path
