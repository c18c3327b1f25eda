"""Versioned snapshots of a summary table that each batch or load updates incrementally."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rackgauge.session import create_local_df
from rackgauge.sources.filesystem import FileSystem


class Snapshots:
    """Numbered versions of a table, each derived from the previous one.

    Versions are immutable and committed atomically, so readers always see a complete table and
    replaying an update after a restart is a no-op. Retention applies only to versions written by
    this instance: the latest ``keep`` are retained, or all of them if ``keep`` is None.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keep: int | None = 3
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._keep = keep
        self._fs = FileSystem(spark, path)
        self._written: list[int] = []

    def versions(self) -> list[int]:
        """Return the stored version numbers, oldest first."""
        return self._fs.numbered_children(self.path, "version")

    def read(self) -> DataFrame:
        """Return the latest snapshot, or an empty DataFrame if there is none."""
        versions = self.versions()
        if not versions:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(versions[-1]))

    def history(self) -> DataFrame:
        """Return the rows of all stored snapshots, with a ``version`` column."""
        schema = f"{self.schema}, version bigint"
        if not self.versions():
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def advance(
        self, version: int, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Transform the latest snapshot and save it as ``version``, unless that version exists."""
        versions = self.versions()
        if version in versions:
            return
        if versions and version < versions[-1]:
            raise ValueError(
                f"{self.path} is at version {versions[-1]}, past version {version}"
            )
        staging_dir = f"{self.path}/_staged/{uuid4().hex}"
        transform(self.read()).write.parquet(staging_dir)
        self._fs.move(staging_dir, self._folder(version))
        self._written.append(version)
        while self._keep is not None and len(self._written) > self._keep:
            self._fs.remove(self._folder(self._written.pop(0)))

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"
