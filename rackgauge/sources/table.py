"""Partitioned, file-based tables that any Spark session can read from their root path."""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rackgauge.session import create_local_df, limit_split_size, temporary_settings
from rackgauge.sources.filesystem import FileSystem
from rackgauge.sources.swaps import FileSwaps

# Options for a lossless round trip, preserving microseconds, whitespace and line breaks.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
FORMAT_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
# CSV reads only: a missing field is still null, but a quoted empty string is preserved.
_PRESERVE_EMPTY_STRING_OPTIONS = {"nullValue": "\0"}

# A task keeps one writer open per partition, and sorts its remaining rows once it hits this limit.
# Small partitions that share a task with a large one must not trigger that sort. An open writer
# buffers rows compressed, using about 5% of the memory needed to sort them.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
# File creation dominates the cost of small writes, so parallelize even those across all cores.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}
# Enough shuffle partitions that large table partitions rarely collide and Spark can coalesce them
# into even tasks. Any more would make the shuffle buffer and sort all of a task's rows in memory,
# and a split is at least one row group. Large writes need no more, as AQE splits oversized ones.
_BUCKETS = 200

# Values that are safe as directory names. Names reserved by Spark and Hadoop end in an underscore.
_SAFE_PARTITION_PATTERN = r"\A[\w ./%+-]{0,64}(?<!_)\z"
_FALLBACK_PARTITION = "__other__"
_FALLBACK_KEY_COLUMN = "unfiled_key"

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_DATA_FILE_PREFIX = "part-"


class MissingTableError(FileNotFoundError):
    """Raised when reading a table that does not exist yet."""


@dataclass(frozen=True)
class Table:
    """A file-based table with a fixed schema, given as a DDL string."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"

    @property
    def columns(self) -> list[str]:
        return self._struct.names

    def exists(self) -> bool:
        return self._fs.exists(self.path)

    def read(self) -> DataFrame:
        """Read the committed rows, including partition columns."""
        self._require_existing()
        return self._reader(self.schema).load(self.path).select(*self.columns)

    @cached_property
    def _fs(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    @cached_property
    def _struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _reader(self, schema: str) -> DataFrameReader:
        # Spark treats scans with the same paths and options as identical, even if the files changed
        # in between. A unique option prevents a query from reusing one scan for the other.
        options = {
            **FORMAT_OPTIONS[self.format],
            **_PRESERVE_EMPTY_STRING_OPTIONS,
            "listing": uuid4().hex,
        }
        return self.spark.read.format(self.format).options(**options).schema(schema)

    def _require_existing(self) -> None:
        if not self.exists():
            raise MissingTableError(
                f"No table at {self.path}: ingest or backfill it first"
            )


class AppendOnlyTable(Table):
    """A table written exclusively by one streaming query through Spark's file sink."""

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each micro-batch exactly once."""
        writer = df.select(*self.columns).writeStream.format(self.format)
        writer = writer.options(path=self.path, **FORMAT_OPTIONS[self.format])
        return writer.partitionBy(*self.partition_by)


@dataclass(frozen=True)
class MaintainedTable(Table):
    """A table that both streaming and batch jobs modify through the ``swaps`` commit protocol.

    Spark's file sink is unsuitable because its metadata log hides files added by other writers
    and still references files they replace. So is overwrite mode, which deletes data before
    committing. File paths are relative to the table root.

    ``free_text_key`` names a partition column with producer-supplied values. Values that are
    unsafe as directory names go to a fallback partition and are stored in a data column, so they
    never fail a write. The ``optional`` columns default to null when missing from the input.
    """

    free_text_key: str | None = None
    optional: tuple[str, ...] = ()

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns, filling missing optional columns with nulls."""
        missing_fields = (
            self._struct[name] for name in self.optional if name not in df.columns
        )
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in missing_fields
        ]
        return df.select("*", *null_cols).select(*self.columns)

    def create(self) -> None:
        """Create the table directory so that it can be read before the first write."""
        self._fs.make_folder(self.path)

    def is_empty(self) -> bool:
        """Return True if the table is missing or has no data files. Stops at the first file."""
        self._swaps.complete_pending()

        def has_data_files(directory: str) -> bool:
            return any(
                name.startswith(_DATA_FILE_PREFIX)
                or ("=" in name and has_data_files(f"{directory}/{name}"))
                for name in self._fs.children(directory)
            )

        return not has_data_files(self.path)

    def read(self, partition_value: str | None = None) -> DataFrame:
        """Read the committed rows, including partition columns.

        If ``partition_value`` is given, filter on the first partition column without listing
        files in unrelated partitions.
        """
        if partition_value is None:
            return self.read_by_file().drop("file")
        self._swaps.complete_pending()
        df = self.read_by_file(self._top_level(self.path, partition_value))
        return df.filter(F.col(self.partition_by[0]) == partition_value).drop("file")

    def read_by_file(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read the given files (all by default), adding each row's source ``file`` as a column."""
        self._require_existing()
        self._swaps.complete_pending()
        if files is not None and not files:
            return create_local_df(self.spark, [], f"{self.schema}, file string")
        schema = (
            f"{self.schema}, {_FALLBACK_KEY_COLUMN} string"
            if self.free_text_key
            else self.schema
        )
        df = self._restore_key(self._load(self._reader(schema), files))
        return df.select(*self.columns, "file")

    def files(self, partition_value: str | None = None) -> DataFrame:
        """Return the partition columns, ``file`` and ``n_bytes`` of each file ``read`` scans."""
        self._require_existing()
        self._swaps.complete_pending()
        partition_fields = [self._struct[name] for name in self.partition_by]
        entries = self._top_level(self.path, partition_value)
        if not entries:
            output_schema = (
                StructType(partition_fields)
                .add("file", "string")
                .add("n_bytes", "long")
            )
            return create_local_df(self.spark, [], output_schema.toDDL())
        schema = StructType(
            [*StructType.fromDDL(_FILE_LISTING_SCHEMA), *partition_fields]
        )
        reader = self.spark.read.format("binaryFile").schema(schema)
        files_df = self._load(reader, None if partition_value is None else entries)
        return files_df.select(
            *self.partition_by, "file", F.col("length").alias("n_bytes")
        )

    def append(self, df: DataFrame) -> None:
        """Append rows. Partitions that receive no new rows are left untouched."""
        self.replace_files([], self.balanced(df))

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``. Not safe with concurrent writers."""
        self._swaps.complete_pending()
        staging_dir = self._stage(self.balanced(df))
        # Whole directories can be moved into place only if old and new paths cannot collide.
        if self._top_level(self.path):
            self._swaps.commit(
                staging_dir, self._list(staging_dir), self._list(self.path)
            )
        else:
            self._swaps.commit(staging_dir, self._top_level(staging_dir))

    def replace_files(self, files: Sequence[str], df: DataFrame) -> None:
        """Replace the given files with ``df``, preserving any files added concurrently."""
        staging_dir = self._stage(df)
        self._swaps.commit(staging_dir, self._list(staging_dir), files)

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each micro-batch exactly once."""
        self.create()
        return df.select(*self.columns).writeStream.foreachBatch(self.append_batch)

    def append_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently. Must be called from within ``foreachBatch``."""
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if not self.append_once(batch_df, query_id, batch_id):
            # The batch is already committed, but streaming state only advances if it is consumed.
            batch_df.write.format("noop").mode("append").save()

    def append_once(self, df: DataFrame, writer_id: str, batch_id: int = 0) -> bool:
        """Append a writer's latest batch, or return False if it is already committed."""
        if self._swaps.has_batch(writer_id, batch_id):
            return False
        staging_dir = self._stage(self.balanced(df))
        self._swaps.commit_batch(
            writer_id, batch_id, staging_dir, self._list(staging_dir)
        )
        return True

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file and large ones are split across tasks.

        Requires adaptive query execution (AQE). Without it, the input partitioning is unchanged.
        """
        df, conf = self.conform(df), df.sparkSession.conf
        if (
            not self.partition_by
            or conf.get("spark.sql.adaptive.enabled").lower() != "true"
        ):
            return df
        return df.hint("rebalance", _BUCKETS, *self.partition_by)

    @cached_property
    def _swaps(self) -> FileSwaps:
        return FileSwaps(self._fs, self.path)

    def _stage(self, df: DataFrame) -> str:
        """Write ``df`` to a staging directory hidden from readers and return its path."""
        staging_dir = self._swaps.staging_folder()
        writer = self._file_key(self.conform(df)).write.format(self.format)
        writer = writer.options(**FORMAT_OPTIONS[self.format]).partitionBy(
            *self.partition_by
        )
        with ExitStack() as stack:
            if self.partition_by:
                spark = df.sparkSession
                stack.enter_context(
                    temporary_settings(
                        spark, UNSORTED_WRITE_SETTINGS | _PARALLEL_WRITE_SETTINGS
                    )
                )
                stack.enter_context(limit_split_size(spark))
            writer.save(staging_dir)
        return staging_dir

    def _load(
        self, reader: DataFrameReader, entries: Sequence[str] | None
    ) -> DataFrame:
        """Load the whole table or the given entries, adding a URL-encoded ``file`` column."""
        paths = (
            [f"{self.path}/{entry}" for entry in entries] if entries else [self.path]
        )
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -len(self.partition_by) - 1
        )
        return (
            reader.option("basePath", self.path)
            .load(paths)
            .withColumn("file", relative_path)
        )

    def _top_level(
        self, directory: str, partition_value: str | None = None
    ) -> list[str]:
        """List the top-level partition directories, or the data files if unpartitioned."""
        prefix = f"{self.partition_by[0]}=" if self.partition_by else _DATA_FILE_PREFIX
        names = [
            name for name in self._fs.children(directory) if name.startswith(prefix)
        ]
        if partition_value is None:
            return names
        candidate_dirs = (prefix + partition_value, prefix + _FALLBACK_PARTITION)
        return [name for name in names if unquote(name) in candidate_dirs]

    def _list(self, directory: str) -> list[str]:
        """Return the relative paths of all data files under a directory."""
        if not self.partition_by:
            return self._top_level(directory)
        options = {
            "recursiveFileLookup": "true",
            "pathGlobFilter": f"{_DATA_FILE_PREFIX}*",
        }
        urls = (
            self.spark.read.format("binaryFile")
            .options(**options)
            .load(directory)
            .inputFiles()
        )
        depth = len(self.partition_by) + 1
        return [unquote("/".join(url.split("/")[-depth:])) for url in urls]

    def _file_key(self, df: DataFrame) -> DataFrame:
        if not self.free_text_key:
            return df
        key = F.col(self.free_text_key)
        is_unsafe = ~key.rlike(_SAFE_PARTITION_PATTERN)
        return df.withColumns(
            {
                _FALLBACK_KEY_COLUMN: F.when(is_unsafe, key),
                self.free_text_key: F.when(is_unsafe, _FALLBACK_PARTITION).otherwise(
                    key
                ),
            }
        )

    def _restore_key(self, df: DataFrame) -> DataFrame:
        """Reverse ``_file_key``, using a union so that key filters can still prune partitions."""
        key = self.free_text_key
        if not key:
            return df
        parent_glob = "*/" * self.partition_by.index(key)
        if not self._fs.matches(
            f"{self.path}/{parent_glob}{key}={_FALLBACK_PARTITION}"
        ):
            return df
        is_fallback = F.col(key).eqNullSafe(_FALLBACK_PARTITION)
        # Spark propagates a key filter's value into this predicate and prunes the branch if false.
        is_unsafe = (
            F.regexp_instr(_FALLBACK_KEY_COLUMN, F.lit(_SAFE_PARTITION_PATTERN)) == 0
        )
        fallback_df = df.filter(is_fallback & is_unsafe)
        return df.filter(~is_fallback).unionByName(
            fallback_df.withColumn(key, F.col(_FALLBACK_KEY_COLUMN))
        )


def file_names(df: DataFrame) -> list[str]:
    """Collect the distinct, URL-decoded paths in the ``file`` column.

    The result is a subset of the file listing that the driver already holds for any scan.
    """
    return [unquote(row.file) for row in df.select("file").distinct().collect()]


def csv_export(report: DataFrame, path: str, single_file: bool = False) -> Table:
    """Write a report as CSV with a header, preserving row order and overwriting any old export."""
    table = MaintainedTable(
        report.sparkSession, path, report.schema.toDDL(), format="csv"
    )
    table.overwrite(report.coalesce(1) if single_file else report)
    return table
