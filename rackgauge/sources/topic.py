"""The sensor readings topic, backed by Kafka or by a directory when no broker is available."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rackgauge import schemas
from rackgauge.functions.payloads import encode_key, encode_payload
from rackgauge.sources.filesystem import FileSystem
from rackgauge.sources.scratch import scratch_folder

DEFAULT_TOPIC = "sensor-events"

# Kafka producer settings for reliable, in-order delivery.
PRODUCER_SETTINGS = {
    "acks": "all",
    "retries": "5",
    "max.in.flight.requests.per.connection": "1",
    "linger.ms": "5",
    "batch.size": "16384",
}

# Each task that publishes to a FolderTopic assigns offsets starting at a multiple of this value.
OFFSET_BLOCK = 2**33
_LAST_OFFSET = "_last_offset"

# Half-open interval of arrival times: [start, end).
Period = tuple[datetime, datetime]


class Topic(Protocol):
    """A message log whose rows follow ``schemas.MESSAGE_SCHEMA``."""

    spark: SparkSession

    def read(self, period: Period | None = None) -> DataFrame:
        """Read all available messages, or only those that arrived within ``period``."""

    def stream(self) -> DataFrame:
        """Stream messages, starting from the earliest offset."""

    def publish(
        self, readings: DataFrame, ordered: bool = True, decimals: int | None = 2
    ) -> None:
        """Publish one message per reading, in timestamp order per sensor type if ``ordered``."""


def encode_messages(readings: DataFrame, decimals: int | None = 2) -> DataFrame:
    """Encode readings as ``msg_key`` and ``msg_value``, rounding unless ``decimals`` is None."""
    payload = encode_payload(decimals)
    return readings.select(encode_key().alias("msg_key"), payload.alias("msg_value"))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package in the Spark session.

    ``client_settings`` are passed to the Kafka client, e.g. to configure security. Keying by
    sensor type concentrates data in a few partitions, so reads are split across all cores.
    """

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    client_settings: Mapping[str, str] = field(default_factory=dict)

    def read(self, period: Period | None = None) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self.read_options(period=period)
        )
        return _filter_by_arrival(period, self.as_messages(reader.load()))

    def stream(self, max_offsets_per_trigger: int | None = None) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(max_offsets_per_trigger)
        )
        return self.as_messages(reader.load())

    def publish(
        self, readings: DataFrame, ordered: bool = True, decimals: int | None = 2
    ) -> None:
        """Publish readings to Kafka.

        Kafka only guarantees order per producer, so ``ordered`` sends time ranges sequentially.
        Keys within a range are sent in parallel, and losing an executor duplicates at most its
        share of that range. Without ``ordered``, each task sends its own partition directly.
        """
        if not ordered:
            self.send(encode_messages(readings, decimals))
            return
        staging_dir = scratch_folder(self.spark, "outbox")
        messages = encode_messages(_sort_by_time(readings), decimals).withColumns(
            {"range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
        messages.write.partitionBy("range").parquet(staging_dir)
        n_tasks = self.spark.sparkContext.defaultParallelism
        for range_id in FileSystem(self.spark, staging_dir).numbered_children(
            staging_dir, "range"
        ):
            range_df = self.spark.read.parquet(f"{staging_dir}/range={range_id}")
            self.send(
                range_df.repartition(n_tasks, "msg_key").sortWithinPartitions("place")
            )

    def send(self, messages: DataFrame) -> None:
        """Write encoded messages to Kafka."""
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.format("kafka").options(**self.write_options()).save()

    def read_options(
        self, max_offsets_per_trigger: int | None = None, period: Period | None = None
    ) -> dict[str, str]:
        options = {
            **self._client_options({}),
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if max_offsets_per_trigger is not None:
            options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        if period is not None:
            start_ms, end_ms = (bound.timestamp() * 1000 for bound in period)
            del options["startingOffsets"]
            options["startingOffsetsByTimestampStrategy"] = "latest"
            options["startingTimestamp"] = str(math.floor(start_ms))
            options["endingTimestamp"] = str(math.ceil(end_ms))
        return options

    def write_options(self) -> dict[str, str]:
        return {**self._client_options(PRODUCER_SETTINGS), "topic": self.name}

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Map the columns of Spark's Kafka source to the message schema."""
        return records.select(
            F.col("partition").cast("bigint").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("arrived_at"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
        )

    def _client_options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        settings = {
            "bootstrap.servers": self.servers,
            **defaults,
            **self.client_settings,
        }
        return {f"kafka.{key}": value for key, value in settings.items()}


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Supports only one publisher at a time.

    ``path`` is a directory, or a single read-only file of recorded messages. Each output file
    contains at most ``segment_size`` messages.
    """

    spark: SparkSession
    path: str
    segment_size: int = 1_000_000
    n_partitions: int = 3

    def exists(self) -> bool:
        return self._fs.exists(self.path)

    def read(self, period: Period | None = None) -> DataFrame:
        return _filter_by_arrival(period, self._open(self.path))

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(schemas.MESSAGE_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        if self._fs.is_file(self.path):
            # The streaming file source rejects a file path, but accepts a glob matching that file.
            parent_dir, separator, file_name = self.path.rpartition("/")
            return reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")
        if not self.exists():
            self._fs.make_folder(self.path)
        return reader.parquet(self.path)

    def publish(
        self, readings: DataFrame, ordered: bool = True, decimals: int | None = 2
    ) -> None:
        """Publish readings to the topic directory.

        Offsets define the order, so tasks can write the same key in parallel, one time range each.
        """
        if ordered:
            readings = _sort_by_time(readings)
        partition = F.pmod(F.hash("msg_key"), F.lit(self.n_partitions))
        metadata_cols = {
            "msg_partition": partition.cast("bigint"),
            "msg_offset": F.monotonically_increasing_id() + self._next_offset(),
            "arrived_at": F.current_timestamp(),
        }
        self.append(encode_messages(readings, decimals).withColumns(metadata_cols))

    def append(self, messages: DataFrame) -> None:
        """Atomically append messages without modifying them."""
        staging_dir = f"{self.path}/_incoming/{uuid4().hex}"
        observation = Observation()
        observed_df = messages.observe(observation, F.max("msg_offset").alias("last"))
        observed_df.write.option("maxRecordsPerFile", self.segment_size).parquet(
            staging_dir
        )
        if (last_offset := observation.get["last"]) is not None:
            self._fs.write_text(f"{staging_dir}/{_LAST_OFFSET}", str(last_offset))
        self.take_in(staging_dir)

    def take_in(self, source_dir: str) -> None:
        """Move a fully written message directory on the same file system into the topic."""
        self._fs.move(source_dir, f"{self.path}/delivery-{uuid4().hex}")

    @cached_property
    def _fs(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    def _open(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(schemas.MESSAGE_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*paths)

    def _next_offset(self) -> int:
        """Return the start of the next unused offset block.

        ``append`` records each batch's last offset in a marker file, so only externally written
        data has to be scanned.
        """
        max_offset, paths_to_scan = -1, []
        for name in self._fs.children(self.path):
            if self._fs.exists(marker_path := f"{self.path}/{name}/{_LAST_OFFSET}"):
                max_offset = max(max_offset, int(self._fs.read_text(marker_path)))
            elif not name.startswith(("_", ".")):
                paths_to_scan.append(f"{self.path}/{name}")
        if paths_to_scan:
            max_offset_expr = F.greatest(F.max("msg_offset"), F.lit(max_offset))
            max_offset = self._open(*paths_to_scan).agg(max_offset_expr).first()[0]
        return (max_offset // OFFSET_BLOCK + 1) * OFFSET_BLOCK


def open_topic(spark: SparkSession, broker: str, name: str = DEFAULT_TOPIC) -> Topic:
    """Open topic ``name``. ``broker`` is ``kafka://host:port[,host:port]`` or a directory path."""
    if broker.startswith("kafka://"):
        return KafkaTopic(spark, broker.removeprefix("kafka://"), name)
    return FolderTopic(spark, f"{broker.rstrip('/')}/{name}")


def _filter_by_arrival(period: Period | None, messages: DataFrame) -> DataFrame:
    if period is None:
        return messages
    return messages.filter(
        (F.col("arrived_at") >= period[0]) & (F.col("arrived_at") < period[1])
    )


def _sort_by_time(readings: DataFrame) -> DataFrame:
    """Range-partition readings by timestamp and sort within each partition."""
    # Use the input split as a tiebreaker to avoid skew when many rows share a timestamp.
    return (
        readings.withColumn("input_split", F.spark_partition_id())
        .repartitionByRange("timestamp", "input_split")
        .sortWithinPartitions("timestamp")
    )
