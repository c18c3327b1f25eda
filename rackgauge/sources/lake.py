"""Data lake layout: the zones, their schemas and their paths under a common root."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rackgauge import schemas
from rackgauge.sources.filesystem import FileSystem
from rackgauge.sources.table import AppendOnlyTable, MaintainedTable

INGEST_KEYS = ("ingest_year", "ingest_month", "ingest_day", "ingest_hour")
EVENT_KEYS = ("event_year", "event_month", "event_day")

_INGEST_COLUMNS = ", ".join(
    ["ingest_time timestamp", *(f"{key} int" for key in INGEST_KEYS)]
)
_EVENT_COLUMNS = ", ".join(f"{key} int" for key in EVENT_KEYS)


@dataclass(frozen=True)
class Lake:
    """Data lake zones under ``root``, which can be any location Spark can write to."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the path of a table or directory in the lake."""
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of a streaming query."""
        return self.path(f"checkpoints/{stream_name}")

    @property
    def added_fields(self) -> str:
        """DDL string of the payload fields added to the curated schema beyond the base six."""
        fs = FileSystem(self.spark, self.root)
        schema_dir = self.path("schema")
        versions = fs.numbered_children(schema_dir, "version")
        return fs.read_text(f"{schema_dir}/version={versions[-1]}") if versions else ""

    def add_fields(self, fields_ddl: str) -> None:
        """Evolve the curated schema by adding the payload fields in ``fields_ddl``.

        Ingestion picks up the new fields on its next start. Existing files are not rewritten, and
        older rows read back with nulls. Re-adding a field is a no-op; changing its type raises
        ``ValueError``.
        """
        existing = {
            field.name.lower(): field
            for field in StructType.fromDDL(self.curated.schema)
        }
        used_names = {
            *existing,
            *StructType.fromDDL(schemas.MESSAGE_SCHEMA).names,
            "malformed",
        }
        new_fields = [
            field
            for field in StructType.fromDDL(fields_ddl)
            if field not in existing.values()
        ]
        for field in new_fields:
            if field.name.lower() in used_names or not field.name.isidentifier():
                raise ValueError(
                    f"{field.name!r} is in use already, or is no plain name"
                )
            used_names.add(field.name.lower())
        if new_fields:
            fs = FileSystem(self.spark, self.root)
            schema_dir = self.path("schema")
            version = len(fs.numbered_children(schema_dir, "version"))
            staging_path = f"{schema_dir}/_{uuid4().hex}"
            fs.write_text(
                staging_path,
                _join_ddl(self.added_fields, StructType(new_fields).toDDL()),
            )
            fs.move(staging_path, f"{schema_dir}/version={version}")

    @property
    def archive(self) -> AppendOnlyTable:
        """Byte-exact copies of all messages, as JSON Lines partitioned by ingestion hour."""
        schema = f"{schemas.MESSAGE_SCHEMA}, {_INGEST_COLUMNS}"
        return AppendOnlyTable(
            self.spark, self.path("archive"), schema, INGEST_KEYS, "json"
        )

    @property
    def raw(self) -> AppendOnlyTable:
        """Validated, flagged readings, as JSON Lines partitioned by ingestion hour."""
        schema = f"{schemas.ENRICHED_READING_SCHEMA}, {_INGEST_COLUMNS}"
        return AppendOnlyTable(
            self.spark, self.path("raw"), schema, INGEST_KEYS, "json"
        )

    @property
    def curated(self) -> MaintainedTable:
        """Validated, flagged readings, as Parquet partitioned by sensor and event date.

        Readings ingested from the topic retain their partition and offset, which repairs use to
        determine what has already been stored.
        """
        position_ddl = "msg_partition bigint, msg_offset bigint"
        added_ddl = self.added_fields
        return MaintainedTable(
            self.spark,
            self.path("curated"),
            _join_ddl(
                schemas.ENRICHED_READING_SCHEMA, added_ddl, position_ddl, _EVENT_COLUMNS
            ),
            partition_by=("sensor", *EVENT_KEYS),
            free_text_key="sensor",
            optional=tuple(StructType.fromDDL(added_ddl).names) if added_ddl else (),
        )

    @property
    def consumption(self) -> MaintainedTable:
        """Statistics per sensor and window, as Parquet partitioned by sensor."""
        return MaintainedTable(
            self.spark,
            self.path("consumption"),
            schemas.WINDOW_STATS_SCHEMA,
            partition_by=("sensor",),
            free_text_key="sensor",
        )

    @property
    def tagged(self) -> MaintainedTable:
        """Readings partitioned by ``quality`` and event date, so scans can prune suspect data."""
        schema = f"{schemas.ENRICHED_READING_SCHEMA}, quality string, {_EVENT_COLUMNS}"
        return MaintainedTable(
            self.spark, self.path("tagged"), schema, ("quality", *EVENT_KEYS)
        )

    @property
    def quarantine(self) -> AppendOnlyTable:
        """Rejected messages, stored unmodified with their rejection reason."""
        schema = f"{schemas.MESSAGE_SCHEMA}, reason string"
        return AppendOnlyTable(self.spark, self.path("quarantine"), schema)


def _join_ddl(*fragments: str) -> str:
    return ", ".join(filter(None, fragments))
