"""Readers for the input tables, each a Parquet file or directory named ``NAME.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rackgauge import schemas
from rackgauge.sources.topic import FolderTopic


@dataclass(frozen=True)
class Dataset:
    """Reader for the input tables under ``folder``, using explicit schemas."""

    spark: SparkSession
    folder: str

    def readings(self) -> DataFrame:
        """Read the raw historical sensor readings."""
        return self._read("sensor_readings", schemas.READING_SCHEMA)

    def messages(self) -> DataFrame:
        """Read the recorded topic messages."""
        return self._read("sensor_messages", schemas.MESSAGE_SCHEMA)

    def topic(self) -> FolderTopic:
        """Return a topic backed by the recorded messages."""
        return FolderTopic(self.spark, self._path("sensor_messages"))

    def posts(self) -> DataFrame:
        """Read the unvalidated readings posted by clients."""
        return self._read("posted_readings", schemas.POST_SCHEMA)

    def lookup_requests(self) -> DataFrame:
        """Read the lookup request log."""
        return self._read("lookup_requests", schemas.LOOKUP_REQUEST_SCHEMA)

    def fault_reports(self) -> DataFrame:
        """Read the fault reports entered manually by maintenance staff."""
        return self._read("fault_reports", schemas.FAULT_REPORT_SCHEMA)

    def sensor_types(self) -> DataFrame:
        """Read the rule table, with one row per supported sensor type."""
        return self._read("sensor_types", schemas.SENSOR_TYPE_SCHEMA)

    def unit_conversions(self) -> DataFrame:
        """Read the unit conversion table, with one row per sensor type and alternative unit."""
        return self._read("unit_conversions", schemas.UNIT_CONVERSION_SCHEMA)

    def _path(self, table_name: str) -> str:
        return f"{self.folder.rstrip('/')}/{table_name}.parquet"

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table_name))
