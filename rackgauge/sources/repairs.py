"""Tracks readings that repairs wrote to the curated zone before the stream processed them."""

from uuid import uuid4

from pyspark.sql import DataFrame

from rackgauge.schemas import POSITION_KEYS
from rackgauge.sources.filesystem import FileSystem
from rackgauge.sources.lake import Lake


class RepairLog:
    """Write-ahead log of curated zone repairs. Any process can apply a logged repair.

    Logged readings are written exactly once even if the repair is interrupted, and a resumed
    stream can skip exactly the (partition, offset) pairs in the log.
    """

    def __init__(self, lake: Lake) -> None:
        self._zone = lake.curated
        self._folder = lake.path("repairs")
        self._fs = FileSystem(lake.spark, self._folder)

    def add(self, readings: DataFrame) -> None:
        """Log the readings as a repair, then append them to the curated zone."""
        repair_id = f"repair-{uuid4().hex}"
        readings.write.parquet(f"{self._folder}/_staged/{repair_id}")
        self._fs.move(
            f"{self._folder}/_staged/{repair_id}", f"{self._folder}/{repair_id}"
        )
        self.complete()

    def complete(self) -> list[str]:
        """Apply any pending repairs and return the IDs of all logged repairs."""
        repair_ids = [
            name
            for name in self._fs.children(self._folder)
            if name.startswith("repair-")
        ]
        for repair_id in repair_ids:
            self._zone.append_once(self._read(repair_id), repair_id)
        return repair_ids

    def unrepaired(self, readings: DataFrame) -> DataFrame:
        """Apply pending repairs, then filter out readings whose partition and offset are logged."""
        if not (repair_ids := self.complete()):
            return readings
        return readings.join(
            self._read(*repair_ids).select(*POSITION_KEYS), list(POSITION_KEYS), "anti"
        )

    def _read(self, *repair_ids: str) -> DataFrame:
        reader = self._zone.spark.read.schema(self._zone.schema)
        return reader.parquet(
            *(f"{self._folder}/{repair_id}" for repair_id in repair_ids)
        )
