"""Batch backfills of lake zones from historical readings. Reruns overwrite existing data."""

from datetime import timedelta

from pyspark.sql import DataFrame

from rackgauge.catalog import DEFAULT_CATALOG, Rules
from rackgauge.operators.cleaning import (
    nullify_blank_sensor,
    curate,
    with_event_partitions,
)
from rackgauge.operators.messages import parse_readings, parse_extra_fields
from rackgauge.operators.summaries import SOURCE_SKETCHES_SCHEMA, hourly_source_sketches
from rackgauge.operators.windows import WINDOW_SIZE, window_stats
from rackgauge.sources.lake import Lake
from rackgauge.sources.table import MaintainedTable


def backfill_curated(
    lake: Lake, readings_df: DataFrame, catalog: Rules = DEFAULT_CATALOG
) -> None:
    """Clean raw readings, flag anomalies and overwrite the curated zone."""
    lake.curated.overwrite(curate(readings_df, catalog))


def backfill_consumption(
    lake: Lake, flagged_df: DataFrame, size: timedelta = WINDOW_SIZE
) -> None:
    """Overwrite all window aggregates, including late readings and the latest windows."""
    lake.consumption.overwrite(window_stats(nullify_blank_sensor(flagged_df), size))


def rebuild_zones(lake: Lake, catalog: Rules = DEFAULT_CATALOG) -> None:
    """Rebuild the curated and consumption zones using only the archive.

    Ingest must not resume from its old checkpoints afterwards: it would duplicate the archived
    readings that it had not yet written.
    """
    readings_df = curate(parse_readings(lake.archive.read()), catalog)
    lake.curated.overwrite(parse_extra_fields(readings_df, lake.added_fields))
    backfill_consumption(lake, lake.curated.read())


def backfill_tagged(lake: Lake, tagged_df: DataFrame) -> None:
    """Overwrite the tagged table with flagged readings, partitioned by ``quality``."""
    lake.tagged.overwrite(with_event_partitions(tagged_df))


def source_sketches_table(lake: Lake) -> MaintainedTable:
    """Return the table of distinct-rack sketches per sensor type and hour."""
    return MaintainedTable(
        lake.spark, lake.path("summaries/source_sketches"), SOURCE_SKETCHES_SCHEMA
    )


def backfill_source_sketches(lake: Lake, flagged_df: DataFrame) -> None:
    """Overwrite the hourly sketches used to estimate active rack counts over longer periods."""
    source_sketches_table(lake).overwrite(hourly_source_sketches(flagged_df))
