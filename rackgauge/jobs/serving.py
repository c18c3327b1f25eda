"""Serving queries that read only the partitions relevant to each client request."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackgauge.catalog import DEFAULT_CATALOG, Rules, get_sensor_type
from rackgauge.operators import lookups
from rackgauge.sources.lake import EVENT_KEYS, Lake

# Sort columns that define chronological order in each zone.
_ZONE_SORT_COLUMNS = {
    "consumption": ("window_start",),
    "curated": ("event_time", "timestamp", "value"),
}


def read_zone_with_fallback(
    lake: Lake,
    sensor: str | None = None,
    zones: Sequence[str] = ("consumption", "curated"),
) -> tuple[str, DataFrame]:
    """Return the name and rows of the first existing, non-empty zone, falling back to the last."""
    zone = next(
        (name for name in zones[:-1] if not getattr(lake, name).is_empty()), zones[-1]
    )
    return zone, getattr(lake, zone).read(sensor)


def get_latest_reading(
    lake: Lake, sensor: str, catalog: Rules = DEFAULT_CATALOG
) -> DataFrame:
    """Return a sensor's latest reading, scanning only its most recent date partition.

    Raises ``UnknownSensorError`` if the sensor is not in the catalog.
    """
    get_sensor_type(sensor, catalog)
    event_date = F.make_date(*EVENT_KEYS)
    max_date = _list_file_dates(lake, sensor).agg(F.max("day")).first()[0]
    readings = lake.curated.read(sensor)
    return lookups.latest_reading(
        readings.filter(event_date >= max_date) if max_date else readings
    )


def read_anomalies(
    lake: Lake,
    sensor: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read curated anomalies, optionally filtered by sensor and by start <= event_time < end."""
    return lookups.list_anomalies(lake.curated.read(sensor), sensor, start, end)


def preview_sensor(
    lake: Lake, sensor: str, n: int = 5, catalog: Rules = DEFAULT_CATALOG
) -> DataFrame:
    """Return a sensor's ``n`` earliest windows, or its earliest readings if no windows exist yet.

    ``record`` is the stored row as JSON; the other columns have the same meaning for either source
    ``zone``. Raises ``UnknownSensorError`` if the sensor is not in the catalog.
    """
    get_sensor_type(sensor, catalog)
    zone, df = read_zone_with_fallback(lake, sensor)
    if zone == "curated":
        # Files are never empty, so the dates of the first n files cover the first n readings.
        nth_file = (
            _list_file_dates(lake, sensor).orderBy("day").offset(max(n - 1, 0)).first()
        )
        df = df.filter(F.make_date(*EVENT_KEYS) <= nth_file.day) if nth_file else df
    sort_cols = [F.asc_nulls_last(name) for name in _ZONE_SORT_COLUMNS[zone]]
    preview_df = lookups.add_json_record(df.orderBy(*sort_cols).limit(n))
    if zone == "consumption":
        row_time = F.col("window_start")
        max_value = F.col("max")
        obs_count = F.col("obs_count")
    else:
        row_time = F.col("event_time")
        max_value = F.col("value")
        obs_count = F.lit(1)
    return preview_df.select(
        F.lit(zone).alias("zone"),
        "sensor",
        F.row_number().over(Window.orderBy(*sort_cols)).alias("place"),
        row_time.alias("row_time"),
        max_value.alias("max_value"),
        obs_count.cast("bigint").alias("obs_count"),
        "record",
    )


def _list_file_dates(lake: Lake, sensor: str) -> DataFrame:
    """Return the event date (``day``) of each of a sensor's curated files, excluding nulls."""
    sensor_files = lake.curated.files(sensor).filter(F.col("sensor") == sensor)
    return sensor_files.select(F.make_date(*EVENT_KEYS).alias("day")).dropna()
