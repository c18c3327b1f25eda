"""Row-level cleaning and labelling of readings. All functions support both streaming and batch."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackgauge.catalog import DEFAULT_CATALOG, Rules, SensorType
from rackgauge.functions import clock
from rackgauge.functions.readings import (
    PLAUSIBLE_HIGH,
    PLAUSIBLE_LOW,
    violates_alert_rule,
    is_out_of_bounds,
    is_plausible,
)
from rackgauge.operators.joins import join_rules
from rackgauge.schemas import POSITION_KEYS


def filter_plausible(
    readings: DataFrame, low: float = PLAUSIBLE_LOW, high: float = PLAUSIBLE_HIGH
) -> DataFrame:
    """Drop readings whose value is null, NaN or outside the plausible range (error codes)."""
    return readings.filter(is_plausible(low, high))


def with_event_time(readings: DataFrame, millis_col: str = "timestamp") -> DataFrame:
    """Add ``event_time``: the sender's timestamp in whole seconds, null outside years 1 to 9999."""
    return readings.withColumn("event_time", clock.event_time(millis_col))


def flag_anomalies(readings: DataFrame, catalog: Rules = DEFAULT_CATALOG) -> DataFrame:
    """Add ``is_anomaly`` using the catalog's alert bounds, ignoring the sender's anomaly flag."""
    if isinstance(catalog, DataFrame):
        columns = dict.fromkeys([*readings.columns, "is_anomaly"])
        return flag_with_rules(readings, catalog).select(*columns)
    return readings.withColumn("is_anomaly", violates_alert_rule(catalog))


def flag_with_rules(readings: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """Add ``listed``, the alert bounds and ``is_anomaly`` from a table with one rule per sensor."""
    rules = sensor_types.select(
        "sensor", "alert_low", "alert_high", F.lit(True).alias("listed")
    )
    return join_rules(readings, rules).withColumns(
        {
            "listed": F.col("listed").isNotNull(),
            "is_anomaly": is_out_of_bounds(F.col("alert_low"), F.col("alert_high")),
        }
    )


def enrich(readings: DataFrame, catalog: Rules = DEFAULT_CATALOG) -> DataFrame:
    """Keep plausible readings and add ``event_time`` and ``is_anomaly``, as most operators expect."""
    return flag_anomalies(with_event_time(filter_plausible(readings)), catalog)


def filter_with_event_time(readings: DataFrame) -> DataFrame:
    """Keep readings with a valid event time."""
    return readings.filter(clock.is_valid_time())


def filter_with_series_key(readings: DataFrame) -> DataFrame:
    """Keep readings with a complete series key: non-null ``sensor`` and ``source``."""
    return readings.filter(F.col("sensor").isNotNull() & F.col("source").isNotNull())


def filter_nominal(readings: DataFrame, sensor_type: SensorType) -> DataFrame:
    """Keep one sensor type's readings that are within its nominal range (inclusive)."""
    in_range = F.col("value").between(sensor_type.nominal_low, sensor_type.nominal_high)
    return readings.filter((F.col("sensor") == sensor_type.sensor) & in_range)


def nullify_blank_sensor(readings: DataFrame) -> DataFrame:
    """Replace empty sensor names with null, matching the behaviour of zones partitioned by sensor."""
    return readings.withColumn("sensor", F.when(F.col("sensor") != "", F.col("sensor")))


def with_quality_tag(readings: DataFrame) -> DataFrame:
    """Add ``quality`` ('anomaly' or 'ok') to tag flagged readings without dropping them."""
    return readings.withColumn(
        "quality", F.when(F.col("is_anomaly"), "anomaly").otherwise("ok")
    )


def with_event_partitions(readings: DataFrame) -> DataFrame:
    """Add ``event_year``, ``event_month`` and ``event_day``, in UTC."""
    return readings.withColumns(_date_parts("event", F.col("event_time")))


def with_ingest_partitions(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add ``ingest_time`` (processing time by default) and its UTC year, month, day and hour."""
    time = F.current_timestamp() if now is None else F.lit(now)
    return df.withColumns(
        {
            "ingest_time": time,
            **_date_parts("ingest", time),
            "ingest_hour": clock.utc_hour(time),
        }
    )


def curate(readings: DataFrame, catalog: Rules = DEFAULT_CATALOG) -> DataFrame:
    """Prepare readings for the curated zone. Those not read from the topic get null position columns."""
    missing_cols = {
        name: F.lit(None).cast("bigint")
        for name in POSITION_KEYS
        if name not in readings.columns
    }
    return with_event_partitions(
        nullify_blank_sensor(enrich(readings, catalog))
    ).withColumns(missing_cols)


def _date_parts(prefix: str, time: Column) -> dict[str, Column]:
    date = clock.utc_date(time)
    return {
        f"{prefix}_year": F.year(date),
        f"{prefix}_month": F.month(date),
        f"{prefix}_day": F.dayofmonth(date),
    }
