"""Client queries over flagged readings, evaluated individually or in bulk from a request log."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackgauge.catalog import DEFAULT_CATALOG, Catalog
from rackgauge.functions import clock
from rackgauge.operators.scans import (
    Total,
    sum_in_period,
    totals_as_of,
    totals_at_period_ends,
)
from rackgauge.sources.lake import EVENT_KEYS

ROUTES = ("health", "sensors", "latest", "stats", "anomalies")

# Each slice holds a sensor type's readings from all racks, so slices are kept short.
_SLICE = timedelta(minutes=10)


def latest_reading(readings: DataFrame, keys: Sequence[str] = ("sensor",)) -> DataFrame:
    """Return the latest reading per key. Ties go to the greatest source, then value, then unit."""
    sort_columns = ["timestamp", "source", "value", "unit", "is_anomaly"]
    latest_agg = F.max(F.struct(*(name for name in sort_columns if name not in keys)))
    latest = (
        readings.filter(clock.is_valid_time())
        .groupBy(*keys)
        .agg(latest_agg.alias("newest"))
    )
    return latest.select(*keys, "newest.*").withColumn("event_time", clock.event_time())


def list_anomalies(
    curated: DataFrame,
    sensor: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return anomalous readings, optionally filtered by sensor and start <= event_time < end.

    Naive datetimes are treated as UTC. Spark can't derive day partitions from a time range, so
    the range is also applied to the partition keys to enable partition pruning.
    """
    anomalies = curated.filter("is_anomaly")
    event_date = F.make_date(*EVENT_KEYS)
    if sensor is not None:
        anomalies = anomalies.filter(F.col("sensor") == sensor)
    if start is not None:
        start = _to_utc(start)
        anomalies = anomalies.filter(
            (event_date >= start.date()) & (F.col("event_time") >= start)
        )
    if end is not None:
        last = _to_utc(end) - timedelta.resolution
        anomalies = anomalies.filter(
            (event_date <= last.date()) & (F.col("event_time") <= last)
        )
    return anomalies


def add_json_record(df: DataFrame) -> DataFrame:
    """Add ``record``: the row serialized as a JSON object, with timestamps as UTC strings."""
    options = {"timeZone": "UTC", "ignoreNullFields": "false"}
    return df.withColumn("record", F.to_json(F.struct("*"), options))


def answer_latest_requests(
    requests: DataFrame, readings: DataFrame, catalog: Catalog = DEFAULT_CATALOG
) -> DataFrame:
    """Look up the latest reading for each request's sensor as of ``requested_at``.

    ``status`` is 'ok', 'no_data' or 'unknown_sensor'. Ties go to the greatest source, then value.
    """
    is_known = F.col("sensor").isin([entry.sensor for entry in catalog])
    latest = F.max(F.struct("timestamp", "source", "value")).alias("reading")
    facts = (
        readings.filter(is_known)
        .groupBy(F.col("timestamp").alias("time"), "sensor")
        .agg(latest)
    )
    # The as-of join matches strictly earlier rows, so add 1 ms to include the request time.
    probes = requests.withColumn("time", F.unix_millis("requested_at") + 1)
    totals = {"reading": Total(F.max, F.col("reading"))}
    joined = totals_as_of(probes, facts, ["sensor"], clock.to_millis(_SLICE), totals)
    status = (
        F.when(F.col("reading").isNotNull(), "ok")
        .when(is_known, "no_data")
        .otherwise("unknown_sensor")
    )
    return joined.select(
        "lookup_id",
        status.alias("status"),
        "reading.source",
        "reading.timestamp",
        "reading.value",
    )


def answer_anomaly_requests(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the anomaly count and the first and last anomaly time in each request's period.

    A null sensor matches all sensors, and a null start or end leaves that side unbounded.
    """
    sensor_or_wildcard = F.explode(F.array("sensor", F.lit(None)))
    per_second = (
        readings.filter("is_anomaly")
        .select(
            sensor_or_wildcard.alias("sensor"),
            F.unix_micros("event_time").alias("time"),
        )
        .groupBy("sensor", "time")
        .count()
    )
    periods = requests.select(
        "lookup_id",
        "sensor",
        F.unix_micros("range_start").alias("start"),
        F.unix_micros("range_end").alias("end"),
    )
    totals = {
        "n": Total(F.sum, F.col("count")),
        "previous": Total(F.max, F.col("time")),
        "next": Total(F.min, F.col("time"), "from"),
    }
    joined = totals_at_period_ends(
        periods, per_second, ["sensor"], clock.to_micros(_SLICE), totals
    )
    has_anomalies = sum_in_period("n") > 0
    return joined.select(
        "lookup_id",
        sum_in_period("n").alias("n_anomalies"),
        F.when(has_anomalies, F.timestamp_micros("at_start.next")).alias(
            "first_anomaly"
        ),
        F.when(has_anomalies, F.timestamp_micros("at_end.previous")).alias(
            "last_anomaly"
        ),
    )


def request_outcomes(
    requests: DataFrame, catalog: Catalog = DEFAULT_CATALOG
) -> DataFrame:
    """Count requests per hour, route and ``outcome``: 'ok' or the first validation failure."""
    route, sensor = F.col("route"), F.col("sensor")
    is_listed = sensor.isNotNull() & sensor.isin([entry.sensor for entry in catalog])
    is_anomaly_route = route == "anomalies"
    needs_sensor_check = route.isin("latest", "stats") | (
        is_anomaly_route & sensor.isNotNull()
    )
    outcome = (
        F.when(route.isNull() | ~route.isin(*ROUTES), "unknown_route")
        .when(needs_sensor_check & ~is_listed, "unknown_sensor")
        .when(
            is_anomaly_route & (F.col("range_start") > F.col("range_end")),
            "reversed_range",
        )
        .otherwise("ok")
    )
    hour_start = clock.floor_time("requested_at", clock.HOUR).alias("hour_start")
    per_outcome = requests.groupBy(hour_start, route, outcome.alias("outcome"))
    return per_outcome.agg(F.count("*").alias("n_requests"))


def _to_utc(time: datetime) -> datetime:
    return time.astimezone(UTC) if time.tzinfo else time.replace(tzinfo=UTC)
