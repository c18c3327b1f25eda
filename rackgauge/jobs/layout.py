"""Namespaced partition layout for a lake shared across sources, domains and use cases.

raw/source=kafka/topic=sensor-events/year=YYYY/month=MM/day=DD/hour=HH
curated/domain=iot/sensor_type=X/year=YYYY/month=MM/day=DD
consumption/use_case=sensor_averages/sensor_type=X/year=YYYY/month=MM
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackgauge.catalog import DEFAULT_CATALOG, Rules
from rackgauge.functions.clock import utc_date, utc_hour
from rackgauge.jobs.maintenance import upsert
from rackgauge.operators.cleaning import nullify_blank_sensor, enrich
from rackgauge.operators.messages import parse_readings
from rackgauge.operators.windows import WINDOW_KEYS, window_stats
from rackgauge.schemas import READING_FIELDS
from rackgauge.session import run_in_parallel, temporary_settings
from rackgauge.sources.scratch import materialize
from rackgauge.sources.table import UNSORTED_WRITE_SETTINGS, MaintainedTable
from rackgauge.sources.topic import DEFAULT_TOPIC


@dataclass(frozen=True)
class Namespace:
    """Static values for the top-level partition columns."""

    source: str = "kafka"
    topic: str = DEFAULT_TOPIC
    domain: str = "iot"
    use_case: str = "sensor_averages"


DEFAULT_NAMESPACE = Namespace()


def write_namespaced_lake(
    messages_df: DataFrame,
    root: str,
    namespace: Namespace = DEFAULT_NAMESPACE,
    catalog: Rules = DEFAULT_CATALOG,
) -> dict[str, MaintainedTable]:
    """Append messages and their readings to the zones under ``root`` and upsert window aggregates.

    The raw zone stores payloads undecoded, so its ``source`` partition column doesn't collide with
    a reading's ``source`` field, which identifies the rack.
    """

    def build_zone_table(
        name: str, df: DataFrame, partition_cols: Mapping[str, Column]
    ) -> MaintainedTable:
        return MaintainedTable(
            df.sparkSession,
            f"{root}/{name}",
            df.schema.toDDL(),
            partition_by=tuple(partition_cols),
            format="json" if name == "raw" else "parquet",
            free_text_key="sensor_type" if "sensor_type" in partition_cols else None,
        )

    def append(
        name: str, df: DataFrame, partition_cols: Mapping[str, Column]
    ) -> MaintainedTable:
        output_df = df.withColumns(partition_cols)
        table = build_zone_table(name, output_df, partition_cols)
        table.append(output_df)
        return table

    source_cols = {"source": F.lit(namespace.source), "topic": F.lit(namespace.topic)}
    domain_cols = {"domain": F.lit(namespace.domain), "sensor_type": F.col("sensor")}
    decoded_df = parse_readings(messages_df).select(*READING_FIELDS)
    readings_df = nullify_blank_sensor(enrich(decoded_df, catalog))
    # Wrap both writes, or the first to finish would revert a setting the other was planned with.
    with temporary_settings(messages_df.sparkSession, UNSORTED_WRITE_SETTINGS):
        raw, curated = run_in_parallel(
            messages_df.sparkSession,
            [
                partial(
                    append,
                    "raw",
                    messages_df,
                    source_cols | _time_partition_columns("arrived_at", "hour"),
                ),
                partial(
                    append,
                    "curated",
                    readings_df,
                    domain_cols | _time_partition_columns("event_time", "day"),
                ),
            ],
        )

    use_case_cols = {
        "use_case": F.lit(namespace.use_case),
        "sensor_type": F.col("sensor"),
    }
    monthly_partition_cols = use_case_cols | _time_partition_columns(
        "window_start", "month"
    )
    domain_df = curated.read().filter(F.col("domain") == namespace.domain)
    windows_df = materialize(
        window_stats(domain_df).withColumns(monthly_partition_cols), "windows"
    )
    consumption = build_zone_table("consumption", windows_df, monthly_partition_cols)
    upsert(consumption, windows_df, ["use_case", *WINDOW_KEYS])
    return {"raw": raw, "curated": curated, "consumption": consumption}


def count_rows_per_partition(table: MaintainedTable) -> DataFrame:
    """Return ``n_rows`` per unescaped partition path (``folder``), with nulls shown as 'null'."""
    path_segments = [F.format_string(f"{key}=%s", key) for key in table.partition_by]
    counts_df = (
        table.read().groupBy(*table.partition_by).agg(F.count("*").alias("n_rows"))
    )
    return counts_df.select(F.concat_ws("/", *path_segments).alias("folder"), "n_rows")


def _time_partition_columns(time_col: str, grain: str) -> dict[str, Column]:
    """Build zero-padded UTC partition columns from year down to ``grain``."""
    date = utc_date(time_col)
    hour = utc_hour(time_col)
    parts = {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.day(date),
        "hour": hour,
    }
    names = list(parts)[: list(parts).index(grain) + 1]
    return {
        name: F.lpad(parts[name].cast("string"), 4 if name == "year" else 2, "0")
        for name in names
    }
