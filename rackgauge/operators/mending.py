"""Corrections for misconfigured senders: sensor names, units and timestamp precision.

The lake stores readings as they were sent. These optional corrections recover readings that would
otherwise have an unknown sensor name, lack a valid event time or raise false alarms.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackgauge.functions.clock import PLAUSIBLE_TIME_RANGE
from rackgauge.functions.readings import is_plausible
from rackgauge.operators.cleaning import flag_anomalies, flag_with_rules
from rackgauge.operators.joins import join_rules


def correct_readings(
    readings: DataFrame, sensor_types: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Correct raw readings and flag the changes in ``renamed``, ``converted`` and ``retimed``.

    ``conversions`` maps a sensor type and raw unit to an offset and a factor, applied in that
    order. Unrecognised values are left unchanged, and no rows are dropped. Supports streaming.
    """
    corrected = _correct_timestamp(
        _convert_unit(
            _normalize_sensor_name(readings, sensor_types), sensor_types, conversions
        )
    )
    return corrected.select(*readings.columns, "renamed", "converted", "retimed")


def correction_impact(
    readings: DataFrame, sensor_types: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Count corrections, and the false and missed alarms they reveal, per listed sensor type."""
    is_alarm = is_plausible() & F.col("is_anomaly")
    was_alarm = F.col("alarmed")
    baseline = flag_anomalies(readings, sensor_types).withColumn("alarmed", is_alarm)
    return (
        flag_with_rules(
            correct_readings(baseline, sensor_types, conversions), sensor_types
        )
        .filter("listed")
        .groupBy("sensor")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(fix).alias(f"n_{fix}")
                for fix in ("renamed", "converted", "retimed")
            ),
            F.count_if(was_alarm & ~is_alarm).alias("n_false_alarms"),
            F.count_if(~was_alarm & is_alarm).alias("n_missed_alarms"),
        )
    )


def _normalize_sensor_name(readings: DataFrame, sensor_types: DataFrame) -> DataFrame:
    raw_name = F.col("sensor")
    join_key = _normalize_text(raw_name).alias("spelling")
    catalog_names = sensor_types.groupBy(join_key).agg(
        F.collect_set(raw_name).alias("names")
    )
    name = F.when(~F.array_contains("names", raw_name), F.array_min("names")).otherwise(
        raw_name
    )
    joined = join_rules(readings.select("*", join_key), catalog_names, on=["spelling"])
    return joined.withColumns({"sensor": name, "renamed": ~name.eqNullSafe(raw_name)})


def _convert_unit(
    readings: DataFrame, sensor_types: DataFrame, conversions: DataFrame
) -> DataFrame:
    unit = F.col("unit")
    target = F.col("wanted")
    value = F.col("value")
    is_known = F.col("unit_factor").isNotNull() | (
        _normalize_text(unit) == _normalize_text(target)
    )
    should_convert = F.coalesce((unit != target) & is_known, F.lit(False))
    converted_value = F.round((value + F.col("unit_offset")) * F.col("unit_factor"), 2)
    updates = {
        "value": F.coalesce(F.when(should_convert, converted_value), value),
        "unit": F.when(should_convert, target).otherwise(unit),
        "converted": should_convert,
    }
    joined = join_rules(readings, sensor_types.select("sensor", unit.alias("wanted")))
    return join_rules(joined, conversions, on=["sensor", "unit"]).withColumns(updates)


def _correct_timestamp(readings: DataFrame) -> DataFrame:
    raw_ts = F.col("timestamp")
    min_secs, max_secs = (int(time.timestamp()) for time in PLAUSIBLE_TIME_RANGE)
    millis = F.when(raw_ts.between(min_secs, max_secs), raw_ts * 1000)
    for scale in (10**6, 10**9):
        truncated = F.call_function("div", raw_ts, F.lit(scale // 1000))
        millis = millis.when(
            raw_ts.between(min_secs * scale, max_secs * scale), truncated
        )
    updates = {"timestamp": F.coalesce(millis, raw_ts), "retimed": millis.isNotNull()}
    return readings.withColumns(updates)


def _normalize_text(text: Column) -> Column:
    return F.lower(F.trim(text))
