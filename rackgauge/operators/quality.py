"""Data quality metrics for senders and calibration of the alert rule."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackgauge.functions.aggregates import percent
from rackgauge.functions.clock import is_valid_time
from rackgauge.functions.readings import is_plausible
from rackgauge.operators import quantiles
from rackgauge.operators.cleaning import flag_with_rules
from rackgauge.operators.joins import join_rules
from rackgauge.schemas import DEDUP_KEYS
from rackgauge.session import bounded_tasks
from rackgauge.sources.scratch import materialize


def catalog_usage(readings: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """Compare readings with the catalog to find unused or unlisted sensor types and wrong units."""
    expected_units = _expected_units(sensor_types)
    unit_mismatch = ~F.col("unit").eqNullSafe(F.col("expected_unit"))
    usage = (
        join_rules(readings, expected_units)
        .groupBy("sensor")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_distinct("source").alias("n_sources"),
            F.count_if(unit_mismatch).alias("n_other_unit"),
        )
    )
    is_listed = F.col("expected_unit").isNotNull()
    return usage.join(expected_units, "sensor", "full").select(
        "sensor",
        is_listed.alias("listed"),
        F.col("expected_unit").alias("unit"),
        F.zeroifnull("n_readings").alias("n_readings"),
        F.zeroifnull("n_sources").alias("n_sources"),
        F.when(is_listed, F.zeroifnull("n_other_unit")).alias("n_other_unit"),
    )


def source_quality(readings: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """Count duplicates and invalid values, timestamps, sensors and units in each rack's raw data."""
    expected_units = _expected_units(sensor_types)
    is_listed = F.col("expected_unit").isNotNull()
    unit_mismatch = is_listed & ~F.col("unit").eqNullSafe(F.col("expected_unit"))
    per_reading = (
        join_rules(readings, expected_units)
        .groupBy(*DEDUP_KEYS)
        .agg(
            F.count("*").alias("count"),
            F.count_if(~is_listed).alias("n_unknown_sensor"),
            F.count_if(unit_mismatch).alias("n_wrong_unit"),
        )
    )
    per_source = per_reading.groupBy("source").agg(
        F.sum("count").alias("n_rows"),
        _sum_counts_where(F.col("value").isNull()).alias("n_null_value"),
        _sum_counts_where(~is_plausible()).alias("n_implausible"),
        _sum_counts_where(F.col("timestamp").isNull() | ~is_valid_time()).alias(
            "n_bad_time"
        ),
        F.sum("n_unknown_sensor").alias("n_unknown_sensor"),
        F.sum("n_wrong_unit").alias("n_wrong_unit"),
        F.sum(F.col("count") - 1).alias("n_resent"),
        percent(_sum_counts_where(is_plausible()), F.sum("count")).alias("kept_pct"),
    )
    # The grouping keys are nearly unique, so the task count must scale with the row count.
    with bounded_tasks(readings.sparkSession, readings.count()):
        return materialize(per_source, "source-quality")


def flag_agreement(readings: DataFrame) -> DataFrame:
    """Compare the sender's ``anomaly`` flag with ``is_anomaly`` for each sensor type."""
    rule_flag = F.col("is_anomaly")
    sender_flag = F.col("anomaly")
    return readings.groupBy("sensor").agg(
        F.count_if(sender_flag.isNull()).alias("n_no_flag"),
        F.count_if(rule_flag & sender_flag).alias("n_both"),
        F.count_if(rule_flag & ~sender_flag).alias("n_rule_only"),
        F.count_if(~rule_flag & sender_flag).alias("n_sender_only"),
        F.count_if(~rule_flag & ~sender_flag).alias("n_neither"),
        percent(F.count_if(rule_flag == sender_flag), F.count(sender_flag)).alias(
            "agreement_pct"
        ),
    )


def calibrate_thresholds(
    readings: DataFrame,
    sensor_types: DataFrame,
    tails_per_mille: Sequence[int] = (1, 10, 50),
) -> DataFrame:
    """Propose alert thresholds per listed sensor by trimming a given fraction from each tail.

    ``n_proposed`` and ``n_current`` count the alerts under the proposed and current thresholds.
    """
    ranked = (
        flag_with_rules(quantiles.ranked_values(readings, ["sensor"]), sensor_types)
        .filter("listed")
        .withColumn("tail_per_mille", F.explode(F.lit(list(tails_per_mille))))
    )
    in_range = quantiles.is_within_trimmed_range(
        F.floor(F.col("n_all") * F.col("tail_per_mille") / 1000)
    )
    return ranked.groupBy("sensor", "tail_per_mille").agg(
        F.sum("n").alias("n_readings"),
        F.min(F.when(in_range, F.col("value"))).alias("proposed_low"),
        F.max(F.when(in_range, F.col("value"))).alias("proposed_high"),
        quantiles.count_where(~in_range).alias("n_proposed"),
        quantiles.count_where(F.col("is_anomaly")).alias("n_current"),
    )


def _expected_units(sensor_types: DataFrame) -> DataFrame:
    return sensor_types.select("sensor", F.col("unit").alias("expected_unit"))


def _sum_counts_where(condition: Column) -> Column:
    """Sum ``count`` over the groups that satisfy ``condition``."""
    return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
