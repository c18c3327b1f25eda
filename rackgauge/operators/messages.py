"""Parse message payloads into typed readings and validate them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackgauge.functions.clock import is_valid_time
from rackgauge.functions.payloads import (
    decode_fields,
    infer_field_types,
    unpack_envelope,
    parse_envelope,
)
from rackgauge.functions.readings import is_plausible
from rackgauge.operators.joins import join_rules
from rackgauge.schemas import READING_FIELDS


def parse_readings(messages: DataFrame, payload_col: str = "msg_value") -> DataFrame:
    """Add the six reading fields and ``malformed`` to every row. Invalid payloads never raise."""
    # The generator blocks predicate pushdown, which would re-parse the payload for each filter.
    parsed = messages.withColumn(
        "envelope", F.explode(F.array(parse_envelope(payload_col)))
    )
    return parsed.select(
        *messages.columns, *unpack_envelope(F.col("envelope"), payload_col)
    )


def parse_extra_fields(
    parsed: DataFrame, schema: str, payload_col: str = "msg_value"
) -> DataFrame:
    """Decode extra fields of parsed messages. ``schema`` is a DDL string and may be empty."""
    if not schema:
        return parsed
    decoded = F.when(~F.col("malformed"), decode_fields(payload_col, schema))
    return parsed.select("*", F.inline(F.array(decoded)))


def profile_fields(messages: DataFrame) -> DataFrame:
    """Return message counts and first/last seen times per top-level ``field`` and JSON ``kind``.

    ``n_lost`` counts the non-null values that the decoder ignores or can't parse. Malformed
    payloads are reported together in a separate row.
    """
    malformed = F.struct(F.lit(None).alias("field"), F.lit("malformed").alias("kind"))
    types = F.when(F.col("malformed"), F.array(malformed)).otherwise(
        infer_field_types("msg_value")
    )
    null_checks = (
        F.when(F.col("field") == name, F.isnull(name)) for name in READING_FIELDS
    )
    is_lost = (F.col("kind") != "null") & F.coalesce(*null_checks, F.lit(True))
    return (
        parse_readings(messages)
        .select("arrived_at", *READING_FIELDS, F.inline(types))
        .groupBy("field", "kind")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(is_lost).alias("n_lost"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


def validate(
    parsed: DataFrame, sensor_types: DataFrame, check_time: bool = False
) -> DataFrame:
    """Add ``reject_reason``: the first failed validation check, or null for a valid row."""
    known_sensors = sensor_types.select("sensor", F.lit(True).alias("listed"))
    incomplete = (
        F.col("sensor").isNull() | F.col("value").isNull() | F.col("timestamp").isNull()
    )
    reason = (
        F.when(F.col("malformed"), "malformed")
        .when(incomplete, "missing_field")
        .when(F.col("listed").isNull(), "unknown_sensor")
        .when(~is_plausible(), "implausible_value")
    )
    if check_time:
        reason = reason.when(~is_valid_time(), "bad_time")
    joined = join_rules(parsed, known_sensors)
    return joined.select(*parsed.columns, reason.alias("reject_reason"))


def filter_valid(parsed: DataFrame, sensor_types: DataFrame | None) -> DataFrame:
    """Return the rows that pass all validation checks, including the timestamp check.

    Validation is skipped if ``sensor_types`` is None.
    """
    if sensor_types is None:
        return parsed
    validated = validate(parsed, sensor_types, check_time=True)
    return validated.filter(F.isnull("reject_reason")).drop("reject_reason")
