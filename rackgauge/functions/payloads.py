"""The wire format: a reading is one UTF-8 JSON object, keyed by its sensor type."""

import secrets
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructField, StructType

from rackgauge import schemas

_ENVELOPE_SCHEMA = f"array<struct<{schemas.READING_SCHEMA}, seal string>>"
_SENTINEL = secrets.token_hex(8)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
# Infinity literals that Spark's parser accepts but the wire format doesn't allow.
_NONSTANDARD_INFINITIES = ("+INF", "-INF", "+Infinity")
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_JSON_TYPE_BY_FIRST_CHAR = {
    "n": "null",
    "t": "boolean",
    "f": "boolean",
    "s": "string",
    "[": "array",
    "{": "object",
}


def parse_envelope(payload: str) -> Column:
    """Parse a string or binary column as the first element of a JSON array ending in a sentinel.

    On its own, ``from_json`` ignores trailing content and returns the same row for an empty
    object as for invalid JSON. The envelope distinguishes these in a single pass: the sentinel is
    its second and last element only if the payload is one JSON value. A payload that closes the
    array itself can't forge the sentinel, which is randomly generated per process.
    """
    text = F.try_validate_utf8(F.col(payload).cast("string"))
    envelope_json = F.concat(F.lit("["), text, F.lit(f',{{"seal":"{_SENTINEL}"}}]'))
    return F.from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)


def unpack_envelope(envelope: Column, payload: str) -> list[Column]:
    """Extract the six reading fields, each null on a type mismatch, and a ``malformed`` flag.

    A payload that isn't exactly one JSON object is malformed, and all its fields are null.
    """
    reading = F.get(envelope, 0)
    has_sentinel = F.get(envelope, 1)["seal"].eqNullSafe(_SENTINEL) & (
        F.array_size(envelope) == 2
    )
    is_object = reading.isNotNull() & has_sentinel
    fields = {name: reading[name] for name in schemas.READING_FIELDS}
    raw_value = F.from_json(
        F.col(payload).cast("string"), "value string", _STRICT_JSON_OPTIONS
    )["value"]
    fields["value"] = _nullify_nonstandard_infinity(fields["value"], raw_value)
    return [
        *(F.when(is_object, field).alias(name) for name, field in fields.items()),
        (~is_object).alias("malformed"),
    ]


def peek_timestamp(payload: str) -> Column:
    """Extract ``timestamp`` as a sort key; arbitrary or null if full decoding would yield none.

    Fast path: if the payload has no escapes and the field name occurs exactly once, the number
    after it is the only candidate, so a regex suffices. Other payloads fall back to JSON parsing.
    """
    text = F.col(payload).cast("string")
    name = '"timestamp"'
    use_fast_path = ~text.contains("\\") & (F.regexp_count(text, F.lit(name)) == 1)
    timestamp = F.regexp_extract(text, rf"{name}\s*:\s*(-?\d+)", 1).try_cast("bigint")
    return F.when(use_fast_path, timestamp).otherwise(
        F.get(parse_envelope(payload), 0)["timestamp"]
    )


def decode_fields(payload: str, fields_ddl: str) -> Column:
    """Decode the extra fields in ``fields_ddl`` from a well-formed payload into a struct.

    As with the six standard fields, a type mismatch nulls only that field, even in nested objects.
    """

    def doubles_to_strings(dtype: DataType) -> DataType:
        if isinstance(dtype, StructType):
            return StructType(
                [StructField(f.name, doubles_to_strings(f.dataType)) for f in dtype]
            )
        return StringType() if dtype == DoubleType() else dtype

    def sanitize(dtype: DataType, value: Column, raw_value: Column) -> Column:
        if isinstance(dtype, StructType):
            children = (
                sanitize(f.dataType, value[f.name], raw_value[f.name]) for f in dtype
            )
            return F.when(value.isNotNull(), F.struct(*children).cast(dtype))
        return (
            _nullify_nonstandard_infinity(value, raw_value)
            if dtype == DoubleType()
            else value
        )

    schema = StructType.fromDDL(fields_ddl)
    text = F.col(payload).cast("string")
    raw_value = F.from_json(text, doubles_to_strings(schema), _STRICT_JSON_OPTIONS)
    parsed_once = F.array(F.from_json(text, schema, _STRICT_JSON_OPTIONS))
    return F.transform(parsed_once, lambda value: sanitize(schema, value, raw_value))[0]


def infer_field_types(payload: str) -> Column:
    """List each top-level ``field`` of a valid payload and its last value's type as ``kind``."""
    # Prefix every JSON string (key or value) so that "4" and 4 stay distinct when read as strings.
    prefixed_json = F.regexp_replace(
        F.col(payload).cast("string"), _JSON_STRING, '"s$1"'
    )
    entries = F.map_entries(
        F.from_json(prefixed_json, "map<string, string>", _STRICT_JSON_OPTIONS)
    )
    type_map = F.create_map(
        *map(F.lit, chain.from_iterable(_JSON_TYPE_BY_FIRST_CHAR.items()))
    )

    def infer_entry_type(entry: Column) -> Column:
        first_char = F.coalesce(entry["value"], F.lit("null")).substr(1, 1)
        json_type = F.coalesce(type_map[first_char], F.lit("number"))
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("field"), json_type.alias("kind")
        )

    def deduplicate_and_infer(reversed_entries: Column) -> Column:
        def is_first_occurrence(entry: Column, index: Column) -> Column:
            return F.array_position(reversed_entries["key"], entry["key"]) == index + 1

        return F.transform(
            F.filter(reversed_entries, is_first_occurrence), infer_entry_type
        )

    return F.transform(F.array(F.reverse(entries)), deduplicate_and_infer)[0]


def _nullify_nonstandard_infinity(number: Column, raw_value: Column) -> Column:
    """Null out nonstandard infinities. Raw text is checked only for the rare infinite values."""
    is_nonstandard = (F.abs(number) == float("inf")) & raw_value.isin(
        *_NONSTANDARD_INFINITIES
    )
    return F.when(~is_nonstandard, number)


def encode_key() -> Column:
    """Encode a reading's sensor type as its message key."""
    return F.col("sensor").cast("binary")


def encode_payload(decimals: int | None = 2) -> Column:
    """Serialize a reading to JSON bytes, rounding its value unless ``decimals`` is None."""
    reading = F.struct(*schemas.READING_FIELDS)
    if decimals is not None:
        # Skip bround's slow decimal conversion for values that are already rounded.
        value, scale = F.col("value"), 10.0**decimals
        rounded = F.when(F.rint(value * scale) / scale == value, value)
        reading = reading.withField(
            "value", rounded.otherwise(F.bround(value, decimals))
        )
    return F.to_json(reading).cast("binary")
