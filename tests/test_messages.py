"""Tests for payload decoding, encoding and validation. The corrupt payloads are synthetic."""

import math

import pytest

from rackgauge.catalog import build_sensor_catalog
from rackgauge.functions.payloads import peek_timestamp
from rackgauge.operators.messages import (
    profile_fields,
    parse_readings,
    validate,
    parse_extra_fields,
)
from rackgauge.schemas import READING_FIELDS
from rackgauge.sources.topic import encode_messages
from tests.builders import messages, reading, make_raw_readings, values
from tests.compare import assert_same_rows


def decoded_fields(spark, payload):
    """Return the non-null decoded fields, or None if the payload is malformed."""
    row = parse_readings(messages(spark, [payload])).first()
    fields = {name: row[name] for name in READING_FIELDS if row[name] is not None}
    assert not (row.malformed and fields)
    return None if row.malformed else fields


@pytest.mark.parametrize(
    "payload",
    [
        None,
        b"",
        b"  ",
        b"null",
        b"42",
        b'"text"',
        b'[{"value": 1}]',
        b'{"value": 1',
        b'{"value": 1}}',
        b'{"value": 1} trailing',
        b'{"value": 1}{"value": 2}',
        b'{"value": 1}, "more": 2',
        b'{"value": 1}],"x":[',
        b'{"value": 1}],"complete":true} junk',
        b'],"readings":[{"value": 1}',
        b'{"value": 1},{"seal": "guessed"}] junk',
        b'{"value": 1},{"x":[1',
        b"{'value': 1}",
        b'{"sensor": "\xff"}',
    ],
)
def test_payload_is_malformed_unless_single_json_object(spark, payload):
    assert decoded_fields(spark, payload) is None


@pytest.mark.parametrize(
    ("payload", "fields"),
    [
        (b" {}\n", {}),
        (b'{"value": 7, "other": [1], "Sensor": "x"}', {"value": 7.0}),
        (b'{"nested": {"value": 7}}', {}),
        (b'{"value": "7", "unit": "C"}', {"unit": "C"}),
        (b'{"value": {"a": [1]}, "unit": "C"}', {"unit": "C"}),
        (b'{"timestamp": 5.5, "anomaly": "yes", "value": 1e2}', {"value": 100.0}),
        (b'{"timestamp": 99999999999999999999, "anomaly": true}', {"anomaly": True}),
        (b'{"sensor": 4, "source": {"a": 1}}', {"sensor": "4", "source": '{"a":1}'}),
        (b'{"source": "a\\n\\u00fc"}', {"source": "a\nü"}),
        (b'{"value": -Infinity}', {"value": -math.inf}),
        (b'{"value": "Infinity"}', {"value": math.inf}),
        (b'{"value": "+INF"}', {}),
        (b'{"value": Infinity, "x": {"value": "+INF"}}', {"value": math.inf}),
        (b'{"value": 1, "seal": [2]}', {"value": 1.0}),
    ],
)
def test_invalid_field_is_null_without_affecting_other_fields(spark, payload, fields):
    assert decoded_fields(spark, payload) == fields


def test_encode_decode_round_trip(spark):
    edge_case_rows = [
        reading(value=math.nan, source='line\nbreak "😀"'),
        reading(value=-math.inf, timestamp=-(2**63)),
        dict.fromkeys(READING_FIELDS),
        reading(sensor="", unit=" "),
    ]
    readings_df = make_raw_readings(spark, edge_case_rows)
    assert_same_rows(
        parse_readings(encode_messages(readings_df)).select(*READING_FIELDS),
        readings_df,
    )


def test_encoding_rounds_values_unless_rounding_is_disabled(spark):
    readings_df = make_raw_readings(spark, [reading(value=20.126)])
    assert values(parse_readings(encode_messages(readings_df)), "value") == [20.13]
    assert values(
        parse_readings(encode_messages(readings_df, decimals=None)), "value"
    ) == [20.126]


def test_first_failed_check_sets_reject_reason(spark):
    payload_by_reason = {
        "malformed": b"{",
        "missing_field": reading(sensor="lux", timestamp=None),
        "unknown_sensor": reading(value=9999.0, sensor="Temperature"),
        "implausible_value": reading(value=math.nan, timestamp=2**62),
        "bad_time": reading(timestamp=2**62),
        None: reading(source=None, unit=None),
    }
    parsed_df = parse_readings(messages(spark, payload_by_reason.values()))
    validated_df = validate(
        parsed_df, build_sensor_catalog(spark), check_time=True
    ).orderBy("msg_offset")
    assert [row.reject_reason for row in validated_df.collect()] == list(
        payload_by_reason
    )


def test_extra_fields_are_decoded_like_standard_fields(spark):
    expected_by_payload = {
        b'{"value": 1, "battery": {"value": 7, "unit": 5}, "fw": 2}': ("2", (7.0, "5")),
        b'{"battery": {"value": "7", "unit": "%"}, "fw": "a", "value": 1}': (
            "a",
            (None, "%"),
        ),
        b'{"battery": {"value": "+INF"}, "value": 1}': (None, (None, None)),
        b'{"battery": {"value": -Infinity}, "value": 1}': (None, (-math.inf, None)),
        b'{"battery": [{"value": 7}], "fw": "b", "value": 1}': ("b", None),
        b'{"battery": "{}", "FW": "c", "value": 1}': (None, None),
        b'{"fw": "d"} junk': (None, None),
    }
    fields_ddl = "fw string, battery struct<value double, unit string>"
    parsed_df = parse_extra_fields(
        parse_readings(messages(spark, expected_by_payload)), fields_ddl
    )
    rows = parsed_df.orderBy("msg_offset").collect()
    assert [(row.fw, row.battery) for row in rows] == list(expected_by_payload.values())
    assert [row.value for row in rows] == [1.0] * 6 + [None]


def test_field_profile_reports_json_types_and_counts_values_lost_in_decoding(spark):
    payloads = [
        rb'{"value": "1", "unit": null, "v\u0061lue": NaN, "\"": "{\\", "": [{"x": "]"}]}',
        b'{"value": "1", "anomaly": false, "Value": {}, "timestamp": -Infinity}',
        b'{"long": "' + b"\\n" * 25_000 + b'"}',
        b"{}",
        b"[]",
    ]
    profile_df = profile_fields(messages(spark, payloads))
    assert values(profile_df, "field", "kind", "n_messages", "n_lost") == [
        (None, "malformed", 1, 1),
        ("", "array", 1, 1),
        ('"', "string", 1, 1),
        ("Value", "object", 1, 1),
        ("anomaly", "boolean", 1, 0),
        ("long", "string", 1, 1),
        ("timestamp", "number", 1, 1),
        ("unit", "null", 1, 0),
        ("value", "number", 1, 0),
        ("value", "string", 1, 1),
    ]


def test_peek_timestamp_matches_decoded_timestamp(spark):
    valid_payloads = [
        reading(),
        b'{ "timestamp"\n:\t-5 }',
        b'{"timestamp": 9223372036854775807}',
        b'{"timestamp": 1, "timestamp": 2}',
        b'{"meta": {"timestamp": 1}, "timestamp": 2}',
        b'{"unit": "timestamp", "timestamp": 3}',
        b'{"time\\u0073tamp": 4, "meta": {"timestamp": 1}}',
        b'{"a\\"timestamp": 1, "timestamp": 5}',
    ]
    invalid_payloads = [
        None,
        b"",
        b"\xff",
        b'{"timestamp": "1"}',
        b'{"timestamp": 99999999999999999999}',
    ]
    parsed_df = parse_readings(messages(spark, [*valid_payloads, *invalid_payloads]))
    timestamps = values(
        parsed_df.withColumn("peeked", peek_timestamp("msg_value")),
        "timestamp",
        "peeked",
    )
    assert [peeked for _, peeked in timestamps] == [
        decoded for decoded, _ in timestamps
    ]
    assert sum(decoded is not None for decoded, _ in timestamps) == len(valid_payloads)
