"""Test topic delivery audits on message sets small enough to verify by hand."""

from rackgauge import schemas
from rackgauge.operators import delivery
from rackgauge.operators.cleaning import enrich
from rackgauge.operators.messages import parse_readings
from rackgauge.session import create_local_df
from tests.builders import at, make_message, reading, values


def make_arrivals(spark, *minute_pairs):
    """Build enriched readings from (event time, arrival time) pairs given in minutes."""
    rows = [
        make_message(reading(event_minute), arrived_at=at(arrival_minute))
        for event_minute, arrival_minute in minute_pairs
    ]
    return enrich(parse_readings(create_local_df(spark, rows, schemas.MESSAGE_SCHEMA)))


def test_detects_gaps_and_out_of_order_messages_across_offset_buckets(spark):
    boundary = 2**20
    rows = [
        make_message(reading(5), msg_offset=boundary - 1),
        make_message(reading(4), msg_offset=boundary),
        make_message(reading(4), msg_offset=boundary + 1, msg_key=None),
        make_message(None, msg_offset=boundary + 3),
        make_message(None, msg_offset=boundary + 4),
        make_message(reading(3), msg_offset=2 * boundary),
    ]
    audit = delivery.audit_delivery(
        create_local_df(spark, rows, schemas.MESSAGE_SCHEMA)
    ).first()
    assert (audit.n_missing, audit.n_holes) == (boundary - 4, 2)
    assert (audit.n_resent, audit.n_wrong_key, audit.n_out_of_order) == (1, 1, 2)


def test_peak_load_breaks_ties_by_earliest_second_and_lowest_partition(spark):
    rows = [
        make_message(payload, arrived_at=at(minute), msg_partition=partition)
        for minute, partition in [(30, 1), (10, 2)]
        for payload in (b"abc", None)
    ]
    peak_load_df = delivery.compute_peak_load(
        create_local_df(spark, rows, schemas.MESSAGE_SCHEMA)
    )
    metrics = values(
        peak_load_df, "n_bytes", "peak_second", "busiest_partition", "busiest_share_pct"
    )
    assert metrics == [(6, at(10), 1, 50.0)]


def test_lag_of_exactly_two_minutes_is_not_late(spark):
    lag_df = delivery.arrival_lag(make_arrivals(spark, (1, 0), (0, 0), (0, 2), (0, 3)))
    assert values(lag_df, "median_lag_ms", "p95_lag_ms", "n_late", "n_ahead") == [
        (0, 180_000, 1, 1)
    ]


def test_watermark_depends_only_on_earlier_arrivals(spark):
    loss_df = delivery.lateness_loss(
        make_arrivals(spark, (7, 10), (0, 10), (1, 11)), [0, 2, 3]
    )
    assert values(loss_df, "delay_minutes", "n_lost") == [(0, 1), (2, 1), (3, 0)]
