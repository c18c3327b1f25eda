"""Tests for file-backed topics and for Kafka behavior that can be checked without a broker."""

from itertools import pairwise
from random import Random

from pyspark.sql import functions as F

from rackgauge import schemas
from rackgauge.catalog import build_sensor_catalog
from rackgauge.jobs.publishing import read_with_sequence_numbers, submit_posts
from rackgauge.operators.messages import parse_readings
from rackgauge.session import create_local_df
from rackgauge.sources.topic import KafkaTopic, open_topic
from tests.builders import (
    START_MS,
    at,
    publish_payloads,
    messages,
    reading,
    make_raw_readings,
    values,
)


def test_second_publish_appends_after_first(spark, topic):
    topic.publish(
        make_raw_readings(
            spark, [reading(9, 2.0), reading(8, 1.0), reading(sensor="humidity")]
        )
    )
    topic.publish(make_raw_readings(spark, [reading(0, 3.0)]))
    published_df = parse_readings(read_with_sequence_numbers(topic)).where(
        "sensor = 'temperature'"
    )
    assert values(published_df, "seq", "value") == [(1, 1.0), (2, 2.0), (3, 3.0)]
    assert len(set(values(published_df, "msg_partition"))) == 1


def test_only_accepted_posts_are_published_and_unchanged(spark, topic):
    valid_body = '{"sensor": "humidity", "value": 50.125, "timestamp": 1}'
    posts = [
        {"post_id": n, "body": body}
        for n, body in enumerate([valid_body, valid_body, "{}"])
    ]
    results_df = submit_posts(
        create_local_df(spark, posts, schemas.POST_SCHEMA),
        build_sensor_catalog(spark),
        topic,
    )
    assert values(results_df, "post_id", "accepted") == [
        (0, True),
        (1, True),
        (2, False),
    ]
    assert (
        values(parse_readings(topic.read()), "msg_key", "value")
        == [(b"humidity", 50.125)] * 2
    )


def test_kafka_reads_from_earliest_offset_and_writes_with_acks_all(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092")
    read_options = topic.read_options(500)
    write_options = topic.write_options()
    assert read_options["kafka.bootstrap.servers"] == "one:9092,two:9092"
    assert read_options["subscribe"] == write_options["topic"] == "sensor-events"
    assert read_options["startingOffsets"] == "earliest"
    assert read_options["maxOffsetsPerTrigger"] == "500"
    assert write_options["kafka.acks"] == "all"
    assert write_options["kafka.max.in.flight.requests.per.connection"] == "1"


def test_kafka_records_are_converted_to_message_schema(spark):
    kafka_schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages_df = KafkaTopic.as_messages(create_local_df(spark, [], kafka_schema))
    assert (
        messages_df.dtypes == create_local_df(spark, [], schemas.MESSAGE_SCHEMA).dtypes
    )


def test_kafka_publishes_time_ordered_batches_partitioned_by_key(spark, monkeypatch):
    sent_batches = []

    def fake_send(_, messages_df):
        readings_df = parse_readings(messages_df).withColumn(
            "task", F.spark_partition_id()
        )
        sent_batches.append(
            readings_df.select("sensor", "timestamp", "task").toPandas()
        )

    monkeypatch.setattr(KafkaTopic, "send", fake_send)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = [
        reading(minute, sensor=f"s{minute % 9}")
        for minute in Random(1).sample(range(90), 90)
    ]
    KafkaTopic(session, "unused:9092").publish(make_raw_readings(session, rows))

    assert len(sent_batches) > 1
    assert sum(map(len, sent_batches)) == 90
    assert all(
        prev.timestamp.max() < curr.timestamp.min()
        for prev, curr in pairwise(sent_batches)
    )
    for batch in sent_batches:
        assert batch.task.nunique() > 1
        for _, sensor_rows in batch.groupby("sensor"):
            assert sensor_rows.task.nunique() == 1
            assert sensor_rows.timestamp.is_monotonic_increasing


def test_time_range_filter_is_pushed_down_to_source(spark, topic, capsys):
    options = open_topic(spark, "kafka://one:9092").read_options(period=(at(0), at(1)))
    assert "startingOffsets" not in options
    assert options["startingTimestamp"] == str(START_MS)
    assert options["endingTimestamp"] == str(START_MS + 60_000)
    publish_payloads(topic, reading())
    assert topic.read((at(-1), at(0))).isEmpty()
    topic.read((at(0), at(1))).explain("formatted")
    assert "GreaterThanOrEqual(arrived_at" in capsys.readouterr().out


def test_offsets_continue_after_externally_written_files(spark, topic):
    external_df = messages(spark, [reading(0, 1.0)]).withColumn(
        "msg_offset", F.lit(2**40)
    )
    external_df.write.parquet(topic.path)
    topic.publish(make_raw_readings(spark, []))
    topic.publish(make_raw_readings(spark, [reading(0, 2.0)]))
    assert values(
        parse_readings(read_with_sequence_numbers(topic)), "seq", "value"
    ) == [(1, 1.0), (2, 2.0)]
