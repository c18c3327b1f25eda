"""Jobs for publishing readings to the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackgauge.operators.messages import parse_readings, validate
from rackgauge.operators.scans import Total, running_totals
from rackgauge.schemas import READING_FIELDS
from rackgauge.sources.scratch import materialize
from rackgauge.sources.topic import OFFSET_BLOCK, FolderTopic, Topic


def submit_posts(posts: DataFrame, sensor_types: DataFrame, topic: Topic) -> DataFrame:
    """Validate the payloads in ``body`` and publish the valid ones with their fields unchanged.

    Returns every post with its parsed fields, ``accepted`` and ``reject_reason``.
    """
    validated = validate(parse_readings(posts, "body"), sensor_types).drop(
        "body", "malformed"
    )
    results = materialize(
        validated.withColumn("accepted", F.isnull("reject_reason")), "verdicts"
    )
    topic.publish(
        results.filter("accepted").select(*READING_FIELDS), ordered=False, decimals=None
    )
    return results


def read_with_sequence_numbers(topic: FolderTopic) -> DataFrame:
    """Read messages written by ``publish`` and add ``seq``, a 1-based sequence number per key."""
    aggregates = {"seq": Total(F.sum, F.lit(1))}
    return running_totals(
        topic.read(), ["msg_key"], ["msg_offset"], OFFSET_BLOCK, aggregates
    )
