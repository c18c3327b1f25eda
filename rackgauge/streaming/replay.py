"""Replay recorded messages to streaming jobs in stages that follow their arrival order."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import Column, DataFrame

from rackgauge.functions import clock
from rackgauge.sources.filesystem import FileSystem
from rackgauge.sources.topic import FolderTopic


def replay_in_stages(
    messages: DataFrame, topic: FolderTopic, stage: Column
) -> Iterator[None]:
    """Publish messages in ascending order of the integer ``stage``, yielding after each stage.

    The input is read once regardless of the number of stages; empty input counts as one stage.
    Run the job to completion after each yield. A continuously running job can report itself idle
    before it discovers the new files, and then process two stages in a single batch.
    """
    staging_dir = f"{topic.path}/_replay-{uuid4().hex}"
    writer = messages.withColumn("stage", stage).write.partitionBy("stage")
    writer.option("maxRecordsPerFile", topic.segment_size).parquet(staging_dir)
    fs = FileSystem(topic.spark, staging_dir)
    stages = fs.numbered_children(staging_dir, "stage")
    for stage_number in stages:
        topic.take_in(f"{staging_dir}/stage={stage_number}")
        yield
    if not stages:
        yield
    fs.remove(staging_dir)


def replay_by_day(messages: DataFrame, topic: FolderTopic) -> Iterator[None]:
    """Call ``replay_in_stages`` with one stage per UTC arrival date."""
    return replay_in_stages(
        messages, topic, clock.period_number("arrived_at", clock.DAY)
    )
