"""End-to-end pipeline: publish posts to the topic, stream into the lake and export a report."""

from dataclasses import replace

from pyspark.sql import DataFrame

from rackgauge.jobs.publishing import submit_posts
from rackgauge.operators.reports import sensor_stats
from rackgauge.sources.table import Table, csv_export
from rackgauge.streaming.ingest import start_curated_zone
from rackgauge.streaming.runner import Stream, await_all


def run_report_pipeline(
    stream: Stream, posts_df: DataFrame, sensor_types_df: DataFrame
) -> Table:
    """Publish the valid posts, update the curated zone and export the sensor report.

    The report also includes any other readings already in the topic. It is returned as the CSV
    table ``reports/sensor_stats`` in the lake.
    """
    submit_posts(posts_df, sensor_types_df, stream.topic)
    await_all(start_curated_zone(replace(stream, interval=None)))
    report_df = sensor_stats(stream.lake.curated.read())
    return csv_export(report_df, stream.lake.path("reports/sensor_stats"))
