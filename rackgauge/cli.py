"""Run the jobs of the telemetry platform from the command line."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackgauge import schemas
from rackgauge.catalog import (
    DEFAULT_CATALOG,
    Rules,
    UnknownSensorError,
    build_sensor_catalog,
)
from rackgauge.jobs import (
    backfill,
    maintenance,
    publishing,
    reporting,
    retention,
    serving,
)
from rackgauge.operators.cleaning import (
    filter_with_series_key,
    curate,
    filter_with_event_time,
)
from rackgauge.operators.faults import add_fault_quality_tag
from rackgauge.plans.directory import discover_queries
from rackgauge.session import build_session
from rackgauge.sources.lake import Lake
from rackgauge.sources.scratch import release_scratch
from rackgauge.sources.table import MissingTableError
from rackgauge.sources.topic import DEFAULT_TOPIC, Topic, open_topic
from rackgauge.streaming import alerts, faults, ingest
from rackgauge.streaming.monitor import LagMonitor
from rackgauge.streaming.runner import Stream, await_all
from rackgauge.streaming.serving import start_anomaly_counters, start_latest_readings

_ALERT_STARTERS = {
    "rules": lambda stream: alerts.start_rule_alerts(
        stream, build_sensor_catalog(stream.lake.spark, stream.catalog)
    ),
    "faults": faults.start_fault_alerts,
    "silences": alerts.start_silence_alerts,
    "hot-humid": alerts.start_hot_humid_alerts,
    "density": alerts.start_anomaly_density,
    "limits": alerts.start_limit_verdicts,
    "latest": start_latest_readings,
    "top-sources": start_anomaly_counters,
}


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


_OPTIONS = {
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--broker": {
        "required": True,
        "help": "kafka://host:port[,host:port], or a folder of topics",
    },
    "--topic": {"default": DEFAULT_TOPIC},
    "--sensor-types": {
        "help": "Parquet rule table to use instead of the built-in catalog"
    },
    "--interval": {
        "type": _parse_seconds,
        "help": "keep running, with a batch every so many seconds",
    },
    "--max-per-batch": {"type": int, "help": "the most messages that one batch reads"},
    "--max-clock-lead": {
        "type": _parse_seconds,
        "help": "seconds that a sender's clock may run ahead",
    },
    "--state-partitions": {"type": int, "help": "fixed by the first run of a job"},
    "--quarantine": {
        "action": "store_true",
        "help": "curate valid messages only; keep the rest",
    },
    "--since": {"type": date.fromisoformat, "help": "the first event day to look at"},
    "--drop-replays": {
        "action": "store_true",
        "help": "count resent readings once in windows",
    },
    "--unordered": {
        "action": "store_true",
        "help": "don't keep time order per sensor type",
    },
    "--sensor": {"help": "a sensor type"},
    "--start": {
        "type": datetime.fromisoformat,
        "help": "ISO time, inclusive; UTC by default",
    },
    "--end": {"type": datetime.fromisoformat, "help": "ISO time, exclusive"},
    "--param": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "TEXT"),
    },
    "--output": {
        "help": "write the result to this new folder instead of showing its first rows"
    },
    "--format": {"default": "parquet", "choices": ("parquet", "json", "csv")},
    "readings": {"help": "Parquet table of readings"},
    "day": {"type": date.fromisoformat, "help": "a UTC day of arrival that has ended"},
    "posts": {"help": "Parquet table of posted payloads"},
    "fields": {"help": "names and types, such as 'fw string, rssi double'"},
    "folder": {"help": "where the CSV reports go"},
    "statement": {"help": "SQL over the view 'curated', with :NAME for parameters"},
    "sensor": {"help": "a sensor type"},
    "watcher": {"choices": _ALERT_STARTERS},
    "name": {"choices": discover_queries(), "metavar": "NAME", "help": "see 'queries'"},
    "tables": {"help": "folder of input tables"},
}
_TOPIC_OPTIONS = ("--broker", "--topic")
_TUNING_OPTIONS = (
    "--interval",
    "--max-per-batch",
    "--max-clock-lead",
    "--state-partitions",
)
_STREAM_OPTIONS = (*_TOPIC_OPTIONS, "--lake", "--sensor-types", *_TUNING_OPTIONS)
_OUTPUT_OPTIONS = ("--output", "--format")


def _subcommand(*options: str) -> Callable:
    """Register a ``Commands`` method as a subcommand with the given ``_OPTIONS`` entries."""

    def decorator(method: Callable) -> Callable:
        method.options = options
        return method

    return decorator


class Commands:
    """Subcommand handlers, one method each. Those with tabular results return a DataFrame."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args

    @_subcommand("readings", *_TOPIC_OPTIONS, "--unordered")
    def publish(self) -> None:
        """Publish a table of readings to the topic."""
        self._topic().publish(self._readings(), ordered=not self.args.unordered)

    @_subcommand("posts", *_TOPIC_OPTIONS, "--sensor-types", *_OUTPUT_OPTIONS)
    def submit(self) -> DataFrame:
        """Validate posted payloads, publish the valid ones and report each validation result."""
        posts_df = self.spark.read.schema(schemas.POST_SCHEMA).parquet(self.args.posts)
        return publishing.submit_posts(posts_df, self.sensors(), self._topic())

    @_subcommand(*_STREAM_OPTIONS, "--drop-replays", "--quarantine")
    def ingest(self) -> None:
        """Stream the topic into the raw, curated and consumption zones, recording their lag."""
        stream = self._stream()
        rules_df = self.sensors() if self.args.quarantine else None
        LagMonitor(stream).watch(
            *ingest.start_ingest(stream, self.args.drop_replays, rules_df)
        )

    @_subcommand(*_STREAM_OPTIONS)
    def archive(self) -> None:
        """Stream every message, byte for byte, into the archive."""
        await_all(ingest.start_archive(self._stream()))

    @_subcommand("watcher", *_STREAM_OPTIONS)
    def watch(self) -> None:
        """Stream updates from the topic into an alert or serving table."""
        await_all(_ALERT_STARTERS[self.args.watcher](self._stream()))

    @_subcommand("readings", "--lake", "--sensor-types")
    def backfill(self) -> None:
        """Backfill the curated and consumption zones from a table of readings."""
        lake = self._lake()
        backfill.backfill_curated(lake, self._readings(), self._catalog())
        backfill.backfill_consumption(lake, lake.curated.read())

    @_subcommand("--lake", "--sensor-types")
    def rebuild(self) -> None:
        """Rebuild the curated and consumption zones from the archive."""
        backfill.rebuild_zones(self._lake(), self._catalog())

    @_subcommand("fields", "--lake")
    def extend(self) -> None:
        """Add payload fields to the curated schema, effective the next time ingest starts."""
        self._lake().add_fields(self.args.fields)

    @_subcommand("--lake")
    def isolate(self) -> None:
        """Write the curated readings partitioned by quality: ok, anomaly or sustained fault."""
        lake = self._lake()
        backfill.backfill_tagged(
            lake,
            add_fault_quality_tag(
                filter_with_event_time(filter_with_series_key(lake.curated.read()))
            ),
        )

    @_subcommand("--lake")
    def learn(self) -> None:
        """Compute each rack sensor's baseline range from the curated zone, for 'watch limits'."""
        lake = self._lake()
        alerts.learn_limits(lake, lake.curated.read())

    @_subcommand("folder", "--lake")
    def reports(self) -> None:
        """Export the four standard reports as CSV."""
        reporting.export_reports(self._lake(), self.args.folder)

    @_subcommand("day", *_TOPIC_OPTIONS, "--lake", "--sensor-types", *_OUTPUT_OPTIONS)
    def load(self) -> DataFrame:
        """Incrementally load one arrival date into the cumulative sensor report."""
        lake = self._lake()
        reporting.load_day(lake, self._topic(), self.args.day, self._catalog())
        return reporting.sensor_stats_by_load(lake).filter(
            F.col("load_date") == self.args.day
        )

    @_subcommand("statement", "--lake", "--param", *_OUTPUT_OPTIONS)
    def sql(self) -> DataFrame:
        """Run SQL over the curated zone."""
        return reporting.run_lake_sql(
            self._lake(), self.args.statement, dict(self.args.param)
        )

    @_subcommand("--sensor-types", *_OUTPUT_OPTIONS)
    def sensors(self) -> DataFrame:
        """List the supported sensor types."""
        if self.args.sensor_types is None:
            return build_sensor_catalog(self.spark)
        return self.spark.read.schema(schemas.SENSOR_TYPE_SCHEMA).parquet(
            self.args.sensor_types
        )

    @_subcommand("sensor", "--lake", "--sensor-types", *_OUTPUT_OPTIONS)
    def latest(self) -> DataFrame:
        """Show the latest reading for a sensor type."""
        return serving.get_latest_reading(
            self._lake(), self.args.sensor, self._catalog()
        )

    @_subcommand("sensor", "--lake", "--sensor-types", *_OUTPUT_OPTIONS)
    def stats(self) -> DataFrame:
        """Show a sensor type's first window aggregates, falling back to its first readings."""
        return serving.preview_sensor(
            self._lake(), self.args.sensor, catalog=self._catalog()
        )

    @_subcommand("--lake", "--sensor", "--start", "--end", *_OUTPUT_OPTIONS)
    def anomalies(self) -> DataFrame:
        """List anomalous readings."""
        time_range = (self.args.start, self.args.end)
        return serving.read_anomalies(self._lake(), self.args.sensor, *time_range)

    @_subcommand("--lake", "--sensor-types", "--quarantine", *_OUTPUT_OPTIONS)
    def repair(self) -> DataFrame:
        """Replay archived messages that are missing from the curated zone."""
        rules_df = self.sensors() if self.args.quarantine else None
        return maintenance.repair_and_reconcile(self._lake(), self._catalog(), rules_df)

    @_subcommand("--lake", "--sensor-types", *_OUTPUT_OPTIONS)
    def reflag(self) -> DataFrame:
        """Recompute anomaly flags in the curated zone after a rule change."""
        return maintenance.reflag_curated(self._lake(), self.sensors())

    @_subcommand("readings", "--lake", "--sensor-types", *_OUTPUT_OPTIONS)
    def merge(self) -> DataFrame:
        """Merge a table of readings into the curated zone, inserting only new readings."""
        incoming_df = curate(self._readings(), self._catalog())
        return maintenance.merge_into_curated(self._lake(), incoming_df)

    @_subcommand("--lake", "--since", *_OUTPUT_OPTIONS)
    def correct(self) -> DataFrame:
        """Recompute closed windows to include late-arriving readings."""
        return maintenance.correct_windows(self._lake(), self.args.since)

    @_subcommand("--lake")
    def compact(self) -> None:
        """Compact small files in the curated and consumption zones."""
        lake = self._lake()
        maintenance.compact(lake.curated)
        if lake.consumption.exists():
            maintenance.compact(lake.consumption)

    @_subcommand("--lake", *_OUTPUT_OPTIONS)
    def superseded(self) -> DataFrame:
        """List the folders of replaced files, old versions and read backlogs, which may go."""
        return retention.find_obsolete_folders(self._lake())

    @_subcommand()
    def queries(self) -> None:
        """List the built-in queries."""
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")

    @_subcommand("name", "tables", *_OUTPUT_OPTIONS)
    def query(self) -> DataFrame:
        """Run a built-in query over a directory of input tables."""
        return discover_queries()[self.args.name](self.spark, self.args.tables)

    def _lake(self) -> Lake:
        return Lake(self.spark, self.args.lake)

    def _topic(self) -> Topic:
        return open_topic(self.spark, self.args.broker, self.args.topic)

    def _catalog(self) -> Rules:
        return self.sensors() if self.args.sensor_types else DEFAULT_CATALOG

    def _readings(self) -> DataFrame:
        return self.spark.read.schema(schemas.READING_SCHEMA).parquet(
            self.args.readings
        )

    def _stream(self) -> Stream:
        return Stream(
            self._topic(),
            self._lake(),
            self._catalog(),
            max_per_batch=self.args.max_per_batch,
            interval=self.args.interval,
            max_clock_lead=self.args.max_clock_lead,
            state_partitions=self.args.state_partitions,
        )


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the subcommand and its options, from ``sys.argv`` by default."""
    parser = argparse.ArgumentParser(prog="rackgauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, method in inspect.getmembers(
        Commands, lambda member: hasattr(member, "options")
    ):
        subparser = subparsers.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        for option in method.options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a subcommand, and show or write its result if it has one."""
    result = getattr(Commands(spark, args), args.command)()
    if result is None:
        return
    if args.output:
        result.write.option("header", "true").save(args.output, args.format)
    else:
        result.show(truncate=False)


def main() -> None:
    args = parse_arguments()
    with build_session(f"rackgauge {args.command}") as spark:
        try:
            run(spark, args)
        except (MissingTableError, UnknownSensorError) as error:
            raise SystemExit(f"rackgauge: {error}") from error
        finally:
            release_scratch(spark)
