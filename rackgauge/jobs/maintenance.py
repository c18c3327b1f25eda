"""Maintenance jobs for a live data lake.

Each job is idempotent, touches only the affected files, and can be interrupted without data loss.
Do not run jobs concurrently on the same zone.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackgauge.catalog import DEFAULT_CATALOG, Rules
from rackgauge.functions import clock
from rackgauge.operators.cleaning import curate, flag_with_rules
from rackgauge.operators.copies import find_new_readings
from rackgauge.operators.joins import null_safe_join
from rackgauge.operators.messages import (
    filter_valid,
    parse_readings,
    parse_extra_fields,
)
from rackgauge.operators.reports import daily_counts, group_by_sensor_day
from rackgauge.operators.windows import WINDOW_KEYS, WINDOW_SIZE, window_stats
from rackgauge.schemas import POSITION_KEYS
from rackgauge.sources.checkpoints import Checkpoint
from rackgauge.sources.lake import EVENT_KEYS, Lake
from rackgauge.sources.repairs import RepairLog
from rackgauge.sources.scratch import materialize
from rackgauge.sources.table import MaintainedTable, file_names
from rackgauge.streaming.windows import STREAM_TIME_OFFSET

TARGET_FILE_BYTES = 128 * 2**20


def repair_curated(
    lake: Lake, catalog: Rules = DEFAULT_CATALOG, validate_by: DataFrame | None = None
) -> DataFrame:
    """Backfill archived messages missing from the curated zone and return the inserted rows.

    Messages are matched by topic position, so resent readings are not deduplicated. Quarantined
    messages and those that fail the ``validate_by`` rules are excluded.
    Run this while the zone's stream is stopped. On restart, the stream skips repaired messages.
    """
    zone, repair_log = lake.curated, RepairLog(lake)
    zone.create()
    repair_log.complete()
    existing_positions = zone.read().select(*POSITION_KEYS).dropna()
    missing = lake.archive.read().join(existing_positions, list(POSITION_KEYS), "anti")
    readings = _prepare_for_curation(lake, missing, catalog, validate_by)
    inserted = materialize(readings.select(*zone.columns), "repair")
    if not inserted.isEmpty():
        repair_log.add(inserted)
    return inserted


def repair_and_reconcile(
    lake: Lake, catalog: Rules = DEFAULT_CATALOG, validate_by: DataFrame | None = None
) -> DataFrame:
    """Repair the curated zone and return daily per-sensor counts to reconcile with the archive."""
    lake.curated.create()
    RepairLog(lake).complete()
    archived = _prepare_for_curation(lake, lake.archive.read(), catalog, validate_by)
    before = lake.curated.read()
    added = repair_curated(lake, catalog, validate_by)
    return daily_counts(
        n_raw=archived, n_before=before, n_added=added, n_after=lake.curated.read()
    )


def merge_into_curated(lake: Lake, incoming: DataFrame) -> DataFrame:
    """Deduplicate ``curate`` output, insert the readings not yet in the zone, and return them.

    Only the partitions for the event dates in ``incoming`` are read.
    """
    zone = lake.curated
    incoming_dates = incoming.select(*EVENT_KEYS).distinct()
    affected_files = file_names(
        null_safe_join(zone.files(), incoming_dates, EVENT_KEYS, "semi")
    )
    new_readings = find_new_readings(
        zone.conform(incoming), zone.read_by_file(affected_files)
    )
    inserted = materialize(new_readings, "merge")
    zone.append(inserted)
    return inserted


def reflag_curated(lake: Lake, sensor_types: DataFrame) -> DataFrame:
    """Recompute curated anomaly flags from a rule table, rewriting only files with changed flags.

    Returns ``anomalies_before`` and the number of changed flags, ``n_changed``, per sensor and day.
    """
    zone = lake.curated
    existing = zone.read_by_file().withColumnRenamed("is_anomaly", "was_anomaly")
    file_stats = group_by_sensor_day(
        flag_with_rules(existing, sensor_types), "file"
    ).agg(
        F.count_if("was_anomaly").alias("anomalies_before"),
        F.count_if(F.col("is_anomaly") != F.col("was_anomaly")).alias("n_changed"),
    )
    file_stats = materialize(file_stats, "reflag")
    if outdated := file_names(file_stats.filter(F.col("n_changed") > 0)):
        zone.replace_files(
            outdated, flag_with_rules(zone.read_by_file(outdated), sensor_types)
        )
    return file_stats.groupBy("sensor", "dt").agg(
        F.sum("anomalies_before").alias("anomalies_before"),
        F.sum("n_changed").alias("n_changed"),
    )


def correct_windows(
    lake: Lake, since: date | None = None, window_size: timedelta = WINDOW_SIZE
) -> DataFrame:
    """Recompute closed windows from the curated zone to include late-arriving readings.

    ``since`` limits the job to event dates on or after it. Returns the corrected windows with
    ``n_missed``, the number of readings each was missing. Open windows are left to the stream.
    Resent readings are counted, so do not use this on a zone written with ``drop_replays``.
    """
    existing = lake.consumption.read()
    curated = lake.curated.read()
    if since is not None:
        curated = curated.filter(F.make_date(*EVENT_KEYS) >= since)
    # Use both bounds: a stream can close windows without output, and a backfill has no watermark.
    watermark = Checkpoint(
        lake.spark, lake.checkpoint("consumption")
    ).watermark_millis()
    watermark_ts = F.timestamp_millis(
        F.lit(watermark - clock.to_millis(STREAM_TIME_OFFSET))
    )
    cutoff_ts = F.greatest(existing.agg(F.max("window_end")).scalar(), watermark_ts)
    recomputed = window_stats(curated, window_size).filter(
        F.col("window_end") <= cutoff_ts
    )
    existing_counts = existing.select(
        *WINDOW_KEYS, F.col("obs_count").alias("n_counted")
    )
    corrections = (
        null_safe_join(recomputed, existing_counts, WINDOW_KEYS, "left")
        .withColumn("n_missed", F.col("obs_count") - F.zeroifnull("n_counted"))
        .filter(F.col("n_missed") > 0)
        .drop("n_counted")
    )
    corrections = materialize(corrections, "window-corrections")
    upsert(lake.consumption, corrections, WINDOW_KEYS)
    return corrections


def upsert(table: MaintainedTable, updates: DataFrame, keys: Sequence[str]) -> None:
    """Upsert ``updates`` by ``keys``, rewriting only the files that contain matching rows."""
    table.create()
    updates, update_keys = updates.select(*table.columns), updates.select(*keys)
    affected = file_names(
        null_safe_join(table.read_by_file(), update_keys, keys, "semi")
    )
    unchanged = null_safe_join(
        table.read_by_file(affected), update_keys, keys, "anti"
    ).drop("file")
    table.replace_files(affected, table.balanced(unchanged.unionByName(updates)))


def compact(table: MaintainedTable, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each partition's small files into files of about ``target_bytes``.

    Small files are bin-packed by size, and each bin is rewritten by one task. A stream can
    safely append to the table during compaction.
    """
    bin_keys = [*table.partition_by, "bin"]
    running_bytes = F.sum("n_bytes").over(
        Window.partitionBy(*table.partition_by).orderBy("file")
    )
    # Assign a partition's bins to consecutive tasks; a single task would merge them into one file.
    base_task_id = F.hash(F.lit(0), *table.partition_by)
    bins = (
        table.files()
        .filter(F.col("n_bytes") < target_bytes)
        .withColumn("bin", F.floor((running_bytes - F.col("n_bytes")) / target_bytes))
        .withColumn("n_files", F.count("*").over(Window.partitionBy(*bin_keys)))
        .filter(F.col("n_files") > 1)
        .select("file", (base_task_id + F.col("bin")).alias("task"), "n_bytes")
    )
    bins = materialize(bins, "compaction")
    if small_files := file_names(bins):
        total_bytes = bins.agg(F.sum("n_bytes")).first()[0]
        n_tasks = max(
            total_bytes // target_bytes + 1, table.spark.sparkContext.defaultParallelism
        )
        binned_df = table.read_by_file(small_files).join(bins, "file")
        task_id = F.pmod("task", F.lit(n_tasks)).cast("int")
        table.replace_files(small_files, binned_df.repartitionById(n_tasks, task_id))


def _prepare_for_curation(
    lake: Lake, messages: DataFrame, catalog: Rules, validate_by: DataFrame | None
) -> DataFrame:
    if lake.quarantine.exists():
        messages = messages.join(
            lake.quarantine.read().select(*POSITION_KEYS), list(POSITION_KEYS), "anti"
        )
    readings = curate(filter_valid(parse_readings(messages), validate_by), catalog)
    return parse_extra_fields(readings, lake.added_fields)
