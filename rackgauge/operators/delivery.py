"""Message delivery metrics for the topic: completeness, ordering, throughput and latency."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackgauge.functions import clock
from rackgauge.functions.aggregates import percent
from rackgauge.functions.payloads import encode_key
from rackgauge.operators import quantiles
from rackgauge.operators.messages import parse_readings
from rackgauge.operators.scans import Total, running_totals
from rackgauge.operators.windows import ALLOWED_LATENESS, WINDOW_SIZE, window_end
from rackgauge.schemas import POSITION_KEYS
from rackgauge.sources.scratch import materialize

CANDIDATE_DELAYS_MINUTES = (0, 1, 2, 5, 15, 60, 360, 1440)

# Offsets per slice of a topic partition. Bounds the range that a single task has to sort.
_OFFSETS_PER_SLICE = 2**14


def audit_delivery(messages: DataFrame) -> DataFrame:
    """Count offset gaps, resends, wrong keys and out-of-order messages per topic partition.

    The topic is scanned once into a narrow projection that replaces each payload with its hash.
    """
    is_comparable = F.col("msg_key").isNotNull() & clock.is_valid_time()
    has_wrong_key = F.col("sensor").isNotNull() & ~F.col("msg_key").eqNullSafe(
        encode_key()
    )
    # Messages whose order can't be checked share a null sequence and get null timestamps.
    metadata = parse_readings(messages).select(
        *POSITION_KEYS,
        F.unhex(F.sha2("msg_value", 256)).alias("digest"),
        F.when(is_comparable, F.col("msg_key")).alias("sequence"),
        F.when(is_comparable, F.col("timestamp")).alias("timestamp"),
        has_wrong_key.alias("wrong_key"),
    )
    metadata = materialize(metadata, "delivery-facts")
    resend_counts = (
        metadata.groupBy("msg_partition", "digest")
        .count()
        .groupBy("msg_partition")
        .agg(F.sum(F.nvl2("digest", F.col("count") - 1, F.lit(0))).alias("n_resent"))
    )
    partition_stats = _offset_gaps(metadata).join(resend_counts, "msg_partition")
    return partition_stats.join(_key_violations(metadata), "msg_partition")


def compute_peak_load(messages: DataFrame) -> DataFrame:
    """Compute the message volume, peak second and busiest partition for each arrival hour."""
    counts = (
        messages.groupBy(F.unix_seconds("arrived_at").alias("second"), "msg_partition")
        .agg(
            F.count("*").alias("n"),
            F.coalesce(F.sum(F.octet_length("msg_value")), F.lit(0)).alias("n_bytes"),
        )
        .withColumn(
            "hour_start", clock.floor_time(F.timestamp_seconds("second"), clock.HOUR)
        )
    )
    by_second = ["hour_start", "second"]
    by_partition = ["hour_start", "msg_partition"]
    subtotals = counts.groupingSets(
        [by_second, by_partition], *by_second, "msg_partition"
    ).agg(F.sum("n").alias("n"), F.sum("n_bytes").alias("n_bytes"))

    def find_peak(key: str) -> Column:
        sort_key = F.struct((-F.col("n")).alias("falling_n"), key, "n")
        return F.min(F.when(F.col(key).isNotNull(), sort_key))

    def sum_over_seconds(column: str) -> Column:
        return F.sum(F.when(F.col("second").isNotNull(), F.col(column)))

    return subtotals.groupBy("hour_start").agg(
        sum_over_seconds("n").alias("n_messages"),
        sum_over_seconds("n_bytes").alias("n_bytes"),
        find_peak("second")["n"].alias("peak_per_second"),
        F.timestamp_seconds(find_peak("second")["second"]).alias("peak_second"),
        find_peak("msg_partition")["msg_partition"].alias("busiest_partition"),
        percent(find_peak("msg_partition")["n"], sum_over_seconds("n")).alias(
            "busiest_share_pct"
        ),
    )


def arrival_lag(
    readings: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Compute exact per-rack statistics of the lag between event time and arrival time.

    A negative lag means that the rack's clock runs ahead.
    """
    lag_ms = F.unix_millis("arrived_at") - F.col("timestamp")
    lags = readings.filter(clock.is_valid_time()).select(
        "source", lag_ms.alias("value")
    )
    return (
        quantiles.ranked_values(lags, ["source"], band=clock.to_millis(clock.MINUTE))
        .groupBy("source")
        .agg(
            F.sum("n").alias("n_readings"),
            quantiles.percentile(50).alias("median_lag_ms"),
            quantiles.percentile(95).alias("p95_lag_ms"),
            F.max("value").alias("max_lag_ms"),
            quantiles.count_where(F.col("value") > clock.to_millis(lateness)).alias(
                "n_late"
            ),
            quantiles.count_where(F.col("value") < 0).alias("n_ahead"),
        )
    )


def lateness_loss(
    readings: DataFrame,
    delays_minutes: Sequence[int] = CANDIDATE_DELAYS_MINUTES,
    window_size: timedelta = WINDOW_SIZE,
) -> DataFrame:
    """Count the readings that would be dropped as late at each candidate watermark delay.

    A reading is dropped if the maximum event time among earlier arrivals is past the end of
    its window by at least the delay. All delays are evaluated in a single pass.
    """
    arrivals = (
        readings.filter(clock.is_valid_time())
        .groupBy(
            F.unix_micros("arrived_at").alias("arrival"),
            F.unix_seconds(window_end(window_size)).alias("window_end"),
        )
        .agg(F.count("*").alias("n"), F.max(clock.to_epoch_seconds()).alias("newest"))
    )
    # Break arrival ties by ascending window end, so simultaneous rows can't make each other late.
    totals = {"horizon": Total(F.max, F.col("newest"))}
    slice_width = clock.to_micros(clock.MINUTE)
    scanned = running_totals(
        arrivals, [], ["arrival", "window_end"], slice_width, totals
    )

    minutes_late = (F.col("horizon") - F.col("window_end")) / 60
    lost_counts = [
        quantiles.count_where(minutes_late >= delay) for delay in delays_minutes
    ]
    per_window = scanned.groupBy("window_end").agg(
        F.sum("n").alias("n"), F.array(*lost_counts).alias("lost")
    )
    n_readings = F.coalesce(F.sum("n"), F.lit(0))
    delay_stats = []
    for index, delay in enumerate(delays_minutes):
        n_lost = F.coalesce(F.sum(F.col("lost")[index]), F.lit(0))
        delay_stats.append(
            F.struct(
                F.lit(delay).alias("delay_minutes"),
                n_readings.alias("n_readings"),
                n_lost.alias("n_lost"),
                percent(n_lost, n_readings).alias("lost_pct"),
                F.count_if(F.col("lost")[index] > 0).alias("n_windows_hit"),
            )
        )
    return per_window.agg(F.array(*delay_stats).alias("outcomes")).select(
        F.inline("outcomes")
    )


def _offset_slice() -> Column:
    return clock.floor_to(F.col("msg_offset"), _OFFSETS_PER_SLICE)


def _count_transitions(
    messages: DataFrame,
    keys: Sequence[str],
    column: str,
    predicate: Callable[[Column, Column], Column],
    *aggregates: Column,
) -> DataFrame:
    """Count the pairs of consecutive ``column`` values per key that satisfy ``predicate``.

    Returns one row per key and offset slice with ``n_steps``, the ``first`` and ``last`` value,
    and the ``aggregates``. Transitions across a boundary use the previous slice's last value.
    """
    slice_window = Window.partitionBy("slice", *keys).orderBy("msg_offset")
    slices = (
        messages.withColumn("slice", _offset_slice())
        .withColumn(
            "is_step", predicate(F.lag(column).over(slice_window), F.col(column))
        )
        .groupBy("slice", *keys)
        .agg(
            F.count_if("is_step").alias("n_steps"),
            F.min_by(column, "msg_offset").alias("first"),
            F.max_by(column, "msg_offset").alias("last"),
            *aggregates,
        )
    )
    previous_last = F.lag("last").over(Window.partitionBy(*keys).orderBy("slice"))
    boundary_count = F.when(predicate(previous_last, F.col("first")), 1).otherwise(0)
    return slices.withColumn("n_steps", F.col("n_steps") + boundary_count)


def _offset_gaps(messages: DataFrame) -> DataFrame:
    slices = _count_transitions(
        messages,
        ["msg_partition"],
        "msg_offset",
        lambda previous, offset: offset - 1 > previous,
        F.count("*").alias("n"),
    )
    return slices.groupBy("msg_partition").agg(
        F.sum("n").alias("n_messages"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        (F.max("last") - F.min("first") - F.sum("n") + 1).alias("n_missing"),
        F.sum("n_steps").alias("n_holes"),
    )


def _key_violations(metadata: DataFrame) -> DataFrame:
    slices = _count_transitions(
        metadata,
        ["msg_partition", "sequence"],
        "timestamp",
        lambda previous, timestamp: timestamp < previous,
        F.count_if("wrong_key").alias("n_wrong_key"),
    )
    return slices.groupBy("msg_partition").agg(
        F.sum("n_wrong_key").alias("n_wrong_key"),
        F.sum("n_steps").alias("n_out_of_order"),
    )
