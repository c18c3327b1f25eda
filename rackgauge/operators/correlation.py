"""Find correlated series using the Pearson correlation of their hourly means."""

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from rackgauge.functions import clock, kernels
from rackgauge.functions.readings import extract_site
from rackgauge.operators.components import connected_components
from rackgauge.operators.series import hourly_means
from rackgauge.schemas import SERIES_KEYS
from rackgauge.sources.scratch import materialize

# Hourly means that differ by less than this are treated as constant.
_CONSTANT_TOLERANCE = 1e-6


def correlate_sensors(readings: DataFrame, min_hours: int = 24) -> DataFrame:
    """Compute pairwise correlations between a rack's sensor types; null if either is constant.

    The self-join runs on the few hourly means per rack and hour, never on raw readings. Series
    with fewer than ``min_hours`` hours, such as spurious sensor names, are filtered out first.
    """
    hourly = (
        hourly_means(readings)
        .withColumn("n_hours", F.count("*").over(Window.partitionBy(*SERIES_KEYS)))
        .where(F.col("n_hours") >= min_hours)
    )

    def build_join_side(name: str) -> DataFrame:
        sensor = F.col("sensor").alias(f"sensor_{name}")
        return hourly.select("source", "hour_start", sensor, F.col("mean").alias(name))

    def has_variance(name: str) -> Column:
        return F.max(name) - F.min(name) >= _CONSTANT_TOLERANCE

    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    clamped = F.greatest(F.lit(-1), F.least(F.lit(1), pearson))
    correlation = F.when(has_variance("a") & has_variance("b"), clamped)
    return (
        build_join_side("a")
        .join(build_join_side("b"), ["hour_start", "source"])
        .where(F.col("sensor_a") < F.col("sensor_b"))
        .groupBy("source", "sensor_a", "sensor_b")
        .agg(F.count("*").alias("n_hours"), correlation.alias("correlation"))
        .where(F.col("n_hours") >= min_hours)
    )


def group_correlated_racks(
    readings: DataFrame,
    threshold: float = 0.7,
    min_hours: int = 24,
    block_size: int = 400,
) -> DataFrame:
    """Group the racks within each site whose readings of one sensor type are correlated.

    Two racks share an edge if their correlation is at least ``threshold`` over ``min_hours`` or
    more overlapping hours. Each group is a connected component of that graph.

    The result is exact without a row per rack pair. Each site is split into blocks of about
    ``block_size`` racks, and a task compares two blocks by matrix multiplication. It returns one row
    per rack with its local degree and component root. These partial results are then merged.
    """
    hourly = hourly_means(readings.where(extract_site().isNotNull()), ["source"])
    rack_series = hourly.groupBy("source").agg(
        extract_site().alias("site"),
        F.collect_list(clock.period_number("hour_start", clock.HOUR)).alias("hours"),
        F.collect_list("mean").alias("means"),
    )
    racks = materialize(rack_series, "rack-curves")

    def find_tile_components(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("source")
        adjacency = kernels.correlation_adjacency_matrix(
            list(tile.hours), list(tile.means), min_hours, threshold
        )
        if tile.first_block.iloc[0] != tile.second_block.iloc[0]:
            # Edges within a block are counted by that block's diagonal tile.
            adjacency &= tile.block.to_numpy()[:, None] != tile.block.to_numpy()
        sources = tile.source.to_numpy()
        local_roots = sources[kernels.label_components(adjacency)]
        result = pd.DataFrame(
            {
                "source": sources,
                "reached": local_roots,
                "n_links": adjacency.sum(axis=1),
            }
        )
        return result[result.n_links > 0]

    tiles = _tiles(racks.where(F.size("hours") >= min_hours), block_size)
    tile_results = tiles.applyInPandas(
        find_tile_components, "source string, reached string, n_links bigint"
    )
    tile_results = materialize(tile_results, "rack-links")
    roots = connected_components(tile_results.select("source", "reached")).toDF(
        "source", "root"
    )
    degrees = tile_results.groupBy("source").agg(F.sum("n_links").alias("n_links"))
    members = racks.join(roots, "source", "left").select(
        "source", "site", F.coalesce("root", "source").alias("group_id")
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (
        members.join(group_sizes, "group_id")
        .join(degrees, "source", "left")
        .select("source", "site", "group_id", "group_size", "n_links")
        .fillna({"n_links": 0})
    )


def _tiles(racks: DataFrame, block_size: int) -> GroupedData:
    """Hash each site's racks into blocks and group them into one tile per unordered block pair."""
    block_counts = racks.groupBy("site").agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    block_pairs = racks.join(block_counts, "site").select(
        *racks.columns,
        F.pmod(F.xxhash64("source"), "n_blocks").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("partner"),
    )
    tile_keys = {
        "first_block": F.least("block", "partner"),
        "second_block": F.greatest("block", "partner"),
    }
    return block_pairs.withColumns(tile_keys).groupBy("site", *tile_keys)
