"""Reports over flagged readings: summary statistics, trends and anomaly sources."""

from functools import reduce

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from rackgauge.catalog import DEFAULT_CATALOG, Catalog
from rackgauge.functions.aggregates import percent, value_summary_aggs
from rackgauge.functions.clock import utc_date, utc_hour
from rackgauge.functions.readings import violates_alert_rule, extract_site
from rackgauge.operators import quantiles
from rackgauge.operators.joins import null_safe_join
from rackgauge.schemas import SERIES_KEYS


def sensor_stats(readings: DataFrame) -> DataFrame:
    """Compute count, mean, range, sample standard deviation and anomaly rate per sensor type."""
    return readings.groupBy("sensor").agg(*value_summary_aggs())


def daily_trend(readings: DataFrame, sensor: str = "temperature") -> DataFrame:
    """Compute the daily mean and anomaly count for one sensor type, oldest first."""
    return (
        readings.filter(F.col("sensor") == sensor)
        .groupBy(utc_date("event_time").alias("dt"))
        .agg(
            F.avg("value").alias("daily_mean"),
            F.count_if("is_anomaly").alias("anomaly_count"),
        )
        .orderBy(F.asc_nulls_last("dt"))
    )


def top_anomaly_hours(readings: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` hours of the day by total anomaly count. Ties go to the earlier hour."""
    per_hour = (
        readings.filter("is_anomaly").groupBy(utc_hour("event_time").alias("h")).count()
    )
    return per_hour.orderBy(F.desc("count"), F.asc_nulls_last("h")).limit(k)


def distinct_years(df: DataFrame) -> DataFrame:
    """Return the distinct event years in curated rows or in a file listing of the curated zone."""
    return df.select("event_year").dropna().distinct()


def full_scan_count(readings: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Count the values strictly greater than ``threshold``, returned as column ``n``."""
    return readings.filter(F.col("value") > threshold).agg(F.count("*").alias("n"))


def pruned_count(
    curated: DataFrame, sensor: str, year: int | None, threshold: float = 0.0
) -> DataFrame:
    """Count the values above ``threshold`` for one sensor and year, using partition pruning."""
    partition_filter = (F.col("sensor") == sensor) & (
        F.col("event_year") == F.lit(year)
    )
    return full_scan_count(curated.filter(partition_filter), threshold)


def anomaly_rate_rank(readings: DataFrame) -> DataFrame:
    """Rank sensor types by descending anomaly rate. Equal rates share a rank.

    Sensor names have unbounded cardinality, but only those with a rule can have anomalies.
    Comparing against the short list of nonzero rates avoids ranking all names in a single task.
    """
    rate = F.col("anomaly_rate_pct")
    rates = sensor_stats(readings).select("sensor", rate)
    nonzero_rates = rates.filter(rate > 0).agg(F.collect_list(rate)).scalar()
    n_higher = F.size(F.filter("rivals", lambda other_rate: other_rate > rate))
    return rates.withColumn("rivals", nonzero_rates).select(
        "sensor", rate, (n_higher + 1).alias("rate_rank")
    )


def site_rollup(readings: DataFrame) -> DataFrame:
    """Roll up statistics per sensor type at each ``level``: 'rack', 'site' and 'all'."""
    level = (
        F.when(F.grouping("site") == 1, "all")
        .when(F.grouping("source") == 1, "site")
        .otherwise("rack")
    )
    keys = ["sensor", "site", "source"]
    totals = (
        readings.withColumn("site", extract_site())
        .groupingSets([keys[:1], keys[:2], keys], *keys)
        .agg(*value_summary_aggs(), level.alias("level"))
    )
    return totals.select("level", *totals.columns[:-1])


def hour_of_day_profile(
    readings: DataFrame, catalog: Catalog = DEFAULT_CATALOG
) -> DataFrame:
    """Compute mean, anomaly rate and exact percentiles per sensor type, site and hour of day."""
    keys = ["sensor", "site", "h"]
    enriched = readings.withColumns(
        {"site": extract_site(), "h": utc_hour("event_time")}
    )
    n_anomalies = quantiles.count_where(violates_alert_rule(catalog))
    return (
        quantiles.ranked_values(enriched, keys)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_readings"),
            (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean_val"),
            percent(n_anomalies, F.sum("n")).alias("anomaly_rate_pct"),
            *(quantiles.percentile(pct).alias(f"p{pct}") for pct in (10, 50, 90)),
        )
    )


def peak_hour_sources(
    readings: DataFrame, n_hours: int = 5, n_series: int = 10
) -> DataFrame:
    """Return the top series by anomaly count for each peak anomaly hour of the day."""
    per_day = (
        readings.filter("is_anomaly")
        .groupBy(
            utc_hour("event_time").alias("h"),
            *SERIES_KEYS,
            utc_date("event_time").alias("dt"),
        )
        .count()
    )
    peak_hours = (
        per_day.groupBy("h")
        .agg(F.sum("count").alias("n_in_hour"))
        .orderBy(F.desc("n_in_hour"), "h")
        .limit(n_hours)
    )
    rank_window = Window.partitionBy("h").orderBy(
        F.desc("n_anomalies"), "sensor", F.asc_nulls_last("source")
    )
    # Filtering on the row number lets Spark keep only each task's top rows before the shuffle.
    top_series = (
        per_day.groupBy("h", *SERIES_KEYS)
        .agg(F.sum("count").alias("n_anomalies"), F.count("*").alias("n_days"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= n_series)
    )
    share_pct = percent(F.col("n_anomalies"), F.col("n_in_hour"))
    return null_safe_join(top_series, peak_hours, ["h"]).select(
        "h",
        "place",
        *SERIES_KEYS,
        "n_anomalies",
        "n_days",
        share_pct.alias("share_pct"),
    )


def group_by_sensor_day(readings: DataFrame, *extra_keys: str) -> GroupedData:
    """Group readings by ``extra_keys``, sensor type and event date ``dt``."""
    return readings.groupBy(*extra_keys, "sensor", utc_date("event_time").alias("dt"))


def daily_counts(**datasets: DataFrame) -> DataFrame:
    """Count readings per sensor type and day, with one count column per named dataset."""
    counts = [
        group_by_sensor_day(df).agg(F.count("*").alias(name))
        for name, df in datasets.items()
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), counts
    )
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in datasets]
    return unioned.groupBy("sensor", "dt").agg(*totals)
