"""A day-ahead forecast of each rack's hourly mean, to warn of overheating."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackgauge.functions import clock
from rackgauge.operators.series import hourly_means

_RECENT_HOURS = 3


def forecast_hours(
    readings: DataFrame,
    start: datetime,
    n_hours: int = 24,
    min_history: int = 48,
    decay_factor: float = 0.95,
) -> DataFrame:
    """Forecast one sensor type per rack for ``n_hours`` from the hour-aligned ``start``.

    The forecast is the rack's hour-of-day median plus the median residual of its last few hours.
    That offset is mostly due to weather and decays by ``decay_factor`` per hour. Medians make both
    terms robust to faults. Only hours before ``start`` are used for fitting; later ones are returned
    as ``actual``. ``baseline`` is the historical mean, used as a benchmark for the forecast.
    """
    first_hour = clock.period_number(F.lit(start), clock.HOUR)
    hourly = hourly_means(readings, ["source"]).select(
        "source", clock.period_number("hour_start", clock.HOUR).alias("hour"), "mean"
    )
    hour_of_day = F.pmod("hour", F.lit(24))
    history = (
        hourly.filter(F.col("hour") < first_hour)
        .repartition("source")
        .withColumns(
            {
                "usual": F.median("mean").over(
                    Window.partitionBy("source", hour_of_day)
                ),
                "age": F.row_number().over(
                    Window.partitionBy("source").orderBy(F.desc("hour"))
                ),
            }
        )
    )
    recent_residual = F.when(
        F.col("age") <= _RECENT_HOURS, F.col("mean") - F.col("usual")
    )
    models = (
        history.groupBy("source")
        .agg(
            F.count("*").alias("n_history"),
            F.avg("mean").alias("baseline"),
            F.median("mean").alias("level"),
            F.map_from_entries(F.collect_set(F.struct(hour_of_day, "usual"))).alias(
                "cycle"
            ),
            F.median(recent_residual).alias("offset"),
            F.max("hour").alias("last_hour"),
        )
        .filter(F.col("n_history") >= min_history)
    )
    seasonal_median = F.coalesce(F.try_element_at("cycle", hour_of_day), "level")
    decay = F.pow(decay_factor, F.col("hour") - F.col("last_hour"))
    return (
        models.withColumn(
            "hour", F.explode(F.sequence(first_hour, first_hour + n_hours - 1))
        )
        .join(hourly.filter(F.col("hour") >= first_hour), ["source", "hour"], "left")
        .select(
            "source",
            F.timestamp_seconds(F.col("hour") * clock.to_seconds(clock.HOUR)).alias(
                "hour_start"
            ),
            (seasonal_median + F.col("offset") * decay).alias("forecast"),
            "baseline",
            F.col("mean").alias("actual"),
        )
    )
