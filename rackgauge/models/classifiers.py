"""Random forest classifiers for sensor faults and their causes, with labels from staff reports.

Both train on data before ``cutoff`` and score the rest, whose labels are held out.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackgauge.functions import clock
from rackgauge.models.symptoms import FAULT_FEATURES, extract_fault_features
from rackgauge.operators.scans import Total, sum_in_period, totals_at_period_ends
from rackgauge.schemas import SERIES_KEYS
from rackgauge.sources.scratch import materialize

# Split each report's interval into this many phases to distinguish ramps, steps and transient peaks.
_N_PHASES = 3
# Faults last for hours: finer steps add cost but no signal, and hourly steps smooth out their shape.
_CAUSE_STEP = timedelta(minutes=20)


def score_fault_hours(
    readings: DataFrame, reports: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compute a ``fault_score`` between 0 and 1 for each series and hour from ``cutoff`` onwards.

    Faults last for hours, so each hour also uses lag and lead features from its neighbours.
    """
    labelled_hours = mark_reported(
        extract_fault_features(readings, clock.HOUR), reports
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("period_start")
    lag_lead_features = {
        f"{name}_{suffix}": F.coalesce(
            F.lag(name, lag_offset).over(series_window), F.col(name)
        )
        for name in ("offset", "own_size", "jump", "spread", "frozen")
        for suffix, lag_offset in (("before", 1), ("after", -1))
    }
    examples = materialize(labelled_hours.withColumns(lag_lead_features), "fault-hours")
    before_cutoff = F.col("period_start") < cutoff
    train_df = examples.filter(before_cutoff).withColumn(
        "label", F.col("reported").cast("double")
    )

    positive_rate = train_df.agg(F.avg("label")).first()[0] or 0.0
    if positive_rate in (0.0, 1.0):
        scored = examples.filter(~before_cutoff).withColumn(
            "fault_score", F.lit(positive_rate)
        )
    else:
        rf = RandomForestClassifier(
            numTrees=24, maxDepth=7, minInstancesPerNode=5, seed=1
        )
        scored = _predict(
            rf,
            [*FAULT_FEATURES, *lag_lead_features],
            train_df,
            examples.filter(~before_cutoff),
        )
        scored = scored.withColumn(
            "fault_score", vector_to_array(F.col("probability"))[1]
        )
    hour_start = F.col("period_start").alias("hour_start")
    return scored.select(
        *SERIES_KEYS, hour_start, "n_readings", "reported", "fault_score"
    )


def mark_reported(hours: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``reported``: whether a report on the series overlaps the hour at ``period_start``.

    To avoid a range join, reports are unioned into the series at their start hour. An hour is
    reported if the running maximum of report end times is later than the start of that hour.
    """
    start_hour = clock.floor_time("started_at", clock.HOUR).alias("period_start")
    report_intervals = (
        reports.filter(F.col("started_at") < F.col("ended_at"))
        .groupBy(*SERIES_KEYS, start_hour)
        .agg(F.max("ended_at").alias("reported_until"))
    )
    running_window = Window.partitionBy(*SERIES_KEYS).orderBy("period_start")
    is_covered = F.max("reported_until").over(running_window) > F.col("period_start")
    return (
        hours.unionByName(report_intervals, allowMissingColumns=True)
        .withColumn("reported", F.coalesce(is_covered, F.lit(False)))
        .filter(F.col("reported_until").isNull())
        .drop("reported_until")
    )


def predict_causes(
    readings: DataFrame, reports: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return a ``predicted_cause`` per report from ``cutoff`` onwards, or null with no training labels.

    All earlier reports with a cause are used for training, and any of their causes can be predicted.
    """
    before_cutoff = F.col("started_at") < cutoff
    is_training_row = before_cutoff & F.col("cause").isNotNull()
    label_indexer = StringIndexer(inputCol="cause", outputCol="label").fit(
        reports.filter(is_training_row)
    )
    causes = list(label_indexer.labels)
    if len(causes) < 2:
        constant_prediction = (
            F.lit(causes[0] if causes else None).cast("string").alias("predicted_cause")
        )
        return reports.filter(~before_cutoff).select(
            "report_id", "cause", constant_prediction
        )

    report_features = _build_report_features(
        reports, extract_fault_features(readings, _CAUSE_STEP)
    )
    feature_cols = [name for name in report_features.columns if name != "report_id"]
    examples = materialize(reports.join(report_features, "report_id"), "fault-causes")
    train_df = label_indexer.transform(examples.filter(is_training_row))
    rf = RandomForestClassifier(numTrees=60, maxDepth=7, minInstancesPerNode=2, seed=1)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_cause", labels=causes
    )
    scored = label_decoder.transform(
        _predict(rf, feature_cols, train_df, examples.filter(~before_cutoff))
    )
    return scored.select("report_id", "cause", "predicted_cause")


def _build_report_features(reports: DataFrame, fault_features: DataFrame) -> DataFrame:
    """Compute mean fault features and offset shape features over each report's interval."""
    start_seconds = F.coalesce(F.unix_seconds("started_at"), F.lit(0))
    duration = F.coalesce(
        F.unix_seconds("ended_at") - start_seconds, F.lit(clock.to_seconds(clock.HOUR))
    )
    phase = F.col("phase")
    phases = reports.withColumn(
        "phase", F.explode(F.lit(list(range(_N_PHASES))))
    ).select(
        "report_id",
        *SERIES_KEYS,
        "phase",
        (start_seconds + F.floor(duration * phase / _N_PHASES)).alias("start"),
        (start_seconds + F.floor(duration * (phase + 1) / _N_PHASES)).alias("end"),
    )
    facts = fault_features.withColumns(
        {"time": F.unix_seconds("period_start"), "n": F.lit(1)}
    )
    totals = {name: Total(F.sum, F.col(name)) for name in ("n", *FAULT_FEATURES)}
    phase_sums = totals_at_period_ends(
        phases, facts, SERIES_KEYS, clock.to_seconds(clock.DAY), totals
    ).select(
        "report_id", "phase", *(sum_in_period(name).alias(name) for name in totals)
    )

    def mean(name: str, phase_index: int | None = None) -> Column:
        overall_mean = F.try_divide(F.sum(name), F.sum("n"))
        if phase_index is None:
            return overall_mean
        return F.coalesce(
            F.max(F.when(phase == phase_index, F.try_divide(name, "n"))), overall_mean
        )

    first = 0
    middle = _N_PHASES // 2
    last = _N_PHASES - 1
    report_features = phase_sums.groupBy("report_id").agg(
        F.sum("n").alias("n_periods"),
        *(mean(name).alias(name) for name in FAULT_FEATURES),
        F.try_divide(F.abs(mean("own_offset")), mean("own_size")).alias(
            "one_sidedness"
        ),
        F.try_divide(mean("jump", middle), mean("own_size", middle)).alias("roughness"),
        (mean("own_size", last) - mean("own_size", first)).alias("growth"),
        (mean("offset", middle) - mean("offset")).alias("hump"),
    )
    return report_features.fillna(0.0)


def _predict(
    rf: RandomForestClassifier,
    feature_cols: Sequence[str],
    train_df: DataFrame,
    scoring_df: DataFrame,
) -> DataFrame:
    assemble = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform
    # Copy the model to drop its training summary. The summary references the session, which can't be
    # serialized once observe() has been called on any of its DataFrames, as when publishing to a folder.
    return rf.fit(assemble(train_df)).copy().transform(assemble(scoring_df))
