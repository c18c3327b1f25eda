"""Expressions over the fields of a single reading."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rackgauge.catalog import DEFAULT_CATALOG, Catalog

# Exclusive bounds on physically plausible values, shared by all sensor types.
PLAUSIBLE_LOW = -100.0
PLAUSIBLE_HIGH = 2000.0

RACK_SEPARATOR = "-rack-"


def is_plausible(low: float = PLAUSIBLE_LOW, high: float = PLAUSIBLE_HIGH) -> Column:
    """Check if ``value`` is strictly between the bounds. NaN sorts above them, so it fails."""
    return (F.col("value") > low) & (F.col("value") < high)


def is_out_of_bounds(low: Column, high: Column) -> Column:
    """Check if ``value`` is strictly outside the bounds. Null bounds are ignored."""
    return F.coalesce((F.col("value") < low) | (F.col("value") > high), F.lit(False))


def violates_alert_rule(catalog: Catalog = DEFAULT_CATALOG) -> Column:
    """Check if ``value`` is outside the alert bounds of ``sensor``; false for unknown sensors.

    Uses only simple comparisons to allow predicate pushdown to the Parquet scan.
    """
    value, violations = F.col("value"), []
    for entry in catalog:
        matches_sensor = F.col("sensor").eqNullSafe(entry.sensor)
        if entry.alert_low is not None:
            violations.append(matches_sensor & (value < entry.alert_low))
        if entry.alert_high is not None:
            violations.append(matches_sensor & (value > entry.alert_high))
    return value.isNotNull() & _any_of(violations)


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR in a balanced tree to avoid deep recursion in the planner."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])


def extract_site(source_col: str = "source") -> Column:
    """Extract the site from a rack name (``site-L1`` from ``site-L1-rack-2``); otherwise null."""
    is_rack = F.col(source_col).contains(RACK_SEPARATOR)
    return F.when(is_rack, F.substring_index(source_col, RACK_SEPARATOR, 1))
