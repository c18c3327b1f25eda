"""Catalog of supported sensor types. To support a new type, add a catalog entry."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from rackgauge import schemas
from rackgauge.session import create_local_df


class UnknownSensorError(ValueError):
    """Raised when a sensor name is not in the catalog."""


@dataclass(frozen=True)
class SensorType:
    """A sensor type. Values strictly outside the alert bounds are anomalous; None is unbounded."""

    sensor: str
    unit: str
    nominal_low: float
    nominal_high: float
    alert_low: float | None = None
    alert_high: float | None = None


# A catalog is defined in code and compiled into comparison expressions. A rule table has one row
# per sensor type and is applied with a join, so it scales to any number of types.
Catalog = Sequence[SensorType]
Rules = Catalog | DataFrame

# The built-in sensor types: name, unit, nominal range and alert bounds.
DEFAULT_CATALOG: Catalog = (
    SensorType("temperature", "C", 15.0, 45.0, alert_high=35.0),
    SensorType("humidity", "%", 30.0, 95.0, alert_high=90.0),
    SensorType("pressure", "hPa", 980.0, 1040.0, alert_low=990.0, alert_high=1030.0),
)


def get_sensor_type(name: str, catalog: Rules = DEFAULT_CATALOG) -> SensorType:
    """Look up a sensor type by exact name."""
    if isinstance(catalog, DataFrame):
        columns = [field.name for field in fields(SensorType)]
        if row := catalog.filter(catalog["sensor"] == name).select(*columns).first():
            return SensorType(*row)
        raise UnknownSensorError(
            f"Unknown sensor type {name!r}; the rule table doesn't list it"
        )
    for entry in catalog:
        if entry.sensor == name:
            return entry
    supported = ", ".join(entry.sensor for entry in catalog)
    raise UnknownSensorError(
        f"Unknown sensor type {name!r}; supported are: {supported}"
    )


def build_sensor_catalog(
    spark: SparkSession, catalog: Rules = DEFAULT_CATALOG
) -> DataFrame:
    """Return the catalog as a rule table with one row per supported sensor type."""
    if isinstance(catalog, DataFrame):
        return catalog
    return create_local_df(
        spark, [asdict(entry) for entry in catalog], schemas.SENSOR_TYPE_SCHEMA
    )
