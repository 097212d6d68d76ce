"""The places to fetch forecasts for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import schemas

# The built-in place list used when no list is given: name, country,
# latitude, longitude, with Paris first.
DEFAULT_LOCATIONS = [
    ("Paris", "France", 48.8566, 2.3522),
    ("Lyon", "France", 45.7640, 4.8357),
    ("Marseille", "France", 43.2965, 5.3698),
    ("Toulouse", "France", 43.6047, 1.4442),
    ("Nice", "France", 43.7102, 7.2620),
    ("Bruxelles", "Belgique", 50.8503, 4.3517),
    ("Geneve", "Suisse", 46.2044, 6.1432),
]


def default_locations(spark: SparkSession, cities: list[tuple] | None = None) -> DataFrame:
    """A location DataFrame from an explicit list; ``None`` or ``[]`` selects the defaults.

    Each entry is ``(name, country, latitude, longitude)``; ids are 1-based
    positions in the list.
    """
    rows = cities or DEFAULT_LOCATIONS
    return spark.createDataFrame(
        [(i + 1, *row) for i, row in enumerate(rows)], schema=schemas.LOCATION
    )


def locations_to_fetch(tracked: DataFrame) -> DataFrame:
    """Active tracked places in the location schema, exactly as stored.

    Nothing else is filtered: blank-padded or repeated names and rows with a
    null country or latitude stay, because validation of the loaded records
    decides about them later.
    """
    return tracked.filter(F.col("is_active")).select(
        "location_id",
        F.col("city_name").alias("name"),
        "country",
        "latitude",
        "longitude",
    )
