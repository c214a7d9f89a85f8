"""Range checks for weather measurements. Bounds are inclusive and NaN is always invalid."""

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID_RANGES = {
    "temperature_celsius": (-90, 60),
    "humidity_percent": (0, 100),
    "wind_speed_mps": (0, 120),
}


def is_in_valid_range(measure: str) -> Column:
    """Check whether the curated column ``measure`` is in range. Returns null for null input."""
    return F.col(measure).between(*VALID_RANGES[measure])


def out_of_range_to_null(measure: str) -> Column:
    """Replace out-of-range values in the curated column ``measure`` with null."""
    return F.when(is_in_valid_range(measure), F.col(measure))


def non_finite_to_null(name: str) -> Column:
    """Replace NaN and infinite values in a floating-point column with null."""
    return F.when(F.abs(name) < float("inf"), F.col(name))
