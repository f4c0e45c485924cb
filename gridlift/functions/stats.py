"""Statistical column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Densities below this are reported as 0: extreme tail values are uninformative and vary between maths libraries.
DENSITY_FLOOR = 1e-30


def normal_density(x: Column, mean: Column, stddev: Column) -> Column:
    """Return the normal probability density at ``x``, or null if ``stddev`` is 0."""
    z = F.try_divide(x - mean, stddev)
    density = F.try_divide(F.exp(-z * z / 2), stddev * math.sqrt(2 * math.pi))
    return F.when(density < DENSITY_FLOOR, 0.0).otherwise(density)


def equal_width_bin(
    value: Column, min_value: Column, max_value: Column, num_bins: int
) -> Column:
    """Return the zero-based bin index. ``max_value`` falls in the last bin, and a zero-width range has one bin."""
    low = min_value.cast("double")
    high = max_value.cast("double")
    x = value.cast("double")
    bin_index = F.coalesce(
        F.floor(F.try_divide(num_bins * (x - low), high - low)), F.lit(0)
    )
    return F.when(
        value.isNotNull(), F.least(bin_index, F.lit(num_bins - 1)).cast("int")
    )


def has_multiple_values(value: Column | str) -> Column:
    """Return whether a group has multiple distinct values, avoiding the rounding error of a variance check."""
    return F.min(value) < F.max(value)


def population_stddev(value: Column | str) -> Column:
    """Return a group's population standard deviation: exactly 0 if constant, and null if it has no values."""
    return F.when(~has_multiple_values(value), 0.0).otherwise(F.stddev_pop(value))


def log_target(value: Column | str) -> Column:
    """Return the base-10 logarithm. Non-positive amounts become null, which excludes them from model fitting."""
    return F.log10(value)


def inverse_log_target(value: Column | str) -> Column:
    """Convert a base-10 logarithm back to a monetary amount, capping the exponent to avoid overflow."""
    exponent = F.col(value) if isinstance(value, str) else value
    return F.pow(10.0, F.when(exponent > 308, 308.0).otherwise(exponent))
