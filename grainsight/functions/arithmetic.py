"""Arithmetic expressions that propagate nulls unless they are explicitly filled.

``least`` and ``greatest`` skip nulls and would replace a missing value with the bound, so
clamping uses conditional expressions instead.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from grainsight.functions.names import ColumnOrName, column

ZERO_TOLERANCE = 1e-9
_ROUNDING_TOLERANCE = 1e-13


def sum_columns(*cols: ColumnOrName) -> Column:
    """Sum the columns, returning null if any of them is null."""
    return reduce(operator.add, map(column, cols))


def scale_units(value: ColumnOrName, factor: float) -> Column:
    """Convert a value in multiples of ``factor``, such as billions, to base units."""
    return column(value) * float(factor)


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(column(part) * 100.0, column(total))


def net_floor_zero(inflow: ColumnOrName, outflow: ColumnOrName) -> Column:
    """Subtract ``outflow`` from ``inflow``, clamping negative results to zero."""
    net = column(inflow) - column(outflow)
    return when(net < 0, 0.0).otherwise(net)


def cap_value(value: ColumnOrName, upper_bound: Column | float) -> Column:
    """Cap ``value`` at ``upper_bound``."""
    value = column(value)
    return when(value > upper_bound, upper_bound).otherwise(value)


def fill_non_finite(value: ColumnOrName) -> Column:
    """Replace null, NaN and positive infinity with zero. Negative infinity is preserved."""
    value = column(value)
    # Spark orders NaN above infinity, so one comparison rules out all three.
    return when(value < math.inf, value).otherwise(0)


def snap_to_zero(value: ColumnOrName) -> Column:
    """Replace near-zero values with zero to remove floating-point error."""
    value = column(value)
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def has_variance(value: ColumnOrName) -> Column:
    """Return an aggregate that checks whether values differ by more than floating-point rounding error."""
    value = column(value)
    return F.max(value) - F.min(value) > F.max(F.abs(value)) * _ROUNDING_TOLERANCE
