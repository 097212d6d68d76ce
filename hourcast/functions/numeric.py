"""Exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def exact_rounded_mean(c: Column, scale: int = 2) -> Column:
    """Aggregate: mean of the non-null values, exact, rounded half away from zero.

    ``avg`` on decimals rounds to six places before the final rounding, which
    can flip the last digit; ``sum / count`` is exact at the division's wide
    scale. All-null input gives NULL.
    """
    return F.round(F.try_divide(F.sum(c), F.count(c)), scale).cast(T.DecimalType(38, scale))


def to_column_scale(value: Column, data_type: T.DataType) -> Column:
    """Round a double to a stored column's scale; NULL when it overflows.

    Decimal casts round half away from zero; integer casts truncate, so
    integers are rounded first.
    """
    if isinstance(data_type, T.IntegerType):
        return F.round(value, 0).try_cast(data_type)
    return value.try_cast(data_type)
