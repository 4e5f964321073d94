"""Aggregate column helpers used by the reports.

All are built from Spark's own aggregate functions, so they take part in
partial (map-side) aggregation: a hot group is pre-aggregated on every
executor before the shuffle, and only one small buffer per group moves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recenseo.functions.columns import ColumnLike, _col


def ratio_of_sums(num: ColumnLike, den: ColumnLike) -> Column:
    """sum(num) / sum(den) as a double.

    Each sum skips its own nulls, so a row with a null numerator still adds
    its denominator. Null when the denominator sum is zero or null, or when
    the numerator has no values.
    """
    return F.try_divide(F.sum(_col(num)).cast("double"), F.sum(_col(den)).cast("double"))


def weighted_mean(value: ColumnLike, weight: ColumnLike) -> Column:
    """sum(value * weight) / sum(weight); weights of null values stay in the denominator."""
    v, w = _col(value), _col(weight)
    return F.try_divide(F.sum(v * w).cast("double"), F.sum(w).cast("double"))
