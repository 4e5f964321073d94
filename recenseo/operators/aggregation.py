"""Grouped and global aggregations.

Everything here is a ``groupBy().agg()`` over built-in aggregate functions,
so Spark combines map-side before the shuffle: a key holding a third of the
rows still sends one partial buffer per task, not its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recenseo.functions.aggregates import ratio_of_sums, weighted_mean


def collapse_by_min(df: DataFrame, keys: Sequence[Column | str], attrs: Sequence[str]) -> DataFrame:
    """One row per key, each attribute its smallest non-null value, chosen independently.

    String minimum is binary (code-point) order: no trimming, case folding or
    Unicode normalisation. Unlike ``dropDuplicates`` one output row may mix
    values of different input rows, and repeated rows never change it.
    """
    return df.groupBy(*keys).agg(*[F.min(a).alias(a) for a in attrs])


def count_rows(df: DataFrame, name: str = "registros") -> DataFrame:
    """Ungrouped row count; an empty input gives one row with 0."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_counts(df: DataFrame, keys: Sequence[str], cols: Mapping[str, str]) -> DataFrame:
    """Exact distinct non-null counts per group; ``cols`` maps output name -> column."""
    return df.groupBy(*keys).agg(*[F.countDistinct(c).alias(name) for name, c in cols.items()])


def moments(df: DataFrame, cols: Mapping[str, tuple[str, str]], scope: Sequence[str] = ()) -> DataFrame:
    """Mean and sample standard deviation (n - 1) of several columns.

    ``cols`` maps a value column to its (mean name, deviation name). Nulls
    are skipped; a mean is null with no values, a deviation with fewer than
    two. With a scope, one row per scope value; otherwise one row.
    """
    aggs = []
    for c, (mean_name, std_name) in cols.items():
        aggs.append(F.avg(c).alias(mean_name))
        aggs.append(F.stddev_samp(c).alias(std_name))
    if scope:
        return df.groupBy(*scope).agg(*aggs)
    return df.agg(*aggs)


def zscore(value: Column | str, mean: Column | str, std: Column | str) -> Column:
    """(value - mean) / std; null if any is null or the deviation is zero."""
    v = F.col(value) if isinstance(value, str) else value
    m = F.col(mean) if isinstance(mean, str) else mean
    s = F.col(std) if isinstance(std, str) else std
    return F.try_divide(v - m, s)


__all__ = [
    "collapse_by_min",
    "count_rows",
    "distinct_counts",
    "exact_median_by",
    "exact_quantiles_by",
    "moments",
    "ratio_of_sums",
    "weighted_mean",
    "zscore",
]


def exact_median_by(df: DataFrame, keys: Sequence[str], value: str, name: str = "mediana") -> DataFrame:
    """Exact median of ``value`` per group: (keys..., name); the mean of the two middle values when even.

    Built so that no group's values are held in memory at once: values are
    first counted per (group, value) with a hash aggregate that combines
    map-side and spills, then a running count over each group's distinct
    values (a window, whose buffer spills to disk) finds the one or two
    middle values. State is proportional to a group's distinct values, and
    disk-backed. Groups with no non-null value are absent.
    """
    from pyspark.sql import Window

    keys = list(keys)
    hist = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, F.col(value).cast("double").alias("__v"))
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    ordered = Window.partitionBy(*keys).orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    ranked = hist.select(
        *keys,
        "__v",
        F.sum("__c").over(ordered).alias("__upto"),
        (F.sum("__c").over(ordered) - F.col("__c")).alias("__before"),
        F.sum("__c").over(whole).alias("__n"),
    )
    low = F.floor((F.col("__n") - 1) / 2)
    high = F.ceil((F.col("__n") - 1) / 2)
    holds_low = (F.col("__before") <= low) & (low < F.col("__upto"))
    holds_high = (F.col("__before") <= high) & (high < F.col("__upto"))
    middle = ranked.where(holds_low | holds_high)
    return middle.groupBy(*keys).agg(
        ((F.min("__v") + F.max("__v")) / F.lit(2.0)).alias(name)
    )


def exact_quantiles_by(df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group: (keys..., a column for each of ``quantiles``).

    Quantile q of n sorted values lies at position q * (n - 1), counted from 0,
    between the two values around it. Like ``exact_median_by``, this counts
    distinct values first and keeps a running count of them, so repeated values
    cost nothing more and no group is held in memory. Groups without a value
    are absent.
    """
    from pyspark.sql import Window

    keys = list(keys)
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    ordered = Window.partitionBy(*keys).orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("__upto", F.sum("__c").over(ordered)).withColumn("__n", F.sum("__c").over(Window.partitionBy(*keys)))
    before = F.col("__upto") - F.col("__c")
    aggs = []
    for name, q in quantiles.items():
        position = F.lit(float(q)) * (F.col("__n") - 1)
        low, high = F.floor(position), F.ceil(position)
        at = [F.max(F.when((before <= place) & (place < F.col("__upto")), F.col("__v"))) for place in (low, high)]
        share = F.max(position - low)
        aggs.append((at[0] + (at[1] - at[0]) * share).alias(name))
    return ranked.groupBy(*keys).agg(*aggs)
