"""Sorting, top-k and rank numbering for reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(col: str, ascending: bool) -> Column:
    return F.col(col).asc_nulls_last() if ascending else F.col(col).desc_nulls_last()


def sort_by(df: DataFrame, col: str, ascending: bool = False, ties: Sequence[str] = ()) -> DataFrame:
    """Total sort on one measure with nulls last, then ascending tie-breakers.

    A range-partitioned sort: every task sorts its own key range.
    """
    return df.orderBy(_order(col, ascending), *[F.col(t).asc_nulls_last() for t in ties])


def top_k(df: DataFrame, col: str, k: int = 10, ties: Sequence[str] = (), ascending: bool = False) -> DataFrame:
    """The first ``k`` rows of ``sort_by``.

    Planned as a take-ordered: each task keeps its own k best rows and only
    those meet in the final merge, so nothing else is shuffled.
    """
    return sort_by(df, col, ascending, ties).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    col: str,
    k: int = 10,
    ties: Sequence[str] = (),
    ascending: bool = False,
) -> DataFrame:
    """``top_k`` within each group, without mixing groups.

    A ``row_number`` filter; Spark applies the limit per task before the
    shuffle (window group limit), so each group ships at most k rows per task.
    """
    w = Window.partitionBy(*group).orderBy(_order(col, ascending), *[F.col(t).asc_nulls_last() for t in ties])
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= k).drop("__rn")


def with_rank(df: DataFrame, col: str, name: str = "ordem", ascending: bool = True) -> DataFrame:
    """``name`` = 1 + the number of rows ordered strictly before, nulls last; ties share a rank.

    The window is unpartitioned, so use it on report-sized inputs (one row
    per neighbourhood group), never on tract-level data.
    """
    return df.withColumn(name, F.rank().over(Window.orderBy(_order(col, ascending))).cast("bigint"))
