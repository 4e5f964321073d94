"""Reading input tables and matching rows by id and text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, through Spark's own reader so any storage works."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: Parts that the rows of one group are dealt over, so that a very large group is not one task's work.
PARTS = 64


def text_or_empty(column: str) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def text_key(column: str) -> Column:
    """64-bit hash of the text; beside the id it tells apart rows that share an id."""
    return F.xxhash64(text_or_empty(column))


def rows_by_key(docs: DataFrame, chosen: DataFrame, id_col: str = "doc_id", text_col: str = "text", how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose (id, text key) is in ``chosen`` (``left_anti``: is not); columns stay as they are.

    ``chosen`` has the columns ``id_col`` and ``text_key``; null ids match null ids.
    """
    left, right = docs.alias("l"), chosen.select(F.col(id_col).alias("_chosen_id"), F.col("text_key").alias("_chosen_key")).alias("r")
    same = F.col(f"l.{id_col}").eqNullSafe(F.col("r._chosen_id")) & (F.xxhash64(F.coalesce(F.col(f"l.{text_col}"), F.lit(""))) == F.col("r._chosen_key"))
    return left.join(right, same, how)


def with_group_sum(rows: DataFrame, group: str, value: str, name: str, row: str) -> DataFrame:
    """``rows`` with ``name``, the sum of ``value`` over all rows of the same ``group``; nulls are one group.

    ``row`` is a number that differs between rows. It deals a group over
    ``PARTS`` parts: sums are added up by part first and go back to the parts
    that exist, so no task gets a large group whole.
    """
    part = F.pmod(F.col(row), F.lit(PARTS)).cast("int")
    sums = rows.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(F.sum(value).alias("_sum"))
    whole = sums.groupBy("_group").agg(F.sum("_sum").alias(name), F.collect_list("_part").alias("_parts")).select("_group", name, F.explode("_parts").alias("_part"))
    return rows.join(whole, F.col(group).eqNullSafe(F.col("_group")) & (part == F.col("_part"))).drop("_group", "_part")
