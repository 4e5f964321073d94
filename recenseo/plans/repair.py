"""Repairs the national extracts so that every municipality gets a valid model.

Which rows stay depends on their values alone, never on their order, so a
repair gives the same tables on every run, and repairing them again changes
nothing. What is set aside is kept, with the reason.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recenseo.functions.columns import blank_to_null, parse_decimal
from recenseo.operators.sets import tagged_union
from recenseo.plans.model import neighbourhood_id
from recenseo.sources.workspace import stored
from recenseo.specs import RAW_TABLES

OTHER_NEIGHBOURHOOD, NEGATIVE_AREA, REPEATED = "outro_bairro", "area_negativa", "repetida"


def _negative_area() -> Column:
    return F.coalesce(parse_decimal("AREA_KM2") < 0, F.lit(False))


def _placed(setores: DataFrame) -> DataFrame:
    """Territory rows with ``__away``: whether the municipality also lists the tract under a smaller neighbourhood id.

    Only tracts under several ids are joined back. They are stored first, so
    that Spark knows how few they are and doesn't shuffle the territory rows.
    """
    place = neighbourhood_id()
    tracts = setores.where(blank_to_null("CD_SETOR").isNotNull()).groupBy(F.col("CD_MUN").alias("__mun"), F.col("CD_SETOR").alias("__tract"))
    several = stored(tracts.agg(F.min(place).alias("__stays"), F.max(place).alias("__last")).where("__stays <> __last").drop("__last"), "moved-tracts")
    same = (F.col("CD_MUN") == F.col("__mun")) & (F.col("CD_SETOR") == F.col("__tract"))
    return setores.join(several, same, "left").select(*setores.columns, F.coalesce(place != F.col("__stays"), F.lit(False)).alias("__away"))


def repair_territory(setores: DataFrame) -> DataFrame:
    """The territory rows that stay, with negative areas made null; exact repeats stay as they are."""
    area = F.when(~_negative_area(), F.col("AREA_KM2"))
    return _placed(setores).where("not __away").drop("__away").withColumn("AREA_KM2", area)


def territory_set_aside(setores: DataFrame) -> DataFrame:
    """Territory rows that a repair drops or changes, as they were, with ``motivo``."""
    reason = F.when(F.col("__away"), F.lit(OTHER_NEIGHBOURHOOD)).when(_negative_area(), F.lit(NEGATIVE_AREA))
    return _placed(setores).withColumn("motivo", reason).where("motivo is not null").drop("__away")


def _in_order(df: DataFrame) -> Column:
    """A row's values from left to right, each behind whether it is blank, so blanks come last."""
    return F.struct(*[F.struct(blank_to_null(c).isNull().alias("blank"), F.col(c).alias("value")).alias(f"c{i}") for i, c in enumerate(df.columns)])


def _unpacked(df: DataFrame, packed: str, *more: Column) -> list[Column]:
    return [F.col(f"{packed}.c{i}.value").alias(c) for i, c in enumerate(df.columns)] + list(more)


def _by_repeats(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` stands once, and those whose ``key`` is repeated; nulls are one key.

    Only keys are shuffled to tell them apart. The repeated ones are stored, so
    that Spark knows how few they are and doesn't shuffle whole rows either.
    """
    repeated = stored(df.groupBy(F.col(key).alias("__repeated")).count().where("count > 1").select("__repeated"), "repeated-keys")
    same = F.col(key).eqNullSafe(F.col("__repeated"))
    return df.join(repeated, same, "left_anti"), df.join(repeated, same, "left_semi")


def repair_indicator(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: the first by its columns from left to right in binary order, null and empty last.

    Rows with a repeated key go through a grouped minimum, combined before the
    shuffle, so a key that is repeated very often costs no more than any other.
    """
    once, several = _by_repeats(df, key)
    first = several.groupBy(F.col(key).alias("__key")).agg(F.min(_in_order(df)).alias("__first")).select(*_unpacked(df, "__first"))
    return once.union(first)


def indicator_set_aside(df: DataFrame, key: str) -> DataFrame:
    """The rows that ``repair_indicator`` drops, each as often as it is dropped, with ``motivo``."""
    _, several = _by_repeats(df, key)
    rows = several.groupBy(_in_order(df).alias("__row"), F.col(key).alias("__key")).agg(F.count("*").alias("__n"))
    repeated = rows.groupBy(F.col("__key").alias("__k")).agg(F.min("__row").alias("__first"), F.sum("__n").alias("__all")).where("__all > 1")
    dropped = F.col("__n") - F.when(F.col("__row") == F.col("__first"), 1).otherwise(0)
    found = rows.join(repeated, F.col("__key").eqNullSafe(F.col("__k"))).where(dropped > 0)
    return found.withColumn("__copy", F.explode(F.sequence(F.lit(1), dropped))).select(*_unpacked(df, "__row", F.lit(REPEATED).alias("motivo")))


def repair(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The given extracts after repair, with their original columns."""
    return {name: repair_territory(df) if name == "setores" else repair_indicator(df, RAW_TABLES[name][1]) for name, df in raw.items()}


def set_aside(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """By extract, the rows that ``repair`` drops or changes, with ``motivo``."""
    return {name: territory_set_aside(df) if name == "setores" else indicator_set_aside(df, RAW_TABLES[name][1]) for name, df in raw.items()}


def repair_extracts(raw: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Writes repaired tables and rows set aside; returns (tabela, chave, motivo, linhas).

    ``<out_dir>/repaired`` has one ``<name>.parquet`` for each extract, so it can
    be read in place of the raw folder; ``<out_dir>/set_aside`` has the other
    rows. The raw tables stay as they are.
    """
    spark = next(iter(raw.values())).sparkSession
    for name, df in repair(raw).items():
        df.write.mode("overwrite").parquet(f"{out_dir}/repaired/{name}.parquet")
    counts = {}
    for name, df in set_aside(raw).items():
        path = f"{out_dir}/set_aside/{name}.parquet"
        df.write.mode("overwrite").parquet(path)
        rows = spark.read.schema(df.schema).parquet(path)
        counts[name] = rows.groupBy(F.col(RAW_TABLES[name][1]).alias("chave"), "motivo").agg(F.count("*").alias("linhas"))
    return tagged_union(counts).select("tabela", "chave", "motivo", "linhas")
