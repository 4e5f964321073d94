"""Data-quality checks over raw extracts and the built model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenseo.functions.columns import blank_to_null, parse_decimal
from recenseo.operators.aggregation import count_rows
from recenseo.operators.constraints import null_violations, pk_violations
from recenseo.operators.filters import parser_for
from recenseo.operators.sets import tagged_union
from recenseo.plans.model import CensusModel
from recenseo.plans.reports import tracts_with_names
from recenseo.specs import INDICATOR_SOURCES, INDICATOR_TABLES, MODEL_ORDER, RAW_ORDER, RAW_TABLES

# Territory columns the model needs filled.
REQUIRED_TERRITORY_COLUMNS = [
    "CD_MUN",
    "NM_MUN",
    "CD_UF",
    "NM_UF",
    "CD_SETOR",
    "CD_SUBDIST",
    "NM_SUBDIST",
    "CD_BAIRRO",
    "NM_BAIRRO",
]


def staging_row_counts(raw: Mapping[str, DataFrame]) -> DataFrame:
    """(tabela, registros) for the seven staged extracts, before any territory cut."""
    return tagged_union({RAW_TABLES[name][0]: count_rows(raw[name]) for name in RAW_ORDER})


def model_row_counts_by_municipality(model: CensusModel, municipalities: DataFrame) -> DataFrame:
    """(cd_municipio, tabela, registros) for every listed municipality, zero where a table has no rows.

    ``municipalities`` holds one ``cd_municipio`` column; counts are grouped
    aggregations joined to it, so a municipality with an empty table still
    gets its zero.
    """
    parts = {}
    for name in MODEL_ORDER:
        counts = model[name].groupBy("cd_municipio").agg(F.count(F.lit(1)).alias("registros"))
        parts[name] = municipalities.join(counts, "cd_municipio", "left").select(
            "cd_municipio", F.coalesce("registros", F.lit(0)).cast("bigint").alias("registros")
        )
    return tagged_union(parts).select("cd_municipio", "tabela", "registros")


def missing_indicator_report(model: CensusModel) -> DataFrame:
    """One row per (tract, indicator table) where that table has no row for the tract.

    Each tract row is paired with the four table names by an ``explode`` (a
    generator, not a join), and one anti join against the tagged keys of the
    four tables removes the pairs that exist. A present row with null
    measures is not missing.
    """
    scope = list(model.scope)
    tracts = tracts_with_names(model).select(*scope, "cd_setor", "nm_bairro", "nm_regional")
    wanted = tracts.withColumn(
        "indicador_sem_dados", F.explode(F.array(*[F.lit(t) for t in INDICATOR_TABLES]))
    )
    present = tagged_union(
        {t: model[t].select(*scope, F.col("cd_setor").alias("__present")) for t in INDICATOR_TABLES},
        tag_col="__table",
    )
    cond = (F.col("cd_setor") == F.col("__present")) & (F.col("indicador_sem_dados") == F.col("__table"))
    for s in scope:
        present = present.withColumnRenamed(s, f"__p_{s}")
        cond = cond & (F.col(s) == F.col(f"__p_{s}"))
    missing = wanted.join(present, cond, "left_anti")
    return missing.select(*scope, "cd_setor", "nm_bairro", "nm_regional", "indicador_sem_dados")


def raw_key_violations(raw: Mapping[str, DataFrame]) -> DataFrame:
    """(tabela, chave, ocorrencias): null tract keys and keys held by two or more rows, per raw extract."""
    parts = {}
    for name in RAW_ORDER:
        key = RAW_TABLES[name][1]
        parts[name] = pk_violations(raw[name], [key])
    return tagged_union(parts)


def raw_foreign_key_violations(raw: Mapping[str, DataFrame]) -> DataFrame:
    """(tabela, chave, ocorrencias): indicator rows whose tract key matches no territory tract code."""
    tracts = raw["setores"].where(F.col("CD_SETOR").isNotNull()).select(F.col("CD_SETOR").alias("__tract")).distinct()
    parts = {}
    for name in INDICATOR_SOURCES:
        key = RAW_TABLES[name][1]
        rows = raw[name].where(F.col(key).isNotNull()).select(F.col(key).alias("chave"))
        orphans = rows.join(tracts, F.col("chave") == F.col("__tract"), "left_anti")
        parts[name] = orphans.groupBy("chave").agg(F.count(F.lit(1)).alias("ocorrencias"))
    return tagged_union(parts)


def territory_null_counts(setores: DataFrame, cols: Sequence[str] = REQUIRED_TERRITORY_COLUMNS) -> DataFrame:
    """(coluna, nulos, vazios): null and empty-string counts of required territory columns, in one pass."""
    wide = setores.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)],
        *[F.count_if(F.col(c) == F.lit("")).alias(f"e_{i}") for i, c in enumerate(cols)],
    )
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("coluna"), F.col(f"n_{i}").alias("nulos"), F.col(f"e_{i}").alias("vazios"))
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(rows))


def negative_areas(setores: DataFrame) -> DataFrame:
    """Territory rows whose area parses to a number below zero, as ``area_valor`` (null or unparsable areas pass)."""
    parsed = setores.select("CD_SETOR", "CD_MUN", "AREA_KM2", parse_decimal("AREA_KM2").alias("area_valor"))
    return parsed.where(F.col("area_valor") < 0)


def unparsable_value_counts(raw: Mapping[str, DataFrame], dictionary: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Per numeric dictionary variable: filled raw cells and those that fail to parse.

    ``dictionary`` rows are (campo, tabela, variavel, tipo). One aggregation
    per raw table computes all its counts in a single pass; the results are
    stacked into (tabela, variavel, campo, celulas, invalidas).
    """
    by_table: dict[str, list[tuple[str, str, str]]] = {}
    for campo, tabela, variavel, tipo in dictionary:
        if tipo in ("inteiro", "decimal_virgula"):
            by_table.setdefault(tabela, []).append((campo, variavel, tipo))
    parts: list[DataFrame] = []
    for tabela, variables in by_table.items():
        df = raw[tabela]
        aggs = []
        entries = []
        for i, (campo, variavel, tipo) in enumerate(variables):
            filled = blank_to_null(variavel).isNotNull()
            aggs.append(F.count_if(filled).alias(f"c_{i}"))
            aggs.append(F.count_if(filled & parser_for(tipo)(variavel).isNull()).alias(f"i_{i}"))
            entries.append(
                F.struct(
                    F.lit(tabela).alias("tabela"),
                    F.lit(variavel).alias("variavel"),
                    F.lit(campo).alias("campo"),
                    F.col(f"c_{i}").alias("celulas"),
                    F.col(f"i_{i}").alias("invalidas"),
                )
            )
        parts.append(df.agg(*aggs).select(F.inline(F.array(*entries))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "REQUIRED_TERRITORY_COLUMNS",
    "missing_indicator_report",
    "model_row_counts_by_municipality",
    "negative_areas",
    "null_violations",
    "raw_foreign_key_violations",
    "raw_key_violations",
    "staging_row_counts",
    "territory_null_counts",
    "unparsable_value_counts",
]
