"""The eight-table census model: territory hierarchy plus four indicator tables.

``build_model`` turns raw extracts into the model of one municipality (the
standard layout) or of every municipality at once. In the national form
every table carries ``cd_municipio`` and every key, join and statistic is
scoped by it, because the placeholder district and neighbourhood codes are
not unique across municipalities.

Plan shape: the territory table is cut to the municipality by a filter the
Parquet scan receives; the hierarchy tables are grouped aggregations of
that cut (combined map-side, so a neighbourhood holding a third of the
rows costs one partial buffer per task); each indicator extract meets the
tracts once, on the near-unique tract code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recenseo.functions.columns import blank_to_null, composite_key, or_default, parse_decimal
from recenseo.operators.aggregation import count_rows
from recenseo.operators.constraints import all_violations, raise_if_any
from recenseo.operators.filters import filter_territory, project_variables, require_key
from recenseo.operators.sets import tagged_union
from recenseo.sources.workspace import stored
from recenseo.specs import (
    DEFAULT_MUNICIPALITY,
    MODEL,
    MODEL_ORDER,
    NO_DISTRICT_CODE,
    NO_DISTRICT_NAME,
    NO_NEIGHBOURHOOD_CODE,
    NO_NEIGHBOURHOOD_NAME,
    RAW_TABLES,
    variables_of,
)

NATIONAL = None  # pass as the municipality to build every municipality at once


def scope_of(municipality) -> list[str]:
    """Extra key columns of the model: none for one municipality, the code for all."""
    return ["cd_municipio"] if municipality is NATIONAL else []


def territory(setores: DataFrame, municipality=DEFAULT_MUNICIPALITY) -> DataFrame:
    """Territory rows of one municipality (exact text match), or all rows for ``NATIONAL``."""
    if municipality is NATIONAL:
        return setores
    return filter_territory(setores, municipality)


def district_code() -> Column:
    return or_default("CD_SUBDIST", NO_DISTRICT_CODE)


def neighbourhood_code() -> Column:
    return or_default("CD_BAIRRO", NO_NEIGHBOURHOOD_CODE)


def neighbourhood_id() -> Column:
    """Neighbourhood code and district code, both defaulted, joined by '|'."""
    return composite_key(neighbourhood_code(), district_code())


def _with_scope(cols: list[str], municipality) -> list[str]:
    return cols + scope_of(municipality)


def territory_groups(setores: DataFrame, municipality=DEFAULT_MUNICIPALITY) -> DataFrame:
    """Territory rows collapsed to one row per (municipality, raw tract code, neighbourhood, district).

    Every territory table is a minimum over some coarser grouping of these
    rows, and a minimum of minimums is the minimum, so the four tables are
    re-aggregations of this one small result: the territory extract is
    scanned and shuffled once. Rows with a blank tract code keep their own
    groups here, so they still shape districts and neighbourhoods.
    """
    rows = territory(setores, municipality)
    return rows.groupBy(
        F.col("CD_MUN").alias("cd_municipio"),
        F.col("CD_SETOR").alias("cd_setor"),
        neighbourhood_code().alias("cd_bairro"),
        district_code().alias("cd_regional"),
    ).agg(
        F.min("NM_MUN").alias("nm_municipio"),
        F.min("CD_UF").alias("cd_uf"),
        F.min("NM_UF").alias("nm_uf"),
        F.min(blank_to_null("NM_SUBDIST")).alias("nm_regional"),
        F.min(blank_to_null("NM_BAIRRO")).alias("nm_bairro"),
        F.min("SITUACAO").alias("situacao"),
        F.min(blank_to_null("AREA_KM2")).alias("area_text"),
    )


def municipality_from_groups(groups: DataFrame) -> DataFrame:
    return groups.groupBy("cd_municipio").agg(
        F.min("nm_municipio").alias("nm_municipio"), F.min("cd_uf").alias("cd_uf"), F.min("nm_uf").alias("nm_uf")
    )


def districts_from_groups(groups: DataFrame) -> DataFrame:
    out = groups.groupBy("cd_municipio", "cd_regional").agg(
        F.coalesce(F.min("nm_regional"), F.lit(NO_DISTRICT_NAME)).alias("nm_regional")
    )
    return out.select("cd_regional", "nm_regional", "cd_municipio")


def neighbourhoods_from_groups(groups: DataFrame, municipality=DEFAULT_MUNICIPALITY) -> DataFrame:
    out = groups.groupBy("cd_municipio", "cd_bairro", "cd_regional").agg(
        F.coalesce(F.min("nm_bairro"), F.lit(NO_NEIGHBOURHOOD_NAME)).alias("nm_bairro")
    )
    out = out.withColumn("id_bairro", composite_key("cd_bairro", "cd_regional"))
    return out.select(*_with_scope(["id_bairro", "cd_bairro", "nm_bairro", "cd_regional"], municipality))


def tracts_from_groups(groups: DataFrame, municipality=DEFAULT_MUNICIPALITY) -> DataFrame:
    """Groups with a non-blank tract code are exactly the tract rows: no further aggregation."""
    out = require_key(groups, "cd_setor").select(
        "cd_setor",
        composite_key("cd_bairro", "cd_regional").alias("id_bairro"),
        "situacao",
        parse_decimal("area_text").alias("area_km2"),
        "cd_municipio",
    )
    return out.select(*_with_scope(["cd_setor", "id_bairro", "situacao", "area_km2"], municipality))


def build_municipality(setores: DataFrame, municipality=DEFAULT_MUNICIPALITY) -> DataFrame:
    """One row per municipality code: minimum name, state code and state name (no blank handling)."""
    return municipality_from_groups(territory_groups(setores, municipality))


def build_districts(setores: DataFrame, municipality=DEFAULT_MUNICIPALITY) -> DataFrame:
    """One row per defaulted district code: the minimum non-blank name, else the placeholder name.

    Rows with a blank tract code count too.
    """
    return districts_from_groups(territory_groups(setores, municipality))


def build_neighbourhoods(setores: DataFrame, municipality=DEFAULT_MUNICIPALITY) -> DataFrame:
    """One row per (neighbourhood code, district code); a code under two districts gives two rows."""
    return neighbourhoods_from_groups(territory_groups(setores, municipality), municipality)


def build_tracts(setores: DataFrame, municipality=DEFAULT_MUNICIPALITY) -> DataFrame:
    """One row per (tract code, neighbourhood id) for rows with a non-blank tract code.

    Status is the minimum text; area is the minimum non-blank area *text*,
    parsed afterwards, so '10,5' wins over '9,5'.
    """
    return tracts_from_groups(territory_groups(setores, municipality), municipality)


def _tract_keys(tracts: DataFrame, scope: Sequence[str]) -> DataFrame:
    return tracts.select(*scope, F.col("cd_setor").alias("__tract"))


#: Code ranges that an extract is cut to at most.
MOST_RANGES = 100


def in_code_range(raw: Mapping[str, DataFrame], municipality=DEFAULT_MUNICIPALITY) -> dict[str, DataFrame]:
    """``raw`` with the indicator extracts cut to the ranges that the municipality's tract codes lie in.

    No other row can match its tracts. Codes that differ in their last eight
    characters only, as within a municipality, share a range from the first to
    the last of them. So a stray code adds a small range of its own, and little
    else is left of a national extract. With more than ``MOST_RANGES``, one
    range holds all codes.
    """
    codes = require_key(territory(raw["setores"], municipality), "CD_SETOR")
    ranges = codes.groupBy(F.expr("substring(CD_SETOR, 1, length(CD_SETOR) - 8)")).agg(F.min("CD_SETOR").alias("first"), F.max("CD_SETOR").alias("last")).select("first", "last")
    found = ranges.limit(MOST_RANGES + 1).collect()
    if len(found) > MOST_RANGES:
        found = ranges.agg(F.min("first"), F.max("last")).collect()

    def in_any(key: str) -> Column:
        return reduce(or_, [F.col(key).between(*r) for r in sorted(found)], F.lit(False))

    return {name: df if name == "setores" else df.where(in_any(RAW_TABLES[name][1])) for name, df in raw.items()}


def _indicator(raw: DataFrame, raw_key: str, table: str, tracts: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Raw rows matching a tract, one per (tract row, raw row) pair, parsed by the dictionary.

    Only the key and the dictionary's columns are read; parsing happens
    after the join, so only matching rows are parsed.
    """
    variables = variables_of(table)
    narrow = raw.select(F.col(raw_key).alias("__raw_key"), *[F.col(s) for _, s, _ in variables])
    joined = narrow.join(_tract_keys(tracts, scope), F.col("__raw_key") == F.col("__tract"), "inner")
    parsed = project_variables(joined, ("__tract", "cd_setor"), variables, keep=scope)
    return parsed


def build_population(demografia: DataFrame, tracts: DataFrame, municipality=DEFAULT_MUNICIPALITY) -> DataFrame:
    """Residents by sex and age band, parsed as whole counts, for the given tracts."""
    return _indicator(demografia, "CD_setor", "demografia", tracts, scope_of(municipality))


def build_income(renda: DataFrame, tracts: DataFrame, municipality=DEFAULT_MUNICIPALITY) -> DataFrame:
    """Household-head income measures, parsed from decimal-comma text, for the given tracts."""
    return _indicator(renda, "CD_setor", "renda_responsavel", tracts, scope_of(municipality))


def build_literacy(alfabetizacao: DataFrame, tracts: DataFrame, municipality=DEFAULT_MUNICIPALITY) -> DataFrame:
    """Literacy counts of residents aged 15 and over for the given tracts."""
    return _indicator(alfabetizacao, "CD_setor", "alfabetizacao", tracts, scope_of(municipality))


def build_sanitation(
    domicilio1: DataFrame, domicilio2: DataFrame, tracts: DataFrame, municipality=DEFAULT_MUNICIPALITY
) -> DataFrame:
    """Household total (required, part 1) and six service counts (optional, part 2, keyed by ``setor``)."""
    scope = scope_of(municipality)
    part1 = variables_of("domicilio1")
    part2 = variables_of("domicilio2")
    d1 = domicilio1.select(F.col("CD_setor").alias("__d1"), *[F.col(s) for _, s, _ in part1])
    d2 = domicilio2.select(F.col("setor").alias("__d2"), *[F.col(s) for _, s, _ in part2])
    joined = d1.join(_tract_keys(tracts, scope), F.col("__d1") == F.col("__tract"), "inner").join(
        d2, F.col("__tract") == F.col("__d2"), "left"
    )
    return project_variables(joined, ("__tract", "cd_setor"), part1 + part2, keep=scope)


@dataclass(frozen=True)
class CensusModel:
    """The eight model tables, keyed by name, and the scope columns of their keys."""

    tables: Mapping[str, DataFrame]
    scope: tuple[str, ...] = ()
    row_counts: Mapping[str, int] = field(default_factory=dict)
    # intermediate results the tables are derived from, kept alongside them
    base: Mapping[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def persist(self, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> CensusModel:
        """Keeps every table for reuse by later jobs (recomputed from lineage if an executor is lost).

        The shared territory aggregate is kept too, so the four territory
        tables are built from one computation of it. Tables of one municipality
        get no more partitions than the cluster has cores: Spark doesn't merge
        the small ones of a kept table, and each later task on one reports to
        the driver.
        """
        base = {n: df.persist(level) for n, df in self.base.items()}
        tables = self.tables if self.scope else {n: df.coalesce(df.sparkSession.sparkContext.defaultParallelism) for n, df in self.tables.items()}
        return replace(self, tables={n: df.persist(level) for n, df in tables.items()}, base=base)

    def unpersist(self) -> None:
        for df in [*self.tables.values(), *self.base.values()]:
            df.unpersist()


def build_model(raw: Mapping[str, DataFrame], municipality=DEFAULT_MUNICIPALITY) -> CensusModel:
    """All eight tables of one municipality, or of every one with ``NATIONAL`` (unvalidated).

    The tables are lazy, but the national territory aggregate, which half of
    them come from, is stored first, so the largest extract is read once. Of one
    municipality, the range of its tract codes is looked up first.
    """
    if municipality is not NATIONAL:
        municipality = as_code_text(municipality)
        raw = in_code_range(raw, municipality)
    groups = territory_groups(raw["setores"], municipality)
    if municipality is NATIONAL:
        groups = stored(groups, "territory")
    tracts = tracts_from_groups(groups, municipality)
    tables = {
        "municipio": municipality_from_groups(groups),
        "regional": districts_from_groups(groups),
        "bairro": neighbourhoods_from_groups(groups, municipality),
        "setor_censitario": tracts,
        "indicador_populacao": build_population(raw["demografia"], tracts, municipality),
        "indicador_renda": build_income(raw["renda_responsavel"], tracts, municipality),
        "indicador_saneamento": build_sanitation(raw["domicilio1"], raw["domicilio2"], tracts, municipality),
        "indicador_alfabetizacao": build_literacy(raw["alfabetizacao"], tracts, municipality),
    }
    return CensusModel(tables, tuple(scope_of(municipality)), base={"territorio": groups})


def as_code_text(value) -> str:
    """A municipality code as text; whole numbers keep their decimal digits only."""
    if isinstance(value, str):
        return value
    if isinstance(value, bool) or not isinstance(value, int):
        raise TypeError(f"a municipality code must be text or a whole number, got {value!r}")
    return str(value)


def model_violations(model: CensusModel) -> DataFrame:
    """Every constraint violation of the model, in the common violation shape (plus scope).

    All eight tables are checked in one pass (see ``all_violations``).
    """
    return all_violations(model.tables, MODEL, list(model.scope))


def model_row_counts(model: CensusModel) -> DataFrame:
    """(tabela, registros) for the eight tables, in model order; an empty table gives 0."""
    return tagged_union({name: count_rows(model[name]) for name in MODEL_ORDER})


def validate(model: CensusModel) -> CensusModel:
    """Raises ``ConstraintViolation`` naming the broken constraints; otherwise returns the model
    with measured row counts.

    One job computes a summary per (table, constraint) together with the
    row count of every table; only when something is wrong does a second
    job look for a key to show with each broken constraint.
    """
    violations = model_violations(model)
    summary = violations.groupBy("tabela", "restricao").agg(F.sum("ocorrencias").alias("n"))
    counts = model_row_counts(model).select("tabela", F.lit("__rows").alias("restricao"), F.col("registros").alias("n"))
    found = summary.unionByName(counts).collect()
    if any(r["restricao"] != "__rows" for r in found):
        raise_if_any(violations)
    rows = {r["tabela"]: r["n"] for r in found if r["restricao"] == "__rows"}
    return replace(model, row_counts=rows)


def validated_model(raw: Mapping[str, DataFrame], municipality=DEFAULT_MUNICIPALITY) -> CensusModel:
    """Builds, keeps and validates the model: the starting point of every report job."""
    model = build_model(raw, municipality).persist()
    try:
        return validate(model)
    except Exception:
        model.unpersist()
        raise
