"""Ready-to-run census jobs: each takes a Spark session and the folder of raw extracts.

The folder holds one Parquet file per raw extract, named after it
(``setores.parquet``, ``demografia.parquet``, ...), plus the variable
dictionary ``variaveis.parquet``. Jobs that write (staging, model, exports)
put their files under ``output_path(spark, <job name>)``; see
``recenseo.sources.workspace``.

Jobs over the validated model build the model of municipality
``municipality`` (default 3106200), fail with ``ConstraintViolation`` if it
breaks a constraint, and return the requested result as a lazy DataFrame.
Jobs named ``*_all_municipalities`` run the same logic for every
municipality at once on the unvalidated national model, keyed by
``cd_municipio``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recenseo.functions.columns import blank_to_null, or_default, parse_count, parse_decimal, round_to
from recenseo.operators.aggregation import collapse_by_min, count_rows, distinct_counts
from recenseo.operators.filters import filter_territory, project_variables, require_key, require_positive
from recenseo.operators.joins import attach_optional, combine_indicators, missing_from, restrict_to, with_hierarchy
from recenseo.operators.ordering import top_k, with_rank
from recenseo.operators.sets import tagged_union
from recenseo.plans import model as mb
from recenseo.plans import consistency, estimates, inequality, levels, names, pipeline, quality, repair, reports, typology
from recenseo.plans.model import NATIONAL, CensusModel, build_model, validated_model
from recenseo.sources.csv import export_csv, read_exported_csv
from recenseo.sources.tables import files_of, load_raw_sources, load_table, published_paths, source_paths, stage
from recenseo.sources.workspace import output_path, stored
from recenseo.specs import (
    DEFAULT_MUNICIPALITY,
    INDICATOR_TABLES,
    MODEL_BY_NAME,
    NO_DISTRICT_CODE,
    NO_DISTRICT_NAME,
    NO_NEIGHBOURHOOD_CODE,
    NO_NEIGHBOURHOOD_NAME,
    RAW_ORDER,
    RAW_TABLES,
)

MODEL_SOURCES = ["setores", "demografia", "domicilio1", "domicilio2", "renda_responsavel", "alfabetizacao"]
M = DEFAULT_MUNICIPALITY


def raw_tables(spark: SparkSession, source_dir: str, names=RAW_ORDER) -> dict[str, DataFrame]:
    """Opens the named raw extracts of ``source_dir`` (all missing ones reported together)."""
    return load_raw_sources(spark, source_paths(source_dir, names))


def dictionary(spark: SparkSession, source_dir: str) -> list[tuple[str, str, str, str]]:
    """The variable dictionary as (campo, tabela, variavel, tipo) rows; a fixed 46-row table."""
    rows = spark.read.parquet(f"{source_dir.rstrip('/')}/variaveis.parquet").collect()
    return [(r["campo"], r["tabela"], r["variavel"], r["tipo"]) for r in rows]


# Validated models by session, source files and municipality, the last used at
# the end. Built once and shared by all jobs that read them.
_MODELS: dict[tuple, CensusModel] = {}
#: Models that are kept at once.
KEPT_MODELS = 4


def model_of(spark: SparkSession, source_dir: str, municipality=M) -> CensusModel:
    """The validated model of one municipality (raises ``ConstraintViolation``).

    Built and cached on first use, and again when the extracts have changed,
    as their files' names, sizes and times tell. The model that was used
    longest ago is released when there are more than ``KEPT_MODELS``.
    """
    paths = source_paths(source_dir, MODEL_SOURCES)
    published = published_paths(source_dir)
    files = tuple(files_of(spark, paths[name]) or files_of(spark, published[name]) for name in MODEL_SOURCES)
    key = (id(spark), source_dir.rstrip("/"), str(municipality), files)
    model = _MODELS.pop(key, None) or validated_model(raw_tables(spark, source_dir, MODEL_SOURCES), municipality)
    _MODELS[key] = model
    for old in [k for k in _MODELS if k[:3] == key[:3] and k != key] + list(_MODELS)[:-KEPT_MODELS]:
        if old in _MODELS:
            _MODELS.pop(old).unpersist()
    return model


def forget_models() -> None:
    """Releases all cached models; the next job builds its model anew."""
    while _MODELS:
        _MODELS.popitem()[1].unpersist()


def exported(report: DataFrame, job: str, file: str, single: bool = True) -> DataFrame:
    """Writes a result as headered CSV under its file name and returns its rows.

    The result is computed once and stored; the CSV file and the caller read
    the stored rows. ``single`` keeps the row order in one file.
    """
    rows = stored(report.coalesce(1) if single else report, job)
    export_csv(rows, output_path(report.sparkSession, job, file), single_file=single, ordered=single)
    return rows


def national_model(spark: SparkSession, source_dir: str) -> CensusModel:
    """The unvalidated model of every municipality, keyed by ``cd_municipio``."""
    return build_model(raw_tables(spark, source_dir, MODEL_SOURCES), NATIONAL)


def _setores(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_tables(spark, source_dir, ["setores"])["setores"]


# Territory extract -------------------------------------------------------------------


def min_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per tract code (null and empty each a group), every attribute its minimum text."""
    setores = _setores(spark, source_dir)
    attrs = [c for c in setores.columns if c != "CD_SETOR"]
    return collapse_by_min(setores, ["CD_SETOR"], attrs)


def row_count(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    """Territory rows of one municipality, repeats and blank tract codes included."""
    return count_rows(filter_territory(_setores(spark, source_dir), municipality))


def distinct_counts_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct sub-district, neighbourhood and tract codes per municipality (empty counts as a value)."""
    return distinct_counts(
        _setores(spark, source_dir),
        ["CD_MUN"],
        {"qtd_subdistritos": "CD_SUBDIST", "qtd_bairros": "CD_BAIRRO", "qtd_setores": "CD_SETOR"},
    )


def area_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total parsed area (negative values included) and row count per state."""
    setores = _setores(spark, source_dir)
    return setores.groupBy("CD_UF").agg(
        F.sum(parse_decimal("AREA_KM2")).alias("area_km2_total"), F.count(F.lit(1)).alias("linhas")
    )


def territory_of_municipality(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    """Territory rows whose municipality code equals the given code as exact text."""
    return filter_territory(_setores(spark, source_dir), municipality)


def territory_with_tract_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Territory rows whose tract code is neither null nor empty."""
    return require_key(_setores(spark, source_dir), "CD_SETOR")


def blank_hierarchy_as_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """District and neighbourhood codes and names with empty strings turned into nulls."""
    s = _setores(spark, source_dir)
    return s.select(
        "CD_SETOR",
        blank_to_null("CD_SUBDIST").alias("cd_subdist"),
        blank_to_null("NM_SUBDIST").alias("nm_subdist"),
        blank_to_null("CD_BAIRRO").alias("cd_bairro"),
        blank_to_null("NM_BAIRRO").alias("nm_bairro"),
    )


def defaulted_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """District and neighbourhood codes and names with placeholders where null or empty."""
    s = _setores(spark, source_dir)
    return s.select(
        "CD_SETOR",
        or_default("CD_SUBDIST", NO_DISTRICT_CODE).alias("cd_regional"),
        or_default("NM_SUBDIST", NO_DISTRICT_NAME).alias("nm_regional"),
        or_default("CD_BAIRRO", NO_NEIGHBOURHOOD_CODE).alias("cd_bairro"),
        or_default("NM_BAIRRO", NO_NEIGHBOURHOOD_NAME).alias("nm_bairro"),
    )


def neighbourhood_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The neighbourhood identifier (defaulted neighbourhood code '|' defaulted district code) of every row."""
    s = _setores(spark, source_dir)
    return s.select("CD_SETOR", mb.neighbourhood_id().alias("id_bairro"))


def tracts_of_numeric_code(spark: SparkSession, source_dir: str, municipality: int = int(M)) -> DataFrame:
    """Tract and municipality codes of the rows matching a municipality code given as a number."""
    return filter_territory(_setores(spark, source_dir), municipality).select("CD_SETOR", "CD_MUN")


def negative_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Territory rows whose area parses below zero."""
    return quality.negative_areas(_setores(spark, source_dir))


def territory_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null and empty counts of the territory columns the model needs."""
    return quality.territory_null_counts(_setores(spark, source_dir))


# Parsing and the dictionary ----------------------------------------------------------


def parsed_population_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resident totals parsed as whole counts, beside the raw text."""
    d = raw_tables(spark, source_dir, ["demografia"])["demografia"]
    return d.select("CD_setor", "V01006", parse_count("V01006").alias("pop_total"))


def parsed_mean_income(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean head income parsed from decimal-comma text, beside the raw text."""
    r = raw_tables(spark, source_dir, ["renda_responsavel"])["renda_responsavel"]
    return r.select("CD_setor", "V06004", parse_decimal("V06004").alias("renda_media_responsavel"))


def population_by_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The demography extract projected, parsed and renamed as the variable dictionary directs."""
    d = raw_tables(spark, source_dir, ["demografia"])["demografia"]
    variables = [(campo, var, tipo) for campo, tab, var, tipo in dictionary(spark, source_dir) if tab == "demografia"]
    return project_variables(d, ("CD_setor", "cd_setor"), variables)


def unparsable_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per numeric dictionary variable, filled raw cells and how many of them fail to parse."""
    entries = dictionary(spark, source_dir)
    tables = sorted({tab for _, tab, _, tipo in entries if tipo in ("inteiro", "decimal_virgula")})
    return quality.unparsable_value_counts(raw_tables(spark, source_dir, tables), entries)


# Raw-extract constraints -------------------------------------------------------------


def raw_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null or repeated tract keys in each of the seven raw extracts."""
    return quality.raw_key_violations(raw_tables(spark, source_dir))


def raw_foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicator rows whose tract key matches no tract code of the territory extract."""
    return quality.raw_foreign_key_violations(raw_tables(spark, source_dir))


# Model builders (unvalidated) --------------------------------------------------------


def municipality_row(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    return mb.build_municipality(_setores(spark, source_dir), municipality)


def districts(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    return mb.build_districts(_setores(spark, source_dir), municipality)


def neighbourhoods(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    return mb.build_neighbourhoods(_setores(spark, source_dir), municipality)


def tracts(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    return mb.build_tracts(_setores(spark, source_dir), municipality)


def _tracts_and(spark: SparkSession, source_dir: str, names: list[str], municipality):
    raw = raw_tables(spark, source_dir, ["setores", *names])
    return mb.in_code_range(raw, municipality), mb.build_tracts(raw["setores"], municipality)


def population(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    raw, t = _tracts_and(spark, source_dir, ["demografia"], municipality)
    return mb.build_population(raw["demografia"], t, municipality)


def income(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    raw, t = _tracts_and(spark, source_dir, ["renda_responsavel"], municipality)
    return mb.build_income(raw["renda_responsavel"], t, municipality)


def sanitation(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    raw, t = _tracts_and(spark, source_dir, ["domicilio1", "domicilio2"], municipality)
    return mb.build_sanitation(raw["domicilio1"], raw["domicilio2"], t, municipality)


def literacy(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    raw, t = _tracts_and(spark, source_dir, ["alfabetizacao"], municipality)
    return mb.build_literacy(raw["alfabetizacao"], t, municipality)


def demography_of_tracts(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    """Raw demography rows (all columns, as text) of the municipality's tracts."""
    raw, t = _tracts_and(spark, source_dir, ["demografia"], municipality)
    return restrict_to(raw["demografia"], t, "CD_setor")


def tracts_in_hierarchy(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    """Each tract with its neighbourhood and district, from the unvalidated builders."""
    s = _setores(spark, source_dir)
    rows = with_hierarchy(
        mb.build_tracts(s, municipality),
        mb.build_neighbourhoods(s, municipality).select("id_bairro", "cd_bairro", "nm_bairro", "cd_regional"),
        mb.build_districts(s, municipality).select("cd_regional", "nm_regional"),
    )
    return rows.select(
        "cd_setor", "id_bairro", "situacao", "area_km2", "cd_bairro", "nm_bairro", "cd_regional", "nm_regional"
    )


def positive_income_rows(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    """Income rows with positive heads, mean and median income."""
    return require_positive(
        income(spark, source_dir, municipality),
        "responsaveis_domicilio",
        "renda_media_responsavel",
        "renda_mediana_responsavel",
    )


# Validated model: reports --------------------------------------------------------------


def population_by_district(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    return exported(reports.population_by_district(model_of(spark, source_dir, municipality)), "population_by_district", "populacao_por_regional.csv")


def densest_neighbourhoods(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    return exported(reports.densest_neighbourhoods(model_of(spark, source_dir, municipality)), "densest_neighbourhoods", "bairros_maior_densidade.csv")


def income_inequality(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    return exported(reports.income_inequality(model_of(spark, source_dir, municipality)), "income_inequality", "desigualdade_bairros.csv")


def sanitation_vs_income(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    return exported(reports.sanitation_vs_income(model_of(spark, source_dir, municipality)), "sanitation_vs_income", "saneamento_renda.csv")


def vulnerability_index(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    return exported(reports.vulnerability_index(model_of(spark, source_dir, municipality)), "vulnerability_index", "vulnerabilidade.csv")


def age_bands_by_district(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    return reports.age_bands_by_district(model_of(spark, source_dir, municipality))


def sanitation_services_by_neighbourhood(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    return reports.sanitation_services_by_neighbourhood(model_of(spark, source_dir, municipality))


def literacy_by_age_band(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    return reports.literacy_by_age_band(model_of(spark, source_dir, municipality))


def tract_profile(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    return reports.tract_profile(model_of(spark, source_dir, municipality))


def services_coverage_by_neighbourhood(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    return reports.services_coverage_by_neighbourhood(model_of(spark, source_dir, municipality))


def income_dispersion_by_neighbourhood(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    return reports.income_dispersion_by_neighbourhood(model_of(spark, source_dir, municipality))


def tract_density(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    return reports.tract_density(model_of(spark, source_dir, municipality))


def district_sewerage_share(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    return reports.district_sewerage_share(model_of(spark, source_dir, municipality))


def district_weighted_income(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    return reports.district_weighted_income(model_of(spark, source_dir, municipality))


def district_median_income(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    return reports.district_median_income(model_of(spark, source_dir, municipality))


def income_moments(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    return reports.income_moments(model_of(spark, source_dir, municipality))


def rounded_sewerage_share(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    """District sewerage share rounded to 4 places, and as a percentage rounded to 2."""
    shares = reports.district_sewerage_share(model_of(spark, source_dir, municipality))
    return shares.select(
        "cd_regional",
        round_to("perc_esgoto", 4).alias("perc_4"),
        round_to(F.col("perc_esgoto") * F.lit(100.0), 2).alias("perc_100_2"),
    )


def large_sanitation_groups(spark: SparkSession, source_dir: str, municipality=M, min_households: int = 30) -> DataFrame:
    """Neighbourhood groups of the sewerage report with at least ``min_households`` households."""
    groups = reports.sanitation_income_groups(model_of(spark, source_dir, municipality), min_households)
    return groups.select("cd_regional", "nm_bairro", "total_domicilios")


def vulnerability_base(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    return reports.vulnerability_base(model_of(spark, source_dir, municipality))


def vulnerability_with_stats(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    rows = reports.vulnerability_with_stats(model_of(spark, source_dir, municipality))
    return rows.select(
        "cd_regional",
        "nm_bairro",
        "renda_media",
        "perc_esgoto",
        "taxa_analf",
        "media_renda",
        "std_renda",
        "media_esgoto",
        "std_esgoto",
        "media_analf",
        "std_analf",
    )


def vulnerability_scores(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    rows = reports.vulnerability_scores(model_of(spark, source_dir, municipality))
    return rows.select("cd_regional", "nm_bairro", "z_renda", "z_esgoto", "z_analf", "indice")


def ranked_sanitation_vs_income(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    """The sewerage-and-income report with ``ordem`` = 1 + rows of strictly lower coverage (nulls last)."""
    rep = reports.sanitation_vs_income(model_of(spark, source_dir, municipality))
    ranked = with_rank(rep, "perc_esgoto", "ordem", ascending=True)
    return ranked.select("ordem", "nm_regional", "nm_bairro", "perc_esgoto", "renda_media_bairro").orderBy(
        "ordem", "nm_regional", "nm_bairro"
    )


# Validated model: tract-level joins --------------------------------------------------


def tracts_with_population(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    """Every tract with its population total, null when it has no population row."""
    m = model_of(spark, source_dir, municipality)
    pop = m["indicador_populacao"].select("cd_setor", "pop_total")
    return attach_optional(m["setor_censitario"].select("cd_setor", "area_km2"), pop, "cd_setor")


def tracts_without_population(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    """Tracts with no population row."""
    m = model_of(spark, source_dir, municipality)
    return missing_from(m["setor_censitario"].select("cd_setor", "id_bairro"), m["indicador_populacao"], "cd_setor")


def combined_indicators(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    """Income, sanitation and literacy measures of tracts present in all three tables."""
    m = model_of(spark, source_dir, municipality)
    return combine_indicators(
        [
            m["indicador_renda"].select("cd_setor", "responsaveis_domicilio", "renda_media_responsavel"),
            m["indicador_saneamento"].select("cd_setor", "domicilios_pp_ocupados", "esgoto_rede_geral"),
            m["indicador_alfabetizacao"].select("cd_setor", "alf_15mais_sabe_ler", "alf_15mais_nao_sabe_ler"),
        ]
    )


def tract_measure_arithmetic(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    """Per tract: income mass, adults assessed for literacy, households off the sewer network."""
    rows = combined_indicators(spark, source_dir, municipality)
    return rows.select(
        "cd_setor",
        (F.col("renda_media_responsavel") * F.col("responsaveis_domicilio")).alias("renda_x_peso"),
        (F.col("alf_15mais_sabe_ler") + F.col("alf_15mais_nao_sabe_ler")).alias("adultos"),
        (F.col("domicilios_pp_ocupados") - F.col("esgoto_rede_geral")).alias("sem_esgoto"),
    )


def indicator_keys(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    """The tract keys of the four indicator tables, each labelled with its table."""
    m = model_of(spark, source_dir, municipality)
    return tagged_union({t: m[t].select("cd_setor") for t in INDICATOR_TABLES})


def most_populous_tracts(spark: SparkSession, source_dir: str, municipality=M, k: int = 10) -> DataFrame:
    """The ``k`` tracts with the largest population (nulls last, ties by tract code), numbered 1..k."""
    m = model_of(spark, source_dir, municipality)
    pop = m["indicador_populacao"].select("cd_setor", "pop_total")
    rows = attach_optional(m["setor_censitario"].select("cd_setor"), pop, "cd_setor")
    best = top_k(rows, "pop_total", k, ["cd_setor"])
    order = Window.orderBy(F.col("pop_total").desc_nulls_last(), F.col("cd_setor").asc())
    return best.select(F.row_number().over(order).cast("bigint").alias("posicao"), "cd_setor", "pop_total")


# Quality checks ------------------------------------------------------------------------


def model_row_counts(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    return exported(mb.model_row_counts(model_of(spark, source_dir, municipality)), "model_row_counts", "contagem_tabelas.csv")


def staging_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return exported(quality.staging_row_counts(raw_tables(spark, source_dir)), "staging_row_counts", "contagem_staging.csv")


def missing_indicator_report(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    return exported(quality.missing_indicator_report(model_of(spark, source_dir, municipality)), "missing_indicator_report", "setores_sem_dados.csv", single=False)


# Storage and exports -------------------------------------------------------------------


def stage_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the territory extract as staging table ``stg_setores_br`` and reads it back."""
    path = output_path(spark, "stage_table", RAW_TABLES["setores"][0])
    return stage(_setores(spark, source_dir), path)


def stage_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores all seven raw extracts as staging tables; returns (tabela, registros) of the stored copies."""
    staged = pipeline.stage_raw_sources(raw_tables(spark, source_dir), output_path(spark, "stage_raw_sources"))
    return tagged_union({RAW_TABLES[n][0]: count_rows(staged[n]) for n in RAW_ORDER})


def load_tracts_table(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    """Validates the tracts against their constraints, then stores ``setor_censitario`` and reads it back."""
    s = _setores(spark, source_dir)
    path = output_path(spark, "typed_table_load", "setor_censitario")
    parents = {"bairro": mb.build_neighbourhoods(s, municipality)}
    return load_table(mb.build_tracts(s, municipality), MODEL_BY_NAME["setor_censitario"], path, parents)


def build_census_model(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    """Builds, validates and stores the eight model tables; returns their row counts."""
    raw = raw_tables(spark, source_dir, MODEL_SOURCES)
    stored = pipeline.build_census_model(raw, output_path(spark, "build_census_model", "model"), municipality)
    return mb.model_row_counts(stored)


def build_national_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds and stores the model of every municipality; returns (cd_municipio, valido, violacoes)."""
    raw = raw_tables(spark, source_dir, MODEL_SOURCES)
    _, status = pipeline.build_national_model(raw, output_path(spark, "build_census_model_all_municipalities"))
    return status


def export_population_by_district(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    """Writes the population-by-district report as one CSV file and returns the file read back, numbered."""
    report = reports.population_by_district(model_of(spark, source_dir, municipality))
    path = output_path(spark, "csv_export", "populacao_por_regional.csv")
    export_csv(report, path, single_file=True, ordered=True)
    schema = (
        "nm_regional string, qtd_bairros bigint, qtd_setores bigint, pop_total bigint, "
        "area_km2_total double, densidade_demografica double"
    )
    back = read_exported_csv(spark, path, schema).withColumn("__pos", F.monotonically_increasing_id())
    numbered = back.withColumn("ordem", F.row_number().over(Window.orderBy("__pos")).cast("bigint"))
    return numbered.select("ordem", *[c for c in back.columns if c != "__pos"])


def export_quality_checks(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    """Writes the three quality-check files; returns (arquivo, linhas)."""
    raw = raw_tables(spark, source_dir)
    model = model_of(spark, source_dir, municipality)
    return pipeline.export_quality_checks(spark, model, raw, output_path(spark, "export_quality_checks"))


def export_reports(spark: SparkSession, source_dir: str, municipality=M) -> DataFrame:
    """Writes the five report files; returns (arquivo, linhas)."""
    model = model_of(spark, source_dir, municipality)
    return pipeline.export_reports(spark, model, output_path(spark, "export_reports"))


def full_refresh(spark: SparkSession, source_dir: str, municipality=M, out_dir: str | None = None) -> DataFrame:
    """Rebuilds staging, model, checks and reports from the raw extracts; returns (arquivo, linhas)."""
    out = out_dir or output_path(spark, "full_refresh")
    return pipeline.full_refresh(spark, source_paths(source_dir), out, municipality)


def refresh_from_published_files(spark: SparkSession, folder: str, municipality=M, out_dir: str | None = None) -> DataFrame:
    """The full refresh from a folder of CSV files under their published names.

    Delimiters are found out, and values may have line breaks. If files are
    missing, one error names them all, and nothing is written.
    """
    return pipeline.full_refresh(spark, published_paths(folder), out_dir or output_path(spark, "refresh_from_published_files"), municipality)


# Every municipality at once ------------------------------------------------------------


def repair_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes extracts that give every municipality a valid model; returns (tabela, chave, motivo, linhas)."""
    return repair.repair_extracts(raw_tables(spark, source_dir, MODEL_SOURCES), output_path(spark, "repair_extracts"))


def repaired_national_model(spark: SparkSession, source_dir: str) -> CensusModel:
    """The model of every municipality after the repairs of ``repair_extracts``."""
    return build_model(repair.repair(raw_tables(spark, source_dir, MODEL_SOURCES)), NATIONAL)


def tract_profile_all_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide row of every tract of every municipality, after the repairs of ``repair_extracts``."""
    return reports.tract_profile(repaired_national_model(spark, source_dir))


def inequality_decomposition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Income inequality of the country, each region, state and municipality, between and within its parts."""
    return inequality.inequality_by_level(repaired_national_model(spark, source_dir), levels.municipality_parents(_setores(spark, source_dir)))


def consistency_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the tracts whose measures contradict each other; returns their numbers per municipality and rule."""
    return consistency.consistency_by_municipality(tract_profile_all_municipalities(spark, source_dir), output_path(spark, "consistency_by_municipality"))


def missing_income_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mean income of every tract with households, estimated where it is suppressed or missing."""
    return estimates.missing_income_estimates(tract_profile_all_municipalities(spark, source_dir))


def neighbourhood_typology(spark: SparkSession, source_dir: str, types: int = 5) -> DataFrame:
    """The neighbourhoods of all municipalities in a few types, from most to least vulnerable."""
    return typology.neighbourhood_typology(national_model(spark, source_dir), types)


def neighbourhood_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """One name for each neighbourhood of every municipality, and how far the extract disagrees."""
    return names.neighbourhood_names(_setores(spark, source_dir))


def indicators_by_territorial_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicators of the country, each region, state and municipality, in total and by urban or rural status."""
    return levels.indicators_by_level(tract_profile_all_municipalities(spark, source_dir), levels.municipality_parents(_setores(spark, source_dir)))


def model_violations_all_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    v = mb.model_violations(national_model(spark, source_dir))
    return v.select("cd_municipio", "tabela", "restricao", "chave", "ocorrencias")


def population_by_district_all_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.population_by_district(national_model(spark, source_dir))


def densest_neighbourhoods_all_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.densest_neighbourhoods(national_model(spark, source_dir))


def income_inequality_all_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.income_inequality(national_model(spark, source_dir))


def sanitation_vs_income_all_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sanitation_vs_income(national_model(spark, source_dir))


def vulnerability_index_all_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.vulnerability_index(national_model(spark, source_dir))


def model_row_counts_all_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = raw_tables(spark, source_dir, MODEL_SOURCES)
    munis = raw["setores"].select(F.col("CD_MUN").alias("cd_municipio")).distinct()
    return quality.model_row_counts_by_municipality(build_model(raw, NATIONAL), munis)


def missing_indicator_report_all_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.missing_indicator_report(national_model(spark, source_dir)).distinct()
