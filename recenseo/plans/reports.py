"""Analytical reports over a census model.

Every report works on a single-municipality model or on the national one;
in the national form the municipality code leads every group key and every
statistic stays inside its municipality.

Shape of the plans: tract-level rows meet indicator rows on the tract code
(an even shuffle), hierarchy tables are small and broadcast when their
measured size allows, and grouping happens with partial aggregation, so a
neighbourhood holding a large share of the tracts is pre-combined on every
executor. District names are attached after grouping, on the already
aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenseo.functions.aggregates import ratio_of_sums, weighted_mean
from recenseo.functions.columns import round_to, safe_ratio
from recenseo.operators.aggregation import exact_median_by, exact_quantiles_by, moments, zscore
from recenseo.operators.filters import require_positive
from recenseo.operators.joins import with_global_stats, with_hierarchy
from recenseo.operators.ordering import sort_by, top_k, top_k_per_group
from recenseo.plans.model import CensusModel
from recenseo.sources.workspace import stored
from recenseo.specs import POPULATION_MEASURES, SANITATION_MEASURES


def _scope(model: CensusModel) -> list[str]:
    return list(model.scope)


def tracts_with_names(model: CensusModel) -> DataFrame:
    """Each tract row with its neighbourhood and district (inner joins on id_bairro, cd_regional)."""
    scope = _scope(model)
    rows = with_hierarchy(
        model["setor_censitario"],
        model["bairro"].select(*scope, "id_bairro", "cd_bairro", "nm_bairro", "cd_regional"),
        model["regional"].select(*scope, "cd_regional", "nm_regional"),
        scope,
    )
    return rows.select(
        *scope, "cd_setor", "id_bairro", "situacao", "area_km2", "cd_bairro", "nm_bairro", "cd_regional", "nm_regional"
    )


def _tract_neighbourhood(model: CensusModel) -> DataFrame:
    """Tract rows with the district code and name of their neighbourhood (no district name)."""
    scope = _scope(model)
    nb = model["bairro"].select(*scope, "id_bairro", "cd_regional", "nm_bairro")
    return model["setor_censitario"].select(*scope, "cd_setor", "id_bairro").join(nb, scope + ["id_bairro"])


def _tract_count(model: CensusModel):
    """Distinct tracts of a group.

    In a validated model every tract row is unique and every join to it is
    many-to-one on validated keys, so each tract appears once and a plain
    count is exact (and avoids the row expansion of several distinct
    counts). Unvalidated models may repeat tracts, so they count distinct.
    """
    return F.count("cd_setor") if model.row_counts else F.countDistinct("cd_setor")


def _district_names(model: CensusModel) -> DataFrame:
    scope = _scope(model)
    return model["regional"].select(*scope, "cd_regional", "nm_regional")


# Population by district ----------------------------------------------------


def population_rows(model: CensusModel) -> DataFrame:
    """Every tract with its hierarchy and population (left join: tracts without a row keep nulls)."""
    scope = _scope(model)
    pop = model["indicador_populacao"].select(*scope, "cd_setor", "pop_total")
    return tracts_with_names(model).join(pop, scope + ["cd_setor"], "left")


def population_by_district(model: CensusModel) -> DataFrame:
    """Neighbourhoods, tracts, population, area and density per district name, most populous first.

    Same-named districts merge. Density is the population sum over the area
    sum as a double, null when the area sum is 0 or null; a tract with no
    population still adds its area.
    """
    scope = _scope(model)
    grouped = population_rows(model).groupBy(*scope, "nm_regional").agg(
        F.countDistinct("id_bairro").alias("qtd_bairros"),
        _tract_count(model).alias("qtd_setores"),
        F.sum("pop_total").alias("pop_total"),
        F.sum("area_km2").alias("area_km2_total"),
        safe_ratio(F.sum("pop_total"), F.sum("area_km2")).alias("densidade_demografica"),
    )
    return sort_by(grouped, "pop_total", ascending=False, ties=[*scope, "nm_regional"])


def age_bands_by_district(model: CensusModel) -> DataFrame:
    """The 14 population columns summed per district name, over tracts with a population row."""
    scope = _scope(model)
    pop = model["indicador_populacao"].select(*scope, "cd_setor", *POPULATION_MEASURES)
    rows = tracts_with_names(model).select(*scope, "cd_setor", "nm_regional").join(pop, scope + ["cd_setor"])
    return rows.groupBy(*scope, "nm_regional").agg(*[F.sum(c).alias(c) for c in POPULATION_MEASURES])


def densest_neighbourhoods(model: CensusModel, k: int = 10) -> DataFrame:
    """The ``k`` (district name, neighbourhood name) groups with the highest rounded density.

    Groups need a positive area sum and a non-null population sum. Area is
    rounded to 4 places, density (from the unrounded area) to 2; ties break
    by district then neighbourhood name. Nationally, ``k`` per municipality.
    """
    scope = _scope(model)
    grouped = (
        population_rows(model)
        .groupBy(*scope, "nm_regional", "nm_bairro")
        .agg(
            _tract_count(model).alias("qtd_setores"),
            F.sum("pop_total").alias("pop_total"),
            F.sum("area_km2").alias("__area"),
        )
        .where((F.col("__area") > 0) & F.col("pop_total").isNotNull())
        .select(
            *scope,
            "nm_regional",
            "nm_bairro",
            "qtd_setores",
            "pop_total",
            round_to("__area", 4).alias("area_km2_total"),
            round_to(safe_ratio("pop_total", "__area"), 2).alias("densidade_demografica"),
        )
    )
    ties = ["nm_regional", "nm_bairro"]
    if scope:
        best = top_k_per_group(grouped, scope, "densidade_demografica", k, ties)
        return best.orderBy(*scope, F.col("densidade_demografica").desc_nulls_last(), *ties)
    return top_k(grouped, "densidade_demografica", k, ties)


# Income ------------------------------------------------------------------------


def income_inequality(model: CensusModel) -> DataFrame:
    """Weighted mean over unweighted exact median of head income per neighbourhood, highest ratio first.

    Tracts need positive heads, mean and median income. Groups are
    (district code, neighbourhood name); the district name is attached after
    grouping, so two districts sharing a name stay apart.
    """
    scope = _scope(model)
    income = require_positive(
        model["indicador_renda"],
        "responsaveis_domicilio",
        "renda_media_responsavel",
        "renda_mediana_responsavel",
    ).select(*scope, "cd_setor", "responsaveis_domicilio", "renda_media_responsavel", "renda_mediana_responsavel")
    rows = income.join(_tract_neighbourhood(model), scope + ["cd_setor"])
    group = [*scope, "cd_regional", "nm_bairro"]
    means = rows.groupBy(*group).agg(
        weighted_mean("renda_media_responsavel", "responsaveis_domicilio").alias("renda_media_ponderada")
    )
    medians = exact_median_by(rows, group, "renda_mediana_responsavel", "renda_mediana_bairro")
    grouped = means.join(medians, group, "left")
    named = grouped.join(_district_names(model), scope + ["cd_regional"]).select(
        *scope,
        "nm_regional",
        "nm_bairro",
        "renda_media_ponderada",
        "renda_mediana_bairro",
        safe_ratio("renda_media_ponderada", "renda_mediana_bairro").alias("razao_media_mediana"),
    )
    return sort_by(named, "razao_media_mediana", False, [*scope, "nm_regional", "nm_bairro"])


def income_dispersion_by_neighbourhood(model: CensusModel) -> DataFrame:
    """Spread of income between the tracts of each (district code, neighbourhood name).

    Tracts as in ``income_inequality``. ``desvio_padrao_ponderado`` is the
    deviation of tract means from the neighbourhood's mean, weighted by heads;
    ``intervalo_interquartil`` lies between the exact quartiles of tract
    medians. Both are rounded to 2 places and 0 for a single tract.
    """
    scope = _scope(model)
    measures = ["responsaveis_domicilio", "renda_media_responsavel", "renda_mediana_responsavel"]
    rows = require_positive(model["indicador_renda"], *measures).select(*scope, "cd_setor", *measures).join(_tract_neighbourhood(model), scope + ["cd_setor"])
    group = [*scope, "cd_regional", "nm_bairro"]
    heads, mean = F.col("responsaveis_domicilio"), F.col("renda_media_responsavel")
    means = rows.groupBy(*group).agg(_tract_count(model).alias("qtd_setores"), weighted_mean("renda_media_responsavel", "responsaveis_domicilio").alias("renda_media_ponderada"))
    # deviations from the known mean: differences of large squares would lose digits
    squares = rows.join(means, group).groupBy(*group).agg(safe_ratio(F.sum(heads * F.pow(mean - F.col("renda_media_ponderada"), 2)), F.sum(heads)).alias("__variance"))
    quartiles = exact_quantiles_by(rows, group, "renda_mediana_responsavel", {"__lower": 0.25, "__upper": 0.75})
    return means.join(squares, group).join(quartiles, group).join(_district_names(model), scope + ["cd_regional"]).select(
        *scope, "cd_regional", "nm_regional", "nm_bairro", "qtd_setores", "renda_media_ponderada",
        round_to(F.sqrt("__variance"), 2).alias("desvio_padrao_ponderado"), round_to(F.col("__upper") - F.col("__lower"), 2).alias("intervalo_interquartil"),
    )


def district_weighted_income(model: CensusModel) -> DataFrame:
    """Head-count weighted mean income per district code, over every income row (no positivity filter)."""
    scope = _scope(model)
    rows = model["indicador_renda"].join(_tract_neighbourhood(model), scope + ["cd_setor"])
    grouped = rows.groupBy(*scope, "cd_regional").agg(
        weighted_mean("renda_media_responsavel", "responsaveis_domicilio").alias("renda_media_ponderada")
    )
    return grouped.join(_district_names(model), scope + ["cd_regional"]).select(
        *scope, "cd_regional", "nm_regional", "renda_media_ponderada"
    )


def district_median_income(model: CensusModel) -> DataFrame:
    """Exact unweighted median of tract median income per district code."""
    scope = _scope(model)
    rows = model["indicador_renda"].join(_tract_neighbourhood(model), scope + ["cd_setor"])
    districts = rows.select(*scope, "cd_regional").distinct()
    medians = exact_median_by(rows, [*scope, "cd_regional"], "renda_mediana_responsavel", "mediana")
    grouped = districts.join(medians, [*scope, "cd_regional"], "left")
    return grouped.join(_district_names(model), scope + ["cd_regional"]).select(
        *scope, "cd_regional", "nm_regional", "mediana"
    )


def income_moments(model: CensusModel) -> DataFrame:
    """Mean and sample deviation of tract mean and median income over the whole model."""
    return moments(
        model["indicador_renda"],
        {
            "renda_media_responsavel": ("media_renda", "std_renda"),
            "renda_mediana_responsavel": ("media_mediana", "std_mediana"),
        },
        _scope(model),
    )


# Sanitation --------------------------------------------------------------------


def district_sewerage_share(model: CensusModel) -> DataFrame:
    """Sum of sewered households over sum of occupied households per district code (a share)."""
    scope = _scope(model)
    rows = model["indicador_saneamento"].join(_tract_neighbourhood(model), scope + ["cd_setor"])
    grouped = rows.groupBy(*scope, "cd_regional").agg(
        ratio_of_sums("esgoto_rede_geral", "domicilios_pp_ocupados").alias("perc_esgoto")
    )
    return grouped.join(_district_names(model), scope + ["cd_regional"]).select(
        *scope, "cd_regional", "nm_regional", "perc_esgoto"
    )


def sanitation_services_by_neighbourhood(model: CensusModel) -> DataFrame:
    """Tract count and the seven sanitation counts summed per neighbourhood id."""
    scope = _scope(model)
    san = model["indicador_saneamento"]
    rows = tracts_with_names(model).select(*scope, "cd_setor", "id_bairro", "nm_bairro", "nm_regional").join(
        san, scope + ["cd_setor"]
    )
    # names depend on the neighbourhood id alone, so grouping by them too changes nothing
    return rows.groupBy(*scope, "id_bairro", "nm_bairro", "nm_regional").agg(
        _tract_count(model).alias("qtd_setores"),
        *[F.sum(c).alias(c) for c in SANITATION_MEASURES],
    )


def sanitation_income_groups(model: CensusModel, min_households: int = 30) -> DataFrame:
    """Per (district code, neighbourhood name): household total, unrounded sewerage share and mean income.

    Tracts need a sanitation and an income row with positive households and
    heads. Only groups with at least ``min_households`` households are kept.
    """
    scope = _scope(model)
    san = model["indicador_saneamento"].select(*scope, "cd_setor", "domicilios_pp_ocupados", "esgoto_rede_geral")
    inc = model["indicador_renda"].select(*scope, "cd_setor", "responsaveis_domicilio", "renda_media_responsavel")
    rows = require_positive(san.join(inc, scope + ["cd_setor"]), "domicilios_pp_ocupados", "responsaveis_domicilio")
    rows = rows.join(_tract_neighbourhood(model), scope + ["cd_setor"])
    grouped = rows.groupBy(*scope, "cd_regional", "nm_bairro").agg(
        F.sum("domicilios_pp_ocupados").alias("total_domicilios"),
        ratio_of_sums("esgoto_rede_geral", "domicilios_pp_ocupados").alias("__share"),
        weighted_mean("renda_media_responsavel", "responsaveis_domicilio").alias("__income"),
    )
    return grouped.where(F.col("total_domicilios") >= min_households)


def sanitation_vs_income(model: CensusModel, min_households: int = 30) -> DataFrame:
    """Sewerage coverage (share rounded to 4 places, then times 100) beside mean income (2 places).

    Lowest coverage first, nulls last.
    """
    scope = _scope(model)
    groups = sanitation_income_groups(model, min_households)
    named = groups.join(_district_names(model), scope + ["cd_regional"]).select(
        *scope,
        "nm_regional",
        "nm_bairro",
        (round_to("__share", 4) * F.lit(100.0)).alias("perc_esgoto"),
        round_to("__income", 2).alias("renda_media_bairro"),
    )
    return sort_by(named, "perc_esgoto", True, [*scope, "nm_regional", "nm_bairro"])


#: Share of households in the coverage report -> the count it comes from.
SERVICES = {"perc_agua_rede": "agua_rede_geral", "perc_agua_encanada": "agua_encanada_interna", "perc_lixo_coletado": "lixo_coletado_servico", "perc_esgoto": "esgoto_rede_geral"}


def services_coverage_by_neighbourhood(model: CensusModel) -> DataFrame:
    """Percentages of households with each service per (district code, neighbourhood name).

    Tracts need occupied households. Sums skip nulls on their own, so a tract
    without a service count still adds its households. Shares are rounded to 4
    places, then times 100.
    """
    scope = _scope(model)
    rows = require_positive(model["indicador_saneamento"], "domicilios_pp_ocupados").join(_tract_neighbourhood(model), scope + ["cd_setor"])
    shares = [(round_to(ratio_of_sums(count, "domicilios_pp_ocupados"), 4) * F.lit(100.0)).alias(name) for name, count in SERVICES.items()]
    grouped = rows.groupBy(*scope, "cd_regional", "nm_bairro").agg(F.sum("domicilios_pp_ocupados").alias("domicilios"), *shares)
    return grouped.join(_district_names(model), scope + ["cd_regional"]).select(*scope, "cd_regional", "nm_regional", "nm_bairro", "domicilios", *SERVICES)


# Vulnerability -----------------------------------------------------------------


def vulnerability_base(model: CensusModel, min_households: int = 20) -> DataFrame:
    """Per (district code, neighbourhood name), unrounded: income I, sewerage share S, illiteracy A.

    Tracts must be in income, sanitation and literacy with positive heads and
    households. Sums skip nulls independently; illiteracy adds literate and
    illiterate per tract first, so a null literate count drops the tract
    from the denominator only. Groups need ``min_households`` households.
    """
    scope = _scope(model)
    inc = model["indicador_renda"].select(*scope, "cd_setor", "responsaveis_domicilio", "renda_media_responsavel")
    san = model["indicador_saneamento"].select(*scope, "cd_setor", "domicilios_pp_ocupados", "esgoto_rede_geral")
    lit = model["indicador_alfabetizacao"].select(
        *scope, "cd_setor", "alf_15mais_sabe_ler", "alf_15mais_nao_sabe_ler"
    )
    rows = inc.join(san, scope + ["cd_setor"]).join(lit, scope + ["cd_setor"])
    rows = require_positive(rows, "responsaveis_domicilio", "domicilios_pp_ocupados")
    rows = rows.join(_tract_neighbourhood(model), scope + ["cd_setor"])
    grouped = rows.groupBy(*scope, "cd_regional", "nm_bairro").agg(
        weighted_mean("renda_media_responsavel", "responsaveis_domicilio").alias("renda_media"),
        ratio_of_sums("esgoto_rede_geral", "domicilios_pp_ocupados").alias("perc_esgoto"),
        ratio_of_sums(
            "alf_15mais_nao_sabe_ler", F.col("alf_15mais_sabe_ler") + F.col("alf_15mais_nao_sabe_ler")
        ).alias("taxa_analf"),
        F.sum("domicilios_pp_ocupados").alias("total_domicilios"),
    )
    return grouped.where(F.col("total_domicilios") >= min_households)


_STATS = {
    "renda_media": ("media_renda", "std_renda"),
    "perc_esgoto": ("media_esgoto", "std_esgoto"),
    "taxa_analf": ("media_analf", "std_analf"),
}


def vulnerability_with_stats(model: CensusModel, min_households: int = 20) -> DataFrame:
    """Each base group with the means and sample deviations of I, S and A over all kept groups."""
    scope = _scope(model)
    # One row per neighbourhood group; stored so the statistics and the rows
    # that use them come from one computation.
    base = stored(vulnerability_base(model, min_households).drop("total_domicilios"), "vulnerability")
    stats = moments(base, _STATS, scope)
    return with_global_stats(base, stats, scope)


def vulnerability_scores(model: CensusModel, min_households: int = 20) -> DataFrame:
    """Unrounded z-scores of I, S and A and the index -z(I) - z(S) + z(A)."""
    scope = _scope(model)
    rows = vulnerability_with_stats(model, min_households)
    z = rows.select(
        *scope,
        "cd_regional",
        "nm_bairro",
        "renda_media",
        "perc_esgoto",
        "taxa_analf",
        zscore("renda_media", "media_renda", "std_renda").alias("z_renda"),
        zscore("perc_esgoto", "media_esgoto", "std_esgoto").alias("z_esgoto"),
        zscore("taxa_analf", "media_analf", "std_analf").alias("z_analf"),
    )
    return z.withColumn("indice", -F.col("z_renda") - F.col("z_esgoto") + F.col("z_analf"))


def vulnerability_index(model: CensusModel, min_households: int = 20) -> DataFrame:
    """Rounded income, sewerage and illiteracy percentages and the vulnerability index, most vulnerable first."""
    scope = _scope(model)
    scored = vulnerability_scores(model, min_households)
    named = scored.join(_district_names(model), scope + ["cd_regional"]).select(
        *scope,
        "nm_regional",
        "nm_bairro",
        round_to("renda_media", 2).alias("renda_media"),
        round_to(F.col("perc_esgoto") * F.lit(100.0), 2).alias("perc_esgoto"),
        round_to(F.col("taxa_analf") * F.lit(100.0), 2).alias("perc_analfabetismo"),
        round_to("indice", 2).alias("indice_vulnerabilidade"),
    )
    return sort_by(named, "indice_vulnerabilidade", False, [*scope, "nm_regional", "nm_bairro"])


LITERACY_BANDS = ["15mais", "15_29", "30_59", "60mais"]


def literacy_by_age_band(model: CensusModel) -> DataFrame:
    """Illiteracy rate per district name and age band (15+, 15-29, 30-59, 60+).

    For each band: sum of those who cannot read over the sum of
    (can read + cannot read) added per tract, so a tract with either count
    null leaves the denominator, as in the vulnerability index. Tracts
    without a literacy row are not counted; qtd_setores counts those with one.
    """
    scope = _scope(model)
    lit = model["indicador_alfabetizacao"]
    rows = tracts_with_names(model).select(*scope, "cd_setor", "nm_regional").join(lit, scope + ["cd_setor"])
    aggs = [_tract_count(model).alias("qtd_setores")]
    for band in LITERACY_BANDS:
        can, cannot = F.col(f"alf_{band}_sabe_ler"), F.col(f"alf_{band}_nao_sabe_ler")
        aggs.append(ratio_of_sums(cannot, can + cannot).alias(f"taxa_analf_{band}"))
    grouped = rows.groupBy(*scope, "nm_regional").agg(*aggs)
    return sort_by(grouped, "taxa_analf_15mais", False, [*scope, "nm_regional"])


# Tract-level views ---------------------------------------------------------------


def tract_profile(model: CensusModel) -> DataFrame:
    """One wide row per tract: hierarchy plus every indicator measure (null where absent)."""
    scope = _scope(model)
    rows = tracts_with_names(model).select(
        *scope, "cd_setor", "situacao", "area_km2", "id_bairro", "nm_bairro", "cd_regional", "nm_regional"
    )
    for name in ["indicador_populacao", "indicador_renda", "indicador_saneamento", "indicador_alfabetizacao"]:
        rows = rows.join(model[name], scope + ["cd_setor"], "left")
    return rows


def tract_density(model: CensusModel) -> DataFrame:
    """Population over area per tract; null without a population row, a null value or a zero area."""
    scope = _scope(model)
    pop = model["indicador_populacao"].select(*scope, "cd_setor", "pop_total")
    rows = model["setor_censitario"].join(pop, scope + ["cd_setor"], "left")
    return rows.select(*scope, "cd_setor", safe_ratio("pop_total", "area_km2").alias("densidade"))


__all__ = [
    "age_bands_by_district",
    "densest_neighbourhoods",
    "district_median_income",
    "district_sewerage_share",
    "district_weighted_income",
    "income_dispersion_by_neighbourhood",
    "income_inequality",
    "income_moments",
    "literacy_by_age_band",
    "population_by_district",
    "population_rows",
    "sanitation_income_groups",
    "sanitation_services_by_neighbourhood",
    "sanitation_vs_income",
    "services_coverage_by_neighbourhood",
    "tract_density",
    "tract_profile",
    "tracts_with_names",
    "vulnerability_base",
    "vulnerability_index",
    "vulnerability_scores",
    "vulnerability_with_stats",
]
