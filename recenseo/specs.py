"""Fixed facts about the census extracts and the model built from them.

Table and column names stay Portuguese: they are the names of the published
files and of the model that downstream users already query.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The municipality the reports analyse unless a caller picks another one.
DEFAULT_MUNICIPALITY = "3106200"

# Placeholder code and name for tracts published without a district or a
# neighbourhood. Code and name default independently.
NO_DISTRICT_CODE = "SEM_REGIONAL"
NO_DISTRICT_NAME = "Sem regional informada"
NO_NEIGHBOURHOOD_CODE = "SEM_BAIRRO"
NO_NEIGHBOURHOOD_NAME = "Sem bairro informado"

# Raw extracts: short name -> (staging table name, tract key column, published file name).
RAW_TABLES = {
    "setores": ("stg_setores_br", "CD_SETOR", "BR_setores_CD2022.csv"),
    "demografia": ("stg_demografia", "CD_setor", "Agregados_por_setores_demografia_BR.csv"),
    "domicilio1": (
        "stg_domicilio1",
        "CD_setor",
        "Agregados_por_setores_caracteristicas_domicilio1_BR.csv",
    ),
    "domicilio2": (
        "stg_domicilio2",
        "setor",
        "Agregados_por_setores_caracteristicas_domicilio2_BR.csv",
    ),
    "domicilio3": (
        "stg_domicilio3",
        "CD_setor",
        "Agregados_por_setores_caracteristicas_domicilio3_BR.csv",
    ),
    "renda_responsavel": (
        "stg_renda_responsavel",
        "CD_setor",
        "Agregados_por_setores_renda_responsavel_BR.csv",
    ),
    "alfabetizacao": ("stg_alfabetizacao", "CD_setor", "Agregados_por_setores_alfabetizacao_BR.csv"),
}
RAW_ORDER = list(RAW_TABLES)
INDICATOR_SOURCES = [name for name in RAW_ORDER if name != "setores"]

# Variable dictionary: (target column, raw table, raw column, parse kind).
# Kinds: "texto" keeps text, "inteiro" is a whole count, "decimal_virgula"
# is a decimal-comma fraction. This mirrors the published dictionary table
# `variaveis`, which callers may pass instead.
VARIABLES = [
    ("cd_setor", "setores", "CD_SETOR", "texto"),
    ("cd_municipio", "setores", "CD_MUN", "texto"),
    ("nm_municipio", "setores", "NM_MUN", "texto"),
    ("cd_uf", "setores", "CD_UF", "texto"),
    ("nm_uf", "setores", "NM_UF", "texto"),
    ("cd_regional", "setores", "CD_SUBDIST", "texto"),
    ("nm_regional", "setores", "NM_SUBDIST", "texto"),
    ("cd_bairro", "setores", "CD_BAIRRO", "texto"),
    ("nm_bairro", "setores", "NM_BAIRRO", "texto"),
    ("situacao", "setores", "SITUACAO", "texto"),
    ("area_km2", "setores", "AREA_KM2", "decimal_virgula"),
    ("pop_total", "demografia", "V01006", "inteiro"),
    ("pop_masculina", "demografia", "V01007", "inteiro"),
    ("pop_feminina", "demografia", "V01008", "inteiro"),
    ("pop_0_4", "demografia", "V01031", "inteiro"),
    ("pop_5_9", "demografia", "V01032", "inteiro"),
    ("pop_10_14", "demografia", "V01033", "inteiro"),
    ("pop_15_19", "demografia", "V01034", "inteiro"),
    ("pop_20_24", "demografia", "V01035", "inteiro"),
    ("pop_25_29", "demografia", "V01036", "inteiro"),
    ("pop_30_39", "demografia", "V01037", "inteiro"),
    ("pop_40_49", "demografia", "V01038", "inteiro"),
    ("pop_50_59", "demografia", "V01039", "inteiro"),
    ("pop_60_69", "demografia", "V01040", "inteiro"),
    ("pop_70_mais", "demografia", "V01041", "inteiro"),
    ("responsaveis_domicilio", "renda_responsavel", "V06001", "decimal_virgula"),
    ("moradores_domicilios", "renda_responsavel", "V06002", "decimal_virgula"),
    ("variancia_moradores", "renda_responsavel", "V06003", "decimal_virgula"),
    ("renda_media_responsavel", "renda_responsavel", "V06004", "decimal_virgula"),
    ("variancia_renda_responsavel", "renda_responsavel", "V06005", "decimal_virgula"),
    ("renda_mediana_responsavel", "renda_responsavel", "V06006", "decimal_virgula"),
    ("domicilios_pp_ocupados", "domicilio1", "V00001", "inteiro"),
    ("agua_rede_geral", "domicilio2", "V00111", "inteiro"),
    ("agua_encanada_interna", "domicilio2", "V00199", "inteiro"),
    ("agua_nao_encanada", "domicilio2", "V00201", "inteiro"),
    ("esgoto_rede_geral", "domicilio2", "V00309", "inteiro"),
    ("lixo_coletado_servico", "domicilio2", "V00397", "inteiro"),
    ("lixo_terreno_baldio", "domicilio2", "V00401", "inteiro"),
    ("alf_15mais_sabe_ler", "alfabetizacao", "V00900", "inteiro"),
    ("alf_15mais_nao_sabe_ler", "alfabetizacao", "V00901", "inteiro"),
    ("alf_15_29_sabe_ler", "alfabetizacao", "V00852", "inteiro"),
    ("alf_15_29_nao_sabe_ler", "alfabetizacao", "V00853", "inteiro"),
    ("alf_30_59_sabe_ler", "alfabetizacao", "V00854", "inteiro"),
    ("alf_30_59_nao_sabe_ler", "alfabetizacao", "V00855", "inteiro"),
    ("alf_60mais_sabe_ler", "alfabetizacao", "V00856", "inteiro"),
    ("alf_60mais_nao_sabe_ler", "alfabetizacao", "V00857", "inteiro"),
]


def variables_of(table: str) -> list[tuple[str, str, str]]:
    """(target column, raw column, kind) of one raw table, in model order."""
    return [(campo, var, kind) for campo, tab, var, kind in VARIABLES if tab == table]


@dataclass(frozen=True)
class TableSpec:
    """Schema and constraints of one model table."""

    name: str
    columns: list[tuple[str, str]]
    key: list[str]
    not_null: list[str] = field(default_factory=list)
    # (local column, parent table, parent column)
    foreign_keys: list[tuple[str, str, str]] = field(default_factory=list)
    # (constraint label, SQL predicate that must not be false)
    checks: list[tuple[str, str]] = field(default_factory=list)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


def _measures(table: str, sql_type: str) -> list[tuple[str, str]]:
    return [(campo, sql_type) for campo, _, _ in variables_of(table)]


POPULATION_MEASURES = [c for c, _ in _measures("demografia", "bigint")]
INCOME_MEASURES = [c for c, _ in _measures("renda_responsavel", "double")]
SANITATION_MEASURES = [c for c, _ in _measures("domicilio1", "bigint")] + [
    c for c, _ in _measures("domicilio2", "bigint")
]
LITERACY_MEASURES = [c for c, _ in _measures("alfabetizacao", "bigint")]

MODEL = [
    TableSpec(
        "municipio",
        [("cd_municipio", "string"), ("nm_municipio", "string"), ("cd_uf", "string"), ("nm_uf", "string")],
        ["cd_municipio"],
        ["nm_municipio", "cd_uf", "nm_uf"],
    ),
    TableSpec(
        "regional",
        [("cd_regional", "string"), ("nm_regional", "string"), ("cd_municipio", "string")],
        ["cd_regional"],
        ["nm_regional", "cd_municipio"],
        [("cd_municipio", "municipio", "cd_municipio")],
    ),
    TableSpec(
        "bairro",
        [("id_bairro", "string"), ("cd_bairro", "string"), ("nm_bairro", "string"), ("cd_regional", "string")],
        ["id_bairro"],
        ["nm_bairro", "cd_regional"],
        [("cd_regional", "regional", "cd_regional")],
    ),
    TableSpec(
        "setor_censitario",
        [("cd_setor", "string"), ("id_bairro", "string"), ("situacao", "string"), ("area_km2", "double")],
        ["cd_setor"],
        ["id_bairro"],
        [("id_bairro", "bairro", "id_bairro")],
        [("area_km2_nao_negativa", "area_km2 IS NULL OR area_km2 >= 0")],
    ),
    TableSpec(
        "indicador_populacao",
        [("cd_setor", "string")] + _measures("demografia", "bigint"),
        ["cd_setor"],
        foreign_keys=[("cd_setor", "setor_censitario", "cd_setor")],
    ),
    TableSpec(
        "indicador_renda",
        [("cd_setor", "string")] + _measures("renda_responsavel", "double"),
        ["cd_setor"],
        foreign_keys=[("cd_setor", "setor_censitario", "cd_setor")],
    ),
    TableSpec(
        "indicador_saneamento",
        [("cd_setor", "string")] + _measures("domicilio1", "bigint") + _measures("domicilio2", "bigint"),
        ["cd_setor"],
        foreign_keys=[("cd_setor", "setor_censitario", "cd_setor")],
    ),
    TableSpec(
        "indicador_alfabetizacao",
        [("cd_setor", "string")] + _measures("alfabetizacao", "bigint"),
        ["cd_setor"],
        foreign_keys=[("cd_setor", "setor_censitario", "cd_setor")],
    ),
]
MODEL_BY_NAME = {spec.name: spec for spec in MODEL}
MODEL_ORDER = [spec.name for spec in MODEL]
INDICATOR_TABLES = MODEL_ORDER[4:]

# Export file names of the quality checks and reports.
CHECK_FILES = ["contagem_tabelas.csv", "contagem_staging.csv", "setores_sem_dados.csv"]
REPORT_FILES = [
    "populacao_por_regional.csv",
    "bairros_maior_densidade.csv",
    "desigualdade_bairros.csv",
    "saneamento_renda.csv",
    "vulnerabilidade.csv",
]
