"""The hand-worked case: every check and report, values and row order."""

from __future__ import annotations

import pytest

from recenseo import jobs
from tests.golden import golden_tables, write_tables

SR = "Sem regional informada"
SB = "Sem bairro informado"


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), golden_tables())


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_model_row_counts(spark, golden):
    assert dict(rows(jobs.model_row_counts(spark, golden))) == {
        "municipio": 1,
        "regional": 4,
        "bairro": 7,
        "setor_censitario": 7,
        "indicador_populacao": 6,
        "indicador_renda": 6,
        "indicador_saneamento": 6,
        "indicador_alfabetizacao": 6,
    }


def test_staging_row_counts(spark, golden):
    assert rows(jobs.staging_row_counts(spark, golden)) == [
        ("stg_setores_br", 10),
        ("stg_demografia", 7),
        ("stg_domicilio1", 6),
        ("stg_domicilio2", 5),
        ("stg_domicilio3", 1),
        ("stg_renda_responsavel", 6),
        ("stg_alfabetizacao", 6),
    ]


def test_missing_indicator_report_lists_absent_rows_only(spark, golden):
    got = sorted(rows(jobs.missing_indicator_report(spark, golden)))
    assert got == [
        ("007", "Gama", "Sul", "indicador_alfabetizacao"),
        ("007", "Gama", "Sul", "indicador_populacao"),
        ("007", "Gama", "Sul", "indicador_renda"),
        ("007", "Gama", "Sul", "indicador_saneamento"),
    ]


def test_population_by_district(spark, golden):
    assert rows(jobs.population_by_district(spark, golden)) == [
        ("Norte", 2, 3, 610, 12.5, 48.8),
        ("Sul", 3, 3, 80, 5.0, 16.0),
        (SR, 1, 1, 40, 0.0, None),
    ]


def test_densest_neighbourhoods_ties_by_name(spark, golden):
    assert rows(jobs.densest_neighbourhoods(spark, golden)) == [
        ("Norte", "Alfa", 2, 400, 2.0, 200.0),
        ("Norte", "Beta", 1, 210, 10.5, 20.0),
        ("Sul", "Beta", 2, 80, 4.0, 20.0),
    ]


def test_income_inequality(spark, golden):
    assert rows(jobs.income_inequality(spark, golden)) == [
        ("Norte", "Alfa", 2500.0, 1400.0, 2500.0 / 1400.0),
        ("Norte", "Beta", 1500.5, 1000.0, 1.5005),
        (SR, SB, 600.0, 500.0, 1.2),
        ("Sul", "Beta", 800.0, 800.0, 1.0),
    ]


def test_sanitation_vs_income_keeps_weights_of_null_values(spark, golden):
    assert rows(jobs.sanitation_vs_income(spark, golden)) == [
        ("Sul", "Beta", 20.0, 400.0),
        ("Norte", "Alfa", 95.0, 2500.0),
    ]


def test_vulnerability_index(spark, golden):
    got = rows(jobs.vulnerability_index(spark, golden))
    assert got == [
        ("Sul", "Beta", 400.0, 20.0, 20.0, 3.18),
        ("Norte", "Beta", 1500.5, 50.0, 6.25, -0.58),
        ("Norte", "Alfa", 2500.0, 95.0, 2.5, -3.32),
        (SR, SB, 600.0, None, 10.0, None),
    ]


def test_full_refresh_line_counts(spark, golden, scratch):
    got = dict(rows(jobs.full_refresh(spark, golden, out_dir=scratch)))
    assert got == {
        "contagem_tabelas.csv": 8,
        "contagem_staging.csv": 7,
        "setores_sem_dados.csv": 4,
        "populacao_por_regional.csv": 3,
        "bairros_maior_densidade.csv": 3,
        "desigualdade_bairros.csv": 4,
        "saneamento_renda.csv": 2,
        "vulnerabilidade.csv": 4,
    }
