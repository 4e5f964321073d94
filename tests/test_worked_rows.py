"""Joins, aggregates, checks, exports and the national build against rows worked out by hand."""

from __future__ import annotations

import shutil

import pytest

from recenseo import jobs
from recenseo.operators.constraints import ConstraintViolation
from recenseo.plans import pipeline
from recenseo.plans.model import NATIONAL, build_model
from recenseo.sources.csv import read_exported_csv, read_raw_csv
from recenseo.sources.workspace import output_path
from recenseo.specs import RAW_TABLES
from tests.golden import TERRITORY_COLUMNS, edited, golden_tables, write_tables

SB, SR = "SEM_BAIRRO|SEM_REGIONAL", "SEM_REGIONAL"


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("worked")), golden_tables())


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_territory_tables(spark, golden):
    assert rows(jobs.municipality_row(spark, golden)) == [("3106200", "Cidade", "31", "Estado")]
    assert rows(jobs.districts(spark, golden), "cd_regional") == [("R1",), ("R2",), ("R3",), (SR,)]
    assert rows(jobs.neighbourhoods(spark, golden), "id_bairro") == [("B1|R1",), ("B2|R1",), ("B2|R2",), ("B3|R2",), ("B4|R2",), ("B5|R3",), (SB,)]
    # tract 003 comes twice: "10,5" is the smaller text
    assert rows(jobs.tracts(spark, golden), "cd_setor", "id_bairro", "area_km2") == [
        ("001", "B1|R1", 0.5), ("002", "B1|R1", 1.5), ("003", "B2|R1", 10.5), ("004", "B2|R2", 2.0), ("005", "B3|R2", 2.0), ("006", SB, 0.0), ("007", "B4|R2", 1.0),
    ]


def test_joins_and_aggregates(spark, golden):
    assert rows(jobs.tracts_without_population(spark, golden)) == [("007", "B4|R2")]
    assert rows(jobs.area_by_state(spark, golden)) == [("31", 29.0, 10)]
    assert rows(jobs.district_sewerage_share(spark, golden), "cd_regional", "perc_esgoto") == [("R1", 0.8), ("R2", 0.2), (SR, None)]
    weighted = dict(rows(jobs.district_weighted_income(spark, golden), "cd_regional", "renda_media_ponderada"))
    assert weighted == {"R1": pytest.approx((10 * 1000 + 30 * 3000 + 20 * 1500.5) / 60), "R2": 400.0, SR: 600.0}
    assert rows(jobs.district_median_income(spark, golden), "cd_regional", "mediana") == [("R1", 1000.0), ("R2", 800.0), (SR, 500.0)]


def test_raw_checks(spark, golden):
    assert rows(jobs.raw_key_violations(spark, golden)) == [("setores", "003", 2)]
    assert rows(jobs.raw_foreign_key_violations(spark, golden)) == []
    assert rows(jobs.negative_areas(spark, golden)) == []


def test_national_reports_read_the_territory_once(spark, golden):
    assert rows(jobs.population_by_district_all_municipalities(spark, golden)) == [
        ("3106200", "Norte", 2, 3, 610, 12.5, 48.8),
        ("3106200", "Sem regional informada", 1, 1, 40, 0.0, None),
        ("3106200", "Sul", 3, 3, 80, 5.0, 16.0),
        ("9999999", "Fora", 1, 1, 500, 1.0, 500.0),
    ]
    report = jobs.population_by_district_all_municipalities(spark, golden)
    assert not any("setores.parquet" in file for file in report.inputFiles())


def _row(tract, municipality, neighbourhood, area="1"):
    values = {"CD_SETOR": tract, "SITUACAO": "Urbana", "CD_UF": "31", "NM_UF": "Estado", "CD_MUN": municipality, "NM_MUN": "Outra", "CD_SUBDIST": "R8", "NM_SUBDIST": "Oeste",
              "CD_BAIRRO": neighbourhood, "NM_BAIRRO": neighbourhood, "AREA_KM2": area}
    return tuple(values.get(c, "") for c in TERRITORY_COLUMNS)


def test_national_build_stores_municipalities_with_faults_too(spark, tmp_path):
    # tract 801 lies in two neighbourhoods
    tables = edited(lambda t: t["setores"][1].extend([_row("801", "8888888", "B1"), _row("801", "8888888", "B2")]))
    folder = write_tables(spark, str(tmp_path / "raw"), tables)
    model, status = pipeline.build_national_model(jobs.raw_tables(spark, folder), str(tmp_path / "model"))
    assert rows(status) == [("3106200", True, 0), ("8888888", False, 1), ("9999999", True, 0)]
    stored = dict(rows(model["setor_censitario"].groupBy("cd_municipio").count()))
    assert stored == {"3106200": 7, "8888888": 2, "9999999": 1}
    faults = spark.read.parquet(str(tmp_path / "model" / "violacoes"))
    assert rows(faults, "cd_municipio", "tabela", "restricao", "chave") == [("8888888", "setor_censitario", "primary_key", "801")]
    assert all(len(list(folder.glob("*.parquet"))) == 1 for folder in (tmp_path / "model" / "setor_censitario").glob("cd_municipio=*"))


def test_error_names_every_broken_constraint(spark, tmp_path):
    def change(tables):
        for i in range(25):
            tables["setores"][1].extend([_row(f"9{i:02d}", "3106200", "B1"), _row(f"9{i:02d}", "3106200", "B2")])
        tables["setores"][1].append(_row("990", "3106200", "B1", area="-1"))

    folder = write_tables(spark, str(tmp_path), edited(change))
    with pytest.raises(ConstraintViolation) as error:
        jobs.population_by_district(spark, folder)
    assert {(v["tabela"], v["restricao"]) for v in error.value.violations} == {("setor_censitario", "primary_key"), ("setor_censitario", "check")}


@pytest.mark.parametrize("job, file, first", [
    ("population_by_district", "populacao_por_regional", "Norte"), ("densest_neighbourhoods", "bairros_maior_densidade", None), ("income_inequality", "desigualdade_bairros", None),
    ("sanitation_vs_income", "saneamento_renda", None), ("vulnerability_index", "vulnerabilidade", "Sul"), ("model_row_counts", "contagem_tabelas", "municipio"),
    ("staging_row_counts", "contagem_staging", "stg_setores_br"), ("missing_indicator_report", "setores_sem_dados", "007"),
])
def test_jobs_write_their_file(spark, golden, job, file, first):
    result = getattr(jobs, job)(spark, golden)
    written = read_exported_csv(spark, output_path(spark, job, f"{file}.csv")).collect()
    assert written and [r[0] for r in written] == [r[0] for r in result.collect()]
    assert first in (None, written[0][0])


def test_refresh_from_published_csv_files(spark, golden, tmp_path):
    folder = tmp_path / "published"
    folder.mkdir()
    for name, (_, _, file) in RAW_TABLES.items():
        out = str(tmp_path / name)
        spark.read.parquet(f"{golden}/{name}.parquet").coalesce(1).write.option("header", True).option("sep", ";").csv(out)
        shutil.copy(next((tmp_path / name).glob("part-*.csv")), folder / file)
    lines = dict(rows(jobs.full_refresh(spark, str(folder), out_dir=str(tmp_path / "out"))))
    assert lines == dict(rows(jobs.full_refresh(spark, golden, out_dir=str(tmp_path / "again"))))
    assert lines["populacao_por_regional.csv"] == 3


def test_short_lines_fail_whatever_is_read(spark, tmp_path):
    (tmp_path / "short.csv").write_text("a;b;c\n1;2;3\n4;5\n", encoding="utf-8")
    with pytest.raises(Exception):
        read_raw_csv(spark, str(tmp_path / "short.csv")).count()
    with pytest.raises(Exception):
        read_raw_csv(spark, str(tmp_path / "short.csv")).select("a").collect()


def test_names_with_line_breaks_count_once(spark, golden, tmp_path):
    def change(tables):
        columns, values = tables["setores"]
        name = columns.index("NM_SUBDIST")
        tables["setores"] = columns, [r[:name] + ("Nor\nte",) + r[name + 1 :] if r[name] == "Norte" else r for r in values]

    folder = write_tables(spark, str(tmp_path), edited(change))
    assert dict(rows(jobs.export_reports(spark, folder)))["populacao_por_regional.csv"] == 3
    assert [r.nm_regional for r in jobs.export_population_by_district(spark, folder).collect()][0] == "Nor\nte"


def test_national_model_keeps_every_municipality(spark, golden):
    model = build_model(jobs.raw_tables(spark, golden), NATIONAL)
    assert rows(model["municipio"], "cd_municipio") == [("3106200",), ("9999999",)]
