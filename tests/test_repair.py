"""Repairs, territorial levels, releases and neighbourhood reports against rows worked out by hand or by brute force."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from recenseo import jobs
from recenseo.operators.aggregation import exact_quantiles_by
from recenseo.operators.constraints import ConstraintViolation
from recenseo.plans import repair
from recenseo.plans.model import NATIONAL, build_model, model_violations
from recenseo.plans.releases import apply_deliveries, compare_releases
from recenseo.sources.tables import MissingInputs
from recenseo.specs import RAW_TABLES
from tests.golden import edited, golden_tables, set_cell, write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The worked extract with faults made up for the test."""

    def change(tables):
        columns, rows = tables["setores"]
        elsewhere = list(rows[0])  # tract 001 under another neighbourhood
        elsewhere[columns.index("CD_BAIRRO")] = "B0"
        rows += [tuple(elsewhere), tuple(elsewhere)]
        set_cell(tables, "setores", {"CD_SETOR": "002"}, "AREA_KM2", "-1,5")
        columns, rows = tables["demografia"]
        first = rows[0]
        rows += [first, first[:1] + ("",) + first[2:], first[:1] + ("0",) + first[2:]]

    return write_tables(spark, str(tmp_path_factory.mktemp("faulty")), edited(change))


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_repaired_extracts_are_valid_and_stay_as_they_are(spark, folder):
    assert rows(jobs.repair_extracts(spark, folder)) == [
        ("demografia", "001", "repetida", 3), ("setores", "001", "outro_bairro", 1), ("setores", "002", "area_negativa", 1)
    ]
    raw = jobs.raw_tables(spark, folder, jobs.MODEL_SOURCES)
    assert model_violations(build_model(raw, NATIONAL)).count() > 0
    repaired = repair.repair(raw)
    assert all(repaired[name].columns == raw[name].columns for name in raw)
    assert model_violations(build_model(repaired, NATIONAL)).count() == 0
    assert all(df.isEmpty() for df in repair.set_aside(repaired).values())
    shuffled = repair.repair({name: df.orderBy(F.rand(1)) for name, df in raw.items()})
    assert all(rows(repaired[name]) == rows(shuffled[name]) for name in raw)
    assert repaired["demografia"].where("CD_setor = '001'").first()["V01006"] == "0"


def test_repairs_shuffle_no_whole_rows_that_stay(spark, folder):
    raw = jobs.raw_tables(spark, folder, jobs.MODEL_SOURCES)
    plans = {name: df._jdf.queryExecution().executedPlan().toString() for name, df in repair.repair(raw).items()}
    assert "Exchange hashpartitioning" not in plans.pop("setores")
    assert len(plans) == 5 and all("LeftAnti, BuildRight" in plan and plan.count("Exchange hashpartitioning") == 1 for plan in plans.values())


def test_null_keys_are_one_repeated_key(spark):
    table = spark.createDataFrame([(None, "2"), (None, "1"), (None, "1"), ("a", None), ("b", ""), ("b", "3")], "code string, value string")
    assert rows(repair.repair_indicator(table, "code")) == sorted([(None, "1"), ("a", None), ("b", "3")], key=str)
    assert rows(repair.indicator_set_aside(table, "code")) == sorted([(None, "1", "repetida"), (None, "2", "repetida"), ("b", "", "repetida")], key=str)


def test_profile_of_all_municipalities_equals_that_of_a_valid_one(spark, tmp_path):
    golden = write_tables(spark, str(tmp_path), golden_tables())
    whole = jobs.tract_profile_all_municipalities(spark, golden)
    one = jobs.tract_profile(spark, golden)
    assert rows(whole.where("cd_municipio = '3106200'").select(one.columns)) == rows(one)
    assert whole.count() == 8


def test_levels_add_up(spark, folder, data_dir):
    found = jobs.indicators_by_territorial_level(spark, f"{data_dir}/sf0.001").collect()
    for measure in ("qtd_setores", "pop_total", "area_km2_total"):
        for status in (None, "Urbana", "Rural"):
            sums = {level: sum(r[measure] or 0 for r in found if (r.nivel, r.situacao) == (level, status)) for level in ("pais", "regiao", "uf", "municipio")}
            assert len({round(s, 6) for s in sums.values()}) == 1 and sums["pais"] > 0
    units = {(r.nivel, r.codigo, r.situacao): r for r in jobs.indicators_by_territorial_level(spark, folder).collect()}
    assert units["municipio", "3106200", None].qtd_setores == 7 and units["pais", "BR", None].qtd_setores == 8


INCOME = "CD_setor string, V06001 string, V06002 string, V06003 string, V06004 string, V06005 string, V06006 string"


def test_releases_differ_only_where_values_do(spark):
    earlier = spark.createDataFrame([("1", "12", "", None, "5", "X", "1"), ("2", "1", "", "", "", "", "")], INCOME)
    later = spark.createDataFrame([("1", "12,0", None, "", "6", "X", ""), ("1", "13", None, "", "7", "X", ""), ("3", "X", "4", "", "", "", "")], INCOME)
    assert rows(compare_releases(earlier, later)) == [
        ("1", "renda_media_responsavel", "alterado", 5.0, 6.0), ("1", "renda_mediana_responsavel", "alterado", 1.0, None),
        ("2", "responsaveis_domicilio", "removido", 1.0, None), ("3", "moradores_domicilios", "incluido", None, 4.0),
    ]
    assert compare_releases(later, later).isEmpty()


def test_deliveries_may_arrive_in_any_order_and_twice(spark):
    first = spark.createDataFrame([("1", "1", "", "", "", "", ""), ("2", "2", "", "", "", "", "")], INCOME)
    second = spark.createDataFrame([("2", "X", "5", "", "", "", ""), ("3", "3", "", "", "", "", "")], INCOME)
    expected = [("1", 1, 1.0, None), ("2", 2, None, 5.0), ("3", 2, 3.0, None)]
    for order in ([(1, first), (2, second)], [(2, second), (1, first), (2, second)]):
        assert rows(apply_deliveries(order), "cd_setor", "entrega", "responsaveis_domicilio", "moradores_domicilios") == expected


def test_quantiles_match_sorted_values(spark):
    random = np.random.default_rng(5)
    values = [("large", float(v)) for v in random.integers(0, 3000, 20_000)] + [("small", 3.0), ("two", 1.0), ("two", 2.0), ("none", None)]
    df = spark.createDataFrame(values, "g string, v double").repartition(8)
    got = {r.g: (r.a, r.b) for r in exact_quantiles_by(df, ["g"], "v", {"a": 0.25, "b": 0.9}).collect()}
    expected = {g: tuple(np.quantile([v for k, v in values if k == g], [0.25, 0.9])) for g in ("large", "small", "two")}
    assert got == {g: pytest.approx(q) for g, q in expected.items()}


def test_neighbourhood_reports(spark, tmp_path):
    golden = write_tables(spark, str(tmp_path), golden_tables())
    spread = {(r.cd_regional, r.nm_bairro): r for r in jobs.income_dispersion_by_neighbourhood(spark, golden).collect()}
    alfa = spread["R1", "Alfa"]  # heads 10 and 30 with mean incomes 1000 and 3000
    assert (alfa.qtd_setores, alfa.renda_media_ponderada, alfa.desvio_padrao_ponderado) == (2, 2500.0, 866.03)
    assert (spread["R1", "Beta"].desvio_padrao_ponderado, spread["R1", "Beta"].intervalo_interquartil) == (0.0, 0.0)
    coverage = {(r.cd_regional, r.nm_bairro): r for r in jobs.services_coverage_by_neighbourhood(spark, golden).collect()}
    expected = {(r.nm_regional, r.nm_bairro): r.perc_esgoto for r in jobs.sanitation_vs_income(spark, golden).collect()}
    assert coverage["R1", "Alfa"].perc_esgoto == expected["Norte", "Alfa"]


def test_negative_areas_can_be_written(spark, folder, tmp_path):
    jobs.negative_areas(spark, folder).write.parquet(str(tmp_path / "areas"))
    assert rows(spark.read.parquet(str(tmp_path / "areas"))) == [("002", "3106200", "-1,5", -1.5)]


def test_changed_extracts_are_read_and_validated_again(spark, tmp_path):
    source = write_tables(spark, str(tmp_path), golden_tables())
    assert jobs.tract_profile(spark, source).where("cd_setor = '001'").first().area_km2 == 0.5
    write_tables(spark, source, edited(lambda t: set_cell(t, "setores", {"CD_SETOR": "001"}, "AREA_KM2", "0,75")))
    assert jobs.tract_profile(spark, source).where("cd_setor = '001'").first().area_km2 == 0.75
    write_tables(spark, source, edited(lambda t: set_cell(t, "setores", {"CD_SETOR": "001"}, "AREA_KM2", "-1")))
    with pytest.raises(ConstraintViolation):
        jobs.tract_profile(spark, source)


def test_refresh_from_published_files_with_line_breaks(spark, tmp_path):
    def change(tables):
        columns, values = tables["setores"]
        name = columns.index("NM_SUBDIST")
        tables["setores"] = columns, [r[:name] + ("Nor\nte",) + r[name + 1 :] if r[name] == "Norte" else r for r in values]

    source = write_tables(spark, str(tmp_path / "raw"), edited(change))
    published = str(tmp_path / "published")
    for name, (_, _, file) in RAW_TABLES.items():
        table = spark.read.parquet(f"{source}/{name}.parquet")
        table.coalesce(1).write.option("header", True).option("sep", ";").option("escape", '"').option("emptyValue", "").csv(f"{published}/{file}")
    got = jobs.refresh_from_published_files(spark, published, out_dir=str(tmp_path / "a"))
    assert rows(got) == rows(jobs.full_refresh(spark, source, out_dir=str(tmp_path / "b")))
    assert spark.read.parquet(str(tmp_path / "a" / "model" / "regional")).where("nm_regional = 'Nor\nte'").count() == 1
    partly = tmp_path / "partly"
    partly.mkdir()
    shutil.copytree(f"{published}/{RAW_TABLES['setores'][2]}", partly / RAW_TABLES["setores"][2])
    with pytest.raises(MissingInputs) as error:
        jobs.refresh_from_published_files(spark, str(partly), out_dir=str(tmp_path / "c"))
    assert len(error.value.missing) == 6 and not os.path.exists(tmp_path / "c")
