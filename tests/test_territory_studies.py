"""Inequality, consistency, names, estimates, types and model versions against rows worked out by hand or by brute force."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from recenseo import jobs
from recenseo.plans.consistency import checked_rules
from recenseo.plans.estimates import missing_income_estimates
from recenseo.plans.names import neighbourhood_names
from recenseo.plans.versions import NoSuchVersion, add_version, read_version, version_row_counts, versions
from recenseo.specs import MODEL_ORDER
from tests.golden import golden_tables, write_tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def profile(spark, folder):
    return jobs.tract_profile_all_municipalities(spark, folder).persist()


def theil(parts):
    """Theil index of (heads, mean income) pairs, and their mean."""
    heads = sum(w for w, _ in parts)
    mean = sum(w * m for w, m in parts) / heads
    return sum(w * m * math.log(m / mean) for w, m in parts) / (heads * mean), mean


def test_inequality_matches_its_definition(spark, folder, profile):
    parents = {r.CD_MUN: (r.r, r.u) for r in jobs.raw_tables(spark, folder, ["setores"])["setores"].groupBy("CD_MUN").agg(F.min("CD_REGIAO").alias("r"), F.min("CD_UF").alias("u")).collect()}
    units = defaultdict(lambda: defaultdict(list))
    for t in profile.where("responsaveis_domicilio > 0 and renda_media_responsavel > 0").collect():
        region, state = parents[t.cd_municipio]
        for unit, part in ((("pais", "BR"), region), (("regiao", region), state), (("uf", state), t.cd_municipio), (("municipio", t.cd_municipio), t.id_bairro)):
            units[unit][part].append((t.responsaveis_domicilio, t.renda_media_responsavel))
    got = {(r.nivel, r.codigo): r for r in jobs.inequality_decomposition(spark, folder).collect()}
    assert got.keys() == units.keys()
    for unit, parts in units.items():
        tracts = list(itertools.chain(*parts.values()))
        between = theil([(sum(w for w, _ in p), theil(p)[1]) for p in parts.values()])[0]
        row = got[unit]
        assert (row.qtd_setores, row.renda_media) == (len(tracts), pytest.approx(theil(tracts)[1]))
        assert (row.theil, row.theil_entre) == (pytest.approx(theil(tracts)[0], abs=2e-9), pytest.approx(between, abs=2e-9))
        assert row.theil_dentro == pytest.approx(row.theil - row.theil_entre, abs=2e-9) and row.theil_dentro >= 0


def test_contradictions_are_counted_and_listed(spark, folder, profile):
    bands = [c for c in profile.columns if c.startswith("pop_") and c[4].isdigit()]
    services = ["agua_rede_geral", "agua_encanada_interna", "agua_nao_encanada", "esgoto_rede_geral", "lixo_coletado_servico", "lixo_terreno_baldio"]
    expected = defaultdict(lambda: [0, 0, 0.0])
    for t in profile.collect():
        for rule, names, difference in (
            ("idade", ["pop_total", *bands], lambda v: abs(v[0] - sum(v[1:]))),
            ("adultos", ["alf_15mais_sabe_ler", "alf_15mais_nao_sabe_ler", *bands[3:]], lambda v: abs(v[0] + v[1] - sum(v[2:]))),
            ("servicos", ["domicilios_pp_ocupados", *services], lambda v: max(0, max(v[1:]) - v[0])),
        ):
            values, row = [t[n] for n in names], expected[t.cd_municipio, rule]
            if None not in values:
                row[0] += 1
                row[1] += difference(values) > 0
                row[2] += difference(values)
    assert len(bands) == 11
    got = {(r.cd_municipio, r.regra): [r.verificados, r.divergentes, r.diferenca] for r in jobs.consistency_by_municipality(spark, folder).collect()}
    assert len(got) == 7 * profile.select("cd_municipio").distinct().count()
    assert {key: got[key] for key in expected} == expected
    sides = checked_rules(profile).where("diferenca > 0 and regra <> 'servicos'").where("abs(esquerda - direita) <> diferenca")
    assert sides.isEmpty()


def test_one_name_for_each_neighbourhood(spark):
    # made-up spellings: an accent apart from its letter, odd white space, capitals
    names = [("1", "a", "Vila  São"), ("1", "a", " Vila São"), ("1", "a", "VILA SÃO"), ("1", "a", "Sao"), ("1", "a", None), ("1", "a", " "),
             ("2", "a", "VILA"), ("2", "a", "Vila"), ("2", "b", None), ("2", "b", "　"), ("2", "", "x"), ("2", None, "x")]
    table = spark.createDataFrame(names, "CD_MUN string, CD_BAIRRO string, NM_BAIRRO string")
    got = sorted(tuple(r) for r in neighbourhood_names(table).collect())
    assert got == [("1", "a", "Vila São", 4, 4, 2), ("2", "a", "Vila", 2, 2, 1), ("2", "b", None, 0, 0, 0)]


def test_income_estimates(spark, data_dir, profile):
    whole = jobs.tract_profile_all_municipalities(spark, f"{data_dir}/sf0.01")
    rows = missing_income_estimates(whole).collect()
    assert all(r.renda_estimada > 0 and math.isfinite(r.renda_estimada) for r in rows)
    known = [r for r in rows if (r.renda_media_responsavel or 0) > 0]
    places = defaultdict(list)
    for r in known:
        places[r.cd_municipio].append(r.renda_media_responsavel)
    error, plain = defaultdict(float), defaultdict(float)
    for r in known:
        others = list(places[r.cd_municipio])
        others.remove(r.renda_media_responsavel)
        odd = int(r.cd_setor[-1]) % 2
        error[odd] += abs(math.log(r.renda_estimada / r.renda_media_responsavel))
        plain[odd] += abs(math.log(np.median(others) / r.renda_media_responsavel))
    assert error[1] <= 1.05 * plain[1] and error[0] <= 0.5 * plain[0]
    # a tract's own income doesn't change its estimate
    tract = known[0].cd_setor
    changed = whole.withColumn("renda_media_responsavel", F.when(F.col("cd_setor") == tract, 99999.0).otherwise(F.col("renda_media_responsavel")))
    again = missing_income_estimates(changed).where(F.col("cd_setor") == tract).first()
    assert (again.renda_final, again.renda_estimada) == (99999.0, pytest.approx(known[0].renda_estimada))
    assert missing_income_estimates(profile.limit(0)).isEmpty()


def test_types_are_settled_and_ordered(spark, data_dir):
    rows = jobs.neighbourhood_typology(spark, f"{data_dir}/sf0.01").collect()
    points = np.array([[r.renda_media, r.perc_esgoto, r.taxa_analf] for r in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0, ddof=1)
    types = np.array([r.tipo for r in rows])
    centres = np.array([points[types == t].mean(axis=0) for t in range(1, 6)])
    distances = np.linalg.norm(points[:, None] - centres, axis=2)
    assert (distances[np.arange(len(rows)), types - 1] <= distances.min(axis=1) + 1e-6).all()
    assert (np.diff(centres @ [-1, -1, 1]) < 0).all()


def test_few_neighbourhoods_are_types_of_their_own(spark, tmp_path):
    golden = write_tables(spark, str(tmp_path), golden_tables())
    rows = jobs.neighbourhood_typology(spark, golden).collect()
    assert sorted(r.tipo for r in rows) == list(range(1, len({(r.renda_media, r.perc_esgoto, r.taxa_analf) for r in rows}) + 1))


def test_only_complete_builds_become_versions(spark, tmp_path):
    store = str(tmp_path / "store")
    model = jobs.model_of(spark, write_tables(spark, str(tmp_path / "raw"), golden_tables()))
    assert versions(spark, store) == []
    with pytest.raises(NoSuchVersion):
        read_version(spark, store)
    assert add_version(model, store) == 1
    fewer = replace(model, tables={**model.tables, "indicador_renda": model["indicador_renda"].where("cd_setor <> '001'")})
    assert add_version(fewer, store) == 2
    stops = model["indicador_renda"].withColumn("cd_setor", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(PySparkException):
        add_version(replace(model, tables={**model.tables, "indicador_renda": stops}), store)
    assert versions(spark, store) == [1, 2]
    size = model["indicador_renda"].count()
    assert [read_version(spark, store, n)["indicador_renda"].count() for n in (1, 2, None)] == [size, size - 1, size - 1]
    counts = version_row_counts(spark, store).collect()
    assert {(r.versao, r.tabela) for r in counts} == set(itertools.product((1, 2), MODEL_ORDER))
    assert all(r.atual == (r.versao == 2) for r in counts)
