"""Properties: partitioning does not change results; totals add up; present plus missing covers every tract."""

from __future__ import annotations

from pyspark.sql import functions as F

from recenseo import jobs
from recenseo.plans import model as mb
from recenseo.plans import quality, reports


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_results_do_not_depend_on_input_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    raw = jobs.raw_tables(spark, folder, jobs.MODEL_SOURCES)
    shuffled = {name: df.repartition(7, F.rand(seed=3)) for name, df in raw.items()}
    for report in (reports.population_by_district, reports.income_inequality, reports.vulnerability_index):
        assert _rows(report(mb.validated_model(raw))) == _rows(report(mb.validated_model(shuffled)))


def test_district_totals_add_up_to_tract_totals(spark, data_dir):
    model = jobs.model_of(spark, f"{data_dir}/sf0.01")
    by_district = reports.population_by_district(model).agg(F.sum("pop_total"), F.sum("qtd_setores")).first()
    tracts = reports.population_rows(model).agg(F.sum("pop_total"), F.count("cd_setor")).first()
    assert tuple(by_district) == tuple(tracts)


def test_present_plus_missing_rows_cover_every_tract(spark, data_dir):
    model = jobs.model_of(spark, f"{data_dir}/sf0.01")
    tracts = model["setor_censitario"].count()
    missing = quality.missing_indicator_report(model).groupBy("indicador_sem_dados").count().collect()
    missing = {r[0]: r[1] for r in missing}
    for table in ("indicador_populacao", "indicador_renda", "indicador_saneamento", "indicador_alfabetizacao"):
        assert model[table].count() + missing.get(table, 0) == tracts
