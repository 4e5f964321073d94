"""Physical plans: filters reach the scan, columns are pruned, no Python and no Cartesian products."""

from __future__ import annotations

import pytest

from recenseo import jobs
from recenseo.plans.model import MOST_RANGES, build_model, in_code_range


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def smallest(data_dir):
    return f"{data_dir}/sf0.001"


def test_territory_filter_reaches_the_parquet_scan(spark, smallest, capsys):
    text = plan_text(jobs.territory_of_municipality(spark, smallest), capsys)
    assert "EqualTo(CD_MUN,3106200)" in text


def test_indicator_scan_reads_only_dictionary_columns(spark, smallest, capsys):
    text = plan_text(jobs.population(spark, smallest), capsys)
    demography_scan = [line for line in text.splitlines() if "ReadSchema" in line and "V01006" in line]
    assert demography_scan and all("V01009" not in line for line in demography_scan)


def test_income_scan_skips_tracts_of_other_municipalities(spark, smallest, capsys):
    assert "GreaterThanOrEqual(CD_setor,3106200" in plan_text(jobs.income(spark, smallest), capsys)


def test_both_household_scans_skip_tracts_of_other_municipalities(spark, smallest, capsys):
    text = plan_text(jobs.sanitation(spark, smallest), capsys)
    assert "GreaterThanOrEqual(CD_setor,3106200" in text and "GreaterThanOrEqual(setor,3106200" in text


def test_code_range_keeps_every_row_that_can_match(spark):
    tracts = spark.createDataFrame([("1", "b1"), ("1", "b3"), ("1", ""), ("1", None), ("2", "b2"), ("2", "c"), ("3", None)], "CD_MUN string, CD_SETOR string")
    incomes = spark.createDataFrame([(c,) for c in ("a", "b1", "b2", "b3", "b3", "c", "", None)], "CD_setor string")
    kept = lambda municipality: sorted(r[0] for r in in_code_range({"setores": tracts, "renda_responsavel": incomes}, municipality)["renda_responsavel"].collect())
    assert (kept("1"), kept("2"), kept("3"), kept("4")) == (["b1", "b2", "b3", "b3"], ["b2", "b3", "b3", "c"], [], [])


def test_stray_tract_code_leaves_other_municipalities_out(spark):
    codes = ["310620000000001", "310620000000009", "530010000000001"]  # the last one is made up to lie far off
    tracts = spark.createDataFrame([("3106200", c) for c in codes], "CD_MUN string, CD_SETOR string")
    incomes = spark.createDataFrame([(c,) for c in [*codes, "310620000000005", "410690000000001"]], "CD_setor string")
    kept = in_code_range({"setores": tracts, "renda_responsavel": incomes}, "3106200")["renda_responsavel"]
    assert sorted(r[0] for r in kept.collect()) == ["310620000000001", "310620000000005", "310620000000009", "530010000000001"]


def test_codes_in_many_ranges_keep_every_row_that_can_match(spark):
    codes = [f"{n:03}00000000" for n in range(MOST_RANGES + 1)]
    tracts = spark.createDataFrame([("1", c) for c in codes], "CD_MUN string, CD_SETOR string")
    incomes = spark.createDataFrame([(c,) for c in [*codes, "99900000000"]], "CD_setor string")
    kept = in_code_range({"setores": tracts, "renda_responsavel": incomes}, "1")["renda_responsavel"]
    assert sorted(r[0] for r in kept.collect()) == codes


def test_kept_tables_have_no_more_partitions_than_cores(spark, smallest):
    width = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        model = build_model(jobs.raw_tables(spark, smallest, jobs.MODEL_SOURCES)).persist()
        parts = {name: table.rdd.getNumPartitions() for name, table in model.tables.items()}
        model.unpersist()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", width)
    assert max(parts.values()) <= spark.sparkContext.defaultParallelism, parts


@pytest.mark.parametrize(
    "job",
    [
        jobs.population_by_district,
        jobs.densest_neighbourhoods,
        jobs.income_inequality,
        jobs.sanitation_vs_income,
        jobs.vulnerability_index,
        jobs.missing_indicator_report,
    ],
)
def test_reports_stay_in_the_jvm_without_cartesian_products(spark, smallest, capsys, job):
    text = plan_text(job(spark, smallest), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text
