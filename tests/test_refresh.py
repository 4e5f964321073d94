"""A refresh over the leftovers of an interrupted run ends as an uninterrupted one."""

from __future__ import annotations

import os

from recenseo import jobs
from recenseo.plans import pipeline
from tests.golden import golden_tables, write_tables


def _export_files(out_dir):
    found = {}
    for group in ("checks", "queries"):
        folder = os.path.join(out_dir, "exports", group)
        for name in sorted(os.listdir(folder)):
            found[name] = sorted(f for f in os.listdir(os.path.join(folder, name)) if f.startswith("part-"))
    return found


def test_rerun_replaces_partial_tables_and_stale_exports(spark, tmp_path):
    source = write_tables(spark, str(tmp_path / "raw"), golden_tables())
    clean_dir, stopped_dir = str(tmp_path / "clean"), str(tmp_path / "stopped")
    clean = sorted(tuple(r) for r in jobs.full_refresh(spark, source, out_dir=clean_dir).collect())

    raw = jobs.raw_tables(spark, source)
    pipeline.stage_raw_sources({"setores": raw["setores"].limit(2)}, stopped_dir + "/staging")
    raw["setores"].limit(1).write.mode("overwrite").parquet(stopped_dir + "/model/setor_censitario")
    stale = spark.range(5).repartition(3)
    stale.write.mode("overwrite").option("header", True).csv(stopped_dir + "/exports/queries/vulnerabilidade.csv")

    rerun = sorted(tuple(r) for r in jobs.full_refresh(spark, source, out_dir=stopped_dir).collect())
    assert rerun == clean
    files = _export_files(stopped_dir)
    # the list of tracts without data may be as long as the tracts, so it is written in parts
    assert all(len(parts) == 1 for name, parts in files.items() if "setores_sem_dados" not in name)
    assert set(files) == set(_export_files(clean_dir))
    staged = spark.read.parquet(stopped_dir + "/staging/stg_setores_br")
    assert staged.count() == 10
    tracts = spark.read.parquet(stopped_dir + "/model/setor_censitario")
    assert sorted(tracts.columns) == ["area_km2", "cd_setor", "id_bairro", "situacao"] and tracts.count() == 7
