"""The full refresh: raw extracts -> staging -> validated model -> check and report files.

Layout under the output folder::

    staging/<stg table>/            all-text copies of the raw extracts
    model/<model table>/            the eight typed tables
    exports/checks/<file>.csv/      three quality-check files
    exports/queries/<file>.csv/     five report files

Every write replaces the folder it targets, so a rerun after a run that
stopped midway ends exactly like an uninterrupted one: the set of folders a
run writes is fixed, and each of them is fully replaced. The model is
validated before any model table or export is written, so a violation
leaves the previous model and exports as they were.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recenseo.operators.aggregation import count_rows
from recenseo.operators.sets import tagged_union
from recenseo.plans import quality, reports
from recenseo.plans.model import NATIONAL, CensusModel, build_model, model_row_counts, model_violations, validate
from recenseo.sources.csv import export_csv, read_exported_csv
from recenseo.sources.tables import MissingInputs, load_raw_sources, stage
from recenseo.specs import CHECK_FILES, DEFAULT_MUNICIPALITY, MODEL_ORDER, RAW_ORDER, RAW_TABLES, REPORT_FILES


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def stage_raw_sources(raw: Mapping[str, DataFrame], staging_dir: str) -> dict[str, DataFrame]:
    """Stores each raw extract unchanged as its staging table; returns the stored tables read back."""
    return {name: stage(raw[name], _join(staging_dir, RAW_TABLES[name][0])) for name in RAW_ORDER if name in raw}


def write_model(model: CensusModel, model_dir: str, partition_by_scope: bool = True) -> CensusModel:
    """Writes the eight tables (replacing earlier copies) and returns the model read back from storage.

    A national model is partitioned by municipality, so later per-municipality
    reads prune to their own folders.
    """
    spark = next(iter(model.tables.values())).sparkSession
    stored = {}
    for name in MODEL_ORDER:
        path = _join(model_dir, name)
        table = model[name]
        if model.scope and partition_by_scope:
            # brings a municipality's rows together, so files don't grow with tasks, and splits large ones
            writer = table.hint("rebalance", *model.scope).write.mode("overwrite").partitionBy(*model.scope)
        else:
            writer = table.write.mode("overwrite")
        writer.parquet(path)
        # the schema is known, so an empty table reads back without inference
        stored[name] = spark.read.schema(model[name].schema).parquet(path)
    return CensusModel(stored, model.scope, model.row_counts)


def build_census_model(raw: Mapping[str, DataFrame], model_dir: str, municipality=DEFAULT_MUNICIPALITY) -> CensusModel:
    """Builds the model, validates all eight tables, and only then writes them.

    Raises ``ConstraintViolation`` (naming each broken constraint) before
    anything is written.
    """
    model = build_model(raw, municipality).persist()
    try:
        checked = validate(model)
        return write_model(checked, model_dir)
    finally:
        model.unpersist()


def build_national_model(raw: Mapping[str, DataFrame], model_dir: str) -> tuple[CensusModel, DataFrame]:
    """Builds and stores the model of every municipality, with what is wrong beside it.

    All municipalities are in the eight tables, partitioned by municipality
    code. ``violacoes`` beside them has every broken constraint by key, and
    ``validacao`` one row per municipality: ``cd_municipio``, ``valido`` and
    ``violacoes`` (violation rows found). Returns the stored model and the
    latter. The checks read the stored tables, so nothing is built twice.
    """
    model = write_model(build_model(raw, NATIONAL), model_dir)
    spark = raw["setores"].sparkSession
    paths = {name: _join(model_dir, name) for name in ("violacoes", "validacao")}
    model_violations(model).write.mode("overwrite").parquet(paths["violacoes"])
    found = spark.read.parquet(paths["violacoes"]).groupBy("cd_municipio").agg(F.count(F.lit(1)).alias("violacoes"))
    municipalities = raw["setores"].select(F.col("CD_MUN").alias("cd_municipio")).distinct()
    count = F.coalesce("violacoes", F.lit(0)).cast("bigint")
    status = municipalities.join(found, "cd_municipio", "left").select("cd_municipio", (count == 0).alias("valido"), count.alias("violacoes"))
    status.write.mode("overwrite").parquet(paths["validacao"])
    return model, spark.read.parquet(paths["validacao"])


def check_exports(model: CensusModel, staged: Mapping[str, DataFrame]) -> dict[str, tuple[DataFrame, bool]]:
    """The three quality-check results by file name, with whether each is one sorted or short file."""
    return {
        "contagem_tabelas.csv": (model_row_counts(model), True),
        "contagem_staging.csv": (quality.staging_row_counts(staged), True),
        "setores_sem_dados.csv": (quality.missing_indicator_report(model), False),
    }


def report_exports(model: CensusModel) -> dict[str, tuple[DataFrame, bool]]:
    """The five reports by file name, each already sorted."""
    return {
        "populacao_por_regional.csv": (reports.population_by_district(model), True),
        "bairros_maior_densidade.csv": (reports.densest_neighbourhoods(model), True),
        "desigualdade_bairros.csv": (reports.income_inequality(model), True),
        "saneamento_renda.csv": (reports.sanitation_vs_income(model), True),
        "vulnerabilidade.csv": (reports.vulnerability_index(model), True),
    }


def export_all(outputs: Mapping[str, tuple[DataFrame, bool]], folder: str) -> dict[str, str]:
    """Writes each result as headered CSV; returns file name -> path.

    What may be as long as the list of tracts is written as several files.
    """
    paths = {}
    for name, (df, single) in outputs.items():
        path = _join(folder, name)
        export_csv(df, path, single_file=single, ordered=single)
        paths[name] = path
    return paths


def exported_line_counts(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """(arquivo, linhas): data rows of each exported file, read back from storage."""
    counts = {name: count_rows(read_exported_csv(spark, path), "linhas") for name, path in paths.items()}
    return tagged_union(counts, tag_col="arquivo")


def export_quality_checks(
    spark: SparkSession, model: CensusModel, staged: Mapping[str, DataFrame], out_dir: str
) -> DataFrame:
    """Writes the three check files under ``<out_dir>/checks`` and returns their line counts."""
    paths = export_all(check_exports(model, staged), _join(out_dir, "checks"))
    return exported_line_counts(spark, paths)


def export_reports(spark: SparkSession, model: CensusModel, out_dir: str) -> DataFrame:
    """Writes the five report files under ``<out_dir>/queries`` and returns their line counts."""
    paths = export_all(report_exports(model), _join(out_dir, "queries"))
    return exported_line_counts(spark, paths)


def full_refresh(
    spark: SparkSession, sources: Mapping[str, str], out_dir: str, municipality=DEFAULT_MUNICIPALITY
) -> DataFrame:
    """Rebuilds everything from the raw extracts named in ``sources`` (raw name -> path).

    1. Opens every input, failing with one error that lists all missing ones.
    2. Stages the seven extracts as text, replacing earlier copies.
    3. Builds the model, validates all eight tables, then writes them.
    4. Exports three check files and five report files.

    Returns (arquivo, linhas) for the eight files, counted from the files.
    Rerunning on the same inputs rewrites every output in place.
    """
    missing = {name: "(no path given)" for name in RAW_ORDER if name not in sources}
    try:
        raw = load_raw_sources(spark, {name: sources[name] for name in RAW_ORDER if name in sources})
    except MissingInputs as exc:
        missing.update(exc.missing)
    if missing:
        raise MissingInputs({name: missing[name] for name in RAW_ORDER if name in missing})
    staged = stage_raw_sources(raw, _join(out_dir, "staging"))
    model = build_census_model(staged, _join(out_dir, "model"), municipality)
    exports = _join(out_dir, "exports")
    check_paths = export_all(check_exports(model, staged), _join(exports, "checks"))
    report_paths = export_all(report_exports(model), _join(exports, "queries"))
    ordered = {name: check_paths[name] for name in CHECK_FILES}
    ordered.update({name: report_paths[name] for name in REPORT_FILES})
    return exported_line_counts(spark, ordered)


__all__ = [
    "build_census_model",
    "build_national_model",
    "check_exports",
    "export_all",
    "export_quality_checks",
    "export_reports",
    "exported_line_counts",
    "full_refresh",
    "report_exports",
    "stage_raw_sources",
    "write_model",
]
