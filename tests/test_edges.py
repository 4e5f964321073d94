"""Edge and failure cases: each is a small edit of the hand-worked extract."""

from __future__ import annotations

import pytest

from recenseo import jobs
from recenseo.operators.constraints import ConstraintViolation
from tests.golden import edited, golden_tables, set_cell, write_tables


def _folder(spark, tmp_path, change=None):
    tables = edited(change) if change else golden_tables()
    return write_tables(spark, str(tmp_path), tables)


def _add_row(tables, table, **values):
    columns, rows = tables[table]
    rows.append(tuple(values.get(c, "") for c in columns))


def _copy_rows(tables, table, key_col, key):
    columns, rows = tables[table]
    i = columns.index(key_col)
    rows.extend([r for r in rows if r[i] == key])


def test_tract_under_two_neighbourhoods_breaks_the_tract_key(spark, tmp_path):
    def change(t):
        columns, rows = t["setores"]
        first = list(rows[0])
        first[columns.index("CD_BAIRRO")] = "B2"
        rows.append(tuple(first))

    folder = _folder(spark, tmp_path, change)
    with pytest.raises(ConstraintViolation, match="setor_censitario: primary_key violated by '001'"):
        jobs.population_by_district(spark, folder)


def test_repeated_indicator_row_of_a_selected_tract_breaks_its_key(spark, tmp_path):
    folder = _folder(spark, tmp_path, lambda t: _copy_rows(t, "domicilio2", "setor", "001"))
    with pytest.raises(ConstraintViolation, match="indicador_saneamento: primary_key"):
        jobs.model_row_counts(spark, folder)


def test_repeated_row_of_another_municipality_is_dropped_by_the_join(spark, tmp_path):
    folder = _folder(spark, tmp_path, lambda t: _copy_rows(t, "demografia", "CD_setor", "999"))
    assert jobs.population_by_district(spark, folder).count() == 3


def test_null_municipality_name_is_a_not_null_violation(spark, tmp_path):
    def change(t):
        columns, rows = t["setores"]
        i = columns.index("NM_MUN")
        t["setores"] = (columns, [r[:i] + (None,) + r[i + 1 :] for r in rows])

    folder = _folder(spark, tmp_path, change)
    with pytest.raises(ConstraintViolation, match="municipio: not_null violated by 'nm_municipio'"):
        jobs.model_row_counts(spark, folder)


def test_negative_area_is_a_check_violation_and_leaves_earlier_outputs(spark, tmp_path):
    good = _folder(spark, tmp_path / "good")
    out = str(tmp_path / "out")
    before = sorted(tuple(r) for r in jobs.full_refresh(spark, good, out_dir=out).collect())
    bad = _folder(spark, tmp_path / "bad", lambda t: set_cell(t, "setores", {"CD_SETOR": "001"}, "AREA_KM2", "-1"))
    with pytest.raises(ConstraintViolation, match="setor_censitario: check violated by '001'"):
        jobs.full_refresh(spark, bad, out_dir=out)
    model = spark.read.parquet(out + "/model/setor_censitario")
    assert model.where("cd_setor = '001'").first()["area_km2"] == 0.5
    report = spark.read.option("header", True).csv(out + "/exports/queries/populacao_por_regional.csv")
    assert report.count() == 3
    assert before == sorted(tuple(r) for r in jobs.full_refresh(spark, good, out_dir=out).collect())


def test_thousands_separator_gives_a_null_area_without_error(spark, tmp_path):
    folder = _folder(spark, tmp_path, lambda t: set_cell(t, "setores", {"CD_SETOR": "007"}, "AREA_KM2", "1.234,5"))
    areas = {r["cd_setor"]: r["area_km2"] for r in jobs.tracts(spark, folder).collect()}
    assert areas["007"] is None and areas["001"] == 0.5


def test_unknown_municipality_gives_empty_model_and_zero_counts(spark, tmp_path):
    folder = _folder(spark, tmp_path)
    counts = [tuple(r) for r in jobs.model_row_counts(spark, folder, municipality="0000000").collect()]
    assert [c for _, c in counts] == [0] * 8
    assert jobs.population_by_district(spark, folder, municipality="0000000").count() == 0
    assert [tuple(r) for r in jobs.row_count(spark, folder, municipality="0000000").collect()] == [(0,)]


def test_null_sewerage_share_sorts_last(spark, tmp_path):
    folder = _folder(spark, tmp_path, lambda t: set_cell(t, "domicilio1", {"CD_setor": "006"}, "V00001", "30"))
    got = [tuple(r) for r in jobs.sanitation_vs_income(spark, folder).collect()]
    assert got[-1] == ("Sem regional informada", "Sem bairro informado", None, 600.0)
    ranked = [tuple(r) for r in jobs.ranked_sanitation_vs_income(spark, folder).collect()]
    assert [r[0] for r in ranked] == [1, 2, 3]


def test_single_vulnerability_group_has_a_null_index(spark, tmp_path):
    def change(t):
        columns, rows = t["domicilio1"]
        t["domicilio1"] = (columns, [r for r in rows if r[0] in ("001", "002")])

    folder = _folder(spark, tmp_path, change)
    got = [tuple(r) for r in jobs.vulnerability_index(spark, folder).collect()]
    assert got == [("Norte", "Alfa", 2500.0, 95.0, 2.5, None)]


def test_numeric_municipality_code_matches_its_digits(spark, tmp_path):
    folder = _folder(spark, tmp_path)
    assert jobs.tracts_of_numeric_code(spark, folder, 3106200).count() == 9
    assert jobs.tracts_of_numeric_code(spark, folder, 9999999).count() == 1


def test_missing_inputs_are_reported_together(spark, tmp_path):
    from recenseo.sources.tables import MissingInputs

    folder = str(tmp_path)
    tables = golden_tables()
    del tables["domicilio3"], tables["alfabetizacao"]
    write_tables(spark, folder, tables)
    with pytest.raises(MissingInputs) as err:
        jobs.full_refresh(spark, folder, out_dir=str(tmp_path / "out"))
    assert set(err.value.missing) == {"domicilio3", "alfabetizacao"}
