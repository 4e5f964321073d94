"""CSV and ZIP readers, CSV export and staging round trips."""

from __future__ import annotations

import os

import pytest

from recenseo.sources import (
    export_csv,
    read_exported_csv,
    read_raw_csv,
    stage,
)

# A made-up extract: leading zeros, decimal commas, spaces, quotes and empties.
RAW_TEXT = 'CD_setor;NM;V1\n001;" Alfa ";0,5\n002;"Be""ta";\n003;"x;y";10\n'


def test_raw_csv_keeps_text_and_picks_the_delimiter(spark, scratch):
    path = os.path.join(scratch, "raw.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(RAW_TEXT)
    got = [tuple(r) for r in read_raw_csv(spark, path).collect()]
    assert got == [("001", " Alfa ", "0,5"), ("002", 'Be"ta', None), ("003", "x;y", "10")]


def test_raw_csv_fails_on_a_short_line(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("a;b;c\n1;2;3\n4;5\n")
    with pytest.raises(Exception):
        read_raw_csv(spark, path).collect()


def test_export_round_trip_keeps_order_spaces_and_nulls(spark, scratch):
    df = spark.createDataFrame(
        [(" a,b ", 1, 0.0001), ('q"x', 2, None), (None, 3, 48.8)], "nome string, n bigint, x double"
    ).orderBy("n")
    path = os.path.join(scratch, "out.csv")
    export_csv(df, path, single_file=True, ordered=True)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    back = read_exported_csv(spark, path, "nome string, n bigint, x double").collect()
    assert [tuple(r) for r in back] == [(" a,b ", 1, 0.0001), ('q"x', 2, None), (None, 3, 48.8)]


def test_stage_replaces_the_earlier_copy(spark, scratch):
    path = os.path.join(scratch, "stg")
    stage(spark.createDataFrame([("1",), ("2",)], "a string"), path)
    again = stage(spark.createDataFrame([("3",)], "a string"), path)
    assert [r[0] for r in again.collect()] == ["3"]
