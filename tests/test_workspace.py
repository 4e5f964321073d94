"""Intermediate tables and their folders."""

from __future__ import annotations

import os

import pytest

from recenseo.sources.workspace import output_root, passing_tables, stored


def _folders(spark) -> set[str]:
    """The folders of intermediate tables that are there now."""
    folder = output_root(spark).removeprefix("file:") + "/scratch"
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_a_finished_block_leaves_only_what_it_keeps(spark):
    before = stored(spark.range(3), "earlier")
    there = _folders(spark)
    with passing_tables(spark):
        numbers = stored(before.where("id > 0"), "numbers")
        with passing_tables(spark):
            assert stored(numbers, "inner").count() == 2
        assert numbers.count() == 2
        result = stored(numbers.selectExpr("id * 2 AS twice"), "result", keep=True)
    assert sorted(r.twice for r in result.collect()) == [2, 4]
    assert [name.split("-")[0] for name in _folders(spark) - there] == ["result"]
    assert there <= _folders(spark) and before.count() == 3


def test_a_failed_block_leaves_nothing(spark):
    there = _folders(spark)
    with pytest.raises(ZeroDivisionError), passing_tables(spark):
        stored(spark.range(3), "numbers")
        1 / 0
    assert _folders(spark) == there
