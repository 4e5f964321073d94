"""Joins between tract-keyed tables and the territory hierarchy.

Big tables meet only on the tract key, which is close to unique, so their
shuffles are even. Joins to the hierarchy (neighbourhoods, districts) carry
no hints: adaptive execution measures the real sizes, and then broadcasts a
small side or splits a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Keys = str | Sequence[str]


def _keys(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def restrict_to(df: DataFrame, tracts: DataFrame, key: str, tract_key: str = "cd_setor") -> DataFrame:
    """Inner equi-join of a national extract to the selected tracts.

    One output row per matching pair, so repeated rows on either side stay
    repeated. The join is on the tract key, whose values are spread evenly.
    """
    keys = tracts.select(F.col(tract_key).alias("__tract_key"))
    return df.join(keys, F.col(key) == F.col("__tract_key"), "inner").drop("__tract_key")


def with_hierarchy(
    tracts: DataFrame,
    neighbourhoods: DataFrame,
    districts: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Chained many-to-one inner joins: tract -> neighbourhood -> district."""
    scope = list(scope)
    return tracts.join(neighbourhoods, scope + ["id_bairro"], "inner").join(districts, scope + ["cd_regional"], "inner")


def attach_optional(left: DataFrame, right: DataFrame, left_key: Keys, right_key: Keys | None = None) -> DataFrame:
    """Left outer equi-join; unmatched left rows keep null right-hand columns.

    Key names may differ; the right-hand key columns are dropped.
    """
    lk = _keys(left_key)
    rk = lk if right_key is None else _keys(right_key)
    if lk == rk:
        return left.join(right, lk, "left")
    renamed = right
    for name in rk:
        renamed = renamed.withColumnRenamed(name, f"__r_{name}")
    cond = None
    for a, b in zip(lk, rk):
        term = F.col(a) == F.col(f"__r_{b}")
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "left").drop(*[f"__r_{b}" for b in rk])


def combine_indicators(tables: Sequence[DataFrame], key: Keys = "cd_setor") -> DataFrame:
    """Multi-way inner join: a key must be present in every table."""
    k = _keys(key)
    out = tables[0]
    for t in tables[1:]:
        out = out.join(t, k, "inner")
    return out


def missing_from(parent: DataFrame, child: DataFrame, key: Keys, child_key: Keys | None = None) -> DataFrame:
    """Parent rows with no child row on the key (an anti join, no null-padding)."""
    pk = _keys(key)
    ck = pk if child_key is None else _keys(child_key)
    keys = child.select(*[F.col(c).alias(f"__c_{i}") for i, c in enumerate(ck)])
    cond = None
    for i, name in enumerate(pk):
        term = F.col(name) == F.col(f"__c_{i}")
        cond = term if cond is None else cond & term
    return parent.join(keys, cond, "left_anti")


def with_global_stats(df: DataFrame, stats: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Attaches summary statistics to every row.

    With a scope (say the municipality code) ``stats`` holds one row per
    scope value and is joined on those columns. With no scope it is a
    single ungrouped aggregate row: that one row is fetched and its values
    are added as literal columns, so no join (and no Cartesian product) is
    planned at all.
    """
    scope = list(scope)
    if scope:
        return df.join(stats, scope, "inner")
    row = stats.first()
    values = row.asDict() if row is not None else {c: None for c in stats.columns}
    types = dict(stats.dtypes)
    return df.withColumns({name: F.lit(value).cast(types[name]) for name, value in values.items()})
