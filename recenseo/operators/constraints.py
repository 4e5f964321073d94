"""Integrity constraints as jobs that return their violations.

Parquet tables enforce no keys or checks, so each constraint becomes a
small aggregation that lists offending values. A loader raises before
writing when any exist.

Every violation frame has the columns ``tabela, restricao, chave,
ocorrencias`` (plus any scope columns, such as the municipality code).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from recenseo.specs import TableSpec

VIOLATION_COLUMNS = ["tabela", "restricao", "chave", "ocorrencias"]


class ConstraintViolation(Exception):
    """Raised when a table breaks a declared constraint; the message names it."""

    def __init__(self, violations: list[dict]):
        self.violations = violations
        lines = [
            f"{v['tabela']}: {v['restricao']} violated"
            + (f" by {v['chave']!r}" if v.get("chave") is not None else " by a null key")
            + f" ({v['ocorrencias']} rows)"
            for v in violations
        ]
        super().__init__("constraint violations:\n" + "\n".join(lines))


def _key_text(keys: Sequence[str]) -> Column:
    if len(keys) == 1:
        return F.col(keys[0]).cast("string")
    return F.concat_ws("|", *[F.col(k).cast("string") for k in keys])


def pk_violations(df: DataFrame, keys: Sequence[str], scope: Sequence[str] = ()) -> DataFrame:
    """Key values held by two or more rows, and null keys: (scope..., chave, ocorrencias).

    A grouped count on the key: partial counts are combined map-side, so a
    heavily repeated key costs no more than any other.
    """
    keys, scope = list(keys), list(scope)
    any_null = None
    for k in keys:
        term = F.col(k).isNull()
        any_null = term if any_null is None else any_null | term
    counted = df.groupBy(*scope, *keys).agg(F.count(F.lit(1)).alias("ocorrencias"))
    bad = counted.where((F.col("ocorrencias") > 1) | any_null)
    return bad.select(*scope, F.when(~any_null, _key_text(keys)).alias("chave"), "ocorrencias")


def null_violations(df: DataFrame, cols: Sequence[str], scope: Sequence[str] = ()) -> DataFrame:
    """Null counts of required columns: (scope..., coluna, nulos), one row per column.

    One pass over the table computes every count; the single wide row is
    then turned into one row per column.
    """
    scope = list(scope)
    counts = [F.count_if(F.col(c).isNull()).alias(f"__nulls_{i}") for i, c in enumerate(cols)]
    wide = df.groupBy(*scope).agg(*counts) if scope else df.agg(*counts)
    rows = F.array(
        *[F.struct(F.lit(c).alias("coluna"), F.col(f"__nulls_{i}").alias("nulos")) for i, c in enumerate(cols)]
    )
    return wide.select(*scope, F.inline(rows))


def fk_violations(
    child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Non-null child keys with no parent row: (scope..., chave, ocorrencias)."""
    scope = list(scope)
    pk = parent_key or key
    parents = parent.select(
        *[F.col(s).alias(f"__parent_{s}") for s in scope], F.col(pk).alias("__parent_key")
    ).distinct()
    cond = F.col(key) == F.col("__parent_key")
    for s in scope:
        cond = cond & (F.col(s) == F.col(f"__parent_{s}"))
    orphans = child.where(F.col(key).isNotNull()).join(parents, cond, "left_anti")
    return orphans.groupBy(*scope, F.col(key).cast("string").alias("chave")).agg(
        F.count(F.lit(1)).alias("ocorrencias")
    )


def check_violations(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows where ``predicate`` is false; a null predicate passes, as in SQL CHECK."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(~pred)


def all_violations(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec], scope: Sequence[str] = ()
) -> DataFrame:
    """Every declared constraint of several tables, checked together in one pass.

    Each table contributes narrow rows (scope..., tabela, restricao, chave):
    its key for the key check, the name of each required column that is
    null, and the key of each row failing a check. One grouped count over
    that union finds repeated and null keys, null counts and failed checks
    for all tables at once, so the whole model costs one shuffle of its
    key columns instead of one per constraint. References are checked by a
    single anti join of every child reference against the distinct keys
    from that same count.

    Returns rows in the common violation shape (scope..., tabela,
    restricao, chave, ocorrencias).
    """
    scope = list(scope)
    rows: DataFrame | None = None
    refs: DataFrame | None = None
    for spec in specs:
        if spec.name not in tables:
            continue
        df = tables[spec.name]
        key_cols = [k for k in spec.key if k not in scope]
        key = _key_text(spec.key if not key_cols else key_cols)
        if spec.not_null:
            flagged = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.not_null])
            null_names = F.filter(flagged, lambda x: x.isNotNull())
        else:
            null_names = F.array().cast("array<string>")
        failed = F.lit(False)
        for _label, predicate in spec.checks:
            failed = failed | F.coalesce(~F.expr(predicate), F.lit(False))
        entries = F.concat(
            F.array(F.struct(F.lit("primary_key").alias("restricao"), key.alias("chave"))),
            F.transform(null_names, lambda n: F.struct(F.lit("not_null").alias("restricao"), n.alias("chave"))),
            F.when(failed, F.array(F.struct(F.lit("check").alias("restricao"), key.alias("chave")))).otherwise(
                F.array().cast("array<struct<restricao:string,chave:string>>")
            ),
        )
        part = df.select(*scope, F.lit(spec.name).alias("tabela"), F.inline(entries))
        rows = part if rows is None else rows.unionByName(part)
        for col, parent_table, _parent_col in spec.foreign_keys:
            if parent_table in tables:
                ref = df.where(F.col(col).isNotNull()).select(
                    *scope,
                    F.lit(spec.name).alias("tabela"),
                    F.lit(parent_table).alias("__parent"),
                    F.col(col).cast("string").alias("chave"),
                )
                refs = ref if refs is None else refs.unionByName(ref)
    if rows is None:
        raise ValueError("no table to validate")
    counted = rows.groupBy(*scope, "tabela", "restricao", "chave").agg(F.count(F.lit(1)).alias("ocorrencias"))
    bad = counted.where(
        (F.col("restricao") != "primary_key") | (F.col("ocorrencias") > 1) | F.col("chave").isNull()
    )
    out = bad.select(*scope, "tabela", "restricao", "chave", "ocorrencias")
    if refs is not None:
        keys = counted.where(F.col("restricao") == "primary_key").select(
            *[F.col(s).alias(f"__k_{s}") for s in scope],
            F.col("tabela").alias("__ktable"),
            F.col("chave").alias("__kvalue"),
        )
        cond = (F.col("__parent") == F.col("__ktable")) & (F.col("chave") == F.col("__kvalue"))
        for s in scope:
            cond = cond & (F.col(s) == F.col(f"__k_{s}"))
        orphans = refs.join(keys, cond, "left_anti")
        fk = orphans.groupBy(*scope, "tabela", "chave").agg(F.count(F.lit(1)).alias("ocorrencias"))
        out = out.unionByName(
            fk.select(*scope, "tabela", F.lit("foreign_key").alias("restricao"), "chave", "ocorrencias")
        )
    return out


def raise_if_any(violations: DataFrame) -> None:
    """Runs the violation job and raises ``ConstraintViolation`` if it finds rows.

    The error names every broken constraint once, with its number of rows and
    one of the keys that break it, so what reaches the driver is bounded by
    the number of declared constraints.
    """
    broken = violations.groupBy("tabela", "restricao").agg(F.min("chave").alias("chave"), F.sum("ocorrencias").alias("ocorrencias"))
    found = [r.asDict() for r in broken.orderBy("tabela", "restricao").collect()]
    if found:
        raise ConstraintViolation(found)
