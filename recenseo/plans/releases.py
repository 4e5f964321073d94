"""Compares releases of an indicator extract and folds later deliveries into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenseo.operators.filters import parser_for
from recenseo.sources.workspace import stored
from recenseo.specs import RAW_TABLES, variables_of


def release_measures(raw: DataFrame, table: str) -> DataFrame:
    """One row per tract key of an extract, each measure parsed; a repeated key takes each measure's smallest value."""
    measures = [F.min(parser_for(kind)(source)).alias(name) for name, source, kind in variables_of(table)]
    return raw.groupBy(F.col(RAW_TABLES[table][1]).alias("cd_setor")).agg(*measures)


def compare_releases(earlier: DataFrame, later: DataFrame, table: str = "renda_responsavel") -> DataFrame:
    """(cd_setor, campo, mudanca, antes, depois) for every measure that differs between two releases.

    ``mudanca`` is ``incluido`` or ``removido`` where only one release has the
    tract, else ``alterado``. Two nulls are equal, and so are texts that parse
    alike. Both releases are grouped by tract before the join, so a repeated
    key is one row there.
    """
    names = [name for name, _, _ in variables_of(table)]
    sides = [release_measures(raw, table).select("cd_setor", F.struct(*names).alias(side)) for raw, side in ((earlier, "before"), (later, "after"))]
    both = sides[0].alias("b").join(sides[1].alias("a"), F.col("b.cd_setor").eqNullSafe(F.col("a.cd_setor")), "full")
    change = F.when(F.col("before").isNull(), "incluido").when(F.col("after").isNull(), "removido").otherwise("alterado")
    measures = F.array(*[F.struct(F.lit(n).alias("campo"), F.col(f"before.{n}").cast("double").alias("antes"), F.col(f"after.{n}").cast("double").alias("depois")) for n in names])
    rows = both.select(F.coalesce("b.cd_setor", "a.cd_setor").alias("cd_setor"), change.alias("mudanca"), F.inline(measures))
    return rows.where(~F.col("antes").eqNullSafe(F.col("depois"))).select("cd_setor", "campo", "mudanca", "antes", "depois")


def fold_delivery(current: DataFrame | None, delivery: DataFrame, number: int, table: str = "renda_responsavel") -> DataFrame:
    """``current`` after a delivery of corrected and added tracts; only the two are needed.

    A tract's row comes whole from the highest ``entrega`` that holds it, so
    deliveries may arrive in any order or twice. Returns cd_setor, entrega and
    the measures.
    """
    new = release_measures(delivery, table)
    names = [c for c in new.columns if c != "cd_setor"]
    rows = new.select("cd_setor", F.lit(number).cast("long").alias("entrega"), *names)
    if current is not None:
        rows = current.unionByName(rows)
    latest = rows.groupBy("cd_setor").agg(F.max(F.struct("entrega", *names)).alias("latest"))
    return latest.select("cd_setor", "latest.*")


def apply_deliveries(deliveries: list[tuple[int, DataFrame]], table: str = "renda_responsavel") -> DataFrame | None:
    """Folds numbered deliveries in, one after the other as they arrive; the table is stored after each."""
    current = None
    for number, delivery in deliveries:
        current = stored(fold_delivery(current, delivery, number, table), f"{table}-deliveries")
    return current
