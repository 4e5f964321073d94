"""Indicators for the country, its regions, states and municipalities from one pass over the tracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenseo.functions.columns import safe_ratio


def municipality_parents(setores: DataFrame) -> DataFrame:
    """(cd_municipio, cd_uf, cd_regiao): the smallest state and region code among each municipality's rows."""
    return setores.groupBy(F.col("CD_MUN").alias("cd_municipio")).agg(F.min("CD_UF").alias("cd_uf"), F.min("CD_REGIAO").alias("cd_regiao"))


def indicators_by_level(profile: DataFrame, parents: DataFrame) -> DataFrame:
    """Sums and ratios per territorial unit, in total and by urban or rural status.

    ``profile`` has one wide row per tract. Tracts are added up once, by
    municipality and status; every level is a sum of those few rows, so its
    counts add up to the level above. A total has a null ``situacao``. Each sum
    skips its own nulls; a ratio over zero or nothing is null.
    """
    read, cannot = F.col("alf_15mais_sabe_ler"), F.col("alf_15mais_nao_sabe_ler")
    sums = {
        "pop_total": F.col("pop_total"), "area_km2_total": F.col("area_km2"), "__heads": F.col("responsaveis_domicilio"),
        "__income": F.col("renda_media_responsavel") * F.col("responsaveis_domicilio"), "__sewered": F.col("esgoto_rede_geral"),
        "__households": F.col("domicilios_pp_ocupados"), "__illiterate": cannot, "__assessed": read + cannot,
    }
    base = profile.groupBy("cd_municipio", "situacao").agg(F.count("*").alias("qtd_setores"), *[F.sum(c).alias(name) for name, c in sums.items()])
    levels = [("pais", F.lit("BR")), ("regiao", F.col("cd_regiao")), ("uf", F.col("cd_uf")), ("municipio", F.col("cd_municipio"))]
    units = F.array(*[F.struct(F.lit(name).alias("nivel"), code.alias("codigo")) for name, code in levels])
    status = F.when(F.col("situacao").isNull(), F.array(F.lit(None).cast("string"))).otherwise(F.array(F.lit(None).cast("string"), "situacao"))
    rows = base.join(parents, "cd_municipio").select("*", F.inline(units)).withColumn("__status", F.explode(status))
    added = rows.groupBy("nivel", "codigo", F.col("__status").alias("situacao")).agg(*[F.sum(name).alias(name) for name in ("qtd_setores", *sums)])
    return added.select(
        "nivel", "codigo", "situacao", "qtd_setores", "pop_total", "area_km2_total",
        safe_ratio("pop_total", "area_km2_total").alias("densidade_demografica"), safe_ratio("__income", "__heads").alias("renda_media"),
        (safe_ratio("__sewered", "__households") * 100).alias("perc_esgoto"), (safe_ratio("__illiterate", "__assessed") * 100).alias("perc_analfabetismo"),
    )
