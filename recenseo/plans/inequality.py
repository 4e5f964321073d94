"""How much of the income inequality of a territory lies between its parts, and how much within them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenseo.operators.filters import require_positive
from recenseo.plans.model import CensusModel

#: Shares of inequality below this are rounding errors.
NOTHING = 1e-9


def inequality_by_level(model: CensusModel, parents: DataFrame) -> DataFrame:
    """The Theil index of tract incomes per territorial unit, split into between and within its parts.

    ``model`` covers all municipalities, and ``parents`` has the state and
    region of each. The parts of the country are its regions, then states,
    municipalities and neighbourhoods. Tracts count by their heads of household,
    each with the tract's mean income; both must be above 0.

    The index only needs three sums: heads, income, and income times its
    logarithm. Tracts are added up once per neighbourhood, and all levels come
    from those rows.
    """
    heads, mean = F.col("responsaveis_domicilio"), F.col("renda_media_responsavel")
    key = ["cd_municipio", "cd_setor"]
    incomes = require_positive(model["indicador_renda"].select(*key, heads, mean), "responsaveis_domicilio", "renda_media_responsavel")
    tracts = model["setor_censitario"].select(*key, "id_bairro").join(incomes, key)
    sums = {"qtd_setores": F.count("*"), "heads": F.sum(heads), "income": F.sum(mean * heads), "weighted_log": F.sum(mean * heads * F.log(mean))}
    base = tracts.groupBy("cd_municipio", "id_bairro").agg(*[total.alias(name) for name, total in sums.items()]).join(parents, "cd_municipio")

    levels = [("pais", F.lit("BR"), "cd_regiao"), ("regiao", F.col("cd_regiao"), "cd_uf"), ("uf", F.col("cd_uf"), "cd_municipio"), ("municipio", F.col("cd_municipio"), "id_bairro")]
    units = F.array(*[F.struct(F.lit(name).alias("nivel"), code.alias("codigo"), F.col(part).alias("part")) for name, code, part in levels])
    parts = base.select(*sums, F.inline(units)).groupBy("nivel", "codigo", "part").agg(*[F.sum(name).alias(name) for name in sums])
    parts_log = F.sum(F.col("income") * F.log(F.col("income") / F.col("heads"))).alias("parts_log")
    whole = parts.groupBy("nivel", "codigo").agg(*[F.sum(name).alias(name) for name in sums], parts_log).withColumn("renda_media", F.col("income") / F.col("heads"))
    some = lambda value: F.when(value >= NOTHING, value).otherwise(F.lit(0.0))
    theil, between = (F.col(name) / F.col("income") - F.log("renda_media") for name in ("weighted_log", "parts_log"))
    return whole.select("nivel", "codigo", "qtd_setores", "renda_media", some(theil).alias("theil"), some(between).alias("theil_entre"), some(theil - between).alias("theil_dentro"))
