"""Published measures of a tract that contradict each other."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recenseo.specs import POPULATION_MEASURES, SANITATION_MEASURES

AGE_BANDS = POPULATION_MEASURES[3:]
SERVICE_COUNTS = SANITATION_MEASURES[1:]
LITERACY_GROUPS = ("15_29", "30_59", "60mais")

#: Rule -> the measures on its left side, which are added up, and those on its right side.
EQUALITIES = {
    "sexo": (["pop_total"], ["pop_masculina", "pop_feminina"]),
    "idade": (["pop_total"], AGE_BANDS),
    "adultos": (AGE_BANDS[3:], ["alf_15mais_sabe_ler", "alf_15mais_nao_sabe_ler"]),
    "sabe_ler": (["alf_15mais_sabe_ler"], [f"alf_{g}_sabe_ler" for g in LITERACY_GROUPS]),
    "nao_sabe_ler": (["alf_15mais_nao_sabe_ler"], [f"alf_{g}_nao_sabe_ler" for g in LITERACY_GROUPS]),
    "responsaveis": (["domicilios_pp_ocupados"], ["responsaveis_domicilio"]),
}


def _total(names: list[str]) -> Column:
    """The sum of the measures; null if one of them is."""
    return reduce(add, map(F.col, names)).cast("double")


def checked_rules(profile: DataFrame) -> DataFrame:
    """(cd_municipio, cd_setor, regra, esquerda, direita, diferenca) for each tract of ``profile`` and rule.

    ``diferenca`` is above 0 where the tract breaks the rule, and null where a
    value that the rule names is missing. The rule ``servicos`` says that no
    service has more households than are occupied; its left side is the
    largest count.
    """
    rules = [(name, _total(left), _total(right), F.abs(_total(left) - _total(right))) for name, (left, right) in EQUALITIES.items()]
    most = F.when(_total(SERVICE_COUNTS).isNotNull(), F.greatest(*SERVICE_COUNTS)).cast("double")
    households = _total(["domicilios_pp_ocupados"])
    excess = most - households
    rules.append(("servicos", most, households, F.when(excess < 0, 0.0).otherwise(excess)))
    names = ("regra", "esquerda", "direita", "diferenca")
    return profile.select("cd_municipio", "cd_setor", F.inline(F.array(*[F.struct(F.lit(rule[0]).alias(names[0]), *[c.alias(n) for c, n in zip(rule[1:], names[1:])]) for rule in rules])))


def consistency_by_municipality(profile: DataFrame, out_dir: str) -> DataFrame:
    """Tracts checked and broken per municipality and rule, and the sum of their differences.

    Each tract that breaks a rule is written to ``<out_dir>/divergencias``, with
    both sides. ``profile`` is gone through once: the broken rules and the
    numbers of tracts checked are written, and the result is made of them.
    """
    spark = profile.sparkSession
    rules = checked_rules(profile).persist()
    try:
        broken, checked = f"{out_dir}/divergencias", f"{out_dir}/verificados"
        rules.where("diferenca > 0").write.mode("overwrite").parquet(broken)
        counts = rules.groupBy("cd_municipio", "regra").agg(F.count("diferenca").alias("verificados"))
        counts.write.mode("overwrite").parquet(checked)
    finally:
        rules.unpersist()
    found = spark.read.parquet(broken).groupBy("cd_municipio", "regra").agg(F.count("*").alias("divergentes"), F.sum("diferenca").alias("diferenca"))
    return spark.read.parquet(checked).join(found, ["cd_municipio", "regra"], "left").fillna({"divergentes": 0, "diferenca": 0.0})
