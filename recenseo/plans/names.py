"""One spelling for the name of each neighbourhood."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recenseo.functions.columns import blank_to_null


@F.pandas_udf(T.StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Texts with letters and their accents as one character (Unicode NFC)."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def neighbourhood_names(setores: DataFrame) -> DataFrame:
    """The commonest name of each neighbourhood code of a municipality, and how far its rows disagree.

    Names are compared with accents composed, and white space trimmed and made
    single. Among equally common ones the last in binary order stands, so
    small letters go before capitals. ``registros`` counts rows with a name,
    ``grafias`` their texts as given, ``nomes`` names that differ in more than
    capitals. Row order doesn't matter.

    Rows are counted by text first, so names are cleaned once each and a
    neighbourhood with very many rows is no group of its own.
    """
    unit = [F.col("CD_MUN").alias("cd_municipio"), F.col("CD_BAIRRO").alias("cd_bairro")]
    texts = setores.where(blank_to_null("CD_BAIRRO").isNotNull()).groupBy(*unit, "NM_BAIRRO").agg(F.count("*").alias("rows"))
    single = F.regexp_replace(composed("NM_BAIRRO"), r"\p{IsWhite_Space}+", " ")
    names = texts.withColumn("name", blank_to_null(F.trim(single))).groupBy("cd_municipio", "cd_bairro", "name").agg(F.sum("rows").alias("rows"), F.count("*").alias("texts"))
    named = F.col("name").isNotNull()
    return names.groupBy("cd_municipio", "cd_bairro").agg(
        F.max(F.when(named, F.struct("rows", "name"))).getField("name").alias("nm_bairro"),
        F.sum(F.when(named, F.col("rows")).otherwise(0)).alias("registros"),
        F.sum(F.when(named, F.col("texts")).otherwise(0)).alias("grafias"),
        F.count_distinct(F.lower("name")).alias("nomes"),
    )
