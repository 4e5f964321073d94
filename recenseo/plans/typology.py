"""Types of neighbourhoods with similar income, sewerage and illiteracy."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenseo.plans.model import CensusModel
from recenseo.plans.reports import vulnerability_base
from recenseo.sources.workspace import stored

MEASURES = ("renda_media", "perc_esgoto", "taxa_analf")
#: Starts that are tried; the division with the smallest distances stays.
STARTS = 10


def neighbourhood_typology(model: CensusModel, types: int = 5) -> DataFrame:
    """Each neighbourhood with its type, from 1, the most vulnerable, to ``types``.

    The measures are those of the vulnerability index, standardised over the
    whole country. Neighbourhoods without one of them have no type. k-means
    runs until no neighbourhood changes its type. If there are fewer different
    neighbourhoods than types, each is a type.
    """
    rows = stored(vulnerability_base(model).select("cd_municipio", "cd_regional", "nm_bairro", *MEASURES).dropna(subset=MEASURES), "neighbourhoods")
    stats = rows.agg(*[f(m).alias(f"{f.__name__}_{m}") for m in MEASURES for f in (F.mean, F.stddev)]).first()
    standard = [(F.col(m) - stats[f"mean_{m}"]) / stats[f"stddev_{m}"] if stats[f"stddev_{m}"] else F.lit(0.0) for m in MEASURES]
    points = rows.withColumn("features", array_to_vector(F.array(*standard)))
    if rows.isEmpty():
        return rows.withColumn("tipo", F.lit(None).cast("bigint"))
    points = points.persist()
    try:
        fits = [KMeans(k=types, seed=seed, maxIter=1000, tol=0.0).fit(points) for seed in range(STARTS)]
    finally:
        points.unpersist()
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    centres = best.clusterCenters()  # three numbers for each type
    order = sorted(range(len(centres)), key=lambda i: centres[i][0] + centres[i][1] - centres[i][2])
    number = F.array(*[F.lit(order.index(i) + 1).cast("bigint") for i in range(len(centres))])
    return best.transform(points).select(*rows.columns, F.get(number, F.col("prediction")).alias("tipo"))
