"""Estimates of mean incomes that are suppressed or missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recenseo.sources.workspace import stored

#: Parts of the tracts; each part's line comes from the other parts.
FOLDS = 5


def _lines(known: DataFrame) -> dict[int, tuple[float, float]]:
    """(slope, intercept) for each fold: the line from log median to log mean income through the tracts of all others."""
    x, y = F.log("renda_mediana_responsavel"), F.log("renda_media_responsavel")
    sums = [F.count("*"), F.sum(x), F.sum(y), F.sum(x * x), F.sum(x * y)]
    folds = {row[0]: row[1:] for row in known.where("renda_mediana_responsavel > 0").groupBy("fold").agg(*sums).collect()}  # a row for each fold
    lines = {}
    for fold in range(FOLDS):
        others = [values for number, values in folds.items() if number != fold]
        n, sx, sy, sxx, sxy = map(sum, zip(*others)) if others else (0,) * 5
        spread = n * sxx - sx * sx
        slope = (n * sxy - sx * sy) / spread if spread > 1e-9 * n * sxx else 1.0
        lines[fold] = slope, (sy - slope * sx) / n if n else 0.0
    return lines


def _of_fold(values: dict[int, float]) -> Column:
    return F.get(F.array(*[F.lit(values[fold]) for fold in range(FOLDS)]), F.col("fold"))


def missing_income_estimates(profile: DataFrame) -> DataFrame:
    """An estimate of the mean income of household heads for every tract with households.

    A tract's own mean income never enters its estimate. Where the median income is
    published, the estimate follows from it, by a line through other tracts.
    Else it is the geometric mean of the municipality's other tracts, or of the
    country's. Known incomes of tracts with odd codes are estimated without
    their median, so they show how good estimates are where nothing is
    published. ``renda_final`` is the known income, else the estimate.

    Tracts are only added up, by municipality and by fold, so no municipality's
    tracts come together in one task.
    """
    income = F.col("renda_media_responsavel")
    tracts = profile.where("domicilios_pp_ocupados is null or domicilios_pp_ocupados <> 0").select("cd_municipio", "cd_setor", income, "renda_mediana_responsavel")
    tracts = tracts.withColumn("fold", F.pmod(F.crc32(F.col("cd_setor").cast("binary")), F.lit(FOLDS)).cast("int"))
    tracts = stored(tracts, "incomes")
    known = tracts.where(income > 0)
    lines = _lines(known)
    by_municipality = known.groupBy("cd_municipio").agg(F.count("*").alias("n"), F.sum(F.log(income)).alias("logs"))
    all_n, all_logs = by_municipality.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("logs"), F.lit(0.0))).first()

    own_n, own_log = F.when(income > 0, 1).otherwise(0), F.when(income > 0, F.log(income)).otherwise(0.0)
    mean_of_others = lambda n, logs: F.when(n - own_n > 0, (logs - own_log) / (n - own_n))
    around = F.coalesce(mean_of_others(F.col("n"), F.col("logs")), mean_of_others(F.lit(all_n), F.lit(all_logs)), F.lit(0.0))
    shown = (F.col("renda_mediana_responsavel") > 0) & ~((income > 0) & F.col("cd_setor").rlike("[13579]$"))
    by_median = _of_fold({f: line[0] for f, line in lines.items()}) * F.log("renda_mediana_responsavel") + _of_fold({f: line[1] for f, line in lines.items()})
    estimate = F.exp(F.when(shown, by_median).otherwise(around))
    estimated = tracts.join(by_municipality, "cd_municipio", "left").select("cd_municipio", "cd_setor", income, estimate.alias("renda_estimada"))
    return estimated.withColumn("renda_final", F.when(income > 0, income).otherwise(F.col("renda_estimada")))
