"""Numbered versions of the model, of which readers only ever see complete ones.

Layout under the store's folder::

    builds/<name>/<model table>/    the tables of a build, complete or not
    versions/<number>               a small file with the name of a complete build

A build writes to a folder of its own and gets its number at the end, by
making a file that must not exist yet. So it can't disturb earlier versions,
and one that stops leaves no version.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recenseo.operators.aggregation import count_rows
from recenseo.operators.sets import tagged_union
from recenseo.plans.model import CensusModel
from recenseo.plans.pipeline import write_model
from recenseo.specs import MODEL_BY_NAME, MODEL_ORDER


class NoSuchVersion(LookupError):
    """The store has no version of this number, or none at all."""


def _builds(spark: SparkSession, store: str) -> dict[int, str]:
    """The build of each version, by number; a file that is still being written is no version yet."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/versions")
    if not location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location):
        return {}
    files = spark.read.option("wholetext", True).text(location.toString()).select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("number"), "value")
    return {int(r.number): r.value for r in files.where("value <> ''").collect()}  # a short line per version


def versions(spark: SparkSession, store: str) -> list[int]:
    """The numbers of all complete versions, the latest last."""
    return sorted(_builds(spark, store))


def add_version(model: CensusModel, store: str) -> int:
    """Writes a validated model as the next version and returns its number.

    Versions are numbered from 1 in order of completion, also where several
    builds run at once.
    """
    spark = next(iter(model.tables.values())).sparkSession
    build = uuid.uuid4().hex
    write_model(model, f"{store}/builds/{build}")
    number = max(versions(spark, store), default=0) + 1
    while not _claim(spark, f"{store}/versions/{number}", build):
        number += 1
    return number


def _claim(spark: SparkSession, path: str, build: str) -> bool:
    """Makes the file ``path`` with the text ``build``; false if it exists."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        out = system.create(location, False)
    except Py4JJavaError:
        if system.exists(location):
            return False
        raise
    out.write(bytearray(build.encode()))
    out.close()
    return True


def read_version(spark: SparkSession, store: str, number: int | None = None) -> CensusModel:
    """The model of a version, the last complete one if no ``number`` is given."""
    builds = _builds(spark, store)
    number = max(builds, default=None) if number is None else number
    if number not in builds:
        raise NoSuchVersion(f"{store} has no version {number or ''}".rstrip())
    return CensusModel({name: spark.read.schema(MODEL_BY_NAME[name].ddl).parquet(f"{store}/builds/{builds[number]}/{name}") for name in MODEL_ORDER})


def version_row_counts(spark: SparkSession, store: str) -> DataFrame:
    """(versao, tabela, registros, atual) for each version and model table, counted from the stored tables."""
    numbers = versions(spark, store)
    if not numbers:
        raise NoSuchVersion(f"{store} has no version")
    counts = {(n, name): count_rows(table, "registros") for n in numbers for name, table in read_version(spark, store, n).tables.items()}
    rows = tagged_union({f"{n}/{name}": df for (n, name), df in counts.items()}, tag_col="tag")
    number = F.substring_index("tag", "/", 1).cast("bigint")
    return rows.select(number.alias("versao"), F.substring_index("tag", "/", -1).alias("tabela"), "registros", (number == numbers[-1]).alias("atual"))
