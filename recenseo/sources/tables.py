"""Raw extracts, staging tables and typed model tables on storage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recenseo.operators.constraints import (
    check_violations,
    fk_violations,
    null_violations,
    pk_violations,
    raise_if_any,
)
from recenseo.sources.workspace import stored
from recenseo.specs import RAW_ORDER, RAW_TABLES, TableSpec


class MissingInputs(FileNotFoundError):
    """One or more raw inputs could not be found; the message lists all of them."""

    def __init__(self, missing: Mapping[str, str]):
        self.missing = dict(missing)
        lines = [f"  {name}: {path}" for name, path in self.missing.items()]
        super().__init__("missing raw inputs:\n" + "\n".join(lines))


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Reads one raw extract by its file kind: Parquet or CSV.

    A CSV file is split over many tasks unless values in it have line breaks.
    """
    if path.lower().rstrip("/").endswith(".csv"):
        from recenseo.sources.csv import read_raw_csv, values_have_line_breaks

        return read_raw_csv(spark, path, multi_line=values_have_line_breaks(spark, path))
    return spark.read.parquet(path)


def source_paths(source_dir: str, names: Sequence[str] = RAW_ORDER, suffix: str = ".parquet") -> dict[str, str]:
    """Conventional locations ``<source_dir>/<name><suffix>`` of the raw extracts."""
    base = source_dir.rstrip("/")
    return {name: f"{base}/{name}{suffix}" for name in names}


def published_paths(folder: str) -> dict[str, str]:
    """Locations of the seven extracts in ``folder`` under the names they are published with."""
    return {name: f"{folder.rstrip('/')}/{RAW_TABLES[name][2]}" for name in RAW_ORDER}


def files_of(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """(name, bytes, time of change) of each file at ``path``, on any storage that Spark reads; none if it is missing."""
    jvm = spark.sparkContext._jvm
    location = jvm.org.apache.hadoop.fs.Path(path)
    system = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(location):
        return ()
    found, files = [], system.listFiles(location, True)
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))


def load_raw_sources(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Opens every raw extract, reporting all missing inputs in one error.

    Where ``<name>.parquet`` is absent, the published CSV file of the same
    folder is read. Opening a source reads only its schema; rows are read by
    later jobs.
    """
    frames: dict[str, DataFrame] = {}
    missing: dict[str, str] = {}
    for name, path in paths.items():
        candidates = [path]
        if name in RAW_TABLES and path.endswith(f"/{name}.parquet"):
            candidates.append(f"{path.rsplit('/', 1)[0]}/{RAW_TABLES[name][2]}")
        for candidate in candidates:
            try:
                frames[name] = read_raw(spark, candidate)
                break
            except AnalysisException as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
        else:
            missing[name] = path
    if missing:
        raise MissingInputs(missing)
    return frames


def stage(df: DataFrame, path: str) -> DataFrame:
    """Stores a whole extract unchanged (all columns as they are) at ``path``, replacing any earlier copy.

    Returns the stored table read back.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def bind_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Binds the columns of ``df`` by position to the fixed schema of ``spec``."""
    if len(df.columns) != len(spec.columns):
        raise ValueError(f"{spec.name}: expected {len(spec.columns)} columns, got {len(df.columns)}")
    return df.select(*[df[i].cast(t).alias(n) for i, (n, t) in enumerate(spec.columns)])


def table_violations(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame] | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """All violations of one table's declared constraints, in the common violation shape."""
    scope = list(scope)
    parents = parents or {}
    parts: list[DataFrame] = []

    def shaped(frame: DataFrame, restricao: str) -> DataFrame:
        return frame.select(
            *scope,
            F.lit(spec.name).alias("tabela"),
            F.lit(restricao).alias("restricao"),
            F.col("chave").cast("string").alias("chave"),
            F.col("ocorrencias").cast("bigint").alias("ocorrencias"),
        )

    extra = [s for s in scope if s not in spec.key]
    pk = pk_violations(df, spec.key, extra)
    for s in scope:
        if s in spec.key:
            pk = pk.withColumn(s, F.col("chave"))
    parts.append(shaped(pk, "primary_key"))
    if spec.not_null:
        nulls = null_violations(df, spec.not_null, extra).where(F.col("nulos") > 0)
        for s in scope:
            if s not in extra:
                nulls = nulls.withColumn(s, F.lit(None).cast("string"))
        parts.append(shaped(nulls.withColumnRenamed("coluna", "chave").withColumnRenamed("nulos", "ocorrencias"), "not_null"))
    for col, parent_table, parent_col in spec.foreign_keys:
        if parent_table in parents:
            parts.append(shaped(fk_violations(df, parents[parent_table], col, parent_col, scope), "foreign_key"))
    for _label, predicate in spec.checks:
        bad = check_violations(df, predicate)
        key = spec.key[0]
        grouped = bad.groupBy(*scope, F.col(key).alias("chave")).agg(F.count(F.lit(1)).alias("ocorrencias"))
        parts.append(shaped(grouped, "check"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_table(
    df: DataFrame, spec: TableSpec, path: str, parents: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Validates ``df`` against ``spec`` and, only if it is clean, writes it to ``path``.

    Columns bind by position. A violation raises ``ConstraintViolation``
    naming the constraint and leaves any earlier copy at ``path`` untouched.
    Returns the stored table read back.
    """
    typed = stored(bind_columns(df, spec), spec.name)  # computed once, to check and to write
    raise_if_any(table_violations(typed, spec, parents))
    typed.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
