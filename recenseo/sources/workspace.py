"""Where jobs keep what they write when the caller names no folder.

The root is the session setting ``recenseo.output.dir`` if present, else a
``recenseo`` folder inside the cluster's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster is shared storage that
every executor can reach. Nothing here falls back to a machine-local
temporary folder on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

OUTPUT_SETTING = "recenseo.output.dir"

#: Folders that ``stored`` has made in the current ``passing_tables`` block.
_PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint directory, from the context or the configuration."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs.

    On a cluster the session must name one (see the module notes). A
    ``local[...]`` session runs every task on this machine, so when it names
    none a fresh folder is made here and set as its checkpoint directory.
    """
    root = spark.conf.get(OUTPUT_SETTING, None)
    if root:
        return root.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/recenseo"
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="recenseo-")
        spark.sparkContext.setCheckpointDir(folder)
        return checkpoint_dir(spark).rstrip("/") + "/recenseo"
    raise RuntimeError(f"set {OUTPUT_SETTING} or spark.checkpoint.dir to a shared folder for job outputs")


def output_path(spark: SparkSession, *parts: str) -> str:
    """``output_root`` joined with ``parts``."""
    return "/".join([output_root(spark), *[p.strip("/") for p in parts]])


def stored(df: DataFrame, label: str, keep: bool = False) -> DataFrame:
    """``df`` written once to a new folder under the output root, and read back.

    Cuts the lineage: a lost executor costs a re-read of the files, never the
    work before them, and later readers share one computation. With ``keep``
    the folder outlives the ``passing_tables`` block that it is made in.
    """
    spark = df.sparkSession
    path = output_path(spark, "scratch", f"{label}-{uuid.uuid4().hex}")
    if not keep and _PASSING.get() is not None:
        _PASSING.get().append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """At the end of the block, deletes the folders that ``stored`` made inside it, also after an error.

    Results are read from those folders, so write or collect them inside the
    block. What was cached there can't be worked out anew afterwards.
    """
    made: list[str] = []
    outer = _PASSING.set(made)
    try:
        yield
    finally:
        _PASSING.reset(outer)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
