"""A bounded training sample of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recenseo.llm.tables import text_or_empty

#: Labelled rows that a model is fitted on at most.
MAX_LABELLED = 20_000


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a document's label is kept for tests: the CRC-32 of its id as text, modulo ``parts``, is ``part``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, parts: int, part: int, rows: int = MAX_LABELLED) -> DataFrame:
    """``text``, ``label`` (0 or 1) and ``check`` (true for a third, kept for calibration) of labelled documents.

    Leaves out held-out documents and null labels. Beyond ``rows`` rows, those
    with the smallest hash of the id are taken, so the choice is the same on
    every run and grows with nothing.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id", parts, part))
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    check = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(3)) == 0
    # the labels have a fixed number of rows at most, so they go to the documents
    return docs.select("doc_id", text_or_empty("text").alias("text")).join(F.broadcast(known), "doc_id").select("text", "label", check.alias("check"))
