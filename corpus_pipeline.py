"""Prepares a training corpus from raw documents in five stages.

Each stage takes (spark, docs, folder) and works on all documents that the one
before it kept. All but the last return the columns of ``docs`` as they are.
``folder`` holds the labels and the benchmark items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recenseo.llm.bpe_automaton import encode
from recenseo.llm.decontamination import decontaminate
from recenseo.llm.exact_duplicates import exact_duplicates
from recenseo.llm.near_duplicates import near_duplicates
from recenseo.llm.quality import fit_quality, score_quality
from recenseo.llm.queries import GOOD_FROM, VOCABULARY
from recenseo.llm.tables import read_table, rows_by_key, text_key
from recenseo.llm.training import labelled_sample
from recenseo.llm.vocabulary import vocabulary_content
from recenseo.sources.workspace import passing_tables, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = fit_quality(labelled_sample(docs, read_table(spark, folder, "labels"), "quality", parts=5, part=0), docs)
    return rows_by_key(docs, score_quality(docs, model).where(F.col("score") < GOOD_FROM), how="left_anti")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of equal texts; of rows that also share the id, any one."""
    kept = rows_by_key(docs, exact_duplicates(docs).where("kept"))
    return kept.withColumn("_text_key", text_key("text")).dropDuplicates(["doc_id", "_text_key"]).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return rows_by_key(docs, near_duplicates(docs).where("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return rows_by_key(docs, decontaminate(docs, read_table(spark, folder, "benchmark")).where("contaminated"), how="left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds ``token_ids`` and ``n_tokens``, ready for training."""
    return encode(docs, vocabulary_content(VOCABULARY)).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents``.

    Each stage's result is written and read again, and the tables that the stage made on its way are deleted.
    """
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        with passing_tables(spark):
            docs = stored(stage(spark, docs, folder), name.replace(" ", "-"), keep=True)
    return STAGES[-1][1](spark, docs, folder)
