"""Headered CSV extracts in and report files out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Delimiters tried when the caller does not name one, most likely first.
CANDIDATE_SEPARATORS = [";", ",", "\t", "|"]


def pick_separator(header_line: str) -> str:
    """The candidate delimiter that splits the header line into the most fields."""
    counts = [(header_line.count(sep), -i, sep) for i, sep in enumerate(CANDIDATE_SEPARATORS)]
    best = max(counts)
    return best[2] if best[0] > 0 else ","


def read_raw_csv(
    spark: SparkSession,
    path: str,
    sep: str | None = None,
    encoding: str = "UTF-8",
    multi_line: bool = False,
) -> DataFrame:
    """Reads a headered CSV with every column as text, names from the header.

    Codes keep their leading zeros and decimal commas stay as written. Null
    and the empty string both come back as null; other values are unchanged
    (spaces kept). A line with the wrong number of fields fails the read.
    With ``sep=None`` the delimiter is chosen from the first line, which is
    the only data that reaches the driver. Plain files split across tasks;
    set ``multi_line`` only for files with quoted line breaks, since it
    makes each file a single task.
    """
    if sep is None:
        first = spark.read.text(path).limit(1).collect()
        sep = pick_separator(first[0][0]) if first else ","
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .option("columnPruning", False)  # else a short line passes when the query needs none of its missing fields
        .csv(path)
    )
    return df.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])


def values_have_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted value goes on in the next line, which leaves an odd number of quotes in a line.

    Many tasks look through a large file, and stop at the first such line.
    """
    line = F.col("value")
    return not spark.read.text(path).where((F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 1).isEmpty()


def _writer(df: DataFrame, sep: str):
    return (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
    )


def export_csv(df: DataFrame, path: str, single_file: bool = True, ordered: bool = False, sep: str = ",") -> None:
    """Writes ``df`` as headered comma-separated text at ``path``, replacing any earlier copy.

    Values holding the delimiter, a quote or a line break are quoted, with
    quotes doubled; null is an empty cell and spaces are kept. With
    ``single_file`` the folder at ``path`` holds exactly one part file. For
    a sorted ``df`` pass ``ordered=True``: partitions are then concatenated
    in order without a new shuffle (the sort itself stays parallel);
    otherwise the rows are shuffled into one partition so that the plan
    above keeps all its tasks.
    """
    out = df
    if single_file:
        out = df.coalesce(1) if ordered else df.repartition(1)
    _writer(out, sep).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Reads back a file written by ``export_csv``, optionally with typed columns."""
    reader = (
        spark.read.option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
