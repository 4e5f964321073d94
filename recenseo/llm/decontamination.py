"""Benchmark decontamination by winnowing.

Windows of ten words are compared through fingerprints: of the hashes of all
five-word runs in a window, the smallest stands for it. Equal windows have
equal fingerprints, and neighbouring windows mostly share theirs, so few are
left to join. Every window whose fingerprint also occurs in a benchmark item is
then extended to its ten words and compared word by word. Nothing that both
sides share over a whole window can be missed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recenseo.llm.tables import rows_by_key, text_key, text_or_empty
from recenseo.sources.workspace import stored

WINDOW, GRAM = 10, 5
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(column: str) -> Column:
    """Runs of digits, ASCII letters and non-ASCII characters; only A to Z are lower-cased."""
    return F.array_remove(F.split(F.translate(text_or_empty(column), _CAPITALS, _CAPITALS.lower()), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _with_prints(df: DataFrame, length: int) -> DataFrame:
    """Adds ``prints_<length>``: the fingerprint of each window of ``length`` words, by the window's place.

    Needs ``hashes``, the words' hashes. The last ``length - 1`` places hold
    fingerprints of cut-off windows, which at worst cost a comparison.
    """
    gram = GRAM if length == WINDOW else length
    run = F.transform("hashes", lambda x, i: F.xxhash64(x, *[F.get("hashes", i + j) for j in range(1, gram)]))
    if gram == length:
        return df.withColumn(f"prints_{length}", run)
    smallest = F.transform("grams", lambda x, i: F.least(x, *[F.get("grams", i + j) for j in range(1, length - gram + 1)]))
    return df.withColumn("grams", run).withColumn(f"prints_{length}", smallest).drop("grams")


def _prints(df: DataFrame, lengths: list[int]) -> DataFrame:
    return reduce(_with_prints, lengths, df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))).drop("hashes")


def _with_runs(df: DataFrame, length: int) -> DataFrame:
    """Adds ``runs_<length>``: each run of windows with one fingerprint, as (print, first, last)."""
    prints = f"prints_{length}"
    starts = F.filter(F.transform(prints, lambda x, i: F.when((i == 0) | (x != F.get(prints, i - 1)), F.struct(x.alias("print"), i.alias("first")))), lambda x: x.isNotNull())
    last = lambda i: F.coalesce(F.get("starts", i + 1).getField("first"), F.size(prints)) - 1
    runs = F.transform("starts", lambda x, i: F.struct(x.getField("print").alias("print"), x.getField("first").alias("first"), last(i).alias("last")))
    return df.withColumn("starts", starts).withColumn(f"runs_{length}", runs).drop("starts")


def decontaminate(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """One row per row of ``docs``: how much of it occurs in benchmark ``items``.

    A window is ten consecutive words of an item; an item of one to nine words
    is one window. Returns ``id_col``, ``text_key``, ``n_words``, ``n_hit``
    (words inside an occurrence of any window), ``n_items`` (items with
    occurring windows), ``items`` (their ids as strings, sorted) and
    ``contaminated``. Null texts have no words; an empty table on either side
    gives no hits; repeated rows get the same answer each; other columns are
    not read. Rows are matched by id and text, so ids may repeat.
    """
    benchmark = items.select(F.col(item_col).cast("string").alias("item"), words(text_col).alias("words")).where("size(words) > 0")
    benchmark = benchmark.withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    lengths = sorted({WINDOW, *(r.length for r in benchmark.select("length").distinct().collect())})  # at most ten numbers
    known = _prints(benchmark, lengths)
    windows = reduce(
        DataFrame.union,
        [
            known.where(F.col("length") == n).select("item", F.lit(n).alias("length"), F.explode_outer(F.sequence(F.lit(0), F.size("words") - n)).alias("place"), f"prints_{n}", "words")
            .select("item", "length", F.get(f"prints_{n}", F.col("place")).alias("print"), F.slice("words", F.col("place") + 1, n).alias("window"))
            for n in lengths
        ],
    )
    windows = stored(windows.distinct(), "benchmark-windows")

    scanned = _prints(docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_key"), words(text_col).alias("words")), lengths)
    scanned = reduce(_with_runs, lengths, scanned)
    scanned = stored(scanned.select("id", "text_key", F.size("words").cast("long").alias("n_words"), *[f"runs_{n}" for n in lengths]), "fingerprints")

    shared = windows.select("length", "print").distinct()
    met = reduce(
        DataFrame.union,
        [scanned.select("id", "text_key", F.lit(n).alias("length"), F.inline(f"runs_{n}")).join(shared, ["length", "print"]).select("id", "text_key", "length", "first", "last") for n in lengths],
    )
    # rows that repeat both id and text have the same runs
    met = stored(met.groupBy("id", "text_key").agg(F.collect_set(F.struct("length", "first", "last")).alias("met")), "met")

    suspects = rows_by_key(docs, met.withColumnRenamed("id", id_col), id_col, text_col)
    suspects = suspects.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_key"), words(text_col).alias("words")).alias("s")
    suspects = suspects.join(met.alias("m"), F.col("s.id").eqNullSafe(F.col("m.id")) & (F.col("s.text_key") == F.col("m.text_key"))).select("s.*", "met")
    met_places = F.flatten(F.transform("met", lambda m: F.transform(F.sequence(m["first"], m["last"]), lambda i: F.struct(m["length"].alias("length"), i.alias("place")))))
    places = suspects.select("id", "text_key", "words", F.explode(met_places).alias("at")).select(
        "id", "text_key", "at.length", "at.place", F.expr("slice(words, at.place + 1, at.length)").alias("window")
    )
    covered = F.size(F.array_distinct(F.flatten(F.collect_set(F.sequence("place", F.col("place") + F.col("length") - 1)))))
    hits = places.join(windows.select("item", "length", "window"), ["length", "window"]).groupBy("id", "text_key").agg(covered.cast("long").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))

    d, h = scanned.select("id", "text_key", "n_words").alias("d"), hits.alias("h")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    found = F.coalesce("items", F.array().cast("array<string>"))
    return d.join(h, F.col("d.id").eqNullSafe(F.col("h.id")) & (F.col("d.text_key") == F.col("h.text_key")), "left").select(
        F.col("d.id").alias(id_col), "d.text_key", "n_words", n_hit.alias("n_hit"), F.size(found).cast("long").alias("n_items"), found.alias("items"), (n_hit > 0).alias("contaminated")
    )
