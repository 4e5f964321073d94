"""Compresses vectors to codes of a few bytes, with a codebook for each part of the vectors.

Vectors become whole numbers and are cut into equal parts. The distinct parts
of a block of vectors, in lexicographic order, form a trie. Going down it
depth first, the squared distances to all codebook entries are added up
dimension by dimension, once for each shared beginning. At the leaves the
nearest entry is chosen, and parts are added up by entry, weighted by how
often they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recenseo.llm.tables import with_group_sum
from recenseo.sources.workspace import stored

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Larger components, after scaling, count as this one, so that squared distances fit 64 bits.
LARGEST = 1 << 28
#: Vectors whose parts form one trie, and nodes of a trie that are gone down from together.
BLOCK, BAND = 1 << 16, 1 << 12


class PartTrie:
    """The distinct rows of a matrix of whole numbers as a trie with a level for each column."""

    def __init__(self, rows: np.ndarray):
        order = np.lexsort(rows.T[::-1])
        ordered = rows[order]
        new = np.ones(rows.shape, bool)  # whether a row begins another node on each level
        new[1:] = np.logical_or.accumulate(ordered[1:] != ordered[:-1], axis=1)
        node = np.cumsum(new, axis=0) - 1
        starts = [np.flatnonzero(column) for column in new.T]
        self.values = [ordered[start, level] for level, start in enumerate(starts)]
        self.parents = [np.zeros(len(starts[0]), np.int64), *[node[start, level] for level, start in enumerate(starts[1:])]]
        self.leaf = np.empty(len(rows), np.int64)
        self.leaf[order] = node[:, -1]
        self.leaves = ordered[starts[-1]]
        self.weights = np.bincount(self.leaf, minlength=len(self.leaves))

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index of the nearest of ``entries``, squared distance to it) for each leaf; the lower index wins ties."""
        codes, errors = np.empty(len(self.leaves), np.int64), np.empty(len(self.leaves), np.int64)

        def descend(level: int, first: int, distances: np.ndarray) -> None:
            """Goes on from the nodes above ``level`` that begin at ``first`` and have these ``distances``."""
            if level == len(self.values):
                codes[first : first + len(distances)] = distances.argmin(axis=1)
                errors[first : first + len(distances)] = distances.min(axis=1)
                return
            begin, end = np.searchsorted(self.parents[level], [first, first + len(distances)])
            for start in range(begin, end, BAND):
                band = slice(start, min(start + BAND, end))
                step = self.values[level][band, None] - entries[:, level]
                descend(level + 1, start, distances[self.parents[level][band] - first] + step * step)

        descend(0, 0, np.zeros((1, len(entries)), np.int64))
        return codes, errors


def _scaled(vector: Column) -> Column:
    """Whole numbers: each component times ``SCALE``, rounded down."""
    return F.transform(vector, lambda x: F.least(F.greatest(F.floor(x.cast("double") * SCALE), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int"))


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows in blocks of about ``BLOCK``, with their vectors as a matrix."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK:
            yield _block(held, width)
            held = []
    if held:
        yield _block(held, width)


def _block(batches: list[pa.RecordBatch], width: int) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches)
    return table, table.column("whole").combine_chunks().flatten().to_numpy().astype(np.int64).reshape(-1, width)


def _refined(whole: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` after each entry became the mean, rounded down, of the parts that it is nearest to.

    Each task adds up its own parts; the driver gets one number for each
    component of the codebooks.
    """
    parts, entries, size = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for _, rows in _blocks(batches, parts * size):
            for part in range(parts):
                trie = PartTrie(rows[:, part * size : (part + 1) * size])
                codes, _ = trie.nearest(books[part])
                np.add.at(counts[part], codes, trie.weights)
                np.add.at(total[part], codes, trie.leaves * trie.weights[:, None])
        columns = [np.arange(books.size, dtype=np.int64), total.ravel(), np.repeat(counts.ravel(), size)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "total", "members"])

    rows = whole.select("whole").mapInArrow(sums, "place long, total long, members long").groupBy("place").agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
    refined = books.copy().ravel()
    for row in rows.where("members > 0").collect():
        refined[row.place] = row.total // row.members
    return refined.reshape(books.shape)


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> tuple[DataFrame, np.ndarray]:
    """(a row for each vector with its code, the codebooks by part, entry and position).

    Vectors that are null or hold a null or non-finite component are left out.
    A vector shorter than the longest, or than a multiple of ``PARTS``, counts
    as if filled up with zeros. The codebooks start as the parts of the vectors
    with the smallest ids (null ids last, ties by the vector) and are refined
    in ``ROUNDS`` rounds; an entry that no part is nearest to stays. With fewer
    vectors than ``ENTRIES`` there are as many entries. Returns ``id_col``,
    ``label_col``, ``codes`` (an entry's index for each part), ``error`` (the
    squared distance between the vector and what its code stands for) and
    ``label_error`` (its sum over all rows with that label, nulls being one
    label). Repeated rows stay; other columns aren't read; an empty table gives
    an empty result.
    """
    vector = F.col(vector_col)
    good = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))  # NaN is larger than infinity here
    kept = vectors.where(vector.isNotNull() & good).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), _scaled(vector).alias("whole"))
    kept = stored(kept.withColumn("row", F.monotonically_increasing_id()), "whole-vectors")
    longest = kept.agg(F.max(F.size("whole"))).first()[0] or 1
    size = -(-longest // PARTS)
    width = size * PARTS
    filled = F.concat("whole", F.array_repeat(F.lit(0), F.lit(width) - F.size("whole")))
    kept = kept.withColumn("whole", filled)
    first = kept.orderBy(F.col("id").asc_nulls_last(), "whole").select("whole").limit(ENTRIES).collect()
    books = np.array([r.whole for r in first], np.int64).reshape(-1, PARTS, size).swapaxes(0, 1).copy()
    for _ in range(ROUNDS if first else 0):
        books = _refined(kept, books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, rows in _blocks(batches, width):
            codes, errors = np.empty((len(rows), PARTS), np.int32), np.zeros(len(rows), np.int64)
            for part in range(PARTS):
                trie = PartTrie(rows[:, part * size : (part + 1) * size])
                code, error = trie.nearest(books[part])
                codes[:, part] = code[trie.leaf]
                errors += error[trie.leaf]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * PARTS), pa.array(codes.ravel()))
            columns = [table.column(name).combine_chunks() for name in ("id", "label", "row")]
            yield from pa.Table.from_arrays([*columns, lists, pa.array(errors)], ["id", "label", "row", "codes", "error"]).to_batches()

    kinds = [vectors.schema[name].dataType.simpleString() for name in (id_col, label_col)]
    rows = stored(kept.mapInArrow(coded, f"id {kinds[0]}, label {kinds[1]}, row long, codes array<int>, error long"), "vector-codes")
    summed = with_group_sum(rows, "label", "error", "label_error", "row")
    return summed.select(F.col("id").alias(id_col), F.col("label").alias(label_col), "codes", "error", "label_error"), books


def restored_vectors(coded: DataFrame, books: np.ndarray, codes_col: str = "codes", vector_col: str = "restored") -> DataFrame:
    """``coded`` with ``vector_col``, the vector that its code stands for, in the scale of the original vectors."""
    entries = [F.array(*[F.array(*[F.lit(float(x) / SCALE) for x in entry]) for entry in book]) for book in books]
    return coded.withColumn(vector_col, F.flatten(F.array(*[F.get(book, F.get(codes_col, F.lit(part))) for part, book in enumerate(entries)])))
