"""Groups spelling variants: words that one inserted, deleted or replaced letter turns into each other.

Words become letter-count vectors. One edit changes such a vector by two at
most in L1 distance, so near words are found by range searches in k-d trees:
one search among words of the same length, one among those a letter longer.
Boxes out of range are pruned, and what is left is compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenseo.llm.shingles import counted, mix
from recenseo.llm.tables import text_or_empty
from recenseo.sources.workspace import stored

LETTERS = "[A-Za-zÀ-ÿ]"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Counts in a vector: one for each of a to z, six that all other characters share.
DIMENSIONS = 32
#: Vectors in a leaf of a tree, words that a task's tree holds about, and words that the places of the splits are chosen from at most.
LEAF, CELL_WORDS, SAMPLE = 32, 1 << 14, 1 << 19
#: Pairs that are compared at once.
PAIRS = 1 << 20
#: Words in a cell: its own, of the same length from elsewhere, one letter shorter.
OWN, VISITOR, SHORTER = 0, 1, 2


def letter_counts(words: list[str]) -> np.ndarray:
    """A row of ``DIMENSIONS`` counts for each word."""
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    place = np.where((letters >= 97) & (letters < 123), letters - 97, 26 + letters % 6)
    return np.bincount(word * DIMENSIONS + place, minlength=len(words) * DIMENSIONS).reshape(-1, DIMENSIONS)


class KdTree:
    """A k-d tree over count vectors; its boxes cover all vectors, not only the given ones."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.order = np.arange(len(points))
        nodes: list[tuple[int, int, int, int]] = []  # (dimension, most in the lower child, lower child, upper child), leaves: (-1, leaf, start, end)
        boxes: list[tuple[int, int]] = []  # least and most in the dimension that a node is split in
        self.leaves: list[tuple[int, int]] = []

        def split(start: int, end: int, low: np.ndarray, high: np.ndarray) -> int:
            node, own = len(nodes), points[self.order[start:end]]
            nodes.append((-1, len(self.leaves), start, end))
            boxes.append((0, 0))
            spread = own.var(axis=0) if end - start > leaf else np.zeros(DIMENSIONS)
            dimension = int(spread.argmax())
            if not spread[dimension]:
                self.leaves.append((start, end))
                return node
            values = own[:, dimension]
            most = min(int(np.median(values)), int(values.max()) - 1)
            lower = values <= most
            self.order[start:end] = np.concatenate([self.order[start:end][lower], self.order[start:end][~lower]])
            middle, low_up, high_down = start + int(lower.sum()), low.copy(), high.copy()
            low_up[dimension], high_down[dimension] = most + 1, most
            boxes[node] = int(low[dimension]), int(high[dimension])
            nodes[node] = dimension, most, split(start, middle, low, high_down), split(middle, end, low_up, high)
            return node

        split(0, len(points), np.zeros(DIMENSIONS, np.int64), np.full(DIMENSIONS, 1 << 40))
        self.nodes, self.boxes = np.array(nodes), np.array(boxes)

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, leaf) for all leaves whose box lies within L1 distance ``radius`` of a query."""
        query, node, distance = np.arange(len(queries)), np.zeros(len(queries), np.int64), np.zeros(len(queries), np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = [(query[:0], node[:0])]
        while len(query):
            dimension, most, lower, upper = self.nodes[node].T
            done = dimension < 0
            found.append((query[done], most[done]))
            query, node, distance, dimension, most, lower, upper = (x[~done] for x in (query, node, distance, dimension, most, lower, upper))
            value, (low, high) = queries[query, dimension], self.boxes[node].T
            rest = distance - np.maximum(low - value, 0) - np.maximum(value - high, 0)  # without the part of this dimension
            down = rest + np.maximum(low - value, 0) + np.maximum(value - most, 0)
            up = rest + np.maximum(most + 1 - value, 0) + np.maximum(value - high, 0)
            query, node, distance = np.tile(query, 2), np.concatenate([lower, upper]), np.concatenate([down, up])
            near = distance <= radius
            query, node, distance = query[near], node[near], distance[near]
        return tuple(np.concatenate(part) for part in zip(*found))


def _bands(sizes: np.ndarray) -> Iterator[slice]:
    """Slices of ``sizes`` that add up to about ``PAIRS``."""
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // PAIRS)) + 1
    for start, end in zip([0, *edges], [*edges, len(sizes)]):
        yield slice(start, end)


def unary(vectors: np.ndarray) -> np.ndarray:
    """128 bits for each vector: as many of a dimension's four bits are set as it counts, so differing bits are at most the L1 distance."""
    bits = ((1 << np.minimum(vectors, 4)) - 1).astype(np.uint8)
    return np.ascontiguousarray(bits[:, ::2] | bits[:, 1::2] << 4).view(np.uint64)


class WordVectors:
    """Words of one length by their distinct letter-count vectors."""

    def __init__(self, words: list[str]):
        self.letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)
        vectors = letter_counts(words)
        hashed = (mix(vectors.astype(np.uint64) + np.arange(1, DIMENSIONS + 1, dtype=np.uint64) * np.uint64(1 << 32))).sum(axis=1)
        _, first, place, times = np.unique(hashed, return_index=True, return_inverse=True, return_counts=True)
        self.vectors, self.times = vectors[first], times
        self.first, self.order = np.cumsum(times) - times, np.argsort(place, kind="stable")
        self.bits = unary(self.vectors)
        # where a replaced letter, or one that shorter words lack, may leave no trace in the bits
        self.blurred = self.vectors[:, 26:].any(axis=1) | (self.vectors > 4).any(axis=1)


def near_pairs(asked: WordVectors, held: WordVectors, tree: KdTree, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (index in ``asked``, index in ``held``) of words that one edit turns into each other, in bounded pieces.

    ``tree`` has the vectors of ``held``. ``distance`` is 2 for words of the
    same length, 1 if those of ``asked`` are one letter shorter.
    """
    bounds = np.array(tree.leaves).reshape(-1, 2)
    for start in range(0, len(asked.vectors), 1 << 13):
        query, leaf = tree.within(asked.vectors[start : start + (1 << 13)], distance)
        begin, end = bounds[leaf].T
        for band in _bands(end - begin):
            which, nth = counted((end - begin)[band])
            a, b = query[band][which] + start, tree.order[begin[band][which] + nth]
            apart = np.bitwise_count(asked.bits[a] ^ held.bits[b]).sum(axis=1)
            fit = (apart <= distance) & ((apart > 0) | held.blurred[b])
            yield from _verified(asked, held, a[fit], b[fit])


def _verified(asked: WordVectors, held: WordVectors, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Goes from pairs of vectors to pairs of their words, and keeps those whose letters fit in order."""
    own = held.times[b]
    sizes = asked.times[a] * own
    for band in _bands(sizes):
        which, nth = counted(sizes[band])
        left = asked.order[asked.first[a[band]][which] + nth // own[band][which]]
        right = held.order[held.first[b[band]][which] + nth % own[band][which]]
        near = one_edit(asked.letters[left], held.letters[right])
        yield left[near], right[near]


def one_edit(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each row, whether one replaced letter makes ``right`` of ``left``, or one inserted if it is longer by one."""
    if left.shape[1] == right.shape[1]:
        return (left != right).sum(axis=1) == 1
    begin = np.logical_and.accumulate(left == right[:, :-1], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((left == right[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return begin + end >= left.shape[1]


def letter_runs(docs: DataFrame, least: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, ``run``) for each maximal run of at least ``least`` letters in the whole texts, A to Z lower-cased.

    Null and empty texts have none.
    """
    runs = F.regexp_extract_all(text_or_empty(text_col), F.lit(f"{LETTERS}{{{least},}}"), 0)
    return docs.select(id_col, F.explode(runs).alias("run")).withColumn("run", F.translate("run", _CAPITALS, _CAPITALS.lower()))


def frequent_words(runs: DataFrame, least: int = 7, times: int = 2) -> DataFrame:
    """(``word``, ``n``) for the distinct ``run`` values of ``least`` letters or more that occur ``times`` or more."""
    long_enough = runs.where(F.char_length("run") >= least)
    return long_enough.groupBy(F.col("run").alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= times)


def _cell_trees(words: DataFrame) -> dict[int, KdTree]:
    """For each length with many words, a tree whose leaves are the cells that tasks work on.

    Its splits come from a sample of the words, of ``SAMPLE`` rows at most; any
    splits give the same result.
    """
    lengths = words.groupBy(F.char_length("word").alias("length")).count().where(F.col("count") > CELL_WORDS).collect()
    if not lengths:
        return {}
    every = max(CELL_WORDS // 16, -(-sum(r["count"] for r in lengths) // SAMPLE) * 2)
    chosen = words.where(F.char_length("word").isin([r.length for r in lengths]) & (F.pmod(F.xxhash64("word"), F.lit(every)) == 0))
    by_length: dict[int, list[str]] = {}
    for row in chosen.select("word").limit(SAMPLE).collect():
        by_length.setdefault(len(row.word), []).append(row.word)
    return {length: KdTree(letter_counts(sample), max(1, CELL_WORDS // every)) for length, sample in by_length.items()}


def _dealt(words: DataFrame, trees: dict[int, KdTree]) -> DataFrame:
    """Each word in its own cell and in all cells that may hold near words, with its ``role`` there."""
    shared = words.sparkSession.sparkContext.broadcast(trees)  # SAMPLE vectors' splits at most

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("word").to_pylist()
            lengths, vectors = np.array([len(t) for t in texts], np.int64), letter_counts(texts)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                for target, radius in ((length, 2), (length + 1, 1)):
                    tree = shared.value.get(int(target))
                    query, cell = tree.within(vectors[rows], radius) if tree else (np.arange(len(rows)), np.zeros(len(rows), np.int64))
                    role = np.full(len(query), SHORTER)
                    if target == length:
                        own = np.zeros(len(rows), np.int64)
                        if tree:
                            at, leaf = tree.within(vectors[rows], 0)
                            own[at] = leaf
                        # of two cells, the words of one visit the other
                        once = cell >= own[query]
                        query, cell = query[once], cell[once]
                        role = np.where(own[query] == cell, OWN, VISITOR)
                    dealt = batch.take(pa.array(rows[query]))
                    columns = [pa.array(np.full(len(query), target, np.int32)), pa.array(cell.astype(np.int32)), pa.array(role.astype(np.int8)), *dealt.columns]
                    yield pa.RecordBatch.from_arrays(columns, ["length", "cell", "role", "word", "n"])

    return words.mapInArrow(deal, "length int, cell int, role byte, word string, n long")


def _near_in_cell(table: pa.Table) -> pa.Table:
    """For each word that has near words in the cell: how many, and the one that occurs most (ties: the smallest)."""
    role, words, times = table.column("role").to_numpy(), table.column("word").to_pylist(), table.column("n").to_numpy()
    by_use = pc.sort_indices(table, [("n", "descending"), ("word", "ascending")]).to_numpy()
    place = np.empty(len(words), np.int64)
    place[by_use] = np.arange(len(words))
    n_near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))

    def note(word: np.ndarray, near: np.ndarray) -> None:
        np.add.at(n_near, word, 1)
        np.minimum.at(best, word, place[near])

    rows = [np.flatnonzero(role == r) for r in (OWN, VISITOR, SHORTER)]
    if len(rows[OWN]):
        own, *others = [WordVectors([words[i] for i in r]) if len(r) else None for r in rows]
        tree = KdTree(own.vectors, LEAF)
        for left, right in near_pairs(own, own, tree, 2):
            note(rows[OWN][left], rows[OWN][right])
        for asked, of, distance in zip(others, rows[1:], (2, 1)):
            for left, right in near_pairs(asked, own, tree, distance) if asked else ():
                note(of[left], rows[OWN][right])
                note(rows[OWN][right], of[left])
    some = np.flatnonzero(n_near)
    near = by_use[best[some]]
    word = table.column("word").combine_chunks()
    return pa.table({"word": word.take(pa.array(some)), "n_near": n_near[some], "near_n": times[near], "near": word.take(pa.array(near))})


def _with_roots(words: DataFrame) -> DataFrame:
    """Adds ``root``, the end of each word's chain of forms.

    Each round doubles the length of the steps, and a form occurs several
    times as often as its word, so few rounds are enough.
    """
    steps = stored(words.where("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        longer = stored(steps.join(onward, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "word-roots")
        steps = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return words.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame, factor: int = 10) -> DataFrame:
    """For each distinct ``word`` with its count ``n``: how many words are near it, and its usual form.

    Two words are near if exactly one inserted, deleted or replaced letter (code
    point) turns one into the other. ``form`` is the near word that occurs most
    (ties: the smallest in code-point order) if it occurs at least ``factor``
    times as often as the word; ``form_n`` is its count. ``root`` is the last
    word of the chain of forms, the word itself if it has none. ``n_near`` is 0
    for a word without near ones. Null words are left out, words of any length
    may be given, and an empty table gives an empty result.
    """
    words = stored(words.where("word is not null").select("word", F.col("n").cast("long").alias("n")), "words")
    dealt = _dealt(words, _cell_trees(words))
    near = dealt.groupBy("length", "cell").applyInArrow(_near_in_cell, "word string, n_near long, near_n long, near string")
    none = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<less:bigint,near:string>").alias("first"))
    found = near.select("word", F.lit(None).cast("long").alias("n"), "n_near", F.struct((-F.col("near_n")).alias("less"), "near").alias("first"))
    joined = none.union(found).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("first").alias("first"))
    usual = -F.col("first.less") >= factor * F.col("n")
    variants = stored(joined.select("word", "n", "n_near", F.when(usual, F.col("first.near")).alias("form"), F.when(usual, -F.col("first.less")).alias("form_n")), "variants")
    return _with_roots(variants).select("word", "form", "root", "n", "n_near", "form_n")
