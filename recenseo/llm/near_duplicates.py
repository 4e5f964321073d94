"""Near-duplicate documents by DartMinHash signatures and a banded join.

DartMinHash throws darts, placed by hashing, at the plane of weight and rank.
An element's region is as wide as its weight, so the darts that hit it are the
same in every document that holds it. A dart names a coordinate of the
signature, and the earliest dart of each coordinate is kept. Two signatures
agree in a coordinate with the weighted Jaccard similarity of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recenseo.llm.shingles import counted, in_chunks, mix, shingles
from recenseo.llm.tables import text_key, text_or_empty
from recenseo.sources.workspace import stored

ROWS, BANDS = 5, 20
SIMILARITY, SHINGLE_WORDS = 0.8, 5

#: Parts that the rows of one class are dealt over, so that a very large class is not one task's work.
PARTS = 64

#: Sets are similar exactly if they differ in no more elements than this share of both their sizes.
APART = (1 - SIMILARITY) / (1 + SIMILARITY)

#: Darts in a unit cell by 16 bits of its hash: Poisson with mean 1.
_CHANCES = np.cumsum([exp(-1) / factorial(darts) for darts in range(9)])
_COUNTS = np.searchsorted(_CHANCES, (np.arange(1 << 16) + 0.5) / (1 << 16))


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)).astype(np.float64) * 2.0**-53


def dart_minhash(elements: np.ndarray, bounds: np.ndarray, size: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Signatures of weighted sets, a row of ``size`` 64-bit values for each.

    ``elements`` holds the hashed elements of all sets, distinct within each;
    set i has those from bounds[i] to bounds[i + 1], at least one. Without
    ``weights`` each counts 1. Darts are made cell by cell, a cell being one
    unit of weight by one unit of rank with one dart on average. Ranks go up
    to where about size * (ln size + 2) darts have hit a set, and further in
    the rare case that a coordinate is still empty.
    """
    weights = np.ones(len(elements)) if weights is None else np.asarray(weights, np.float64)
    sets = len(bounds) - 1
    set_of = np.repeat(np.arange(sets), np.diff(bounds))
    units = np.ceil(weights).astype(np.int64)
    element, unit = counted(units)
    cells = mix(elements[element] ^ mix(unit.astype(np.uint64) + np.uint64(1)))
    signature, filled = np.zeros(sets * size, np.uint64), np.zeros(sets * size, bool)
    depth = np.ceil(size * (log(size) + 2) / np.bincount(set_of, weights, sets)).astype(np.int64)
    begin, short = np.zeros(sets, np.int64), np.ones(sets, bool)
    while short.any():
        cell, level = counted(np.where(short, depth, 0)[set_of[element]])
        level += begin[set_of[element[cell]]]
        keys = mix(cells[cell] + (level.astype(np.uint64) + np.uint64(1)) * np.uint64(0x2545F4914F6CDD1D))
        key, nth = counted(_COUNTS[(keys >> np.uint64(48)).astype(np.int64)])
        darts = mix(keys[key] + (nth.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1342543DE82EF95))
        cell, rank = cell[key], level[key] + _unit(darts * np.uint64(0x14057B7EF767814F))
        hit = unit[cell] + _unit(mix(darts)) <= weights[element[cell]]
        place = (set_of[element[cell]] * size + (darts % np.uint64(size)).astype(np.int64))[hit]
        darts, late_first = darts[hit], np.argsort(-rank[hit])
        earliest, now = np.zeros_like(signature), np.zeros_like(filled)
        earliest[place[late_first]] = darts[late_first]  # of equal places the last, the earliest dart, stays
        now[place] = True
        fresh = now & ~filled
        signature[fresh] = earliest[fresh]
        filled |= now
        begin, depth = begin + depth, depth * 2
        short = ~filled.reshape(sets, size).all(axis=1)
    return signature.reshape(sets, size)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """A row of ``BANDS`` 64-bit keys for each signature, one for each band of ``ROWS`` coordinates."""
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signatures), BANDS))
    for row in range(ROWS):
        keys = mix(keys * np.uint64(31) + signatures[:, row::ROWS])
    return keys.view(np.int64)


def parities(hashes: np.ndarray) -> bytes:
    """For each of at least 2 n bins, one bit: whether an odd number of the n ``hashes`` fall in it.

    Sets that differ in d elements differ in at most d of these bits.
    """
    bins = max(64, 1 << (2 * len(hashes) - 1).bit_length())
    return np.packbits(np.bincount(hashes & np.uint32(bins - 1), minlength=bins) & 1).tobytes()


def differing_bits(left: bytes, right: bytes) -> int:
    """In how many bins two sets' ``parities`` differ, after folding the longer to the length of the other."""
    x, y = sorted((np.frombuffer(left, np.uint8), np.frombuffer(right, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, bands, sets, odd = [], [], [], []
        for texts in in_chunks(batch.column("text").to_pylist()):
            found, bounds = shingles(texts, SHINGLE_WORDS)
            sizes = np.diff(bounds)
            some = np.flatnonzero(sizes)
            keys = iter(band_keys(dart_minhash(found, np.append(bounds[:-1][some], len(found)), ROWS * BANDS)) if len(some) else ())
            sums = np.concatenate([[0], np.cumsum(found, dtype=np.uint64)]).astype(np.uint64)
            content = mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64)).view(np.int64)
            high = (found >> np.uint64(32)).astype(np.uint32)
            for i, size in enumerate(sizes):
                contents.append(int(content[i]) if size else None)
                bands.append(next(keys) if size else None)
                sets.append(high[bounds[i] : bounds[i + 1]].tobytes())
                odd.append(parities(high[bounds[i] : bounds[i + 1]]) if size else None)
        sketch = [pa.array(contents, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array([len(s) // 4 for s in sets], pa.int32()), pa.array(odd, pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("text_key"), *sketch, pa.array(sets, pa.binary())],
            ["id", "text_key", "content", "bands", "size", "parities", "shingles"],
        )


@F.pandas_udf(T.BooleanType())
def _maybe_similar(left: pd.Series, right: pd.Series, both: pd.Series) -> pd.Series:
    """False only for sets, of ``both`` elements together, that differ in too many elements to be similar."""
    most = both * APART + 1e-6
    return pd.Series([differing_bits(a, b) for a, b in zip(left, right)], dtype="int64") <= most.reset_index(drop=True)


@F.pandas_udf(T.BooleanType())
def _similar(left: pd.Series, right: pd.Series) -> pd.Series:
    out = []
    for a, b in zip(left, right):
        x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
        shared = 0
        if min(len(x), len(y)) >= SIMILARITY * max(len(x), len(y)):
            both = np.concatenate([x, y])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
        out.append(shared >= SIMILARITY * (len(x) + len(y) - shared))
    return pd.Series(out, dtype=bool)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the undirected ``links`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: neighbours hang on a node's
    smallest neighbour, then on that one's. Each step is a grouped minimum,
    combined before the shuffle, and a join, so a node with very many links
    is no group of its own. Steps are stored in the shared folder; each reads
    ``links`` anew, so pass a stored table. Repeated links do no harm.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component")), "labels")
    while True:
        reached = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("reached"))
        nearer = labels.join(reached, F.col("node") == F.col("a"), "left").select("node", "component", F.least("component", "reached").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        step = stored(nearer.join(jump, "next", "left").select("node", F.least("next", "beyond").alias("component"), (F.least("next", "beyond") < F.col("component")).alias("moved")), "labels")
        labels = step.select("node", "component")
        if step.where("moved").isEmpty():
            return labels


def _with_both(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` with ``columns`` of both their sets, named a_... and b_..."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("content").alias(side), *[F.col(name).alias(f"{side}_{name}") for name in columns]), side)
    return pairs


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose whole shingle sets are similar enough.

    The short parities rule out most others first, so few whole sets move.
    Further columns of ``pairs`` stay.
    """
    sketched = _with_both(pairs, sets.hint("merge"), "size", "parities")
    likely = stored(sketched.where(_maybe_similar("a_parities", "b_parities", F.col("a_size") + F.col("b_size"))).select(pairs.columns), "likely")
    whole = sets.join(likely.select(F.explode(F.array("a", "b")).alias("content")).distinct(), "content", "left_semi")
    return _with_both(likely, whole, "shingles").where(_similar("a_shingles", "b_shingles")).select(pairs.columns)


def _joined(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` after joining those that ``links`` (a, b) connect; the smallest node still names each."""
    wider = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("wider"))
    return stored(classes.join(wider, "component", "left").select("node", F.coalesce("wider", "component").alias("component")), "classes")


def _between_classes(links: DataFrame) -> DataFrame:
    return links.select(F.col("a_class").alias("a"), F.col("b_class").alias("b"))


def _distinct_pairs(pairs: DataFrame, one: Column, other: Column) -> DataFrame:
    """(a, b, a_class, b_class) for each two (content, class) that stand in a row, once."""
    pairs = pairs.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()
    return pairs.select(F.col("a.content").alias("a"), F.col("b.content").alias("b"), F.col("a.class").alias("a_class"), F.col("b.class").alias("b_class"))


def _with_references(crowded: DataFrame) -> DataFrame:
    """(content, ref): each member of the buckets (band, content, members) with the reference of each of its buckets, once.

    The reference is the member that meets most others in all its buckets
    together. Among variants of one text that is the plainest, which the others
    differ least from, and mostly the same one in all their buckets.
    """
    met = crowded.groupBy("content").agg(F.sum("members").alias("met"))
    placed = stored(crowded.select("band", "content").join(met, "content"), "placed")
    most = placed.groupBy("band").agg(F.max(F.struct("met", "content")).alias("most"))
    return placed.join(most, "band").select("content", F.col("most.content").alias("ref")).distinct()


def _differing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle that only one of a text and its reference has; ``apart`` is how many there are."""
    names = ["ref", "ref_size", "content", "class", "size"]
    for batch in batches:
        held: list[np.ndarray] = []
        for i, (own, ref) in enumerate(zip(batch.column("shingles"), batch.column("ref_shingles"))):
            held.append(np.setxor1d(np.frombuffer(own.as_py(), np.int32), np.frombuffer(ref.as_py(), np.int32)))
            if i + 1 == batch.num_rows or sum(map(len, held)) >= 1 << 18:
                apart = np.array([len(h) for h in held], np.int32)
                rows = np.repeat(np.arange(i + 1 - len(held), i + 1), apart)
                columns = batch.select(names).take(pa.array(rows)).columns
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.repeat(apart, apart)), pa.array(np.concatenate(held))], [*names, "apart", "shingle"])
                held = []


def _differences(members: DataFrame, sets: DataFrame) -> DataFrame:
    """(ref, ref_size, content, class, size, apart, order): the differences of each text from its reference.

    ``order`` has those that texts of several classes share, as (times, top,
    shingle), the rarest first; ``top`` is the class that has it most often.
    """
    several = members.groupBy("ref").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least <> most")
    refs = sets.select(F.col("content").alias("ref"), F.col("size").alias("ref_size"), F.col("shingles").alias("ref_shingles"))
    whole = members.join(several.select("ref"), "ref").join(sets.select("content", "size", "shingles"), "content").join(refs, "ref")
    held = stored(whole.mapInArrow(_differing, "ref long, ref_size int, content long, class long, size int, apart int, shingle int"), "differences")
    by_class = held.groupBy("ref", "shingle", "class").agg(F.count("*").alias("n"))
    times = by_class.groupBy("ref", "shingle").agg(F.sum("n").alias("times"), F.max(F.struct("n", "class")).alias("top")).where("times > top.n")
    shared = held.join(times.select("ref", "shingle", "times", F.col("top.class").alias("top")), ["ref", "shingle"])
    return shared.groupBy("ref", "ref_size", "content", "class", "size", "apart").agg(F.sort_array(F.collect_list(F.struct("times", "top", "shingle"))).alias("order"))


def _across_references(differences: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts of different classes around a reference that may be similar, and their classes.

    What two texts x and y differ in is what their differences from the
    reference differ in. With the surplus v = apart - ``APART`` * size, x and y
    are similar exactly if they share (v(x) + v(y)) / 2 differences or more.
    Where that is 0 or less, both are similar to the reference, and so in one
    class. Else the first differences of both, the rarest first, have one in
    common. How many are needed depends on both surpluses, so the text of the
    smaller one stands under the level of its surplus, and the other asks each
    level with as many as that needs. A reference's own shingles, which all
    others lack, are the commonest differences and hardly ever come into play.
    """
    surplus, step = F.col("apart") - APART * F.col("size"), F.greatest(APART * F.col("ref_size") / 2, F.lit(1.0))
    placed = differences.select("ref", "content", "class", "size", "apart", surplus.alias("surplus"), step.alias("step"), F.size("order").alias("shared"), F.posexplode("order").alias("nth", "entry"))
    # differences that a single class has come first, but link nothing
    placed = placed.withColumn("place", F.col("apart") - F.col("shared") + F.col("nth")).withColumn("level", F.floor(F.col("surplus") / F.col("step")))
    key, slack = ["ref", "shingle", "level"], 1e-6
    # a pair's first common difference leaves enough after it in both
    member = F.struct("content", "class", (F.col("shared") - F.col("nth")).alias("onward"))
    held = placed.where(F.col("place") <= APART * F.col("size") + slack).select("ref", "entry.shingle", "level", member.alias("y"), F.col("surplus").alias("less"), F.col("class") == F.col("entry.top"))
    held = held.toDF(*key, "y", "less", "y_top")
    lowest = F.floor((F.col("surplus") - 2 * APART / SIMILARITY * F.col("size") - slack) / F.col("step"))
    highest = F.least("level", F.floor((2 * (F.col("apart") - F.col("place")) - F.col("surplus") + slack) / F.col("step")))
    levels = F.when(lowest <= highest, F.sequence(lowest, highest))
    asking = placed.select("ref", "entry.shingle", F.explode(levels), member, "surplus", F.col("class") == F.col("entry.top")).toDF(*key, "x", "more", "x_top")
    # pairs within the class that has a shingle most often are never gone through
    pairs = asking.where("not x_top").join(held, key).unionByName(asking.where("x_top").join(held.where("not y_top"), key))
    enough = F.least("x.onward", "y.onward") >= (F.col("more") + F.col("less")) / 2 - slack
    pairs = pairs.where("x.class <> y.class and more >= less").where(enough)
    return _distinct_pairs(pairs, F.struct("x.content", "x.class"), F.struct("y.content", "y.class"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its class of near duplicates.

    Two texts are linked when the Jaccard similarity of their sets of
    five-word shingles is at least 0.8; classes are the connected components.
    A text of one to four words is a single shingle. Texts without words (null
    and empty ones too) are each a class of their own. Returns ``id_col``,
    ``text_key``, ``class_id`` (the smallest id in the class), ``class_size``
    and ``kept`` (one row of each class, that with the smallest id; null ids
    come last). Other columns of ``docs`` are not read.

    Each text is compared, exactly and on whole shingle sets, with the reference
    of each of its band buckets. What is still apart there is compared by its
    differences from that reference, so any two similar texts that share a
    bucket end up in one class.
    """
    narrow = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_key"), text_or_empty(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    sketched = stored(
        narrow.mapInArrow(_sketches, f"id {kind}, text_key long, content long, bands array<long>, size int, parities binary, shingles binary").withColumn("row", F.monotonically_increasing_id()), "sketches"
    )
    # texts with the same shingles are one node from here on
    bands = sketched.where("content is not null").groupBy("content").agg(F.first("bands").alias("bands")).select("content", F.explode_outer("bands").alias("band"))
    several = bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(_with_references(stored(bands.join(several, "band"), "crowded")), "references")
    nodes = members.select("content").distinct()
    sets = stored(sketched.select("content", "size", "parities", "shingles").join(nodes.hint("merge"), "content", "left_semi").dropDuplicates(["content"]), "sets")
    links = stored(_verified(members.where("content <> ref").select(F.col("content").alias("a"), F.col("ref").alias("b")), sets.hint("merge")), "verified")
    classes = _joined(nodes.select(F.col("content").alias("node"), F.col("content").alias("component")), links)
    members = members.join(classes.select(F.col("node").alias("content"), F.col("component").alias("class")), "content")
    differences = stored(_differences(members, sets), "ordered")
    classes = _joined(classes, _between_classes(stored(_verified(_across_references(differences), sets), "verified")))
    nodes = sketched.join(classes, F.col("content") == F.col("node"), "left").select("id", "text_key", "row", F.coalesce("component", "content").alias("content"))
    # a row without words has no node and stands alone under its row number
    group = ["group", "wordless"]
    nodes = nodes.select("id", "text_key", "row", F.coalesce("content", "row").alias("group"), F.col("content").isNull().alias("wordless"), (F.col("row") % PARTS).alias("part"))
    parts = nodes.groupBy(*group, "part").agg(F.count("*").alias("rows"), F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    groups = parts.groupBy(*group).agg(F.sum("rows").alias("class_size"), F.min("first").alias("first"), F.collect_list("part").alias("parts"))
    return nodes.join(groups.withColumn("part", F.explode("parts")), [*group, "part"]).select(
        F.col("id").alias(id_col), "text_key", F.col("first.id").alias("class_id"), "class_size", (F.col("row") == F.col("first.row")).alias("kept")
    )
