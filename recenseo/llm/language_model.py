"""Scores texts with a hashed maximum-entropy language model.

A token's probability is that of its class times that of the token within the
class. Classes are predicted from hashed n-gram and skip features of the tokens
before, by a log-linear model that tasks train by gradient steps on their own
texts; their weights are averaged. Within a class one feature is active, the
class with the token before, so the best weights follow from counts. Words too
rare for a class of their own share one, in which their counts decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recenseo.llm.shingles import hashed_runs, in_chunks, mix
from recenseo.llm.tables import text_key, text_or_empty
from recenseo.sources.workspace import stored

#: Classes of frequent words, and words in each; one more class has all other words.
CLASSES, MEMBERS = 32, 64
#: Rows of weights that context features are hashed to, and rows of counts for a class with the token before.
FEATURE_ROWS, MEMBER_ROWS = 1 << 12, 1 << 14
#: Frequent words whose counts every task has; the counts of all others are joined.
SHARED_WORDS = 1 << 17
#: Passes over separate parts of the texts, training tokens of a task about, tokens of a gradient step.
ROUNDS, TASK_TOKENS, STEP = 2, 1 << 21, 1 << 13
RATE, PRIOR = 0.1, 20.0
PIECES = 256

_LOWER = bytes(i + 32 if 65 <= i < 91 else i for i in range(256))
_IN_WORD = np.ones(256, np.int8)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = 0
END = np.uint64(1)


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each token, the number of its text): runs without ASCII white space, A to Z lower-cased, then ``END``."""
    hashes, text = hashed_runs([t.encode("utf-8", "replace").translate(_LOWER) for t in texts], _IN_WORD)
    ends = np.searchsorted(text, np.arange(1, len(texts) + 1))
    return np.insert(hashes, ends, END), np.insert(text, ends, np.arange(len(texts)))


def context_features(hashes: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
    """Hashes of three features of each token's context: the token before, the one before that, and both in order."""
    before = []
    for step in (1, 2):
        earlier = np.zeros(len(hashes), np.uint64)
        earlier[step:] = np.where(text[step:] == text[:-step], hashes[:-step], 0)
        before.append(earlier)
    first, second = before
    return [mix(first * np.uint64(3)), mix(second * np.uint64(5) + np.uint64(7)), mix(first * np.uint64(31) + second)]


@dataclass
class LanguageModel:
    """Counts and weights; all but ``counts``, the table of all training tokens, have a fixed size at most.

    ``words`` has the shared words' hashes in order, ``ranks`` and ``times``
    their places by frequency and their counts.
    """

    counts: DataFrame | None
    words: np.ndarray
    ranks: np.ndarray
    times: np.ndarray
    total: int
    distinct: int
    weights: np.ndarray = field(default_factory=lambda: np.zeros((FEATURE_ROWS, CLASSES + 1), np.float32))
    seen: np.ndarray = field(default_factory=lambda: np.zeros(FEATURE_ROWS))
    members: np.ndarray = field(default_factory=lambda: np.zeros((MEMBER_ROWS, MEMBERS), np.float32))

    def __post_init__(self) -> None:
        top = np.zeros(CLASSES * MEMBERS)
        inner = self.ranks < len(top)
        top[self.ranks[inner]] = self.times[inner]
        mass = top.reshape(CLASSES, MEMBERS)
        self.rare, self.rare_words = self.total - int(top.sum()), self.distinct - int(inner.sum())
        self.class_bias = np.log(np.append(mass.sum(axis=1), self.rare + 0.5) + 1e-6).astype(np.float32)
        self.class_bias -= self.class_bias.max()
        self.member_share = ((mass + 1e-6) / (mass + 1e-6).sum(axis=1, keepdims=True)).ravel()

    def __getstate__(self) -> dict:
        return self.__dict__ | {"counts": None}

    def placed(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank, count) of each token; tokens that aren't shared have the count -1."""
        if not len(self.words):
            return np.full(len(hashes), CLASSES * MEMBERS), np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        shared = self.words[at] == hashes
        return np.where(shared, self.ranks[at], CLASSES * MEMBERS), np.where(shared, self.times[at], -1)

    def class_odds(self, rows: list[np.ndarray]) -> np.ndarray:
        """Probabilities of the classes for each token."""
        odds = self.weights[rows[0]] + self.class_bias
        for row in rows[1:]:
            odds += self.weights[row]
        np.exp(odds, out=odds)
        odds /= odds.sum(axis=1)[:, None]
        return odds

    def steps(self, texts: list[str]) -> Iterator[tuple[slice, list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]]:
        """Slices of the tokens of ``texts`` with: feature rows, classes, tokens in a class of frequent words, their cells in ``members``."""
        hashes, text = tokens(texts)
        ranks, _ = self.placed(hashes)
        features = context_features(hashes, text)
        for start in range(0, len(hashes), STEP):
            part = slice(start, start + STEP)
            rows = [(f[part] >> np.uint64(20) & np.uint64(FEATURE_ROWS - 1)).astype(np.int16) for f in features]
            of_class = np.minimum(ranks[part] // MEMBERS, CLASSES)
            frequent = np.flatnonzero(of_class < CLASSES)
            row = (features[0][part] >> np.uint64(40)) + of_class.astype(np.uint64) * np.uint64(0x9E3779B1) & np.uint64(MEMBER_ROWS - 1)
            yield part, rows, of_class, frequent, row[frequent].astype(np.int64) * MEMBERS + ranks[part][frequent] % MEMBERS

    def learn(self, texts: list[str], spread: np.ndarray) -> np.ndarray:
        """Gradient steps on the class weights, slower where ``spread`` has large squares so far; returns the cells of frequent words."""
        cells = [np.zeros(0, np.int64)]
        for _, rows, of_class, _, cell in self.steps(texts):
            error = self.class_odds(rows)
            error[np.arange(len(error)), of_class] -= 1
            for row in rows:
                order = np.argsort(row, kind="stable")
                starts = np.flatnonzero(np.diff(row[order], prepend=-1))
                gradient, own = np.add.reduceat(error[order], starts), row[order][starts]
                spread[own] += (gradient * gradient).mean(axis=1)
                self.weights[own] -= RATE * gradient / np.sqrt(spread[own])[:, None]
                self.seen[own] += np.diff(starts, append=len(row))
            cells.append(cell)
        return np.concatenate(cells)

    def member_odds(self, cells: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Probability of each frequent word within its class."""
        if not hasattr(self, "row_totals"):
            self.row_totals = self.members.sum(axis=1)
        return (self.members.ravel()[cells] + PRIOR * self.member_share[ranks]) / (self.row_totals[cells // MEMBERS] + PRIOR)

    def rare_log(self, count: np.ndarray | Column) -> np.ndarray | Column:
        """log10 of the share that a word with this count has in the class of rare words; one unseen word counts half."""
        log10 = F.log10 if isinstance(count, Column) else np.log10
        return log10((count + 0.5) / (self.rare + 0.5 * (self.rare_words + 1)))

    def base_log(self, count: np.ndarray | Column) -> np.ndarray | Column:
        """log10 of a token's share in all training tokens."""
        log10 = F.log10 if isinstance(count, Column) else np.log10
        return log10((count + 0.5) / (self.total + 0.5 * (self.distinct + 1)))


def _counted_tokens(docs: DataFrame, text_col: str) -> DataFrame:
    """(``word``, ``n``) for all tokens; tasks add up blocks of texts before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for texts in in_chunks(batch.column("text").to_pylist()):
                held.append(tokens(texts)[0])
                if sum(map(len, held)) >= TASK_TOKENS:
                    yield added(held)
                    held = []
        if held:
            yield added(held)

    def added(held: list[np.ndarray]) -> pa.RecordBatch:
        words, times = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "n"])

    return docs.select(text_or_empty(text_col).alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame) -> DataFrame:
    """The words from a count on that at most ``SHARED_WORDS`` reach."""
    level = F.floor(F.log2("n") * 8)
    reached, least = 0, 1 << 10
    for row in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect(), reverse=True):  # some 500 levels at most
        reached += row.words
        if reached > SHARED_WORDS:
            break
        least = row.level
    return counts.where(level >= least)


def _trained(docs: DataFrame, model: LanguageModel, text_col: str, tasks: int) -> None:
    """One pass of gradient steps: each task goes on from ``model`` on its own texts, and their weights are averaged.

    A task's weights count as much as it has seen their features. What each
    task returns has a fixed size, as has what reaches the driver.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    sizes = [model.weights.size, model.seen.size, model.members.size]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value
        own = LanguageModel(None, start.words, start.ranks, start.times, start.total, start.distinct, start.weights.copy())
        spread, cells = np.full(FEATURE_ROWS, 1e-3, np.float32), np.zeros(sizes[2])
        for batch in batches:
            for texts in in_chunks(batch.column("text").to_pylist(), 1 << 20, 1 << 12):
                np.add.at(cells, own.learn(texts, spread), 1)
        whole = np.concatenate([(own.weights * own.seen[:, None]).ravel(), own.seen, cells]).astype(np.float32)
        yield from _as_pieces(np.array_split(whole, PIECES))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, part in zip(batch.column("piece").to_pylist(), batch.column("sums")):
                totals[piece] = totals.get(piece, 0) + np.frombuffer(part.as_py(), np.float32)
        yield from _as_pieces(totals)

    def _as_pieces(parts: list[np.ndarray] | dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        named = parts.items() if isinstance(parts, dict) else enumerate(parts)
        for piece, part in named:
            yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([part.astype(np.float32).tobytes()], pa.binary())], ["piece", "sums"])

    schema = "piece int, sums binary"
    rows = docs.select(text_or_empty(text_col).alias("text")).coalesce(tasks).mapInArrow(learn, schema).repartition(64, "piece").mapInArrow(add, schema).collect()
    if rows:
        whole = np.concatenate([np.frombuffer(bytes(r.sums), np.float32) for r in sorted(rows, key=lambda r: r.piece)])
        weights, seen, members = np.split(whole, np.cumsum(sizes)[:-1])
        met = seen > 0
        model.weights[met] = weights.reshape(model.weights.shape)[met] / seen[met, None]
        model.members += members.reshape(model.members.shape)


def fit_language_model(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Counts all tokens of ``docs`` and trains on all of them, each once.

    Null texts count as empty; an empty text is one end. Without documents,
    every token is unknown to the model.
    """
    counts = stored(_counted_tokens(docs, text_col), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = _most_frequent(counts).toPandas().sort_values(["n", "word"], ascending=[False, True])
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    model = LanguageModel(counts, words[order], order, top["n"].to_numpy(np.int64)[order], int(total), int(distinct))
    for part in range(ROUNDS):
        own = docs.where(F.pmod(F.xxhash64(text_or_empty(text_col)), F.lit(ROUNDS)) == part)
        _trained(own, model, text_col, max(1, model.total // ROUNDS // TASK_TOKENS))
    return model


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of each whole text, by the model and by token counts alone.

    Returns ``id_col``, ``text_key``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens met in training), ``base_score`` (by counts) and
    ``score`` (by the model). Null texts count as empty; repeated rows are
    scored each; an empty table gives an empty result. Tokens that aren't among
    the shared words meet their counts in a join; each is too rare to be a hot key.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # SHARED_WORDS counts and weights of a fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            parts = [_scored(own, texts) for texts in in_chunks(batch.column("text").to_pylist())]
            sums = [pa.array(np.concatenate(column)) for column in list(zip(*parts))[:4]]
            sizes = np.concatenate([p[4] for p in parts])
            words = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(np.concatenate([p[5] for p in parts]).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), *sums, words], ["id", "text_key", "n_tokens", "n_known", "base", "own", "others"])

    kind = docs.schema[id_col].dataType.simpleString()
    narrow = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_key"), text_or_empty(text_col).alias("text"))
    scored = narrow.mapInArrow(score, f"id {kind}, text_key long, n_tokens long, n_known long, base double, own double, others array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    count = F.coalesce("n", F.lit(0))
    others = scored.select("row", F.explode("others").alias("word")).join(model.counts, "word", "left")
    others = others.groupBy("row").agg(F.count_if(count > 0).alias("known"), F.sum(model.base_log(count)).alias("more_base"), F.sum(model.rare_log(count)).alias("more_own"))
    zero = F.lit(0)
    return scored.join(others, "row", "left").select(
        F.col("id").alias(id_col), "text_key", "n_tokens", (F.col("n_known") + F.coalesce("known", zero)).alias("n_known"),
        (F.col("base") + F.coalesce("more_base", zero)).alias("base_score"), (F.col("own") + F.coalesce("more_own", zero)).alias("score"),
    )


def _scored(model: LanguageModel, texts: list[str]) -> tuple[np.ndarray, ...]:
    """For each text: tokens, known ones, both scores as far as shared counts tell; how many other tokens, and those."""
    hashes, text = tokens(texts)
    ranks, times = model.placed(hashes)
    own = np.empty(len(hashes))
    for part, rows, of_class, frequent, cells in model.steps(texts):
        odds = model.class_odds(rows)[np.arange(len(of_class)), of_class].astype(np.float64)
        odds[frequent] *= model.member_odds(cells, ranks[part][frequent])
        own[part] = np.log10(odds)
    shared = times >= 0
    rare = shared & (ranks >= CLASSES * MEMBERS)
    own[rare] += model.rare_log(times[rare])
    base = np.where(shared, model.base_log(np.maximum(times, 0)), 0)
    add = lambda values: np.bincount(text, values, len(texts))
    return np.bincount(text, minlength=len(texts)), add(shared).astype(np.int64), add(base), add(own), add(~shared).astype(np.int64), hashes[~shared]
