"""Quality scores from random-indexing word vectors and a small neural network.

Every token has a fixed sparse random index vector. A token's word vector is
that vector plus the direction of the sum of its neighbours' index vectors over
all documents, labelled or not. A document is the mean of its tokens' vectors, and a network
of two layers in numpy turns it into a probability, calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenseo.llm.shingles import in_chunks, mix, token_hashes
from recenseo.llm.tables import text_key, text_or_empty
from recenseo.sources.workspace import stored

BUCKETS, DIMENSIONS, WINDOW, HIDDEN = 1 << 14, 64, 2, 32
#: Stands before a token that repeats the one before.
REPEATED = 0
#: Pieces that a task's context sums are cut into, so that many tasks add up all tasks' sums.
PIECES = 1024


def index_vectors() -> np.ndarray:
    """A row with eight entries of 1 or -1 for each token bucket, the same on every machine."""
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    for i in range(8):
        random = mix(np.arange(BUCKETS, dtype=np.uint64) * np.uint64(8) + np.uint64(i + 1))
        vectors[np.arange(BUCKETS), (random % np.uint64(DIMENSIONS)).astype(int)] = np.where(random >> np.uint64(63), 1.0, -1.0)
    return vectors


def token_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of each token of all texts, the number of its text); repeats are replaced by ``REPEATED``."""
    hashes, text = token_hashes(texts)
    buckets = (hashes % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
    again = np.zeros(len(buckets), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    buckets[again] = REPEATED
    return buckets, text


def context_sums(texts: list[str], vectors: np.ndarray) -> np.ndarray:
    """For each bucket, the sum of the index vectors of its neighbours."""
    buckets, text = token_buckets(texts)
    pairs = np.zeros(0, np.int64)
    for step in range(1, WINDOW + 1):
        near = np.flatnonzero(text[step:] == text[:-step])
        left, right = buckets[near], buckets[near + step]
        pairs = np.concatenate([pairs, left * BUCKETS + right, right * BUCKETS + left])
    pairs, times = np.unique(pairs, return_counts=True)
    token, neighbour = pairs // BUCKETS, pairs % BUCKETS
    sums = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    if len(token):
        starts = np.flatnonzero(np.diff(token, prepend=-1))
        sums[token[starts]] = np.add.reduceat(vectors[neighbour] * times[:, None].astype(np.float32), starts)
    return sums


def pooled(texts: list[str], vectors: np.ndarray) -> np.ndarray:
    """A row for each text: the mean of its tokens' vectors, and the logarithm of their number."""
    buckets, text = token_buckets(texts)
    rows = np.zeros((len(texts), DIMENSIONS + 1), np.float32)
    counts = np.bincount(text, minlength=len(texts))
    some = np.flatnonzero(counts)
    if len(some):
        rows[some, :-1] = np.add.reduceat(vectors[buckets], (np.cumsum(counts) - counts)[some]) / counts[some, None]
    rows[:, -1] = np.log1p(counts) / 5
    return rows


@dataclass
class QualityModel:
    """Word vectors and the network's weights; its size is fixed."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, rows: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        return np.tanh((rows - self.mean) / self.spread @ first + first_bias) @ second + second_bias

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of good quality for each text."""
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled(texts, self.vectors)) / self.temperature, -30, 30)))


def _train(rows: np.ndarray, labels: np.ndarray, epochs: int = 60) -> list[np.ndarray]:
    """Adam on the logistic loss, in small batches in a fixed order."""
    random = np.random.default_rng(0)
    weights = [random.normal(0, rows.shape[1] ** -0.5, (rows.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        rate = 0.01 * (1 - epoch / epochs)
        for batch in np.array_split(random.permutation(len(rows)), max(1, len(rows) // 64)):
            hidden = np.tanh(rows[batch] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30))) - labels[batch]) / max(1, len(batch))
            back = error[:, None] * weights[2] * (1 - hidden**2)
            gradients = [rows[batch].T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ error + 1e-4 * weights[2], error.sum()]
            step += 1
            for i, gradient in enumerate(gradients):
                first[i] = 0.9 * first[i] + 0.1 * gradient
                second[i] = 0.999 * second[i] + 0.001 * gradient**2
                weights[i] = weights[i] - rate * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return weights


def corpus_contexts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """``context_sums`` over all texts of ``docs``.

    Each task adds up its own texts, then each piece of the matrix is added up
    over all tasks. The driver gets one matrix. Sums are whole numbers, so
    their order doesn't matter.
    """
    index = index_vectors()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(index.shape)
        for batch in batches:
            for texts in in_chunks(batch.column("text").to_pylist()):
                total += context_sums(texts, index)
        pieces = total.reshape(PIECES, -1)
        some = np.flatnonzero(pieces.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array([pieces[i].tobytes() for i in some], pa.binary())], ["piece", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, part in zip(batch.column("piece").to_pylist(), batch.column("sums")):
                totals[piece] = totals.get(piece, 0) + np.frombuffer(part.as_py())
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["piece", "sums"])

    schema = "piece int, sums binary"
    parts = docs.select(text_or_empty(text_col).alias("text")).mapInArrow(sums, schema).repartition(64, "piece").mapInArrow(added, schema)
    context = np.zeros((PIECES, index.size // PIECES))
    for row in parts.collect():
        context[row.piece] += np.frombuffer(bytes(row.sums))
    return context.reshape(index.shape).astype(np.float32)


def fit_quality(sample: DataFrame, docs: DataFrame | None = None) -> QualityModel:
    """Fits network and temperature on a bounded sample (see ``training.labelled_sample``), word vectors on all ``docs``.

    Without ``docs``, word vectors come from the sample's texts. Texts stay in
    the tasks. The driver gets one matrix of fixed size, and one pooled vector
    for each sampled document.
    """
    sample = stored(sample, "quality-sample")
    index, context = index_vectors(), corpus_contexts(sample if docs is None else docs)
    vectors = index / np.sqrt(8, dtype=np.float32) + context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-6)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.concatenate([np.zeros((0, DIMENSIONS + 1), np.float32), *(pooled(t, vectors) for t in in_chunks(batch.column("text").to_pylist()))])
            yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("check"), pa.array([r.tobytes() for r in rows], pa.binary())], ["label", "check", "row"])

    got = sample.mapInArrow(features, "label int, check boolean, row binary").toPandas()
    rows = np.frombuffer(b"".join(map(bytes, got["row"])), np.float32).reshape(-1, DIMENSIONS + 1).astype(np.float64)
    labels, check = got["label"].to_numpy(float), got["check"].to_numpy(bool)
    learn = rows[~check]
    mean, spread = (learn.mean(0), learn.std(0) + 1e-3) if len(learn) else (np.zeros(rows.shape[1]), np.ones(rows.shape[1]))
    model = QualityModel(vectors, mean, spread, _train((learn - mean) / spread, labels[~check]))
    if check.any():
        logits = model.logits(rows[check])
        temperatures = np.geomspace(0.5, 20, 60)
        model.temperature = float(min(temperatures, key=lambda t: np.mean(np.logaddexp(0, logits / t) - labels[check] * logits / t)))
    return model


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``text_key`` and ``score`` (0 to 1, higher is better) of the whole text.

    Null and empty texts are scored as documents without tokens. Nothing but
    the text is read, and there is no shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # some 4 MB, whatever the corpus

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(texts) for texts in in_chunks(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), pa.array(np.concatenate([[], *scores]), pa.float64())], ["id", "text_key", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    narrow = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_key"), text_or_empty(text_col).alias("text"))
    return narrow.mapInArrow(score, f"id {kind}, text_key long, score double").withColumnRenamed("id", id_col)
