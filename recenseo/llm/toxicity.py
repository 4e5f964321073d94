"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first: look-alike letters of other scripts and digits that
stand for letters become plain letters. Lexicon terms are words and beginnings
of words, weighted by how much more often labelled toxic documents have them.
Exception phrases around a term are matched as one longer entry that weighs
nothing. The sum of weights, relative to the length of the text, is calibrated
to a probability.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, log1p

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenseo.llm.tables import text_key, text_or_empty
from recenseo.sources.workspace import stored

MAX_TERMS, MAX_EXCEPTIONS = 20_000, 5_000
#: Log odds from which a term counts, and from which it also counts as strong.
WEAK, STRONG = 1.0, 2.2

#: Letters of other scripts that look like Latin ones.
HOMOGLYPHS = {"а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "н": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l", "м": "m", "о": "o", "р": "p",
              "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "ı": "i"}
#: Digits and signs that stand for letters.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b"}
SIGNS = {"@": "a", "$": "s", "!": "i"}
#: Invisible characters that split words.
_HIDDEN = dict.fromkeys(map(ord, "­​‌‍⁠﻿"))

_FOLDED = str.maketrans(HOMOGLYPHS | DIGITS) | _HIDDEN
_SIGN_IN_WORD = re.compile(r"(?<=[^\W\d_])[@$!](?=[^\W\d_])")
_WORD = re.compile(r"[^\W_]+")


def folded_words(text: str) -> list[str]:
    """Lower-case words after folding."""
    text = text.lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    text = _SIGN_IN_WORD.sub(lambda m: SIGNS[m[0]], text)
    return _WORD.findall(text.translate(_FOLDED))


def terms(words: list[str]) -> set[str]:
    """Candidate terms of a text as automaton entries: `` word`` with a line end for whole words, without for beginnings."""
    distinct = set(words)
    return {f" {w}\n" for w in distinct} | {f" {w[:k]}" for w in distinct for k in range(4, min(len(w), 9))}


@dataclass
class ToxicityModel:
    """``weights`` by entry (0: exception), and a logistic curve over the densities of all and of strong matches."""

    weights: dict[str, float]
    curve: np.ndarray = field(default_factory=lambda: np.zeros(3))
    automaton: ahocorasick.Automaton | None = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"automaton": None}

    def features(self, text: str) -> list[float]:
        """Weights of the leftmost longest matches, all and strong ones, relative to the number of words.

        20 words are added to the length so that a short text doesn't leap.
        """
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for entry, weight in (self.weights or {"\0": 0.0}).items():
                self.automaton.add_word(entry, weight)
            self.automaton.make_automaton()
        words = folded_words(text)
        found = [weight for _, weight in self.automaton.iter_long(" " + "\n ".join(words) + "\n")]
        return [log1p(100 * sum(part) / (len(words) + 20)) for part in (found, (w for w in found if w > STRONG))]

    def score(self, text: str) -> float:
        """Probability that a text is toxic."""
        weak, strong = self.features(text)
        return 1 / (1 + exp(-min(30.0, max(-30.0, float(self.curve @ (weak, strong, 1.0))))))


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of the columns of ``x`` and an offset, by Newton steps with a small ridge."""
    design = np.column_stack([x, np.ones(len(x))])
    theta, ridge = np.zeros(design.shape[1]), 0.05
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(len(theta))
        theta = theta + np.linalg.solve(hessian, design.T @ (y - p) - ridge * theta)
    return theta


def _counted(sample: DataFrame, entries) -> DataFrame:
    """How many toxic and clean documents have each of the entries that ``entries`` finds in a document's words."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                found = list(entries(folded_words(text.as_py())))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([label] * len(found), pa.int32())], ["entry", "label"])

    rows = sample.select("text", "label").mapInArrow(find, "entry string, label int")
    return rows.groupBy("entry").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learns lexicon, exceptions and calibration from a bounded sample (see ``training.labelled_sample``).

    A term's weight is the lower end of the log odds between toxic and clean
    documents. The curve is fitted on the calibration third, whose documents
    had no part in the lexicon. An empty sample gives every text the score 0.5.
    """
    sample = stored(sample, "toxicity-sample")
    learn = sample.where("not check")
    totals = {r.label: r.n for r in learn.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    a, b = F.col("toxic") + 0.5, F.col("clean") + 0.5
    weight = F.log(a / (toxic + 1)) - F.log(b / (clean + 1)) - F.sqrt(1 / a + 1 / b)
    counted = _counted(learn, terms).where("toxic >= 2").withColumn("weight", weight).where(F.col("weight") > WEAK)
    lexicon = {r.entry: r.weight for r in counted.orderBy(F.desc("weight"), "entry").limit(MAX_TERMS).collect()}

    whole = {entry.strip() for entry in lexicon if entry.endswith("\n")}

    def phrases(words: list[str]) -> set[str]:
        return {f" {v}\n {w}\n" for v, w in zip(words, words[1:]) if v in whole or w in whole}

    innocent = _counted(learn, phrases).where((F.col("clean") >= 3) & (F.col("clean") * (toxic + 1) > F.col("toxic") * (clean + 1)))
    exceptions = {r.entry: 0.0 for r in innocent.orderBy(F.desc("clean"), "entry").limit(MAX_EXCEPTIONS).collect()}

    model = ToxicityModel(lexicon | exceptions)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([model.features(text.as_py()) for text in batch.column("text")], pa.list_(pa.float64()))], ["label", "x"])

    rows = sample.where("check").select("text", "label").mapInArrow(features, "label int, x array<double>").collect()
    return ToxicityModel(model.weights, _fit_logistic(np.array([r.x for r in rows]).reshape(-1, 2), np.array([r.label for r in rows], float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``text_key`` and ``score`` (0 to 1, higher is more toxic) of the whole text.

    Null and empty texts get the score of a text without matches. Nothing but
    the text is read, and there is no shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most MAX_TERMS + MAX_EXCEPTIONS entries

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(text.as_py()) for text in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), scores], ["id", "text_key", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    narrow = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_key"), text_or_empty(text_col).alias("text"))
    return narrow.mapInArrow(score, f"id {kind}, text_key long, score double").withColumnRenamed("id", id_col)
