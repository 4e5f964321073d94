"""Language model scores, vector codes and spelling variants against brute force, on made-up rows with odd ones among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from recenseo.llm import spelling
from recenseo.llm.language_model import fit_language_model, score_texts, tokens
from recenseo.llm.spelling import frequent_words, letter_runs, spelling_variants
from recenseo.llm.vector_codes import PARTS, compress_vectors, restored_vectors

TEXTS = [(i, " ".join(random.Random(i).choice(["the", "Of", "stone", "été", "a,b", f"w{i}"]) for _ in range(5 + i))) for i in range(60)]
TEXTS += [(60, None), (61, ""), (62, " \t\n"), (62, "the"), (62, "the"), (None, "x\x1cy the " * 3000)]


def test_scores_match_counts_and_context_helps(spark):
    docs = spark.createDataFrame([(i, t, 7, 1.5) for i, t in TEXTS], "doc_id long, text string, word long, base double").repartition(3)
    train = docs.where("doc_id < 40")
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").replace("O", "o")) + [None]
    counts = Counter(token for i, t in TEXTS if i is not None and i < 40 for token in split(t))
    total = sum(counts.values())
    model = fit_language_model(train)
    assert (model.total, model.distinct) == (total, len(counts))
    expected = []
    for i, text in TEXTS:
        found = split(text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in found)
        expected.append((i, len(found), sum(counts[t] > 0 for t in found), round(base, 4)))
    got = score_texts(docs, model).collect()
    assert sorted(((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got), key=str) == sorted(expected, key=str)
    assert all(r.score < 0 for r in got)
    assert score_texts(docs.limit(0), model).collect() == []
    nothing = score_texts(docs, fit_language_model(docs.limit(0))).collect()
    assert len(nothing) == len(TEXTS) and all(r.n_known == 0 and r.base_score == 0 for r in nothing)


def test_probabilities_of_all_tokens_add_up(spark):
    words = [f"w{i}" for i in range(30)]
    docs = spark.createDataFrame([(i, " ".join(random.Random(i).choices(words, range(1, 31), k=40))) for i in range(50)], "doc_id long, text string")
    model = fit_language_model(docs)
    # what may follow "w5 w6": any known word, the end, or a word never met
    after = [(0, "w5 w6")] + [(i + 1, f"w5 w6 {w}") for i, w in enumerate([*words, "unseen"])]
    last = {}
    for text in (t for _, t in after):
        parts = np.concatenate([model.class_odds(rows)[np.arange(len(c)), c] for _, rows, c, _, _ in model.steps([text])])
        ranks, _ = model.placed(tokens([text])[0])
        _, _, _, frequent, cells = next(model.steps([text]))
        odds = parts.astype(float)
        odds[frequent] *= model.member_odds(cells, ranks[frequent])
        last[text] = odds[2]  # the token after "w5 w6"
    assert sum(last.values()) == pytest.approx(1, abs=1e-3)


def _codes_by_hand(rows, entries=64, rounds=2):
    kept = sorted((i, [math.floor(x * 256) for x in v]) for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    whole = np.array([v for _, v in kept])
    size = whole.shape[1] // PARTS
    parts = [whole[:, p * size : (p + 1) * size] for p in range(PARTS)]
    books = [part[:entries].copy() for part in parts]
    distances = lambda p: ((parts[p][:, None] - books[p]) ** 2).sum(-1)
    for _ in range(rounds):
        for p in range(PARTS):
            nearest = distances(p).argmin(1)
            for k in set(nearest.tolist()):
                books[p][k] = parts[p][nearest == k].sum(0) // (nearest == k).sum()
    last = [distances(p) for p in range(PARTS)]
    return {i: ([int(d[n].argmin()) for d in last], int(sum(d[n].min() for d in last))) for n, (i, _) in enumerate(kept)}, np.array(books)


def test_vector_codes_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(0, 0.2, 32)], i % 3 if i % 5 else None) for i in range(300)]
    rows += [(300 + i, rows[7][1], 1) for i in range(50)]  # equal vectors
    rows += [(400, None, 1), (401, [None] * 32, 1), (402, [math.nan] * 32, 1), (403, [math.inf] + [0.0] * 31, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)
    coded, books = compress_vectors(table)
    expected, expected_books = _codes_by_hand(rows)
    got = coded.collect()
    assert {r.vec_id: (r.codes, r.error) for r in got} == expected and (books == expected_books).all()
    sums = Counter()
    for r in got:
        sums[r.label] += r.error
    assert all(r.label_error == sums[r.label] for r in got)
    near = restored_vectors(coded, books).where("vec_id = 7").first().restored
    assert sum((math.floor(a * 256) - b * 256) ** 2 for a, b in zip(rows[7][1], near)) == expected[7][1]
    assert compress_vectors(table.limit(0))[0].collect() == []


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("cell_words", [spelling.CELL_WORDS, 32])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)  # few words in a cell, so that most near words are elsewhere
    chooser = random.Random(3)
    words = {"".join(chooser.choices("abeéñ", k=chooser.randrange(4, 8))): chooser.choice([1, 2, 30, 400, 5000]) for _ in range(400)}
    words |= {"x" * 300: 3, "x" * 301: 40, "aaaaaaab": 2, "aaaaaaac": 25}
    expected = {}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: b if b and words[b] >= 10 * words[w] else None for w, b in best.items()}
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        expected[word] = (form[word], root, n, len(near[word]), words.get(form[word]))
    table = spark.createDataFrame([*words.items(), (None, 3)], "word string, n long")
    assert {r.word: tuple(r[1:]) for r in spelling_variants(table).collect()} == expected
    assert spelling_variants(table.limit(0)).collect() == []


def test_fifth_equal_letter_makes_words_near(spark):
    table = spark.createDataFrame([("heatreblerees", 300), ("hatreblerees", 300), ("heatreblrees", 7)], "word string, n long")
    got = {r.word: tuple(r[1:]) for r in spelling_variants(table).collect()}
    assert got == {"heatreblerees": (None, "heatreblerees", 300, 2, None), "hatreblerees": (None, "hatreblerees", 300, 1, None), "heatreblrees": ("heatreblerees", "heatreblerees", 7, 1, 300)}


def test_words_of_texts(spark):
    texts = [(1, "Élément element ELEMENTS, elements"), (2, None), (3, ""), (4, "elements x1elements")]
    runs = letter_runs(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.word: r.n for r in frequent_words(runs).collect()} == {"elements": 4}
