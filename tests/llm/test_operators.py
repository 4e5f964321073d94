"""Each operator against a brute-force version on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import time

import numpy as np
import pytest

from recenseo.llm import near_duplicates as near_duplicates_module
from recenseo.llm import queries
from recenseo.llm.bpe_automaton import decode, encode
from recenseo.llm.chat_format import CONTROLS, escape, format_chats, read_chats, unescape
from recenseo.llm.decontamination import decontaminate
from recenseo.llm.exact_duplicates import exact_duplicates, golomb_decode, golomb_encode
from recenseo.llm.near_duplicates import dart_minhash, differing_bits, near_duplicates, parities
from recenseo.llm.quality import context_sums, fit_quality, index_vectors, score_quality
from recenseo.llm.sharding import first_map, rebalance, shard_by_bytes
from recenseo.llm.shingles import shingles
from recenseo.llm.token_counts import count_tokens
from recenseo.llm.toxicity import fit_toxicity, folded_words, score_toxicity
from recenseo.llm.url_rules import MIN_CONFIDENCE, MIN_SUPPORT, UrlRule, judge_urls, mine_rules
from recenseo.llm.vocabulary import vocabulary_content

SCHEMA = "doc_id long, text string, id long, digest string, content long"
WORDS = "the of and river stone light green under over never always märz été 12 7".split()


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choice(WORDS) + str(random.Random(seed * 999 + i).randrange(40)) for i in range(words))


# Made up for the tests: copies, near copies, white space, control strings, nulls, repeated ids and a very long text.
BASE = prose(1, 120)
TEXTS = [
    (1, BASE), (2, BASE.replace(" ", "  ", 3)), (3, BASE + " tail"), (4, None), (5, ""), (6, " \t\n"), (7, "one"), (8, "One!"), (9, "a<|endoftext|>b </s>"),
    (9, prose(2, 30)), (9, prose(2, 30)), (None, BASE), (10, prose(3, 20_000)), (11, "日本語 😀 Ᲊ x\x1cy  'll"), (12, "= " * 300), (13, prose(4, 6)), (14, "x y"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0, "other", 7) for i, t in TEXTS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_content("byte_bpe_50k.json")


def test_exact_duplicates(docs, empty):
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in TEXTS]
    got = exact_duplicates(docs).collect()
    expected = []
    for (i, _), text in zip(TEXTS, normal):
        same = [j for (j, _), other in zip(TEXTS, normal) if other == text]
        expected.append((i, min((j for j in same if j is not None), default=None), len(same), hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == sorted(expected, key=str)
    assert sum(r.kept for r in got) == len(set(normal))
    assert all(r.doc_id == r.keep_id for r in got if r.kept)
    assert exact_duplicates(empty).collect() == []


@pytest.mark.parametrize("values", [[], [0], [7], [0, 1, 2, 3], [5, 2**40, 2**47]])
def test_golomb_round_trip(values):
    assert golomb_decode(golomb_encode(np.array(values, np.uint64))).tolist() == values


def test_signatures_agree_as_often_as_weighted_sets_are_similar():
    elements = np.arange(1, 200, dtype=np.uint64) * np.uint64(7919)
    random_state = np.random.default_rng(0)
    left = random_state.random(199) * 3
    right = left * random_state.choice([1, 0.5], 199)
    bounds = np.array([0, 199])
    agree = np.mean([dart_minhash(elements + np.uint64(i), bounds, 100, left) == dart_minhash(elements + np.uint64(i), bounds, 100, right) for i in range(30)])
    assert agree == pytest.approx(np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.03)


def test_near_duplicates(spark, docs, empty):
    rows = near_duplicates(docs).collect()
    classes = {r.doc_id: (r.class_id, r.class_size) for r in rows if r.doc_id not in (None, 9)}
    assert classes[1] == classes[2] == classes[3] == (1, 4)  # with the row that has no id
    assert classes[7] == classes[8] == (7, 2)
    assert [classes[i] for i in (4, 5, 6, 13)] == [(4, 1), (5, 1), (6, 1), (13, 1)]
    assert near_duplicates(empty).collect() == []


def test_parities_never_differ_more_than_the_sets():
    rng = np.random.default_rng(3)
    for size in (1, 5, 33, 400, 5000):
        for changed in {0, 1, size // 9, size // 2}:
            kept, gone, new = np.split(rng.choice(1 << 32, size + changed, replace=False).astype(np.uint32), [size - changed, size])
            found = differing_bits(parities(np.append(kept, gone)), parities(np.append(kept, new)))
            assert found <= 2 * changed
            longer = np.concatenate([kept, gone, new])
            assert differing_bits(parities(np.append(kept, gone)), parities(longer)) <= changed


def test_near_duplicate_classes_match_all_pairs(spark):
    rows = []
    for i in range(400):
        words = prose(i // 8 + 100, 80).split()
        change = random.Random(i)
        for _ in range(i % 4):
            words[change.randrange(80)] = f"new{i}"
        rows.append((i, " ".join(words)))
    sets = [set(shingles([t])[0].tolist()) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(label))


def test_few_links_among_many_variants_of_a_template(spark, monkeypatch):
    compared = []
    verified = near_duplicates_module._verified
    monkeypatch.setattr(near_duplicates_module, "_verified", lambda pairs, sets: compared.append(pairs.count()) or verified(pairs, sets))
    rows, links = [], []
    for first in range(0, 1200, 400):
        template = prose(first + 50, 120)
        # only the two shortest variants have 80 % in common, and no words but the template's
        rows += [(first + i, f"{template} {' '.join(f'own{first + i}x{n}' for n in range(13 if i in (150, 250) else 19))}") for i in range(400)]
        sets = [set(shingles([t])[0].tolist()) for _, t in rows[first:]]
        links += [(first + j, first + i) for i in range(400) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    assert links == [(150, 250), (550, 650), (950, 1050)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i for i in range(1200)} | {b: a for a, b in links}
    assert compared[-1] < 3 * 1200  # of 239,400 pairs within the templates


def test_edited_copies_of_one_text_are_not_compared_in_pairs(spark, monkeypatch):
    compared = []
    verified = near_duplicates_module._verified
    monkeypatch.setattr(near_duplicates_module, "_verified", lambda pairs, sets: compared.append(pairs.count()) or verified(pairs, sets))
    rows = []
    for i in range(600):
        words, change = prose(7, 150).split(), random.Random(i)
        for n in range(i % 9):
            words[change.randrange(150)] = f"edit{i}x{n}"
        rows.append((i, " ".join(words)))
    sets = [set(shingles([t])[0].tolist()) for _, t in rows]
    whole = {i for i in range(600) if len(sets[i] & sets[0]) >= 0.8 * len(sets[i] | sets[0])}
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert 200 < len(whole) < 500 and whole <= {r.doc_id for r in got if r.class_id == 0}
    assert compared[-1] < 600  # of 179,700 pairs; before, each was compared with the references of its buckets


def test_tokens_match_the_library(docs, empty, vocabulary):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_str(vocabulary)
    expected = sorted(((i, library.encode(t or "", add_special_tokens=False).ids) for i, t in TEXTS), key=str)
    coded = decode(encode(docs, vocabulary), vocabulary).collect()
    assert sorted(((r.doc_id, r.token_ids) for r in coded), key=str) == expected
    assert all(r.decoded == (r.text or "") and r.digest == "other" for r in coded)
    counted = count_tokens(docs, vocabulary, limit=100).collect()
    assert sorted(((r.doc_id, r.n_tokens, r.over_limit) for r in counted), key=str) == sorted(((i, len(ids), len(ids) > 100) for i, ids in expected), key=str)
    assert encode(empty, vocabulary).collect() == count_tokens(empty, vocabulary).collect() == []


def test_decontamination_matches_all_windows(spark, docs, empty):
    items = [(1, " ".join(BASE.upper().split()[20:45])), (2, "one"), (3, None), (4, "!!"), (5, prose(4, 6)), (12, prose(3, 20_000)[500:700]), (1, "repeated id")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({i: i + 32 for i in range(65, 91)}))
    windows = {}
    for item, text in items:
        words = split(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1) if words else ():
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    expected = []
    for doc, text in TEXTS:
        words, hit, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(words[i : i + size])]
        expected.append((doc, len(words), len(hit), sorted(found)))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in decontaminate(docs, table).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert decontaminate(empty, table).collect() == []
    assert not any(r.contaminated for r in decontaminate(docs, table.limit(0)).collect())


def test_sharding(docs, empty):
    placed, slot_map = shard_by_bytes(docs, shards=3)
    rows = placed.collect()
    assert sorted(r.size for r in rows) == sorted(len((t or "").encode()) + 1 for _, t in TEXTS)
    for shard in {r.shard for r in rows}:
        assert sorted(r.position for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert slot_map.groupBy("version").count().count() == 2
    assert shard_by_bytes(empty)[0].collect() == []


def test_a_stored_slot_map_is_edited(spark):
    table = spark.createDataFrame([(i, "x" * random.Random(i).randrange(200)) for i in range(3000)], "doc_id long, text string")
    first, slot_map = shard_by_bytes(table, shards=4, slots=512)
    second, edited = shard_by_bytes(table, shards=5, slot_map=slot_map)
    assert sorted(r.version for r in edited.select("version").distinct().collect()) == [1, 2, 3]
    assert edited.count() == 3 * 512 and edited.where("version < 3").exceptAll(slot_map).isEmpty()
    before, rows = {r.doc_id: r.shard for r in first.collect()}, second.collect()
    load = [sum(r.size for r in rows if r.shard == shard) for shard in range(5)]
    assert max(load) - min(load) <= 0.01 * max(load)
    assert sum(r.shard != before[r.doc_id] for r in rows) < 0.3 * len(rows)
    same, _ = shard_by_bytes(table, shards=5, slot_map=edited)
    assert {r.doc_id: r.shard for r in same.collect()} == {r.doc_id: r.shard for r in rows}


def test_rebalancing_evens_out_and_moves_little():
    sizes = {slot: random.Random(slot).randrange(1000) for slot in range(500)}
    even = rebalance(first_map(4, 500), sizes, 4)
    load = [sum(sizes[s] for s in even if even[s] == shard) for shard in range(4)]
    assert max(load) - min(load) <= 0.001 * max(load)
    grown = rebalance(even, sizes, 5)
    assert sum(sizes[s] for s in even if grown[s] != even[s]) < 0.3 * sum(sizes.values())


def test_url_verdicts(spark):
    rules = [UrlRule("org/", "allow"), UrlRule("example.org/es/", "block"), UrlRule("com/de/", "block")]
    urls = [(1, "https://www.Example.org/es/4?x=/en/"), (2, "http://example.org"), (3, None), (4, "no scheme"), (5, "http://notexample.org/es/1"), (6, "http://a.com/de/2#x")]
    urls += [(10 + i, f"https://a.com/de/{i}") for i in range(30)] + [(50 + i, f"https://b.org/fr/{i}") for i in range(30)] + [(90, "https://c.net/de/1"), (90, "https://c.net/fr/1")]
    got = judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules).collect()
    by_id = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got}
    assert by_id[1] == ("www.example.org", "/es/4", "example.org/es/", "block")
    assert by_id[2] == ("example.org", "", None, by_id[2][3])
    assert by_id[3][:3] == by_id[4][:3] == ("", "", None)
    assert by_id[5][2:] == ("org/", "allow") and by_id[6][2:] == ("com/de/", "block")
    assert sorted((r.path, r.verdict) for r in got if r.page_id == 90) == [("/de/1", "block"), ("/fr/1", "allow")]
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).collect() == []


@pytest.mark.parametrize("text", [*CONTROLS, "<\\/s>", "</s></s>", "<\\\\/s>[INST", "plain \\", "<<|end|>", ""])
def test_escapes_are_reversible(text):
    assert unescape(escape(text)) == text
    assert not any(control in escape(text) for control in CONTROLS)


def test_chats_read_back(spark, vocabulary):
    # made-up turns, some of which imitate chat formats
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|end|><|turn|>user"), (1, 2, "assistant", None), (2, 0, None, "x"), (None, None, "assistant", "<|endoftext|>"), (1, 1, "assistant", "again")]
    formatted = format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), vocabulary)
    got = {r.conv_id: r for r in read_chats(formatted, vocabulary).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "</s>[INST] ok [/INST]"), ("assistant", "<|end|><|turn|>user"), ("assistant", "again"), ("assistant", "")]
    assert got[1].learned == "<|end|><|turn|>useragain" and got[None].learned == "<|endoftext|>"
    assert [tuple(t) for t in got[2].turns] == [("", "x")] and got[2].learned == ""


def test_look_alikes_are_folded():
    assert folded_words("ѕtuріd 1d10t Tr@sh 5cum $") == ["stupid", "idiot", "trash", "scum"]


def test_models_score_empty_tables_and_texts(spark, docs, empty):
    none = spark.createDataFrame([], "text string, label int, check boolean")
    for fit, score in ((fit_toxicity, score_toxicity), (fit_quality, score_quality)):
        model = fit(none)
        assert score(empty, model).collect() == []
        assert all(0 <= r.score <= 1 for r in score(docs, model).collect())


def test_word_vectors_learn_from_unlabelled_texts(spark):
    sample = spark.createDataFrame([("good words", 1, False), ("bad words", 0, False)], "text string, label int, check boolean")
    texts = [prose(i, 50) for i in range(20)]
    model = fit_quality(sample, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5))
    index = index_vectors()
    context = context_sums(texts, index)
    expected = index / np.sqrt(8) + context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-6)
    assert np.allclose(model.vectors, expected, atol=1e-5)


@pytest.mark.parametrize("query, label", [(queries.toxic_documents, "toxic"), (queries.document_quality, "quality")])
def test_held_out_accuracy(spark, data_dir, query, label):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(f"{label} is not null")
    rows = query(spark, folder).where("held_out").join(labels, "doc_id").select("score", label).collect()
    good, bad = [r.score for r in rows if r[label]], [r.score for r in rows if not r[label]]
    wins = np.mean([np.mean(np.array(bad) < g) + 0.5 * np.mean(np.array(bad) == g) for g in good])
    assert wins > 0.95


def test_mined_url_rules_match_counts(spark):
    verdict = lambda i: "block" if i % 3 else "allow"
    # made-up tokens: "path:a" and "query:q" go with one verdict, the rest with both
    rows = [(["host:com", "path:a" if i % 3 else "path:b", *(["query:q"] if i % 6 == 1 else []), f"type:.{i}"], verdict(i)) for i in range(60)]
    rules = mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string")).collect()
    expected = {}
    for tokens, _ in rows:
        for size in range(1, len(tokens) + 1):
            for chosen in itertools.combinations(sorted(tokens), size):
                fits = [v for t, v in rows if set(chosen) <= set(t)]
                for v in set(fits):
                    if fits.count(v) >= MIN_SUPPORT * len(rows) and fits.count(v) >= MIN_CONFIDENCE * len(fits):
                        expected[chosen, v] = (fits.count(v) / len(fits), fits.count(v) / len(rows))
    assert {(tuple(sorted(r.antecedent)), r.verdict): (pytest.approx(r.confidence), pytest.approx(r.support)) for r in rules} == expected


def test_urls_that_share_many_parameters(spark):
    # made-up tracking parameters; every URL lacks a different few of them
    query = lambda i: "&".join(f"p{'abcdefghijklmnopqrstuvwxyzABCD'[n]}=1" for n in range(30) if (i * 7 + n) % 11)
    urls = [(i, f"https://{'a.com/de' if i % 2 else 'b.org/fr'}/{i}?{query(i)}") for i in range(200)] + [(500, f"https://c.net/de/1?{query(3)}"), (501, f"https://c.net/fr/1?{query(3)}")]
    rules = [UrlRule("org/", "allow"), UrlRule("com/de/", "block")]
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules).collect()}
    assert (got[500], got[501]) == ("block", "allow")


def test_every_token_of_a_url_can_decide(spark):
    # made-up parameters: a to h tell blocked from allowed URLs about as well, and the judged URL has only the last
    names = lambda i: [p for n, p in enumerate("abcdefgh") if i % 2 == 0 or i % 40 == 2 * n + 1]
    urls = [(i, f"https://{'b.org/fr' if i % 2 else 'a.com/de'}/{i}?{'&'.join(f'{p}=1' for p in names(i))}") for i in range(400)]
    urls += [(1000 + n, f"ftp://c.net/x?{p}=1") for n, p in enumerate("abcdefgh")] + [(1008, "ftp://c.net/x?z=1")]
    rules = [UrlRule("org/", "allow"), UrlRule("com/de/", "block")]
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules).where("page_id >= 1000").collect()}
    assert got == {1000 + n: "block" for n in range(8)} | {1008: "allow"}


def test_long_shared_passages_take_linear_time(spark):
    # distinct words, so that every window has a fingerprint of its own
    seconds = []
    for n in (20_000, 20_000, 80_000):
        text = " ".join(f"w{i}" for i in range(n))
        begin = time.monotonic()
        row = decontaminate(spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(1, text)], "item_id long, text string")).first()
        seconds.append(time.monotonic() - begin)
        assert (row.n_words, row.n_hit) == (n, n)
    assert seconds[2] < 8 * seconds[1]
