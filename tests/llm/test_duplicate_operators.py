"""Near-duplicate and repeated-string operators against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.llm import embedding_links, ngram_join, passages, suffix_dedup

ODD = [None, "", " ", "one", "one", "One two", "one two", "three words here", "ab" * 400, "xyz " * 130, "é" * 250]


def made_up_texts(seed: int, letters: str, size: int) -> list:
    """Odd texts, and copies of one long text cut and changed in random places."""
    rng = random.Random(seed)
    base = [("".join(rng.choice(letters) for _ in range(rng.randrange(2, 6)))) for _ in range(size)]
    out = list(ODD)
    for _ in range(50):
        a = rng.randrange(size // 2)
        words = base[a:] if rng.random() < 0.3 else base[a:a + size // 3]
        words = [w if rng.random() > 0.01 else "new" + w for w in words]
        out.append(" ".join(words))
    return out + out[-5:]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, digest string")


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, n, percent):
    texts = made_up_texts(n, "abcde", 300)
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    docs = table(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs, n, percent).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert ngram_join.similar_groups(docs.filter("doc_id < 0")).collect() == []


def test_removed_strings_equal_brute_force(spark):
    texts = made_up_texts(7, "abé", 400)
    raw, length = [(t or "").encode() for t in texts], 400
    seen: dict[bytes, int] = {}
    for t in raw:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    want = {}
    for k, t in enumerate(raw):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        want[k] = bytes(b for b, g in zip(t, gone) if not g)
    docs = table(spark, texts)
    assert {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(docs).collect()} == want
    assert suffix_dedup.remove_repeats(docs.filter("doc_id < 0")).collect() == []


def test_removed_passages_equal_brute_force(spark):
    texts = [*made_up_texts(5, "abé", 300), "a " * 300, *(" ".join("xy"[i % k > 0] for i in range(90)) for k in (7, 31, 31))]
    texts += [texts[-1].replace(" ", "\n "), "of " * 49]
    places = [[m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", (t or "").encode())] for t in texts]
    raw = [(t or "").encode() for t in texts]
    strings = [(k, i, i + 400, t[i:i + 400]) for k, t in enumerate(raw) for i in range(len(t) - 399)]
    for k, p in enumerate(places):
        words = [raw[k][a:b] for a, b in p]
        strings += [(k, p[i][0], p[i + 49][1], tuple(words[i:i + 50])) for i in range(len(p) - 49)]
    seen = Counter(s for *_, s in strings)
    gone = [np.zeros(len(t), bool) for t in raw]
    for k, a, b, s in strings:
        if seen[s] > 1:
            gone[k][a:b] = True
    want = {k: (bytes(b for b, g in zip(t, gone[k]) if not g), f"row {k}") for k, t in enumerate(raw)}
    docs = table(spark, texts)
    got = suffix_dedup.remove_repeats(docs, words=50, carry=F.concat(F.lit("row "), "doc_id")).collect()
    assert {r.doc_id: (bytes(r.kept), r.carried) for r in got} == want


def test_planted_passages_are_found(spark):
    rng = random.Random(4)
    words = lambda n: [str(rng.randrange(10 ** 9)) for _ in range(n)]
    passage = words(70)
    changed = [*passage[:35], "changed", *passage[36:]]
    texts = [*ODD, *(" ".join([*words(60), *p, *words(90)]) for p in (passage, passage, changed)), " ".join(words(200))]
    rows = passages.repeated_passages(table(spark, texts)).collect()
    first = len(ODD)
    assert {(r.doc_id, r.other_id) for r in rows} == {(first + 1, first), (first + 2, first + 1)}
    assert all((r.start, r.end, r.other_start, r.other_end, r.group_id) == (60, 130, 60, 130, first) for r in rows)
    assert passages.repeated_passages(table(spark, texts).filter("doc_id < 0")).collect() == []


def test_texts_that_share_a_passage_have_one_group(spark):
    rng = random.Random(11)
    passages_ = [[str(rng.randrange(10 ** 9)) for _ in range(60)] for _ in range(12)]
    texts = []
    for _ in range(60):  # each holds up to two of the passages between words of its own
        parts = [[str(rng.randrange(10 ** 9)) for _ in range(20)] for _ in range(3)]
        held = rng.sample(range(12), rng.randrange(3))
        texts.append((set(held), " ".join(w for i, p in enumerate(parts) for w in [*p, *(passages_[held[i]] if i < len(held) else [])])))
    group = list(range(60))
    for i in range(60):
        for j in range(i):
            if texts[i][0] & texts[j][0]:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    got = {}
    for r in passages.repeated_passages(table(spark, [t for _, t in texts])).collect():
        got[r.doc_id] = got[r.other_id] = r.group_id
    assert got == {i: g for i, g in enumerate(group) if group.count(g) > 1}


def test_passages_that_hold_a_common_notice_are_found(spark):
    rng = random.Random(8)
    words = lambda n: [str(rng.randrange(10 ** 9)) for _ in range(n)]
    notice, pairs = words(40), 20
    texts = [[*words(30), *notice, *words(40)] for _ in range(400)]
    for k in range(pairs):  # two texts far apart share the notice and ten words more
        more = words(10)
        for i in (k, 399 - k):
            texts[i][70:80] = more
    rows = passages.repeated_passages(table(spark, [" ".join(t) for t in texts])).collect()
    assert {(r.doc_id, r.other_id, r.start, r.end) for r in rows} == {(399 - k, k, 30, 80) for k in range(pairs)}


def test_passages_at_the_limit_of_similarity_are_found(spark):
    rng = random.Random(9)
    words = lambda n: [str(rng.randrange(10 ** 9)) for _ in range(n)]
    texts = []
    for k in range(300):  # one changed word: 41 of 51 5-grams are common
        passage = words(50)
        texts += [[*words(30), *p, *words(30)] for p in (passage, [*passage[:25], "changed", *passage[26:]])]
    rows = passages.repeated_passages(table(spark, [" ".join(t) for t in texts])).collect()
    assert {(r.doc_id, r.other_id) for r in rows} == {(2 * k + 1, 2 * k) for k in range(300)}


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 16))
    x[100:200] = x[:100] + 0.08 * rng.normal(size=(100, 16))
    x[200:230] = x[0]
    label = [int(i) for i in rng.integers(0, 2, 300)]
    rows = [(i, [float(c) for c in v], g) for i, (v, g) in enumerate(zip(x, label))]
    odd = [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, [None] * 16, 1), (304, rows[0][1], None)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & np.equal.outer(label, label)
    found = embedding_links.embedding_groups(vectors).cache()
    got = {r.vec_id: r for r in found.collect()}
    assert len(got) == 305 and all(got[i].n_links == 0 and got[i].kept for i in range(300, 305))
    assert sum(got[i].n_links for i in range(300)) >= 0.99 * (near.sum() - 300)
    assert all(got[i].n_links <= near[i].sum() - 1 for i in range(300))
    assert embedding_links.recall(vectors, found) >= 0.9


def test_embeddings_of_one_large_label_are_linked(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(2000, 16))
    x[1000:] = x[:1000] + 0.05 * rng.normal(size=(1000, 16))
    vectors = spark.createDataFrame([(i, [float(c) for c in v], 1, "clash") for i, v in enumerate(x)],
                                    "vec_id long, embedding array<double>, label int, node string")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    got = {r.vec_id: r.n_links for r in embedding_links.embedding_groups(vectors).collect()}
    assert all(got[i] <= links[i] for i in range(2000)) and sum(got.values()) >= 0.9 * links.sum()
    assert embedding_links.embedding_groups(vectors.filter("vec_id < 0")).collect() == []


def test_embeddings_of_any_magnitude_are_linked(spark):
    rows = [(1, [1e-170, 0.0], 1), (2, [3.0, 0.0], 1), (3, [1e200, 1e190], 1), (4, [0.0, 1e-300], 1), (5, [0.0, 0.0], 1)]
    found = embedding_links.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (0, 4), 5: (0, 5)}
