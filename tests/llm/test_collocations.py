"""Phrases against counting every one of them, on small rows made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from tessera.llm import collocations


def expected(rows, least, best):
    """All phrases counted one by one, scored in whole numbers of any size."""
    out = []
    for lang in {r[0] or "und" for r in rows}:
        count, n = Counter(), 0
        for own, text in rows:
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or "") if (own or "und") == lang else []:
                words = re.findall(r"[^\x20\x09]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece))
                n += len(words)
                for k in range(1, 6):
                    count.update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
        known = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in known.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if known[p[i:i + k]] <= a}
        found = []
        for p, a in known.items():
            if p not in inside:
                cuts = [(1000 * a * n // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:best], 1)]
    return sorted(out)


def test_equals_counting_every_phrase(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vocabulary = np.array(["the", "The", "of", "É", "é", "a-b", "x\x1f", "rare", "on", "und", "?", ". ", ",", "\n", "\t\t", "\x0b"])
    rows = [(("en", "de", None, "und")[i % 4], " ".join(rng.choice(vocabulary, 60, p=rng.dirichlet(np.ones(16))))) for i in range(300)]
    rows += [("en", "New York city hall stands, New York city"), ("en", None), ("fr", ""), ("de", "a " * 30_000)] + [("en", "one whole phrase here")] * 40
    table = spark.createDataFrame([(*r, 1, "clash") for r in rows], "lang string, text string, id int, phrase string")
    want = expected(rows, 15, 60)
    assert len({r[0] for r in want}) == 3 and len(want) > 100
    assert sorted(map(tuple, collocations.collocations(table, 15, 60).collect())) == want
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 40)  # several tries
    assert sorted(map(tuple, collocations.collocations(table, 15, 60).collect())) == want
    assert collocations.collocations(table.filter("id > 1")).collect() == []


def test_trie_finds_its_phrases_only():
    rng = np.random.default_rng(0)
    rows = np.unique(rng.integers(0, 60, (4000, 4)), axis=0)
    trie = collocations.Trie(rows[:, 0], rows[:, 1:].astype(np.uint64))
    asked = np.concatenate([rows, rng.integers(0, 70, (4000, 4))])
    at, state = trie.follow(np.zeros(len(asked), np.int64), asked[:, 0] + trie.first)
    for k in (1, 2, 3):
        there, state = trie.follow(state, trie.symbols(asked[at, k].astype(np.uint64)))
        at = at[there]
    assert (rows[trie.phrase[state]] == asked[at]).all()
    known = set(map(tuple, rows.tolist()))
    assert at.tolist() == [i for i, r in enumerate(asked.tolist()) if tuple(r) in known]


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right, n = 3_000_000_007, 4_000_000_009, 5_000_000_021, 9_000_000_000_000_000_001
    phrases = spark.createDataFrame([("en", "x y", 2, a), ("en", "x", 1, left), ("en", "y", 1, right)],
                                    "lang string, phrase string, words int, a long")
    totals = spark.createDataFrame([("en", n)], "lang string, n long")
    assert collocations.scored(phrases, totals).first()["score"] == 1000 * a * n // (left * right)
