"""Tokenizing, packing, language, toxicity and quality, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from bisect import bisect_left, insort

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm import bpe, language_id, packing, quality, token_counts, toxicity

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "  two  spaces ", "It's 42, isn't it?\n\nYes.", "ΟΔΟΣ Ünïcode 漢字 12½", "<|endoftext|>x<s>",
         "aaaaaaaa", "\x00\t\r\n", "the same", "the same", "word " * 5000, "no" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns carry names that the operators use themselves.
    rows = [(i, t, "clash", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, r string, length long")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("doc_id < 0")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_equals_the_library(name):
    coder = bpe.BytePairEncoder(bpe.read_tokenizer(name))
    want = Tokenizer.from_file(os.path.join(FOLDER, name)).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
    assert [np.frombuffer(i, "<u4").tolist() for i in coder.encode(TEXTS)] == [w.ids for w in want]


def test_special_strings_do_not_empty_a_full_cache(monkeypatch):
    coder = bpe.BytePairEncoder(bpe.read_tokenizer("byte_bpe_50k.json"))
    texts = ["before<|endoftext|>after it", "words of the next text"]  # made up for the test
    want = [coder.encode([t])[0] for t in texts]
    coder._forget()
    monkeypatch.setattr(bpe, "MAX_CACHED", 5)
    assert coder.encode(texts) == want


def test_round_trip_keeps_texts(docs, empty):
    spec = bpe.read_tokenizer("byte_bpe_50k.json")
    assert {r.doc_id: r.decoded for r in bpe.round_trip(docs, spec).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert bpe.round_trip(empty, spec).collect() == []


def test_token_counts_equal_the_library(docs, empty):
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    with open(path, "rb") as f:
        model = f.read()
    coder = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, model).collect()}
    assert got == {i: (len((t or "").encode()), len(coder.encode(t or ""))) for i, t in enumerate(TEXTS)}
    assert token_counts.token_counts(empty, model).collect() == []


def test_packing_fills_sequences_without_gaps(docs, empty):
    spec = bpe.read_tokenizer("word_bpe_49k.json")
    rows = packing.pack_documents(docs, spec, capacity=512).collect()
    ids = bpe.BytePairEncoder(spec).encode(TEXTS)
    for r in rows:
        own = (ids[r.doc_id] + b"\x01\0\0\0")[4 * r.start:4 * (r.start + r.length)]
        assert len(own) == 4 * r.length and zlib.crc32(own) == r.ids_crc32
    assert sum(r.length for r in rows) == sum(len(i) // 4 + 1 for i in ids)
    fill: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 512
    assert packing.pack_documents(empty, spec).collect() == []


def best_fit(counts: dict[int, int], capacity: int = 4096) -> int:
    """Sequences that plain best fit needs, longest pieces first, one piece at a time."""
    room: list[int] = []  # left in each open sequence, sorted
    total = 0
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            at = bisect_left(room, length)
            left = room.pop(at) if at < len(room) else capacity
            total += left == capacity
            if left > length:
                insort(room, left - length)
    return total


@pytest.mark.parametrize("draw", [
    lambda r: np.exp(r.normal(6.8, 0.9, 20_000)), lambda r: r.integers(1, 4096, 20_000), lambda r: r.integers(900, 2500, 20_000),
    lambda r: r.exponential(800, 20_000), lambda r: r.choice([1500, 1400, 1100, 2600, 700], 20_000), lambda r: np.ones(3), lambda r: np.ones(0)])
def test_plan_places_every_piece_at_least_as_well_as_best_fit(draw):
    lengths = np.clip(draw(np.random.default_rng(0)).astype(int), 1, 4095)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    plan = packing.plan_packing(counts)
    placed: dict[int, int] = {}
    for length, _, each, _, many, _ in plan.tolist():
        placed[length] = placed.get(length, 0) + each * many
    assert placed == counts
    assert (plan[:, 3] + plan[:, 4]).max(initial=0) <= best_fit(counts)


def test_language_of_held_out_texts(spark, docs, empty):
    words = {"xx": ["bado", "kiru", "melo", "tan"], "yy": ["schra", "wült", "oft", "znig"]}
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(rng.choice(words[g], 60)), g) for i in range(60) for g in [("xx", "yy")[i % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    predict = language_id.language(language_id.dictionaries(table.filter("doc_id < 40")))
    got = table.filter("doc_id >= 40").select("lang", predict(table["text"]).alias("r")).collect()
    assert all(r.lang == r.r.lang_pred and r.r.accepted for r in got)
    odd = {r.doc_id: r.p for r in docs.select("doc_id", predict(docs["text"])["lang_pred"].alias("p")).collect()}
    assert [odd[i] for i in (0, 1, 2, 8)] == ["und"] * 4
    none = language_id.language(language_id.dictionaries(table.filter("doc_id < 0")))
    assert {r[0] for r in table.select(none(table["text"])["lang_pred"]).collect()} == {"und"}
    assert empty.select(predict(empty["text"])).collect() == []


def test_language_behind_a_shared_header(spark):
    words = {"xx": ["bado", "kiru", "melo", "tan"], "yy": ["schra", "wült", "oft", "znig"]}
    rng, header = np.random.default_rng(0), "All rights reserved by nobody. " * 20
    rows = [(i, header + " ".join(rng.choice(words[g], 300)), g) for i in range(60) for g in [("xx", "yy")[i % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    made = language_id.dictionaries(table.filter("doc_id < 12"))
    assert min(map(len, made.values())) > 5_000  # few texts give more each
    predict = language_id.language(made)
    got = table.filter("doc_id >= 12").select("lang", predict(table["text"])["lang_pred"].alias("p")).collect()
    assert all(r.lang == r.p for r in got)


def test_toxicity_learns_from_long_texts_too(spark):
    rng = np.random.default_rng(1)
    plain, bad = ["river", "stone", "green", "walks", "under"], "grumblefool"  # a made-up insult
    rows = [(i, " ".join([*rng.choice(plain, 4000), *([bad] * (i % 2))]), i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity.toxicity(toxicity.train(table.select("doc_id", "text"), table.filter("doc_id < 160")))
    assert all((r.s >= 0.5) == (r.toxic == 1) for r in table.filter("doc_id >= 160").select("toxic", score(table["text"]).alias("s")).collect())


def test_toxicity_of_held_out_texts(spark, docs):
    rng = np.random.default_rng(1)
    plain, bad = ["river", "stone", "green", "walks", "under"], ["grumblefool", "nastywort"]  # made-up insults
    rows = [(i, " ".join([*rng.choice(plain, 40), *(rng.choice(bad, 2) if i % 4 == 0 else [])]), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity.toxicity(toxicity.train(table.select("doc_id", "text"), table.filter("doc_id < 160")))
    for r in table.filter("doc_id >= 160").select("toxic", score(table["text"]).alias("s")).collect():
        assert (r.s >= 0.5) == (r.toxic == 1)
    assert all(0 <= r[0] < 0.5 for r in docs.select(score(docs["text"])).collect())
    untrained = toxicity.toxicity(toxicity.train(table.select("doc_id", "text"), table.filter("doc_id < 0")))
    assert all(0 <= r[0] < 0.5 for r in table.select(untrained(table["text"])).collect())


def test_measures():
    assert quality.measure(None) == quality.measure("") == (0, 0, 0, 0, 0)
    assert quality.measure("a b c d a b c\n#x\n\n#x\n") == (9, 11, 2, 1, 6)
    assert quality.measure("a a a a") == (4, 4, 0, 0, 4)


def test_measures_equal_a_plain_reading():
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b", "é", "#", "<", " ", " ", "\n", "\t", "\u00a0"]) for _ in range(rng.randrange(60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert quality.measure(text) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                         sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))


def test_quality_and_toxicity_without_labels_or_documents(spark, tmp_path):
    docs = spark.createDataFrame([(0, None, None), (1, "", "en"), (2, " ".join(map(str, range(80))), "en")],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(2, None, None)], "doc_id long, quality int, toxic int")
    for name, rows in (("unlabelled", docs), ("empty", docs.filter("doc_id < 0"))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    kept = quality.document_quality(spark, f"{tmp_path}/unlabelled").collect()
    assert {r.doc_id: (r.base_failed, r.kept) for r in kept} == {0: (True, False), 1: (True, False), 2: (False, True)}
    assert {r.predicted for r in toxicity.document_toxicity(spark, f"{tmp_path}/unlabelled").collect()} == {0}
    assert quality.document_quality(spark, f"{tmp_path}/empty").collect() == []
    assert toxicity.document_toxicity(spark, f"{tmp_path}/empty").collect() == []


def test_certified_cutoffs_keep_false_rejection_low():
    assert quality.binomial_tail(0, 10, 0.5) == pytest.approx(0.5 ** 10)
    assert quality.certified_step([0, 0, 5, 50], 1000, 0.02, 0.01) == 3
    assert quality.certified_step([0, 0], 10, 0.02, 0.01) == 0  # too few texts to certify anything
