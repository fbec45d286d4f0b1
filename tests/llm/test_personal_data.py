"""Personal data: the patterns against a plain reading, the tagger on held-out rows.  All data is made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tessera.llm import personal_data
from tessera.llm.tagger import Tagger


def plain(text: str) -> list[tuple[int, int, str]]:
    """The patterns written as one expression each."""
    def luhn(d):
        return sum(int(x) if i % 2 == 0 else sum(map(int, str(2 * int(x)))) for i, x in enumerate(reversed(d))) % 10 == 0

    def digits(s):
        return re.sub("[^0-9]", "", s)

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    found = [(m.start(), k, m.end()) for k, (p, fits) in enumerate(rules) for m in re.finditer(p, text) if fits(m[0])]
    return [(start, end, personal_data.KINDS[k]) for start, k, end in sorted(found)]


def test_patterns_equal_a_plain_reading():
    rng = np.random.default_rng(5)
    parts = ["@", "a", "b.c", ".", "-", "+", " ", "(", ")", "1", "22", "255", "256", "001", "4111111111111111", "1.2.3.4",
             "x@y.zz", "+1 (262) 555-7240", "é", "\n", "%", "_", "4111 1111 1111 1111"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts, rng.integers(1, 14)))
        assert personal_data.patterned(text) == plain(text), text
    for text in ("a" * 300_000, "1" * 300_000, "@" * 300_000, "1." * 150_000, "+1" * 150_000, "a@" * 150_000):
        personal_data.patterned(text)  # ends soon on any text


def test_gradient_of_the_tagger():
    model, rng = Tagger(7, 5, width=6), np.random.default_rng(0)
    model.weights = {k: v + rng.normal(0, 0.1, v.shape) for k, v in model.weights.items()}
    x, y = rng.integers(0, 7, (3, 9)), rng.integers(0, 5, (3, 9))
    slope = model.loss(x, y)[1]
    for name, values in model.weights.items():
        for at in map(tuple, rng.integers(0, values.shape, (8, values.ndim))):
            values[at] += 1e-4
            up = model.loss(x, y)[0]
            values[at] -= 2e-4
            assert (up - model.loss(x, y)[0]) / 2e-4 == pytest.approx(slope[name][at], abs=1e-6)
            values[at] += 1e-4


def some_text(rng: np.random.Generator, kind: str) -> tuple[str, str]:
    """A sentence around one span of ``kind``, and the span."""
    d = "".join(map(str, rng.integers(0, 10, 15)))
    card = next(f"4{d[:14]}{c}" for c in range(10) if personal_data.luhn(f"4{d[:14]}{c}"))
    span = {"email": f"{'abcdefgh'[:2 + int(d[0]) % 6]}.{d[:2]}@host{d[2]}.example.com", "card": card,
            "ip": ".".join(str(x) for x in rng.integers(1, 255, 4)), "phone": f"+1 ({d[:3]}) 555-{d[3:7]}"}[kind]
    words = rng.choice(["river", "stone,", "Green", "walks", "in", "2019", "token", "12:30"], 16).tolist()
    return f"{' '.join(words[:8])} near {span} and {' '.join(words[8:])}", span  # numbers side by side would join


@pytest.fixture(scope="module")
def model(spark):
    rng = np.random.default_rng(1)
    rows = [(i, some_text(rng, personal_data.KINDS[i % 4])[0], 0) for i in range(800)] + [(900, None, 0), (901, "", 0)]
    return personal_data.train(spark.createDataFrame(rows, "doc_id long, text string, windows int"))


def test_tagger_finds_held_out_spans_and_other_forms(model):
    rng = np.random.default_rng(2)
    right = rewritten = 0
    for i in range(400):
        kind = personal_data.KINDS[i % 4]
        text, span = some_text(rng, kind)
        start = text.index(span)
        right += (start, start + len(span), kind) in personal_data.tagged(model, [text])[0]
        other = re.sub(*personal_data.FORMS[kind][1], span)
        found = personal_data.tagged(model, [text.replace(span, other)])[0]
        rewritten += any(k == kind and a < start + len(other) and b > start for a, b, k in found)
    assert right >= 380 and rewritten >= 380


def test_spans_of_texts(spark, model):
    long = "word " * 3000 + "write to ann@host.example.com " + "word " * 3000
    texts = [None, "", "no data here", long, long, "7" * 2000, "😀 1.2.3.4", "host 23[.]137[.]180[.]233 is down"]
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = personal_data.personal_data(model)
    got = {r.doc_id: [tuple(s) for s in r.s] for r in table.select("doc_id", found(table["text"]).alias("s")).collect()}
    at = long.index("ann@")
    assert got == {0: [], 1: [], 2: [], 3: [(at, at + 20, "email", True)], 4: [(at, at + 20, "email", True)], 5: [],
                   6: [(2, 9, "ip", True)], 7: [(5, 25, "ip", False)]}
    assert personal_data.train(table.filter("doc_id < 3")) is None
    nothing = personal_data.personal_data(None)
    assert table.filter("doc_id < 0").select(nothing(table["text"])).collect() == []


def test_spans_begin_with_a_whole_number():
    text = "host 23[.]137 is 5+1 262"
    assert [personal_data.with_first_number(text, at) for at in (0, 5, 6, 7, 18)] == [0, 5, 5, 5, 18]


def test_windows_cover_every_trigger():
    rng = np.random.default_rng(4)
    for _ in range(300):
        text = "".join(rng.choice(["a", "1", "@", "a" * 40], rng.integers(1, 200), p=[.6, .1, .05, .25]))
        starts = list(personal_data.windows(text))
        covered = {i for s in starts for i in range(s, s + personal_data.WINDOW)}
        assert covered >= {i for i, c in enumerate(text) if c in "1@"}
