"""Personal data in texts: patterns, and a tagger trained on what the patterns find.

Fixed patterns find mail addresses, IP addresses, card and phone numbers in their
usual forms.  A character-level LSTM with a conditional random field learns from
those spans, rewritten into other common forms ("name (at) host", a phone number
without "+"), and adds what the patterns miss.

Every kind holds a digit or an "@", so only the surroundings of such characters
are tagged.  Surroundings of any length are cut into overlapping windows, which
are tagged on their own; spans of one kind that meet in the text are then united.
A span of the tagger counts only if its digits and parts make sense for its kind
and no pattern found anything there.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tagger import Tagger
from tessera.llm.texts import documents, text_column

KINDS = ("email", "ip", "card", "phone")
WINDOW = 80  # characters that are tagged together; windows overlap by half
AROUND = 28  # characters looked at on either side of a digit or "@"
SAMPLE_WINDOWS = 2_000  # labelled windows used for training
STEPS = 240
REWRITTEN = 0.5  # share of training spans that are put into another form
TOGETHER = 512  # windows tagged at a time

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits are taken without giving any back, so that long runs of them cost no more than once.
NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
TRIGGER = re.compile("[0-9@]+")
DIGITS = re.compile("[0-9]+")
# Each kind's other forms, as (pattern, replacement).
FORMS = {
    "email": [("@", " @ "), ("@", "(@)"), (r"\.(?=[^.]*$)", " . ")],
    "ip": [(r"\.", "[.]"), (r"\.", " . "), (r"\.", "-")],
    "card": [(r"^(\d{4})[ -]?(\d{4})[ -]?(\d{4})", r"\1.\2.\3."), (r"(?<=\d{4})(?=\d)", "/")],
    "phone": [(r"^\+", "00 "), (r"^\+\d+ ?(?=\()", ""), (r"\) ?", ")/")],
}
# Letters and digits are one symbol each, so that only the form of a span is learned.
SIGNS = "@._-+()[]/%:, \n"


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def sensible(kind: str, text: str) -> bool:
    """Whether the numbers in ``text`` fit its kind."""
    numbers = DIGITS.findall(text)
    size = sum(map(len, numbers))
    if kind == "ip":
        return len(numbers) == 4 and all(len(n.lstrip("0")) < 4 and int(n) <= 255 for n in numbers)
    if kind == "card":
        return 12 <= size <= 19 and luhn("".join(numbers))
    if kind == "phone":
        return 9 <= size <= 15
    return True


def patterned(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) that the fixed patterns find, by start and kind."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        before = text[max(done, text.rfind("@", done, at) + 1):at]
        name = len(before) - len(before.rstrip(LOCAL))
        host = HOST.match(text, at + 1) if name else None
        if host:
            done = host.end()
            found.append((at - name, done, "email"))
        at = text.find("@", max(at + 1, done))
    if DIGITS.search(text):
        for kind, pattern in NUMBERS.items():
            found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if sensible(kind, m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def windows(text: str) -> Iterator[int]:
    """Starts of the windows that hold every digit and "@" of ``text`` with its surroundings."""
    begin = end = None
    for m in TRIGGER.finditer(text):
        if end is None or m.start() - AROUND > end:
            if end is not None:
                yield from range(begin, max(begin + 1, end - WINDOW // 2), WINDOW // 2)
            begin = max(0, m.start() - AROUND)
        end = m.end() + AROUND
    if end is not None:
        yield from range(begin, max(begin + 1, end - WINDOW // 2), WINDOW // 2)


_SYMBOL = np.full(128, 4, np.uint8)
for _sign in range(128):
    _c = chr(_sign)
    _SYMBOL[_sign] = 1 if _c.islower() else 2 if _c.isupper() else 3 if _c.isdigit() else 5 + SIGNS.find(_c) if _c in SIGNS else 4
SYMBOLS = 5 + len(SIGNS)


def encoded(parts: list[str]) -> np.ndarray:
    """Symbols of the windows' characters; 0 fills what is missing, letters beyond ASCII count as a-z."""
    raw = "".join(p[:WINDOW].ljust(WINDOW, "\x7f") for p in parts).encode("utf-32-le", "surrogatepass")
    points = np.frombuffer(raw, np.uint32).reshape(-1, WINDOW)
    return np.where(points == 127, 0, np.where(points < 128, _SYMBOL[np.minimum(points, 127)], 1)).astype(np.int64)


def example(text: str, spans: list[tuple[int, int, str]], rng: np.random.Generator) -> tuple[str, list[int]]:
    """One window with the tags of its characters; some spans are put into another form."""
    out, tags, at = "", [], 0
    for start, end, kind in spans:
        if start < at:
            continue
        own = text[start:end]
        if rng.random() < REWRITTEN:
            own = re.sub(*FORMS[kind][rng.integers(len(FORMS[kind]))], own)
        first = 1 + 2 * KINDS.index(kind)
        out += text[at:start] + own
        tags += [0] * (start - at) + [first] + [first + 1] * (len(own) - 1)
        at = end
    out += text[at:]
    tags += [0] * (len(out) - len(tags))
    return out[:WINDOW], (tags + [0] * WINDOW)[:WINDOW]


def train(docs: DataFrame, text_col: str = "text") -> Tagger | None:
    """Train on at most SAMPLE_WINDOWS windows, picked by a hash of their text; None without any.

    The labels are the spans of the fixed patterns.
    """
    def make():
        def apply(texts):
            out = []
            for text in texts:
                own = []
                spans = patterned(text) if text and TRIGGER.search(text) else []
                for start in windows(text or "") if text else ():
                    # A span cut by the window's edge would teach half a form.
                    inside = [s for s in spans if s[1] > start and s[0] < start + WINDOW]
                    if all(s[0] >= start and s[1] <= start + WINDOW for s in inside):
                        own.append({"part": text[start:start + WINDOW],
                                    "spans": [{"start": a - start, "end": b - start, "kind": k} for a, b, k in inside]})
                out.append(own)
            return {"windows": out}
        return apply

    cut = text_column(make, "windows array<struct<part: string, spans: array<struct<start: int, end: int, kind: string>>>>")
    rows = (docs.select(cut(F.col(text_col))["windows"].alias("w")).select(F.explode_outer("w").alias("w"))
            .filter("w IS NOT NULL").select("w.*").orderBy(F.xxhash64("part"), "part").limit(SAMPLE_WINDOWS).collect())
    if not any(r.spans for r in rows):
        return None
    rng = np.random.default_rng(0)
    parts, tags = zip(*(example(r.part, [tuple(s) for s in r.spans], rng) for r in rows))
    return Tagger(SYMBOLS, 1 + 2 * len(KINDS)).fit(encoded(list(parts)), np.array(tags), STEPS)


def reconciled(spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Spans of all windows of a text: those of one kind that overlap are united, then the longest win."""
    united: list[tuple[int, int, str]] = []
    for kind in KINDS:
        own: list[tuple[int, int, str]] = []
        for start, end, _ in sorted(s for s in spans if s[2] == kind):
            if own and start < own[-1][1]:
                own[-1] = (own[-1][0], max(end, own[-1][1]), kind)
            else:
                own.append((start, end, kind))
        united += own
    return without_overlap(sorted(united, key=lambda s: (s[0] - s[1], s[0])), [])


def without_overlap(spans: list[tuple[int, int, str]], taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The spans, in order, that overlap neither ``taken`` ones nor an earlier one."""
    held: set[int] = set()
    for start, end, _ in taken:
        held.update(range(start, end))
    out = []
    for start, end, kind in spans:
        if held.isdisjoint(range(start, end)):
            out.append((start, end, kind))
            held.update(range(start, end))
    return out


def with_first_number(text: str, start: int) -> int:
    """Where a span begins that leaves no digits of its first number outside; "+" and "(" begin a number."""
    least = max(0, start - WINDOW)
    if text[start:start + 1] not in ("+", "("):
        while start > least and "0" <= text[start - 1] <= "9":
            start -= 1
    return start


def tagged(model: Tagger, texts: list[str]) -> list[list[tuple[int, int, str]]]:
    """What the tagger finds in each text."""
    out: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    places: list[tuple[int, int]] = []

    def flush() -> None:
        if places:
            tags = model.tag(encoded([texts[i][s:s + WINDOW] for i, s in places]))
            # A span begins at a first tag or where the kind changes.
            kind = (tags + 1) // 2
            begins = (kind > 0) & ((tags % 2 == 1) | (np.diff(kind, axis=1, prepend=0) != 0))
            for row, at in zip(*np.nonzero(begins)):
                i, start = places[row]
                end = at + 1
                while end < WINDOW and tags[row, end] == 2 * kind[row, at]:
                    end += 1
                name, begin = KINDS[kind[row, at] - 1], start + int(at)
                begin = begin if name == "email" else with_first_number(texts[i], begin)
                out[i].append((begin, min(start + int(end), len(texts[i])), name))
            places.clear()

    for i, text in enumerate(texts):
        for start in windows(text):
            places.append((i, start))
            if len(places) == TOGETHER:
                flush()
    flush()
    return [reconciled(spans) if spans else [] for spans in out]


def personal_data(model: Tagger | None) -> Callable[[Column], Column]:
    """A column function: array of structs (start, end, kind, base), by start and kind.

    ``base`` marks what the fixed patterns found.  Starts and ends count code points.
    Missing and empty texts have no spans.
    """
    def make():
        def apply(texts):
            texts = [t or "" for t in texts]
            base = [patterned(t) if TRIGGER.search(t) else [] for t in texts]
            more = tagged(model, texts) if model else [[]] * len(texts)
            out = []
            for text, own, extra in zip(texts, base, more):
                extra = [s for s in without_overlap(extra, own) if sensible(s[2], text[s[0]:s[1]]) and (
                    s[2] != "email" or "@" in text[s[0]:s[1]])]
                spans = [(*s, True) for s in own] + [(*s, False) for s in extra]
                spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
                out.append([dict(zip(("start", "end", "kind", "base"), s)) for s in spans])
            return {"spans": out}
        return apply

    found = text_column(make, "spans array<struct<start: int, end: int, kind: string, base: boolean>>")
    return lambda text: found(text)["spans"]


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and list the personal data of every document.

    The counts and ``base_sha256`` cover what the fixed patterns find, ``spans``
    also what the tagger adds.
    """
    docs = documents(spark, base_dir)
    found = docs.select("doc_id", personal_data(train(docs))(F.col("text")).alias("s"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("s", lambda s: s["base"])
    counts = [F.expr(f"CAST(size(filter(s, x -> x.base AND x.kind = '{kind}')) AS long) AS n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("s")).alias("spans"))
