"""Byte-pair encoding and decoding in batched numpy merge rounds.

A text is split into pre-tokens.  The pre-tokens that a task has not met yet
are encoded together: the symbols of all of them lie in one flat array, and in each
round every pre-token merges the occurrences of its lowest-ranked pair,
which a binary search over the sorted pair keys finds.  Results are kept per
pre-token, so common words are merged once per worker.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import documents, shared, slices, text_column

# The split pattern that byte-level tokenizers use unless they name their own.
BYTE_LEVEL_PATTERN = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")
NO_RANK = np.iinfo(np.int64).max
MAX_CACHED = 150_000  # strings that one worker remembers from one part of its texts to the next


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte value in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of tokenizer file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class BytePairEncoder:
    """Encoder and decoder for a ``tokenizers`` JSON file with a byte-level BPE model.

    Special strings in a text become their own ids, as in the library's
    default.  Empty texts have no ids.
    """

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model, before = spec["model"], spec["pre_tokenizer"]
        vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
        letters = _byte_letters()
        self.first = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + end] for c in letters])
        self.size = max(vocab.values()) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a.removesuffix(end) + b if end else a + b] for a, b in pairs])
        split = next((p["pattern"]["Regex"] for p in before.get("pretokenizers", [])
                      if p["type"] == "Split"), BYTE_LEVEL_PATTERN)
        self.pretokens = regex.compile(split).findall
        kinds = {n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])}
        self.compose, self.lower = "NFC" in kinds, "Lowercase" in kinds
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {s: np.array([i], "<u4").tobytes() for s, i in special.items()}
        self.split_special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")").split
        self.keeps_space = bool(self.pretokens(" "))
        self._forget()
        value = {c: b for b, c in enumerate(letters)}
        self.token_bytes = {i: bytes(value[c] for c in t.removesuffix(end)) for t, i in vocab.items()}
        self.token_bytes |= {i: s.encode() for s, i in special.items()}

    def _forget(self) -> None:
        self.plain: dict[str, bytes] = {}  # ids of a string as it is
        self.spaced: dict[str, bytes] = {"": b""}  # ids of a string with a space before it
        self.unsafe = {""} if self.keeps_space else set()

    def _normal(self, text: str) -> str:
        if self.compose and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        # One letter at a time: a sigma at the end of a word is lowered like any other.
        return text.replace("Σ", "σ").lower() if self.lower else text

    def _learn(self, known: dict[str, bytes], new: set[str], before: str = "") -> None:
        """Add to ``known`` the ids of each string of ``new``, with ``before`` in front."""
        lead = before if self.keeps_space else ""
        split = {}
        for s in new:  # letters, perhaps with a mark after them, need no pattern
            if s.isalpha():
                split[s] = (lead + s,)
            elif s[-1:] in (".", ",") and s[:-1].isalpha():
                split[s] = (lead + s[:-1], s[-1])
            else:
                split[s] = self.pretokens(before + s)
        words = list(set().union(*split.values()).difference(self.plain))
        ids: dict[str, bytes] = {}
        for k in range(0, len(words), 10_000):
            self._merge(words[k:k + 10_000], ids)
        for s, parts in split.items():
            known[s] = b"".join([ids[p] if p in ids else self.plain[p] for p in parts])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols, by binary search over the sorted pair keys."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.order[at], NO_RANK)

    def _merge(self, words: list[str], out: dict[str, bytes]) -> None:
        """Encode pre-tokens together and put their ids into ``out``."""
        coded = [w.encode("utf-8", "replace") for w in words]
        size = np.fromiter(map(len, coded), np.int64, len(coded))
        raw = np.frombuffer(b"".join(coded), np.uint8)
        symbols, owner = self.first[raw], np.repeat(np.arange(len(words)), size)
        symbols[np.cumsum(size) - 1] = self.last[raw[np.cumsum(size) - 1]]
        # rank[i] belongs to the pair of symbols i and i + 1; a word's last symbol has none.
        rank = np.append(self._ranks(symbols[:-1], symbols[1:]), NO_RANK)
        rank[np.cumsum(size) - 1] = NO_RANK
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            ended = lowest == NO_RANK
            done = np.repeat(ended, sizes)
            if ended.any():
                all_ids = symbols[done].astype("<u4").tobytes()
                stops = (4 * np.cumsum(sizes[ended])).tolist()
                for w, a, b in zip(owner[starts[ended]].tolist(), [0, *stops], stops):
                    out[words[w]] = all_ids[a:b]
            at = np.flatnonzero((rank == np.repeat(lowest, sizes)) & ~done)
            # Of pairs that overlap, as in "aaa", every second one merges, from the left.
            begins = np.append(True, np.diff(at) != 1)[:len(at)]
            nth = np.arange(len(at))
            at = at[(nth - np.maximum.accumulate(np.where(begins, nth, 0))) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            rank[at] = rank[at + 1]  # no rank if the merged symbol is the last one now
            keep = ~done
            keep[at + 1] = False
            now = (np.cumsum(keep) - 1)[at]
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            for i in (now, now[now > 0] - 1):  # only the neighbours of merged symbols have changed
                i = i[i + 1 < len(symbols)]
                i = i[owner[i] == owner[i + 1]]
                rank[i] = self._ranks(symbols[i], symbols[i + 1])

    def encode(self, texts: list) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers; ``None`` counts as empty."""
        out = []
        for part in slices(texts, 1_000_000):
            if len(self.spaced) + len(self.plain) > MAX_CACHED:
                self._forget()
            out += self._encode_part(part)
        return out

    def _encode_part(self, part: list) -> list[bytes]:
        """Encode texts together.  Forgets nothing, as texts still to come rely on what was learned."""
        out = []
        # A single space between other characters always starts a pre-token, so texts are
        # cut there and the parts looked up; other white space is left to the pattern.
        cut = [self._normal(t).split(" ") if t else [""] for t in part]
        tails = [c[1:] for c in cut]
        new = set().union(*tails).difference(self.spaced)
        self._learn(self.spaced, new, " ")
        self._learn(self.plain, {c[0] for c in cut}.difference(self.plain))
        if self.keeps_space:
            self.unsafe |= {s for s in new if s[0].isspace() or s[-1].isspace()}
        for text, (head, *_), tail in zip(part, cut, tails):
            if text and any(s in text for s in self.special):
                out.append(b"".join([self.special.get(p) or self._encode_part([p])[0]
                                     for p in self.split_special(text)]))
            elif tail and self.keeps_space and (
                    head[-1:].isspace() or not head or not self.unsafe.isdisjoint(tail)):
                words = self.pretokens(self._normal(text))
                self._learn(self.plain, set(words).difference(self.plain))
                out.append(b"".join(map(self.plain.__getitem__, words)))
            else:
                out.append(self.plain[head] + b"".join(map(self.spaced.__getitem__, tail)))
        return out

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``, special tokens included."""
        parts = map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(parts).decode("utf-8", "replace")


def shared_encoder(spec: str) -> BytePairEncoder:
    """One encoder per worker process, so that tasks in a row share what it has merged."""
    return shared(("encoder", hash(spec)), lambda: BytePairEncoder(spec))


def round_trip(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text: ``id_col``, ``ids`` (binary) and ``decoded``.

    Missing and empty texts have empty ids and decode to an empty text; repeated
    rows are encoded one by one; an empty table gives an empty result.
    """
    def make():
        coder = shared_encoder(spec)

        def apply(texts):
            ids = coder.encode(texts)
            return {"ids": ids, "decoded": [coder.decode(i) for i in ids]}
        return apply

    done = text_column(make, "ids binary, decoded string")
    return docs.select(F.col(id_col), done(F.col(text_col)).alias("r")).select(id_col, "r.*")


def encoding_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and report sizes and digests of both.

    The digests show whether another encoder gives the same ids and whether the
    round trip keeps the text.
    """
    spec = read_tokenizer("byte_bpe_50k.json", tokenizer_dir)
    r = round_trip(documents(spark, base_dir), spec)
    return r.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
