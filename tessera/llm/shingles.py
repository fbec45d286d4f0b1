"""Hashed words and word n-grams of many texts at once."""

from __future__ import annotations

import numpy as np

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BASE = np.uint64(0x5851F42D4C957F2D)  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes evenly."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)))


class WordCodes:
    """Codes of the words of texts: runs of characters other than ASCII white space, A-Z lowered."""

    def __init__(self):
        self.power = self.inverse = np.ones(1, np.uint64)

    def __call__(self, texts: list) -> tuple[np.ndarray, np.ndarray]:
        """The codes of all words, and where each text's words begin in them (one more at the end)."""
        raw = [(t or "").encode("utf-8", "replace") for t in texts]
        data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
        if len(data) >= len(self.power):
            self.power, self.inverse = _powers(_BASE, len(data)), _powers(_BASE_INVERSE, len(data))
        space = _SPACE[data]
        edge = np.flatnonzero(np.diff(space, prepend=True))
        begin, end = edge[::2], edge[1::2]
        total = np.append(np.uint64(0), np.cumsum(_BYTE[data] * self.power[:len(data)]))
        codes = mix((total[end] - total[begin]) * self.inverse[begin])
        starts = np.cumsum([0, *(len(r) + 1 for r in raw)])
        return codes, np.searchsorted(begin, starts)


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Codes of the n-grams of one text's words in order; of fewer words, one code for all of them."""
    if not len(words):
        return words
    size = min(n, len(words))
    code = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        code = code * _BASE + words[k:len(words) - size + 1 + k]
    return mix(code)
