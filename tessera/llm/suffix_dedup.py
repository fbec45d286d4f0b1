"""Removal of long strings that occur more than once, by sorting suffixes.

A byte is removed if a string of ``length`` bytes that covers it also starts
anywhere else.  Texts can be read as words too: then passages of so many words
are removed wherever they repeat, however few bytes they have.  All suffixes of
all texts would have to be sorted to find these strings; most of them are settled
earlier:

1. Every string of ``length`` bytes has a landmark, the lowest-hashed of its first
   short strings.  Neighbouring strings mostly share theirs and form a run.  Equal
   strings have equal landmarks, so a run whose landmark occurs once is unique, and
   a run whose whole text occurs twice is repeated throughout.
2. In the other runs, at the edges of repeated passages, the suffixes are range-
   partitioned by their leading bytes at sampled splitters, sorted within each
   bucket, key by key, and compared with their neighbours.  Suffixes are compared
   by their first 8 bytes and a 64-bit hash of their first ``length`` bytes.  Equal
   strings never lie on both sides of a splitter; within a bucket the comparison
   continues from one batch to the next.

Places in the words of a text are kept as ``~place``, so their sign tells them from
places in its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shingles import _BASE, _BASE_INVERSE, _SPACE, _powers, mix
from tessera.llm.texts import documents, stored, text_column, tidy

LANDMARK = 100  # bytes of a landmark
REACH = 100  # landmarks start within so many bytes of the string's start
WORDS = 1 << 15  # in a run's span: its places are words
_BYTE = mix(np.arange(1000, 1256, dtype=np.uint64))


class Strings:
    """Codes of the strings of one text, from running sums that any substring can be read from.

    ``units`` are the codes of the text's bytes or words, in which places and sizes count.
    """

    power = inverse = np.ones(1, np.uint64)

    def __init__(self, units: np.ndarray, landmark: int = LANDMARK, reach: int = REACH):
        self.size, self.landmark, self.reach = len(units), landmark, reach
        if self.size >= len(Strings.power):
            size = max(1 << 17, 2 * self.size)
            Strings.power, Strings.inverse = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        self.total = np.append(np.uint64(0), np.cumsum(units * self.power[:self.size]))

    def codes(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.inverse[start])

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First start and size of each run, its landmark's code, and the codes of all short strings.

        Runs also cover starts near the end of the text, where a landmark still
        fits but no string of full length, so that equal stretches of any two
        texts have the same landmarks.
        """
        landmark, reach = self.landmark, self.reach
        n = self.size - reach - landmark + 2
        short = self.codes(slice(0, n + reach - 1), slice(landmark, n + reach - 1 + landmark))
        # Lowest code of each reach places: from the end of one block and the start of the next.
        blocks = -(-len(short) // reach)
        padded = np.full(blocks * reach, np.iinfo(np.uint64).max, np.uint64)
        padded[:len(short)] = short
        padded = padded.reshape(blocks, reach)
        ahead = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(padded, axis=1).ravel()
        lowest = np.minimum(ahead[:n], behind[reach - 1:reach - 1 + n])
        new = np.append(True, lowest[1:] != lowest[:-1])
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, n))
        if (size > reach).any():  # the landmark itself repeats; cut such runs into pieces
            pieces = -(-size // reach)
            nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = np.repeat(first, pieces) + nth * reach
            size = np.diff(np.append(first, n))
        return first, size, lowest[first], short


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends; words are parted by ASCII white space."""
    edge = np.flatnonzero(np.diff(_SPACE[np.frombuffer(text, np.uint8)], prepend=True, append=True))
    return edge[::2], edge[1::2]


def readings(text: bytes, length: int, words: int | None) -> Iterator[tuple[int, int, Strings]]:
    """The text as bytes and, if ``words`` is given, as words: a flag, the length that counts, and the strings."""
    whole = Strings(_BYTE[np.frombuffer(text, np.uint8)])
    if whole.size >= length:
        yield 0, length, whole
    if words:
        begin, end = word_places(text)
        if len(begin) >= words:
            landmark = 1 + words // 4
            yield WORDS, words, Strings(whole.codes(begin, end), landmark, words - landmark + 1)


def _signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)


def _landmark_rows(length: int, words: int | None):
    def rows_of(doc: int, flag: int, length: int, s: Strings) -> list[np.ndarray]:
        first, size, mark, short = s.runs()
        size = np.clip(s.size - length + 1 - first, 0, size)  # strings of full length
        whole = s.codes(first, first + size + length * (size > 0) - (size > 0)) + size.astype(np.uint64)
        rows = [mark, whole, np.full(len(first), doc).astype(np.uint64), (first << 16 | flag | size).astype(np.uint64)]
        ordered = np.sort(short)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):  # strings of one run may be equal: let them meet a row of another text
            own = np.flatnonzero(np.isin(mark, twice))
            alone = mix(rows[2][own] * _BASE + rows[3][own])
            rows = [np.append(r, x) for r, x in zip(rows, (mark[own], alone, rows[2][own], np.zeros(len(own), np.uint64)))]
        return rows

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                out += [rows_of(doc, *reading) for reading in readings((text or "").encode("utf-8", "replace"), length, words)]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_signed(np.concatenate(c))) for c in zip(*out)], names=["mark", "whole", "doc", "span"])
    return apply


def _with_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], int, int]]:
    """Columns of each batch with one row of its neighbours; own rows are [from, to)."""
    held: list[np.ndarray] | None = None
    begun = 0
    for batch in batches:
        rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if not len(rows[0]):
            continue
        if held is not None:
            rows = [np.append(h, r) for h, r in zip(held, rows)]
        if len(rows[0]) - 1 > begun:
            yield rows, begun, len(rows[0]) - 1
        begun = min(1, len(rows[0]) - 1)
        held = [r[-2:] for r in rows]
    if held is not None:
        yield held, begun, len(held[0])


def _met(same: np.ndarray) -> np.ndarray:
    """Rows that equal the row before or after them; ``same[i]`` compares rows i and i + 1."""
    return np.append(False, same) | np.append(same, False)


def _judge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs whose landmark is repeated: 1 if all of the run is repeated, 2 if it must be compared."""
    for (mark, whole, doc, span), a, b in _with_neighbours(batches):
        near = mark[1:] == mark[:-1]
        equal = near & (whole[1:] == whole[:-1])
        state = _met(equal) + 2 * _met(near & ~equal)
        keep = _met(near) & (span != 0)
        keep[:a] = keep[b:] = False
        yield pa.RecordBatch.from_arrays([pa.array(doc[keep]), pa.array(span[keep]), pa.array(state[keep].astype(np.int32))],
                                         names=["doc", "span", "state"])


def _equal_suffixes(length: int, words: int | None):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (lead, code, doc, start), a, b in _with_neighbours(batches):
            keep = _met((lead[1:] == lead[:-1]) & (code[1:] == code[:-1]))
            keep[:a] = keep[b:] = False
            start = start[keep]
            end = np.where(start < 0, start - (words or 0), start + length)
            yield pa.RecordBatch.from_arrays([pa.array(doc[keep]), pa.array(start), pa.array(end)], names=["doc", "start", "end"])
    return apply


def _suffix_rows(length: int, words: int | None):
    """Suffixes of the runs that must be compared, without those that hold a unique landmark."""
    def open_starts(s: Strings, length: int, spans: np.ndarray, states: np.ndarray) -> np.ndarray:
        first, size, _, _ = s.runs()
        unique = ~np.isin(first, spans >> 16)
        dead = np.zeros(s.size + 2, np.int64)
        np.add.at(dead, np.maximum(first[unique] - (length - s.reach - s.landmark + 1), 0), 1)
        np.add.at(dead, first[unique] + size[unique], -1)
        open_runs = spans[states >= 2]
        wanted = np.zeros(s.size + 2, np.int64)
        np.add.at(wanted, open_runs >> 16, 1)
        np.add.at(wanted, (open_runs >> 16) + (open_runs & WORDS - 1), -1)
        return np.flatnonzero((np.cumsum(wanted) > 0) & (np.cumsum(dead) == 0))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for doc, packed, spans, states in zip(*(c.to_pylist() for c in batch.columns)):
                text, spans, states = unpack(packed), np.array(spans), np.array(states)
                for flag, size, s in readings(text, length, words):
                    own = (spans & WORDS) == flag
                    start = open_starts(s, size, spans[own], states[own])
                    if flag:
                        lead = _signed(s.codes(start, start + 1))
                    else:
                        data, lead = np.frombuffer(text, np.uint8), np.zeros(len(start), np.int64)
                        for k in range(8):
                            lead = lead << 8 | data[start + k]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(lead), pa.array(_signed(s.codes(start, start + size))), pa.array(np.full(len(start), doc, np.int64)),
                         pa.array(~start if flag else start)], names=["lead", "code", "doc", "start"])
    return apply


def cut(text: bytes, starts: list, ends: list) -> tuple[bytes, int, int]:
    """The text without the given ranges, how many bytes are gone, and in how many runs."""
    start, end = np.array(starts, np.int64), np.array(ends, np.int64)
    worded = start < 0
    if worded.any():
        begins, stops = word_places(text)
        start[worded], end[worded] = begins[~start[worded]], stops[~end[worded] - 1]
    depth = np.zeros(len(text) + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, end, -1)
    gone = np.cumsum(depth[:-1]) > 0
    return (np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()),
            int((gone & ~np.append(False, gone[:-1])).sum()))


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
                   words: int | None = None, carry: Column | None = None) -> DataFrame:
    """Cut repeated strings of ``length`` bytes out of every text, and repeated passages of ``words`` words.

    Returns ``id_col``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed``
    and ``n_spans`` (removed runs).  Every occurrence is removed, the first one
    too, also where two occurrences overlap.  Matches never cross texts.  Missing
    and empty texts keep nothing and lose nothing.  ``id_col`` must be unique.
    Passages are equal if their words are, whatever white space parts them (none are
    looked for without ``words``).  ``carry`` is passed on as column ``carried``.
    """
    ids = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    carried = [] if carry is None else [carry.alias("carried")]

    def make():
        pack = zstandard.ZstdCompressor(level=1).compress
        return lambda texts: {"packed": [pack((t or "").encode("utf-8", "replace")) for t in texts]}

    packed = docs.select(F.col(id_col).cast("long").alias("doc"),
                         text_column(make, "packed binary")(F.col(text_col))["packed"].alias("packed"), *carried)
    runs = stored(ids.mapInArrow(tidy(_landmark_rows(length, words)), "mark long, whole long, doc long, span long")
                  .repartition("mark").sortWithinPartitions("mark", "whole")
                  .mapInArrow(tidy(_judge_runs), "doc long, span long, state int"), "repeated-runs")
    known = runs.groupBy("doc").agg(F.collect_list("span").alias("spans"), F.collect_list("state").alias("states"))
    open_texts = packed.join(known.filter(F.exists("states", lambda s: s >= 2)), "doc")
    suffixes = stored(open_texts.select("doc", "packed", "spans", "states")
                      .mapInArrow(tidy(_suffix_rows(length, words)), "lead long, code long, doc long, start long"), "suffixes")
    equal = (suffixes.repartitionByRange("lead", "code").sortWithinPartitions("lead", "code")
             .mapInArrow(tidy(_equal_suffixes(length, words)), "doc long, start long, end long"))
    start, size = F.shiftright("span", 16), F.col("span").bitwiseAND(WORDS - 1)
    end = start + size - 1
    worded = F.col("span").bitwiseAND(WORDS) > 0
    whole = runs.filter((F.col("state").bitwiseAND(1) == 1) & (size > 0)).select(
        "doc", F.when(worded, F.bitwise_not(start)).otherwise(start).alias("start"),
        F.when(worded, F.bitwise_not(end + (words or 0))).otherwise(end + length).alias("end"))
    gone = equal.union(whole).groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def remove(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for texts, starts, ends in batches:
            rows = []
            for packed_text, a, b in zip(texts, starts, ends):
                text = unpack(packed_text)
                kept, removed, spans = (text, 0, 0) if a is None else cut(text, a, b)
                rows.append((kept, len(text), removed, spans))
            yield pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    passed_on = ["carried"] if carried else []
    return (packed.join(gone, "doc", "left")
            .select(F.col("doc").alias(id_col), remove("packed", "starts", "ends").alias("r"), *passed_on)
            .select(id_col, "r.*", *passed_on))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut strings of 400 bytes that occur twice from all documents; report sizes and a digest."""
    return remove_repeats(documents(spark, base_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
