"""Near-duplicate passages by the word sequences they must share.

A text is a sequence of word 5-grams.  Two passages of 50 words or more that are
80 percent similar have 20 5-grams in a row in common, so they share a key: the
lowest-hashed of every few neighbouring sequences of ten 5-grams.  Texts with the
same key are linked in a chain, each with the one before it by id, so that a
passage in many texts costs one comparison a text.

Part of a passage may be a notice that many other texts carry, which then stand
between two texts in the chain.  So where a key occurs three times or more, texts are
also linked by longer keys: each sequence as long as the shortest passage, which only
texts that share a passage have in common, and each two keys that lie close together,
for passages with a change between them.  Where the surroundings of a key equal those
of the one before it, in the same text or another, none are needed: that one stands
for both.  Linked texts are compared 5-gram by 5-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.shingles import WordCodes, mix, ngrams
from tessera.llm.suffix_dedup import _signed
from tessera.llm.texts import documents, slices, stored

RUN = 10  # 5-grams of a key
REACH = 11  # neighbouring sequences of which the lowest-hashed is a key
GAP = 12  # 5-grams that may differ in a row inside a passage; two changed words make ten


def _lowest(runs: np.ndarray) -> np.ndarray:
    """For each few neighbouring sequences, the place of the lowest-hashed."""
    near = np.lib.stride_tricks.sliding_window_view(runs, min(REACH, len(runs)))
    return near.argmin(axis=1) + np.arange(len(near))


def longer_keys(grams: np.ndarray, place: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and codes of the longer keys of one text; ``place`` has its sorted open keys."""
    runs = ngrams(grams, RUN)
    is_open = np.zeros(len(runs), bool)
    is_open[place] = True
    # A sequence with a key that is not open is linked there.  Only keys that the sequence
    # itself decides count, as these are the same in every text that holds it.
    closed = np.append(0, np.cumsum(~is_open[_lowest(runs)]))
    inside = max(least - RUN - REACH + 2, 1)
    whole = np.flatnonzero(closed[inside:] == closed[:-inside])[:len(grams) - least + 1]
    places, codes, runs = [whole], [ngrams(grams, least)[whole]], runs[place]
    for k in range(1, len(place)):
        close = np.flatnonzero(place[k:] - place[:-k] <= least)
        if not len(close):
            break
        places.append(place[close])
        codes.append(mix(runs[close] + mix(runs[close + k])))
    code, first = np.unique(np.concatenate(codes), return_index=True)  # once a text, as texts are linked
    return np.concatenate(places)[first], code


def _batch(rows: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], names=["code", "doc", "place", "around"])


def _key_rows(n: int, least: int):
    """The keys of each text, with a code of all passages of the least length around each."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCodes()
        for batch in batches:
            docs, texts = (c.to_pylist() for c in batch.columns)
            done = 0
            for part in slices(texts, 500_000):
                words, starts = coder(part)
                out = []
                for k in range(len(part)):
                    grams = ngrams(words[starts[k]:starts[k + 1]], n)
                    if len(grams) >= least:
                        runs = ngrams(grams, RUN)
                        place = np.unique(_lowest(runs))
                        total = np.append(np.uint64(0), np.cumsum(grams * coder.power[:len(grams)]))
                        a, b = np.maximum(place - max(least - RUN, 0), 0), np.minimum(place + least, len(grams))
                        around = mix((total[b] - total[a]) * coder.inverse[a] + (place - a).astype(np.uint64))
                        out.append((_signed(runs[place]), np.full(len(place), docs[done + k]), place.astype(np.int32), _signed(around)))
                done += len(part)
                if out:
                    yield _batch(out)
    return apply


def _longer_key_rows(n: int, least: int):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCodes()
        for batch in batches:
            for doc, text, places in zip(*(c.to_pylist() for c in batch.columns)):
                place, code = longer_keys(ngrams(coder([text])[0], n), np.sort(places), least)
                yield _batch([(_signed(code), np.full(len(code), doc), place.astype(np.int32), np.zeros(len(code), np.int64))])
    return apply


def _with_two_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], int, int]]:
    """Columns of each batch with two rows of its neighbours on each side; own rows are [from, to)."""
    held, begun = None, 0
    for batch in batches:
        rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        held = rows if held is None else [np.append(h, r) for h, r in zip(held, rows)]
        end = len(held[0]) - 2
        if end > begun:
            yield held, begun, end
            first = max(end - 2, 0)
            held, begun = [h[first:] for h in held], end - first
    if held is not None and begun < len(held[0]):
        yield held, begun, len(held[0])


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys sorted by code and text, each with the one before it if that is of another text.

    A key is open if its code occurs three times or more and its surroundings differ
    from those of the one before it.
    """
    for (code, doc, place, around), a, b in _with_two_neighbours(batches):
        same = np.concatenate([[False, False], code[1:] == code[:-1], [False, False]])  # same[i + 1]: rows i - 1 and i
        before, after = same[1:-2], same[2:-1]
        often = (before & after) | (before & same[:-3]) | (after & same[3:])
        is_open = often & ~(before & np.append(False, around[1:] == around[:-1]))
        linked = before & np.append(False, doc[1:] != doc[:-1])
        at = np.flatnonzero(linked | is_open)
        at = at[(at >= a) & (at < b)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[at]), pa.array(place[at]), pa.array(doc[at - 1], mask=~linked[at]), pa.array(place[at] - place[at - 1]), pa.array(is_open[at])],
            names=["a", "place", "b", "shift", "open"])


def _linked(rows: DataFrame) -> DataFrame:
    return (rows.repartition("code").sortWithinPartitions("code", "doc", "place")
            .mapInArrow(_chain, "a long, place int, b long, shift int, open boolean"))


def regions(place: list, shift: list, least: int) -> list[dict]:
    """Where two texts may share passages: the surroundings of the places where they meet, joined."""
    out: list[dict] = []
    for p, s in sorted(zip(place, shift)):
        a, b = p - least, p + 2 * least
        if out and a <= out[-1]["stop"]:
            last = out[-1]
            last["stop"] = b
            last["low"], last["high"] = min(last["low"], a - s), max(last["high"], b - s)
        else:
            out.append({"begin": a, "stop": b, "low": a - s, "high": b - s})
    return out


def matches(a: np.ndarray, b: np.ndarray, least: int, percent: int) -> list[tuple[int, int, int, int, float]]:
    """Passages of ``a`` and ``b`` (5-gram codes) that are similar enough: both ranges and similarity."""
    out, todo = [], [np.flatnonzero(np.isin(a, b))]
    while todo:
        run = todo.pop()
        if not len(run) or run[-1] + 1 - run[0] < least:
            continue
        i, j = int(run[0]), int(run[-1]) + 1
        there = np.flatnonzero(np.isin(b, a[i:j]))
        there = max(np.split(there, np.flatnonzero(np.diff(there) > GAP) + 1), key=len)
        k, m = int(there[0]), int(there[-1]) + 1
        x, y = np.unique(a[i:j]), np.unique(b[k:m])
        both = len(np.intersect1d(x, y, assume_unique=True))
        union = len(x) + len(y) - both
        gaps = np.diff(run)
        if 100 * both >= percent * union and gaps.max(initial=1) <= GAP:
            out.append((i, j, k, m, both / union))
        elif gaps.max(initial=1) > 1:  # look on both sides of what differs most
            at = int(gaps.argmax()) + 1
            todo += [run[:at], run[at:]]
    return out


def repeated_passages(docs: DataFrame, words: int = 50, percent: int = 80, n: int = 5,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least ``words`` words that nearly recur in another text.

    Returns one row per pair found: ``id_col`` and ``other_id`` (the smaller id),
    the first word and the word after the last in each text, the similarity of
    their 5-grams, and ``group_id``, the smallest id that such pairs lead to.  Texts
    that share a passage are linked in a chain, so all of them have the same group.
    Missing, empty and shorter texts have no passages, an empty table has no rows.
    ``id_col`` must be unique.
    """
    least = words - n + 1
    ids = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    columns = "code long, doc long, place int, around long"
    short = stored(_linked(ids.mapInArrow(_key_rows(n, least), columns)), "passage-keys")
    recurring = short.filter("open").groupBy(F.col("a").alias("doc")).agg(F.collect_list("place").alias("places"))
    longer = _linked(ids.join(recurring, "doc").select("doc", "text", "places").mapInArrow(_longer_key_rows(n, least), columns))
    met = short.union(longer).filter("b IS NOT NULL")

    @F.udf("array<struct<begin: int, stop: int, low: int, high: int>>")
    def joined(place, shift):
        return regions(place, shift, least)

    places = met.groupBy("a", "b").agg(F.collect_list("place").alias("place"), F.collect_list("shift").alias("shift"))
    found = stored(places.select("a", "b", F.explode_outer(joined("place", "shift")).alias("r"))
                   .filter("r IS NOT NULL").select("a", "b", "r.*"), "passages")
    sides = found.select(F.col("a").alias("doc"), F.struct("a", "b", "begin", F.lit(0).alias("side"), F.col("begin").alias("i"), F.col("stop").alias("j")).alias("w"))
    sides = sides.union(found.select("b", F.struct("a", "b", "begin", F.lit(1), "low", "high")))
    wanted = sides.groupBy("doc").agg(F.collect_list("w").alias("w"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCodes()
        for batch in batches:
            for text, asked in zip(*(c.to_pylist() for c in batch.columns)):
                grams = _signed(ngrams(coder([text])[0], n))
                yield pa.RecordBatch.from_pylist(
                    [{"a": w["a"], "b": w["b"], "begin": w["begin"], "side": w["side"], "first": max(w["i"], 0),
                      "grams": grams[max(w["i"], 0):max(w["j"], 0)]} for w in asked], schema=rows)

    rows = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("begin", pa.int32()), ("side", pa.int32()),
                      ("first", pa.int32()), ("grams", pa.list_(pa.int64()))])
    parts = (ids.join(wanted, "doc").select("text", "w")
             .mapInArrow(extract, "a long, b long, begin int, side int, first int, grams array<long>"))
    pairs = parts.groupBy("a", "b", "begin").agg(*[
        F.max(F.when(F.col("side") == s, F.struct("first", "grams"))).alias(c) for s, c in ((0, "x"), (1, "y"))])

    @F.pandas_udf("array<struct<start: int, end: int, other_start: int, other_end: int, similarity: double>>")
    def verified(i: pd.Series, x: pd.Series, k: pd.Series, y: pd.Series) -> pd.Series:
        # Places are 5-grams; the last one ends n - 1 words later.
        return pd.Series([[{"start": p + a, "end": p + b + n - 1, "other_start": q + c, "other_end": q + d + n - 1, "similarity": s}
                           for a, b, c, d, s in matches(np.asarray(u), np.asarray(v), least, percent)]
                          for p, u, q, v in zip(i, x, k, y)])

    alike = stored(pairs.select("a", "b", F.explode_outer(verified("x.first", "x.grams", "y.first", "y.grams")).alias("r"))
                   .filter("r IS NOT NULL").select("a", "b", "r.*").distinct(), "similar-passages")
    return (alike.join(components(alike), F.col("a") == F.col("node"))
            .select(F.col("a").alias(id_col), F.col("b").alias("other_id"), "start", "end", "other_start", "other_end",
                    "similarity", F.col("component").alias("group_id")))


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find passages of 50 words or more that nearly recur across documents."""
    return repeated_passages(documents(spark, base_dir))
