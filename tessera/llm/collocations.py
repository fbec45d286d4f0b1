"""Phrases whose words occur together more often than chance, mined level by level.

A phrase can only be frequent if the phrase without its last word and the one
without its first word are.  So phrases of n words are looked for only where such
a phrase of n - 1 words occurs and is followed by another one.  The known phrases
are sent to the tasks as double-array tries: numpy moves the states of all text
positions through a trie at the same time, one word per step, and the positions
that arrive are counted by phrase and next word.  Spark sums the tasks' counts.

A trie holds a bounded number of phrases.  Where there are more, they are dealt
to several tries and the texts are read once for each.  Words and phrases are
compared by 64-bit codes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shingles import WordCodes, mix, ngrams
from tessera.llm.texts import documents, slices, stored

LONGEST = 5  # words in a phrase
LEAST = 100  # occurrences of a phrase
BEST = 2000  # phrases reported for each language
TRIE_PHRASES = 500_000  # phrases in one trie: at most about 30 MB are sent to a task
FILTER_BITS = 25  # size of the filter for the ends of phrases: 4 MB, whatever it holds
UNKNOWN = "und"
FLUSH = 500_000  # distinct words counted in a task before it passes them on

# A piece ends at these characters.  "?" stands for all of them, as no word can hold it.
PIECE_END = re.compile(r"[.,;:!?\n\v\f\r]+")


def marked(text: str | None) -> str:
    """The text with a lone "?" between its pieces."""
    return PIECE_END.sub(" ? ", text or "")


def lowered(text: str) -> bytes:
    """UTF-8 with only A-Z lower-cased."""
    return text.encode("utf-8", "replace").lower()


class Trie:
    """A double-array trie over phrases given as rows of word codes, each below a root's own symbol.

    The child of state s by symbol c is ``base[s] + c`` if ``check`` of that place is s.
    """

    def __init__(self, roots: np.ndarray, codes: np.ndarray):
        self.words = np.unique(codes)
        self.first = len(self.words) + 1  # symbols of the roots follow those of the words; 0 is an unknown word
        symbols = np.column_stack([self.first + roots, np.searchsorted(self.words, codes) + 1])
        alphabet = int(self.first + roots.max(initial=0) + 1)
        # Nodes level by level: the parent of each, and the symbol that leads to it.
        at, parents, steps, nodes = np.zeros(len(symbols), np.int64), [], [], 1
        for column in symbols.T:
            pairs, at = np.unique(at * alphabet + column, return_inverse=True)
            at = at + nodes
            parents.append(pairs // alphabet)
            steps.append(pairs % alphabet)
            nodes += len(pairs)
        parent, step = np.concatenate(parents), np.concatenate(steps)
        order = np.argsort(parent, kind="stable")
        heads, begin, fanout = np.unique(parent[order], return_index=True, return_counts=True)
        rng = np.random.default_rng(0)
        size = alphabet + 3 * nodes
        used = np.zeros(size + alphabet, bool)
        used[0] = True
        place, base = np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
        for k in np.argsort(-fanout, kind="stable"):  # those with most children need the most room
            own = order[begin[k]:begin[k] + fanout[k]]
            while True:
                tries = rng.integers(0, size, 16)
                free = np.flatnonzero(~used[tries[:, None] + step[own]].any(axis=1))
                if len(free):
                    break
                size += size // 8
                used = np.append(used, np.zeros(size + alphabet - len(used), bool))
            base[heads[k]] = tries[free[0]]
            place[own + 1] = tries[free[0]] + step[own]  # node 0 is the start
            used[place[own + 1]] = True
        self.base, self.check = np.zeros(len(used), np.int32), np.full(len(used), -1, np.int32)
        self.base[place] = base
        self.check[place[1:]] = place[parent]
        self.phrase = np.full(len(used), -1, np.int32)  # of accepting states: the row of the phrase
        self.phrase[place[at]] = np.arange(len(symbols))

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        """The symbol of each word, 0 for words in no phrase."""
        if not len(self.words):
            return np.zeros(len(codes), np.int64)
        at = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
        return np.where(self.words[at] == codes, at + 1, 0)

    def follow(self, state: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the states have a child by their symbol, and those children."""
        to = self.base[state] + symbol
        there = np.flatnonzero((self.check[to] == state) & (symbol > 0))
        return there, to[there]


def _bits(codes: np.ndarray) -> np.ndarray:
    return (mix(codes) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in each ``lang`` of ``docs`` (lang, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}

        def out():
            for lang, found in held.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(list(found), pa.binary()).cast(pa.string()),
                     pa.array(list(found.values()), pa.int64())], ["lang", "phrase", "a"])
            held.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                words = held.setdefault(lang, Counter())
                words.update(lowered(PIECE_END.sub(" ", text.as_py() or "")).split())
                if len(words) > FLUSH:
                    yield from out()
        yield from out()

    return docs.mapInArrow(count, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(
        F.sum("a").alias("a"))


def _codes(phrases: pd.Series, n: int) -> np.ndarray:
    return WordCodes()(phrases.tolist())[0].reshape(-1, n)


def longer(docs: DataFrame, known: DataFrame, n: int, least: int) -> DataFrame:
    """Phrases (id, next word's code, a) of ``n`` + 1 words with at least ``least`` occurrences.

    ``known`` has all such phrases of ``n`` words: id, lang, phrase.
    """
    context = docs.sparkSession.sparkContext
    parts = max(1, -(-known.count() // TRIE_PHRASES))
    ends = np.zeros(1 << FILTER_BITS, bool)
    found = []

    def part(k: int) -> pd.DataFrame:
        return known.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) == k).select("id", "lang", "phrase").toPandas()

    for k in range(parts):
        for codes in _codes(part(k)["phrase"], n):
            ends[_bits(ngrams(codes, n))] = True
    sent_ends = context.broadcast(np.packbits(ends))
    for k in range(parts):
        rows = part(k)
        langs = {lang: i for i, lang in enumerate(sorted(rows["lang"].unique()))}
        sent = context.broadcast((Trie(rows["lang"].map(langs).to_numpy(np.int64), _codes(rows["phrase"], n)),
                                  rows["id"].to_numpy(np.int64), langs))

        def count(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            (trie, ids, langs), end, words = sent.value, sent_ends.value, WordCodes()
            for batch in batches:
                texts = batch.to_pylist()
                for some in slices([marked(r["text"]) if r["lang"] in langs else "" for r in texts]):
                    langs_here, texts = [r["lang"] for r in texts[:len(some)]], texts[len(some):]
                    yield _followed(trie, ids, langs, end, *words(some), langs_here, n)

        found.append(docs.mapInArrow(count, "id long, next long, a long"))
    total = found[0]
    for more in found[1:]:
        total = total.union(more)
    return total.groupBy("id", "next").agg(F.sum("a").alias("a")).filter(F.col("a") >= least)


def _followed(trie: Trie, ids: np.ndarray, langs: dict[str, int], end: np.ndarray, codes: np.ndarray,
              starts: np.ndarray, texts: list[str], n: int) -> pa.RecordBatch:
    """Count the phrases of ``trie`` by the word that follows them.

    A text's last phrase is followed by nothing, and the mark between pieces is in
    no phrase.
    """
    symbol = trie.symbols(codes)
    root = np.array([langs.get(lang, -trie.first) for lang in texts], np.int64) + trie.first
    last = np.repeat(starts[1:], np.diff(starts))  # where the text of each word ends
    at = np.flatnonzero(np.arange(len(codes)) + n < last)
    there, state = trie.follow(np.zeros(len(at), np.int64), np.repeat(root, np.diff(starts))[at])
    at = at[there]
    for k in range(n):
        there, state = trie.follow(state, symbol[at + k])
        at = at[there]
    if len(at):
        bit = _bits(ngrams(codes, n))[at + 1]  # the phrase of n words that ends with the next word
        there = np.flatnonzero(end[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1)
        at, state = at[there], state[there]
    phrase, following = trie.phrase[state], codes[at + n] if len(at) else codes[:0]
    _, some, group = np.unique(mix(following + phrase.astype(np.uint64)) ^ following, return_index=True, return_inverse=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[phrase[some]]), pa.array(following[some].view(np.int64)), pa.array(np.bincount(group, minlength=len(some)))],
        ["id", "next", "a"])


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words with at least ``least`` occurrences, and each language's words.

    The first table has lang, phrase, words and a; the second lang and n.
    """
    @F.pandas_udf("long")
    def code(words: pd.Series) -> pd.Series:
        return pd.Series(_codes(words, 1)[:, 0].view(np.int64))

    def numbered(df: DataFrame) -> DataFrame:
        return stored(df.withColumn("id", F.monotonically_increasing_id()), "phrases")

    every = stored(word_counts(docs), "phrases")
    words = numbered(every.filter(F.col("a") >= least).withColumn("next", code("phrase")))
    levels = [words.drop("next")]
    following = words.select("lang", "next", F.col("phrase").alias("_word"))
    for n in range(1, longest):
        if levels[-1].isEmpty():
            break
        found = longer(docs, levels[-1], n, least).join(levels[-1].select("id", "lang", "phrase"), "id")
        levels.append(numbered(found.join(following, ["lang", "next"]).select(
            "lang", F.concat_ws(" ", "phrase", "_word").alias("phrase"), "a")))
    out = None
    for n, level in enumerate(levels, 1):
        level = level.select("lang", "phrase", F.lit(n).alias("words"), "a")
        out = level if out is None else out.union(level)
    return out, every.groupBy("lang").agg(F.sum("a").alias("n"))


def scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of two words and more with the counts and the score of their weakest cut.

    A phrase that only occurs inside one longer phrase is left out.
    """
    several = phrases.filter("words > 1")
    # A longer phrase that is as frequent makes the ones between as frequent too, so one more word is enough.
    inside = phrases.filter("words > 2").select("lang", "a", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"))
    cuts = several.join(inside, ["lang", "phrase", "a"], "left_anti").withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    left = phrases.select("lang", F.col("phrase").alias("_left"), F.col("a").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("_right"), F.col("a").alias("r"))
    whole = "CAST({} AS decimal(19, 0))"
    score = F.expr(f"(1000 * {whole.format('a')} * {whole.format('n')}) div ({whole.format('l')} * {whole.format('r')})")
    return (cuts.withColumn("_left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("_right", F.expr("substring_index(phrase, ' ', k - words)"))
            .join(left, ["lang", "_left"]).join(right, ["lang", "_right"]).join(totals, "lang")
            .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Only the two named columns are read.  Missing languages count as ``und``,
    missing texts as empty; equal scores are ranked by count, then by phrase.  An
    empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    phrases, totals = frequent_phrases(texts, least)
    rank = F.expr("row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)").cast("long")
    return (scored(phrases, totals).withColumn("rank", rank).filter(F.col("rank") <= best)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return collocations(documents(spark, base_dir))
