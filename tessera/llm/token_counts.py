"""Token counts with a whole-token shortcut, for sentencepiece BPE models.

No piece of such a vocabulary holds a word mark after another character, so
merges never cross the start of a word, and words can be counted one by one.
Vocabulary strings that the model encodes alone as one token are proved once,
before any text is read.  Words among them count as one; only the others are
merged, each once per task.
"""

from __future__ import annotations

import functools
import os

import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import documents, text_column

MARK = "▁"  # stands for a space in the vocabulary
MAX_CACHED = 600_000  # words that one worker remembers


def whole_tokens(model: bytes) -> frozenset[str]:
    """The words (without their leading mark) that the model encodes as one token.

    Raises ValueError if a piece could span two words, as counting word by word
    would then be wrong.
    """
    coder = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [coder.id_to_piece(i) for i in range(coder.get_piece_size())]
    if any(MARK in p.lstrip(MARK) for p in pieces):
        raise ValueError("a vocabulary piece spans two words")
    words = [p[1:].replace(MARK, " ") for p in pieces if p.startswith(MARK) and p != MARK]
    return frozenset(w for w, ids in zip(words, coder.encode(words, num_threads=1)) if len(ids) == 1)


class TokenCounter:
    """Counts the tokens of texts as the model's own encoder would give them."""

    def __init__(self, model: bytes, whole: frozenset[str]):
        self.coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.whole = dict.fromkeys(whole, 1)
        self.known = dict(self.whole)
        # A run of spaces belongs to the word after it; the first space is the word's mark.
        self.words = regex.compile(" ( *[^ ]+)| ( *)$").findall

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        text = text.replace(MARK, " ")
        end = 0
        if text[0] == " " or text[-1] == " " or "  " in text:
            found = self.words(" " + text)
            words = [w for w, _ in found if w]
            if text[-1] == " ":  # the run at the end has no word; its own first mark counts
                spaces = len(text) - len(text.rstrip(" ")) + (not words)
                end = len(self.coder.encode(" " * (spaces - 1))) if spaces > 1 else 1
        else:
            words = text.split(" ")
        new = list(set(words).difference(self.known))
        if new:
            if len(self.known) > MAX_CACHED:
                self.known = dict(self.whole)
                new = list(set(words).difference(self.known))
            self.known.update(zip(new, map(len, self.coder.encode(new, num_threads=1))))
        return end + sum(map(self.known.__getitem__, words))


@functools.lru_cache(maxsize=1)
def shared_counter(model: bytes, whole: frozenset[str]) -> TokenCounter:
    """One counter per worker process, so that tasks share the words it has merged."""
    return TokenCounter(model, whole)


def token_counts(docs: DataFrame, model: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Size and token count of every text: ``id_col``, ``n_bytes``, ``n_tokens``.

    Missing and empty texts have 0 of both; repeated rows are counted one by one;
    an empty table gives an empty result.
    """
    whole = whole_tokens(model)

    def make():
        counter = shared_counter(model, whole)
        return lambda texts: {"n_tokens": [counter.count(t) for t in texts]}

    count = text_column(make, "n_tokens long")
    return docs.select(
        F.col(id_col), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        count(F.col(text_col))["n_tokens"].alias("n_tokens"))


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Count the tokens of every document and mark those over a model's context length."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    counts = token_counts(documents(spark, base_dir), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
