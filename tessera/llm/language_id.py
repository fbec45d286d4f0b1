"""Language identification by compression.

Each language has a dictionary of raw text.  A text belongs to the language
whose dictionary lets zstandard encode it in the fewest bytes; where the next
language does nearly as well, the answer is not accepted.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import bounded_sample, documents, text_column

UNDETERMINED = "und"
SAMPLE_ROWS = 300  # texts of each language that its dictionary is made from
DICTIONARY_BYTES = 120_000
EXCERPTS = 4  # pieces taken from a sampled text
BLOCK = 12_000  # characters that are encoded at a time, so that long texts use the dictionary too
MARGIN = 0.002  # the next language must need this much more for an answer to be accepted
LEVEL = 6


def dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 key: str = "doc_id") -> dict[str, bytes]:
    """Raw dictionary text of each language, from a bounded sample of labelled rows.

    The sampled texts of a language share DICTIONARY_BYTES evenly.  Each gives
    EXCERPTS pieces from places all over it, so a shared opening teaches little.
    Rows without text or language are left out.
    """
    known = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    rows = bounded_sample(known.select(F.col(key).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")),
                          "lang", "id", SAMPLE_ROWS)
    size = f"CAST(ceil({DICTIONARY_BYTES // EXCERPTS} / least(stratum_rows, {SAMPLE_ROWS})) AS int)"
    place = f"CAST(pmod(xxhash64(id, {{}}), greatest(length(text) - {size}, 0) + 1) AS int) + 1"
    parts = F.concat_ws("\n", *[F.expr(f"substring(text, {place.format(k)}, {size})") for k in range(EXCERPTS)])
    rows = rows.select("id", "lang", parts.alias("part")).toPandas().sort_values(["id", "part"])
    return {str(lang): "\n".join(part["part"]).lower().encode()[:DICTIONARY_BYTES] for lang, part in rows.groupby("lang")}


class LanguageModel:
    """Encodes texts with every dictionary and compares the sizes."""

    def __init__(self, texts: dict[str, bytes]):
        self.languages = sorted(texts)
        self.encoders = []
        for lang in self.languages:
            raw = zstandard.ZstdCompressionDict(texts[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=LEVEL)
            self.encoders.append(zstandard.ZstdCompressor(
                dict_data=raw, level=LEVEL, write_content_size=False, write_dict_id=False))
        self.letter = regex.compile(r"\p{L}").search

    def __call__(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score and whether the answer is accepted."""
        if not text or not self.letter(text) or not self.languages:
            return UNDETERMINED, 0.0, False
        text = text.lower()
        blocks = [text[k:k + BLOCK].encode("utf-8", "replace") for k in range(0, len(text), BLOCK)]
        sizes = np.array([sum(len(e.compress(b)) for b in blocks) for e in self.encoders], float)
        best = int(sizes.argmin())
        others = np.delete(sizes, best)
        # Each byte saved makes the language twice as likely, up to the size of a sentence.
        score = 1 / np.exp2(-np.minimum(sizes - sizes[best], 60) / 4).sum()
        accepted = not len(others) or others.min() > sizes[best] * (1 + MARGIN)
        return self.languages[best], float(score), bool(accepted)


def language(texts: dict[str, bytes]) -> Callable[[Column], Column]:
    """A column function: struct of ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    Texts that are missing or have no letter are undetermined, with score 0.
    """
    def make():
        model = LanguageModel(texts)

        def apply(batch):
            return dict(zip(("lang_pred", "score", "accepted"), zip(*map(model, batch)))) if batch else {
                "lang_pred": [], "score": [], "accepted": []}
        return apply

    return text_column(make, "lang_pred string, score double, accepted boolean")


def learnable(docs: DataFrame) -> DataFrame:
    """The rows that may be learned from: those outside the held-out third."""
    return docs.filter(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of every document; a third is held out for measuring."""
    docs = documents(spark, base_dir)
    predict = language(dictionaries(learnable(docs)))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return (docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text")).alias("r"))
            .select("doc_id", "held_out", "r.*"))
