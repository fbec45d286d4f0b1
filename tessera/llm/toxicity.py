"""Toxicity scores from a character n-gram linear classifier.

A text is the set of its lower-cased character n-grams.  Each n-gram is scaled
by its naive Bayes log-count ratio, the log of how much more often it occurs in
toxic than in other texts, and a logistic regression weighs the scaled n-grams.
The model is fitted on a bounded sample of labelled texts; texts of any length
are then scored whole, in parallel.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import bounded_sample, documents, text_column

BITS = 20  # n-grams are hashed to this many bits
LENGTHS = (4, 5, 6)  # in bytes of UTF-8
SAMPLE_ROWS = 3_000  # labelled texts used for fitting, of each class
SAMPLE_CHARS = 10_000_000  # characters of these texts, of each class; fewer texts are taken where they are longer


class Ngrams:
    """Turns a text into the distinct hashed n-grams that it holds."""

    def __init__(self):
        self.seen = np.zeros(1 << BITS, np.int32)

    def __call__(self, text: str | None) -> np.ndarray:
        raw = np.frombuffer(f" {text or ''} ".lower().encode("utf-8", "replace"), np.uint8)
        raw = raw.astype(np.uint64)
        found = []
        for n in LENGTHS:
            if len(raw) >= n:
                code = np.full(len(raw) - n + 1, n, np.uint64)
                for k in range(n):
                    code = (code << np.uint64(8)) | raw[k:len(raw) - n + 1 + k]
                found.append(code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS))
        if not found:
            return np.zeros(0, np.int64)
        at = np.concatenate(found).astype(np.int64)
        nth = np.arange(len(at), dtype=np.int32)
        self.seen[at] = nth  # the last occurrence of each n-gram stays
        return at[self.seen[at] == nth]


def fit(texts: list[str], toxic: np.ndarray, share: float | None = None,
        steps: int = 100) -> tuple[np.ndarray, float]:
    """Weights of the hashed n-grams and the intercept.

    ``share`` is the share of toxic texts in the population, where the sample
    has another one.  With one class only, all scores are that class's share.
    """
    toxic = np.asarray(toxic, bool)
    weights = np.zeros(1 << BITS, np.float32)
    share = min(max(toxic.mean() if share is None else share, 0.01), 0.99) if len(toxic) else 0.01
    prior = float(np.log(share / (1 - share)))
    if not len(toxic) or toxic.all() or not toxic.any():
        return weights, prior
    ngrams = Ngrams()
    sets, held = [], np.zeros((2, 1 << BITS), np.int32)
    for text, label in zip(texts, toxic.astype(int)):
        sets.append(ngrams(text).astype(np.int32))
        held[label, sets[-1]] += 1
    with_0, with_1 = held
    n1, n0 = toxic.sum(), (~toxic).sum()
    p1, p0 = (with_1 + 1) / (n1 + 2), (with_0 + 1) / (n0 + 2)
    ratio = np.log(p1 / p0)
    # An n-gram whose ratio could be chance only adds noise.
    error = np.sqrt((1 - p1) / (with_1 + 1) + (1 - p0) / (with_0 + 1))
    used = np.flatnonzero(np.abs(ratio) > 4 * error)
    column = np.full(1 << BITS, -1)
    column[used] = np.arange(len(used))
    sets = [c[c >= 0] for c in (column[s] for s in sets)]
    col, row, scale = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets]), ratio[used]
    value = scale[col]
    balance = np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean())) / len(toxic)
    w, bias = np.zeros(len(used)), prior
    mean_w, mean_b, var_w, var_b = np.zeros(len(used)), 0.0, np.zeros(len(used)), 0.0
    for step in range(1, steps + 1):  # Adam on the penalised log loss
        z = np.bincount(row, value * w[col], len(toxic)) + bias
        slope = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic) * balance
        g = np.bincount(col, value * slope[row], len(used)) + 1e-4 * w
        b = slope.sum()
        mean_w, mean_b = 0.9 * mean_w + 0.1 * g, 0.9 * mean_b + 0.1 * b
        var_w, var_b = 0.99 * var_w + 0.01 * g * g, 0.99 * var_b + 0.01 * b * b
        rate, fix = 0.05 / (1 - 0.9 ** step), 1 - 0.99 ** step
        w -= rate * mean_w / (np.sqrt(var_w / fix) + 1e-9)
        bias -= rate * mean_b / (np.sqrt(var_b / fix) + 1e-9)
    weights[used] = w * scale
    return weights, float(bias)


def train(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic",
          key: str = "doc_id") -> tuple[np.ndarray, float]:
    """Fit on a sample of labelled texts of each class, long ones included.

    It holds about SAMPLE_ROWS texts or SAMPLE_CHARS characters of a class,
    whichever is less.  Rows without a label or text are left out.  The sample is chosen by id; only
    its texts are moved.
    """
    known = docs.select(key, F.length(text_col).alias("_size")).filter("_size IS NOT NULL").join(
        labels.filter(F.col(label_col).isin(0, 1)).select(key, label_col), key)
    classes = {r[0]: (r[1], r[2]) for r in known.groupBy(label_col).agg(F.count("_size"), F.avg("_size")).collect()}
    shares = {label: n for label, (n, _) in classes.items()}
    rows = int(min([SAMPLE_ROWS, *(SAMPLE_CHARS / max(size, 1) for _, size in classes.values())]))
    chosen = bounded_sample(known, label_col, key, max(rows, 1))
    chosen = docs.sparkSession.createDataFrame(chosen.select(key, label_col).toPandas(), f"{key} long, {label_col} int")
    rows = docs.select(key, text_col).join(F.broadcast(chosen), key).toPandas().sort_values(key)
    return fit(list(rows[text_col]), rows[label_col].to_numpy() == 1,
               shares.get(1, 0) / max(1, sum(shares.values())))


def toxicity(model: tuple[np.ndarray, float]) -> Callable[[Column], Column]:
    """A column function: the score from 0 to 1 of a text; missing texts score as empty ones."""
    weights, bias = model
    used = np.flatnonzero(weights).astype(np.int32)
    packed = (used, weights[used], bias)

    def make():
        at, some, start = packed
        full, ngrams = np.zeros(1 << BITS, np.float32), Ngrams()
        full[at] = some

        def apply(texts):
            z = np.array([full[ngrams(t)].sum(dtype=np.float64) + start for t in texts])
            return {"score": 1 / (1 + np.exp(-np.clip(z, -500, 500)))}
        return apply

    score = text_column(make, "score double")
    return lambda text: score(text)["score"]


def learnable_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labels that may be learned from: those outside the held-out fifth."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", "toxic")
    return labels.filter(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the labels is held out for measuring."""
    docs = documents(spark, base_dir)
    score = toxicity(train(docs, learnable_labels(spark, base_dir)))
    return (docs.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
                    score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
