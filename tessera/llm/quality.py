"""Quality rules whose thresholds carry a guarantee.

Each rule rejects texts on one measured rate.  Its cutoff is chosen per stratum
(language) on labelled texts: starting from the mildest cutoff, stricter ones are
tested in turn, and a cutoff is certified only while the exact binomial bound on
the share of good texts that it would reject stays below the allowed share.  As
cutoffs of one rule are tested in a fixed order, only the number of rules and
strata needs a multiple-testing correction.  A rule without enough labelled texts
in a stratum has no certified cutoff there and rejects nothing.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import documents, stored, text_column

SYMBOLS = "#*$%&|<>"
FALSE_REJECTION = 0.05  # allowed share of good texts rejected, over all rules together
ERROR = 0.05  # allowed chance that any certified cutoff breaks its share
STEPS = 64  # cutoffs per rule, from 1 (mildest) down to 1 / STEPS


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated 3-word windows.

    Words are runs of characters other than ASCII white space.  A missing text
    has none of anything.
    """
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode("utf-8", "replace").split()
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
    repeated = 0
    if len(words) > 3:
        codes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
        codes *= np.uint64(0x9E3779B97F4A7C15)
        codes ^= codes >> np.uint64(32)
        windows = (codes[:-2] * np.uint64(0xBF58476D1CE4E5B9) + codes[1:-1]) * np.uint64(
            0x94D049BB133111EB) + codes[2:]
        ordered = np.sort(windows)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            at = np.flatnonzero(np.isin(windows, twice))
            covered = np.zeros(len(words), bool)
            for k in range(3):
                covered[at + k] = True
            repeated = int(covered.sum())
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


def measures(docs: DataFrame, *keep: str, text_col: str = "text") -> DataFrame:
    """The ``keep`` columns and the five measures of each text."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def make():
        return lambda texts: {n: v for n, v in zip(names, np.array(
            [measure(t) for t in texts], np.int64).reshape(-1, 5).T)}

    columns = text_column(make, ", ".join(f"{n} long" for n in names))
    return docs.select(*keep, columns(F.col(text_col)).alias("r")).select(*keep, "r.*")


def rates() -> dict[str, Column]:
    """What the rules look at, each between 0 and 1, higher being worse."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols": F.least(F.lit(1.0), F.col("n_symbols") / words),
        "repeated_words": F.col("n_repeat_words") / words,
        "repeated_lines": F.least(F.lit(1.0), 10 * F.col("n_dup_lines") / words),
    }


def binomial_tail(k: int, n: int, p: float) -> float:
    """The exact chance of at most ``k`` successes in ``n`` trials of chance ``p``."""
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
            + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(min(k, n) + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


def certified_step(rejected: list[int], good: int, share: float, error: float) -> int:
    """How many cutoffs, from the mildest on, are certified.

    ``rejected`` has the number of good texts that each cutoff rejects.
    """
    for step, k in enumerate(rejected):
        if k > share * good or binomial_tail(k, good, share) > error:
            return step
    return len(rejected)


def thresholds(labelled: DataFrame, stratum: str, good: str) -> dict[tuple[str, str], float]:
    """The certified cutoff of each (stratum, rule): a text is rejected above it.

    ``labelled`` has the measures, the stratum and a boolean ``good``.
    """
    rules = rates()
    step = {r: F.least(F.lit(STEPS), F.floor((1 - v) * STEPS) + 1) for r, v in rules.items()}
    # Step s is the mildest cutoff, 1 - s / STEPS, that rejects the text; 64 steps a rule at most.
    table = (labelled.filter(F.col(good)).select(
        F.col(stratum).alias("stratum"),
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), s.cast("int").alias("step"))
                            for r, s in step.items()])).alias("x"))
        .groupBy("stratum", "x.rule", "x.step").count().toPandas())
    groups = list(table.groupby(["stratum", "rule"]))
    out = {}
    for key, rows in groups:
        hits = np.bincount(rows["step"], rows["count"], STEPS + 1)
        rejected = np.cumsum(hits[1:-1]).astype(int).tolist()
        passed = certified_step(rejected, int(hits.sum()), FALSE_REJECTION / len(rules),
                                ERROR / len(groups))
        if passed:
            out[key] = 1 - passed / STEPS
    return out


def verdicts(measured: DataFrame, cutoffs: dict[tuple[str, str], float], stratum: str) -> DataFrame:
    """Add ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 50 words or with more than half
    of them in repeated windows; it is kept if no certified rule rejects it either.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rejected = F.lit(False)
    for rule, value in rates().items():
        own = {s: c for (s, r), c in cutoffs.items() if r == rule}
        if own:
            cutoff = F.create_map(*[F.lit(x) for pair in own.items() for x in pair])
            rejected |= F.coalesce(value > F.try_element_at(cutoff, F.col(stratum)), F.lit(False))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~rejected)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measure every document and decide which to keep.

    Cutoffs come from the labelled documents that pass the base rules; documents
    without a language form a stratum of their own.  Without labels only the base
    rules decide.  An empty table gives no rows.
    """
    docs = documents(spark, base_dir).select("doc_id", "text", F.coalesce("lang", F.lit("none")).alias("stratum"))
    measured = stored(measures(docs, "doc_id", "stratum"), "quality")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", "quality")
    passing = verdicts(measured, {}, "stratum").filter("kept").join(labels, "doc_id")
    cutoffs = thresholds(passing.withColumn("good", F.col("quality") == 1), "stratum", "good")
    return verdicts(measured, cutoffs, "stratum").drop("stratum")
