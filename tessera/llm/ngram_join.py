"""N-gram Jaccard join by vertical partitioning.

Texts are sets of word n-grams.  The n-grams have one global order, which is cut
into fragments; the overlap of two texts is counted in each fragment apart and
summed per pair.  Three steps keep the pairs few and lose no link:

1. Two sets that are similar enough differ in few n-grams.  If the order is cut
   into more fragments than they may differ in, the fragments beyond that number
   are equal in both.  Texts with fewer fragments that any other text has too are
   done.
2. The others are ordered by how many texts hold an n-gram, rarest first.
   Similar texts then share one of their first n-grams, at a fitting place.
3. Texts are compared with the most central text under each of these n-grams
   first.  Two texts linked to the same central text need no comparison, as they
   are in the same component already; all other pairs are compared.

Texts with equal sets stand for each other throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.components import components
from tessera.llm.shingles import WordCodes, mix, ngrams
from tessera.llm.texts import documents, slices, stored, text_column, tidy

FRAGMENTS = 4  # in which the overlaps of a pair are counted


def levels(percent: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Size classes up to size ``top`` and how many n-grams similar sets may differ in at each level.

    Similar sets lie in the same or in neighbouring classes.  Level k compares
    class k with itself and with class k + 1.
    """
    first = [1]
    while first[-1] <= top:
        first.append(first[-1] * 100 // percent + 1)
    first.append(first[-1] * 100 // percent + 1)
    a = np.array(first[1:], np.int64) - 1
    return np.array(first), (a + a * 100 // percent) * (100 - percent) // (100 + percent)


def fragment_codes(grams: np.ndarray, first: np.ndarray, differ: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One code for each fragment of a sorted set, at the two levels that its size takes part in.

    With each code comes the number of fragments that a similar set shares at that level.
    """
    own = int(np.searchsorted(first, len(grams), "right")) - 1
    total = np.append(np.uint64(0), np.cumsum(mix(grams)))
    out, needs = [], []
    for level in (own, own - 1):
        if level >= 0:
            shared = 1 + int(differ[level]) // 4
            fragments = int(differ[level]) + shared
            cut = np.arange(fragments + 1, dtype=np.float64) / fragments * 2.0 ** 64
            at = np.searchsorted(grams, cut[1:-1].astype(np.uint64))
            sums = np.diff(total[np.concatenate([[0], at, [len(grams)]])])
            place = np.arange(len(sums), dtype=np.uint64) + np.uint64(level << 40)
            out.append(mix(sums + mix(place + np.uint64(1))))
            # The sign tells the two levels apart.
            needs.append(np.full(len(sums), shared if level == own else -shared, np.int32))
    return np.concatenate(out), np.concatenate(needs)


def gram_sets(texts: list, n: int, coder: WordCodes) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram codes of each text."""
    for part in slices(texts, 500_000):
        words, starts = coder(part)
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            yield np.unique(ngrams(words[a:b], n))


def _signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)


def signatures(n: int, percent: int):
    """A column function: set size, a digest of the set, and its fragment codes."""
    def make():
        coder = WordCodes()
        seen: set[int] = set()
        table = [levels(percent, 1000)]

        def apply(texts):
            sizes, digests, codes, needs = [], [], [], []
            for grams in gram_sets(texts, n, coder):
                sizes.append(len(grams))
                digest = int(_signed(mix(mix(grams).sum(keepdims=True) + np.uint64(len(grams))))[0])
                digests.append(digest)
                if len(grams) and digest not in seen:  # of equal texts in a task one is enough
                    if len(seen) < 1_000_000:
                        seen.add(digest)
                    if len(grams) >= table[0][0][-3]:
                        table[0] = levels(percent, 2 * len(grams))
                    code, need = fragment_codes(grams, *table[0])
                    codes.append(_signed(code))
                    needs.append(need)
                else:
                    codes.append(None)
                    needs.append(None)
            return {"n_shingles": sizes, "digest": digests, "codes": codes, "needs": needs}
        return apply

    return text_column(make, "n_shingles long, digest long, codes array<long>, needs array<int>")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by code and digest: those whose code another digest has too."""
    last = None
    for batch in batches:
        rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if last is not None:
            rows = [np.append(x, y) for x, y in zip(last, rows)]
        code, digest, need = rows
        met = (code[1:] == code[:-1]) & (digest[1:] != digest[:-1])
        # A row may be counted once with each neighbour, which keeps a text too many at worst.
        yield pa.RecordBatch.from_arrays([pa.array(np.append(x[1:][met], x[:-1][met])) for x in (digest, need)],
                                         names=["digest", "need"])
        last = [x[-1:] for x in rows]


def similar(overlap: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether 100 * intersection >= percent * union."""
    return 100 * overlap >= percent * (size_a + size_b - overlap)


def _compare(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The similar ones of ``pairs`` (a, b), by overlaps per fragment summed per pair."""
    left = parts.select(F.col("doc").alias("a"), "fragment", F.col("size").alias("size_a"), F.col("grams").alias("grams_a"))
    right = parts.select(F.col("doc").alias("b"), "fragment", F.col("size").alias("size_b"), F.col("grams").alias("grams_b"))
    counted = (pairs.join(left, "a").join(right, ["b", "fragment"])
               .select("a", "b", "size_a", "size_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("n")))
    return (counted.groupBy("a", "b", "size_a", "size_b").agg(F.sum("n").alias("overlap"))
            .filter(similar(F.col("overlap"), F.col("size_a"), F.col("size_b"), percent)).select("a", "b"))


def links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets.  ``sets`` has ``doc`` and ``grams`` (distinct)."""
    rows = sets.select("doc", F.size("grams").alias("size"), F.explode("grams").alias("gram"))
    held = rows.groupBy("gram").agg(F.count(F.lit(1)).alias("held")).filter("held > 1")
    # An n-gram that one text holds matches nothing; it only takes the first places.
    shared = rows.join(held, "gram").withColumn(
        "rank", F.shiftleft(F.least("held", F.lit((1 << 22) - 1)), 40) + F.shiftrightunsigned("gram", 24))
    by_doc = Window.partitionBy("doc")
    placed = (shared.withColumn("nth", F.row_number().over(by_doc.orderBy("rank", "gram")) - 1)
              .withColumn("alone", F.col("size") - F.count(F.lit(1)).over(by_doc)))
    placed = stored(placed.select("doc", "size", "gram", "rank", "alone", (F.col("alone") + F.col("nth")).alias("place")), "ngram-order")
    cuts = placed.select(F.percentile_approx("rank", [k / FRAGMENTS for k in range(1, FRAGMENTS)], 1000)).first()[0]
    fragment = sum((F.col("rank") > c).cast("int") for c in cuts or []) + F.lit(0)
    parts = stored(placed.groupBy("doc", "size", fragment.alias("fragment"))
                   .agg(F.collect_list("gram").alias("grams")), "ngram-fragments")

    # A similar partner has one of the first size - percent * size + 1 n-grams.
    first = placed.filter(100 * F.col("place") <= (100 - percent) * F.col("size"))
    central = F.min(F.struct((F.col("alone") / F.col("size")).alias("share"), "doc", "size", "place"))
    centres = first.groupBy("gram").agg(central.alias("c")).select(
        "gram", F.col("c.doc").alias("b"), F.col("c.size").alias("size_b"), F.col("c.place").alias("place_b"))

    def possible(size_a: Column, place_a: Column, size_b: Column, place_b: Column) -> Column:
        most = F.least(size_a - place_a, size_b - place_b)  # if all that follows is shared
        return similar(most, size_a, size_b, percent)

    one = first.select("gram", F.col("doc").alias("a"), F.col("size").alias("size_a"), F.col("place").alias("place_a"))
    near = possible(F.col("size_a"), F.col("place_a"), F.col("size_b"), F.col("place_b"))
    to_centre = one.join(centres, "gram").filter((F.col("a") != F.col("b")) & near).select("a", "b").distinct()
    found = stored(_compare(to_centre, parts, percent), "ngram-links")
    # A centre may itself be linked to another one; two texts are connected if their lists meet.
    near_to = found.union(found.select("b", "b")).groupBy("a").agg(F.min("b").alias("centre"))
    known = first.join(near_to.withColumnRenamed("a", "doc"), "doc", "left").select(
        "gram", "doc", "size", "place", F.coalesce("centre", "doc").alias("centre"))
    x = known.toDF("gram", "a", "size_a", "place_a", "centre_a")
    y = known.toDF("gram", "b", "size_b", "place_b", "centre_b")
    rest = x.join(y, (x["gram"] == y["gram"]) & (F.col("a") < F.col("b")) & (F.col("centre_a") != F.col("centre_b")) & near)
    return found.union(_compare(rest.select("a", "b").distinct(), parts, percent))


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Each text's group of similar texts: ``id_col``, ``n_shingles`` and ``component_id``.

    Two texts are linked if their sets of word n-grams have a Jaccard similarity
    of at least ``percent`` / 100; ``component_id`` is the smallest id that links
    lead to.  Texts with fewer than ``n`` words have one n-gram of all their
    words.  Missing and empty texts have none and are linked with nothing.
    """
    ids = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    hashed = ids.select("doc", signatures(n, percent)(F.col("text")).alias("s"))
    signed = stored(hashed.select("doc", "s.n_shingles", "s.digest"), "ngram-signatures")
    # Texts are hashed again for their codes: stored, these would take more room than the texts.
    codes = hashed.select(F.explode(F.arrays_zip("s.codes", "s.needs")).alias("c"), "s.digest").select("c.codes", "digest", "c.needs")
    close = (codes.repartition("codes").sortWithinPartitions("codes", "digest")
             .mapInArrow(tidy(_shared), "digest long, need int").groupBy("digest", "need").count()
             .filter(F.col("count") >= F.abs("need")).select("digest").distinct())
    classes = stored(signed.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc").alias("first")), "ngram-classes")

    def make():
        coder = WordCodes()
        return lambda texts: {"grams": [_signed(g) for g in gram_sets(texts, n, coder)]}

    chosen = classes.join(close, "digest").select(F.col("first").alias("doc"))
    sets = ids.join(chosen, "doc").select("doc", text_column(make, "grams array<long>")(F.col("text"))["grams"].alias("grams"))
    joined = components(links(stored(sets, "ngram-sets"), percent))
    group = classes.join(joined, F.col("first") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first").alias("component_id"))
    return (signed.select(F.col("doc").alias(id_col), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
            .join(group, "digest", "left")
            .select(id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id")))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group near-identical documents: three-word shingles, similarity of 0.9 or more."""
    return similar_groups(documents(spark, base_dir), n=3, percent=90)
