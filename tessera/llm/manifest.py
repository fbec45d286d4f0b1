"""A Merkle manifest of a document table, with a proof for every row.

Each document is a leaf.  Per language, the leaves in id order are joined into
runs of eight, those again, and so on up to one digest; the languages' digests,
in the order of the languages, are joined to the root in the same way.

A node carries the interval of leaf ranks that it covers.  On one level all
intervals but the last are equally long, so a node finds the parent that
contains it by the bucket of its start, and its siblings are what is left of the
parent's interval without its own.  Paths are attached from the top down: the
long upper part of a proof is joined to one node for every eight leaves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import documents, stored

RUN = 8  # nodes that share a parent
STEP = "struct<left: string, right: string>"  # digests of the siblings on either side
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value with its size in front, so that no two rows look alike."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``lo``, the rank of each row within its ``tree`` from 0 on, and ``size``, the tree's rows.

    Rows are sorted over all tasks; a row's rank is its place in its task plus the
    rows of its tree in the tasks before, so a tree of any size is spread out.
    """
    ordered = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(ordered.withColumn("_place", F.monotonically_increasing_id()), "manifest")
    task = F.shiftright("_place", 33)  # the upper bits of the place number the task
    parts = placed.groupBy("tree", task.alias("_task")).agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    parts = parts.selectExpr(
        "tree", "_task", "sum(_rows) OVER (PARTITION BY tree) AS size",
        "sum(_rows) OVER (PARTITION BY tree ORDER BY _task) - _rows - _first AS _shift")
    return (placed.withColumn("_task", task).join(parts, ["tree", "_task"])
            .withColumn("lo", F.col("_place") + F.col("_shift")).drop("_task", "_place", "_shift"))


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """The nodes that cover ``width`` leaves each, over those of the level below."""
    runs = nodes.filter(F.col("size") > width // RUN).groupBy(
        "tree", "size", F.expr(f"lo div {width}").alias("bucket")).agg(
        F.sort_array(F.collect_list(F.struct("lo", "digest"))).alias("run"))
    return runs.select("tree", "size", (F.col("bucket") * width).alias("lo"), F.least(
        "size", (F.col("bucket") + 1) * width).alias("hi"), "run",
        F.sha2(F.array_join("run.digest", ""), 256).alias("digest"))


def _beneath(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
    """Add to each node its ``path``: the siblings on every level above it, lowest first.

    ``parents`` have paths of their own; a node that covers its whole tree has none.
    """
    above = parents.select("tree", F.expr(f"lo div {width}").alias("_bucket"), F.col("lo").alias("_lo"),
                           F.col("hi").alias("_hi"), F.col("run").alias("_run"), F.col("path").alias("_path"))
    joined = nodes.withColumn("_bucket", F.expr(f"lo div {width}")).join(above, ["tree", "_bucket"], "left")
    siblings = F.expr("""array(struct(
        array_join(filter(_run, x -> x.lo < lo).digest, '') AS left,
        array_join(filter(_run, x -> x.lo > lo).digest, '') AS right))""")
    path = F.when(F.col("_run").isNull(), F.expr(f"CAST(array() AS array<{STEP}>)")).otherwise(
        F.concat(siblings, "_path"))
    return joined.withColumn("path", path).drop("_bucket", "_lo", "_hi", "_run", "_path")


def proofs(leaves: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """The ``leaves`` with their ``path`` to the top of their ``tree``, and the ``top`` of each tree.

    ``leaves`` have the columns ``tree`` (not null) and ``digest`` and are taken in
    ``order``; rows that are equal in all of it are interchangeable.
    """
    ranked = stored(_ranked(leaves, order), "manifest")
    largest = ranked.agg(F.max("size")).first()[0] or 0
    levels, width = [ranked], 1
    while width < largest:
        width *= RUN
        levels.append(stored(_parents(levels[-1], width), "manifest"))
    tops = reduce(DataFrame.unionByName, [
        level.filter(f"lo = 0 AND size <= {RUN ** k}" + (f" AND size > {RUN ** (k - 1)}" if k else "")).select(
            "tree", F.col("digest").alias("top")) for k, level in enumerate(levels)])
    above = levels[-1].withColumn("path", F.expr(f"CAST(array() AS array<{STEP}>)"))
    for k in range(len(levels) - 2, -1, -1):
        above = _beneath(levels[k], above, RUN ** (k + 1))
    return above.drop("lo", "size"), tops


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def manifest(leaves: DataFrame, lang: str = "lang", order: tuple[str, ...] = ("doc_id",),
             keep: tuple[str, ...] = ()) -> DataFrame:
    """``subroot``, ``root`` and ``path`` of rows with a ``digest``, next to their order and ``keep`` columns.

    Other columns are not read.  Rows without a language form a tree of their own, which comes first.  Rows with
    equal ids are ordered by digest.  An empty table gives an empty result.
    """
    # A mark before each language keeps a missing one apart from an empty name, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(lang)), F.lit(""))
    rows, tops = proofs(leaves.select(tree.alias("tree"), *order, "digest", *keep), [*order, "digest"])
    tops = stored(tops.select(F.lit("").alias("tree"), F.col("tree").alias("_tree"), F.col("top").alias("digest")),
                  "manifest")
    upper, root = proofs(tops, ["_tree"])
    upper = upper.join(root, "tree").select(F.col("_tree").alias("tree"), F.col("digest").alias("subroot"),
                                            F.col("top").alias("root"), F.col("path").alias("_upper"))
    return (rows.join(stored(upper, "manifest"), "tree")
            .withColumn("path", F.concat("path", "_upper")).drop("tree", "_upper"))


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digest, proof and check of every document; in a third of them A-Z were lower-cased after signing.

    ``verified`` is false exactly where that changed the text.
    """
    docs = documents(spark, base_dir)
    own = ["doc_id", "source", "lang", "n_chars"]
    lowered = F.translate("text", UPPER, LOWER)
    changed = (F.crc32(F.col("doc_id").cast("string")) % 3 == 0) & (lowered != F.col("text"))
    leaves = stored(docs.select(
        "doc_id", "lang", leaf_digest(*map(F.col, own), F.col("text")).alias("digest"),
        F.when(changed, leaf_digest(*map(F.col, own), lowered)).alias("tampered")), "manifest")
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return (manifest(leaves, keep=("tampered",)).withColumn("folded_root", fold(F.coalesce("tampered", "digest"), F.col("path")))
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
