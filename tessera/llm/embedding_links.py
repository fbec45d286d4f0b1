"""Near-duplicate embeddings through a robust-pruned flat graph.

Vectors of one label are dealt to overlapping cluster shards.  In each shard every
vector gets edges to near vectors, pruned so that no edge leads where a shorter
one already goes.  The edges of all shards are united per vector.  Each vector is
then searched for from the shard's medoid: greedily until it can get no nearer,
and on through all vectors within the wanted similarity.  Pairs found are verified
by their cosine in double precision.  Equal vectors stand for each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.texts import stored

SHARD_ROWS = 1_500  # a larger shard is split again
CENTRES = 32  # parts into which a shard is split at a time, at most
OVERLAP = 2  # parts that each vector goes to
EDGES = 24
MOST_EDGES = 64  # after the edges of all shards are united, both ways
BEAM = 16
QUERIES = 64  # searched for at a time
SPREAD = 1.2  # how much shorter a detour must be to replace an edge


def prune(vectors: np.ndarray) -> np.ndarray:
    """Edges of each unit vector in a shard, padded with the vector itself."""
    m = len(vectors)
    near = vectors @ vectors.T
    np.fill_diagonal(near, -2)
    most = min(4 * EDGES, m - 1)
    order = np.argpartition(-near, most - 1, axis=1)[:, :most]
    order = np.take_along_axis(order, np.argsort(-np.take_along_axis(near, order, 1), axis=1), 1)
    gap = np.sqrt(np.maximum(0, 2 - 2 * near))
    edges = np.repeat(np.arange(m)[:, None], EDGES, 1)
    count, open_ = np.zeros(m, int), np.ones((m, most), bool)
    rows = np.arange(m)
    for k in range(most):
        take = rows[open_[:, k] & (count < EDGES)]
        edges[take, count[take]] = order[take, k]
        count[take] += 1
        to = order[take]
        detour = SPREAD * gap[order[take, k][:, None], to] <= gap[take[:, None], to]
        open_[take] &= ~detour
    return edges


def _search(queries: np.ndarray, vectors: np.ndarray, edges: np.ndarray, start: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a similarity of at least ``least`` that are reached from ``start``."""
    n, m = len(queries), len(vectors)
    pool = np.full((n, BEAM), -1)
    value = np.full((n, BEAM), -3.0)
    visited = np.ones((n, BEAM), bool)
    pool[:, 0], value[:, 0], visited[:, 0] = start, queries @ vectors[start], False
    rows = np.arange(n)
    while len(rows):
        best = np.where(visited[rows], -4.0, value[rows]).argmax(1)
        visited[rows, best] = True
        new = edges[pool[rows, best]]
        gain = np.einsum("qd,qrd->qr", queries[rows], vectors[new])
        gain[(new[:, :, None] == pool[rows][:, None, :]).any(2)] = -3.0
        again = np.sort(new, 1)
        if (again[:, 1:] == again[:, :-1]).any():  # padding repeats a node
            gain[:, 1:][new[:, 1:] == new[:, :-1]] = -3.0
        all_ids, all_values = np.hstack([pool[rows], new]), np.hstack([value[rows], gain])
        seen = np.hstack([visited[rows], gain <= -3.0])
        top = np.argpartition(-all_values, BEAM - 1, axis=1)[:, :BEAM]
        pool[rows], value[rows], visited[rows] = (np.take_along_axis(x, top, 1) for x in (all_ids, all_values, seen))
        rows = rows[~visited[rows].all(1)]
    query, at = np.nonzero(value >= least - 1e-9)
    fresh, tested, found = query * m + pool[query, at], np.zeros(n * m, bool), []
    tested[fresh] = True
    fresh = np.flatnonzero(tested)
    while len(fresh):
        cosine = np.einsum("ij,ij->i", queries[fresh // m], vectors[fresh % m])
        fresh = fresh[cosine >= least]
        found.append(fresh)
        to = np.zeros(n * m, bool)
        to[(fresh // m * m)[:, None] + edges[fresh % m]] = True
        to &= ~tested
        tested |= to
        fresh = np.flatnonzero(to)
    code = np.concatenate([np.zeros(0, np.int64), *found])
    return code // m, code % m


def search(vectors: np.ndarray, edges: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, found) with a similarity of at least ``least``; every vector is a query.

    Queries go in blocks: where most vectors of a shard are alike, the pairs to
    look at are many times those that are found.
    """
    medoid = int((vectors @ vectors.mean(0)).argmax())
    found = [(k + q, f) for k in range(0, len(vectors), QUERIES)
             for q, f in [_search(vectors[k:k + QUERIES], vectors, edges, medoid, least)]]
    return np.concatenate([q for q, _ in found]), np.concatenate([f for _, f in found])


def _shards(vectors: DataFrame) -> DataFrame:
    """Deal vectors (``node``, ``group``, ``x``) to overlapping shards of bounded size."""
    @F.pandas_udf("array<int>")
    def nearest(x: pd.Series, centres: pd.Series) -> pd.Series:
        return pd.Series([[0] if c is None or not len(c) else
                          np.argsort(-(np.stack(c) @ v), kind="stable")[:OVERLAP].astype(np.int32) for v, c in zip(x, centres)])

    dealt = vectors.withColumn("shard", F.col("group").cast("string"))
    for _ in range(12):  # each round divides large shards by up to CENTRES / OVERLAP
        sizes = dealt.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > SHARD_ROWS)
        if sizes.isEmpty():
            break
        share = F.pmod(F.xxhash64("node", "shard"), F.lit(1 << 30)) / (1 << 30)
        parts = F.least(F.lit(CENTRES), F.ceil(F.col("n") * 2 * OVERLAP / SHARD_ROWS))
        centres = dealt.join(sizes, "shard").filter(share * F.col("n") < parts).groupBy("shard").agg(F.collect_list("x").alias("centres"))
        dealt = stored(dealt.join(centres, "shard", "left").withColumn("part", F.explode_outer(nearest("x", "centres")))
                       .select("node", "group", "x", F.when(F.col("centres").isNull(), F.col("shard")).otherwise(
                           F.concat_ws("/", "shard", "part")).alias("shard")), "vector-shards")
    return dealt


def near_pairs(vectors: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b), a < b, of distinct vectors with a cosine of at least ``least``."""
    dealt = stored(_shards(vectors), "vector-shards")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        nodes = rows["node"].to_numpy()
        if len(nodes) < 2:
            return pd.DataFrame({"node": nodes, "edges": [[] for _ in nodes]})
        edges = prune(np.stack(rows["x"].to_numpy()))
        return pd.DataFrame({"node": nodes, "edges": [nodes[e] for e in edges]})

    def look(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        nodes, x = rows["node"].to_numpy(), np.stack(rows["x"].to_numpy())
        lists = [np.intersect1d(e, nodes) for e in rows["edges"]]  # edges to vectors of other shards end here
        # Edges also work backwards, so that each vector can be reached; the nearest ones are kept
        # where many others point at the same vector.
        one = np.repeat(np.arange(len(nodes)), [len(e) for e in lists])
        two = np.searchsorted(nodes, np.concatenate(lists)).astype(np.int64)
        own = one * len(nodes) + two
        code = np.append(own, np.setdiff1d(two * len(nodes) + one, own))
        one, two = code // len(nodes), code % len(nodes)
        order = np.lexsort((-np.einsum("ij,ij->i", x[one], x[two]), np.arange(len(code)) >= len(own), one))
        one, two = one[order], two[order]
        count = np.bincount(one, minlength=len(nodes))
        nth = np.arange(len(one)) - np.repeat(np.cumsum(count) - count, count)
        one, two, nth = (c[nth < MOST_EDGES] for c in (one, two, nth))
        edges = np.repeat(np.arange(len(nodes))[:, None], MOST_EDGES, 1)
        edges[one, nth] = two
        q, f = search(x, edges, least)
        keep = q != f
        a, b = nodes[q[keep]], nodes[f[keep]]
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()

    edges = (dealt.groupBy("shard").applyInPandas(build, "node long, edges array<long>")
             .groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges")))
    return (dealt.join(edges, "node").groupBy("shard").applyInPandas(look, "a long, b long").distinct())


def usable(v: Column) -> Column:
    """Whether a vector has a direction: not missing or zero, all components finite."""
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def unit_free(v: Column) -> Column:
    """The vector scaled to a largest component of 1, so that no square vanishes or overflows."""
    largest = F.array_max(F.transform(v, F.abs))
    return F.when(usable(v), F.transform(v, lambda x: x / largest))


def embedding_groups(table: DataFrame, least: float = 0.98, id_col: str = "vec_id",
                     vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links and groups of near-duplicate vectors with the same label.

    Returns ``id_col``, ``n_links`` (other vectors at a cosine of at least
    ``least``), ``component_id`` (smallest id that links lead to) and ``kept``
    (whether that is the vector itself).  Vectors without a label, and those that
    are missing, zero or hold missing or non-finite components, have no links.
    Other columns are ignored; an empty table gives no rows.
    """
    v = unit_free(F.col(vector_col).cast("array<double>"))
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))
    rows = stored(table.select(F.col(id_col).cast("long").alias("node"), F.col(label_col).alias("group"), F.when(
        F.col(label_col).isNotNull(), F.transform(v, lambda x: x / norm)).alias("x")), "vectors")
    valid = rows.filter("x IS NOT NULL")
    classes = stored(valid.groupBy("group", "x").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("copies")), "vector-classes")
    pairs = stored(near_pairs(classes.select(F.col("first").alias("node"), "group", "x"), least), "vector-links")
    copies = classes.select(F.col("first").alias("b"), "copies")
    ends = pairs.union(pairs.select("b", "a"))
    links = ends.join(copies, "b").groupBy("a").agg(F.sum("copies").alias("linked"))
    groups = (classes.join(links, F.col("first") == F.col("a"), "left")
              .join(components(pairs), F.col("first") == F.col("node"), "left")
              .select("group", "x", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "first").alias("component_id")))
    return (valid.join(groups, ["group", "x"]).select("node", "n_links", "component_id")
            .union(rows.filter("x IS NULL").select("node", F.lit(0).cast("long"), "node"))
            .select(F.col("node").alias(id_col), "n_links", "component_id", (F.col("node") == F.col("component_id")).alias("kept")))


def recall(table: DataFrame, found: DataFrame, least: float = 0.98, one_in: int = 20) -> float:
    """Audit: the share of links that were found, for every ``one_in``-th vector against all others.

    ``table`` has vec_id, embedding and label, ``found`` the result of
    ``embedding_groups``.  Queries are compared by brute force, in blocks.
    """
    rows = table.select("vec_id", unit_free(F.col("embedding").cast("array<double>")).alias("x"), "label").filter(
        "label IS NOT NULL AND x IS NOT NULL")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(16))
    queries = rows.filter(F.col("vec_id") % one_in == 0).select(F.col("vec_id").alias("q"), F.col("x").alias("y"), "label")
    dot = F.aggregate(F.zip_with("x", "y", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    size = [F.aggregate(c, F.lit(0.0), lambda s, x: s + x * x) for c in ("x", "y")]
    true = (rows.withColumn("block", block).join(queries, "label").filter(F.col("q") != F.col("vec_id"))
            .filter(dot >= least * F.sqrt(size[0] * size[1])).groupBy("q").count())
    sums = true.join(found, F.col("q") == F.col("vec_id")).agg(F.sum("n_links"), F.sum("count")).first()
    return 1.0 if not sums[1] else sums[0] / sums[1]


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group the embeddings whose cosine is 0.98 or more within their label."""
    return embedding_groups(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
