"""The manifest against one built leaf by leaf, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: dict) -> str:
    values = [row[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top digest, and each node's siblings on every level."""
    paths: list[list[tuple[str, str]]] = [[] for _ in nodes]
    held = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        up, up_held = [], []
        for k in range(0, len(nodes), 8):
            run = nodes[k:k + 8]
            for j in range(len(run)):
                for i in held[k + j]:
                    paths[i].append(("".join(run[:j]), "".join(run[j + 1:])))
            up.append(digest("".join(run)))
            up_held.append([i for h in held[k:k + 8] for i in h])
        nodes, held = up, up_held
    return nodes[0], paths


def expected(rows: list[dict]) -> dict[int, tuple]:
    langs = sorted({r["lang"] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {v: sorted((r for r in rows if r["lang"] == v), key=lambda r: (r["doc_id"], leaf(r))) for v in langs}
    tops = {v: climb([leaf(r) for r in trees[v]]) for v in langs}
    root, upper = climb([tops[v][0] for v in langs])
    out = {}
    for v, above in zip(langs, upper):
        for r, path in zip(trees[v], tops[v][1]):
            changed = dict(r)
            if zlib.crc32(str(r["doc_id"]).encode()) % 3 == 0 and r["text"]:
                changed["text"] = "".join(c.lower() if "A" <= c <= "Z" else c for c in r["text"])
            folded = leaf(changed)
            for left, right in path + above:
                folded = digest(left + folded + right)
            siblings = "".join(a + b for a, b in path + above)
            out[r["doc_id"]] = (leaf(r), tops[v][0], root, digest(siblings), folded, folded == root)
    return out


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, lo long, path string, size int"


def table(spark, tmp_path, langs: dict[str | None, int]):
    texts = ["Mixed Case", "plain", None, "", "ÄÖ É", "A:1-", "x" * 50_000]
    keys = [v for v, n in langs.items() for _ in range(n)]
    rows = [{"doc_id": 7 * i - 20, "source": None if i % 5 == 0 else "web", "lang": v, "n_chars": None if i % 7 == 0 else i,
             "text": texts[i % len(texts)], "lo": 1, "path": "clash", "size": 3} for i, v in enumerate(keys)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    return rows


@pytest.mark.parametrize("langs", [
    {"en": 74, None: 9, "": 8, "é": 1, "de": 65}, {"en": 1}, {f"l{i}": 1 + i % 3 for i in range(20)}, {}])
def test_equals_a_manifest_built_leaf_by_leaf(spark, tmp_path, langs):
    rows = table(spark, tmp_path, langs)
    got = {r[0]: tuple(r[1:]) for r in manifest.document_manifest(spark, str(tmp_path)).collect()}
    assert got == (expected(rows) if rows else {})
    assert not rows or len(rows) < 2 or {r[-1] for r in got.values()} == {True, False}


def test_repeated_rows_each_get_a_proof(spark):
    rows = [(1, "en", "a", 0)] * 9 + [(1, "en", "b", 0), (None, None, "c", 0)]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, digest string, path int")
    got = manifest.manifest(leaves).select("root", manifest.fold(F.col("digest"), F.col("path")).alias("up")).collect()
    assert len(got) == 11 and len({r.root for r in got}) == 1 and all(r.up == r.root for r in got)
