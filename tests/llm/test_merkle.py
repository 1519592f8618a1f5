"""Merkle manifests against a plain loop over the same rows."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from formsight.llm import merkle, queries

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(leaves: list[str], fan_out: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for every leaf the siblings before and after it on each level."""
    level, above, paths = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for path, at in zip(paths, above):
            first = at - at % fan_out
            path.append(("".join(level[first:at]), "".join(level[at + 1:first + fan_out])))
        level = [_hash("".join(level[i:i + fan_out])) for i in range(0, len(level), fan_out)]
        above = [at // fan_out for at in above]
    return level[0], paths


def _expected(rows: list[tuple], fan_out: int = 2) -> dict:
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0], _leaf(r)))
        trees[lang] = own, *_tree([_leaf(r) for r in own], fan_out)
    root, tops = _tree([trees[lang][1] for lang in langs], fan_out)
    out = {}
    for lang, top in zip(langs, tops):
        own, subroot, paths = trees[lang]
        for row, path in zip(own, paths):
            out[row[0]] = _leaf(row), subroot, root, path + top
    return out


def _rows(n: int) -> list[tuple]:
    # Made up for the test: one language holds most rows, others one, two or an odd number.
    langs = ["en"] * (n - 8) + ["de", None, None, "fr", "fr", "fr", "é", "z"]
    return [(i * 3 % n, None if i % 5 == 0 else f"s{i % 3}", lang, None if i % 4 == 0 else i,
             [None, "", "é\n" * i, "same"][i % 4]) for i, lang in enumerate(langs)]


@pytest.mark.parametrize("fan_out, height, n", [(2, 2, 46), (2, 8, 46), (3, 1, 40), (4, 2, 100)])
def test_paths_equal_a_plain_loop(spark, fan_out, height, n):
    rows = _rows(n)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    digest = merkle.row_digest(*[F.col(c) for c in docs.columns])
    found = merkle.prove(docs, digest, "lang", ["doc_id"], fan_out, height).withColumn(
        "again", merkle.folded(F.col("leaf"), F.col("path"))).collect()
    expected = _expected(rows, fan_out)
    assert len(found) == n
    for r in found:
        leaf, subroot, root, path = expected[r["doc_id"]]
        assert (r["leaf"], r["subroot"], r["root"], r["again"]) == (leaf, subroot, root, root)
        assert [tuple(x) for x in r["path"]] == path


def test_tampered_documents_are_found(spark, scratch):
    rows = _rows(61)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    expected = _expected(rows)
    found = queries.document_manifest(spark, scratch).collect()
    assert len(found) == len(rows)
    tampered = {r[0] for r in rows if r[3] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 0}
    assert {r["doc_id"] for r in found if not r["verified"]} == tampered != set()
    for r in found:
        assert r["proof_sha256"] == _hash("".join(a + b for a, b in expected[r["doc_id"]][3]))


def test_odd_tables(spark):
    """Empty tables, equal rows, null keys and columns with the names of new ones."""
    schema = "doc_id long, lang string, root string, pos int"
    digest = merkle.row_digest(F.col("doc_id"), F.col("lang"))
    assert merkle.prove(spark.createDataFrame([], schema), digest, "lang", ["doc_id"]).count() == 0
    one = merkle.prove(spark.createDataFrame([(1, "en", "x", 5)], schema), digest, "lang", ["doc_id"]).first()
    assert one["leaf"] == one["subroot"] == one["root"] != "x" and one["path"] == [] and one["pos"] == 5
    rows = [(None, None, "x", 5), (1, "en", "x", 5), (1, "en", "x", 5)]
    found = merkle.prove(spark.createDataFrame(rows, schema), digest, "lang", ["doc_id"])
    assert found.where(merkle.folded(F.col("leaf"), F.col("path")) == F.col("root")).count() == 3
