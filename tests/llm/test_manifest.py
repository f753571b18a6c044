"""The manifest against trees and proofs computed row by row in plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from blotter.llm import merkle

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, tree string, digest string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: dict, more: int = 0) -> str:
    chars = None if row["n_chars"] is None else row["n_chars"] + more
    values = [row["doc_id"], row["source"], row["lang"], chars, row["text"]]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(leaves: list[str]) -> list[list[str]]:
    out = [leaves]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i:i + 2])) for i in range(0, len(out[-1]), 2)])
    return out


def siblings(tree: list[list[str]], at: int) -> list[tuple[str, int]]:
    return [("".join(level[(at >> n) ^ 1:((at >> n) ^ 1) + 1]), (at >> n) & 1) for n, level in enumerate(tree[:-1])]


def expected(rows: list[dict]) -> dict:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        groups.setdefault(row["lang"], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: levels([leaf(r) for r in groups[name]]) for name in names}
    top = levels([trees[name][-1][0] for name in names])
    out = {}
    for number, name in enumerate(names):
        for at, row in enumerate(groups[name]):
            path = siblings(trees[name], at) + siblings(top, number)
            node = leaf(row, zlib.crc32(str(row["doc_id"]).encode()) % 7 == 0)
            for other, behind in path:
                node = digest(other + node if behind else node + other)
            root = top[-1][0]
            out[row["doc_id"]] = (leaf(row), trees[name][-1][0], root, digest("".join(o for o, _ in path)), node, node == root)
    return out


@pytest.mark.parametrize("segment", [1, 3, 8])
def test_manifest_equals_plain_trees(spark, monkeypatch, segment):
    """Languages of one row, of exact powers of two and others, and a null one; records of several heights."""
    monkeypatch.setattr(merkle, "SEGMENT", segment)
    langs = ["en"] * 300 + ["de"] * 64 + ["fr"] * 5 + [None] * 3 + ["é"]
    rows = [{"doc_id": 7 * i % 1009, "text": None if i % 11 == 0 else "ä" * (i % 5), "lang": lang, "source": "s" if i % 3 else None,
             "n_chars": None if i % 13 == 0 else i, "tree": "x", "digest": "y"} for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r["doc_id"]: tuple(r)[1:] for r in merkle.manifest_report(docs).collect()}
    assert found == expected(rows)
    assert {True, False} == {values[-1] for values in found.values()}


def test_single_row_and_empty_table(spark):
    row = {"doc_id": 1, "text": "a", "lang": "en", "source": "s", "n_chars": 1, "tree": None, "digest": None}
    docs = spark.createDataFrame([row], SCHEMA)
    found = merkle.manifest_report(docs).first()
    assert found["leaf"] == found["subroot"] == found["root"] == leaf(row)
    assert found["proof_sha256"] == digest("")
    assert merkle.manifest_report(docs.where(F.lit(False))).count() == 0


def test_repeated_rows_each_have_a_proof(spark):
    """Long runs of equal rows give equal nodes, whose records are kept once."""
    rows = [{"doc_id": 1, "text": "a", "lang": "en", "source": "s", "n_chars": 1, "tree": None, "digest": None}] * 600
    found = merkle.manifest_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 600 and all(r["verified"] for r in found)
    assert {r["root"] for r in found} == {levels([leaf(rows[0])] * 600)[-1][0]}


def test_proofs_of_some_rows(spark):
    leaves = spark.range(1000).select(F.lit("t").alias("tree"), F.col("id").alias("rank"), F.lit(1000).cast("long").alias("size"),
                                      F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    forest = merkle.grow(leaves)
    wanted = leaves.where("rank in (0, 511, 999)").select("tree", "rank")
    found = merkle.prove(forest, forest.roots, wanted).collect()
    tree = levels([digest(str(i)) for i in range(1000)])
    assert {r["rank"]: [s or "" for s in r["path"]] for r in found} == {
        at: [s for s, _ in siblings(tree, at)] for at in (0, 511, 999)}
