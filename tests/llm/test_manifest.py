"""The manifest against a plain tree of all rows, and proofs of changed rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from panelworks.llm.manifest import exchange, folded, merkle_manifest, row_digest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def folded_tree(nodes):
    """The root, and the digests before and after each node's path, level by level."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, node in enumerate(own):
            run = nodes[node - node % 8 : node - node % 8 + 8]
            paths[leaf].append(("".join(run[: node % 8]), "".join(run[node % 8 + 1 :])))
            own[leaf] = node // 8
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [[1, 2, 8, 9], [64, 65, 77], [513]])
def test_every_part_acquires_its_proof(spark, sizes):
    rows = [(f"tree{size}", part, size, digest(f"{size} {part}")) for size in sizes for part in range(size)]
    found = exchange(spark.createDataFrame(rows, "tree string, part long, parts long, node string")).collect()
    assert len(found) == len(rows)
    trees = {f"tree{size}": folded_tree([digest(f"{size} {part}") for part in range(size)]) for size in sizes}
    for row in found:
        root, paths = trees[row.tree]
        assert (row.node, [tuple(level) for level in row.proof]) == (root, paths[row.part])


def test_manifest_equals_a_plain_tree(spark):
    rows = [(i * 7919 % 10007, f"text {i}", "large" if i % 3 else "Ö") for i in range(1700)] + [(-5, None, None), (-4, "", "Zz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5, "text")
    found = merkle_manifest(docs, ["doc_id", "text", "lang"])
    by_tree = {}
    for doc_id, text, lang in sorted(rows, key=lambda r: r[0]):
        leaf = digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text, lang)])
        by_tree.setdefault(lang, []).append((doc_id, leaf))
    trees = sorted(by_tree, key=lambda lang: (lang is not None, (lang or "").encode()))
    lower = {lang: folded_tree([leaf for _, leaf in by_tree[lang]]) for lang in trees}
    root, upper = folded_tree([lower[lang][0] for lang in trees])
    expected = {
        doc_id: (leaf, lower[lang][0], root, path + top)
        for lang, top in zip(trees, upper) for (doc_id, leaf), path in zip(by_tree[lang], lower[lang][1])}
    assert {r.doc_id: (r.leaf, r.subroot, r.root, [tuple(x) for x in r.proof]) for r in found.collect()} == expected
    changed = found.withColumn("other", folded(row_digest(F.col("doc_id"), F.lit("changed")), F.col("proof"))).withColumn("same", folded(F.col("leaf"), F.col("proof")))
    assert changed.where("same <> root OR other = root").count() == 0


def test_odd_rows(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "a", "x"), (2, None, None), (3, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").select(
        "*", *[F.lit("extra").alias(name) for name in ("tree", "part", "leaf", "position", "root")])
    found = merkle_manifest(docs, ["doc_id", "text"], keep=["part", "root"])
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof", "part", "root"]
    rows = found.toDF("doc_id", "leaf", "subroot", "root", "proof", "part", "kept").withColumn("same", folded(F.col("leaf"), F.col("proof")) == F.col("root")).collect()
    assert sorted(r.doc_id or 0 for r in rows) == [0, 1, 1, 2, 3] and all(r.same and r.part == r.kept == "extra" for r in rows)
    assert merkle_manifest(docs.limit(0), ["doc_id"]).collect() == []
