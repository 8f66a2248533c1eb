"""The manifest against a tree built in plain Python, with trees of every shape."""

import hashlib

import pytest
from pyspark.sql import functions as F

from printstock.llm.merkle_manifest import folded_root, manifest, proof_digest, record_digest

COLUMNS = "doc_id long, lang string, text string, root string, low long"  # the last two have names that the manifest uses


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def grow(nodes):
    """(root, the siblings of every node, level by level) of some hashes."""
    paths, covered = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 8, len(nodes))) for k in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for i in covered[k]:
                    paths[i] += [nodes[j] for j in run if j != k]
        covered = [sum((covered[k] for k in run), []) for run in runs]
        nodes = [digest("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def plain_manifest(rows):
    """{leaf: (subroot, root, hash of the proof)}."""
    trees = {}
    for doc_id, lang, text in rows:
        leaf = digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))
        trees.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf))
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: [leaf for *_, leaf in sorted(trees[lang])] for lang in langs}
    grown = {lang: grow(leaves[lang]) for lang in langs}
    root, above = grow([grown[lang][0] for lang in langs])
    return sorted((leaf, grown[lang][0], root, digest("".join(path + up)))
                  for lang, up in zip(langs, above) for leaf, path in zip(leaves[lang], grown[lang][1]))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, None: 1}, {"a": 9, "é": 65, "z": 73, "": 2}, {f"l{i:02}": 1 + i for i in range(11)}])
def test_against_a_plain_tree(spark, sizes):
    rows = [(1000 * k + i, lang, f"Text {i}" if i % 5 else None) for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(None, next(iter(sizes)), "no id"), (0, next(iter(sizes)), None), (0, next(iter(sizes)), None)]  # a null id, repeated rows
    docs = spark.createDataFrame([(*r, "mine", 7) for r in rows], COLUMNS).repartition(5)
    found = manifest(docs.withColumn("leaf", record_digest("doc_id", "text")))
    assert found.columns == ["doc_id", "lang", "text", "low", "leaf", "subroot", "root", "path"]
    got = found.select("leaf", "subroot", "root", proof_digest().alias("proof"), folded_root("leaf").alias("folded"),
                       folded_root(F.lit(digest("changed"))).alias("changed")).collect()
    assert sorted(tuple(r[:4]) for r in got) == plain_manifest(rows)
    assert all(r.folded == r.root != r.changed for r in got)


def test_no_rows(spark):
    docs = spark.createDataFrame([], COLUMNS).withColumn("leaf", record_digest("doc_id", "text"))
    assert manifest(docs).collect() == []
