"""Ranked search against plain scoring of all documents, ties and odd rows included."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from printstock.llm import lexical_search
from printstock.llm.lexical_search import BallTree, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_search(docs, items):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    sizes = [sum(c.values()) for _, c in counted]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    holding = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in items:
        scored = []
        for (doc_id, counts), size in zip(counted, sizes):
            if size:
                m = 100 - 90 + 90 * size * n // total
                score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                            for t in set(terms(text)) if counts[t])
                if score > 0:
                    scored.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, no_id, doc_id) in enumerate(sorted(scored)[:10], 1):
            rows.append((item, rank, None if no_id else doc_id, -score))
    return sorted(rows)


def test_against_plain_scoring(spark, small_dir, monkeypatch):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text")
    # Made-up odd rows: other letters, terms cut by control characters, a very long text, repeated and null rows.
    odd = [(-1, None, "x"), (-2, "", None), (-3, "Ärger\x00ärger É-é 東京, 12a", None), (-4, "the is of " * 200_000, None),
           (-5, "same words here", None), (-6, "same words here", None), (-6, "same words here", None), (None, "same words here", None)]
    asked = [(-1, "SAME words"), (-2, "ärger 東京"), (-3, None), (-4, "?!"), (-5, "nowhere-to-be-found"), (-6, "words")]
    docs = docs.union(spark.createDataFrame(odd, docs.schema)).repartition(3)
    items = items.union(spark.createDataFrame(asked, items.schema))
    want = plain_search([(r.doc_id, r.text) for r in docs.collect()], [tuple(r) for r in items.collect()])
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 4000)  # several blocks of queries
    monkeypatch.setattr(lexical_search, "TREE", 50)
    assert sorted(map(tuple, search_documents(docs, items).collect())) == want
    assert search_documents(docs.limit(0), items).collect() == []
    assert search_documents(docs, items.limit(0)).collect() == []


@pytest.mark.parametrize("n_docs", [1, 16, 17, 100, 700])
def test_no_document_exceeds_the_bounds_above_it(n_docs):
    random = np.random.default_rng(n_docs)
    sizes = random.integers(1, 12, n_docs)
    found = [np.sort(random.choice(40, size, replace=False)) for size in sizes]
    values = random.integers(1, 10**random.integers(1, 11), sizes.sum())
    tree = BallTree(np.arange(n_docs), np.append(0, np.cumsum(sizes)), np.concatenate(found), values, 40)
    for query in (np.array([3]), np.arange(40), random.choice(40, 9, replace=False)):
        scores = [int(tree.values[a:b][np.isin(tree.terms[a:b], query)].sum()) for a, b in zip(tree.starts[:-1], tree.starts[1:])]
        for bound in (tree.bounds(query), tree.centroid[query].sum(axis=0) + np.sqrt(len(query)) * tree.radius * (1 + 1e-6) + 1):
            for leaf in range(tree.leaves):
                most, node = max(scores[tree.cuts[leaf]:tree.cuts[leaf + 1]]), leaf + tree.leaves
                while node:
                    assert most <= bound[node] * (1 + 1e-6)
                    node //= 2
        best = []
        tree.search(query, 40, best)
        ranked = sorted(((s, -int(i)) for s, i in zip(scores, tree.ids) if s > 0), reverse=True)
        assert sorted(best, reverse=True) == ranked[:10]
