"""Fingerprints against the exact edited texts and the exact generalised Jaccard similarity."""

import hashlib
import math
from collections import Counter

import numpy as np

from printstock.llm.fingerprints import fingerprint_documents


def weights(text):
    words = text.split()
    return {k: 1 + math.log(n) for k, n in Counter(zip(words, [*words[1:], ""])).items()}


def jaccard(a, b):
    keys = a.keys() | b.keys()
    return sum(min(a.get(k, 0), b.get(k, 0)) for k in keys) / max(1e-9, sum(max(a.get(k, 0), b.get(k, 0)) for k in keys))


def test_small_table(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    ids = sorted(texts)
    errors = []
    for at, i in enumerate(ids):
        text, after = texts[i], texts[ids[(at + 1) % len(ids)]]
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + after[:quarter]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if len(text) > 500:
            errors.append((rows[i].near_edited - jaccard(weights(text), weights(edited)),
                           rows[i].near_next - jaccard(weights(text), weights(after))))
    assert len(rows) == len(ids)
    assert np.abs(np.mean(errors, axis=0)).max() < 0.02 and np.std(errors, axis=0).max() < 0.07


def test_odd_rows(spark):
    rows = [(5, "a b c d"), (3, None), (3, ""), (9, "a b c d"), (None, "x"), (9, " \n "), (11, "é" * 9), (12, "w " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as next", "1 as bucket", "2 as key")
    found = fingerprint_documents(docs).collect()
    assert len(found) == len(rows)
    same = [r.fingerprint for r in found if r.n_chars == 7]
    assert same[0] == same[1] != ""
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)
    assert fingerprint_documents(docs.limit(0)).count() == 0
    one = fingerprint_documents(docs.where("doc_id = 11")).first()
    assert one.near_next == 1.0
