"""Quality rules against plain counting, and the classifier on held-out documents."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from printstock.llm.quality_model import DIMENSIONS, ROWS, pooled, score_quality
from printstock.llm import words
from printstock.llm.quality_rules import apply_rules, references

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORDS.findall(text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside), failed)


def test_counts(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text", "lang")
    # Made-up odd rows: white space of other alphabets is part of a word, control characters too.
    odd = [(-1, None, "en"), (-2, "", None), (-3, "a b \x1c\x85 é 漢 a\n\na\r\na", "en"), (-4, "x " * 60_000, "xx"), (-5, "a a a a", None), (None, "a\n a", "de")]
    docs = docs.union(spark.createDataFrame(odd, docs.schema))
    rows = apply_rules(docs).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(texts[r.doc_id])
        assert not (r.base_failed and r.kept)
    assert apply_rules(docs.limit(0)).count() == 0


def test_references_do_not_depend_on_partitions(spark, monkeypatch):
    # Made up: one word is common in all, but rare in most parts of the table.
    texts = ["common " * 30 + " ".join(f"w{i}x{k}" for k in range(400)) if i % 10 == 0 else " ".join(f"w{i}x{k}" for k in range(400)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'en' as lang")
    whole = references(docs.coalesce(1))
    monkeypatch.setattr(words, "SLICE_BYTES", 2000)
    parts = references(docs.repartition(7))
    assert len(whole.words["en"][0]) == 1 and whole.words["en"][1][0] == 180 / (180 + 60 * 400)
    assert (whole.words["en"][0] == parts.words["en"][0]).all() and (whole.words["en"][1] == parts.words["en"][1]).all()
    assert (whole.classes["en"] == parts.classes["en"]).all()


def test_verdicts_follow_quality(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    rows = apply_rules(docs).where("not base_failed").join(labels, "doc_id").select("kept", "quality").collect()
    good = [r.kept for r in rows if r.quality]
    bad = [r.kept for r in rows if not r.quality]
    assert sum(good) / len(good) > 0.99 and sum(bad) / len(bad) < 0.1


def test_classifier_on_held_out_documents(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (None, "a b")], "doc_id long, text string")
    rows = score_quality(docs.select("doc_id", "text").union(odd), labels.selectExpr("*", "'x' as text"))
    rows = {r.doc_id: r for r in rows.collect()}
    assert len(rows) == docs.count() + 3 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows.values())
    held = [(rows[r.doc_id].predicted, r.quality) for r in labels.collect() if rows[r.doc_id].held_out]
    assert sum(p == q for p, q in held) / len(held) > 0.95


def test_classifier_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert score_quality(docs, labels).first().score == 0.5
    assert score_quality(docs.limit(0), labels).count() == 0


def test_features_depend_on_the_text_alone():
    vectors = np.random.default_rng(1).normal(size=(ROWS, DIMENSIONS)).astype(np.float32)
    texts = ["alpha beta", "beta gamma gamma", "", None, "gamma", "gamma", "beta gamma gamma"]  # made up: first words that equal the last one before
    together = pooled(pa.array(texts), vectors)
    assert all((together[i] == pooled(pa.array([t], pa.string()), vectors)[0]).all() for i, t in enumerate(texts))
