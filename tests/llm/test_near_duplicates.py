"""Near-duplicate classes against all pairs."""

import re

from printstock.llm import near_duplicates as module
from printstock.llm.near_duplicates import near_duplicates

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def by_all_pairs(texts):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    changed = True
    links = [(a, b) for a in texts for b in texts if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return {i: (len(sets[i]), component[i], component[i] == i) for i in texts}


def found(docs):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}


def test_small_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert found(docs) == by_all_pairs({r.doc_id: r.text for r in docs.collect()})


def test_chain_in_a_group_larger_than_a_block(spark, monkeypatch):
    """Made-up texts, each a shifted window of one sequence: only neighbours are linked, all are one class."""
    monkeypatch.setattr(module, "BLOCK", 4)
    monkeypatch.setattr(module, "GUESTS", 3)
    texts = {i: " ".join(f"w{k}" for k in range(6 * i, 6 * i + 60)) for i in range(30)}
    texts |= {100: "a b", 101: "A  b", 102: "a b c", 103: None, 104: "", 105: " \n", 106: "\x1c"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "'x' as key", "1 as cluster")
    assert found(docs) == by_all_pairs(texts)


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    rows = near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in rows) == [(0, True), (1, True), (1, True)]
    assert near_duplicates(docs.limit(0)).count() == 0
