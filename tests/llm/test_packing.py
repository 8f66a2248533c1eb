"""Every token is packed once, sequences are as short as their contents allow, and groups fill well."""

import os

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from printstock.llm import packing
from printstock.llm.packing import FIXED_COST, LENGTHS, count_tokens, pack, pack_documents, pack_texts, token_count


@given(st.lists(st.integers(1, 64), max_size=60))
def test_pack(sizes):
    lengths = (8, 16, 64)
    found, chosen = pack(np.array(sizes, dtype=np.int64), lengths)
    for k, length in enumerate(chosen):
        held = sum(s for s, f in zip(sizes, found) if f == k)
        assert 0 < held <= length and length == min(x for x in lengths if x >= held)


def test_documents(spark):
    rng = np.random.default_rng(1)
    rows = [(i, int(n)) for i, n in enumerate(rng.lognormal(6, 1, 3000))] + [(5000, 0), (5001, None), (5002, 100_000), (None, 7), (7, 3)]
    sizes = spark.createDataFrame(rows, "doc_id long, n_tokens long").selectExpr("*", "1 as start", "2 as pack")
    packed = pack_documents(sizes).collect()
    held = sorted((p.doc_id or -1, p.start, p.end) for r in packed for p in r.pieces)
    assert sum(e - s for _, s, e in held) == sum(n or 0 for _, n in rows)
    assert [(s, e) for i, s, e in held if i == 5002] == [(s, min(s + LENGTHS[-1], 100_000)) for s in range(0, 100_000, LENGTHS[-1])]
    assert len({r.sequence_id for r in packed}) == len(packed) and all(r.length in LENGTHS and r.n_tokens <= r.length for r in packed)
    assert sum(r.n_tokens for r in packed) / sum(r.length for r in packed) > 0.95
    assert pack_documents(sizes.limit(0)).count() == 0


def test_cheapest_opening_is_kept():
    # Made-up sizes: two pieces of 300 leave a long sequence nearly empty, so short ones are opened.
    _, chosen = pack(np.array([300, 300]), (512, 1024, 8192))
    assert sorted(chosen) == [1024]
    _, chosen = pack(np.array([500] * 3), (512, 1024, 8192))
    assert int(chosen.sum()) + FIXED_COST * len(chosen) <= 3 * (512 + FIXED_COST)


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_long_blank_runs_have_the_same_tokens(monkeypatch):
    encoding = packing._encoding(vocabulary())
    texts = ["a" + " " * n + "b" + "\n" * n + "!  1\r\n" + " \n\t" * n + end for n in (0, 1, 2, 3, 4, 9, 40) for end in ("", "x", " ", "\x1c", "\u2003é")]
    want = [len(encoding.encode_ordinary(t)) for t in texts]
    monkeypatch.setattr(packing, "LONG_BLANK", 1)
    for least in (2, 3, 7):
        monkeypatch.setattr(packing, "_LONG_BLANKS", packing.regex.compile(r"\p{White_Space}{%d,}" % least))
        assert [token_count(encoding, t) for t in texts] == want


def test_odd_texts(spark):
    # Made up: very long runs of one character, null and empty texts, rows without an id, and names that the job uses.
    runs = {k: c * 3_000_000 for k, c in enumerate(" \na!7")}
    rows = [(k, "x" + t + "y", 1) for k, t in runs.items()] + [(10, None, 1), (11, "", 1), (12, "   ", 1), (None, "no id", 1), (None, "no id", 1), (13, "twice", 1), (13, "twice", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int").repartition(4)
    counts = {(r.doc_id, r.n_tokens) for r in count_tokens(docs, vocabulary()).collect()}
    assert {(10, 0), (11, 0)} <= counts and all(n > 0 for i, n in counts if i not in (10, 11))
    packed = pack_texts(docs).collect()
    held = [p for r in packed for p in r.pieces]
    assert sum(p.end - p.start for p in held) == sum(n for _, n in counts) + sum(n for i, n in counts if i in (None, 13))
    assert {p.doc_id for p in held} == {*runs, 12, 13, None} and pack_texts(docs.limit(0)).count() == 0
