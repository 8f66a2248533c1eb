"""Shared passages against all windows of the texts, and on hand-made rows."""

import random

import pyarrow as pa

from printstock.llm.repeated_passages import RUN, SHARED_WORDS, remove_repeated_passages, repeated_passages, starts
from printstock.llm.words import slices


def texts(seed=3):
    """Made-up texts of random words, a passage of 50 words pasted into three of them at different places."""
    rng = random.Random(seed)

    def some(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    passage, rows = some(SHARED_WORDS), []
    for i in range(40):
        words = some(rng.choice([0, 3, 30, 90, 400]))
        if i in (5, 11, 30):
            at = rng.randrange(len(words) + 1)
            words = words[:at] + passage + words[at:]
        rows.append((i, " ".join(words)))
    return rows, passage


def test_a_pasted_passage_is_found_wherever_it_stands(spark):
    for seed in range(3):
        rows, passage = texts(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = repeated_passages(docs).collect()
        assert {(r.doc_id, r.removed, r.cluster_id) for r in found} == {(5, False, 5), (11, True, 5), (30, True, 5)}
        assert all(rows[r.doc_id][1].split()[r.start_word:r.end_word] == passage for r in found)


def test_near_passages_and_removal(spark):
    rows, _ = texts()
    long = rows[3][1].split() or ["x"]
    base = " ".join(f"v{i}" for i in range(300))
    near = base.replace("v100 ", "other ")
    docs = spark.createDataFrame(
        [(100, base, 1, "a"), (101, near + " own end", 2, "b"), (102, None, None, "c"), (103, "", 0, "d"), (104, base, 3, "e"),
         (None, base, 4, "f"), (105, " ".join(long), 5, "g")], "doc_id long, text string, n_chars long, lost string")
    left = {r.lost: r for r in remove_repeated_passages(docs).collect()}
    assert left["a"].text == base and left["f"].text == base and left["c"].text is None and left["d"].text == ""
    assert left["b"].text == "own end" and left["b"].n_chars == len("own end")
    assert "e" not in left
    assert repeated_passages(docs.limit(0)).count() == 0


def test_copies_are_found_whatever_variants_come_first(spark):
    """Every text is one passage; the first ones differ from the later copies in one word each."""
    rng = random.Random(8)
    rows, copies = [], set()
    for k in range(30):
        words = [f"p{k}w{i}" for i in range(SHARED_WORDS)]
        for i in range(6):
            at = rng.randrange(SHARED_WORDS)
            rows.append((100 * k + i, " ".join([*words[:at], f"other{i}", *words[at + 1:]])))
        rows += [(100 * k + i, " ".join(words)) for i in (10, 11, 12)]
        copies |= {100 * k + 11, 100 * k + 12}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert copies <= {r.doc_id for r in repeated_passages(docs).where("removed").collect()}


def test_every_near_copy_of_a_single_paragraph_is_found(spark):
    """Pairs of texts that part three words before the end of their first paragraph."""
    rows = []
    for k in range(40):
        words = [f"n{k}w{i}" for i in range(SHARED_WORDS)]
        part = next(slices(pa.array([" ".join(words)])))
        end = int(starts(part.hashes(lower=True), part.first)[0]) + RUN
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[:end] + [f"o{k}w{i}" for i in range(SHARED_WORDS)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in repeated_passages(docs).where("removed").collect()} == {2 * k + 1 for k in range(40)}
