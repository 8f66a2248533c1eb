"""The corpus pipeline on rows without an id, repeated rows, clashing columns, and no rows."""

import random

import pytest

from corpus_pipeline import cut_repeated_passages, keep_by_quality, keep_by_rules, keep_one_of_near_duplicates, run


def test_rows_without_an_id_and_repeated_rows(spark, tmp_path):
    # Made-up texts of random words; two rows have no id, one row stands there three times.
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(120)) for _ in range(6)]
    rows = [(3, texts[0]), (None, texts[1]), (None, texts[2]), (2, texts[3]), (2, texts[3]), (2, texts[3]), (9, texts[4]), (1, texts[4]), (5, texts[5])]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    def left(df):
        return sorted((r.doc_id or 0, r.text) for r in df.collect())

    everything = sorted((i or 0, t) for i, t in rows)
    once = sorted([(3, texts[0]), (0, texts[1]), (0, texts[2]), (2, texts[3]), (1, texts[4]), (5, texts[5])])
    assert left(keep_by_rules(spark, docs, str(tmp_path))) == everything
    assert left(keep_by_quality(spark, docs, str(tmp_path))) == everything
    assert left(keep_one_of_near_duplicates(spark, docs, str(tmp_path))) == once
    assert left(cut_repeated_passages(spark, docs, str(tmp_path))) == once


@pytest.mark.parametrize("rows", [0, 40])
def test_all_stages(spark, tmp_path, rows):
    """Every word of the made-up documents that are left is packed, whatever their other columns are called."""
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(120)) for _ in range(rows)]
    docs = [(i, t, "en", len(t), 7, "same", None, None) for i, t in enumerate([*texts, *texts[:5]])] + [(None, None, None, None, 7, "", None, None)] * bool(rows)
    schema = "doc_id long, text string, lang string, n_chars long, row_id int, given_id string, _id long, _lost long"
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = run(spark, str(tmp_path)).collect()
    assert sorted({p.doc_id for r in packed for p in r.pieces}) == list(range(rows))
    kept = keep_by_rules(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert kept.columns[:8] == [c.split()[0] for c in schema.split(", ")] and kept.where("row_id <> 7").isEmpty()
