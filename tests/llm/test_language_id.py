"""Language identification: held-out accuracy, odd rows, and texts judged on their own."""

import zlib

import pytest
from pyspark.sql import functions as F

from printstock.llm.language_id import Identifier, identify_languages, identify_languages_query, learn_dictionaries, letters_only
from tests.conftest import data_dir

COLUMNS = "doc_id long, text string, lang string, accepted string"  # accepted: a given column with the name of a result

# Made-up lines of two invented languages.
EAST = "kora maluti venna sopari kora tel maluti orso benna. "
WEST = "strunk achtel grimf dorst wexel strunk und pfolg. "


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [(i, (EAST if i % 2 else WEST) * (3 + i), "east" if i % 2 else "west", None) for i in range(12)]
    rows += [(90, None, "east", None), (91, EAST, None, None), (92, "", "west", None)]
    return learn_dictionaries(spark.createDataFrame(rows, COLUMNS))


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = identify_languages_query(spark, folder).join(docs, "doc_id").collect()
    assert len(found) == docs.count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    unseen = [r for r in found if r.held_out]
    assert sum(r.lang == r.lang_pred for r in unseen) >= 0.98 * len(unseen)
    accepted = [r for r in unseen if r.accepted]
    assert len(accepted) >= 0.95 * len(unseen)
    assert sum(r.lang == r.lang_pred for r in accepted) >= 0.99 * len(accepted)


def test_odd_rows(spark, dictionaries):
    texts = {1: None, 2: "", 3: "12 + 3 = 15 !?", 4: EAST, 5: EAST.upper() + "1234", 6: WEST * 20_000, None: WEST, 8: "東京"}
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()] + [(4, EAST, "x", "y")], COLUMNS)
    rows = identify_languages(docs, dictionaries).collect()
    assert len(rows) == 9
    found = {r.doc_id: (r.lang_pred, r.accepted) for r in rows}
    assert found[1] == found[2] == found[3] == ("und", False)
    assert found[4] == found[5] == ("east", True)
    assert found[6] == found[None] == ("west", True)
    assert found[8][0] in ("east", "west") and not found[8][1]
    assert all(0 <= r.score <= 1 for r in rows)


def test_no_rows_and_no_languages(spark, dictionaries):
    nothing = spark.createDataFrame([], COLUMNS)
    assert learn_dictionaries(nothing) == {}
    assert identify_languages(nothing, dictionaries).collect() == []
    row = identify_languages(spark.createDataFrame([(1, EAST, None, None)], COLUMNS), {}).first()
    assert (row.lang_pred, row.score, row.accepted) == ("und", 0.0, False)


def test_smallest_encoding_wins(dictionaries):
    identifier = Identifier(dictionaries)
    for text in (EAST, WEST, EAST + WEST * 3, "kora strunk tel und dorst"):
        sizes = identifier.sizes(text)
        assert sizes == {k: len(c.compress(letters_only(text))) for k, c in identifier.compressors.items()}
        assert sizes[identifier.identify(text)[0]] == min(sizes.values())


def test_copies_leave_the_dictionaries_as_they_are(spark, dictionaries):
    rows = [(i, (EAST if i % 2 else WEST) * (3 + i), "east" if i % 2 else "west", None) for i in range(12)] * 3
    again = learn_dictionaries(spark.createDataFrame(rows, COLUMNS).repartition(5, F.rand(3)))
    assert again == dictionaries
