"""The encoder against the library whose file format it reads."""

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from printstock.llm import byte_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made-up texts with rare letters, control characters, marks and the vocabulary's own special tokens.
ODD = ["", " ", "a", "aaaaaaa aa", "Straße ÉTÉ été ΣΑΣ İstanbul", "it's we'll I'D", "x<|endoftext|>Y <|startoftext|>",
       "tab\tnew\nline\x1cfs\x85nel\xa0nbsp　wide", "1234 ½ ٣ 漢字かな🙂👍🏽", "́ ́", "á\x00b", "|||###!!!...", "don't 'S",
       "the  \r\n THE of%%% " * 50]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def expected(library, text):
    ids = library.encode(text, add_special_tokens=False).ids
    return (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest())


def test_odd_texts(library):
    assert list(byte_pairs._digests(byte_pairs.encoder(PATH), ODD)) == [expected(library, t) for t in ODD]


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(codec="utf-8"), max_size=60))
def test_any_text(text):
    library = Tokenizer.from_file(PATH) if not hasattr(test_any_text, "library") else test_any_text.library
    test_any_text.library = library
    assert next(byte_pairs._digests(byte_pairs.encoder(PATH), [text])) == expected(library, text)


def test_every_code_point(library):
    points = [chr(c) for c in range(0x40000) if not 0xD800 <= c < 0xE000]  # beyond, only private and unused ones
    texts = [" ".join(f"a{c}1" for c in points[low:low + 4096]) for low in range(0, len(points), 4096)]
    wrong = [i for i, (text, found) in enumerate(zip(texts, byte_pairs._digests(byte_pairs.encoder(PATH), texts)))
             if found != expected(library, text)]
    assert wrong == []


def test_long_texts_are_worked_on_in_pieces(library, monkeypatch):
    text = "Éa in the %%% 12 of́ it's " * 40
    whole = expected(library, text)
    monkeypatch.setattr(byte_pairs, "PIECE_CHUNKS", 7)
    assert next(byte_pairs._digests(byte_pairs.encoder(PATH), [text])) == whole


def test_null_text_and_extra_columns(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "The of", "y"), (2, "The of", "y")], "doc_id long, text string, n_tokens string")
    rows = byte_pairs.encode_documents(docs, PATH).collect()
    assert [r.n_tokens for r in rows] == [0, 2, 2]
    assert byte_pairs.encode_documents(docs.limit(0), PATH).count() == 0
