"""Language identification by compression.

A zstandard compressor that starts with some text of a language as its dictionary
needs few bytes for more text of that language.  Every text is encoded once per
language, and the language with the smallest total wins; where the runner-up is
hardly larger, the answer isn't accepted.

Only letters count: texts are read in lower case, and everything between two words
becomes one blank, so capitals, digits and punctuation don't sway the result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A dictionary holds a passage of so many texts per language, each of so many characters.
PASSAGES, PASSAGE_CHARS = 128, 400
#: The dictionaries of all languages together take at most so many bytes; with many languages each gets a smaller one.
ALL_DICTIONARIES_BYTES = 32 << 20
LEVEL = 6
#: Texts are encoded in pieces of so many characters, so the dictionary counts as much at their end as at their start.
PIECE_CHARS = 4096
#: The runner-up must need so many per cent more bytes than the winner.
LEAST_MARGIN = 2.0
UNKNOWN = "und"

_BETWEEN_WORDS = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> bytes:
    """The words of ``text`` in lower case, one blank between them."""
    return _BETWEEN_WORDS.sub(" ", text.lower()).strip().encode("utf-8", "ignore")


def held_out() -> F.Column:
    """Whether a document is kept out of learning: a quarter of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """Some text of every language in ``docs`` (text, lang), a bounded sample; the language with most texts first.

    Texts of a language are dealt over ``PASSAGES`` places by hash, and each place
    keeps a passage from the middle of one text.  Copies of a text share a place.
    """
    text = F.col("text").cast("string")
    passage = F.substring(text, F.floor(F.length(text) / 3).cast("int") + 1, F.lit(PASSAGE_CHARS))
    code = F.xxhash64(text)
    sample = (docs.where("lang is not null and text <> ''")
              .select(F.col("lang").cast("string").alias("lang"), F.pmod(code, F.lit(PASSAGES)).alias("place"),
                      F.struct(code.alias("code"), passage.alias("passage")).alias("pick"))
              .groupBy("lang", "place").agg(F.min("pick").alias("pick"), F.count("*").alias("texts"))
              .groupBy("lang").agg(F.array_sort(F.collect_list("pick")).alias("picks"), F.sum("texts").alias("texts")).collect())
    size = ALL_DICTIONARIES_BYTES // max(1, len(sample))
    return {row.lang: b" ".join(letters_only(p.passage) for p in row.picks)[:size]
            for row in sorted(sample, key=lambda row: (-row.texts, row.lang))}


class Identifier:
    """Compressors of all languages, made once per task."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.compressors = {}
        for lang, content in dictionaries.items():
            # a dictionary of fewer than 8 bytes isn't taken, so a language with hardly any text goes without
            start = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(content) >= 8 else None
            if start is not None:
                start.precompute_compress(level=LEVEL)
            self.compressors[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=start, write_content_size=False)

    def sizes(self, text: str) -> dict[str, int]:
        """Encoded bytes of the whole text per language."""
        total = dict.fromkeys(self.compressors, 0)
        for low in range(0, len(text), PIECE_CHARS):
            piece = letters_only(text[low:low + PIECE_CHARS])
            if piece:
                for lang, compressor in self.compressors.items():
                    total[lang] += len(compressor.compress(piece))
        return total

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score, accepted)."""
        if not self.compressors or text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        sizes = self.sizes(text)
        ranked = sorted(sizes, key=sizes.get)
        least = sizes[ranked[0]]
        score = 1 / sum(2.0 ** -min(60, size - least) for size in sizes.values())
        accepted = len(ranked) == 1 or 100 * (sizes[ranked[1]] - least) >= LEAST_MARGIN * least
        return ranked[0], score, accepted


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, accepted) for every row of ``docs`` (doc_id, text).

    ``score`` is 1 if no other language comes near and 1 / n if n languages need
    equally many bytes; each byte that a language needs more halves its weight.  Equal
    sizes, as of texts of two or three words, go to the first of ``dictionaries``.  ``accepted`` is false where the runner-up
    needs under ``LEAST_MARGIN`` per cent more.  Texts that are null or have no letters
    get ``und``, score 0, not accepted; so does every text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(shared.value)
        for batch in batches:
            found = [identifier.identify(text.as_py()) for text in batch.column(2)]
            langs, scores, accepted = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(accepted, pa.bool_())], names=["doc_id", "held_out", "lang_pred", "score", "accepted"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(identify, "doc_id long, held_out boolean, lang_pred string, score double, accepted boolean")


def identify_languages_query(spark, tables_dir: str) -> DataFrame:
    """Languages of the whole ``documents`` table, learned from the documents that aren't held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return identify_languages(docs, learn_dictionaries(docs.where(~held_out())))
