"""Passages that several documents share, by runs of words at text-anchored places.

Line ends don't tell where a passage was pasted into another text, so paragraphs
are cut where the text itself says so: they start at words whose surroundings have
the least hash nearby, and any passage of ``SHARED_WORDS`` words holds at least one
such paragraph whole, whatever stands around it.  Two paragraphs are near copies if
they share a run of ``RUN`` words.  Every such run is a key of its own, so a copy is
tied to the first document with the same words, whatever other variants there are,
and no candidates have to be compared.  Both ends of a passage are then moved word
by word to where the two texts part.  The document with the smallest id keeps a
shared passage; the others are to lose it.  Documents tied by shared passages form a
cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from printstock.llm.components import connected_components
from printstock.llm.storage import stored
from printstock.llm.words import SHINGLE_WORDS, mix, shingles, slices

#: Every shared run of this many words is found.  It is the sum of the two below and 1.
SHARED_WORDS = 50
#: Words of a paragraph, and starts among which the one with the least hash is taken (over 3 words each).
PARAGRAPH, NEARBY = 28, 21
#: Words that near copies of a paragraph have in common.  Paragraphs whose five-word shingles are all different share
#: three quarters of them exactly if they share such a run, because one changed word further inside costs five shingles.
RUN = 25
#: Words by which an end of a passage can move.  Without changed words it moves by less than SHARED_WORDS - RUN.
REACH = SHARED_WORDS


def least_nearby(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:max(0, len(values) - rest)], values[rest:])


def starts(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """First words of all paragraphs of some texts, given the hashes of their words.

    Text ``i`` holds ``words[first[i]:first[i + 1]]``.  No paragraph reaches into the next text.
    """
    if len(words) < PARAGRAPH:
        return np.zeros(0, dtype=np.int64)
    ends = np.repeat(first[1:], np.diff(first))
    around = mix(words[:-2] * np.uint64(3) ^ mix(words[1:-1] * np.uint64(5) ^ mix(words[2:])))
    bits = np.uint64(len(words).bit_length())  # the low bits make room for the position
    least = least_nearby(around >> bits << bits | np.arange(len(around), dtype=np.uint64), NEARBY)
    least = least[np.arange(len(least)) + NEARBY + 2 <= ends[:len(least)]]
    found = np.unique(least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return found[found + PARAGRAPH <= ends[found]]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, doc_id, word) for the runs of all paragraphs: a hash of the run's words and the place of its first word."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for part in slices(batch.column(1)):
            words = part.hashes(lower=True)
            at = starts(words, part.first)
            if not len(at):
                continue
            at = np.unique(at[:, None] + np.arange(PARAGRAPH - RUN + 1))
            text = np.searchsorted(part.first, at, "right") - 1
            fives, keys = shingles(words), np.zeros(len(at), dtype=np.uint64)
            for k in range(0, RUN, SHINGLE_WORDS):
                keys = mix(keys + fives[at + k])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(ids[part.rows.start + text].astype(np.int64)),
                 pa.array((at - part.first[text]).astype(np.int32))], names=["key", "doc_id", "word"])


def _words_beyond(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, end, beyond) for the ends asked for: hashes of the next ``REACH`` words outwards, 0 where the text is over.

    An end is the number of words before it, negative less one if the passage lies to its right.
    """
    for batch in batches:
        ids, asked = batch.column(0).to_pylist(), batch.column(2).to_pylist()
        for part in slices(batch.column(1)):
            words = part.hashes(lower=True) | np.uint64(1)
            for i, a, b in zip(part.rows, part.first[:-1], part.first[1:]):
                ends, text = asked[i], words[a:b]
                beyond = np.zeros((len(ends), REACH), dtype=np.uint64)
                for row, end in zip(beyond, ends):
                    found = text[end:end + REACH] if end >= 0 else text[max(0, -1 - end - REACH):-1 - end][::-1]
                    row[:len(found)] = found
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[i]] * len(ends), pa.int64()), pa.array(ends, pa.int32()), pa.array([x.tobytes() for x in beyond], pa.binary())],
                    names=["doc_id", "end", "beyond"])


def common_words(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """Number of leading words that two texts share, per row; a changed word counts if the five after it are the same."""
    same = (ours == theirs) & (ours != 0)
    after = np.pad(same, ((0, 0), (0, SHINGLE_WORDS)))
    again = np.logical_and.reduce([after[:, k:k + same.shape[1]] for k in range(1, SHINGLE_WORDS + 1)])
    return np.logical_and.accumulate(same | again, axis=1).sum(axis=1)


def _moved(ends: DataFrame, texts: DataFrame) -> DataFrame:
    """``ends`` (doc_id, end, first_id, first_end) with ``more``, the words by which both texts go on alike."""
    sides = ends.select("doc_id", "end").unionByName(ends.select(F.col("first_id").alias("doc_id"), F.col("first_end").alias("end")))
    asked = sides.groupBy("doc_id").agg(F.collect_set("end").alias("ends"))
    beyond = stored(texts.join(asked.hint("merge"), "doc_id").select("doc_id", "text", "ends")
                    .mapInArrow(_words_beyond, "doc_id long, end int, beyond binary").dropDuplicates(["doc_id", "end"]), "beyond")
    firsts = beyond.withColumnsRenamed({"doc_id": "first_id", "end": "first_end", "beyond": "theirs"})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ours, theirs = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint64).reshape(-1, REACH) for k in (4, 5))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(common_words(ours, theirs).astype(np.int32))],
                                             names=[*batch.schema.names[:4], "more"])

    return (ends.join(beyond.hint("merge"), ["doc_id", "end"]).join(firsts.hint("merge"), ["first_id", "first_end"])
            .select("doc_id", "end", "first_id", "first_end", "beyond", "theirs")
            .mapInArrow(compare, "doc_id long, end int, first_id long, first_end int, more int"))


def _joined(copies: DataFrame, *columns: Column) -> DataFrame:
    """Copies (doc_id, removed, start_word, end_word) that touch as one, with ``columns`` aggregated over them."""
    order = Window.partitionBy("doc_id", "removed").orderBy("start_word", "end_word")
    before = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start_word") > before, F.lit(True)).cast("int")
    return (copies.withColumn("opens", opens).withColumn("passage", F.sum("opens").over(order))
            .groupBy("doc_id", "removed", "passage").agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"), *columns))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every copy of a passage that several documents share, for ``docs`` (doc_id, text; more columns are ignored).

    (doc_id, start_word, end_word, n_words, removed, cluster_id): words are counted
    from 0, ``end_word`` is exclusive.  ``removed`` is false for the copy in the
    document with the smallest id.  ``cluster_id`` is the smallest id of the cluster.
    Null, empty and short texts and rows without an id have no passages; of rows that
    share an id, passages between them don't count.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    cut = texts.mapInArrow(_cut, "key long, doc_id long, word int")
    shared = (cut.groupBy("key").agg(F.min(F.struct("doc_id", "word")).alias("first"), F.max("doc_id").alias("last"))
              .where("first.doc_id < last").select("key", F.col("first.doc_id").alias("first_id"), F.col("first.word").alias("first_word")))
    shared = stored(shared, "shared")  # the join then reads plain shuffles, which are split where a key is hot
    found = stored(cut.join(shared.hint("merge"), "key").where("doc_id > first_id").select("doc_id", "word", "first_id", "first_word"), "pairs")

    def span(doc_id: str, start: Column, end: Column, removed: bool) -> list[Column]:
        return [F.col(doc_id).alias("doc_id"), start.cast("int").alias("start_word"), end.cast("int").alias("end_word"), F.lit(removed).alias("removed")]

    word, first = F.col("word"), F.col("first_word")
    runs = found.select(*span("doc_id", word, word + RUN, True), F.struct("word", "first_id", "first_word").alias("run"))
    cores = stored(_joined(runs, F.min("run").alias("left"), F.max("run").alias("right")), "passages")
    left = cores.select("doc_id", (-1 - F.col("left.word")).alias("end"), "left.first_id", (-1 - F.col("left.first_word")).alias("first_end"))
    right = cores.select("doc_id", (F.col("right.word") + RUN).alias("end"), "right.first_id", (F.col("right.first_word") + RUN).alias("first_end"))
    ends = stored(_moved(stored(left.unionByName(right), "ends"), texts), "ends")

    def moved(doc_id: str, end: str, removed: bool) -> DataFrame:
        at, more = F.col(end), F.col("more")
        return ends.select(*span(doc_id, F.when(at < 0, -1 - at - more).otherwise(at), F.when(at < 0, -1 - at).otherwise(at + more), removed))

    copies = (cores.select("doc_id", "start_word", "end_word", "removed")
              .unionByName(found.select(*span("first_id", first, first + RUN, False)).distinct())
              .unionByName(moved("doc_id", "end", True)).unionByName(moved("first_id", "first_end", False).distinct()))
    passages = _joined(copies)
    clusters = connected_components(found.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    return passages.join(clusters.withColumnsRenamed({"node": "doc_id", "component": "cluster_id"}), "doc_id").select(
        "doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"), "removed", "cluster_id")


def _shorter(batch: pa.RecordBatch, text: int, lost: int) -> list[str | None]:
    """The texts of a batch without the passages they are to lose."""
    out = batch.column(text).to_pylist()
    for part in slices(batch.column(text)):
        for i, a, b, low, high in zip(part.rows, part.first[:-1], part.first[1:], part.offsets[:-1], part.offsets[1:]):
            passages = batch.column(lost)[i].as_py()
            if passages:
                left, at = [], low
                for start, end in sorted((p["start_word"], p["end_word"]) for p in passages if a + p["start_word"] < b):
                    left.append(part.data[at:max(at, part.starts[a + start])].tobytes())
                    at = max(at, part.starts[a + end] if a + end < b else high)
                out[i] = b"".join([*left, part.data[at:high].tobytes()]).decode("utf-8", "replace")
    return out


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with every shared passage left in one document only.

    ``n_chars`` follows the new text; documents of which nothing but white space is
    left go.  All other columns and rows stay as they are.
    """
    lost = (repeated_passages(docs).where("removed").groupBy("doc_id")
            .agg(F.collect_list(F.struct("start_word", "end_word")).alias("lost")))
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _shorter(batch, names.index("text"), len(names))
            shorter = np.array([x is not None for x in batch.column(len(names)).to_pylist()], dtype=bool)
            columns = dict(zip(names, batch.columns))
            columns["text"] = pa.array(texts, columns["text"].type)
            if "n_chars" in columns:
                sizes = [len(t) if s else n for t, s, n in zip(texts, shorter, columns["n_chars"].to_pylist())]
                columns["n_chars"] = pa.array(sizes, columns["n_chars"].type)
            left = [not s or bool(t.strip()) for t, s in zip(texts, shorter)]
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=names).filter(pa.array(left, pa.bool_()))

    free = max(names, key=len)  # longer names than the longest given one clash with none
    lost = lost.withColumnsRenamed({"doc_id": f"{free}_id", "lost": f"{free}_lost"}).hint("merge")
    joined = docs.join(lost, F.col("doc_id") == F.col(f"{free}_id"), "left")
    return joined.select(*names, f"{free}_lost").mapInArrow(cut, docs.schema)


def repeated_passages_query(spark, tables_dir: str) -> DataFrame:
    """Shared passages of the whole ``documents`` table."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
