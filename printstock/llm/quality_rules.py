"""Quality rules: counts per text, and its divergence from the usual text of its language.

For every language the whole corpus gives two reference histograms: of character
classes, and of the language's most common words.  A text is rejected if the
Jensen-Shannon distance between its own histograms and the reference is too large.
Short texts have ragged histograms, so each test has a least length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from printstock.llm.storage import stored
from printstock.llm.words import Slice, mix, slices

LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
SYMBOLS = b"#*$%&|<>"
#: A common word makes up at least this share of all words of its language.
COMMON_SHARE = 0.004
#: Largest distance (0 to 1) from the reference, and the least number of letters or words for the test.
CLASS_DISTANCE, CLASS_CHARS = 0.3, 200
WORD_DISTANCE, WORD_WORDS = 0.4, 50

#: Classes: control, space, a-z, A-Z, digits, marks of a sentence, other ASCII, letters beyond ASCII; 8 for later bytes of a letter.
_CLASS = np.full(256, 6, dtype=np.int64)
_CLASS[:32] = 0
_CLASS[[9, 10, 13, 32]] = 1
_CLASS[ord("a"):ord("z") + 1] = 2
_CLASS[ord("A"):ord("Z") + 1] = 3
_CLASS[ord("0"):ord("9") + 1] = 4
_CLASS[list(b".,;:'\"!?()-")] = 5
_CLASS[192:] = 7
_CLASS[128:192] = 8
CLASSES = 8
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def class_counts(part: Slice) -> np.ndarray:
    """Characters per class, a row per text."""
    text = np.repeat(np.arange(len(part.rows)), np.diff(part.offsets))
    counts = np.bincount(text * 9 + _CLASS[part.data], minlength=9 * len(part.rows))
    return counts.reshape(-1, 9)[:, :CLASSES]


@dataclass
class References:
    """Per language: the share of each character class, and hashes and shares of its common words."""

    classes: dict[str, np.ndarray]
    words: dict[str, tuple[np.ndarray, np.ndarray]]


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per language and megabyte of text: of every class (code below 8), of all words (8) and of each word (its hash)."""
    for batch in batches:
        languages = np.array([x or "" for x in batch.column(1).to_pylist()], dtype=object)
        for part in slices(batch.column(0)):
            classes, words = class_counts(part), part.hashes().view(np.int64)
            names, own = np.unique(languages[part.rows.start:part.rows.stop].astype(str), return_inverse=True)
            spoken = np.repeat(own, np.diff(part.first))
            for k, language in enumerate(names.tolist()):
                heard, counts = np.unique(words[spoken == k], return_counts=True)
                codes = np.concatenate([np.arange(CLASSES + 1), heard])
                found = np.concatenate([classes[own == k].sum(axis=0), [counts.sum()], counts])
                yield pa.RecordBatch.from_arrays(
                    [pa.DictionaryArray.from_arrays(np.zeros(len(codes), np.int32), [language]).dictionary_decode(), pa.array(codes, pa.int64()),
                     pa.array(np.arange(len(codes)) > CLASSES), pa.array(found, pa.int64())], names=["lang", "code", "word", "n"])


def references(docs: DataFrame) -> References:
    """Reference histograms of every language of ``docs`` (text, lang), over all texts."""
    counts = (docs.select(F.col("text").cast("string"), F.col("lang").cast("string"))
              .mapInArrow(_histograms, "lang string, code long, word boolean, n long")
              .groupBy("lang", "code", "word").agg(F.sum("n").alias("n")))
    counts = stored(counts, "word-counts")  # read twice below
    all_words = counts.where(~F.col("word") & (F.col("code") == CLASSES)).select("lang", F.col("n").alias("total"))
    rows = counts.join(all_words, "lang").where(~F.col("word") | (F.col("n") >= COMMON_SHARE * F.col("total"))).collect()
    classes: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(CLASSES))
    words: dict[str, dict[int, float]] = defaultdict(dict)
    for r in rows:
        if r.word:
            words[r.lang][r.code] = r.n / r.total
        elif r.code < CLASSES:
            classes[r.lang][r.code] = r.n
    return References({k: v / max(1, v.sum()) for k, v in classes.items()},
                      {k: (np.array(sorted(v), np.int64), np.array([v[w] for w in sorted(v)])) for k, v in words.items()})


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms (each of sum 1), between 0 and 1."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0).sum() for x in (p, q)]
    return float(np.sqrt(max(0.0, sum(parts) / 2)))


def divergence(classes: np.ndarray, words: np.ndarray, language: str | None, usual: References) -> tuple[float, float]:
    """Distances of one text from its language, or from the nearest one if its language isn't known."""
    known = [language] if language in usual.classes and language else [k for k in usual.classes if k] or [""]
    found = []
    for name in known:
        common, shares = usual.words.get(name, (np.zeros(0, np.int64), np.zeros(0)))
        by_class = distance(classes / max(1, classes.sum()), usual.classes.get(name, classes)) if classes.sum() else 0.0
        if len(words) and len(common):
            at = np.minimum(np.searchsorted(common, words), len(common) - 1)
            own = np.bincount(at[common[at] == words], minlength=len(common)) / len(words)
            by_word = distance(np.append(own, 1 - own.sum()), np.append(shares, 1 - shares.sum()))
        else:
            by_word = 0.0
        found.append((by_class, by_word))
    return min(found, key=sum)


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a run of three words found twice or more, the first one included."""
    if len(words) < 4:
        return 0
    runs = mix(words[:-2] * np.uint64(3) ^ mix(words[1:-1] * np.uint64(5) ^ mix(words[2:])))
    _, at, counts = np.unique(runs, return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[at] > 1)
    inside = np.zeros(len(words), dtype=bool)
    for k in range(3):
        inside[again + k] = True
    return int(inside.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def apply_rules(docs: DataFrame) -> DataFrame:
    """Counts, distances and verdict for every row of ``docs`` (doc_id, text, lang).

    (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, class_distance, word_distance).  ``base_failed`` marks texts
    of fewer than 50 words, or with over half of their words in repeated runs;
    ``kept`` is false for those and for texts too far from their language.  A null
    text has no words.  A null or unknown language is taken as the nearest one.
    """
    usual = references(docs)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, rows = batch.column(2).to_pylist(), []
            for part in slices(batch.column(1)):
                classes, words = class_counts(part), part.hashes()
                later = np.append(0, np.cumsum(_CLASS[part.data] == 8))
                size = part.ends - part.starts - (later[part.ends] - later[part.starts])
                size = np.append(0, np.cumsum(size))
                symbols = np.append(0, np.cumsum(_SYMBOL[part.data]))
                for k, i in enumerate(part.rows):
                    a, b, low, high = *part.first[k:k + 2], *part.offsets[k:k + 2]
                    n, again = int(b - a), repeated_words(words[a:b])
                    failed = n < LEAST_WORDS or 100 * again > MOST_REPEATED_PERCENT * n
                    by_class, by_word = divergence(classes[k], words[a:b].view(np.int64), languages[i], usual)
                    odd = (by_class > CLASS_DISTANCE and classes[k].sum() >= CLASS_CHARS
                           or by_word > WORD_DISTANCE and n >= WORD_WORDS)
                    rows.append((n, int(size[b] - size[a]), int(symbols[high] - symbols[low]),
                                 repeated_lines(part.data[low:high].tobytes()), again, failed, not (failed or odd), by_class, by_word))
            columns = list(zip(*rows)) or [()] * len(_KINDS)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, _KINDS))], names=_NAMES)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string")).mapInArrow(judge, _SCHEMA)


_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, class_distance double, word_distance double")
_NAMES = [c.split()[0] for c in _SCHEMA.split(", ")]
_KINDS = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2


def apply_rules_query(spark, tables_dir: str) -> DataFrame:
    """Quality rules on the whole ``documents`` table."""
    return apply_rules(spark.read.parquet(f"{tables_dir}/documents.parquet"))
