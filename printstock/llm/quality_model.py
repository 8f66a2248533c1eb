"""A quality classifier on random-indexing word vectors.

Every word has a fixed sparse random index vector; the vector of a word is the sum
of the index vectors of its neighbours over all documents.  A document is the mean
of its word vectors.  A two-layer network scores it, and a temperature fitted on
labelled documents kept out of training calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from printstock.llm.words import Slice, mix, slices

#: Words share so many rows by hash; frequent words dominate the rows they fall in.
ROWS, DIMENSIONS, REACH = 1 << 14, 64, 2
#: The network learns from at most so many labelled documents, a bounded sample.
MAX_LABELLED = 20_000
HIDDEN, EPOCHS, PREDICT_FROM = 32, 60, 0.3


def _rows(part: Slice) -> np.ndarray:
    """The table rows of every word: one for the word and one for its last two bytes.

    A word that repeats the one before it has the last row in place of its ending.
    """
    words = part.hashes()
    last = part.data[part.ends - 1].astype(np.uint64) << np.uint64(8) | part.data[np.maximum(part.ends - 2, part.starts)]
    ending = np.uint64(ROWS - 4096) + mix(last) % np.uint64(4095)
    repeats = np.append(False, words[1:] == words[:-1])[:len(words)]
    repeats[part.first[:-1][part.first[:-1] < len(words)]] = False  # the first word of a text repeats nothing
    ending[repeats] = ROWS - 1
    return np.stack([words % np.uint64(ROWS - 4096), ending], 1).astype(np.int64)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the neighbours' index vectors per table row, over all texts of a task."""
    total = np.zeros(ROWS * DIMENSIONS)
    for batch in batches:
        for part in slices(batch.column(0)):
            rows = _rows(part)
            text = np.repeat(np.arange(len(part.rows)), np.diff(part.first))
            code = mix(rows[:, 0].astype(np.uint64) + np.uint64(1))
            for k in range(2):  # an index vector has two places that aren't zero, each 1 or -1
                place = (code >> np.uint64(8 * k) & np.uint64(DIMENSIONS - 1)).astype(np.int64)
                sign = 1.0 - 2.0 * (code >> np.uint64(32 + k) & np.uint64(1))
                for gap in range(1, REACH + 1):
                    near = text[gap:] == text[:-gap]
                    for own, other in ((slice(gap, None), slice(None, -gap)), (slice(None, -gap), slice(gap, None))):
                        for kind in range(2):
                            np.add.at(total, rows[own, kind][near] * DIMENSIONS + place[other][near], sign[other][near])
    total = total.reshape(ROWS, DIMENSIONS)
    used = np.flatnonzero(total.any(axis=1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), *(pa.array(total[used, d].astype(np.int64)) for d in range(DIMENSIONS))],
        names=["row", *(f"d{d}" for d in range(DIMENSIONS))])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vectors of all table rows, of length 1, learned from every text of ``docs``."""
    names = [f"d{d}" for d in range(DIMENSIONS)]
    sums = (docs.select(F.col("text").cast("string")).mapInArrow(_contexts, "row long, " + ", ".join(f"{n} long" for n in names))
            .groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toPandas())
    vectors = np.zeros((ROWS, DIMENSIONS), dtype=np.float32)
    found = sums[names].to_numpy(dtype=np.float64)
    vectors[sums["row"].to_numpy(dtype=np.int64)] = found / np.maximum(1, np.linalg.norm(found, axis=1, keepdims=True))
    return vectors


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """A row per text: the mean vectors of its words and of their endings; zeros for texts without words."""
    out = np.zeros((len(column), 2 * DIMENSIONS), dtype=np.float32)
    for part in slices(column):
        rows = _rows(part)
        for i, a, b in zip(part.rows, part.first[:-1], part.first[1:]):
            for low in range(a, b, 1 << 15):
                near = rows[low:min(b, low + (1 << 15))]
                out[i] += np.concatenate([vectors[near[:, 0]].sum(axis=0), vectors[near[:, 1]].sum(axis=0)])
            out[i] /= max(1, b - a)
    return out


@dataclass
class Network:
    """Two layers on standardised inputs; ``temperature`` divides the logit."""

    mean: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        hidden = np.tanh(np.hstack([x, np.ones((len(x), 1))]) @ self.first)
        return np.hstack([hidden, np.ones((len(x), 1))]) @ self.second

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray) -> Network:
    """Fits the network on four fifths of the rows and its temperature on the rest."""
    random = np.random.default_rng(11)
    if not len(y):
        return Network(np.zeros(2 * DIMENSIONS), np.ones(2 * DIMENSIONS), np.zeros((2 * DIMENSIONS + 1, HIDDEN)), np.zeros(HIDDEN + 1))
    order = random.permutation(len(y))
    kept, used = order[:len(y) // 5], order[len(y) // 5:]
    net = Network(x[used].mean(axis=0), x[used].std(axis=0) + 1e-3,
                  random.normal(0, 0.1, (x.shape[1] + 1, HIDDEN)), np.zeros(HIDDEN + 1))
    inputs = np.hstack([np.clip((x - net.mean) / net.scale, -8, 8), np.ones((len(x), 1))])
    moments = [np.zeros_like(w) for w in (net.first, net.second) for _ in range(2)]
    step = 0
    for _ in range(EPOCHS):
        for batch in np.array_split(random.permutation(used), max(1, len(used) // 64)):
            step += 1
            hidden = np.tanh(inputs[batch] @ net.first)
            top = np.hstack([hidden, np.ones((len(batch), 1))])
            error = (1 / (1 + np.exp(-np.clip(top @ net.second, -30, 30))) - y[batch]) / len(batch)
            second = top.T @ error + 1e-4 * net.second
            first = inputs[batch].T @ (np.outer(error, net.second[:-1]) * (1 - hidden ** 2)) + 1e-4 * net.first
            for k, (weight, slope) in enumerate(((net.first, first), (net.second, second))):  # Adam
                mean, square = moments[2 * k], moments[2 * k + 1]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                weight -= 0.003 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    if len(kept):
        logits, truth = net.logits(x[kept]), y[kept]
        losses = {t: np.logaddexp(0, np.where(truth > 0, -1, 1) * logits / t).mean() for t in np.geomspace(0.25, 8, 41)}
        net.temperature = float(min(losses, key=losses.get))
    return net


def held_out() -> F.Column:
    """Whether a document is kept out of training: a fifth of all, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, quality) marks some documents as good (1) or bad (0).  Word
    vectors are learned from all texts, the network from at most ``MAX_LABELLED``
    labelled documents that aren't held out, chosen by hash.  Null and empty texts
    are scored like any other, as a text without words.  Rows without an id are
    scored and count as not held out.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    vectors = spark.sparkContext.broadcast(word_vectors(texts))
    sample = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("quality"))
              .where(~held_out() & F.col("quality").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(MAX_LABELLED))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pooled(batch.column(1), vectors.value)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["quality", "x"])

    known = texts.join(F.broadcast(sample), "doc_id").select("quality", "text").mapInArrow(pool, "quality double, x array<float>").toPandas()
    x = np.array(known["x"].tolist(), dtype=np.float64).reshape(-1, 2 * DIMENSIONS)
    order = np.lexsort([*x.T[:4], known["quality"]])  # the same network, however rows arrive
    network = spark.sparkContext.broadcast(train(x[order], known["quality"].to_numpy(dtype=np.float64)[order]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = network.value.score(pooled(batch.column(2), vectors.value).astype(np.float64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found), pa.array((found >= PREDICT_FROM).astype(np.int32))],
                names=["doc_id", "held_out", "score", "predicted"])

    return texts.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "text").mapInArrow(
        score, "doc_id long, held_out boolean, score double, predicted int")


def score_quality_query(spark, tables_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table."""
    return score_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
