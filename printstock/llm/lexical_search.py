"""Exact ranked search over whole documents, by ball trees of sparse vectors.

A document is a vector with the weight of every query term in it, so its score is the
inner product with the query.  Every task arranges its documents in trees of similar
ones.  A node keeps the centroid of its documents and how far they reach from it: over
all terms together, and per term.  Both give an upper bound for the score of every
document below the node.  The subtrees with the highest bounds are opened first; as
soon as no bound reaches the tenth score found so far, the rest is left out.  Scores
themselves are sums of whole numbers, without rounding.

Queries are searched in blocks, so the terms that go to every task stay bounded.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from printstock.llm.storage import stored
from printstock.llm.words import slices

TOP = 10
#: Bytes of query text that are searched at once, about.
QUERY_BYTES = 1 << 16
#: Documents of a leaf and of a tree, at most; a tree ends earlier at so many terms.
LEAF, TREE, TREE_TERMS = 16, 1 << 13, 1 << 21
#: Directions along which documents are told apart when a node is split.
DIRECTIONS = 16

#: Bytes of terms: ASCII digits and letters, and all characters beyond ASCII.
IN_TERM = np.zeros(256, dtype=bool)
for _from, _to in (("0", "9"), ("A", "Z"), ("a", "z"), ("\x80", "\xff")):
    IN_TERM[ord(_from):ord(_to) + 1] = True


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, hashes of its terms) for every text; A-Z are read as a-z."""
    for part in slices(texts, IN_TERM):
        hashes = part.hashes(lower=True)
        for row, a, b in zip(part.rows, part.first[:-1], part.first[1:]):
            yield row, hashes[a:b]


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n_terms, terms, counts): the length of every text, and how often it holds which terms of ``vocabulary``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.zeros(batch.num_rows, dtype=np.int64)
            ends, terms, counts = np.zeros(batch.num_rows + 1, dtype=np.int32), [], []
            for row, hashes in _terms(batch.column(1)):
                lengths[row] = len(hashes)
                place = np.minimum(np.searchsorted(vocabulary, hashes), max(0, len(vocabulary) - 1))
                known = place[vocabulary[place] == hashes] if len(vocabulary) else place[:0]
                found, often = np.unique(known, return_counts=True)
                ends[row + 1] = len(found)
                terms.append(found)
                counts.append(often)
            ends = pa.array(np.cumsum(ends, dtype=np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*x, np.zeros(0, np.int64)]), pa.int64())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths), *lists], names=["doc_id", "n_terms", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(count, "doc_id long, n_terms long, terms array<long>, counts array<long>")


class BallTree:
    """Documents ``ids`` as sparse vectors: document i holds ``values[starts[i]:starts[i + 1]]`` for ``terms``, at least one."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int):
        sizes = np.diff(starts)
        order = self._arrange(np.repeat(np.arange(len(ids)), sizes), terms, values, len(ids), n_terms)
        entries = np.repeat(starts[order] - np.append(0, np.cumsum(sizes[order])[:-1]), sizes[order]) + np.arange(len(terms))
        self.ids, self.terms, self.values = ids[order], terms[entries], values[entries]
        self.starts = np.append(0, np.cumsum(sizes[order]))
        self._measure(n_terms)

    def _arrange(self, owner, terms, values, n_docs: int, n_terms: int) -> np.ndarray:
        """Halves the documents again and again, each time along the direction in which they differ most."""
        random = np.random.default_rng(5)
        seen = np.stack([np.bincount(owner, values * random.normal(size=n_terms)[terms], n_docs) for _ in range(DIRECTIONS)], 1)
        groups = [np.arange(n_docs)]
        while len(groups[0]) > LEAF:
            halves = []
            for group in groups:
                ranked = group[np.argsort(seen[group, np.argmax(seen[group].var(axis=0))], kind="stable")]
                halves += [ranked[:(len(group) + 1) // 2], ranked[(len(group) + 1) // 2:]]
            groups = halves
        self.leaves = len(groups)  # node k has the children 2k and 2k + 1; the leaves come last
        self.cuts = np.append(0, np.cumsum([len(g) for g in groups]))
        return np.concatenate(groups)

    def _measure(self, n_terms: int) -> None:
        """Centroid, reach per term and radius of every node, rounded up where that keeps bounds safe."""
        leaf = np.repeat(np.arange(self.leaves), np.diff(self.starts[self.cuts]))
        total, most = np.zeros((2, 2 * self.leaves, n_terms))
        total[self.leaves:] = np.bincount(leaf * n_terms + self.terms, self.values, self.leaves * n_terms).reshape(-1, n_terms)
        order = np.lexsort((self.terms, leaf))
        key = (leaf * n_terms + self.terms)[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        most[self.leaves:].reshape(-1)[key[first]] = np.maximum.reduceat(self.values[order], first)
        docs = np.zeros(2 * self.leaves)
        docs[self.leaves:] = np.diff(self.cuts)
        for k in reversed(range(1, self.leaves)):
            total[k], most[k], docs[k] = total[2 * k] + total[2 * k + 1], np.maximum(most[2 * k], most[2 * k + 1]), docs[2 * k] + docs[2 * k + 1]
        centroid = total / np.maximum(1, docs)[:, None]
        self.centroid = np.ascontiguousarray(centroid.T, dtype=np.float32)
        self.reach = np.ascontiguousarray(np.maximum(0, most - centroid).T, dtype=np.float32)
        length = np.add.reduceat(self.values.astype(np.float64) ** 2, self.starts[:-1])
        owner = np.repeat(np.arange(len(self.ids)), np.diff(self.starts))
        self.radius, low, high = np.zeros(2 * self.leaves), self.cuts[:-1], self.cuts[1:]
        first = self.leaves
        while first:  # |x - c|^2 = |x|^2 - 2 xc + |c|^2 for every document, level by level
            node = np.repeat(np.arange(first, 2 * first), high - low)
            cross = np.bincount(owner, self.values * centroid[node[owner], self.terms], len(self.ids))
            away = np.maximum(0, length - 2 * cross + (centroid ** 2).sum(axis=1)[node])
            self.radius[first:2 * first] = np.sqrt(np.maximum.reduceat(away, low) + 1e-6 * length.max())
            low, high, first = low[::2], high[1::2], first // 2

    def bounds(self, query: np.ndarray) -> np.ndarray:
        """No document below a node scores higher than this; a margin covers the rounding."""
        middle = self.centroid[query].sum(axis=0, dtype=np.float64)
        beyond = np.minimum(self.reach[query].sum(axis=0, dtype=np.float64), math.sqrt(len(query)) * self.radius)
        return (middle + beyond) * (1 + 1e-6) + 1

    def search(self, query: np.ndarray, n_terms: int, best: list[tuple[int, int]]) -> None:
        """Adds the documents to ``best``, a heap of the (score, -id) found so far that keeps the ``TOP`` highest."""
        bounds = self.bounds(query).tolist()
        wanted = np.zeros(n_terms, dtype=np.int64)
        wanted[query] = 1
        open_nodes = [(-bounds[1], 1)]
        while open_nodes and (len(best) < TOP or -open_nodes[0][0] >= best[0][0]):
            _, node = heapq.heappop(open_nodes)
            if node < self.leaves:
                for child in (2 * node, 2 * node + 1):
                    heapq.heappush(open_nodes, (-min(bounds[node], bounds[child]), child))
                continue
            a, b = self.cuts[node - self.leaves], self.cuts[node - self.leaves + 1]
            low, high = self.starts[a], self.starts[b]
            scores = np.add.reduceat(self.values[low:high] * wanted[self.terms[low:high]], self.starts[a:b] - low)
            least = best[0][0] if len(best) == TOP else 1
            for k in np.flatnonzero(scores >= least).tolist():
                found = (int(scores[k]), -int(self.ids[a + k]))
                if len(best) < TOP:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


NO_ID = np.iinfo(np.int64).max


def _search_block(docs: DataFrame, queries: dict[int | None, np.ndarray]) -> DataFrame:
    """(item_id, doc_id, score): the best documents of every task for some queries, given as hashes of their terms."""
    vocabulary = np.unique(np.concatenate([*queries.values(), np.zeros(0, np.uint64)]))
    counted = stored(count_terms(docs, vocabulary), "term-counts")
    n, total = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per query term at most
        holding[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in holding.tolist()], dtype=np.int64)
    asked = {item: np.searchsorted(vocabulary, terms) for item, terms in queries.items() if len(terms)}

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[BallTree]:
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            starts = batch.column(2).offsets.to_numpy().astype(np.int64)
            terms, counts = (batch.column(c).values.to_numpy() for c in (2, 3))
            length = np.array([10 + 90 * k * n // total for k in batch.column(1).to_pylist()], dtype=np.int64)
            values = weight[terms[starts[0]:starts[-1]]]
            counts = counts[starts[0]:starts[-1]]
            values = values * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(length, np.diff(starts))))
            low = 0
            while low < len(ids):
                high = min(len(ids), low + TREE, max(low + 1, int(np.searchsorted(starts, starts[low] + TREE_TERMS, "right")) - 1))
                a, b = starts[low] - starts[0], starts[high] - starts[0]
                yield BallTree(ids[low:high], starts[low:high + 1] - starts[low], terms[starts[low]:starts[high]], values[a:b], len(vocabulary))
                low = high

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int | None, list[tuple[int, int]]] = {item: [] for item in asked}
        for tree in trees(batches):
            for item, query in asked.items():
                tree.search(query, len(vocabulary), best[item])
        rows = [(item, None if -doc == NO_ID else -doc, score) for item, found in best.items() for score, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], names=["item_id", "doc_id", "score"])

    return counted.where(F.size("terms") > 0).mapInArrow(search, "item_id long, doc_id long, score long")


def _leading(found: DataFrame, *keys: str) -> DataFrame:
    order = Window.partitionBy("item_id", *keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)


def search_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(item_id, rank, doc_id, score): the ten best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Documents without any term of an item aren't listed for it, so an item can have
    fewer than ten rows, and none if it has no terms.  Equal scores go by ascending
    id, rows without an id last.  Repeated rows of ``docs`` are documents of their own;
    texts of ``items`` with the same id are one query.  Null texts have no terms.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // QUERY_BYTES))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        queries: dict[int | None, np.ndarray] = {}
        for at, terms in _terms(pa.array([r.text for r in rows], pa.string())):
            queries[rows[at].item_id] = np.union1d(queries.get(rows[at].item_id, np.zeros(0, np.uint64)), terms)
        best = _search_block(docs, queries).withColumn("part", F.spark_partition_id() % 256)
        found.append(stored(_leading(best, "part").drop("part", "rank"), "found-documents"))
    return _leading(reduce(DataFrame.unionByName, found)).select("item_id", "rank", "doc_id", "score")


def search_documents_query(spark, tables_dir: str) -> DataFrame:
    """The best of all ``documents`` for every ``benchmark`` item."""
    return search_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
