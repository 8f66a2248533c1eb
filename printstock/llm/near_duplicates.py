"""Near-duplicate documents: circulant MinHash, banding, exact confirmation.

1. Every document becomes the set of its distinct five-word shingles.  Equal sets
   collapse to their smallest id, so copies cost nothing further.
2. A first permutation places each shingle on a circle; a second one, shifted by
   one position per coordinate, gives all coordinates of the signature (C-MinHash).
   Bands of coordinates are bucket keys; each set is tied to the smallest id of its
   buckets, which gives groups of candidates without listing pairs.
3. Groups are confirmed on the full sets, in blocks of bounded size: every set meets
   its own block and a few hubs of its group first; then only sets outside the
   group's largest confirmed class meet all other blocks.  No pair of candidates
   that could join two classes is left out, and a block reports at most one link per
   member.

Joins whose sides grow with the documents are merge joins at every size, so a plan
that works on a small table is the plan of a large one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from printstock.llm.components import connected_components
from printstock.llm.storage import stored
from printstock.llm.words import mix, shingle_sets

#: Two sets as similar as the threshold share a bucket with probability 1 - (1 - 0.75 ** 5) ** 40 = 0.99998.
BANDS, ROWS = 40, 5
#: Positions on the circle; longer documents than that only get more candidates.
CIRCLE = 1 << 20
#: Sets that are compared with each other in one task, and their shingles.
BLOCK, BLOCK_SHINGLES, GUESTS = 128, 1 << 21, 512

_TURN = np.random.Generator(np.random.PCG64(7)).permutation(CIRCLE).astype(np.uint32)
_SHIFTED = np.lib.stride_tricks.sliding_window_view(
    np.concatenate([_TURN, _TURN[:BANDS * ROWS - 1]]), BANDS * ROWS)
_COORDINATE = np.random.Generator(np.random.PCG64(8)).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """All MinHash coordinates of a non-empty set of shingle hashes."""
    places = mix(shingles) >> np.uint64(64 - CIRCLE.bit_length() + 1)
    parts = [_SHIFTED[places[k:k + 4096]].min(axis=0) for k in range(0, len(places), 4096)]
    return np.minimum.reduce(parts)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band and signature (a row each)."""
    coded = (signatures.astype(np.uint64) + np.uint64(1)) * _COORDINATE
    return mix(coded.reshape(len(signatures), BANDS, ROWS).sum(axis=2)).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = batch.num_rows
        sizes, first, second = (np.zeros(n, dtype=np.int64) for _ in range(3))
        signed, signatures = [], []
        for i, s in enumerate(shingle_sets(batch.column(1))):
            if len(s):
                sizes[i] = len(s)
                first[i], second[i] = s.sum().view(np.int64), mix(s + np.uint64(1)).sum().view(np.int64)
                signed.append(i)
                signatures.append(signature(s))
        keys = band_keys(np.array(signatures)).ravel() if signed else np.zeros(0, np.int64)
        counts = np.zeros(n + 1, dtype=np.int32)
        counts[np.array(signed, dtype=np.int64) + 1] = BANDS
        bands = pa.ListArray.from_arrays(pa.array(np.cumsum(counts, dtype=np.int32)), pa.array(keys))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes), pa.array(first), pa.array(second), bands],
            names=["id", "n_shingles", "set_a", "set_b", "bands"])


def bucket_links(buckets: DataFrame) -> DataFrame:
    """(a, b) for every ``id`` and the smallest id that shares one of its ``key`` values."""
    leaders = (buckets.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("last"))
               .where("b < last").select("key", "b"))
    leaders = stored(leaders, "leaders")  # the join then reads plain shuffles, which are split where a key is hot
    return buckets.join(leaders.hint("merge"), "key").where("id > b").select(F.col("id").alias("a"), "b").distinct()


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that links reach, where a link is 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    keep = counts[codes] > 1
    owners, codes = owners[keep], shared[codes[keep]]
    order = np.argsort(codes, kind="stable")
    owners, codes = owners[order], codes[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = max(1, min(1 << 12, int(codes[-1]) + 1 if len(codes) else 1))
    for low in range(0, int(codes[-1]) + 1 if len(codes) else 0, width):
        a, b = np.searchsorted(codes, [low, low + width])
        present = np.zeros((len(sets), width), dtype=np.float32)
        present[owners[a:b], codes[a:b] - low] = 1
        common += present @ present.T
    linked = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes - common.astype(np.int64))
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(linked, label, len(sets)).min(axis=1)
        if (lower == label).all():
            return label
        label = lower


def _confirm(blocks: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the texts of each block, at most one per text."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table.column("id").to_numpy()
        label = linked_sets(list(shingle_sets(table.column("text").combine_chunks())), percent)
        other = label != np.arange(len(ids))
        return pa.table({"a": ids[other], "b": ids[label[other]]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return (blocks.select("cluster", "block", "chunk", "id", "text").groupBy("cluster", "block", "chunk")
            .applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text; more columns are ignored).

    Documents are linked if their shingle sets share at least ``percent`` of their
    union; ``component_id`` is the smallest id that links reach, ``kept`` marks that
    document.  Texts that are null, empty or blank have no shingles and no links.
    Rows that share an id count as one document.  Rows without an id are returned
    with a null component and kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    sets = stored(texts.mapInArrow(
        _sign, "id long, n_shingles long, set_a long, set_b long, bands array<long>"), "shingle-sets")
    copies = (sets.where("n_shingles > 0 and id is not null").groupBy("n_shingles", "set_a", "set_b")
              .agg(F.min("id").alias("first")))
    same = sets.drop("bands").join(copies.hint("merge"), ["n_shingles", "set_a", "set_b"], "left")
    same = stored(same.select("id", "n_shingles", "first"), "copies")
    alone = same.where("id = first").select("id")
    buckets = sets.where("n_shingles > 0").join(alone.hint("merge"), "id", "left_semi").select("id", F.explode("bands").alias("key"))

    clusters = connected_components(bucket_links(buckets))
    clusters = clusters.withColumnsRenamed({"node": "id", "component": "cluster"})
    sizes = (clusters.join(same.where("id = first").groupBy("id").agg(F.max("n_shingles").alias("n")), "id")
             .groupBy("cluster").agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n") / BLOCK_SHINGLES))
                                     .cast("int").alias("blocks")))
    members = clusters.join(sizes, "cluster").withColumn(
        "home", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    members = stored(texts.join(members.hint("merge"), "id"), "candidates")

    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    meeting = members.withColumn("block", F.explode(
        F.when(F.col("home") == 0, everywhere).otherwise(F.array("home")))).withColumn("chunk", F.lit(0))
    links = stored(_confirm(meeting, percent), "links")

    large = members.where("blocks > 1").drop("text")
    if not large.isEmpty():
        classes = connected_components(links)
        large = large.join(classes.withColumnRenamed("node", "id"), "id", "left").withColumn(
            "component", F.coalesce("component", "id"))
        largest = (large.groupBy("cluster", "component").count().groupBy("cluster")
                   .agg(F.max_by("component", F.struct("count", "component")).alias("main")))
        guests = large.join(largest, "cluster").where("component <> main and home > 0").select("cluster", "id")
        chunks = guests.groupBy("cluster").agg(F.ceil(F.count("*") / GUESTS).cast("int").alias("chunks"))
        left = members.where("blocks > 1").join(chunks, "cluster")
        hosts = left.withColumn("block", F.col("home")).withColumn(
            "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        visits = left.join(guests.select("id").distinct(), "id", "left_semi").withColumn(
            "chunk", F.pmod(F.xxhash64("id", F.lit(1)), F.col("chunks")).cast("int")).withColumn(
            "block", F.explode(F.array_except(everywhere, F.array("home"))))
        links = links.unionByName(stored(_confirm(hosts.unionByName(visits, allowMissingColumns=True), percent), "links"))

    classes = connected_components(links).withColumnRenamed("node", "first")
    component = F.coalesce("component", "first", "id")
    return same.join(classes, "first", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def near_duplicates_query(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
