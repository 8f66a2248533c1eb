"""Fixity audit of web archives by Merkle trees.

Every record of an archive file is hashed; ranges of offsets combine the hashes of
their records in order, and wider ranges those of the narrower ones, up to one root
per file.  Two replicas are compared from the roots down: only ranges that differ
are looked into, until the damaged records are found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from printstock.llm.storage import stored

#: Bytes of a lowest range, and narrower ranges in each wider one.
RANGE_BYTES, FANOUT = 1 << 20, 16
#: Records per archive file.
FILE_RECORDS = 1000


def archive_records(pages: DataFrame) -> DataFrame:
    """WARC resource records (archive, offset, record) of ``pages`` (page_id, url, html), in id order.

    Pages with ids in the same thousand share a file.  Null addresses and pages are empty.
    """
    body = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(F.col("url").cast("string"), F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    records = pages.select(F.coalesce(F.col("page_id").cast("long"), F.lit(-1)).alias("page_id"),
                           F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary")).alias("record"))
    records = records.withColumn("archive", F.format_string("pages-%08d.warc", F.floor(F.col("page_id") / FILE_RECORDS)))
    before = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return records.select("archive", F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0)).alias("offset"), "record")


def record_hashes(records: DataFrame) -> DataFrame:
    """(archive, offset, length, digest): one leaf per record."""
    return records.select(F.col("archive").cast("string"), F.col("offset").cast("long"),
                          F.coalesce(F.octet_length("record"), F.lit(0)).cast("long").alias("length"),
                          F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256).alias("digest"))


def _combined(nodes: DataFrame, place: str) -> DataFrame:
    """One node per (archive, range): the hash of the hashes below it, in order."""
    below = F.array_sort(F.collect_list(F.struct(place, "digest")))
    text = F.array_join(F.transform(below, lambda x: F.concat(x[place].cast("string"), F.lit(":"), x["digest"])), ",")
    return nodes.groupBy("archive", "range").agg(F.sha2(text.cast("binary"), 256).alias("digest"))


def merkle_levels(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes (archive, range, digest) from the lowest ranges up to the roots."""
    tree = [stored(_combined(leaves.withColumn("range", F.floor(F.col("offset") / RANGE_BYTES)), "offset"), "merkle")]
    for _ in range(levels):
        wider = tree[-1].withColumn("part", F.col("range")).withColumn("range", F.floor(F.col("range") / FANOUT))
        tree.append(stored(_combined(wider, "part"), "merkle"))
    return tree


def _differing(ours: DataFrame, theirs: DataFrame, keys: list[str]) -> DataFrame:
    theirs = theirs.withColumnsRenamed({c: f"replica_{c}" for c in theirs.columns if c not in keys})
    return ours.join(theirs, keys, "full").where(~F.col("digest").eqNullSafe(F.col("replica_digest")))


def audit_replica(records: DataFrame, replica: DataFrame) -> DataFrame:
    """The records in which ``replica`` differs from ``records`` (each archive, offset, record).

    (archive, offset, length, finding, digest, replica_digest); ``finding`` is
    ``changed``, ``missing`` (not in the replica at this offset) or ``added``.  Repeated
    rows count once.  Null records are empty ones; rows without archive or offset
    can't be placed and are left out.  Equal replicas give no rows.
    """
    leaves = [stored(record_hashes(r).where("archive is not null and offset is not null").distinct(), "leaves") for r in (records, replica)]
    last = max(x.agg(F.max("offset")).first()[0] or 0 for x in leaves) // RANGE_BYTES
    levels = 0
    while last:
        last, levels = last // FANOUT, levels + 1
    ours, theirs = (merkle_levels(x, levels) for x in leaves)
    suspects = _differing(ours[-1], theirs[-1], ["archive", "range"]).select("archive", "range")
    for level in reversed(range(levels)):
        parents = suspects.withColumnRenamed("range", "parent")
        below = [tree[level].withColumn("parent", F.floor(F.col("range") / FANOUT)).join(parents, ["archive", "parent"], "left_semi").drop("parent")
                 for tree in (ours, theirs)]
        suspects = _differing(*below, ["archive", "range"]).select("archive", "range")
    suspects = stored(suspects, "suspects")
    below = [x.withColumn("range", F.floor(F.col("offset") / RANGE_BYTES)).join(suspects, ["archive", "range"], "left_semi").drop("range") for x in leaves]
    finding = F.when(F.col("replica_digest").isNull(), "missing").when(F.col("digest").isNull(), "added").otherwise("changed")
    return _differing(*below, ["archive", "offset"]).select(
        "archive", "offset", F.coalesce("length", "replica_length").alias("length"), finding.alias("finding"), "digest", "replica_digest")
