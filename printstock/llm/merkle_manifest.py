"""A Merkle manifest of a dataset: one root hash, and a proof for every record.

Records are the leaves of one tree per language, in id order; the roots of these
trees are the leaves of a last one.  Every node carries the interval of leaf ranks
that it covers.  A node's ancestor on the next level is the one whose interval
contains its own, and its siblings are what remains of the ancestor's interval
without its own.  Intervals of a level have equal widths, so containment is a join
on ``rank / width``, in which no key has more than ``FANOUT`` rows on either side.

Only hashes are sorted and joined, never texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from printstock.llm.storage import stored

FANOUT = 8


def _hash(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def record_digest(*fields: Column | str) -> Column:
    """Hash of some fields, each as its length in bytes, a colon and its text; null fields are a hyphen."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return _hash(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def _ranked(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with their rank within ``tree`` from 0 and the ``size`` of the tree, however large a tree is.

    The sorted table is written with each row's place, so ranks stay the same if
    executors are lost; small counts per tree and file then turn places into ranks.
    """
    rows = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()), "sorted-leaves").withColumn("part", F.shiftright("place", 33))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    parts = parts.select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    return rows.join(parts, ["tree", "part"]).withColumn("low", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """The nodes above ``nodes``, each of which covers ``width`` ranks, with their ``children``."""
    children = F.array_sort(F.collect_list(F.struct("low", "high", "digest")))
    return (nodes.groupBy("tree", "size", F.floor(F.col("low") / (width * FANOUT)).alias("interval"))
            .agg(F.min("low").alias("low"), F.max("high").alias("high"), children.alias("children"))
            .withColumn("digest", _hash(F.array_join(F.col("children.digest"), ""))).drop("interval"))


def _attach(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
    """``nodes`` with their ``path``: the siblings of the node, then those of its ancestors."""
    own, above = (F.floor(F.col(c) / (width * FANOUT)) for c in ("low", "above_low"))
    parents = parents.select(F.col("tree").alias("above_tree"), F.col("low").alias("above_low"), F.col("children").alias("kin"), F.col("path").alias("above"))

    def beside(outside) -> Column:
        return F.array_join(F.transform(F.filter("kin", outside), lambda c: c["digest"]), "")

    siblings = F.struct(beside(lambda c: c["high"] <= F.col("low")).alias("left"), beside(lambda c: c["low"] >= F.col("high")).alias("right"))
    path = F.when(F.col("kin").isNull(), F.array().cast("array<struct<left:string,right:string>>")).otherwise(F.concat(F.array(siblings), "above"))
    return (nodes.join(parents, (F.col("tree") == F.col("above_tree")) & (own == above), "left")
            .withColumn("path", path).drop("above_tree", "above_low", "above", "kin"))


def _grow(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``leaves`` with their ``path`` to the root of their tree, the roots (tree, digest))."""
    leaves = leaves.withColumn("high", F.col("low") + 1)
    size = leaves.agg(F.max("size")).first()[0] or 0
    levels, width = [leaves], 1
    while width < size:
        below = levels[-1].where(F.col("size") > width)  # smaller trees have their root already
        levels.append(stored(_parents(below, width), "merkle-level"))
        width *= FANOUT
    roots = reduce(DataFrame.unionByName, (x.where("low = 0 and high = size").select("tree", "digest") for x in levels))
    nodes = levels[-1].withColumn("path", F.array().cast("array<struct<left:string,right:string>>"))
    for level in reversed(levels[:-1]):
        width //= FANOUT
        nodes = _attach(level, nodes, width)
    return nodes, roots


def manifest(leaves: DataFrame) -> DataFrame:
    """``leaves`` (doc_id, lang, leaf, more columns) with ``subroot``, ``root`` and ``path``.

    Leaves of a language ascend by ``doc_id`` (null first, equal ids by ``leaf``).
    While several nodes remain, every eight consecutive ones, at the end also fewer,
    become one: the hash of their hashes.  The trees of all languages (null first,
    then by bytes) are joined in the same way.  ``path`` lists from the leaf to the
    root the hashes left and right of it.  Given columns with the name of a result
    are replaced.  Repeated rows are leaves of their own.  No leaves give no rows.
    """
    kept = [F.col(c) for c in leaves.columns if c not in ("subroot", "root", "path")]
    # A text that isn't null, in the order that languages have
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("-"))
    rows = leaves.select(F.struct(*kept).alias("row"), tree.alias("tree"), F.col("doc_id").alias("order"), F.col("leaf").alias("digest"))
    rows, subroots = _grow(_ranked(stored(rows, "leaves"), "order", "digest"))
    top = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("order"), F.col("digest"))
    top, root = _grow(_ranked(stored(top, "leaves"), "order"))
    top = top.join(root.withColumnRenamed("digest", "root"), "tree").select(
        F.col("order").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("upper"))
    return rows.join(stored(top, "subroots"), "tree").select("row.*", "subroot", "root", F.concat("path", "upper").alias("path"))


def proof_digest(path: Column | str = "path") -> Column:
    """Hash of all hashes of a path, level by level, left to right."""
    return _hash(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""))


def folded_root(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that follows from ``leaf`` and the hashes beside its path; it differs if the record was changed."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, s: _hash(F.concat(s["left"], node, s["right"])))
