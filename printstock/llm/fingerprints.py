"""Document fingerprints by consistent weighted sampling, in DataFrame functions only.

A text is a set of weighted terms: its pairs of neighbouring words, each with the
weight 1 + ln(count).  Terms are dealt over the places of the signature by hash.
Each term draws two Gamma(2, 1) values and an offset from its own hash, which give
a level and a priority for its weight; in every place the term of the least
priority stays, written with its level.  Two texts agree in a place with the
probability of the generalised Jaccard similarity of their weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Places of a signature, a power of two.
PLACES = 128
#: Neighbours in id order are found in buckets of about so many documents; so many buckets at most.
BUCKET_ROWS, MAX_BUCKETS = 128, 4096


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also if ``body`` reads it in a loop."""
    return F.transform(F.array(value), body)[0]


def _uniform(bits: Column, shift: int) -> Column:
    """21 bits of a hash as a number above 0 and up to 1."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(0x1FFFFF) + 1) / F.lit(float(1 << 21))


def _draw(term: Column, count: Column) -> Column:
    """(place, priority, value) of a term; the value keeps 16 bits of the term and its level."""
    def of(bits: Column) -> Column:
        rate = -F.ln(_uniform(bits, 0) * _uniform(bits, 21))
        chance = -F.ln(_uniform(bits, 42) * _uniform(term, 8))
        return _let(F.array(rate, F.ln(chance), _uniform(term, 29)), lambda g: _let(
            F.floor(weight / g[0] + g[2]), lambda level: F.struct(
                term.bitwiseAND(PLACES - 1).cast("int").alias("place"),
                (g[1] - g[0] * (level - g[2] + 1)).alias("priority"),
                (F.shiftrightunsigned(term, 48) + level * 40503).bitwiseAND(0xFFFF).cast("int").alias("value"))))

    weight = F.when(count == 1, F.lit(0.0)).otherwise(F.ln(1 + F.ln(count.cast("double"))))
    return _let(F.xxhash64(term), of)


def signature(text: Column) -> Column:
    """The values that stay, as ``place * 65536 + value``, in order of their places; empty without words."""
    def runs(terms: Column) -> Column:
        """First position of every term in the sorted list, and the end."""
        return F.concat(F.filter(F.sequence(F.lit(0), F.size(terms) - 1), lambda i: (i == 0) | (F.get(terms, i) != F.get(terms, i - 1))),
                        F.array(F.size(terms)))

    def draws(terms: Column) -> Column:
        return _let(runs(terms), lambda cuts: F.transform(
            F.slice(cuts, 1, F.size(cuts) - 1), lambda at, k: _draw(F.get(terms, at), F.get(cuts, k + 1) - at)))

    def least(found: Column) -> Column:
        kept = F.filter(found, lambda x, i: (i == 0) | (F.get(found, i - 1)["place"] != x["place"]))
        return F.transform(kept, lambda x: x["place"] * 65536 + x["value"])

    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    terms = _let(words, lambda w: F.sort_array(F.transform(w, lambda x, i: F.xxhash64(x, F.coalesce(F.get(w, i + 1), F.lit(""))))))
    found = _let(terms, lambda t: F.when(F.size(t) > 0, F.sort_array(draws(t))))
    return F.coalesce(_let(found, least), F.array().cast("array<int>"))


def likeness(a: Column, b: Column) -> Column:
    """Share of agreeing places among those that either signature fills; 1 for two texts without words."""
    def places(x: Column) -> Column:
        return F.transform(x, lambda v: F.shiftright(v, 16))

    filled = F.size(F.array_union(places(a), places(b)))
    return F.when(filled == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / filled)


def written(signature_: Column) -> Column:
    """A signature as text: six hexadecimal digits per filled place."""
    return F.array_join(F.transform(signature_, lambda v: F.lower(F.lpad(F.hex(v), 6, "0"))), "")


def _with_next(docs: DataFrame) -> DataFrame:
    """Adds ``next`` (text and signature of the following row in id order; after the last one the first).

    Ranges of ids with about ``BUCKET_ROWS`` rows each are sorted on their own; the
    first row of every range also visits the range before it.
    """
    fractions = [k / MAX_BUCKETS for k in range(MAX_BUCKETS)]
    known = docs.agg(F.count("*").alias("n"), F.min("key").alias("first"),
                     F.percentile_approx("key", fractions, 10 * MAX_BUCKETS).alias("cuts")).first()
    buckets = max(1, min(MAX_BUCKETS, known.n // BUCKET_ROWS))
    cuts = sorted({known.first or 0, *(known.cuts or [])[::MAX_BUCKETS // buckets]})
    steps = [1 << k for k in reversed(range(len(cuts).bit_length()))]
    edges = F.lit(cuts).cast("array<long>")
    bucket = F.aggregate(F.lit(steps).cast("array<int>"), F.lit(0), lambda at, step: F.when(
        F.coalesce(F.get(edges, at + step) <= F.col("key"), F.lit(False)), at + step).otherwise(at))
    placed = docs.withColumn("range", bucket)
    opens = F.get(edges, F.col("range")) == F.col("key")
    own = F.struct(F.col("range").alias("bucket"), F.lit(False).alias("guest"))
    before = F.struct(F.pmod(F.col("range") - 1, F.lit(len(cuts))).alias("bucket"), F.lit(True).alias("guest"))
    placed = placed.select("*", F.inline(F.when(opens, F.array(own, before)).otherwise(F.array(own))))
    order = Window.partitionBy("bucket").orderBy("guest", "key", "text")
    return placed.withColumn("next", F.lead(F.struct("text", "signature")).over(order)).where(~F.col("guest"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, for every row of ``docs`` (doc_id, text).

    The edited copy has its last quarter replaced by the start of the next document
    in id order.  (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next); the last two are the likeness of the text's fingerprint
    to those of the edited copy and of the next document.  A null text counts as
    empty; texts without words have an empty fingerprint.  Rows without an id come
    first in the order.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.coalesce("doc_id", F.lit(-(2**63))))
    pairs = _with_next(texts.withColumn("signature", signature(F.col("text"))))
    n = F.char_length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = pairs.select("doc_id", n.cast("long").alias("n_chars"), "signature", F.col("next.signature").alias("next"), F.concat(
        F.substring("text", F.lit(1), n - quarter), F.substring("next.text", F.lit(1), quarter)).alias("edited"))
    edited = edited.withColumn("changed", signature(F.col("edited")))
    return edited.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        written(F.col("signature")).alias("fingerprint"), written(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("changed")).alias("near_edited"),
        likeness(F.col("signature"), F.col("next")).alias("near_next"))


def fingerprint_documents_query(spark, tables_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table."""
    return fingerprint_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
