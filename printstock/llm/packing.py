"""Packs documents into training sequences of several permitted lengths, best fit first.

Documents are dealt over groups of bounded size by hash; every group is packed by
one task, the longest pieces first.  A piece goes to the open sequence that it
leaves the least room in; if none has room, a new one opens.  At the end every
sequence shrinks to the smallest length that holds it.  A group is packed once for
each length that new sequences could open with, and the cheapest packing is kept.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from printstock.llm.storage import stored

#: Permitted lengths of a sequence, in tokens.
LENGTHS = (512, 1024, 2048, 4096, 8192)
#: A sequence costs its length and so many tokens more, for the work that each sequence causes.
FIXED_COST = 32
#: Documents of a group, about.
GROUP = 4096

#: Runs of white space from this length on are encoded apart: searching the pattern in them takes too much stack.
LONG_BLANK = 50_000

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


_LONG_BLANKS = regex.compile(r"\p{White_Space}{%d,}" % LONG_BLANK)


def token_count(encoding: tiktoken.Encoding, text: str) -> int:
    """Tokens of a whole text.

    By the pattern, a run of white space is one piece, without its last character if
    more text follows.  So a long run can be encoded on its own, with the same result.
    """
    if len(text) < LONG_BLANK:
        return len(encoding.encode_ordinary(text))
    total, at = 0, 0
    for run in _LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        total += len(encoding.encode_ordinary(text[at:run.start()])) + len(encoding._encode_single_piece(text[run.start():end]))
        at = end
    return total + len(encoding.encode_ordinary(text[at:]))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens) for every row of ``docs`` (doc_id, text); null and empty texts have none.

    ``vocabulary`` is the path of a file of byte-pair ranks that every worker can read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(vocabulary)
        for batch in batches:
            sizes = [token_count(encoding, text) if text else 0
                     for low in range(0, batch.num_rows, 256) for text in batch.column(1).slice(low, 256).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], names=["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_tokens long")


def _fill(falling: list[int], lengths: tuple[int, ...], opening: int) -> tuple[list[int], list[int]]:
    """(sequence of each piece, tokens of each sequence); new sequences have room for ``opening`` tokens, or more for longer pieces."""
    room: list[tuple[int, int]] = []
    used: list[int] = []
    found = []
    for size in falling:
        fit = bisect_left(room, (size, -1))
        if fit < len(room):
            free, sequence = room.pop(fit)
        else:
            free, sequence = next(x for x in lengths if x >= max(size, opening)), len(used)
            used.append(0)
        used[sequence] += size
        found.append(sequence)
        if free > size:
            insort(room, (free - size, sequence))
    return found, used


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray]:
    """(sequence of each piece, length of each sequence) for pieces no longer than the longest length."""
    order = np.argsort(-sizes, kind="stable")
    falling = sizes[order].tolist()
    permitted, least, best = np.array(lengths), None, None
    for opening in reversed(lengths):
        found, used = _fill(falling, lengths, opening)
        chosen = permitted[np.searchsorted(permitted, np.array(used, dtype=np.int64))]
        cost = int(chosen.sum()) + FIXED_COST * len(chosen)
        if least is None or cost < least:
            least, best = cost, (found, chosen)
    sequence = np.zeros(len(sizes), dtype=np.int64)
    sequence[order] = best[0]
    return sequence, best[1]


def pack_documents(sizes: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """One row per sequence for ``sizes`` (doc_id, n_tokens): (sequence_id, length, n_tokens, pieces).

    ``pieces`` lists (doc_id, start, end) in tokens of the document.  Documents longer
    than the longest permitted length are cut into pieces of that length and a rest.
    Every token is packed exactly once.  Documents without tokens take no room and are
    in no sequence; so are rows with a null count.  Rows without an id are packed like
    any other.
    """
    lengths = tuple(sorted(lengths))
    longest = lengths[-1]
    sizes = sizes.select(F.col("doc_id").cast("long"), F.col("n_tokens").cast("long")).where("n_tokens > 0")
    pieces = sizes.select("doc_id", F.explode(F.sequence(F.lit(0), F.floor((F.col("n_tokens") - 1) / longest).cast("int"))).alias("k"), "n_tokens").select(
        "doc_id", (F.col("k") * longest).cast("long").alias("start"), F.least("n_tokens", (F.col("k") + 1) * longest).cast("long").alias("end"))
    # Written with a number for every piece, so that rows without an id are dealt out like all others.
    pieces = stored(pieces.withColumn("place", F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-pieces.count() // GROUP))

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("end", "ascending")])
        sizes_ = table["end"].to_numpy() - table["start"].to_numpy()
        found, chosen = pack(sizes_, lengths)
        order = np.argsort(found, kind="stable")
        parts = pa.StructArray.from_arrays([table[c].combine_chunks().take(pa.array(order)) for c in ("doc_id", "start", "end")], names=["doc_id", "start", "end"])
        cuts = np.append(0, np.cumsum(np.bincount(found, minlength=len(chosen))))
        ids = table["pack"][0].as_py() * (2 * GROUP << 16) + np.arange(len(chosen))
        return pa.table({"sequence_id": pa.array(ids, pa.int64()), "length": pa.array(chosen, pa.int64()),
                         "n_tokens": pa.array(np.bincount(found, sizes_, len(chosen)).astype(np.int64)),
                         "pieces": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), parts)})

    return (pieces.withColumn("pack", F.pmod(F.xxhash64("place"), F.lit(groups))).drop("place").groupBy("pack")
            .applyInArrow(fill, "sequence_id long, length long, n_tokens long, pieces array<struct<doc_id:long,start:long,end:long>>"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) packed by their tokens under the vocabulary in ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(stored(count_tokens(docs, vocabulary), "token-counts"))


def pack_texts_query(spark, tables_dir: str) -> DataFrame:
    """Training sequences of the whole ``documents`` table."""
    return pack_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
