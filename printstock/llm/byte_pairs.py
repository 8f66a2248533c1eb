"""Byte-pair encoding and decoding of whole texts with a given public vocabulary.

Texts are cut at spaces and line ends into chunks, and those into words.  The words
not met before in a batch are encoded together through a pair occurrence index: every mergeable pair maps to all of its
positions, pairs are applied in ascending rank, and each merge updates only the
lists of the pairs it touches.  Repeated chunks are then a look-up.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

#: Long texts are worked on in pieces of so many chunks, and so many different chunks and words are remembered.
PIECE_CHUNKS, LONG, REMEMBERED = 1 << 17, 1 << 20, 1_200_000

#: Marks between words and in place of the right half of a joined pair; no token has a negative id.
WALL, GONE = -2, -1


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the code points from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class PairEncoder:
    """Encodes texts with a vocabulary file whose words end in a suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        names = {i: s for s, i in self.ids.items()}
        #: What stands for a token id, as text; the last entries stand for WALL and GONE.
        self.written = [*map(str, range(max(names) + 1)), "\n", ""], [*map(names.get, range(max(names) + 1)), "\n", ""]
        suffix = model["end_of_word_suffix"] or ""
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        self.applied = np.array([(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in pairs], dtype=np.int64)
        made = {token: rank for rank, token in enumerate(self.applied[:, 2])}
        if any(max(made.get(a, -1), made.get(b, -1)) >= rank for rank, (a, b, _) in enumerate(self.applied)):
            raise ValueError(f"{path}: a pair is ranked before the tokens it joins")
        keys = self.applied[:, 0] << 32 | self.applied[:, 1]
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        letters = byte_letters()
        self.inner = np.array([self.ids[x] for x in letters], dtype=np.int64)
        self.final = np.array([self.ids[x + suffix] for x in letters], dtype=np.int64)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word_pattern = regex.compile(split["pattern"]["Regex"] + "|\n")
        self.normalizer = Tokenizer.from_file(path).normalizer
        self.splitter = Split(Regex(split["pattern"]["Regex"]), "removed", invert=True)
        self.known: tuple[dict[str, str], dict[str, str]] = {}, {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of every pair, -1 where the vocabulary doesn't join it."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], -1)

    def merge(self, words: list[str]) -> np.ndarray:
        """The token ids of every word, with WALL after each; words aren't empty and have no line ends."""
        data = np.frombuffer("".join([w + "\n" for w in words]).encode("utf-8", "replace"), np.uint8)
        ends = np.flatnonzero(data == ord("\n"))
        symbols = self.inner[data]
        symbols[ends - 1] = self.final[data[ends - 1]]
        symbols[ends] = WALL
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(ranks: np.ndarray, at: np.ndarray) -> None:
            """Adds positions to the lists of their pairs."""
            found = ranks >= 0
            ranks, at = ranks[found], at[found]
            order = np.argsort(ranks, kind="stable")
            ranks, at = ranks[order], at[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for low, high in zip(cuts, cuts[1:]):
                if low < high:
                    rank = int(ranks[low])
                    if rank not in places:
                        places[rank] = []
                        heapq.heappush(active, rank)
                    places[rank].append(at[low:high])

        note(self.rank(symbols[:-1], symbols[1:]), np.arange(len(symbols) - 1))
        while active:
            rank = heapq.heappop(active)
            left, right, joined = self.applied[rank]
            at = np.concatenate(places.pop(rank))
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right:  # in a run of one symbol, pairs overlap: take every other one from the left
                taken: set[int] = set()
                at = np.array([p for p in np.sort(at).tolist() if before[p] not in taken and not taken.add(p)], np.int64)
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = joined, GONE
            after[at] = follower = after[gone]
            before[follower] = at
            leader = before[at]
            apart = symbols[leader] != joined  # else the pair is noted at the leader, which was joined as well
            note(np.concatenate([self.rank(joined, symbols[follower]), self.rank(symbols[leader[apart]], joined)]),
                 np.concatenate([at, leader[apart]]))
        return symbols[symbols != GONE]

    def rare_words(self, chunk: str) -> list[str]:
        """The words of a chunk with characters that Python doesn't know yet.

        Whether they are letters, and their lower case, depends on the Unicode version; that of the file format's library counts.
        """
        return [word for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(chunk))]

    def learn(self, chunks: set[str]) -> None:
        """Encodes the chunks not met before; their new words go through one index together.

        Added tokens stand as they are; all else is normalised and in lower case.
        """
        if len(self.known[0]) + len(chunks) > REMEMBERED:
            self.known = {}, {}
        new = [c for c in chunks if c not in self.known[0]]
        if not new:
            return
        special = []
        if self.added_pattern and self.added_pattern.search("\n".join(new)):
            special = [c for c in new if self.added_pattern.search(c)]
        parts = {c: [p for p in self.added_pattern.split(c) if p] for c in special}
        new += [p for c in special for p in parts[c]]
        recent = {c for c in {*"".join(new)} if unicodedata.category(c) == "Cn"}
        rare = [c for c in new if not recent.isdisjoint(c)] if recent else []
        new = rare + [c for c in new if recent.isdisjoint(c)] if recent else new
        plain = unicodedata.normalize("NFC", "\n".join(new[len(rare):])).replace("Σ", "σ").lower()
        flat = [w for c in rare for w in [*self.rare_words(c), "\n"]] + self.word_pattern.findall(plain)
        words = list({*flat} - {"\n"})
        tokens = self.merge(words).tolist() if words else []
        for known, written, added in zip(self.known, self.written, (lambda t: str(self.added[t]), str)):
            texts = dict(zip(words, map(str.strip, " ".join(map(written.__getitem__, tokens)).split("\n"))))
            texts["\n"] = "\n"
            known.update(zip(new, map(str.strip, " ".join(map(texts.__getitem__, flat)).split("\n"))))
            known.update({t: added(t) for t in self.added})
            known.update({c: " ".join(filter(None, [known[p] for p in parts[c]])) for c in special})


@lru_cache(maxsize=2)
def encoder(path: str) -> PairEncoder:
    """The encoder of a vocabulary file, once per Python worker."""
    return PairEncoder(path)


def chunks(text: str) -> list[str]:
    """Parts of a text that no token spans."""
    return text.replace("\n", " ").split(" ")


def _digests(model: PairEncoder, texts: list[str]) -> Iterator[tuple[int, str, str]]:
    for text in texts:
        count, digests = 0, (hashlib.sha256(), hashlib.sha256())
        cut = chunks(text)
        for low in range(0, len(cut), PIECE_CHUNKS):
            part = cut[low:low + PIECE_CHUNKS]
            for _ in range(2):
                try:
                    written = [" ".join(filter(None, map(known.__getitem__, part))) for known in model.known]
                    break
                except KeyError:
                    model.learn({*part})
            if written[0]:
                for digest, new in zip(digests, written):
                    digest.update(((" " if count else "") + new).encode())
                count += written[0].count(" ") + 1
        yield count, digests[0].hexdigest(), digests[1].hexdigest()


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row of ``docs`` (doc_id, text).

    ``vocabulary`` is the path of a byte-pair vocabulary in the ``tokenizers`` file
    format, readable by every worker.  The digests are those of the token ids joined
    by spaces and of the decoded text.  A null text counts as empty: no tokens.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(vocabulary)
        for batch in batches:
            rows: list[tuple[int, str, str]] = []
            texts = batch.column(1)
            new: set[str] = set()
            for low in range(0, batch.num_rows, 64):
                for text in texts.slice(low, 64).to_pylist():
                    if text and len(text) < LONG:
                        new.update(chunks(text))
                if len(new) > REMEMBERED // 2:
                    break
            model.learn(new)
            for low in range(0, batch.num_rows, 64):
                rows += _digests(model, [t or "" for t in texts.slice(low, 64).to_pylist()])
            counts, ids, plain = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(plain, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents_query(spark, tables_dir: str) -> DataFrame:
    """Token digests of the whole ``documents`` table, with the vocabulary in ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary)
