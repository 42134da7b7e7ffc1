"""Byte-level BPE by merge replay, and decoding back to bytes.

The different pieces of a task's texts are encoded together. An inverted
index leads from the rank of a merge to every position where its pair of
tokens stands. The merges are applied in rank order, each at all of its
positions at once, and only the pairs next to a merged position are looked up
again. A rank file gives the same ids here as in libraries that read it.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mandi.llm.arrow_text import binary_column, ranges, slices, text_bytes, with_columns
from mandi.llm.pieces import Codebook

NONE = np.int64(1 << 40)


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """Which pairs of tokens merge, into which token, and in which order."""

    def __init__(self, ranks: dict[bytes, int]):
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append((left << 32 | right, rank))
        table = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        self.pairs, self.ranks = table[:, 0].copy(), table[:, 1].copy()
        # A token that takes part in a merge of a lower rank than its own: the
        # new pair then comes before the token's other positions in the word.
        parts = np.concatenate([self.pairs >> 32, self.pairs & 0xFFFFFFFF])
        self.early = set(parts[np.tile(self.ranks, 2) < parts].tolist())

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair merges, or NONE."""
        if not len(self.pairs):
            return np.full(len(left), NONE)
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], NONE)

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given pieces, one after another, and their number in each."""
        size = ends - starts
        token = self.byte[data[ranges(starts, size)]]
        n = len(token)
        piece = np.repeat(np.arange(len(size)), size)
        # One more position at the end stands for "no neighbour".
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        edge = np.cumsum(size)
        after[edge - 1], before[edge - size] = n, n
        rank = np.full(n + 1, NONE)
        here = np.flatnonzero(after[:n] < n)
        rank[here] = self.find(token[here], token[after[here]])
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        queue: list[int] = []

        def add(at: np.ndarray) -> None:
            at = at[rank[at] < NONE]
            at = at[np.argsort(rank[at], kind="stable")]
            cuts = np.flatnonzero(np.diff(rank[at])) + 1
            firsts = rank[at[np.concatenate([[0], cuts])]].tolist() if len(at) else []
            bounds = [0, *cuts.tolist(), len(at)]
            for r, i, j in zip(firsts, bounds, bounds[1:], strict=False):
                if r not in index:
                    heapq.heappush(queue, r)
                index[r].append(at[i:j])

        add(here)
        while queue:
            r = heapq.heappop(queue)
            found = index.pop(r)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            at = at[rank[at] == r]
            if not len(at):
                continue
            if r in self.early:
                first = np.unique(piece[at], return_index=True)[1]
                rest = np.delete(at, first)
                at = at[first]
                if len(rest):
                    heapq.heappush(queue, r)
                    index[r].append(rest)
            elif (chained := rank[before[at]] == r).any():
                # Overlapping pairs, as in "aaa": take every other one from the left.
                k = np.arange(len(at))
                at = at[(k - np.maximum.accumulate(np.where(chained, 0, k))) % 2 == 0]
            gone = after[at]
            token[at], after[at] = r, after[gone]
            before[after[at]] = at
            rank[gone] = NONE
            right = at[after[at] < n]
            rank[at] = NONE
            left = before[at]
            left = left[left < n]
            touched = np.concatenate([left, right])
            rank[touched] = self.find(token[touched], token[after[touched]])
            add(np.unique(touched))
            token[gone] = -1
        kept = token >= 0
        return token[kept].astype(np.uint32), np.bincount(piece[kept], minlength=len(size))


@lru_cache(maxsize=1)
def _merges(ranks: tuple[tuple[bytes, int], ...]) -> Merges:
    return Merges(dict(ranks))


@lru_cache(maxsize=1)
def _token_bytes(ranks: tuple[tuple[bytes, int], ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All token bytes in one array, with each id's start and length."""
    size = np.zeros(max((rank for _, rank in ranks), default=0) + 1, np.int64)
    for token, rank in ranks:
        size[rank] = len(token)
    flat = b"".join(token for token, _ in sorted(ranks, key=lambda x: x[1]))
    return np.frombuffer(flat, np.uint8), np.cumsum(size) - size, size


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the column ``text`` by ``ids`` and ``n_tokens``.

    ``ids`` is binary: the token ids as little-endian unsigned 32-bit numbers.
    Other columns stay, but for earlier ones called ``ids`` or ``n_tokens``.
    An empty or missing text has no ids; repeated rows are encoded each.
    Splits long batches, so memory follows the longest single text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(ranks.items()))
    kept = [f for f in docs.schema if f.name not in (text, ids, "n_tokens")]
    schema = T.StructType([*kept, T.StructField(ids, T.BinaryType()), T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(_merges(shared.value).encode)
        for batch in slices(batches, text):
            tokens, offsets = book.tokens(*text_bytes(batch.column(text)))
            yield with_columns(batch, (text,), **{ids: binary_column(tokens, offsets), "n_tokens": pa.array(np.diff(offsets))})

    return docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(text)).mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the column ``decoded``: the bytes that the ids of each row stand for.

    Missing ids decode to no bytes. An earlier column of that name is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(tuple(ranks.items()))
    kept = [f for f in encoded.schema if f.name != decoded]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, at, size = _token_bytes(shared.value)
        for whole in batches:
            for batch in (whole.slice(i, 256) for i in range(0, whole.num_rows, 256)):
                rows = [np.frombuffer(x or b"", "<u4") for x in batch.column(ids).to_pylist()]
                tokens = np.concatenate(rows)
                total = np.concatenate([[0], np.cumsum(size[tokens])])
                offsets = total[np.concatenate([[0], np.cumsum([len(x) for x in rows])])]
                yield with_columns(batch, **{decoded: binary_column(flat[ranges(at[tokens], size[tokens])], offsets)})

    return encoded.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(run, T.StructType([*kept, T.StructField(decoded, T.BinaryType())]))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary, decode
    the ids again and return per document the number of ids and the SHA-256 of
    the ids and of the decoded bytes, to compare tokenisations between runs."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
