"""Token-id files compressed by a Re-Pair grammar.

Layout: a Parquet dataset with one row per block of consecutive documents.

    part, block   order of the blocks, which is the order of the documents
    part_start    ids of the part in front of the block
    ids           number of ids in the block
    keys          the documents' keys
    ends          end of each document within the block's ids (unsigned 64-bit)
    base          the first nonterminal symbol
    rules         pairs of symbols, one for each nonterminal (unsigned 32-bit)
    lengths       how many ids each nonterminal expands to (unsigned 32-bit)
    symbols       the compressed sequence (unsigned 32-bit)

The lengths tell where an id lies in the compressed sequence, so a range of
ids is decoded without expanding what lies before it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mandi.llm.arrow_text import binary_column, ranges, slices, text_bytes
from mandi.llm.pieces import Codebook
from mandi.session import run_folder

MIN_PAIRS = 32
_BUCKETS = 1 << 17
_JOINED = 256

SHARDS = "part int, block int, part_start long, ids long, keys array<long>, ends binary, base long, rules binary, lengths binary, symbols binary"


def compress(ids: np.ndarray, min_pairs: int = MIN_PAIRS) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent neighbouring pairs by new symbols until none is left
    that occurs ``min_pairs`` times.

    Every pass replaces the pairs at least an eighth as frequent as the most
    frequent one. Returns the first new symbol, the rules (two columns), the
    expanded length of each rule and the remaining sequence.
    """
    seq = ids.astype(np.uint64)
    base = int(ids.max()) + 1 if len(ids) else 0
    rules, size = [np.zeros((0, 2), np.uint64)], np.ones(base, np.int64)
    least = None
    while len(seq) > 1:
        pairs = seq[:-1] << np.uint64(32) | seq[1:]
        bucket = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(47)).astype(np.int64)
        often = np.bincount(bucket, minlength=_BUCKETS)
        top = int(often.max())
        if top < min_pairs:
            break
        # Lower the bound each time; buckets hold all pairs that may reach it.
        least = max(min_pairs, min(top, least or top) // 8)
        at = np.flatnonzero((often >= least)[bucket])
        found, which, count = np.unique(pairs[at], return_inverse=True, return_counts=True)
        chosen = count >= least
        if not chosen.any():
            if least == min_pairs:
                break
            continue
        symbol = len(size) + np.cumsum(chosen) - 1
        here = chosen[which]
        at, new = at[here], symbol[which[here]]
        # Of overlapping pairs, keep every other one from the left.
        k = np.arange(len(at))
        joined = np.concatenate([[False], np.diff(at) == 1])
        keep = (k - np.maximum.accumulate(np.where(joined, 0, k))) % 2 == 0
        at, new = at[keep], new[keep]
        seq[at] = new.astype(np.uint64)
        left = np.ones(len(seq), bool)
        left[at + 1] = False
        seq = seq[left]
        pair = found[chosen]
        rule = np.stack([pair >> np.uint64(32), pair & np.uint64(0xFFFFFFFF)], 1)
        rules.append(rule)
        size = np.concatenate([size, size[rule.astype(np.int64)].sum(1)])
    return base, np.concatenate(rules).astype(np.uint32), size[base:].astype(np.uint32), seq.astype(np.uint32)


def expand(base: int, rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop``, expanding only symbols that reach into them."""
    def sizes(x: np.ndarray) -> np.ndarray:
        size = np.ones(len(x), np.int64)
        more = x >= base
        size[more] = lengths[x[more] - base]
        return size

    ends = np.cumsum(sizes(symbols))
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    seq = symbols[first:last]
    skipped = int(ends[first - 1]) if first else 0
    while (more := seq >= base).any():
        at = np.flatnonzero(more)
        wide = np.repeat(seq, 1 + more)
        pair = rules[seq[at] - base]
        at = at + np.arange(len(at))
        wide[at], wide[at + 1] = pair[:, 0], pair[:, 1]
        seq = wide
    return seq[start - skipped : stop - skipped]


def library_encoder(tokenizer_json: str) -> Callable:
    """Encode pieces with the tokenizers library, special tokens as plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    # Byte-level vocabularies write a space as this letter.
    spaced = np.array([(tokenizer.id_to_token(i) or "").startswith("\u0120") for i in range(tokenizer.get_vocab_size())])

    def one_by_one(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[list, list]:
        raw = data.tobytes()
        spans = zip(starts.tolist(), ends.tolist(), strict=True)
        found = [x.ids for x in tokenizer.encode_batch_fast([raw[a:b].decode() for a, b in spans], add_special_tokens=False)]
        return found, list(map(len, found))

    def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[list, np.ndarray]:
        """Encode pieces that begin with a space as running text, which splits into them again."""
        size = ends - starts
        raw, edges = data[ranges(starts, size)].tobytes(), [0, *np.cumsum(size)[_JOINED - 1 :: _JOINED].tolist(), int(size.sum())]
        texts = [raw[a:b].decode() for a, b in zip(edges, edges[1:], strict=False) if b > a]
        ids = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        # Only the first token of such a piece begins with the space.
        first = np.flatnonzero(spaced[np.fromiter((t for own in ids for t in own), np.int64)])
        return ids, np.diff(first, append=sum(map(len, ids)))

    def encode(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        second = data[np.minimum(starts + 1, len(data) - 1)]
        # The lead bytes of white space in other scripts are left out.
        word = (data[starts] == 32) & (ends - starts > 1) & (((second > 32) & (second < 127)) | ((second > 0xC2) & (second < 0xE0)))
        order = np.concatenate([np.flatnonzero(word), np.flatnonzero(~word)])
        parts = [joined(data, starts[word], ends[word]), one_by_one(data, starts[~word], ends[~word])]
        ids = np.array([t for found, _ in parts for own in found for t in own], np.uint32)
        counts = np.concatenate([parts[0][1], np.array(parts[1][1], np.int64)])
        size = np.zeros(len(starts), np.int64)
        size[order] = counts
        at = np.zeros(len(starts), np.int64)
        at[order] = np.cumsum(counts) - counts
        return ids[ranges(at, size)], size

    return encode


@lru_cache(maxsize=1)
def _codebook(tokenizer_json: str) -> Codebook:
    """The pieces encoded so far; a worker keeps them from one task to the next."""
    return Codebook(library_encoder(tokenizer_json))


def write_shards(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 0, key: str = "doc_id", text: str = "text") -> None:
    """Encode all texts with a byte-level BPE tokenizer and write compressed shards.

    Documents are stored in ascending order of ``key``, missing keys first and
    equal keys by text; each ends with ``end_id``, so a missing or empty text
    is stored as that one id. The tokenizer must use the byte-level split
    pattern (see ``pieces``): each different piece is then encoded only once
    per task. A range partition by key keeps any number of rows per source
    apart; texts are cut into blocks, so no task holds more than a block.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, part, before = _codebook(shared.value), TaskContext.get().partitionId(), 0
        for block, batch in enumerate(slices(batches)):
            tokens, offsets = book.tokens(*text_bytes(batch.column("text")))
            ends = offsets[1:] + np.arange(1, len(offsets))
            ids = np.full(int(ends[-1]), end_id, np.uint32)
            inside = np.ones(len(ids), bool)
            inside[ends - 1] = False
            ids[inside] = tokens
            base, rules, lengths, symbols = compress(ids)
            row = [part, block, before, len(ids), batch.column("key").to_pylist(), ends.astype("<u8").tobytes(), base,
                   rules.astype("<u4").tobytes(), lengths.astype("<u4").tobytes(), symbols.astype("<u4").tobytes()]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.int64(), *[pa.binary()] * 3]
            yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds, strict=True)], names=[x.split()[0] for x in SHARDS.split(", ")])
            before += len(ids)

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(run, SHARDS).write.parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read shards back: ``key``, ``start`` (ids in front of the document),
    ``n_tokens`` and ``ids`` (binary, little-endian unsigned 32-bit numbers),
    the end id included."""
    shards = spark.read.schema(SHARDS).parquet(path)
    # One small row per written part tells where the part begins.
    parts = shards.groupBy("part").agg(F.sum("ids").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules, lengths, symbols = (np.frombuffer(row[c], "<u4") for c in ("rules", "lengths", "symbols"))
                ids = expand(row["base"], rules.reshape(-1, 2), lengths, symbols)
                offsets = np.concatenate([[0], np.frombuffer(row["ends"], "<u8").astype(np.int64)])
                start = row["first"] + row["part_start"] + offsets[:-1]
                columns = [pa.array(row["keys"], pa.int64()), pa.array(start), pa.array(np.diff(offsets)), binary_column(ids, offsets)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "start", "n_tokens", "ids"])

    return shards.join(starts, "part").mapInArrow(run, "key long, start long, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as compressed token ids, read them back and return
    where each document lies in the sequence, its number of ids and their
    CRC-32, to check stored training data against another run."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = run_folder(spark, "token-shards")
    write_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_json, path)
    return read_shards(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
