"""Score texts by context-tree weighting over bytes.

A byte is coded as eight binary decisions, each estimated by Krichevsky and
Trofimov's rule from the bytes that followed the same context in the training
texts. A context is the last 0, 1, ... ``DEPTH`` bytes. A node of the tree
weighs its own estimate against its longer contexts by how well each explains
the training texts, as context-tree weighting does, and scoring mixes all
depths by these weights. A context that training never saw leaves the choice
to the next shorter one. The score is a probability of whole texts: it covers
every byte and an end mark.

Shards of the tree hold all contexts with the same last two bytes. The two
depths above them are a table of at most 65,536 entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mandi.llm.arrow_text import span_hash, text_bytes, word_spans
from mandi.llm.corpus_keys import answers, asked_by_batch, asked_by_block, count_blocks, in_blocks, look_up_many, merged, tally, with_answers

DEPTH = 5
END = 0xFF  # occurs in no UTF-8 text
GRAMS, WORDS = 0, 1
# A bijection of 16-bit numbers spreads contexts over the shards.
_SPREAD, _BACK = 40503, pow(40503, -1, 1 << 16)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series at x + 8."""
    shift = np.zeros_like(x)
    for i in range(8):
        shift += np.log(x + i)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _firsts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


@dataclass
class Level:
    """All contexts of one length: estimates of their next bytes."""

    context: np.ndarray  # sorted
    seen: np.ndarray
    block: np.ndarray  # logarithm of the estimate for all that followed the context
    at: np.ndarray  # of each key, its context
    chance: np.ndarray  # of each key, the estimate of its byte


@dataclass
class Mixture:
    chance: np.ndarray  # of each key, the mixed estimate of its byte
    seen: np.ndarray  # of each key, whether training saw the shortest context
    context: np.ndarray  # the shortest contexts
    logs: np.ndarray  # their weighted logarithms


def estimate(keys: np.ndarray, counts: np.ndarray) -> Level:
    """Binary-decomposed estimates. ``keys``: sorted, context << 8 | byte."""
    logs, chance, below = 0.0, np.ones(len(keys)), None
    for bit in range(9):
        group = keys >> np.uint64(bit)
        first = _firsts(group)
        at = np.repeat(np.arange(len(first)), np.diff(first, append=len(keys)))
        count = np.add.reduceat(counts, first).astype(float)
        if bit:
            logs = logs - _log_gamma(count + 1)
            chance *= (below + 0.5) / (count[at] + 1)
        if bit < 8:
            logs = logs + _log_gamma(count + 0.5) - 0.5 * np.log(np.pi)
            up = _firsts(group[first] >> np.uint64(1))
            logs = np.add.reduceat(logs, up)
        below = count[at]
    return Level(group[first], count > 0, logs, at, chance)


def weigh(keys: np.ndarray, counts: np.ndarray, depth: int, top: int) -> Mixture:
    """Mix the estimates of all depths from ``depth`` up to ``top``.

    ``keys``: sorted, context bytes from the last to the ``depth``-th last, then
    the next byte.
    """
    levels, weights = [], []
    own, own_counts, maps = keys, counts, [np.arange(len(keys))]
    logs = None
    for d in range(depth, top - 1, -1):
        level = estimate(own, own_counts)
        if logs is None:
            both, stop = level.block, np.ones(len(level.block))
        else:
            both = np.logaddexp(level.block, logs) - np.log(2)
            stop = np.exp(level.block - np.log(2) - both)
        levels.append(level)
        weights.append(stop)
        if d > top:
            parent = level.context >> np.uint64(8)
            logs = np.add.reduceat(both, _firsts(parent))
            shorter = (own >> np.uint64(16) << np.uint64(8)) | (own & np.uint64(255))
            own, at = np.unique(shorter, return_inverse=True)
            own_counts = np.bincount(at, own_counts, len(own))
            maps.append(at[maps[-1]])
    mixed = deeper = None
    for level, stop, at in zip(levels, weights, maps, strict=True):
        context = level.at[at]
        chance = level.chance[at]
        if mixed is not None:
            chance = np.where(deeper, stop[context] * chance + (1 - stop[context]) * mixed, chance)
        mixed, deeper = chance, level.seen[context]
    return Mixture(mixed, deeper, levels[-1].context, both)


def gram_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for every byte of the texts and their end marks, and each text's part.

    From the highest bit: the last two bytes (spread), the three before them,
    the byte itself.
    """
    size = np.diff(offsets)
    at = offsets[:-1] + np.arange(1, len(size) + 1) * DEPTH + np.arange(len(size))
    wide = np.full(len(data) + (DEPTH + 1) * len(size), END, np.uint8)
    shift = np.repeat(at - offsets[:-1], size)
    wide[np.arange(len(data)) + shift] = data
    here = np.ones(len(wide), bool)
    here[(at[:, None] - np.arange(1, DEPTH + 1)).ravel()] = False
    here = np.flatnonzero(here)
    two = wide[here - 1].astype(np.uint64) << np.uint64(8) | wide[here - 2]
    keys = two * np.uint64(_SPREAD) & np.uint64(0xFFFF)
    for back in (3, 4, 5, 0):
        keys = keys << np.uint64(8) | wide[here - back]
    return keys << np.uint64(16), np.append(offsets[:-1] + np.arange(len(size)), len(here))


def word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for every lower-case word, and each text's part."""
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, ends, parts = word_spans(lower, offsets)
    return span_hash(lower, starts, ends) & ~np.uint64(1), parts


def _ask(texts: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(texts.column("text"))
    learn = texts.column("learn").to_numpy(zero_copy_only=False)
    for kind, find in ((GRAMS, gram_keys), (WORDS, word_keys)):
        keys, parts = find(data, offsets)
        yield (kind, *tally(keys, np.repeat(learn, np.diff(parts))))


def _last_and_next(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte before each key's byte, and that byte."""
    last = ((keys >> np.uint64(48)) * np.uint64(_BACK) & np.uint64(0xFFFF)) >> np.uint64(8)
    return last.astype(np.int64), (keys >> np.uint64(16) & np.uint64(255)).astype(np.int64)


@dataclass
class Top:
    """The depths 0 and 1 of the tree, and the totals of the word model."""

    alone: np.ndarray  # [last byte, byte]: its chance if no longer context is known
    share: np.ndarray  # [last byte, byte]: what these depths add otherwise
    rest: np.ndarray  # [last byte]: the weight of the longer contexts
    tokens: int
    words: int
    ends: int


def join_top(counts: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weigh depths 0 and 1 against ``below``, the weighted logarithms of all
    contexts of two bytes, summed by their last byte."""
    root = estimate(np.arange(256, dtype=np.uint64), counts.sum(0))
    one = estimate(np.arange(1 << 16, dtype=np.uint64), counts.ravel())
    both = np.logaddexp(one.block, below) - np.log(2)
    stop = np.exp(one.block - np.log(2) - both)[:, None]
    first = np.exp(root.block[0] - np.logaddexp(root.block[0], both.sum()))
    own, general, seen = one.chance.reshape(256, 256), root.chance[None, :], one.seen[:, None]
    alone = np.where(seen, first * general + (1 - first) * own, general)
    return alone, first * general + (1 - first) * stop * own, (1 - first) * (1 - stop[:, 0])


def learn_top(texts: DataFrame, shards: int) -> Top:
    """Count all training texts once for what every shard has to know."""
    def run(table: pa.Table) -> pa.Table:
        kind, keys, counts, _ = merged(table)
        if kind == WORDS:
            rows = [(-1, -1, float(counts.sum()), float((counts > 0).sum()))]
        else:
            tree = weigh(keys >> np.uint64(16), counts, DEPTH, 2)
            last, byte = _last_and_next(keys)
            seen = np.bincount(last * 256 + byte, counts, 1 << 16)
            below = np.bincount(_last_and_next(tree.context << np.uint64(48))[0], tree.logs, 256)
            rows = [(i >> 8, i & 255, seen[i], 0.0) for i in np.flatnonzero(seen).tolist()]
            rows += [(i, -1, 0.0, below[i]) for i in np.flatnonzero(below).tolist()]
        columns = list(zip(*rows, strict=True)) or [()] * 4
        kinds = (pa.int32(), pa.int32(), pa.float64(), pa.float64())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["last", "byte", "n", "logs"])

    found = asked_by_batch(texts, _ask, shards).groupBy("kind", "shard").applyInArrow(run, "last int, byte int, n double, logs double")
    # At most 256 * 257 + 1 rows.
    rows = found.groupBy("last", "byte").agg(F.sum("n"), F.sum("logs")).collect()
    counts, below, tokens, words = np.zeros((256, 256)), np.zeros(256), 0, 0
    for last, byte, n, logs in rows:
        if last < 0:
            tokens, words = int(n), int(logs)
        elif byte < 0:
            below[last] = logs
        else:
            counts[last, byte] = n
    ends = int(counts[:, END].sum())
    return Top(*join_top(counts, below), tokens + ends, words + (ends > 0), ends)


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of every whole text under a model of some of them.

    Learns from the rows where ``learn`` is true. Returns ``key``, ``learned``,
    ``n_bytes``, ``score``, and to compare with, a model of single words:
    ``n_tokens`` (lower-case words and an end mark), ``n_known`` (of them, seen
    in training), ``train_tokens`` and ``base_score``. A missing text counts as
    empty and still has its end mark; repeated rows and missing keys stay.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    shards = count_blocks(texts)
    shared = docs.sparkSession.sparkContext.broadcast(learn_top(texts, shards))

    def solve(kind: int, keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if kind == WORDS:
            return keys[counts > 0], counts[counts > 0].astype(np.uint32)
        tree = weigh(keys >> np.uint64(16), counts, DEPTH, 2)
        return keys[tree.seen], tree.chance[tree.seen].astype(np.float32)

    def use(part: pa.RecordBatch, found: dict) -> pa.RecordBatch:
        top = shared.value
        data, offsets = text_bytes(part.column("text"))
        keys, spans = gram_keys(data, offsets)
        deep = look_up_many(found.get(GRAMS), keys, np.nan)
        last, byte = _last_and_next(keys)
        chance = np.where(np.isnan(deep), top.alone[last, byte], top.share[last, byte] + top.rest[last] * deep)
        score = np.add.reduceat(np.log10(chance), spans[:-1])
        words, spans = word_keys(data, offsets)
        seen = look_up_many(found.get(WORDS), words, 0)
        logs = np.concatenate([[0.0], np.cumsum(np.log10(seen + 0.5))])
        known = np.concatenate([[0], np.cumsum(seen > 0)])
        tokens = np.diff(spans) + 1
        base = np.diff(logs[spans]) + np.log10(top.ends + 0.5) - tokens * np.log10(top.tokens + 0.5 * (top.words + 1))
        return pa.RecordBatch.from_arrays(
            [part.column("key"), part.column("learn"), pa.array(np.diff(offsets)), pa.array(tokens), pa.array(np.diff(known[spans]) + (top.ends > 0)),
             pa.array(np.full(len(tokens), top.tokens)), pa.array(base), pa.array(score)],
            names=[f.name for f in schema])

    kinds = ("n_bytes long", "n_tokens long", "n_known long", "train_tokens long", "base_score double", "score double")
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("learned", T.BooleanType()),
                           *T.StructType.fromDDL(", ".join(kinds))])
    blocks = in_blocks(texts, shards)
    return with_answers(blocks, answers(asked_by_block(blocks, _ask, shards), solve, shards), use, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of four fifths of them, chosen by a
    checksum of their ids, to measure how well the rest is predicted."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(docs, ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes")
