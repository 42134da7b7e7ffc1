"""Ask the whole corpus about the keys that the texts of one block hold.

Some operators need corpus-wide figures for every word, byte context or window
of a text. One row per occurrence would shuffle many times the corpus. Instead,
texts form blocks of a few megabytes. A block sends each different key once,
with its count, in packed arrays to the shard that owns the key; the shard
adds up the counts of all blocks and sends every block its answers. A key that
a third of all texts hold is thus one entry per block, not a hot group.

Keys are unsigned 64-bit numbers, spread evenly over their range. Shards own
equal parts of that range.

A block sends rows to FAN shards at most. If there are more blocks than that,
the keys of FAN blocks are merged first and then cut into finer shards, level by
level, and the answers go back the same way. A level has as many rows and as
much data as the one before, so the exchange grows in proportion to the corpus
(times the levels: one up to 1.5 GB of text, two up to 100 GB, four up to 400 TB).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.taskcontext import TaskContext

from mandi.llm.arrow_text import slices

BLOCK_BYTES = 24 << 20
FAN = 64  # a power of two, so that parts of the key range nest
BLOCK = "__block"

ASKED = "kind int, shard int, block int, keys binary, counts binary"
ANSWERS = "block int, kind int, shard int, keys binary, values binary"

Ask = Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray, np.ndarray]]]


def pack(values: np.ndarray) -> bytes:
    """Compress an array; bytes of equal weight stand together."""
    rows = np.ascontiguousarray(values.reshape(-1, 1).view(np.uint8).T)
    head = f"{values.dtype.str} {len(values)}\n".encode()
    return head + (pa.compress(rows.tobytes(), "zstd", asbytes=True) if len(values) else b"")


def unpack(data: bytes) -> np.ndarray:
    head, _, body = data.partition(b"\n")
    kind, size = head.decode().split()
    kind, size = np.dtype(kind), int(size)
    if not size:
        return np.zeros(0, kind)
    raw = pa.decompress(body, size * kind.itemsize, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(kind.itemsize, size).T).view(kind).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Compress sorted keys by their differences."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def tally(keys: np.ndarray, weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order and how often each occurs.

    With ``weight`` (0 or 1 for each key), only the ones add to the counts.
    The lowest bit of a key must then be free.
    """
    if weight is not None:
        keys = keys | weight.astype(np.uint64)
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    count = np.diff(first, append=len(keys))
    keys = keys[first]
    if weight is None or not len(keys):
        return keys, count
    count = count * (keys & np.uint64(1)).astype(np.int64)
    keys = keys & ~np.uint64(1)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(count, first)


def count_blocks(texts: DataFrame, text: str = "text", size: int = BLOCK_BYTES) -> int:
    """How many blocks of about ``size`` bytes the texts make."""
    total = texts.select(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, math.ceil(total / size))


def in_blocks(texts: DataFrame, blocks: int) -> DataFrame:
    """Add a column with the block and bring the rows of a block together.

    The block follows from the row's content, so a repeated task gives the
    same blocks. Plans that use the result twice shuffle the texts once.
    """
    block = F.pmod(F.xxhash64(*texts.columns), F.lit(blocks)).cast("int")
    return texts.withColumn(BLOCK, block).repartition(blocks, BLOCK)


def _edges(first: int, parts: int, whole: int) -> np.ndarray:
    """Where ``parts`` shards from ``first`` on begin, but for the first, of ``whole`` equal ones.

    Keys that agree in their first 16 bits stay together.
    """
    return np.array([((first + i << 16) // whole) << 48 if whole <= 1 << 16 else (first + i << 64) // whole for i in range(1, parts)], np.uint64)


def _rows(found: list[tuple[int, np.ndarray, np.ndarray]], block: int, first: int, parts: int, whole: int) -> pa.Table:
    """Cut sorted keys into one row for each shard."""
    rows, edges = [], _edges(first, parts, whole)
    for kind, keys, counts in found:
        cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
        small = np.uint32 if not len(counts) or counts.max() < 1 << 32 else np.uint64
        rows += [(kind, first + i, block, pack_keys(keys[a:b]), pack(counts[a:b].astype(small)))
                 for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["kind", "shard", "block", "keys", "counts"])


def _asked(table: pa.Table, block: int, ask: Ask, shards: int) -> pa.Table:
    found: dict[int, list] = {}
    for part in slices(table.combine_chunks().to_batches()):
        for kind, keys, counts in ask(part):
            found.setdefault(kind, []).append((keys, counts))
    return _rows([(kind, *_joined(parts)) for kind, parts in found.items()], block, 0, shards, shards)


def asked_by_block(blocks: DataFrame, ask: Ask, count: int) -> DataFrame:
    """The keys that each of ``count`` blocks asks about.

    ``ask`` gets some whole texts at a time and gives kinds, sorted keys and counts.
    """
    shards = min(count, FAN)

    def run(table: pa.Table) -> pa.Table:
        return _asked(table, table.column(BLOCK)[0].as_py(), ask, shards)

    return blocks.groupBy(BLOCK).applyInArrow(run, ASKED)


def asked_again(blocks: DataFrame, replies: DataFrame, ask: Callable, count: int) -> DataFrame:
    """What each block asks next; ``ask`` also gets the answers so far, by kind."""
    shards = min(count, FAN)

    def run(texts: pa.Table, replies: pa.Table) -> pa.Table:
        found = _answered(replies)
        return _asked(texts, texts.column(BLOCK)[0].as_py(), lambda part: ask(part, found), shards)

    return blocks.groupBy(BLOCK).cogroup(replies.groupBy("block")).applyInArrow(run, ASKED)


def asked_by_batch(texts: DataFrame, ask: Ask, count: int) -> DataFrame:
    """The same keys and counts from texts that aren't in blocks, for totals.

    Each shard gets rows from FAN of the ``count`` pieces at most, merged ones if there are more.
    """
    shards = min(count, FAN)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        number = TaskContext.get().partitionId()
        for batch in batches:
            held.append(batch)
            if sum(x.nbytes for x in held) > BLOCK_BYTES:
                yield from _asked(pa.Table.from_batches(held), number % count, ask, shards).to_batches()
                held, number = [], number + 1
        if held:
            yield from _asked(pa.Table.from_batches(held), number % count, ask, shards).to_batches()

    asked, cuts = texts.mapInArrow(run, ASKED), shards
    while count > FAN:
        asked, count, cuts = _fewer(_with_asker(asked), cuts), math.ceil(count / FAN), cuts * FAN
    return asked


def _with_asker(asked: DataFrame) -> DataFrame:
    return asked.withColumn("asker", F.floor(F.col("block") / FAN).cast("int"))


def _fewer(asked: DataFrame, cuts: int) -> DataFrame:
    """Merge what FAN blocks ask of a shard, and cut it into FAN finer shards.

    ``cuts``: the number of shards so far.
    """
    fan = FAN

    def run(table: pa.Table) -> pa.Table:
        first, block = table.column("shard")[0].as_py() * fan, table.column("asker")[0].as_py()
        return _rows([merged(table)[:3]], block, first, fan, cuts * fan)

    return asked.groupBy("kind", "shard", "asker").applyInArrow(run, ASKED)


def _joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up counts of equal keys."""
    if len(parts) == 1:
        return parts[0]
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, first = keys[order], np.zeros(0, np.int64)
    if len(keys):
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        counts = np.add.reduceat(counts[order], first)
    return keys[first], counts


def merged(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Kind, all keys and total counts of a shard, and what each row asked."""
    asked = [unpack_keys(x) for x in table.column("keys").to_pylist()]
    counts = [unpack(x).astype(np.int64) for x in table.column("counts").to_pylist()]
    return table.column("kind")[0].as_py(), *_joined(list(zip(asked, counts, strict=True))), asked


def _replies(table: pa.Table, asked: list[np.ndarray], found: np.ndarray, values: np.ndarray) -> pa.Table:
    """Give each row of ``table`` the values of the keys it asked about."""
    rows = []
    for own in asked:
        at = np.minimum(np.searchsorted(found, own), max(len(found) - 1, 0))
        hit = found[at] == own if len(found) else np.zeros(len(own), bool)
        rows.append((pack_keys(own[hit]), pack(values[at[hit]])))
    return pa.table([*(table.column(x) for x in ("block", "kind", "shard")), pa.array([x[0] for x in rows], pa.binary()),
                     pa.array([x[1] for x in rows], pa.binary())], names=["block", "kind", "shard", "keys", "values"])


def answers(asked: DataFrame, solve: Callable[[int, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], count: int, cuts: int = 0) -> DataFrame:
    """Answer every one of ``count`` blocks. ``solve(kind, keys, counts)`` gets a
    shard's keys with their total counts and returns the keys worth an answer, in
    order, and a value for each; a block gets those it asked about."""
    def run(table: pa.Table) -> pa.Table:
        kind, keys, counts, asked = merged(table)
        return _replies(table, asked, *solve(kind, keys, counts))

    if count <= FAN:
        return asked.groupBy("kind", "shard").applyInArrow(run, ANSWERS)
    cuts = cuts or FAN
    asked = _with_asker(asked)
    finer = answers(_fewer(asked, cuts), solve, math.ceil(count / FAN), cuts * FAN)

    def hand_back(asked: pa.Table, replies: pa.Table) -> pa.Table:
        found = _answered(replies).get(asked.column("kind")[0].as_py(), (np.zeros(0, np.uint64), np.zeros(0)))
        return _replies(asked, [unpack_keys(x) for x in asked.column("keys").to_pylist()], *found)

    wide = finer.withColumn("shard", F.floor(F.col("shard") / FAN).cast("int"))
    return asked.groupBy("kind", "shard", "asker").cogroup(wide.groupBy("kind", "shard", "block")).applyInArrow(hand_back, ANSWERS)


def _answered(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """A block's answers: for each kind, sorted keys and their values."""
    parts: dict[int, list] = {}
    for row in table.to_pylist():
        keys = unpack_keys(row["keys"])
        if len(keys):
            parts.setdefault(row["kind"], []).append((keys, unpack(row["values"])))
    found = {}
    for kind, own in parts.items():
        own.sort(key=lambda x: x[0][0])
        found[kind] = tuple(np.concatenate(x) for x in zip(*own, strict=True))
    return found


def with_answers(blocks: DataFrame, replies: DataFrame, use: Callable, schema: str | T.StructType) -> DataFrame:
    """Hand each block its answers.

    ``use`` gets some whole texts at a time and the answers by kind, and gives
    a batch of result rows.
    """
    def run(texts: pa.Table, replies: pa.Table) -> pa.Table:
        found = _answered(replies)
        return pa.Table.from_batches([use(part, found) for part in slices(texts.combine_chunks().to_batches())])

    return blocks.groupBy(BLOCK).cogroup(replies.groupBy("block")).applyInArrow(run, schema)


def look_up(found: tuple[np.ndarray, np.ndarray] | None, wanted: np.ndarray, missing: float) -> np.ndarray:
    """The value of each wanted key, or ``missing``."""
    if found is None:
        return np.full(len(wanted), missing)
    keys, values = found
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def look_up_many(found: tuple[np.ndarray, np.ndarray] | None, wanted: np.ndarray, missing: float) -> np.ndarray:
    """The same by hashing, which is faster if there are many more wanted keys than found ones."""
    if found is None:
        return np.full(len(wanted), missing)
    keys, values = found
    at = pd.Index(keys).get_indexer(wanted)
    return np.where(at >= 0, values[at], missing)
