"""Vectorised views of Arrow text columns, shared by the text operators.

Spark hands a task its rows as Arrow batches. The helpers below read the UTF-8
bytes of a text column in place, find words in them and hash spans of bytes
without making a Python string per word. Missing texts count as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

# White space between words: the space and the control characters 9 to 13.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

SLICE_BYTES = 4 << 20
_LONG_SPAN = 512
_TAILS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the ``len(column) + 1`` offsets of its rows."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text of each piece stays near ``limit`` bytes.

    Bounds the memory of a task however long the texts of a batch are; a
    single longer text forms a piece of its own.
    """
    for batch in batches:
        offsets = text_bytes(batch.column(text))[1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each row's first position in them."""
    ink = ~SPACE[data]
    before, after = np.zeros_like(ink), np.zeros_like(ink)
    before[1:], after[:-1] = ink[:-1], ink[1:]
    cuts = offsets[1:-1]
    before[cuts[cuts < len(data)]] = False
    after[cuts[cuts > 0] - 1] = False
    starts, ends = np.flatnonzero(ink & ~before), np.flatnonzero(ink & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit moves every output bit."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def span_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, read eight at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    wide = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = ends - starts
    h = mix(left.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    h = mix(h ^ (wide[starts] & _TAILS[np.minimum(left, 8)]))
    for i in np.flatnonzero(left > _LONG_SPAN):
        h[i] = int.from_bytes(blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    live = np.flatnonzero((left > 8) & (left <= _LONG_SPAN))
    at, left = starts[live] + 8, left[live] - 8
    while len(live):
        h[live] = mix(h[live] ^ (wide[at] & _TAILS[np.minimum(left, 8)]))
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return h


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - counts), counts) + np.arange(total)


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary Arrow column whose row i holds the bytes of values[offsets[i]:offsets[i + 1]]."""
    offsets = (offsets * values.itemsize).astype(np.int64)
    data = pa.py_buffer(np.ascontiguousarray(values))
    column = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), data])
    return column.cast(pa.binary())


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A list Arrow column whose row i holds values[offsets[i]:offsets[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def with_columns(batch: pa.RecordBatch, drop: tuple[str, ...] = (), **columns: pa.Array) -> pa.RecordBatch:
    """The batch without ``drop``, with ``columns`` put in place or appended."""
    kept = {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n not in drop and n not in columns}
    return pa.RecordBatch.from_arrays([*kept.values(), *columns.values()], names=[*kept, *columns])
