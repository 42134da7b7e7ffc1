"""Find benchmark items inside documents, small edits included.

An item of m characters with at most k edits still shares m + 1 - q * (k + 1)
of its q-grams with the place it was copied to (the q-gram lemma), and nearly
in place: the diagonal, position in the text less position in the item, moves
by k at most. So the shared q-grams are counted for each document, item and
band of diagonals. Bands overlap by half, so one of them holds them all. Bands
that reach the bound are verified by an alignment within the band.

Case and the kind and amount of white space don't count. Characters are bytes
of UTF-8 here.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mandi.llm.arrow_text import SPACE, ranges, slices, text_bytes

Q = 8
EDITS = 0.08  # edits allowed for each character of an item
# Items are searched for in parts of about this many bytes, one pass for each.
PART_BYTES = 16 << 20
_FILTER = 22
_PAIRS = 2_000_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[SPACE] = 32


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case texts with single spaces, their offsets, and where each byte stood."""
    space = SPACE[data]
    again = np.zeros(len(data), bool)
    again[1:] = space[1:] & space[:-1]
    again[offsets[:-1][offsets[:-1] < len(data)]] = False
    kept = np.flatnonzero(~again)
    return _LOWER[data[kept]], np.searchsorted(kept, offsets), kept


def grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as a number."""
    return np.ndarray(max(len(data) - Q + 1, 0), "<u8", np.ascontiguousarray(data), strides=(1,)) if len(data) >= Q else np.zeros(0, np.uint64)


def _slot(keys: np.ndarray) -> np.ndarray:
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER)).astype(np.int64)


@dataclass
class Items:
    """Benchmark items and an index of their q-grams."""

    names: list
    texts: list[bytes]
    edits: np.ndarray
    bound: np.ndarray  # shared q-grams that so many edits leave
    keys: np.ndarray  # different q-grams in order,
    first: np.ndarray  # the first place of each in
    item: np.ndarray  # the items
    place: np.ndarray  # and positions that hold them


def index(names: list, texts: list[str], share: float = EDITS) -> Items:
    """Index items; those too short to have a bound are left out."""
    found = []
    for name, text in zip(names, texts, strict=True):
        data = np.frombuffer((text or "").strip().encode(), np.uint8)
        data = plain(data, np.array([0, len(data)]))[0]
        if len(data) >= Q:
            found.append((name, data))
    size = np.array([len(x) for _, x in found], np.int64)
    edits = np.minimum((share * size).astype(np.int64), size // Q - 1)
    keys = np.concatenate([np.zeros(0, np.uint64), *(grams(x) for _, x in found)])
    item, place = np.repeat(np.arange(len(found)), size - Q + 1), ranges(np.zeros(len(size), np.int64), size - Q + 1)
    order = np.argsort(keys, kind="stable")
    keys, first = np.unique(keys[order], return_index=True)
    return Items([x for x, _ in found], [x.tobytes() for _, x in found], edits, size + 1 - Q * (edits + 1),
                 keys, np.append(first, len(order)), item[order], place[order])


def align(item: bytes, region: bytes, limit: int) -> tuple[int, int] | None:
    """The least edits between the item and any part of the region, and that
    part's end; None beyond ``limit``."""
    exact = region.find(item)
    if exact >= 0:
        return 0, exact + len(item)
    text, step = np.frombuffer(region, np.uint8), np.arange(len(region) + 1)
    # The part may begin anywhere in the first columns, and drifts by the limit at most.
    width = max(len(region) - len(item), 0) + limit
    cost = np.zeros(len(region) + 1, np.int64)
    for row, letter in enumerate(item, 1):
        low, high = max(0, row - limit), min(len(region), row + width)
        if low > high:
            return None
        new = np.full(len(region) + 1, limit + 1)
        new[low : high + 1] = cost[low : high + 1] + 1
        a = max(low, 1)
        new[a : high + 1] = np.minimum(new[a : high + 1], cost[a - 1 : high] + (text[a - 1 : high] != letter))
        new[low : high + 1] = np.minimum.accumulate(new[low : high + 1] - step[low : high + 1]) + step[low : high + 1]
        if new[low : high + 1].min() > limit:
            return None
        cost = new
    end = int(cost.argmin())
    return int(cost[end]), end


def candidates(data: np.ndarray, offsets: np.ndarray, items: Items, near: np.ndarray) -> np.ndarray:
    """Bands that share enough q-grams with an item: rows of text, item, first diagonal."""
    keys = grams(data)
    at = np.flatnonzero(near[_slot(keys)])
    if not len(at):
        return np.zeros((0, 3), np.int64)
    found = np.minimum(np.searchsorted(items.keys, keys[at]), len(items.keys) - 1)
    text = np.searchsorted(offsets, at, "right") - 1
    good = (items.keys[found] == keys[at]) & (at + Q <= offsets[text + 1])
    at, found, text = at[good], found[good], text[good]
    count = items.first[found + 1] - items.first[found]
    # Set the texts apart by the longest item, so that a diagonal tells the text.
    gap = max(map(len, items.texts), default=0) + 1
    begin = offsets[:-1] + gap * np.arange(1, len(offsets))
    edge = int(begin[-1] + offsets[-1] + 4 * gap) if len(begin) else 1
    cuts = [*np.searchsorted(np.cumsum(count), np.arange(0, count.sum(), _PAIRS)).tolist(), len(at)]
    parts = []
    for a, b in zip(cuts, cuts[1:], strict=False):
        which = ranges(items.first[found[a:b]], count[a:b])
        item = items.item[which]
        diagonal = np.repeat(at[a:b] - offsets[text[a:b]] + begin[text[a:b]], count[a:b]) - items.place[which]
        half = items.edits[item] + 1
        for shift in (0, half):
            low = (diagonal + shift) // (2 * half) * (2 * half) - shift
            parts.append(np.unique(item * edge + low + 2 * gap, return_counts=True))
    if not parts:
        return np.zeros((0, 3), np.int64)
    bands, which = np.unique(np.concatenate([x for x, _ in parts]), return_inverse=True)
    item, low = bands // edge, bands % edge - 2 * gap
    enough = np.bincount(which, np.concatenate([n for _, n in parts]), len(bands)) >= items.bound[item]
    item, low = item[enough], low[enough]
    # A band may begin before the first diagonal of its text.
    text = np.searchsorted(begin - gap, low + 2 * items.edits[item] + 1, "right") - 1
    return np.stack([text, item, low - begin[text]], 1)


def find_items(docs: DataFrame, items: Items, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where the documents hold the items: ``key``, ``item_id`` (as text),
    ``start`` and ``end`` (bytes of the text) and ``edits``."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *T.StructType.fromDDL("item_id string, start long, end long, edits long")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        near = np.zeros(1 << _FILTER, bool)
        near[_slot(items.keys)] = True
        for part in slices(batches):
            raw, bounds = text_bytes(part.column("text"))
            data, offsets, stood = plain(raw, bounds)
            found: dict[tuple[int, int, int], tuple] = {}
            for row, item, low in candidates(data, offsets, items, near).tolist():
                limit, own = int(items.edits[item]), items.texts[item]
                begin = offsets[row] + max(low - limit, 0)
                region = data[begin : min(offsets[row + 1], offsets[row] + low + 2 * (limit + 1) + len(own) + limit)].tobytes()
                best = align(own, region, limit)
                if best:
                    back = align(own[::-1], region[: best[1]][::-1], limit) or best
                    a, b = begin + best[1] - back[1], begin + best[1]
                    found[row, item, int(a)] = (row, items.names[item], int(stood[a] - bounds[row]), int(stood[b - 1] + 1 - bounds[row]), best[0])
            columns = list(zip(*found.values(), strict=True)) or [()] * len(schema)
            rows = part.column("key").take(pa.array(columns[0], pa.int64()))
            yield pa.RecordBatch.from_arrays([rows, pa.array(columns[1], pa.string()), *(pa.array(c, pa.int64()) for c in columns[2:])], names=schema.names)

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema)


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Search all documents for all benchmark items.

    One row for each place found, none for clean documents. Missing and empty
    texts match nothing, nor do items under eight characters. Items come to
    the driver in parts of bounded size; each part is a pass over the documents.
    """
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).where("text is not null").distinct()
    parts = max(1, math.ceil((rows.select(F.sum(F.octet_length("text"))).first()[0] or 0) / PART_BYTES))
    found = None
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        places = find_items(docs, index([r["item"] for r in own], [r["text"] for r in own]), key, text)
        found = places if found is None else found.unionByName(places)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item. Rows without a key stay."""
    found = contamination(docs, benchmark, key, text).select(key).distinct()
    return docs.join(found, key, "left_anti").select(*docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """All places where documents hold benchmark items."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), benchmark)
