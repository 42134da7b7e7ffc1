"""Remove long passages that stand elsewhere in the corpus too, by recompression.

The words of every text are renamed in rounds. A round first gives each run of
equal symbols one name, then each pair of a "left" and a "right" symbol. Names
and sides follow from hashes, so all tasks name alike and equal passages get
equal symbols, but for the edges of the passage. Every window of ``WINDOW``
words is represented by one of the highest symbols that are fixed by the
window's own words. If no other text holds that symbol, the window is unique.
The windows left over are compared across the corpus by their whole content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mandi.llm.arrow_text import mix, span_hash, text_bytes, word_spans
from mandi.llm.corpus_keys import BLOCK, answers, asked_again, asked_by_block, count_blocks, in_blocks, look_up, tally, with_answers

WINDOW = 35
ROUNDS = 4
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)
SYMBOLS, WINDOWS = 0, 1


def rename(symbol: np.ndarray, size: np.ndarray, low: np.ndarray, high: np.ndarray, text: np.ndarray, turn: int) -> tuple[np.ndarray, ...]:
    """One round: name runs of equal symbols, then pairs.

    ``size``: words in the symbol. ``low`` and ``high``: the words between which
    everything lies that decides on this symbol; beyond the text if its edge
    does. ``text``: the text a symbol belongs to.
    """
    def beside(values: np.ndarray, edge: int) -> tuple[np.ndarray, np.ndarray]:
        """Each symbol's bound, widened to that of its neighbours."""
        before, after = np.full(len(text), -1), np.full(len(text), edge)
        joined = text[1:] == text[:-1]
        before[1:][joined] = values[0][:-1][joined]
        after[:-1][joined] = values[1][1:][joined]
        return before, after

    edge = np.int64(1) << 60
    same = np.concatenate([[False], (symbol[1:] == symbol[:-1]) & (text[1:] == text[:-1])])
    first = np.flatnonzero(~same)
    last = np.append(first[1:], len(symbol)) - 1
    count = last - first + 1
    before, after = beside((low, high), edge)
    low, high = before[first], after[last]
    size = np.add.reduceat(size, first)
    symbol, text = symbol[first], text[first]
    symbol = np.where(count > 1, mix(symbol ^ mix(count.astype(np.uint64))), symbol)

    left = (mix(symbol + np.uint64(turn)) & np.uint64(1)).astype(bool)
    pair = np.zeros(len(symbol), bool)
    pair[:-1] = left[:-1] & ~left[1:] & (text[1:] == text[:-1])
    before, after = beside((low, high), edge)
    # A left symbol looks at what follows, a right one at what comes before.
    low, high = np.where(left, low, np.minimum(before, low)), np.where(left, np.maximum(after, high), high)
    at = np.flatnonzero(pair)
    symbol[at] = mix(mix(symbol[at]) + symbol[at + 1] * np.uint64(3))
    size[at] += size[at + 1]
    high[at] = np.maximum(high[at], high[at + 1])
    kept = np.ones(len(symbol), bool)
    kept[at + 1] = False
    return symbol[kept], size[kept], low[kept], high[kept], text[kept]


def lowest(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The least of each ``width`` neighbouring values, and where it first stands."""
    done, place = 1, np.arange(len(values), dtype=np.int32)
    while done < width:
        step = min(done, width - done)
        first = values[:-step] <= values[step:]
        values, place = np.where(first, values[:-step], values[step:]), np.where(first, place[:-step], place[step:])
        done += step
    return values, place


def representatives(words: np.ndarray, parts: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The symbol that stands for the window at each word (0 where none begins),
    and its place.

    Takes symbols of the highest round at hand, the largest of them first. They
    must be decided within half a window, whose place is thus free to vary.
    """
    n = len(words)
    chosen, places = np.zeros(n, np.uint64), np.zeros(n, np.int32)
    text = np.repeat(np.arange(len(parts) - 1), np.diff(parts))
    starts = np.zeros(n, bool)
    if n >= window:
        starts[: n - window + 1] = text[: n - window + 1] == text[window - 1 :]
    reach = window // 2
    levels = [(words, np.ones(n, np.int64), np.arange(n), np.arange(1, n + 1), text)]
    for turn in range(ROUNDS):
        levels.append(rename(*levels[-1], turn))
    none = np.uint64((1 << 64) - 1)
    for symbol, size, low, high, _ in reversed(levels):
        open_ = starts & (chosen == 0)
        if not open_.any():
            break
        near = (low >= 0) & (high - low <= reach)
        rank = (np.uint64(255) - np.minimum(size[near], 255).astype(np.uint64)) << np.uint64(56) | symbol[near] >> np.uint64(8)
        best = np.full(n + window, none)
        np.minimum.at(best, low[near], rank)
        best, place = lowest(best, window - reach + 1)
        found = np.flatnonzero(open_ & (best[:n] != none))
        chosen[found], places[found] = best[found], place[found]
    return chosen, places


def window_keys(words: np.ndarray, at: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """A hash of the ``window`` words from each given position on."""
    power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words), _BASE, np.uint64)]), dtype=np.uint64)
    back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words), _BACK, np.uint64)]), dtype=np.uint64)
    total = np.concatenate([[np.uint64(0)], np.cumsum(words * power[:-1], dtype=np.uint64)])
    return mix((total[at + window] - total[at]) * back[at])


def _words(part: pa.RecordBatch, text: str) -> tuple[np.ndarray, ...]:
    data, offsets = text_bytes(part.column(text))
    starts, ends, parts = word_spans(data, offsets)
    return data, offsets, starts, span_hash(data, starts, ends), parts


def remove_repeats(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Remove every word covered by ``window`` words in a row that also start
    elsewhere in the corpus, in the same text or another.

    All copies go, the first one too. White space before kept words stays.
    Adds ``n_words`` and ``n_removed`` (earlier columns of these names are
    replaced). Missing texts stay missing and have no words; repeated rows
    count as repeats of each other. Texts shorter than a window stay whole.
    """
    added = ("n_words", "n_removed")
    docs = docs.drop(*added)

    def ask_symbols(part: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        *_, words, parts = _words(part, text)
        chosen, places = representatives(words, parts, window)
        # Neighbouring windows share a symbol; its places count, not the windows.
        at = np.flatnonzero(chosen)
        moved = np.ones(len(at), bool)
        moved[1:] = (places[at[1:]] != places[at[:-1]]) | (chosen[at[1:]] != chosen[at[:-1]])
        yield (SYMBOLS, *tally(mix(chosen[at[moved]])))

    def ask_windows(part: pa.RecordBatch, found: dict) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        *_, words, parts = _words(part, text)
        chosen, _ = representatives(words, parts, window)
        at = np.flatnonzero(chosen)
        at = at[look_up(found.get(SYMBOLS), mix(chosen[at]), 0) > 0]
        yield (WINDOWS, *tally(window_keys(words, at, window)))

    def repeated(kind: int, keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return keys[counts > 1], np.ones(int((counts > 1).sum()), np.uint8)

    def use(part: pa.RecordBatch, found: dict) -> pa.RecordBatch:
        data, offsets, starts, words, parts = _words(part, text)
        gone = np.zeros(len(words) + 1, np.int64)
        at = np.flatnonzero(np.repeat(parts[1:], np.diff(parts)) - np.arange(len(words)) >= window)
        if WINDOWS in found:
            at = at[look_up(found[WINDOWS], window_keys(words, at, window), 0) > 0]
            np.add.at(gone, at, 1)
            np.add.at(gone, at + window, -1)
        gone = np.cumsum(gone[:-1]) > 0
        # A removed word takes the white space after it along.
        stops = np.append(starts[1:], len(data))
        stops = np.minimum(stops, np.repeat(offsets[1:], np.diff(parts)))
        edges = np.zeros(len(data) + 1, np.int64)
        edges[starts[gone]] += 1
        np.add.at(edges, stops[gone], -1)
        kept = np.cumsum(edges[:-1]) == 0
        size = np.concatenate([[0], np.cumsum(kept)])[offsets]
        texts = pa.Array.from_buffers(pa.large_string(), part.num_rows, [None, pa.py_buffer(size.astype(np.int64)), pa.py_buffer(data[kept])])
        texts = pa.compute.if_else(part.column(text).is_null(), pa.scalar(None, pa.large_string()), texts).cast(pa.string())
        removed = np.concatenate([[0], np.cumsum(gone)])[parts]
        columns = {name: texts if name == text else part.column(name) for name in part.schema.names if name != BLOCK}
        columns |= {"n_words": pa.array(np.diff(parts)), "n_removed": pa.array(np.diff(removed))}
        return pa.RecordBatch.from_pydict(columns)

    schema = T.StructType([*docs.schema, *(T.StructField(name, T.LongType()) for name in added)])
    shards = count_blocks(docs, text)
    blocks = in_blocks(docs, shards)
    shared = answers(asked_by_block(blocks, ask_symbols, shards), repeated, shards)
    again = answers(asked_again(blocks, shared, ask_windows, shards), repeated, shards)
    return with_answers(blocks, again, use, schema)


def repeat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages from all documents and return per document its
    words, the words removed and the SHA-256 of those kept, joined by spaces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
