"""Remove long byte strings that stand elsewhere in the corpus too, by prefix-free parsing.

A place is a trigger if the rolling hash of the bytes from there on has a
certain form. Triggers cut texts into phrases, in the same way wherever the same
bytes stand, so repetitive text has few different phrases. All strings of
``LENGTH`` bytes that start in a phrase and hold its next trigger are settled
together where possible:

* a trigger that stands nowhere else makes them unique;
* a phrase that stands elsewhere with the same surroundings makes them repeated;
* for the rest, such as the edges of a repeated passage, the strings themselves
  are compared. Each task brings them into corpus order, from the suffix array
  of the different phrases and that of the parse, where equal strings stand side
  by side. Each different string is then asked about once, by its hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mandi.llm.arrow_text import binary_column, mix, ranges, text_bytes
from mandi.llm.corpus_keys import BLOCK, answers, asked_again, asked_by_block, count_blocks, in_blocks, look_up, tally, with_answers

LENGTH = 200
TRIGGER = 48  # bytes that a trigger looks at
RARITY = 5  # one place in 2 ** RARITY is a trigger
TRIGGERS, PHRASES, STRINGS = 0, 1, 2
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


class Rolling:
    """Hashes of any spans of some bytes."""

    def __init__(self, data: np.ndarray) -> None:
        size = len(data)
        self.back = np.full(size + 1, _BACK, np.uint64)
        power = np.full(size + 1, _BASE, np.uint64)
        self.back[0] = power[0] = 1
        np.cumprod(self.back, out=self.back)
        np.cumprod(power, out=power)
        self.sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE[data] * power[:-1], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]


@dataclass
class Parse:
    """The phrases of some texts and the strings that start in them."""

    data: np.ndarray
    offsets: np.ndarray
    rolling: Rolling
    triggers: np.ndarray  # all places of triggers
    at: np.ndarray  # triggers that strings hold first, and
    low: np.ndarray  # the first and
    high: np.ndarray  # last start of these strings
    bare: np.ndarray  # starts of strings without a trigger

    def trigger_names(self) -> np.ndarray:
        return mix(self.rolling(self.at, self.at + TRIGGER))

    def phrase_names(self, length: int) -> np.ndarray:
        """Name everything that the strings of a phrase cover, and where they start."""
        place = (self.at - self.low).astype(np.uint64) << np.uint64(32) | (self.high - self.low).astype(np.uint64)
        return mix(self.rolling(self.low, self.high + length) ^ mix(place + np.uint64(1)))


def parse(column: pa.Array, length: int) -> Parse:
    data, offsets = text_bytes(column)
    rolling = Rolling(data)
    size = max(0, len(data) - TRIGGER + 1)
    hashes = (rolling.sums[TRIGGER : TRIGGER + size] - rolling.sums[:size]) * rolling.back[:size]
    at = np.flatnonzero(hashes >> np.uint64(64 - RARITY) == 0)
    text = np.searchsorted(offsets, at, "right") - 1
    at, text = (x[at + TRIGGER <= offsets[text + 1]] for x in (at, text))
    triggers = at
    before = offsets[text]
    same = text[1:] == text[:-1]
    before[1:][same] = at[:-1][same] + 1
    low, high = np.maximum(before, at + TRIGGER - length), np.minimum(at, offsets[text + 1] - length)
    some = low <= high
    at, low, high = at[some], low[some], high[some]
    # Starts of all strings, less those of strings with a trigger. No line has a place twice.
    open_ = np.zeros(len(data) + 1, np.int32)
    whole = np.flatnonzero(np.diff(offsets) >= length)
    open_[offsets[whole]] += 1
    open_[offsets[whole + 1] - length + 1] -= 1
    open_[low] -= 1
    open_[high + 1] += 1
    return Parse(data, offsets, rolling, triggers, at, low, high, np.flatnonzero(np.cumsum(open_[:-1]) > 0))


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def _pair_order(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Order pairs of numbers from 0 on.

    A pair and its place are sorted as one number if they fit, which is several times faster.
    """
    if not len(high):
        return np.zeros(0, np.int64)
    places, lows = len(high).bit_length(), int(low.max()).bit_length()
    if int(high.max()).bit_length() + lows + places > 64:
        return np.lexsort((low, high))
    pairs = high.astype(np.uint64) << np.uint64(lows) | low.astype(np.uint64)
    pairs = pairs << np.uint64(places) | np.arange(len(high), dtype=np.uint64)
    pairs.sort()
    return (pairs & np.uint64((1 << places) - 1)).astype(np.int64)


def suffix_ranks(data: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """Rank the suffixes of all phrases by their first ``depth`` bytes and more.

    Ranks by the first few bytes come first; then each round doubles the length
    and sorts only suffixes that still share a rank. A rank is the number of smaller suffixes.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    letters = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint64)  # 0 is the end of a phrase
    base, code = int(letters[-1]) + 1, letters[data]
    key, done = code.copy(), 1
    while done < min(depth, len(data)) and (base ** (done + 1)).bit_length() + len(data).bit_length() <= 64:
        key *= np.uint64(base)
        key[: len(data) - done] += np.where(left[: len(data) - done] > done, code[done:], np.uint64(0))
        done += 1
    rank = np.zeros(len(data), np.int64)
    own, after = rank, key
    at = order = _pair_order(key, own)
    while len(at):
        after = after[order]
        # Equal pairs share a rank: that of their old group and the number of smaller ones in it.
        group = np.concatenate([[True], own[1:] != own[:-1]])
        first = np.flatnonzero(group | np.concatenate([[True], after[1:] != after[:-1]]))
        size = np.diff(first, append=len(at))
        begin = np.flatnonzero(group)
        begin = begin[np.cumsum(group)[first] - 1]
        own = np.repeat(own[first] + first - begin, size)
        rank[at] = own
        if done >= depth:
            break
        shared = np.flatnonzero(np.repeat(size > 1, size))
        more = left[at[shared]] - done
        shared, more = shared[more >= 0], more[more >= 0]
        at, own = at[shared], own[shared]
        after = np.where(more > 0, rank[np.minimum(at + done, len(data) - 1)] + 1, 0)
        order = _pair_order(own, after)
        at, done = at[order], 2 * done
    return rank


def corpus_order(parsed: Parse, starts: np.ndarray, length: int) -> np.ndarray:
    """Order the strings at ``starts`` as in the suffix array of the texts.

    A suffix is what is left of its phrase, followed by the rest of the parse.
    The different phrases are sorted with all their suffixes, and so is the
    parse, whose letters are phrases; the two ranks together give the order.
    """
    begins = np.zeros(len(parsed.data), bool)
    begins[parsed.triggers] = begins[parsed.offsets[:-1][np.diff(parsed.offsets) > 0]] = True
    edges = np.flatnonzero(begins)
    ends = np.append(edges[1:], len(parsed.data))
    text = np.searchsorted(parsed.offsets, edges, "right") - 1
    ends = np.minimum(np.where(ends < parsed.offsets[text + 1], ends + TRIGGER, ends), parsed.offsets[text + 1])
    own = np.searchsorted(edges, starts, "right") - 1
    # Only phrases that the strings touch matter.
    last = np.searchsorted(edges, starts + length - 1, "right") - 1
    touched = np.zeros(len(edges) + 1, np.int64)
    np.add.at(touched, own, 1)
    np.add.at(touched, last + 1, -1)
    used = np.flatnonzero(np.cumsum(touched[:-1]) > 0)
    names = parsed.rolling(edges[used], ends[used]) + (ends[used] - edges[used]).astype(np.uint64)
    _, first, phrase = np.unique(names, return_index=True, return_inverse=True)
    sizes = (ends - edges)[used[first]]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    rank = suffix_ranks(parsed.data[ranges(edges[used[first]], sizes)], offsets, length)
    row, follows = _ranks(rank[offsets[phrase]]), np.append(used[1:] == used[:-1] + 1, False)
    step = 1
    while step < length:
        after = np.zeros(len(row), np.int64)
        reach = np.flatnonzero(follows[: len(row) - step]) if step < len(row) else np.zeros(0, np.int64)
        after[reach] = row[reach + step] + 1
        row = _ranks(row * (len(row) + 1) + after)
        follows[: max(0, len(row) - step)] &= follows[step:]
        follows[max(0, len(row) - step) :] = False
        step *= 2
    place = np.searchsorted(used, own)
    rest = np.append(row + 1, 0)[np.where(np.append(used[1:] == used[:-1] + 1, False)[place], place + 1, len(row))]
    return _pair_order(rank[offsets[phrase[place]] + starts - edges[own]], rest)


def remove_long_matches(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by ``length`` bytes in a row that also start
    elsewhere in the corpus, in the same text or another; all copies go.

    ``text`` becomes binary, as a cut may part the bytes of a character. Adds
    ``n_bytes``, ``n_removed`` and ``n_spans``, the number of gaps (earlier columns of
    these names are replaced). Missing texts stay missing and have no bytes;
    repeated rows count as repeats of each other. Strings are compared by
    64-bit hashes. ``length`` must exceed that of a trigger.
    """
    added = ("n_bytes", "n_removed", "n_spans")
    docs = docs.drop(*added)

    def ask_phrases(part: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        parsed = parse(part.column(text), length)
        yield (TRIGGERS, *tally(parsed.trigger_names()))
        yield (PHRASES, *tally(parsed.phrase_names(length)))

    def settle(parsed: Parse, found: dict) -> tuple[np.ndarray, np.ndarray]:
        """Starts of repeated strings, and of those that have to be compared."""
        triggers = look_up(found.get(TRIGGERS), parsed.trigger_names(), 1)
        phrases = look_up(found.get(PHRASES), parsed.phrase_names(length), 1)
        count = parsed.high - parsed.low + 1
        known, mixed = phrases > 1, triggers > phrases
        return ranges(parsed.low[known], count[known]), np.concatenate([ranges(parsed.low[mixed], count[mixed]), parsed.bare])

    def ask_strings(part: pa.RecordBatch, found: dict) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        parsed = parse(part.column(text), length)
        _, starts = settle(parsed, found)
        if len(starts):
            starts = starts[corpus_order(parsed, starts, length)]
        names = mix(parsed.rolling(starts, starts + length))
        first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]])) if len(names) else np.zeros(0, np.int64)
        count = np.diff(first, append=len(names))
        order = np.argsort(names[first])
        yield STRINGS, names[first][order], count[order]

    def repeated(kind: int, keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return keys[counts > 1], counts[counts > 1].astype(np.uint32)

    def use(part: pa.RecordBatch, found: dict) -> pa.RecordBatch:
        parsed = parse(part.column(text), length)
        data, offsets = parsed.data, parsed.offsets
        known, asked = settle(parsed, found)
        names = mix(parsed.rolling(asked, asked + length))
        order = _pair_order(names >> np.uint64(24), np.zeros(len(names), np.int64))  # names nearly in order are found faster
        same = asked[order][look_up(found.get(STRINGS), names[order], 0) > 0]
        edges = np.zeros(len(data) + 1, np.int32)
        for starts in (known, same):  # each start comes once
            edges[starts] += 1
            edges[starts + length] -= 1
        gone = np.cumsum(edges[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        heads = offsets[:-1][np.diff(offsets) > 0]
        begins[heads] = gone[heads]
        sums = [np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, begins)]
        kept = binary_column(data[~gone], offsets - sums[0])
        kept = pa.compute.if_else(part.column(text).is_null(), pa.scalar(None, pa.binary()), kept)
        columns = {name: kept if name == text else part.column(name) for name in part.schema.names if name != BLOCK}
        columns |= {name: pa.array(np.diff(x)) for name, x in zip(added, (offsets, *sums), strict=True)}
        return pa.RecordBatch.from_pydict(columns)

    plain = [T.StructField(text, T.BinaryType()) if field.name == text else field for field in docs.schema]
    schema = T.StructType([*plain, *(T.StructField(name, T.LongType()) for name in added)])
    count = count_blocks(docs, text)
    blocks = in_blocks(docs, count)
    phrases = answers(asked_by_block(blocks, ask_phrases, count), repeated, count)
    strings = answers(asked_again(blocks, phrases, ask_strings, count), repeated, count)
    return with_answers(blocks, phrases.union(strings), use, schema)


def match_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated byte strings from all documents and return per document
    its bytes, the bytes and spans removed and the SHA-256 of what is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = F.sha2(F.coalesce("text", F.lit(b"")), 256)
    return remove_long_matches(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", kept.alias("kept_sha256"))
