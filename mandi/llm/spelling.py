"""Group spelling variants: find all words that are one edit apart.

The vocabulary is sorted, and a query word is compared with it by walking down
the sorted list: words that share a prefix share the rows of the edit matrix for
it, so each row is computed once, and all words below a prefix that is already
two edits off are skipped. Only the three cells of a row that one edit can reach
are kept.

Two words one edit apart share the first half of the query word, or else what
follows it. The vocabulary is thus sorted twice, by word and by reversed word,
and cut into ranges of bounded size. A query word goes only to the ranges that
may hold a word with the same half, and a task handles one range.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandi.llm.arrow_text import ranges
from mandi.session import intermediate_tables, materialize, stored_table

LETTERS = "[A-Za-zÀ-ÿ]+"
RANGE_WORDS = 1 << 16
QUERIES = 1 << 13  # compared at a time
FAR = np.int8(2)
FORWARD, BACKWARD = ">", "<"  # mark keys of words and of reversed words
FOUND = "word string, n_near long, near_n long, near string"


def letter_runs(docs: DataFrame, text: str = "text", word: str = "word") -> DataFrame:
    """One row for each run of letters in the texts, A to Z in lower case.

    Other columns stay, but for ``text``. Missing and empty texts give no rows.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    runs = docs.withColumn(word, F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0)))).drop(*({text} - {word}))
    plain = F.octet_length(word) == F.length(word)  # lower() is quick, but changes accented letters too
    return runs.withColumn(word, F.when(plain, F.lower(word)).otherwise(F.translate(word, upper, lower)))


class SortedWords:
    """Keys of a range in order, ready to be walked down letter by letter."""

    def __init__(self, keys: list[str]) -> None:
        self.letters, self.offsets = code_points(keys)
        self.sizes = np.diff(self.offsets)
        shared = np.zeros(len(keys), np.int64)
        open_ = np.arange(1, len(keys))
        depth = 0
        while len(open_):
            open_ = open_[np.minimum(self.sizes[open_], self.sizes[open_ - 1]) > depth]
            open_ = open_[self.letters[self.offsets[open_] + depth] == self.letters[self.offsets[open_ - 1] + depth]]
            depth += 1
            shared[open_] = depth
        self.shared = shared

    def branches(self, depth: int, alive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and letter of every prefix of ``depth + 1`` letters."""
        first = alive[self.shared[alive] <= depth]
        return first, self.letters[self.offsets[first] + depth]

    def one_edit_away(self, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a key that are one edit apart and share the
        first ``exact`` letters of the query."""
        letters, offsets = code_points(queries)
        letters = np.append(letters, 0)
        size = np.diff(offsets)

        def letter(q: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where((at >= 0) & (at < size[q]), letters[np.clip(offsets[q] + at, 0, len(letters) - 1)], -1)

        # A row holds the edits between the prefix and depth - 1, depth and depth + 1 letters of the query.
        q, low, high = np.arange(len(queries)), np.zeros(len(queries), np.int64), np.full(len(queries), len(self.sizes))
        row = np.tile(np.array([FAR, 0, 1], np.int8), (len(queries), 1))
        alive, depth, found = np.arange(len(self.sizes)), 0, []
        while len(q):
            ends = self.sizes[low] == depth
            behind = size[q] - depth
            near = ends & (np.abs(behind) <= 1)
            near[near] = row[near, behind[near] + 1] == 1
            found.append((q[near], low[near]))
            low = low + ends
            alive = alive[self.sizes[alive] > depth]
            first, letter_of = self.branches(depth, alive)
            begin, end = np.searchsorted(first, low), np.searchsorted(first, high)
            fixed = exact[q] > depth
            if fixed.any():
                # Branches of a prefix stand in the order of their letters: look up the one wanted.
                base = np.searchsorted(first, low[fixed])
                wanted = letter(q[fixed], np.full(int(fixed.sum()), depth))
                begin[fixed] = _within(letter_of, base, end[fixed], wanted)
                end[fixed] = np.minimum(end[fixed], begin[fixed] + (begin[fixed] < end[fixed]))
                hit = begin[fixed] < end[fixed]
                hit[hit] = letter_of[begin[fixed][hit]] == wanted[hit]
                end[fixed] = np.where(hit, end[fixed], begin[fixed])
            count = end - begin
            at = ranges(begin, count)
            above = np.repeat(np.arange(len(q)), count)
            stop = np.append(first, len(self.sizes))[at + 1]
            low, high = first[at], np.minimum(stop, high[above])
            q, old, own = q[above], row[above], letter_of[at]
            a = np.minimum(old[:, 0] + (own != letter(q, np.full(len(q), depth - 1))), old[:, 1] + 1)
            b = np.minimum(np.minimum(old[:, 1] + (own != letter(q, np.full(len(q), depth))), old[:, 2] + 1), a + 1)
            c = np.minimum(old[:, 2] + (own != letter(q, np.full(len(q), depth + 1))), b + 1)
            depth += 1
            row = np.minimum(np.stack([a, b, c], 1), FAR).astype(np.int8)
            row[size[q] < depth - 1, 0] = FAR
            row[size[q] < depth, 1] = FAR
            row[size[q] < depth + 1, 2] = FAR
            close = row.min(1) < FAR
            q, low, high, row = q[close], low[close], high[close], row[close]
        pairs = [np.concatenate(x) for x in zip(*found, strict=True)]
        return pairs[0], pairs[1]


def _within(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The first place in each slice whose value is at least the wanted one."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        less = open_ & (values[np.minimum(middle, len(values) - 1)] < wanted)
        low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
    return low


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int32), offsets


def halves(size: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """How many letters of a query a word must share: the first half, or from
    the end what follows it; one more for the mark before each key."""
    return np.where(backward, size - size // 2, size // 2) + 1


def _within_one_edit(prefix: str, word: str) -> bool:
    """Whether some start of ``word`` is at most one edit from ``prefix``."""
    at = next((i for i, (a, b) in enumerate(zip(prefix, word, strict=False)) if a != b), None)
    if at is None:
        return len(prefix) <= len(word) + 1
    rest = prefix[at + 1 :]
    return word.startswith((rest, prefix[at:]), at + 1) or word.startswith(rest, at)


def routed(keys: DataFrame, lows: list[str], highs: list[str], numbers: list[int]) -> DataFrame:
    """Send each key, as a query, to the ranges that may hold words near it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, to = [], []
            for i, key in enumerate(batch.column("key").to_pylist()):
                size = len(key) - 1
                half = key[: (size - size // 2 if key[0] == BACKWARD else size // 2) + 1]
                first = max(0, bisect_right(lows, half) - 1)
                last = bisect_right(lows, half + "\U0010ffff") - 1
                for r in range(first, last + 1):
                    if highs[r] < half:
                        continue
                    if first < r < last:
                        low, high = lows[r], highs[r]
                        same = next((j for j, (a, b) in enumerate(zip(low, high, strict=False)) if a != b), min(len(low), len(high)))
                        if not _within_one_edit(low[:same], key):
                            continue
                    row.append(i)
                    to.append(numbers[r])
            yield pa.RecordBatch.from_pydict({"range": pa.array(to, pa.int32()), "key": batch.column("key").take(pa.array(row, pa.int64()))})

    return keys.select("key").mapInArrow(run, "range int, key string")


def near_in_range(words: pa.Table, queries: pa.Table) -> pa.Table:
    """For each query, how many words of one range are near and the most frequent of them."""
    order = np.argsort(words.column("key").to_numpy(), kind="stable") if words.num_rows else []
    words = words.take(pa.array(order, pa.int64()))
    keys, counts = words.column("key").to_pylist(), words.column("n").to_numpy()
    asked = sorted(queries.column("key").to_pylist(), key=len)
    result = []
    if keys and asked:
        list_, plain = SortedWords(keys), [k[1:] if k[0] == FORWARD else k[:0:-1] for k in keys]
        rank = np.empty(len(keys), np.int64)
        rank[sorted(range(len(keys)), key=plain.__getitem__)] = np.arange(len(keys))
        for at in range(0, len(asked), QUERIES):
            part = asked[at : at + QUERIES]
            backward = np.array([k[0] == BACKWARD for k in part])
            q, w = list_.one_edit_away(part, halves(np.array([len(k) - 1 for k in part]), backward))
            # Words that share the first half too were found by the other order.
            new = np.array([not backward[a] or plain[b][: (len(part[a]) - 1) // 2] != part[a][:0:-1][: (len(part[a]) - 1) // 2]
                            for a, b in zip(q.tolist(), w.tolist(), strict=True)], bool)
            q, w = q[new], w[new]
            best = np.lexsort((rank[w], -counts[w], q))
            q, w = q[best], w[best]
            first = np.flatnonzero(np.concatenate([[True], q[1:] != q[:-1]])) if len(q) else np.zeros(0, np.int64)
            for a, b, n in zip(q[first].tolist(), w[first].tolist(), np.diff(first, append=len(q)).tolist(), strict=True):
                key = part[a]
                result.append((key[1:] if key[0] == FORWARD else key[:0:-1], n, int(counts[b]), plain[b]))
    columns = zip(*result, strict=True) if result else [[]] * 4
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["word", "n_near", "near_n", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near ones: ``word``, ``n_near``, and the most frequent
    near word with its count, ``near`` and ``near_n`` (ties: the first in order).

    ``words``: different words and their counts ``n``, as a stored table. The
    driver gets two words for each range of about ``RANGE_WORDS`` words.
    """
    keys = words.select(F.concat(F.lit(FORWARD), "word").alias("key"), "n").union(
        words.select(F.concat(F.lit(BACKWARD), F.reverse("word")), "n"))
    parts = max(1, math.ceil(2 * words.count() / RANGE_WORDS))
    cut = materialize(keys.repartitionByRange(parts, "key").withColumn("range", F.spark_partition_id()), "word-ranges")
    edges = cut.groupBy("range").agg(F.min("key").alias("low"), F.max("key").alias("high")).orderBy("low").collect()
    asked = routed(cut, [x.low for x in edges], [x.high for x in edges], [x.range for x in edges])
    found = cut.groupBy("range").cogroup(asked.groupBy("range")).applyInArrow(near_in_range, FOUND)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near", "near_n")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.near", "best.near_n")


def with_roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last word, ``root``.

    Every round doubles the steps taken, so a few rounds do for any chain.
    """
    steps, held = forms.select("word", F.col("form").alias("root")).where("root IS NOT NULL"), ExitStack()
    while True:
        follows = ExitStack()
        steps = follows.enter_context(stored_table(steps, "word-roots"))
        held.close()
        held = follows
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ahead.join(steps, "root", "left_semi").isEmpty():
            break
        steps = steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    with held:
        return materialize(forms.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word")), "word-forms")


def spelling_forms(occurrences: DataFrame, word: str = "word", least: int = 3, shortest: int = 5) -> DataFrame:
    """Find the usual spelling of every word.

    ``occurrences`` has one row for each time that a word occurs; missing words
    are left out. Words of at least ``shortest`` letters that occur ``least``
    times count. A word's ``form`` is the most frequent word one edit away, if
    that occurs at least twice as often. Returns ``word``, ``form``, ``root`` (the end
    of the chain of forms), ``n``, ``n_near`` (words one edit away) and
    ``form_n``. No words give no rows.
    """
    counted = (occurrences.where(F.length(word) >= shortest).groupBy(F.col(word).alias("word"))
               .agg(F.count("*").alias("n")).where(F.col("n") >= least))
    with stored_table(counted, "word-counts") as words:
        is_form = F.col("near_n") >= 2 * F.col("n")
        with intermediate_tables(words.sparkSession):
            near = words.join(near_words(words), "word", "left").select(
                "word", F.when(is_form, F.col("near")).alias("form"), "n",
                F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n"))
            forms = ExitStack()
            table = forms.enter_context(stored_table(near, "near-words"))
        with forms:
            return with_roots(table).select("word", "form", "root", "n", "n_near", "form_n")
