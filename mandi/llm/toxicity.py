"""Score texts for toxicity with a subsequence string kernel.

The kernel of two strings counts the letter sequences of length ``LENGTH`` they
share, gaps allowed but discounted, so that an insult with inserted letters
still resembles itself. A support vector machine learns from labelled texts on
Nyström features: the kernel between a text's words and a few landmark strings.
Landmarks are the words (in scripts without spaces, short strings) that tell toxic
texts from others, as many as there are. Those of a rare language count as well: they
need some texts, not a share of all. For each landmark a text counts by the
logarithm of its words' summed similarity.
Spaces between single letters and marks inside words are skipped, as in
"i d i o t" and "i.d.i.o.t".
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mandi.llm.arrow_text import SPACE, ranges, slices, span_hash, text_bytes, word_spans

LENGTH, DECAY = 4, 0.7
PART = 5  # bytes of the strings taken from text without spaces
ALIKE = 0.5  # less similar words say nothing,
HELD = 0.8  # nor do words without this share of a landmark's letters
TELLING = 5.0  # a landmark is so many times as common in toxic texts,
LEAST_TEXTS = 5  # stands in so many of them,
CHANCE = 16.0  # and is so unlikely to do so by chance (log-likelihood ratio)
SAME = 0.9  # a landmark found to this degree in another adds nothing
# Longer words are taken in pieces that overlap by half.
PIECE = 24
# The machine is fitted on this many labelled texts of either class at most.
SAMPLE = 3000
_SLICE = 12 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[SPACE] = 32
_KEPT = SPACE | (np.arange(256) >= 128)
_KEPT[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


def fold(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters, digits and single spaces of the texts."""
    def keep(which: np.ndarray) -> None:
        nonlocal data, offsets
        offsets = np.concatenate([[0], np.cumsum(which)])[offsets]
        data = data[which]

    keep(_KEPT[data])
    data = _FOLD[data]
    gap = np.concatenate([[True, True], data == 32, [True, True]])
    # A space with single letters on both sides.
    keep(~(gap[2:-2] & ~gap[1:-3] & ~gap[3:-1] & gap[:-4] & gap[4:]))
    return data, offsets


def word_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word, long ones in pieces."""
    starts, ends, parts = word_spans(data, offsets)
    text = np.repeat(np.arange(len(parts) - 1), np.diff(parts))
    pieces = 1 + np.maximum(0, -(-(ends - starts - PIECE) // (PIECE // 2)))
    starts = np.repeat(starts, pieces) + ranges(np.zeros(len(pieces), np.int64), pieces) * (PIECE // 2)
    return starts, np.minimum(np.repeat(ends, pieces), starts + PIECE), np.repeat(text, pieces)


def kernel(strings: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """The subsequence kernel of every string (a row of bytes) with the landmark in the same row.

    Strings are filled up with 1 and landmarks with 0, which match nothing.
    """
    shape = (landmarks.shape[1] + 1, len(strings))
    found = np.zeros(len(strings), np.float32)
    # part[i][k]: sequences of length i in the string so far and k letters of a landmark.
    part = [np.ones(shape, np.float32), *(np.zeros(shape, np.float32) for _ in range(LENGTH - 1))]
    for j in range(strings.shape[1]):
        same = (landmarks.T == strings[:, j]) * np.float32(DECAY**2)
        for k in range(LENGTH - 1, landmarks.shape[1]):
            found += same[k] * part[LENGTH - 1][k]
        for i in range(LENGTH - 1, 0, -1):
            run = np.zeros(len(strings), np.float32)
            part[i] *= np.float32(DECAY)
            for k in range(i - 1, landmarks.shape[1]):
                run *= np.float32(DECAY)
                run += same[k] * part[i - 1][k]
                part[i][k + 1] += run
    return found


def compare(strings: np.ndarray, landmarks: np.ndarray, norm: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which strings resemble which landmarks, and how much (up to 1), by string."""
    letters = np.unique(landmarks[landmarks > 0])
    holds = (landmarks[:, :, None] == letters).sum(1).astype(np.float32)
    least = HELD * holds.sum(1)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
    for at in range(0, len(strings), 4096):
        some = strings[at : at + 4096]
        has = np.zeros((len(some), 256), np.float32)
        has[np.arange(len(some))[:, None], some] = 1
        which, landmark = np.nonzero(has[:, letters] @ holds.T >= least)
        width = int((some[which] != 1).sum(1).max(initial=0))
        value = np.concatenate([np.zeros(0, np.float32), *(
            kernel(some[which[i : i + 4096], :width], landmarks[landmark[i : i + 4096]]) for i in range(0, len(which), 4096))])
        value = np.minimum(value / norm[landmark], 1)
        near = value >= ALIKE
        found.append((which[near] + at, landmark[near], value[near]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


@dataclass
class Machine:
    """Landmarks and what a text's similarity to each of them adds to its margin."""

    landmarks: np.ndarray
    norm: np.ndarray
    weights: np.ndarray
    bias: float


def similarities(data: np.ndarray, offsets: np.ndarray, machine: Machine) -> np.ndarray:
    """For every text and landmark, how much its words resemble it."""
    data, offsets = fold(data, offsets)
    starts, ends, text = word_pieces(data, offsets)
    _, first, which = np.unique(span_hash(data, starts, ends), return_index=True, return_inverse=True)
    size = (ends - starts)[first]
    words = np.ones((len(first), PIECE + 1), np.uint8)
    words[:, 0] = 32
    words[np.repeat(np.arange(len(first)), size), 1 + ranges(np.zeros(len(first), np.int64), size)] = data[ranges(starts[first], size)]
    word, landmark, value = compare(words, machine.landmarks, machine.norm)
    count = np.bincount(word, minlength=len(first))
    begin = np.cumsum(count) - count
    result = np.zeros((len(offsets) - 1, len(machine.landmarks)), np.float32)
    telling = np.flatnonzero(count[which])
    each = ranges(begin[which[telling]], count[which[telling]])
    np.add.at(result, (np.repeat(text[telling], count[which[telling]]), landmark[each]), value[each])
    return np.log1p(result)


def count_landmarks(texts: DataFrame) -> DataFrame:
    """In how many toxic and other texts each possible landmark occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = fold(*text_bytes(part.column("text")))
            # So that every word has a space before it, as landmarks do.
            data, offsets = np.insert(data, offsets[:-1], 32), offsets + np.arange(len(offsets))
            toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            starts, ends, text = word_pieces(data, offsets)
            # Whole words, and short strings from running text without spaces.
            inner = np.where(ends - starts < PIECE, 0, PIECE + 2 - PART)
            begin = np.concatenate([ranges(starts - 1, inner), starts - 1])
            end = np.concatenate([begin[: inner.sum()] + PART, ends])
            text = np.concatenate([np.repeat(text, inner), text])
            long = end - begin >= LENGTH
            begin, end, text = begin[long], end[long], text[long]
            _, first, which = np.unique(span_hash(data, begin, end), return_index=True, return_inverse=True)
            pairs = np.unique(which * len(toxic) + text)
            gram, text = pairs // max(len(toxic), 1), pairs % max(len(toxic), 1)
            letters = data.tobytes()
            yield pa.RecordBatch.from_pydict({
                "gram": pa.array([letters[a:b] for a, b in zip(begin[first], end[first], strict=True)], pa.binary()),
                "toxic": pa.array(np.bincount(gram, toxic[text], len(first))), "all": pa.array(np.bincount(gram, minlength=len(first)))})

    return texts.mapInArrow(run, "gram binary, toxic double, all long").groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))


def pick_landmarks(grams: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Those of the strings that are not found in an earlier one, filled up with 0,
    their kernels with themselves, and their similarities to each other."""
    width = max(map(len, grams))
    rows = np.array([list(x.ljust(width, b"\0")) for x in grams], np.uint8)
    strings = np.where(rows == 0, np.uint8(1), rows)
    norm = kernel(strings, rows)
    picked = []
    found = np.zeros(len(rows), bool)
    for i in range(len(rows)):
        if not found[i]:
            left = np.flatnonzero(~found)
            found[left] = kernel(strings[left], np.broadcast_to(rows[i], (len(left), width))) >= SAME * norm[left]
            picked.append(i)
    rows, norm = rows[picked], norm[picked]
    shared = np.stack([kernel(strings[picked], np.broadcast_to(row, rows.shape)) for row in rows])
    return rows, norm, shared / np.sqrt(norm[:, None] * norm)


def train_machine(features: np.ndarray, toxic: np.ndarray, cost: float = 10.0) -> tuple[np.ndarray, float]:
    """A linear machine with squared hinge loss, by Newton steps.

    The rarer class weighs more, by the root of the classes' ratio.
    """
    x = np.column_stack([features, np.ones(len(features))])
    y = np.where(toxic, 1.0, -1.0)
    share = np.where(toxic, toxic.mean() ** -0.5, (1 - toxic.mean()) ** -0.5) * cost
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(50):
        near = y * (x @ w) < 1
        own = x[near] * share[near, None]
        new = np.linalg.solve(ridge + own.T @ x[near], own.T @ y[near])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> Machine:
    """Learn from the labelled texts whose key fulfils ``learn``.

    Takes up to ``sample`` labelled texts of either class, chosen by a hash of
    their keys. Without a toxic and another text, every text scores 0.
    """
    known = labels.where(learn & F.col("toxic").isNotNull()).select(F.col(key).alias("key"), (F.col("toxic") == 1).alias("toxic")).distinct()
    chosen = [known.where(F.col("toxic") == F.lit(kind)).orderBy(F.xxhash64("key"), "key").limit(sample) for kind in (True, False)]
    # At most 2 * sample short rows.
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen[0].unionByName(chosen[1])), "key").select("text", "toxic")
    counted = count_landmarks(texts)
    totals = known.groupBy("toxic").count().collect()
    size = {row["toxic"]: min(row["count"], sample) for row in totals}
    none = Machine(np.full((1, PART), 32, np.uint8), np.ones(1), np.zeros(1), -10.0)
    if len(size) < 2:
        return none
    rate, other = F.col("toxic") / size[True], (F.col("all") - F.col("toxic")) / size[False]
    telling = rate * F.log((rate + 0.002) / (other + 0.002))
    both, clean = (size[True] + size[False]) / F.col("all"), F.col("all") - F.col("toxic")
    ratio = 2 * (F.col("toxic") * F.log(rate * both) + F.when(clean > 0, clean * F.log(other * both)).otherwise(0))
    apart = (rate > TELLING * other) & (F.col("toxic") >= LEAST_TEXTS) & (ratio > CHANCE)
    best = counted.where(apart).orderBy(telling.desc(), F.length("gram").desc(), "gram").collect()
    if not best:
        return none
    landmarks, norm, alike = pick_landmarks([bytes(row["gram"]) for row in best])
    # Nyström features: similarities divided by the root of the landmarks' own kernel.
    value, vector = np.linalg.eigh(alike.astype(float))
    root = vector / np.sqrt(np.maximum(value, 1e-3)) @ vector.T
    machine = Machine(landmarks, norm, np.zeros(len(landmarks)), 0.0)
    rows = _similarity_rows(texts, machine).toPandas()
    if rows["toxic"].nunique() < 2:
        return none
    weights, bias = train_machine(np.stack(rows["alike"].to_numpy()) @ root, rows["toxic"].to_numpy(bool))
    return Machine(machine.landmarks, machine.norm, root @ weights, bias)


def _similarity_rows(texts: DataFrame, machine: Machine) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=_SLICE):
            found = similarities(*text_bytes(part.column("text")), machine)
            yield pa.RecordBatch.from_pydict({"toxic": part.column("toxic"), "alike": pa.array(list(found), pa.list_(pa.float32()))})

    return texts.mapInArrow(run, "toxic boolean, alike array<float>")


def score_toxicity(docs: DataFrame, machine: Machine, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add the column ``score``, from 0 to 1; from 0.5 on a text counts as toxic.

    Missing and empty texts are scored too. An earlier column of that name is
    replaced. All other columns and rows stay.
    """
    docs = docs.drop(score)
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, _SLICE):
            margin = similarities(*text_bytes(part.column(text)), shared.value) @ shared.value.weights + shared.value.bias
            value = 1 / (1 + np.exp(np.clip(-2 * margin, -50, 50)))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(value, pa.float64())], names=[*part.schema.names, score])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(score, T.DoubleType())]))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents. Labels of one fifth of them, chosen by a checksum of
    their ids, are held out to measure accuracy."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    machine = fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ~held_out)
    return score_toxicity(docs, machine).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
