"""Compress vectors to one byte for each quarter, by k-means with adaptive bounds.

Vectors become integers, so that distances, means and ties are exact. Each
quarter has a codebook of its own. A round assigns every quarter to the nearest
entry and then moves the entries to the means of what they got.

Most quarters keep their entry from round to round. The stored table therefore
holds, for each quarter, its ``b`` closest entries with lower bounds on their
distances, in rising order, and one outer bound for all other entries. When
entries move, the bounds shrink by as much. Only a quarter whose own entry isn't
surely closer than a bound is compared again: with the entries whose bounds it
reaches, or with the whole codebook if it reaches the outer one. After each
round, ``b`` falls to what most vectors needed.
"""

from __future__ import annotations

import contextlib
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mandi.llm.arrow_text import with_columns
from mandi.session import materialize, stored_table

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
CLOSEST = 16  # entries with a bound of their own at first
ENOUGH = 0.98  # share of the vectors whose bounds must do in the next round
LARGEST = 1 << 20  # of an integer component: sums of squares stay exact in doubles
CHUNK = 4096
SLACK = 1e-3  # what rounding of bounds may amount to
STATE = ("__whole", "__near", "__lower", "__outer", "__needed")


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Vectors without missing, non-finite or huge components."""
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / SCALE, F.lit(False))))


def integers(column: pa.Array) -> np.ndarray:
    """Components times 1024, rounded down."""
    rows = len(column)
    values = pc.list_flatten(column).cast(pa.float64()).to_numpy(zero_copy_only=False)
    return np.floor(values * SCALE).astype(np.int64).reshape(rows, -1) if rows else np.zeros((0, PARTS), np.int64)


def squared(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``x`` to all entries; whole numbers in doubles."""
    x, entries = x.astype(np.float64), entries.astype(np.float64)
    return (x * x).sum(1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(1)


def ranked(x: np.ndarray, entries: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``keep`` nearest entries of each row in order, ties to the lower
    index, their distances, and the least distance of all others."""
    far = squared(x, entries)
    order = np.argsort(far, axis=1, kind="stable")
    rest = np.sqrt(np.take_along_axis(far, order[:, keep : keep + 1], 1)[:, 0]) if keep < len(entries) else np.full(len(x), np.inf)
    near = order[:, :keep]
    return near, np.sqrt(np.take_along_axis(far, near, 1)), rest


def reassign(x: np.ndarray, entries: np.ndarray, moved: np.ndarray, near: np.ndarray, lower: np.ndarray, outer: np.ndarray) -> tuple[np.ndarray, ...]:
    """Assign one quarter of some vectors after the entries have moved.

    ``near[:, 0]`` is the entry that each row has. Returns new neighbours, lower
    bounds and outer bounds, and how many neighbours each row needed (one more
    than there are, if it needed all entries).
    """
    keep = near.shape[1]
    outer = outer - moved.max()
    lower = np.minimum(lower - moved[near], outer[:, None])
    own = np.sqrt(((x - entries[near[:, 0]]) ** 2).sum(1).astype(np.float64))
    lower[:, 0] = own
    lower[:, 1:] = np.minimum.accumulate(lower[:, :0:-1], axis=1)[:, ::-1]
    needed = 1 + (lower[:, 1:] <= own[:, None] + SLACK).sum(1)
    needed[outer <= own + SLACK] = keep + 1
    near = near.copy()

    some = np.flatnonzero((needed > 1) & (needed <= keep))
    if len(some):
        wide = int(needed[some].max())
        close = np.sort(near[some, :wide], axis=1)  # ties go to the lower index
        far = np.sqrt(((x[some, None, :] - entries[close]) ** 2).sum(2).astype(np.float64))
        order = np.argsort(far, axis=1, kind="stable")
        near[some, :wide], lower[some, :wide] = np.take_along_axis(close, order, 1), np.take_along_axis(far, order, 1)
    every = np.flatnonzero(needed > keep)
    if len(every):
        near[every], lower[every], outer[every] = ranked(x[every], entries, keep)
    return near, lower, outer, needed


def _packed(values: np.ndarray) -> pa.Array:
    """One binary value for each row of an array."""
    values = np.ascontiguousarray(values)
    width = values.nbytes // max(1, len(values))
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer((np.arange(len(values) + 1) * width).astype(np.int32)), pa.py_buffer(values)])


def _unpacked(column: pa.Array, kind: str, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


def assigned(table: DataFrame, vector: str, codebook: np.ndarray, moved: np.ndarray | None, keep: int, had: int) -> DataFrame:
    """Assign every quarter to its nearest entry and renew the stored bounds.

    ``codebook``: quarter, entry, component. ``moved``: how far each entry went
    since the last round (none in the first). ``keep`` of the ``had`` bounds go on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, CHUNK) for b in batches for i in range(0, b.num_rows, CHUNK)):
            if moved is None:
                whole = integers(batch.column(vector)).astype(np.int32)
            else:
                whole = _unpacked(batch.column("__whole"), "<i4", -1)
                near, lower = _unpacked(batch.column("__near"), "u1", PARTS, had), _unpacked(batch.column("__lower"), "<f8", PARTS, had)
                outer = _unpacked(batch.column("__outer"), "<f8", PARTS)
            cut = whole.reshape(batch.num_rows, PARTS, -1).astype(np.int64)
            found = []
            for i in range(PARTS):
                if moved is None:
                    found.append((*ranked(cut[:, i], codebook[i], keep), np.ones(batch.num_rows, np.int64)))
                else:
                    rest = np.minimum(outer[:, i], lower[:, i, keep]) if keep < had else outer[:, i]
                    found.append(reassign(cut[:, i], codebook[i], moved[i], near[:, i, :keep].astype(np.int64), lower[:, i, :keep], rest))
            near, lower, outer, needed = (np.stack(x, 1) for x in zip(*found, strict=True))
            yield with_columns(batch, __whole=_packed(whole.astype("<i4")), __near=_packed(near.astype("u1")), __lower=_packed(lower.astype("<f8")),
                               __outer=_packed(outer.astype("<f8")), __needed=pa.array(needed.max(1).astype(np.int32)))

    plain = [field for field in table.schema if field.name not in STATE]
    state = [T.StructField(name, T.IntegerType() if name == "__needed" else T.BinaryType()) for name in STATE]
    return table.mapInArrow(run, T.StructType([*plain, *state]))


def means(table: DataFrame, codebook: np.ndarray) -> np.ndarray:
    """Each entry's mean over the quarters that it got, rounded down.

    Tasks add up their own rows first. The driver gets one row for each entry
    in use, with as many numbers as a quarter has components.
    """
    width = codebook.shape[2]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(codebook.shape, np.int64), np.zeros(codebook.shape[:2], np.int64)
        for batch in batches:
            cut = _unpacked(batch.column("__whole"), "<i4", PARTS, width).astype(np.int64)
            own = _unpacked(batch.column("__near"), "u1", PARTS, -1)[:, :, 0]
            for i in range(PARTS):
                np.add.at(total[i], own[:, i], cut[:, i])
                count[i] += np.bincount(own[:, i], minlength=count.shape[1])
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_pydict({
            "part": part.astype(np.int32), "entry": entry.astype(np.int32), "n": count[part, entry],
            "total": pa.array(list(total[part, entry]), pa.list_(pa.int64()))})

    sums = table.select("__whole", "__near").mapInArrow(add_up, "part int, entry int, n long, total array<long>")
    rows = (sums.select("part", "entry", "n", F.posexplode("total").alias("at", "x"))
            .groupBy("part", "entry", "at").agg((F.sum("x").alias("x")), F.sum("n").alias("n")).collect())
    codebook = codebook.copy()
    for row in rows:
        codebook[row.part, row.entry, row["at"]] = row.x // row.n
    return codebook


def first_codebook(vectors: DataFrame, key: str, vector: str) -> np.ndarray:
    """The quarters of the vectors with the smallest keys, ENTRIES at most."""
    first = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")).orderBy("key", "vector").limit(ENTRIES).toArrow()
    whole = integers(first.column("vector").combine_chunks())
    return whole.reshape(len(whole), PARTS, -1).transpose(1, 0, 2)


def compress(vectors: DataFrame, key: str, vector: str) -> tuple[DataFrame, np.ndarray]:
    """Compress vectors; returns them with their codes, and the codebooks.

    Adds ``code``, the entry of each quarter as two hex digits, and ``error``,
    the sum of squared distances (earlier columns of these names are replaced).
    Rows whose vector is missing, or has missing, non-finite or huge components
    (1024 in absolute value and more), are left out. All vectors must have the same length, a
    multiple of four; others raise an error. Repeated rows count as often as they
    occur. An empty table gives no rows and empty codebooks.
    """
    vectors = usable(vectors.drop("code", "error"), vector)
    sizes = [row[0] for row in vectors.select(F.size(vector)).distinct().limit(2).collect()]
    if len(sizes) > 1 or any(size % PARTS for size in sizes):
        raise ValueError(f"vectors must have one length, a multiple of {PARTS}; found {sizes}")
    plain = T.StructType([*vectors.schema, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    if not sizes:
        return vectors.sparkSession.createDataFrame([], plain), np.zeros((PARTS, 0, 0), np.int64)

    codebook = first_codebook(vectors, key, vector)
    keep = had = min(CLOSEST, codebook.shape[1])
    table, moved, held = vectors, None, contextlib.ExitStack()
    for _ in range(ROUNDS):
        follows = contextlib.ExitStack()
        table = follows.enter_context(stored_table(assigned(table, vector, codebook, moved, keep, had), "vector-bounds"))
        held.close()
        held, had = follows, keep
        renewed = means(table, codebook)
        moved = np.sqrt(((renewed - codebook) ** 2).sum(2).astype(np.float64))
        codebook = renewed
        needed = sorted((row["__needed"], row["count"]) for row in table.groupBy("__needed").count().collect())
        total, seen = sum(n for _, n in needed), 0
        for most, n in needed:
            seen += n
            if seen >= ENOUGH * total:
                keep = min(had, max(2, most)) if moved is not None and len(needed) > 1 else had
                break

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = _unpacked(batch.column("__whole"), "<i4", PARTS, codebook.shape[2]).astype(np.int64)
            own = _unpacked(batch.column("__near"), "u1", PARTS, -1)[:, :, 0]
            error = sum(((cut[:, i] - codebook[i][own[:, i]]) ** 2).sum(1) for i in range(PARTS))
            yield with_columns(batch, STATE, code=pa.array([bytes(x).hex() for x in own]), error=pa.array(error))

    final = materialize(assigned(table, vector, codebook, moved, keep, had).mapInArrow(codes, plain), "vector-codes")
    held.close()
    return final, codebook


def codebook_digest(codebook: np.ndarray) -> str:
    """SHA-256 of all components by quarter, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebook.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress all embeddings and return, for each, its code, its error and the
    error of all vectors with the same label."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    coded, codebook = compress(vectors, "vec_id", "embedding")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebook)).alias("codebooks_sha256")))
