"""Find near copies: an n-gram Jaccard join by MinHash banding.

Each text becomes its set of five-word n-grams. Texts with equal sets are one
class from the start. MinHash signatures are cut into bands, their number and
width chosen for the wanted recall, and texts meet by band hash. The texts of a
bucket are compared on their full sets, many at once and in blocks of bounded
size, so that a bucket may hold any number of them. No pairs leave a task: it
reports which texts hang together, and later, how many partners each one has.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mandi.llm.arrow_text import binary_column, list_column, mix, slices, span_hash, text_bytes, word_spans
from mandi.session import materialize

BLOCK_TEXTS = 512
N_WORDS, SIMILARITY, RECALL = 5, 0.8, 0.999
MAX_HASHES = 128


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Number of bands and hashes in each, the widest bands that ``hashes`` allow
    while pairs at ``similarity`` share a band with probability ``recall``."""
    best = None
    for rows in range(1, hashes + 1):
        hit = similarity**rows
        bands = math.ceil(math.log(1 - recall) / math.log(1 - hit)) if hit < 1 else 1
        if bands * rows <= hashes:
            best = bands, rows
    if best is None:
        raise ValueError("too few hashes for this recall")
    return best


def gram_sets(data: np.ndarray, offsets: np.ndarray, n: int = N_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The sorted n-gram hashes of every text and the offsets of the sets.

    A text of fewer than ``n`` words has one n-gram, all its words; a text
    without words has none.
    """
    starts, ends, parts = word_spans(data, offsets)
    words = span_hash(data, starts, ends)
    count = np.diff(parts)
    text = np.repeat(np.arange(len(count)), count)
    grams, left = np.zeros(len(words), np.uint64), np.repeat(parts[1:], count) - np.arange(len(words))
    for i in range(n):
        inside = np.flatnonzero(left > i)
        grams[inside] = mix(grams[inside] + words[inside + i])
    first = np.arange(len(words)) == np.repeat(parts[:-1], count)
    full = (left >= n) | first
    sets = np.sort(text[full].astype(np.uint64) << np.uint64(32) | grams[full] >> np.uint64(32))
    if len(sets):
        sets = sets[np.concatenate([[True], sets[1:] != sets[:-1]])]
    return (sets & np.uint64(0xFFFFFFFF)).astype(np.uint32), np.searchsorted(sets, np.arange(len(count) + 1, dtype=np.uint64) << np.uint64(32))


def band_hashes(sets: np.ndarray, offsets: np.ndarray, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """For every non-empty set, a hash of the whole set and one for each band."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    wide, rng = sets.astype(np.uint64), np.random.default_rng(1)
    whole = mix(np.add.reduceat(mix(wide + np.uint64(1)), starts)) if len(starts) else np.zeros(0, np.uint64)
    found = np.zeros((len(starts), bands), np.uint64)
    for band in range(bands if len(starts) else 0):
        found[:, band] = band
        for factor, shift in rng.integers(1, 1 << 63, (rows, 2), np.uint64):
            least = np.minimum.reduceat(wide * (factor | np.uint64(1)) + shift, starts)
            found[:, band] = mix(found[:, band] + least)
    return whole.view(np.int64), found.view(np.int64)


def signatures(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``node`` (equal for equal n-gram sets, NULL without words),
    ``bands`` and ``grams`` of every text."""
    bands, rows = choose_bands()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets, offsets = gram_sets(*text_bytes(part.column("text")))
            whole, found = band_hashes(sets, offsets, bands, rows)
            full = np.diff(offsets) > 0
            nodes = np.zeros(len(full), np.int64)
            nodes[full] = whole
            at = np.concatenate([[0], np.cumsum(full * bands)])
            yield pa.RecordBatch.from_pydict({
                "key": part.column("key"), "node": pa.array(nodes, mask=~full), "bands": list_column(found.ravel(), at), "grams": binary_column(sets, offsets)})

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), *T.StructType.fromDDL("node long, bands array<long>, grams binary")])
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema)


def partners(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets are similar to which, as a table of flags."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, at, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # N-grams of a single set tell nothing about two.
    column = np.cumsum(count > 1) - 1
    held = count[at] > 1
    owner, at = owner[held], column[at[held]]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(at[-1]) + 1 if len(at) else 0, 4096):
        a, b = np.searchsorted(at, (start, start + 4096))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[a:b], at[a:b] - start] = 1
        shared += held @ held.T
    size = np.array([len(x) for x in sets])
    alike = shared >= similarity * (size[:, None] + size - shared) - 1e-3
    np.fill_diagonal(alike, False)
    return alike


def least_linked(alike: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The least node that each one is linked to, over any number of links."""
    label = nodes.copy()
    while True:
        least = np.minimum(label, np.where(alike, label, np.iinfo(np.int64).max).min(1))
        if (least == label).all():
            return label
        label = least


def compare(groups: DataFrame, sets: DataFrame, judge: Callable, schema: str, similarity: float) -> DataFrame:
    """Compare all texts of each group (``group``, ``node``) in blocks.

    A group of more than ``BLOCK_TEXTS`` texts is cut into parts, and each two
    parts meet in a task of their own. ``judge(nodes, copies, alike)`` gets the
    similar pairs of one block and gives columns for ``schema``.
    """
    names = [f.name for f in T.StructType.fromDDL(schema)]

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes, part = (table.column(c).to_numpy() for c in ("node", "part"))
        alike = partners([np.frombuffer(x.as_buffer(), "<u4") for x in table.column("grams")], similarity)
        if table.column("one")[0] != table.column("other")[0]:
            alike &= part[:, None] != part
        return pa.table(list(map(pa.array, judge(nodes, table.column("copies").to_numpy(), alike))), names=names)

    size = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("parts"), F.count("*").alias("size")).where("size > 1")
    members = groups.join(size, "group").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    members = members.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    members = members.select("group", "node", "part", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("other"))
    return members.join(sets, "node").groupBy("group", "one", "other").applyInArrow(run, schema)


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that links (``node``, ``label``) lead to, for each node.

    Alternates between linking a node's larger and its smaller neighbours to
    the least of them, until all that is left are stars. Only minima are
    grouped, so a node may have any number of neighbours.
    """
    edges = materialize(edges.distinct(), "links")
    while True:
        both = edges.union(edges.select("label", "node"))
        least = both.groupBy("node").agg(F.least(F.min("label"), F.col("node")).alias("least"))
        large = both.join(least, "node").where("label > node").select(F.col("label").alias("node"), F.col("least").alias("label")).distinct()
        lower = large.groupBy("node").agg(F.min("label").alias("least"))
        small = large.join(lower, "node")
        small = small.select("node", F.col("least").alias("label")).union(small.where("label > least").select(F.col("label").alias("node"), F.col("least").alias("label")))
        new = materialize(small.where("node <> label").distinct(), "links")
        # Stars: every node has one label, and no label is a node.
        if new.groupBy("node").count().where("count > 1").isEmpty() and new.join(new.select(F.col("label").alias("node")).distinct(), "node", "left_semi").isEmpty():
            return new
        edges = new


def classes(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The class of near copies that each document belongs to.

    Returns ``key``, ``class_id`` (the least key in the class) and ``n_links``
    (how many other documents are so similar to this one, copies included). Texts without words are classes of their own without links. Rows
    that repeat a key are copies like others.
    """
    signed = materialize(signatures(docs, key, text), "signatures")
    texts = signed.where("node is not null")
    buckets = texts.select("node", F.explode("bands").alias("group")).distinct()
    met = buckets.join(buckets.groupBy("group").count().where("count > 1"), "group", "left_semi")
    counts = texts.groupBy("node").agg(F.count("*").alias("copies"), F.min("key").alias("least"))
    sets = texts.join(met.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.first("grams").alias("grams"))
    sets = materialize(sets.join(counts.select("node", "copies"), "node"), "gram-sets")

    def hang_together(nodes: np.ndarray, copies: np.ndarray, alike: np.ndarray) -> tuple:
        label = least_linked(alike, nodes)
        return nodes[label < nodes], label[label < nodes]

    def count_partners(nodes: np.ndarray, copies: np.ndarray, alike: np.ndarray) -> tuple:
        return nodes, (alike * copies).sum(1)

    labels = components(compare(met, sets, hang_together, "node long, label long", similarity))
    groups = labels.select(F.col("label").alias("group"), "node").union(labels.select("label", "label").distinct())
    links = compare(groups, sets, count_partners, "node long, links long", similarity).groupBy("node").agg(F.sum("links").alias("links"))
    nodes = counts.join(labels, "node", "left").join(links, "node", "left").select(
        "node", "least", F.coalesce("label", "node").alias("label"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    first = nodes.groupBy("label").agg(F.min("least").alias("class_id"))
    named = nodes.join(first, "label").select("node", "class_id", "n_links")
    return signed.select("key", "node").join(named, "node", "left").select(
        F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near copies: of each class, the least key stays.

    Rows that share a key stay or go together; rows without a key stay.
    """
    gone = classes(docs, key, text).where(F.col(key) != F.col("class_id")).select(key).distinct()
    return docs.join(gone, key, "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents: the class and number of links of each."""
    return classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
