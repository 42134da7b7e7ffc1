"""Session helpers: where jobs put the folders they create."""

from __future__ import annotations

import contextlib
import contextvars
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders stored by ``materialize`` inside the innermost open
# ``intermediate_tables`` block of this thread (None outside any block).
_STORED: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("stored_tables", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that need a place for lineage cuts or intermediate tables use this
    folder, which every executor can reach; a machine-local temporary folder
    would not survive the loss of that machine.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder name under the shared folder for one run of ``job``."""
    return f"{shared_folder(spark)}/mandi-runs/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Store ``df`` as a Parquet table in a new folder under the shared
    checkpoint folder and return the stored table.

    This cuts the lineage like ``checkpoint()``, but runs the plan once
    (an eager RDD checkpoint computes it twice unless cached) and stores
    columnar files that later scans can prune. A lost executor re-reads
    the files instead of replaying the plan.
    """
    path = run_folder(df.sparkSession, label)
    stored = _STORED.get()
    if stored is not None:
        # Recorded before writing, so a write that fails half-way is removed too.
        stored.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextlib.contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Delete, when the block ends, every table ``materialize`` stored in it.

    For jobs that write their results elsewhere before the block ends: their
    intermediate tables (as large as the input for the de-duplicated lines)
    are then no longer read by anything, and would otherwise pile up in the
    shared folder with every run. Only folders made inside the block are
    removed.
    """
    stored: list[str] = []
    token = _STORED.set(stored)
    try:
        yield
    finally:
        _STORED.reset(token)
        _remove(spark, stored)


@contextlib.contextmanager
def stored_table(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Store ``df`` as ``materialize`` does and remove the table when the block ends.

    For loops that replace one stored table by the next: an ``ExitStack`` for
    each round keeps a table until its successor is written.
    """
    path = run_folder(df.sparkSession, label)
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.parquet(path)
    finally:
        _remove(df.sparkSession, [path])


@contextlib.contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query in the block as soon as it ends.

    For jobs that store several large results one after the other. Otherwise
    Spark keeps all their shuffle files until the JVM collects its garbage.
    """
    before = spark.conf.get(CLEANUP_CONF, None)
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP_CONF)
        else:
            spark.conf.set(CLEANUP_CONF, before)


def _remove(spark: SparkSession, made: list[str]) -> None:
    """Delete folders that this run made itself."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in made:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(conf).delete(folder, True)


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Spread rows round-robin over all cores when the scan produced fewer
    partitions than there are cores.

    A Parquet file is split by row groups, so a small file with few row
    groups (or a small stored result) can leave most cores idle during
    per-row work. On large inputs the scan already has many more splits
    than cores and this is a no-op (no extra shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
