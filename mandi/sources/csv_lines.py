"""Read large CSV files with many tasks and number their records.

A field in quotes may hold line breaks, so a reader that starts in the middle of a
file can't know whether it stands inside a field, and Spark's own reader gives
such a file to a single task. Here the lines are read in blocks. Each block counts
its quotes; the sum of all blocks before tells whether a block starts inside a
field, and which number its first record has. Records on several lines are put together by number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mandi.sources.tables import LANDING_LINEAGE_COLUMNS

_LINES = "value string, file string, block long, arrived timestamp, at long, quotes int, inside int, outer long, inner long"


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add, within each block: the line's place and quotes, whether an odd number of quotes
    stands before it, and how many lines up to it have an even or an odd number before them."""
    last, held = None, np.zeros(4, np.int64)  # place, quotes, even and odd lines so far
    for batch in batches:
        names = pc.binary_join_element_wise(batch.column("file"), batch.column("block").cast(pa.string()), "\n").to_pylist()
        quotes = pc.count_substring(batch.column("value"), '"').fill_null(0).to_numpy().astype(np.int64)
        cuts = [0, *(i for i in range(1, len(names)) if names[i] != names[i - 1]), len(names)]
        columns = []
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b == a:
                continue
            if names[a] != last:
                last, held = names[a], np.zeros(4, np.int64)
            before = held[1] + np.cumsum(quotes[a:b]) - quotes[a:b]
            inside = before % 2
            found = np.stack([held[0] + np.arange(b - a), inside, held[2] + np.cumsum(1 - inside), held[3] + np.cumsum(inside)])
            held = np.array([found[0, -1] + 1, before[-1] + quotes[b - 1], found[2, -1], found[3, -1]])
            columns.append(found)
        at, inside, outer, inner = np.concatenate(columns, 1) if columns else np.zeros((4, 0), np.int64)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(at), pa.array(quotes.astype(np.int32)), pa.array(inside.astype(np.int32)), pa.array(outer), pa.array(inner)],
            names=[*batch.schema.names, "at", "quotes", "inside", "outer", "inner"])


def numbered_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text, header lines and empty lines left out.

    Returns ``record``, ``src_file``, ``src_row``, which grows with the name of the file and the
    position in it, and ``ingest_ts``, the time at which the file was written.
    One task looks at one row for each block that Spark reads (128 MB by default).
    """
    where = F.col("_metadata")
    lines = spark.read.option("lineSep", "\n").format("text").load(path).select(
        "value", where["file_path"].alias("file"), where["file_block_start"].alias("block"),
        where["file_modification_time"].alias("arrived")).mapInArrow(_count_quotes, _LINES)

    blocks = lines.groupBy("file", "block").agg(
        F.sum("quotes").alias("quotes"), F.max("outer").alias("outer"), F.max("inner").alias("inner"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("opens_inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
    blocks = blocks.withColumn("starts", F.when(F.col("opens_inside"), F.col("inner")).otherwise(F.col("outer")))
    above = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("above", F.coalesce(F.sum("starts").over(above), F.lit(0)))
    blocks = blocks.select("file", "block", "opens_inside", "above", F.min("above").over(Window.partitionBy("file")).alias("header"))

    # One small row for each block: the lines themselves needn't move.
    lines = lines.join(F.broadcast(blocks), ["file", "block"]).select(
        "file", "arrived", "block", "at", "value", "header",
        (F.col("above") + F.when(F.col("opens_inside"), F.col("inner")).otherwise(F.col("outer"))).alias("src_row"),
        ((F.col("inside") == F.col("opens_inside").cast("int")) & (F.col("quotes") % 2 == 0)).alias("whole"))
    lines = lines.where(F.col("src_row") > F.col("header") + 1)
    pieces = F.array_sort(F.collect_list(F.struct("block", "at", "value")))
    joined = (lines.where(~F.col("whole")).groupBy("file", "src_row").agg(F.max("arrived").alias("arrived"), pieces.alias("pieces"))
              .select("file", "src_row", "arrived", F.array_join(F.col("pieces.value"), "\n").alias("value")))
    records = lines.where("whole").select("file", "src_row", "arrived", "value").unionByName(joined)
    return records.select(F.regexp_replace("value", r"\r\z", "").alias("record"), F.col("file").alias("src_file"),
                          "src_row", F.col("arrived").alias("ingest_ts")).where(F.col("record") != "")


def read_numbered_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The columns of CSV files with a header line, as in ``schema``, and the file,
    number and arrival time of each record. White space and line breaks in fields stay."""
    options = {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    records = numbered_records(spark, path)
    ddl = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    return records.withColumn("fields", F.from_csv("record", ddl, options)).select("fields.*", *LANDING_LINEAGE_COLUMNS)
