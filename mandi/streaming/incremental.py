"""Incremental warehouse load from newly landed export files.

A file stream over the landing folder picks up each new Parquet file once,
parses its lines and appends them to ``<out_dir>/parsed_lines``. Spark's file
sink makes that exact: a batch that fails and runs again leaves its lines there
once.

Duplicates, price medians and fill values depend on all lines, not on those
that happened to arrive together: one late line can turn an earlier one into a
duplicate or move a product's median. So once the new files are in, the load
derives the warehouse's new rows from all parsed lines. Any split of the lines
into files, batches and calls gives the same rows. Parsing, the costly part per
line, is done only once for each line.

Every load that found new lines writes a new version, ``<out_dir>/loads/load=<n>``,
with its row counts last. A version without counts was interrupted and is ignored,
so readers always see a whole one. The base warehouse tables are read-only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mandi.operators import warehouse as wh
from mandi.operators.landing import FILE_ORDER
from mandi.operators.pipeline import clean_parsed, parse_lines
from mandi.session import intermediate_tables, materialize, run_folder, spread_if_narrow
from mandi.sources.tables import LANDING, Tables, table_path

ADDED_TABLES = ("time_dim", "customer_dim", "txn_fact", "fact_rejects")
PARSED = "parsed_lines"
COUNTS = "row_counts"


def _folder(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _loads(spark: SparkSession, out_dir: str) -> dict[int, bool]:
    """The numbers of all loads so far, and whether each one was finished."""
    folder, files = _folder(spark, f"{out_dir}/loads")
    if not files.exists(folder):
        return {}
    names = [entry.getPath().getName() for entry in files.listStatus(folder)]
    return {int(name.removeprefix("load=")): files.exists(_folder(spark, f"{out_dir}/loads/{name}/{COUNTS}/_SUCCESS")[0])
            for name in names if name.startswith("load=")}


def latest_load(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the newest finished load, which holds ``<table>_added`` for
    every table of ``ADDED_TABLES``; None before the first."""
    finished = [number for number, done in _loads(spark, out_dir).items() if done]
    return f"{out_dir}/loads/load={max(finished)}" if finished else None


def store_new_rows(parsed: DataFrame, base: Tables, out_dir: str) -> None:
    """Write what the warehouse lacks of all parsed lines: calendar dates, customers
    and transactions, and the refused transactions with their reasons."""
    spark = parsed.sparkSession
    calendar, customers = base.calendar.select(*wh.CALENDAR_COLUMNS), base.customers.select(*wh.CUSTOMER_COLUMNS)

    def store(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{out_dir}/{name}_added")
        return spark.read.parquet(f"{out_dir}/{name}_added")

    with intermediate_tables(spark):
        orders = materialize(clean_parsed(parsed), "cleaned-orders")
        calendar = calendar.unionByName(store(wh.new_calendar_rows(orders, calendar, FILE_ORDER), "time_dim"))
        customers = customers.unionByName(store(wh.new_customer_rows(orders, customers, FILE_ORDER), "customer_dim"))
        rows, type_rejects = wh.typed_fact_rows(orders)
        fresh = wh.new_fact_rows(rows, base.fact, FILE_ORDER)
        checked = materialize(wh.fact_violations(fresh, calendar, customers, base.products), "checked-facts")
        refused = checked.where(F.size("reasons") > 0).select("transaction_id", F.explode("reasons").alias("reason"))
        store(refused.unionByName(type_rejects), "fact_rejects")
        store(checked.where(F.size("reasons") == 0).select(*wh.FACT_COLUMNS), "txn_fact")


def _patterns(spark: SparkSession, folder: str, name: str) -> str:
    """A path pattern for ``name`` in a folder and in its sub-folders of any depth."""
    files = _folder(spark, folder)[1]
    levels = [name]
    while files.globStatus(_folder(spark, f"{folder}/{'*/' * len(levels)}*")[0]):
        levels.append("*/" * len(levels) + name)
    return f"{folder}/{{{','.join(levels)}}}"


def landing_stream(spark: SparkSession, schema: StructType, folder: str, name: str = f"{LANDING}*.parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    """Stream the files that match ``name``, and the part files of folders that
    match it, from a folder and its sub-folders of any depth."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_patterns(spark, folder.rstrip("/"), name))


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    landing_glob: str = f"{LANDING}*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load every landing file available now, then stop.

    ``landing_dir`` defaults to ``data_dir``. Files matching ``landing_glob``,
    and the part files of folders matching it, are picked up in it and in its
    sub-folders of any depth (such as year, month and day). Running again with the same
    ``out_dir`` parses only files that arrived since; without new lines it changes
    nothing. Returns the rows added per table, those of earlier calls included;
    :func:`latest_load` names the folder that holds them.
    """
    out_dir = (out_dir or run_folder(spark, "incremental_load")).rstrip("/")
    schema = spark.read.parquet(table_path(data_dir, LANDING)).schema
    lines = landing_stream(spark, schema, landing_dir or data_dir, landing_glob, files_per_batch)
    query = (parse_lines(lines).writeStream.format("parquet")
             .option("path", f"{out_dir}/{PARSED}")
             .option("checkpointLocation", f"{out_dir}/_stream_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    # The schema is given, since there are no files before the first line.
    parsed = spark.read.schema(parse_lines(spark.createDataFrame([], schema)).schema).parquet(f"{out_dir}/{PARSED}")
    # Lines are only ever added, so an equal number means that none is new.
    n_lines, last = parsed.count(), latest_load(spark, out_dir)
    if last is None or spark.read.parquet(f"{last}/{COUNTS}").first()["n_lines"] != n_lines:
        last = f"{out_dir}/loads/load={max(_loads(spark, out_dir), default=0) + 1}"
        store_new_rows(spread_if_narrow(parsed), Tables(spark, data_dir), last)
        counts = [(name, spark.read.parquet(f"{last}/{name}_added").count(), n_lines) for name in ADDED_TABLES]
        spark.createDataFrame(counts, "table_name string, rows_added long, n_lines long").write.parquet(f"{last}/{COUNTS}")
    return spark.read.parquet(f"{last}/{COUNTS}").select("table_name", "rows_added")
