"""Batch jobs: clean the landing lines, load the warehouse.

Jobs read the six tables of ``data_dir`` and write their results to
``out_dir`` (by default a new run folder under ``spark.checkpoint.dir``);
the inputs are never modified. Each job returns the written tables as
DataFrames read back from storage, so callers see exactly what was stored,
and the intermediate tables a job stored along the way are removed when it
ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandi.operators import duplicates
from mandi.operators import warehouse as wh
from mandi.operators.landing import FILE_ORDER, with_reader_nulls
from mandi.operators.pipeline import clean_orders
from mandi.session import intermediate_tables, materialize, run_folder, spread_if_narrow
from mandi.sources.csv_lines import read_numbered_csv
from mandi.sources.export import CATALOG_SCHEMA, EXPORT_SCHEMA
from mandi.sources.tables import CATALOG_FEED, LANDING, Tables

CLEAN_TABLE = "txn_clean"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the stored table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def _counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, path in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def clean_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the landing lines and store the cleaned order table
    (``<out_dir>/txn_clean``); returns the stored table."""
    out_dir = out_dir or run_folder(spark, "clean_transactions")
    with intermediate_tables(spark):
        return write_table(clean_orders(Tables(spark, data_dir).landing), f"{out_dir}/{CLEAN_TABLE}")


def load_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   copy_fact: bool = True, tables: Tables | None = None) -> DataFrame:
    """Build the next version of the star schema in foreign-key order:
    products (catalog merge), calendar, customers, then transactions.

    New transactions that break a rule (unknown product, value out of range
    for its column type, ...) are written to ``fact_rejects`` with a reason
    instead of being loaded. Returns one row per written table with its
    row count.

    With ``copy_fact`` (the default) the new version is self-contained: its
    ``txn_fact`` holds the existing and the new transactions. The fact table
    is by far the largest, so with ``copy_fact=False`` only the newly
    accepted transactions are written, to ``txn_fact_added``; the new
    version's fact table is then the existing one plus that folder (the same
    layout as the incremental load), and no existing row is copied.

    ``tables`` reads the inputs from elsewhere than ``data_dir``.
    """
    out_dir = (out_dir or run_folder(spark, "load_warehouse")).rstrip("/")
    t = tables or Tables(spark, data_dir)
    fact_table = "txn_fact" if copy_fact else "txn_fact_added"
    paths = {name: f"{out_dir}/{name}" for name in (
        CLEAN_TABLE, "product_dim", "product_rejects", "time_dim", "customer_dim", fact_table,
        "fact_rejects")}

    with intermediate_tables(spark):
        products, product_rejects = wh.merge_catalog(t.products, t.catalog_feed)
        products = write_table(products, paths["product_dim"])
        write_table(product_rejects, paths["product_rejects"])

        # Three loads read the cleaned orders: store them once.
        orders = write_table(clean_orders(t.landing), paths[CLEAN_TABLE])
        calendar = write_table(
            t.calendar.select(*wh.CALENDAR_COLUMNS).unionByName(wh.new_calendar_rows(orders, t.calendar, FILE_ORDER)),
            paths["time_dim"])
        customers = write_table(
            t.customers.select(*wh.CUSTOMER_COLUMNS).unionByName(wh.new_customer_rows(orders, t.customers, FILE_ORDER)),
            paths["customer_dim"])

        rows, type_rejects = wh.typed_fact_rows(orders)
        fresh = wh.new_fact_rows(rows, t.fact, FILE_ORDER)
        checked = materialize(wh.fact_violations(fresh, calendar, customers, products), "checked-facts")
        accepted = checked.where(F.size("reasons") == 0).select(*wh.FACT_COLUMNS)
        refused = checked.where(F.size("reasons") > 0).select(
            "transaction_id", F.explode("reasons").alias("reason"))
        write_table(refused.unionByName(type_rejects), paths["fact_rejects"])
        if copy_fact:
            write_table(t.fact.select(*wh.FACT_COLUMNS).unionByName(accepted), paths["txn_fact"])
        else:
            write_table(accepted, paths["txn_fact_added"])
    return _counts(spark, paths)


class CsvInputs(Tables):
    """The warehouse tables of ``data_dir``, with landing lines and catalog feed
    that were read from CSV files and stored in ``stored``."""

    def __init__(self, spark: SparkSession, data_dir: str, stored: str):
        super().__init__(spark, data_dir)
        self.stored = stored

    @property
    def landing(self) -> DataFrame:
        return spread_if_narrow(self.spark.read.parquet(f"{self.stored}/{LANDING}"))

    @property
    def catalog_feed(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.stored}/{CATALOG_FEED}")


def load_csv_files(spark: SparkSession, export: str, catalog: str, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the warehouse from CSV files: the order export and the catalog feed.

    Both are read once and stored in ``<out_dir>/files``, lines numbered in file
    order and missing-value tokens turned into NULL. Then :func:`load_warehouse` adds
    them to the tables of ``data_dir`` and writes the new version to ``out_dir``. Loading
    the same files on top of that adds nothing. Returns the stored landing lines.
    """
    out_dir = (out_dir or run_folder(spark, "load_csv_files")).rstrip("/")
    lines = write_table(with_reader_nulls(read_numbered_csv(spark, export, EXPORT_SCHEMA)), f"{out_dir}/files/{LANDING}")
    feed = read_numbered_csv(spark, catalog, CATALOG_SCHEMA).drop("src_file", "ingest_ts")
    write_table(feed.withColumnRenamed("src_row", "feed_seq"), f"{out_dir}/files/{CATALOG_FEED}")
    load_warehouse(spark, data_dir, out_dir, tables=CsvInputs(spark, data_dir, f"{out_dir}/files"))
    return lines


def validate_fact_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the fact table into valid rows (``txn_fact_valid``) and rows
    with their broken rules (``txn_fact_rejects``); valid + rejected rows =
    input rows. Returns the row counts of input and both outputs."""
    out_dir = (out_dir or run_folder(spark, "validate_fact")).rstrip("/")
    t = Tables(spark, data_dir)
    with intermediate_tables(spark):
        checked = materialize(wh.fact_violations(t.fact, t.calendar, t.customers, t.products), "checked-facts")
        write_table(checked.where(F.size("reasons") == 0).drop("reasons"), f"{out_dir}/txn_fact_valid")
        write_table(checked.where(F.size("reasons") > 0), f"{out_dir}/txn_fact_rejects")
    return _counts(spark, {"txn_fact_valid": f"{out_dir}/txn_fact_valid",
                           "txn_fact_rejects": f"{out_dir}/txn_fact_rejects"})


def upsert_products_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the merged product table and the rejected feed lines; returns
    the counts of updated, inserted and rejected products."""
    out_dir = (out_dir or run_folder(spark, "upsert_products")).rstrip("/")
    t = Tables(spark, data_dir)
    merged, rejects = wh.merge_catalog(t.products, t.catalog_feed)
    write_table(merged, f"{out_dir}/product_dim")
    rejected = write_table(rejects, f"{out_dir}/product_rejects")
    accepted_ids = (t.catalog_feed.join(rejected.select("feed_seq"), "feed_seq", "left_anti")
                    .select("product_id").distinct())
    known = accepted_ids.join(t.products.select("product_id"), "product_id", "left_semi")
    return (
        known.agg(F.count(F.lit(1)).alias("n")).select(F.lit("updated").alias("outcome"), "n")
        .unionByName(accepted_ids.join(t.products.select("product_id"), "product_id", "left_anti")
                     .agg(F.count(F.lit(1)).alias("n")).select(F.lit("inserted").alias("outcome"), "n"))
        .unionByName(rejected.select("product_id").distinct().agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit("rejected").alias("outcome"), "n"))
    )


def store_merged_products(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the catalog feed and store the result: the new product table, the
    refused feed lines with their reasons, and ``product_counts`` (products
    updated, inserted and refused). Returns the stored product table."""
    out_dir = (out_dir or run_folder(spark, "merged-products")).rstrip("/")
    write_table(upsert_products_job(spark, data_dir, out_dir), f"{out_dir}/product_counts")
    return spark.read.parquet(f"{out_dir}/product_dim")


def store_checked_facts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the fact table and store its valid rows, its other rows with the
    rules they break, and ``fact_counts`` (rows of both). Returns one row for
    each transaction and broken rule."""
    out_dir = (out_dir or run_folder(spark, "checked-facts")).rstrip("/")
    write_table(validate_fact_job(spark, data_dir, out_dir), f"{out_dir}/fact_counts")
    rejects = spark.read.parquet(f"{out_dir}/txn_fact_rejects")
    return rejects.select("transaction_id", F.explode("reasons").alias("reason"))


def store_without_error_duplicates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the landing lines without those of small duplicate groups, and
    ``line_counts`` (lines in, removed and out). Returns the stored lines."""
    out_dir = (out_dir or run_folder(spark, "without-duplicates")).rstrip("/")
    landing = Tables(spark, data_dir).landing
    stored = write_table(duplicates.drop_error_groups(landing), f"{out_dir}/txn_raw")
    # Counts of whole Parquet tables come from their footers.
    before, after = landing.count(), stored.count()
    counts = spark.createDataFrame([(before, before - after, after)], "lines_in long, removed long, lines_out long")
    write_table(counts, f"{out_dir}/line_counts")
    return stored
