"""The batch and streaming jobs on the smallest data folder."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import functions as F

from mandi.operators.duplicates import drop_error_groups
from mandi.plans import jobs, warehouse
from mandi.session import shared_folder
from mandi.sources.tables import LANDING, Tables, table_path
from mandi.streaming.incremental import ADDED_TABLES, incremental_load, latest_load


def test_clean_transactions(spark, tiny_dir, scratch):
    raw = Tables(spark, tiny_dir).landing
    cleaned = jobs.clean_transactions(spark, tiny_dir, scratch)
    assert cleaned.count() == drop_error_groups(raw).count()
    nulls = cleaned.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in
                          ("delivery_charges", "festival_name", "delivery_days", "customer_rating",
                           "customer_age_group", "is_prime_member")]).first().asDict()
    assert nulls == dict.fromkeys(nulls, 0)
    methods = {r[0] for r in cleaned.select("payment_method").distinct().collect()}
    assert {"UPI", "Card", "Cash"} <= methods and "cc" not in methods


def test_load_warehouse_keeps_existing_rows(spark, tiny_dir, scratch):
    counts = {r.table_name: r.row_count for r in jobs.load_warehouse(spark, tiny_dir, scratch).collect()}
    t = Tables(spark, tiny_dir)
    assert counts["txn_fact"] >= t.fact.count()
    loaded = spark.read.parquet(f"{scratch}/txn_fact")
    assert loaded.select("transaction_id").distinct().count() == counts["txn_fact"]
    assert loaded.join(t.fact.select("transaction_id"), "transaction_id", "left_semi").count() == t.fact.count()
    assert counts["customer_dim"] >= t.customers.count()


def test_load_warehouse_without_copy_adds_the_same_rows(spark, tiny_dir, scratch):
    copied = f"{scratch}/copied"
    jobs.load_warehouse(spark, tiny_dir, copied).collect()
    counts = {r.table_name: r.row_count
              for r in jobs.load_warehouse(spark, tiny_dir, f"{scratch}/added", copy_fact=False).collect()}
    assert "txn_fact" not in counts
    existing = Tables(spark, tiny_dir).fact
    added = spark.read.parquet(f"{scratch}/added/txn_fact_added")
    assert counts["txn_fact_added"] == added.count()
    assert added.join(existing, "transaction_id", "left_semi").count() == 0
    full = spark.read.parquet(f"{copied}/txn_fact")
    assert sorted(existing.select(*full.columns).unionByName(added).collect()) == sorted(full.collect())


def test_incremental_load_is_restartable(spark, tiny_dir, scratch):
    stored_before = run_folders(spark)
    lines = spark.read.parquet(table_path(tiny_dir, LANDING))
    arrivals = [r.ingest_ts for r in lines.select("ingest_ts").orderBy("ingest_ts").collect()]
    cutoff = arrivals[len(arrivals) // 2]
    landing, out = f"{scratch}/landing", f"{scratch}/out"

    def added():
        return {r.table_name: r.rows_added for r in incremental_load(
            spark, tiny_dir, out, landing_dir=landing, landing_glob="*.parquet").collect()}

    lines.where(F.col("ingest_ts") <= cutoff).write.parquet(f"{landing}/day1")
    first = added()
    assert first["txn_fact"] > 0
    assert added() == first
    lines.where(F.col("ingest_ts") > cutoff).write.parquet(f"{landing}/day2")
    second = added()
    assert second["txn_fact"] > first["txn_fact"]
    assert added() == second
    fact = Tables(spark, tiny_dir).fact.select("transaction_id").unionByName(
        spark.read.parquet(f"{latest_load(spark, out)}/txn_fact_added").select("transaction_id"))
    assert fact.count() == fact.distinct().count()
    assert run_folders(spark) == stored_before


def run_folders(spark) -> set[str]:
    root = os.path.join(urlparse(shared_folder(spark)).path, "mandi-runs")
    return set(os.listdir(root)) if os.path.isdir(root) else set()


def test_jobs_remove_their_intermediate_tables(spark, tiny_dir, scratch):
    before = run_folders(spark)
    jobs.clean_transactions(spark, tiny_dir, f"{scratch}/clean").count()
    jobs.load_warehouse(spark, tiny_dir, f"{scratch}/load").collect()
    assert run_folders(spark) == before
    assert spark.read.parquet(f"{scratch}/clean/txn_clean").count() > 0


def test_incremental_load_reads_folders_of_part_files(spark, tiny_dir, scratch):
    lines = spark.read.parquet(table_path(tiny_dir, LANDING))
    lines.coalesce(1).write.parquet(f"{scratch}/one/{LANDING}.parquet")
    rows = incremental_load(spark, tiny_dir, f"{scratch}/out", landing_dir=f"{scratch}/one").collect()
    direct = incremental_load(spark, tiny_dir, f"{scratch}/direct").collect()
    assert sorted(rows) == sorted(direct)
    assert {r.table_name: r.rows_added for r in rows}["txn_fact"] > 0


def test_incremental_load_reads_dated_folder_trees(spark, tiny_dir, scratch):
    lines = spark.read.parquet(table_path(tiny_dir, LANDING)).coalesce(1)
    even = F.crc32("transaction_id") % 2 == 0
    lines.where(even).write.parquet(f"{scratch}/tree/2025/01/03/{LANDING}.parquet")
    lines.where(~F.coalesce(even, F.lit(False))).write.parquet(f"{scratch}/tree/{LANDING}_late.parquet/part=1")
    rows = incremental_load(spark, tiny_dir, f"{scratch}/out", landing_dir=f"{scratch}/tree").collect()
    direct = incremental_load(spark, tiny_dir, f"{scratch}/direct").collect()
    assert sorted(rows) == sorted(direct)


def test_batches_give_the_facts_of_one_load(spark, tiny_dir, scratch):
    """Copies of a line in different batches, and medians over all of them, count as in one load."""
    lines = spark.read.parquet(table_path(tiny_dir, LANDING))
    part = F.pmod(F.xxhash64("src_row", "transaction_id"), F.lit(5))
    for i in range(5):
        lines.where(part == i).coalesce(1).write.parquet(f"{scratch}/landing/{i}/{LANDING}.parquet")
        if i in (1, 4):
            incremental_load(spark, tiny_dir, f"{scratch}/parts", f"{scratch}/landing", files_per_batch=1)
    jobs.load_warehouse(spark, tiny_dir, f"{scratch}/whole", copy_fact=False)
    found, want = (spark.read.parquet(f"{folder}/txn_fact_added") for folder in (latest_load(spark, f"{scratch}/parts"), f"{scratch}/whole"))
    # The whole load also merges the catalog, so it accepts sales of products that are new there.
    want = want.join(Tables(spark, tiny_dir).products, "product_id", "left_semi").select(*found.columns)
    assert found.count() > 0 and sorted(map(str, found.collect())) == sorted(map(str, want.collect()))


def test_an_interrupted_load_is_ignored_and_done_again(spark, tiny_dir, scratch):
    def added():
        return sorted(map(tuple, incremental_load(spark, tiny_dir, f"{scratch}/out").collect()))

    # As if a first load had stopped after its first table.
    spark.range(3).write.parquet(f"{scratch}/out/loads/load=1/time_dim_added")
    first = added()
    assert latest_load(spark, f"{scratch}/out").endswith("load=2") and [name for name, _ in first] == sorted(ADDED_TABLES)
    assert dict(first)["fact_rejects"] > 0 and added() == first
    assert latest_load(spark, f"{scratch}/out").endswith("load=2")


def test_merged_products_are_stored_with_counts_and_merge_only_once(spark, tiny_dir, scratch):
    before = Tables(spark, tiny_dir)
    merged = jobs.store_merged_products(spark, tiny_dir, scratch)
    counts = {r.outcome: r.n for r in spark.read.parquet(f"{scratch}/product_counts").collect()}
    assert merged.count() == before.products.count() + counts["inserted"]
    again = f"{scratch}/again"
    merged.write.parquet(f"{again}/product_dim.parquet")
    before.catalog_feed.write.parquet(f"{again}/catalog_feed.parquet")
    twice = jobs.store_merged_products(spark, again, f"{scratch}/twice")
    assert sorted(map(str, twice.collect())) == sorted(map(str, merged.select(*twice.columns).collect()))


def test_checked_facts_and_lines_without_duplicates_add_up(spark, tiny_dir, scratch):
    jobs.store_checked_facts(spark, tiny_dir, f"{scratch}/facts").collect()
    counts = spark.read.parquet(f"{scratch}/facts/fact_counts").collect()
    assert sum(r.row_count for r in counts) == Tables(spark, tiny_dir).fact.count()
    kept = jobs.store_without_error_duplicates(spark, tiny_dir, f"{scratch}/lines").count()
    row = spark.read.parquet(f"{scratch}/lines/line_counts").first()
    assert (row.lines_in, row.lines_out) == (Tables(spark, tiny_dir).landing.count(), kept)
    assert row.lines_in == row.removed + row.lines_out


def test_added_transactions_have_keys_and_a_price(spark, tiny_dir):
    rows = warehouse.transactions_fact(spark, tiny_dir)
    missing = " or ".join(f"{c} is null" for c in warehouse.REQUIRED)
    assert rows.where(missing).count() == Tables(spark, tiny_dir).fact.where(missing).count()
