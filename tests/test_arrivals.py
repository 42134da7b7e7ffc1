"""Export lines as they arrive: daily sales, customer history, CSV files, duplicates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mandi.operators.history import versions
from mandi.plans import jobs, summary
from mandi.sources import csv_lines
from mandi.sources.export import EXPORT_SCHEMA, write_csv
from mandi.sources.tables import LANDING_TEXT_COLUMNS
from mandi.streaming.daily_sales import live_daily_sales
from tests.minidata import fact_row, write_warehouse


def lines(spark, rows):
    """Landing lines with the given values; all others are missing."""
    schema = ", ".join([*(f"{c} string" for c in LANDING_TEXT_COLUMNS), "src_file string", "src_row long", "ingest_ts timestamp"])
    names = [part.split()[0] for part in schema.split(", ")]
    base = {"src_file": "f", "ingest_ts": dt.datetime(2024, 1, 1)}
    return spark.createDataFrame([tuple((base | row).get(n) for n in names) for row in rows], schema)


def days(frame):
    return sorted((r.order_date.isoformat(), r.orders, r.sales) for r in frame.collect())


def test_daily_sales_do_not_depend_on_batches_and_restarts(spark, scratch):
    rows = [{"src_row": i % 50, "order_date": f"2023-01-{i % 5 + 1:02d}", "final_amount_inr": ("10.10", "NA", "0.20", "x1", " 5 ")[i % 5]} for i in range(70)]
    rows += [{"src_row": 99, "order_date": "soon", "final_amount_inr": "1"}, {"src_row": 100, "order_date": "2020-02-29"}]
    want = [("2020-02-29", 1, 0.0)] + [(f"2023-01-{i + 1:02d}", 10, x) for i, x in enumerate((101.0, 0.0, 2.0, 0.0, 50.0))]
    for name, order in (("one", [rows]), ("many", [rows[40:], rows[:20], rows[20:45]])):
        folder, landing = f"{scratch}/{name}", f"{scratch}/{name}-landing"
        lines(spark, rows[:1]).write.parquet(f"{folder}/txn_raw.parquet")
        for i, part in enumerate(order):
            lines(spark, part).repartition(3).write.parquet(f"{landing}/2024/{i}/txn_raw.parquet")
            # Each call goes on where the last one ended.
            result = live_daily_sales(spark, folder, f"{folder}/out", landing, files_per_batch=2)
        assert days(result) == want
        assert days(live_daily_sales(spark, folder, f"{folder}/out", landing)) == want


def test_history_of_a_customer_with_most_lines(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [("hot", "ab"[i // 7 % 2], start + dt.timedelta(hours=5 * i), i) for i in range(2000)]
    rows += [("calm", "a", start, 1), ("calm", "a", start + dt.timedelta(days=9), 2), ("calm", None, start, 3), (None, "a", start, 4)]
    rows += [("tie", "b", start, 6), ("tie", "a", start, 5)]
    found = versions(spark.createDataFrame(rows, "id string, state string, time timestamp, line long").repartition(6), "id", ["state"], "time", "line")
    hot = sorted((r for r in found.collect() if r.id == "hot"), key=lambda r: r.version)
    changes = [row for row in rows[:2000] if row[3] % 7 == 0]
    assert [(r.version, r.state, r.valid_from) for r in hot] == [(i + 1, c[1], c[2]) for i, c in enumerate(changes)]
    assert [r.valid_to for r in hot] == [c[2] for c in changes[1:]] + [None]
    current = {r.id: (r.version, r.state) for r in found.where("is_current").collect()}
    assert current == {"hot": (len(changes), changes[-1][1]), "calm": (1, "a"), "tie": (2, "b")}
    assert found.where("is_current").count() == 3


def test_csv_records_over_many_blocks(spark, scratch):
    texts = ["plain", 'say "hi", ok', "two\nlines", "\r\n", ' " ', "", None, "ends with\n", '"\n"\n"', "x" * 300, "back\\slash", "é ß"]
    rows = [{"transaction_id": str(i), "customer_city": texts[i % len(texts)], "festival_name": texts[i * 5 % len(texts)]} for i in range(400)]
    frame = lines(spark, rows).select(*LANDING_TEXT_COLUMNS)
    write_csv(frame.repartition(2), f"{scratch}/orders")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        read = csv_lines.read_numbered_csv(spark, f"{scratch}/orders", EXPORT_SCHEMA)
        found = read.orderBy("src_row").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    plain = lambda r: tuple(r[c] or None for c in ("transaction_id", "customer_city", "festival_name"))
    assert sorted(map(plain, found)) == sorted(map(plain, frame.collect()))
    assert len({r.src_row for r in found}) == 400 and all(r.ingest_ts for r in found)
    # Numbers follow the files: here each holds its rows in the order they were written.
    by_file = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(sorted({r.src_file for r in found})[0]).collect()
    assert [r.transaction_id for r in found][: len(by_file)] == [r.transaction_id for r in by_file]


def test_loading_csv_files_twice_adds_nothing(spark, scratch, tiny_dir):
    tables = {name: spark.read.parquet(f"{tiny_dir}/{name}.parquet") for name in ("txn_raw", "catalog_feed", "time_dim", "customer_dim", "txn_fact")}
    write_csv(tables["txn_raw"].select(*LANDING_TEXT_COLUMNS), f"{scratch}/orders")
    write_csv(tables["catalog_feed"].orderBy("feed_seq").drop("feed_seq"), f"{scratch}/catalog")
    jobs.load_csv_files(spark, f"{scratch}/orders", f"{scratch}/catalog", tiny_dir, f"{scratch}/first")
    names = ("product_dim", "time_dim", "customer_dim", "txn_fact")
    for name in names:
        spark.read.parquet(f"{scratch}/first/{name}").write.parquet(f"{scratch}/second-base/{name}.parquet")
    jobs.load_csv_files(spark, f"{scratch}/orders", f"{scratch}/catalog", f"{scratch}/second-base", f"{scratch}/second")
    sizes = [[spark.read.parquet(f"{scratch}/{run}/{name}").count() for name in names] for run in ("first", "second")]
    assert sizes[0] == sizes[1] and sizes[0][3] > tables["txn_fact"].count()


@pytest.mark.parametrize("count", [0, 3])
def test_nothing_to_drop(spark, scratch, count):
    lines(spark, [{"src_row": i, "customer_id": f"C{i}"} for i in range(count)]).write.parquet(f"{scratch}/txn_raw.parquet")
    assert jobs.store_without_error_duplicates(spark, scratch, f"{scratch}/out").count() == count
    assert tuple(spark.read.parquet(f"{scratch}/out/line_counts").first()) == (count, 0, count)


def test_a_second_summary_replaces_the_first(spark, scratch):
    folder = write_warehouse(spark, scratch, [fact_row("T1", dt.date(2022, 5, 1)), fact_row("T2", dt.date(1999, 1, 1), "C9", None, rating=None)])
    for _ in range(2):
        stored = summary.dashboard_summary(spark, folder, f"{scratch}/out")
    rows = {r.year: r for r in stored.collect()}
    assert stored.agg(F.sum("orders"), F.sum("revenue"), F.sum("rating_count")).first()[:] == (2, 200.0, 1)
    assert rows[None].state is None and rows[2022].subcategory == "Laptops"
