"""Loads into the star schema: first-row-wins inserts, catalog merge,
calendar derivation, validation and restartable streaming."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mandi.operators import warehouse as wh
from mandi.plans import jobs
from tests.minidata import FEED_SCHEMA, PROD_SCHEMA, calendar_rows, fact_row, write_warehouse

D = dt.date


def test_calendar_attributes(spark):
    rows = {r.date_key: r for r in calendar_rows(spark, D(2024, 1, 1), 7).collect()}
    monday, saturday = rows[D(2024, 1, 1)], rows[D(2024, 1, 6)]
    assert (monday.day_of_week, monday.day_name, monday.is_weekend) == (1, "Monday", False)
    assert (saturday.day_of_week, saturday.is_weekend, saturday.month_name, saturday.quarter) == (6, True, "January", 1)


def test_first_row_wins_and_existing_kept(spark):
    incoming = spark.createDataFrame(
        [("K1", "second", 2), ("K1", "first", 1), ("K2", "new", 5), ("K3", "ignored", 1)],
        "k string, v string, ord int")
    existing = spark.createDataFrame([("K3", "kept")], "k string, v string")
    firsts = wh.first_per_key(incoming, "k", ["ord"], ["k", "v"])
    added = wh.insert_new(existing, firsts, "k")
    assert sorted(map(tuple, added.collect())) == [("K1", "first"), ("K2", "new")]
    after = existing.unionByName(added)
    assert wh.insert_new(after, firsts, "k").count() == 0


def test_catalog_merge(spark):
    products = spark.createDataFrame(
        [("P1", "Old", "Cat", "Sub", "B", "M", 2019, Decimal("10.00"), Decimal("1.00"), Decimal("4.0"), True)],
        PROD_SCHEMA)
    # Made-up catalog lines: an update with NULLs, a new product seen twice, a rejected line.
    feed = spark.createDataFrame([
        ("P1", "Renamed", None, "Sub2", "B", None, 2030, 99.0, 9.0, 1.0, False, 1),
        ("P2", "First", "C", "S", "B", "M", 2021, 12.345, 0.505, 3.45, True, 2),
        ("P2", "Latest", "C2", "S", "B", "M2", 2022, 1.0, 1.0, 1.0, False, 3),
        ("P3", None, "C", "S", "B", "M", 2021, 1.0, 1.0, 1.0, True, 4),
        ("P4", "x" * 256, "C", "S", "B", "M", 2021, 1.0, 1.0, 1.0, True, 5),
    ], FEED_SCHEMA)
    merged, rejects = wh.merge_catalog(products, feed)
    rows = {r.product_id: r for r in merged.collect()}
    assert set(rows) == {"P1", "P2"}
    p1 = rows["P1"]
    assert (p1.product_name, p1.category, p1.subcategory, p1.model) == ("Renamed", None, "Sub2", None)
    assert (p1.launch_year, p1.base_price_2015, p1.is_prime_eligible) == (2019, Decimal("10.00"), True)
    p2 = rows["P2"]
    assert (p2.product_name, p2.category, p2.model) == ("Latest", "C2", "M2")
    assert (p2.launch_year, p2.base_price_2015, p2.weight_kg) == (2021, Decimal("12.35"), Decimal("0.51"))
    assert sorted(r.reason for r in rejects.collect()) == ["NAME_TOO_LONG", "NULL_NAME"]
    again, _ = wh.merge_catalog(merged, feed)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_typed_rows_reject_out_of_range(spark):
    orders = spark.createDataFrame(
        [("T1", D(2022, 1, 1), "C1", "P1", 10.0, 100.0, 2.6, "UPI", 10.0, "Delivered", 4.0, 1),
         ("T2", None, "C1", "P1", 10.0, 5.0, 2.0, "UPI", 10.0, "Delivered", 4.0, 2),
         ("T3", D(2022, 1, 1), "C1", "P1", 10.004, 5.0, 2.5, "UPI", 10.005, "Delivered", 4.25, 3)],
        "transaction_id string, order_date date, customer_id string, product_id string, "
        "original_price_inr double, discount_percent double, delivery_days double, payment_method string, "
        "corrected_price double, return_status string, customer_rating double, src_row long")
    rows, rejects = wh.typed_fact_rows(orders)
    assert [(r.transaction_id, r.reason) for r in rejects.collect()] == [("T1", "OUT_OF_RANGE_DISCOUNT_PERCENT")]
    (t3,) = rows.collect()
    assert (t3.delivery_days, t3.original_price_inr, t3.customer_rating) == (3, Decimal("10.00"), Decimal("4.3"))


def test_validation_reasons_and_split(spark, scratch):
    rows = [fact_row("T1", D(2022, 1, 1)), fact_row("T1", D(2022, 1, 2)),
            fact_row("T2", D(2030, 1, 1)), fact_row("T3", D(2022, 1, 1), cust="C404"),
            fact_row("T4", D(2022, 1, 1), prod=None), fact_row("T5", D(2022, 1, 1))]
    folder = write_warehouse(spark, scratch + "/wh", rows)
    from mandi.plans.warehouse import validate_fact
    found = sorted((r.transaction_id, r.reason) for r in validate_fact(spark, folder).collect())
    assert found == [("T1", "DUPLICATE_ID"), ("T1", "DUPLICATE_ID"), ("T2", "MISSING_DATE"),
                     ("T3", "MISSING_CUSTOMER"), ("T4", "NULL_KEY")]
    counts = {r.table_name: r.row_count for r in jobs.validate_fact_job(spark, folder, scratch + "/out").collect()}
    assert counts == {"txn_fact_valid": 1, "txn_fact_rejects": 5}
