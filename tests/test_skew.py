"""Hot keys: one customer or product holding a third of all lines.

Results must stay exact, and the plans must not funnel a whole group into
one buffer (no ``percentile`` aggregate, no window over duplicate groups).
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mandi.functions.quantiles import grouped_quantiles
from mandi.operators import duplicates, outliers
from tests.test_quality import LINE_SCHEMA


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def hot_product_prices(seed: int = 7):
    # Made-up price lines: product HOT has a third of the 3,000 lines, many
    # distinct prices and some typed ten or a hundred times too high.
    rng = random.Random(seed)
    rows = []
    for i in range(3000):
        product = "HOT" if i % 3 == 0 else f"P{rng.randint(1, 40)}"
        price = round(rng.uniform(900.0, 1100.0), 2)
        if i % 97 == 0:
            price *= rng.choice([10, 100])
        rows.append((i, product, price))
    rows.append((3000, None, 5.0))
    rows.append((3001, "HOT", None))
    return rows


@pytest.mark.parametrize("exact_rows,bins", [(1_000_000, 4096), (50, 16)])
def test_hot_group_median_is_exact(spark, exact_rows, bins):
    rows = hot_product_prices()
    df = spark.createDataFrame(rows, "src_row bigint, product_id string, price double")
    result = grouped_quantiles(df.where("product_id IS NOT NULL"), ["product_id"], "price",
                               {"m": 0.5}, exact_rows=exact_rows, bins=bins)
    assert "percentile" not in executed_plan(result).lower()
    got = {r.product_id: r.m for r in result.collect()}
    by_product = {}
    for _, product, price in rows:
        if product is not None and price is not None:
            by_product.setdefault(product, []).append(price)
    assert set(got) == set(by_product)
    for product, prices in by_product.items():
        assert got[product] == pytest.approx(float(np.median(prices)), rel=1e-12)


def test_hot_product_price_correction_matches_brute_force(spark):
    rows = hot_product_prices(seed=11)
    df = spark.createDataFrame(rows, "src_row bigint, product_id string, price double")
    fixed = {r.src_row: r.fixed for r in
             outliers.correct_decimal_shift(df, "price", "product_id", "fixed").collect()}
    medians = {}
    for _, product, price in rows:
        if product is not None and price is not None:
            medians.setdefault(product, []).append(price)
    medians = {k: float(np.median(v)) for k, v in medians.items()}
    for src_row, product, price in rows:
        expected = price
        m = medians.get(product)
        if price is not None and m is not None:
            for low, high, divisor in outliers.SHIFT_BANDS:
                if m * low < price < m * high:
                    expected = price / divisor
                    break
        if expected is None:
            assert fixed[src_row] is None
        else:
            assert fixed[src_row] == pytest.approx(expected, rel=1e-12)


def hot_customer_lines():
    # Made-up landing lines: customer C0 holds over a third of the lines, in
    # one bulk group of 600 copies, 150 error pairs, 50 error triples and
    # singles; 1,000 other customers have one error pair each.
    rows, n = [], 0

    def add(customer, product, day, amount):
        nonlocal n
        rows.append((n, f"T{n}", customer, product, day, amount))
        n += 1

    for i in range(600):
        add("C0", "P1", "2021-03-04", "250.0" if i % 2 else "250.00")
    for g in range(150):
        for _ in range(2):
            add("C0", f"P{g}", "2021-05-01", "10.0")
    for g in range(50):
        for _ in range(3):
            add("C0", f"Q{g}", "2021-05-02", "20.0")
    for i in range(100):
        add("C0", "P9", f"2021-06-{1 + i % 28:02d}", str(1000 + i))
    for i in range(2000):
        add(f"C{1 + i // 2}", "P2", "2022-01-01", "5.0")
    add(None, "P1", "2021-03-04", "250.0")
    add("NA", "P1", "2021-03-04", "250.0")
    return rows


def test_hot_customer_duplicate_drop_matches_brute_force(spark):
    rows = hot_customer_lines()
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    kept = duplicates.drop_error_groups(lines)
    assert "Window" not in executed_plan(kept)

    def key(row):
        customer = None if row[2] in (None, "NA") else row[2]
        return customer, row[3], row[4], float(row[5])

    sizes = Counter(key(r) for r in rows if None not in key(r))
    expected = sorted(r[0] for r in rows
                      if None in key(r) or not 2 <= sizes[key(r)] < duplicates.BULK_THRESHOLD)
    assert sorted(r.src_row for r in kept.select("src_row").collect()) == expected
    summary = {r.duplicate_type: r["count"] for r in duplicates.summarise_duplicates(lines).collect()}
    assert summary == {duplicates.GENUINE_BULK: 600,
                       duplicates.DATA_ERROR: 150 * 2 + 50 * 3 + 1000 * 2}


def test_lines_without_a_key_are_spread_over_tasks(spark):
    # Made-up export in which most lines lost all four key columns.
    rows = [(i, None, None, "NA", "") for i in range(2000)] + [(i, "C1", None, None, "5.0") for i in range(2000, 2003)]
    rows += [(3000, "C2", None, None, None)]
    schema = "src_row bigint, customer_id string, product_id string, order_date string, final_amount_inr string"
    lines = spark.createDataFrame(rows, schema).withColumn("transaction_id", F.lit("T"))
    old = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = duplicates.find_duplicate_lines(lines).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert Counter(r.group_size for r in found) == {2000: 2000, 3: 3}
    assert max(Counter(r.task for r in found).values()) < 500
