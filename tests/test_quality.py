"""Duplicate groups, price correction, imputation and quantiles on small
made-up frames, each checked against a plain-Python computation."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mandi.functions.histogram import equal_width_histogram
from mandi.functions.quantiles import grouped_quantiles
from mandi.operators import duplicates, imputation, outliers, scalars

LINE_SCHEMA = "src_row bigint, transaction_id string, customer_id string, product_id string, " \
              "order_date string, final_amount_inr string"


def lines_with_groups(spark):
    # Made-up landing lines: key groups of sizes 1, 2, 4, 5 and 7, a key with
    # a missing customer, and amounts written two ways ('100.0' / '100.00').
    rows, n = [], 0
    for size, cust in [(1, "C1"), (2, "C2"), (4, "C4"), (5, "C5"), (7, "C7")]:
        for i in range(size):
            amount = "100.0" if i % 2 else "100.00"
            rows.append((n, f"T{n}", cust, "P1", "2020-01-01", amount))
            n += 1
    for _ in range(3):
        rows.append((n, f"T{n}", "NA", "P1", "2020-01-01", "100.0"))
        n += 1
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_classify_and_drop(spark):
    lines = lines_with_groups(spark)
    labels = {r.customer_id: (r.group_size, r.duplicate_type)
              for r in duplicates.classify_duplicate_lines(lines).collect()}
    assert labels == {"C2": (2, duplicates.DATA_ERROR), "C4": (4, duplicates.DATA_ERROR),
                      "C5": (5, duplicates.GENUINE_BULK), "C7": (7, duplicates.GENUINE_BULK)}
    kept_customers = sorted(r.customer_id for r in duplicates.drop_error_groups(lines).collect())
    assert kept_customers == sorted(["C1"] + ["C5"] * 5 + ["C7"] * 7 + ["NA"] * 3)
    marked = duplicates.mark_error_groups(lines).where("is_error").collect()
    assert sorted(r.customer_id for r in marked) == ["C2"] * 2 + ["C4"] * 4
    summary = {r.duplicate_type: r["count"] for r in duplicates.summarise_duplicates(lines).collect()}
    assert summary == {duplicates.DATA_ERROR: 6, duplicates.GENUINE_BULK: 12}


def test_find_duplicates_groups_missing_keys(spark):
    found = duplicates.find_duplicate_lines(lines_with_groups(spark))
    sizes = {r.customer_id: r.group_size for r in found.collect()}
    assert sizes["NA"] == 3 and "C1" not in sizes


def test_no_duplicates_gives_empty_frames(spark):
    lines = spark.createDataFrame([(1, "T1", "C1", "P1", "2020-01-01", "1.0")], LINE_SCHEMA)
    assert duplicates.classify_duplicate_lines(lines).count() == 0
    assert duplicates.summarise_duplicates(lines).count() == 0


def test_decimal_shift(spark):
    prices = [100.0] * 9 + [901.0, 900.0, 1999.0, 2000.0, 5000.0, 9500.0, 95000.0, None]
    df = spark.createDataFrame([(i, "P1", p) for i, p in enumerate(prices)], "i int, product_id string, p double")
    got = [r.fixed for r in outliers.correct_decimal_shift(df, "p", "product_id", "fixed").orderBy("i").collect()]
    assert got[9:] == [90.1, 900.0, 199.9, 2000.0, 5000.0, 95.0, 95.0, None]


def test_imputations(spark):
    df = spark.createDataFrame([(1, 2.0, "b"), (2, None, None), (3, 4.0, "a"), (4, 5.0, "b"), (5, 6.0, "a")],
                               "id int, x double, g string")
    assert [r.x for r in imputation.fill_with_mean(df, "x").orderBy("id").collect()][1] == pytest.approx(17 / 4)
    assert [r.x for r in imputation.fill_with_median(df, "x").orderBy("id").collect()][1] == pytest.approx(4.5)
    assert [r.g for r in imputation.fill_with_mode(df, "g").orderBy("id").collect()][1] == "a"
    empty = spark.createDataFrame([(1, None)], "id int, x double")
    assert imputation.fill_with_median(empty, "x").first().x is None


@pytest.mark.parametrize("exact_rows,bins", [(1_000_000, 4096), (3, 4), (1, 2)])
def test_quantiles_match_numpy(spark, exact_rows, bins):
    rng = random.Random(exact_rows)
    rows = []
    for g in range(4):
        n = rng.randint(1, 60)
        # one heavy group of repeated values, others spread out
        rows += [(g, float(rng.choice([1, 2, 2, 3])) if g == 0 else rng.uniform(-1e3, 1e6)) for _ in range(n)]
    rows.append((9, None))
    df = spark.createDataFrame(rows, "g int, x double")
    probs = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    got = {r.g: r for r in grouped_quantiles(df, ["g"], "x", probs, exact_rows=exact_rows, bins=bins).collect()}
    assert 9 not in got
    for g in range(4):
        values = np.array([x for k, x in rows if k == g])
        for name, q in probs.items():
            assert got[g][name] == pytest.approx(float(np.quantile(values, q)), rel=1e-12, abs=1e-9)


def test_histogram_law_and_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (30.0,), (None,)], "x double")
    rows = equal_width_histogram(df, "x", 20).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 1] + [0] * 17 + [1]
    single = equal_width_histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", 20)
    counts = {r.bin: r["count"] for r in single.collect()}
    assert counts[10] == 2 and sum(counts.values()) == 2
    assert equal_width_histogram(spark.createDataFrame([(None,)], "x double"), "x", 5).count() == 0


def test_attach_row_values_empty_rows_and_more_than_one_row(spark):
    attach_row = scalars.attach_row
    df = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    stats = df.agg(F.sum("x").alias("s"), F.max("x").alias("m"))
    assert [tuple(r) for r in attach_row(df, stats).orderBy("x").collect()] == [(1, 6, 3), (2, 6, 3), (3, 6, 3)]
    empty = df.where("x > 9").select(F.col("x").alias("v"))
    assert [r.v for r in attach_row(df, empty).collect()] == [None, None, None]
    assert attach_row(df, empty, how="inner").count() == 0
    with pytest.raises(Exception):
        attach_row(df, df.select(F.col("x").alias("v"))).collect()
