"""Invariants on real and odd data: shares add up to 100, histograms count
every known value once, standardised values stay as they are when cleaned
again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mandi.functions import cleaning as c
from mandi.plans import exploration, geo, trends
from mandi.sources.tables import Tables

FOLDERS = ("sf0.01", "odd")


def folder(data_root: str, name: str) -> str:
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} folder")
    return path


def share_sums(df, groups: list[str]) -> list[tuple[float, int]]:
    """Per group: sum of the shares and number of share rows."""
    agg = df.where(F.col("share_pct").isNotNull()).groupBy(*groups).agg(
        F.sum("share_pct").alias("total"), F.count(F.lit(1)).alias("n"))
    return [(r.total, r.n) for r in agg.collect()]


@pytest.mark.parametrize("name", FOLDERS)
@pytest.mark.parametrize("query,groups,decimals", [
    (geo.segment_share, [], None),
    (exploration.subcategory_share, [], 1),
    (exploration.return_status_share, [], None),
    (trends.category_share_by_year, ["year"], None),
    (trends.brand_share_by_subcategory, ["subcategory"], None),
])
def test_shares_add_up_to_100(spark, data_root, name, query, groups, decimals):
    sums = share_sums(query(spark, folder(data_root, name)), groups)
    assert sums
    for total, n in sums:
        slack = 1e-6 if decimals is None else n * 0.5 * 10 ** -decimals + 1e-6
        assert total == pytest.approx(100.0, abs=slack)


@pytest.mark.parametrize("name", FOLDERS)
@pytest.mark.parametrize("query,column", [
    (exploration.delivery_histogram, "delivery_days"),
    (exploration.discount_histogram, "discount_percent"),
])
def test_histograms_count_every_known_value_once(spark, data_root, name, query, column):
    path = folder(data_root, name)
    counted = query(spark, path).agg(F.sum("count")).first()[0] or 0
    assert counted == Tables(spark, path).fact.where(F.col(column).isNotNull()).count()


@pytest.mark.parametrize("name", FOLDERS)
def test_purchase_frequency_counts_every_customer_once(spark, data_root, name):
    path = folder(data_root, name)
    counted = exploration.purchase_frequency(spark, path).agg(F.sum("customers")).first()[0] or 0
    fact = Tables(spark, path).fact
    assert counted == fact.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().count()


@pytest.mark.parametrize("name", FOLDERS)
@pytest.mark.parametrize("column,standardise", [
    ("customer_city", c.standardise_city),
    ("payment_method", c.standardise_payment),
])
def test_standardised_values_are_stable(spark, data_root, name, column, standardise):
    values = Tables(spark, folder(data_root, name)).landing.select(column).distinct()
    once = standardise(values, column).withColumnRenamed(column, "once")
    twice = standardise(once.withColumn(column, F.col("once")), column)
    changed = twice.where(~F.col(column).eqNullSafe(F.col("once")))
    assert changed.count() == 0
