"""Suggestions, segments and forecasts: quality on the test data, and no look into the future."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from mandi.plans import bundles, clusters, forecast, suggestions
from tests.minidata import fact_row, write_warehouse

START = dt.date(2024, 1, 1)


def test_suggestions_hit_as_often_as_best_sellers(spark, small_dir):
    found = suggestions.product_suggestions(spark, small_dir).toPandas()
    facts = spark.read.parquet(f"{small_dir}/txn_fact.parquet").select("customer_id", "product_id", "date_key").toPandas()
    early = facts[facts.date_key < START]
    had = early.groupby("customer_id").product_id.agg(set)
    later = facts[facts.date_key >= START].groupby("customer_id").product_id.agg(set)
    sales = early.product_id.value_counts()
    ranking = sorted(spark.read.parquet(f"{small_dir}/product_dim.parquet").toPandas().product_id, key=lambda p: (-sales.get(p, 0), p))
    plain = sum(len(set([p for p in ranking if p not in own][:5]) & later.get(c, set())) for c, own in had.items())
    hits = sum(p in later.get(c, set()) for c, p in zip(found.customer_id, found.product_id, strict=True))
    assert plain >= 100 and hits >= 0.8 * plain
    assert set(found.customer_id) == set(had.index)
    assert not any(p in had[c] for c, p in zip(found.customer_id, found.product_id, strict=True))
    assert found.groupby("customer_id")["rank"].agg(sorted).map(lambda r: r == list(range(1, len(r) + 1))).all()


def test_suggestions_follow_taste_and_run_out(spark):
    products = spark.createDataFrame([(f"{kind}{i}", kind) for kind in "ab" for i in range(8)] + [("n", None)], "product_id string, subcategory string")
    # Made up: one group buys only a products, the other only b products, which sell better.
    rows = [(f"A{i}", f"a{(i + j) % 8}") for i in range(20) for j in range(3)] + [(f"B{i}", f"b{(i + j) % 8}") for i in range(30) for j in range(3)]
    rows += [("everything", p.product_id) for p in products.collect() if p.product_id not in ("n", "b7")] + [("stranger", "gone"), (None, "a1")]
    found = suggestions.suggest(spark.createDataFrame(rows, "customer_id string, product_id string"), products).collect()
    picks = {}
    for row in sorted(found, key=lambda r: r.rank):
        picks.setdefault(row.customer_id, []).append(row.product_id)
    assert all(p[0] == "a" for i in range(20) for p in picks[f"A{i}"])
    assert picks["everything"] == ["b7", "n"] and len(picks["stranger"]) == 5 and None not in picks


def test_later_facts_change_no_suggestion_and_no_forecast(spark, scratch):
    day = dt.date(2022, 3, 1)
    rows = [fact_row(f"T{i}", day + dt.timedelta(days=15 * i), f"C{i % 5}", price=f"{100 + i}.00") for i in range(40)]
    late = [fact_row(f"L{i}", dt.date(2024, 2, 3), "C1", price="90000.00") for i in range(9)]
    folders = write_warehouse(spark, f"{scratch}/a", rows), write_warehouse(spark, f"{scratch}/b", rows + late)
    one, two = ([tuple(r) for r in suggestions.product_suggestions(spark, f).orderBy("customer_id", "rank").collect()] for f in folders)
    assert one == two
    one, two = (forecast.subcategory_forecast(spark, f).orderBy("month_start").collect() for f in folders)
    assert [r.forecast for r in one] == [r.forecast for r in two] and len(one) == 12
    assert [r.month_start for r in one] == [dt.date(2024, m, 1) for m in range(1, 13)]
    assert two[1].actual - one[1].actual == 9 * 90000.0


def test_forecast_beats_the_year_before(spark, data_root):
    for folder in ("sf0.01", "sf0.1"):
        rows = forecast.subcategory_forecast(spark, f"{data_root}/{folder}").toPandas()
        before = forecast.subcategory_forecast(spark, f"{data_root}/{folder}", dt.date(2023, 1, 1)).toPandas()
        before["month_start"] = [d.replace(year=2024) for d in before.month_start]
        joined = rows.merge(before[["subcategory", "month_start", "actual"]], "left", ["subcategory", "month_start"], suffixes=("", "_before"))
        assert (joined.forecast - joined.actual).abs().sum() < (joined.actual_before.fillna(0) - joined.actual).abs().sum()
        assert (rows.forecast >= 0).all()


def test_forecast_without_an_older_year(spark):
    monthly = spark.createDataFrame([("s", 2023 * 12 + m, 10.0) for m in range(12)] + [("t", 2019 * 12, 5.0)], "subcategory string, month long, sales double")
    found = {(r.subcategory, r.month): r.forecast for r in forecast.forecast_months(monthly, START).collect()}
    assert len(found) == 24 and found["s", 2024 * 12] == pytest.approx(10.0) and found["t", 2024 * 12] == 0.0


def test_segments_are_near_the_best_possible(spark, small_dir):
    rows = clusters.customer_clusters(spark, small_dir).toPandas()
    points = np.c_[np.log1p(rows.recency_days), np.log(rows.orders), np.log1p(rows.spend.clip(lower=0))]
    points = (points - points.mean(0)) / points.std(0)
    own = rows.segment.to_numpy()
    centres = np.array([points[own == i].mean(0) for i in range(4)])
    assert (((points[:, None] - centres) ** 2).sum(2).argmin(1) == own).mean() >= 0.99
    best = np.inf
    for seed in range(20):
        trial = points[np.random.default_rng(seed).choice(len(points), 4, False)]
        for _ in range(50):
            near = ((points[:, None] - trial) ** 2).sum(2).argmin(1)
            trial = np.array([points[near == i].mean(0) if (near == i).any() else trial[i] for i in range(4)])
        best = min(best, ((points - trial[near]) ** 2).sum())
    assert ((points - centres[own]) ** 2).sum() <= 1.1 * best
    spend = rows.groupby("segment").spend.mean()
    assert list(spend) == sorted(spend, reverse=True)


@pytest.mark.parametrize("customers", [0, 1, 3])
def test_few_different_customers_are_segments_of_their_own(spark, scratch, customers):
    rows = [fact_row(f"T{c}-{i}-{twin}", dt.date(2022, 5, 1), f"C{c}{twin}", price=f"{10 ** (c + 1)}.00")
            for c in range(customers) for i in range(c + 1) for twin in "xy"]
    found = clusters.customer_clusters(spark, write_warehouse(spark, scratch, rows)).collect()
    assert {(r.customer_id, r.segment) for r in found} == {(f"C{c}{twin}", customers - 1 - c) for c in range(customers) for twin in "xy"}


def test_spend_forecast_finds_the_best_customers(spark, data_root):
    rows = forecast.customer_value_forecast(spark, f"{data_root}/sf0.1").toPandas()
    facts = spark.read.parquet(f"{data_root}/sf0.1/txn_fact.parquet").select("customer_id", "date_key", F.col("corrected_price").cast("double").alias("price")).toPandas()
    early = facts[facts.date_key < START]
    ahead = facts[(facts.date_key >= START) & (facts.date_key < dt.date(2025, 1, 1))].groupby("customer_id").price.sum()
    rows = rows.set_index("customer_id").sort_index()
    assert set(rows.index) == set(early.customer_id) and rows.index.is_unique
    assert np.allclose(rows.actual, ahead.reindex(rows.index).fillna(0.0))
    assert (rows.forecast >= 0).all() and abs(rows.forecast.sum() / rows.actual.sum() - 1) <= 0.2
    rows["last"] = early[early.date_key >= dt.date(2023, 1, 1)].groupby("customer_id").price.sum().reindex(rows.index).fillna(0.0)
    best, plain = (rows.sort_values(by, ascending=False, kind="stable").actual.head(len(rows) // 10).sum() for by in ("forecast", "last"))
    assert best >= 1.1 * plain


def test_later_facts_change_no_spend_forecast(spark, scratch):
    rows = [fact_row(f"T{i}", dt.date(2021 + i % 3, 12, 31), f"C{i % 4}", price=f"{100 + i}.00") for i in range(24)]
    late = [fact_row("L1", START, "C1", price="5000.00"), fact_row("L2", START, "new"), fact_row("L3", dt.date(2025, 1, 1), "C1")]
    one, two = ({r.customer_id: r for r in forecast.customer_value_forecast(spark, write_warehouse(spark, f"{scratch}/{name}", facts)).collect()}
                for name, facts in (("a", rows), ("b", rows + late)))
    assert {c: r.forecast for c, r in one.items()} == pytest.approx({c: r.forecast for c, r in two.items()})
    assert len(one) == 4 and {c: r.actual for c, r in two.items()} == {"C0": 0.0, "C1": 5000.0, "C2": 0.0, "C3": 0.0}
    assert forecast.customer_value_forecast(spark, write_warehouse(spark, f"{scratch}/c", [])).count() == 0


@pytest.mark.parametrize("least", [1, 2, 4, 9])
def test_bundles_count_every_customer(spark, least):
    draw = np.random.default_rng(least)
    baskets = {f"c{i}": {f"p{p}" for p in draw.choice(12, draw.integers(1, 5), replace=False)} for i in range(40)}
    baskets |= {f"reseller{i}": {f"p{p}" for p in range(12 - i)} for i in range(5)}
    rows = [(c, p) for c, own in baskets.items() for p in own for _ in range(2)]
    found = bundles.bundles(spark.createDataFrame(rows, "customer_id string, product_id string"), least).collect()
    holders = {p: {c for c, own in baskets.items() if p in own} for p in sorted({p for _, p in rows})}
    expected = {(a, b): (len(holders[a]), len(holders[b]), len(holders[a] & holders[b])) for a in holders for b in holders
                if a < b and len(holders[a] & holders[b]) >= least and len(holders[a] & holders[b]) * len(baskets) > len(holders[a]) * len(holders[b])}
    assert expected and {(r.product_a, r.product_b): (r.customers_a, r.customers_b, r.customers_both) for r in found} == expected
    assert len(found) == len(expected)
