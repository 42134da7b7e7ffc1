"""Edge cases of the dashboard queries on tiny made-up warehouses."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mandi.plans import advanced, customers, executive, inventory, trends
from tests.minidata import fact_row, write_warehouse

D = dt.date


def test_yoy_growth(spark, scratch):
    folder = write_warehouse(spark, scratch, [fact_row("T1", D(2023, 5, 1), price="100.00"),
                                              fact_row("T2", D(2024, 5, 1), price="150.00")])
    row = executive.exec_yoy(spark, folder, as_of_year=2024).first()
    assert row.revenue_growth == pytest.approx(0.5)
    assert row.customer_growth == 0.0 and row.aov_growth == pytest.approx(0.5)
    assert executive.exec_yoy(spark, folder, as_of_year=2025).count() == 0
    first_year = executive.exec_yoy(spark, folder, as_of_year=2023).first()
    assert (first_year.revenue_growth, first_year.customer_growth, first_year.aov_growth) == (0.0, 0.0, 0.0)


def test_moving_average_counts_present_months(spark, scratch):
    rows = [fact_row("T1", D(2022, 1, 5), price="10.00"), fact_row("T2", D(2022, 2, 5), price="20.00"),
            fact_row("T3", D(2022, 3, 5), price="30.00"), fact_row("T4", D(2022, 5, 5), price="5.00")]
    out = inventory.moving_average_3m(spark, write_warehouse(spark, scratch, rows)).collect()
    assert [r.forecast for r in out][:2] == [None, None]
    assert out[2].forecast == pytest.approx(20.0) and out[3].forecast == pytest.approx(55 / 3)


def test_alerts_fire(spark, scratch):
    rows = [fact_row(f"T{i}", D(2022, 1, 1), delivery=9, rating="2.0", status="Returned") for i in range(3)]
    codes = sorted(r.code for r in advanced.alerts(spark, write_warehouse(spark, scratch, rows)).collect())
    assert codes == ["HIGH_RETURNS", "LOW_RATING", "SLOW_DELIVERY"]


@pytest.mark.parametrize("prime,spend,code", [
    (True, 50000.0, "PRIME_ENGAGE"), (True, 50000.01, "PRIME_HIGH"), (False, 30000.0, "TRIAL"),
    (False, 30000.01, "CONVERT"), (None, 40000.0, "CONVERT"),
])
def test_recommendation_boundaries(spark, prime, spend, code):
    df = spark.createDataFrame([(prime, spend)], "p boolean, s double")
    got = df.select(customers.recommendation(F.coalesce("p", F.lit(False)), F.col("s"))).first()[0]
    assert got == code


def test_customer_without_facts(spark, scratch):
    extra = [("C1", "Premium", "Pune", "Maharashtra", "Tier1", "26-35", True),
             ("C9", None, None, None, None, None, None)]
    folder = write_warehouse(spark, scratch, [fact_row("T1", D(2022, 1, 1))], customers=extra)
    row = customers.customer_profile(spark, folder, customer_id="C9").first()
    assert row.orders == 0 and row.total_spend is None
    assert customers.customer_profile(spark, folder, customer_id="nobody").count() == 0


def test_top_k_ties_by_id(spark, scratch):
    products = [(f"P{i}", f"N{i}", "E", "S", "B", "M", 2020, None, None, None, True) for i in (3, 1, 2)]
    rows = [fact_row(f"T{i}", D(2022, 1, 1), prod=p) for i, p in enumerate(["P3", "P1", "P2"])]
    out = inventory.top_products(spark, write_warehouse(spark, scratch, rows, products=products)).collect()
    assert [(r["rank"], r.product_id) for r in out] == [(1, "P1"), (2, "P2"), (3, "P3")]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [inventory.top_products, inventory.product_demand, executive.top_categories])
def test_top_k_is_a_distributed_take_ordered(spark, small_dir, query):
    assert "TakeOrderedAndProject" in executed_plan(query(spark, small_dir))


def test_calendar_is_broadcast_and_year_filter_reaches_its_scan(spark, small_dir):
    plan = executed_plan(executive.exec_summary(spark, small_dir, as_of_year=2024))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    calendar_scan = [line for line in plan.splitlines() if "FileScan" in line and "time_dim" in line]
    assert calendar_scan and "In(year, [2023,2024])" in calendar_scan[0]


def test_quarterly_growth_skips_gaps_and_zero_revenue(spark, scratch):
    # Made-up sales: no sales in 2022 Q3, zero revenue in 2023 Q1.
    folder = write_warehouse(spark, scratch, [
        fact_row("T1", D(2022, 2, 1), price="100.00"),
        fact_row("T2", D(2022, 5, 1), price="150.00"),
        fact_row("T3", D(2022, 11, 1), price="200.00"),
        fact_row("T4", D(2023, 1, 15), price="0.00"),
        fact_row("T5", D(2023, 4, 2), price="50.00"),
    ])
    rows = {(r.year, r.quarter): (r.prev_revenue, r.growth_pct)
            for r in trends.quarterly_growth(spark, folder).collect()}
    assert rows == {
        (2022, 1): (None, None),
        (2022, 2): (100.0, 50.0),
        (2022, 4): (None, None),
        (2023, 1): (200.0, -100.0),
        (2023, 2): (0.0, None),
    }


def test_returns_and_brand_shares_on_ties_and_zero_revenue(spark, scratch):
    # Made-up catalog and sales: two brands tie in one subcategory, the other
    # subcategory has no returns and zero revenue.
    def product(pid, subcategory, brand):
        return (pid, pid, "Electronics", subcategory, brand, "M", 2020,
                Decimal("10.00"), Decimal("1.00"), Decimal("4.0"), True)

    folder = write_warehouse(spark, scratch, [
        fact_row("T1", D(2023, 1, 1), prod="P1", price="100.00", status="Returned"),
        fact_row("T2", D(2023, 1, 2), prod="P1", price="100.00"),
        fact_row("T3", D(2023, 1, 3), prod="P2", price="200.00"),
        fact_row("T4", D(2023, 1, 4), prod="P3", price="0.00"),
    ], products=[product("P1", "Laptops", "B1"), product("P2", "Laptops", "B2"),
                 product("P3", "Phones", "B3")])
    returns = {r.subcategory: (r.orders, r.returned_orders, r.return_rate_pct, r.returned_revenue)
               for r in trends.returns_by_subcategory(spark, folder).collect()}
    assert returns == {"Laptops": (3, 1, 33.33, 100.0), "Phones": (1, 0, 0.0, 0.0)}
    shares = {(r.subcategory, r.brand): (r.revenue, r.share_pct, r.brand_rank)
              for r in trends.brand_share_by_subcategory(spark, folder).collect()}
    assert shares == {("Laptops", "B1"): (200.0, 50.0, 1), ("Laptops", "B2"): (200.0, 50.0, 2),
                      ("Phones", "B3"): (0.0, None, 1)}


def test_category_moving_average_counts_months_with_sales_per_category(spark, scratch):
    # Made-up sales: Electronics sells in January, February and April (no
    # March), Fashion only in January and February.
    def product(pid, category):
        return (pid, pid, category, "Sub", "B", "M", 2020,
                Decimal("10.00"), Decimal("1.00"), Decimal("4.0"), True)

    folder = write_warehouse(spark, scratch, [
        fact_row("T1", D(2023, 1, 5), prod="P1", price="30.00"),
        fact_row("T2", D(2023, 2, 5), prod="P1", price="60.00"),
        fact_row("T3", D(2023, 4, 5), prod="P1", price="90.00"),
        fact_row("T4", D(2023, 1, 6), prod="P2", price="10.00"),
        fact_row("T5", D(2023, 2, 6), prod="P2", price="20.00"),
    ], products=[product("P1", "Electronics"), product("P2", "Fashion")])
    rows = {(r.category, r.month): (r.revenue, r.forecast)
            for r in trends.category_moving_average_3m(spark, folder).collect()}
    assert rows == {
        ("Electronics", 1): (30.0, None), ("Electronics", 2): (60.0, None),
        ("Electronics", 4): (90.0, 60.0),
        ("Fashion", 1): (10.0, None), ("Fashion", 2): (20.0, None),
    }


def test_weekday_sales_name_weekend_and_unpriced_orders(spark, scratch):
    # Made-up sales on two Mondays (one order without a price) and a Saturday.
    unpriced = fact_row("T2", D(2023, 1, 9))
    unpriced = unpriced[:8] + (None,) + unpriced[9:]
    folder = write_warehouse(spark, scratch, [
        fact_row("T1", D(2023, 1, 2), price="100.00"),
        unpriced,
        fact_row("T3", D(2023, 1, 7), price="50.00"),
    ])
    rows = {r.day_of_week: (r.day_name, r.is_weekend, r.orders, r.revenue, r.avg_order_value)
            for r in trends.weekday_sales(spark, folder).collect()}
    assert rows == {1: ("Monday", False, 2, 100.0, 100.0), 6: ("Saturday", True, 1, 50.0, 50.0)}
