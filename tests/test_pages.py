"""The logistics and revenue pages under their filters, on made-up sales."""

from __future__ import annotations

import datetime as dt

import pytest

from mandi.plans import geo, inventory
from tests.minidata import fact_row, write_warehouse

CUSTOMERS = [("C1", "Premium", "Pune", "Maharashtra", "Tier1", "26-35", True), ("C2", "Low", "Mysore", "Karnataka", "Tier2", "26-35", False),
             ("C3", "High", None, None, None, None, None)]


@pytest.fixture
def folder(spark, scratch):
    day = dt.date(2022, 5, 1)
    rows = [fact_row("T1", day, rating="1.0"), fact_row("T2", day, rating="2.0", status="Returned"), fact_row("T3", day, "C2", rating="5.0", price="50.00"),
            fact_row("T4", dt.date(2023, 5, 1), "C3", rating=None, price="25.00"), fact_row("T5", dt.date(1999, 1, 1), "C2", rating="4.2", price="1.00")]
    return write_warehouse(spark, scratch, rows, customers=CUSTOMERS)


def test_revenue_page_filters_both_charts(spark, folder):
    read = lambda **chosen: {(r.chart, r.item): (r.revenue, r.share_pct) for r in geo.revenue_page(spark, folder, **chosen).collect()}
    assert read() == {("state", "Maharashtra"): (200.0, None), ("segment", "Premium"): (200.0, 100.0)}
    everything = read(states=(), segments=())
    assert {k[1]: v[0] for k, v in everything.items() if k[0] == "state"} == {r.state: r.revenue for r in geo.revenue_by_state(spark, folder).collect()}
    assert {k[1]: v for k, v in everything.items() if k[0] == "segment"} == {r.segment: (r.revenue, pytest.approx(r.share_pct, abs=0.01)) for r in geo.segment_share(spark, folder).collect()}


def test_equal_ratings_have_no_correlation(spark, scratch):
    day, products = dt.date(2022, 5, 1), ("P1", "P2", "P3")
    rows = [fact_row(f"{p}-{i}", day, prod=p, rating="4.1") for n, p in enumerate(products, 1) for i in range(3 * n)]
    columns = ("Name", "Phones", "Phones", "Brand", "Model", 2020, None, None, None, True)
    folder = write_warehouse(spark, scratch, rows, products=[(p, *columns) for p in products])
    assert inventory.rating_sales_corr(spark, folder).first().corr is None
