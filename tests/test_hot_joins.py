"""Facts of a hot customer or product are added up before they meet a dimension."""

from __future__ import annotations

import re

import pytest

from mandi.plans import customers, executive, geo, inventory, trends


@pytest.mark.parametrize("query,key", [
    (customers.customer_recommendations, "customer_id"),
    (geo.geo_revenue, "customer_id"),
    (geo.geo_totals, "customer_id"),
    (geo.geo_drilldown, "customer_id"),
    (trends.repeat_purchase_rate, "customer_id"),
    (inventory.top_products, "product_id"),
    (inventory.product_demand, "product_id"),
    (inventory.rating_vs_sales, "product_id"),
])
def test_facts_are_summed_below_the_dimension_join(spark, tiny_dir, query, key):
    plan = query(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
    join = re.search(rf"Join Inner, \({key}", plan)
    assert re.search(rf"Aggregate \[{key}", plan[join.end():])


def test_growth_reads_the_facts_once(spark, tiny_dir):
    plan = executive.exec_yoy(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet \[[^\]]*transaction_id", plan)) == 1
