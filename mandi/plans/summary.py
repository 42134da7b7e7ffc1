"""The stored monthly summary that serves the dashboard pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandi.functions.measures import returned_flag
from mandi.plans.jobs import write_table
from mandi.plans.marts import with_calendar, with_customers, with_products
from mandi.session import run_folder
from mandi.sources.tables import Tables

SUMMARY = "dashboard_summary"
CHOICES = ("year", "month", "state", "customer_segment", "category", "subcategory")


def summarise(t: Tables) -> DataFrame:
    """Sums and counts of all facts per month, customer group and product group.

    Means and rates of any choice follow from the sums: add them up first, then
    divide. A fact without a partner in a dimension counts under NULL.
    """
    facts = with_calendar(t.fact, t.calendar.select("date_key", "year", "month"), "left")
    facts = with_customers(facts, t.customers.select("customer_id", "state", "customer_segment"), "left")
    facts = with_products(facts, t.products.select("product_id", "category", "subcategory"), "left")
    total = lambda column, kind: F.coalesce(F.sum(column).cast(kind), F.lit(0).cast(kind))
    return facts.groupBy(*CHOICES).agg(
        F.count(F.lit(1)).alias("orders"), total("corrected_price", "double").alias("revenue"),
        F.sum(returned_flag("return_status")).cast("bigint").alias("returned_orders"),
        total("delivery_days", "bigint").alias("delivery_days_sum"), F.count("delivery_days").alias("delivery_days_count"),
        total("customer_rating", "double").alias("rating_sum"), F.count("customer_rating").alias("rating_count"))


def dashboard_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the summary in ``<out_dir>/dashboard_summary`` in place of an
    earlier one; returns the stored table."""
    out_dir = (out_dir or run_folder(spark, SUMMARY)).rstrip("/")
    return write_table(summarise(Tables(spark, data_dir)), f"{out_dir}/{SUMMARY}")
