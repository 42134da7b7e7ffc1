"""Warehouse queries: what a load would add, skip or reject, and the
resulting dimension and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandi.functions.text import null_if_missing
from mandi.operators import warehouse as wh
from mandi.operators.landing import FILE_ORDER
from mandi.operators.pipeline import clean_orders
from mandi.sources.tables import Tables

REQUIRED = ["transaction_id", "date_key", "customer_id", "product_id", "corrected_price"]


def new_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids in the landing lines that the customer table lacks,
    with their first line id and line count."""
    t = Tables(spark, data_dir)
    per_id = (
        t.landing.select(null_if_missing("customer_id").alias("customer_id"), "src_row")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("src_row").alias("first_src_row"), F.count(F.lit(1)).alias("line_count"))
    )
    return per_id.join(t.customers.select("customer_id"), "customer_id", "left_anti")


def resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines whose transaction id is already loaded."""
    t = Tables(spark, data_dir)
    return t.landing.select("src_row", "transaction_id").join(
        t.fact.select("transaction_id"), "transaction_id", "left_semi").select("src_row", "transaction_id")


def unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered product ids known neither to the product table nor the catalog feed."""
    t = Tables(spark, data_dir)
    per_id = (
        t.landing.select(null_if_missing("product_id").alias("product_id"))
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"))
    )
    return (per_id.join(t.products.select("product_id"), "product_id", "left_anti")
            .join(t.catalog_feed.select("product_id"), "product_id", "left_anti"))


def build_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar with a row added for every cleaned order date it lacked."""
    t = Tables(spark, data_dir)
    added = wh.new_calendar_rows(clean_orders(t.landing, medians=False), t.calendar, FILE_ORDER)
    return t.calendar.select(*wh.CALENDAR_COLUMNS).unionByName(added)


def customers_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table with a row added for every new customer id,
    attributes from its first cleaned line."""
    t = Tables(spark, data_dir)
    added = wh.new_customer_rows(clean_orders(t.landing, medians=False), t.customers, FILE_ORDER)
    return t.customers.select(*wh.CUSTOMER_COLUMNS).unionByName(added)


def transactions_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table with the cleaned orders it lacked (dated lines only;
    existing transactions kept as they are).

    Orders without a customer, product or price don't fit the table and are
    left out; ``jobs.load_warehouse`` lists them with their reasons."""
    t = Tables(spark, data_dir)
    rows, _ = wh.typed_fact_rows(clean_orders(t.landing))
    added = wh.new_fact_rows(rows, t.fact, FILE_ORDER).dropna(subset=REQUIRED)
    return t.fact.select(*wh.FACT_COLUMNS).unionByName(added)


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product table after merging the catalog feed."""
    t = Tables(spark, data_dir)
    merged, _ = wh.merge_catalog(t.products, t.catalog_feed)
    return merged


def validate_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (fact row, broken rule): transaction_id and reason."""
    t = Tables(spark, data_dir)
    checked = wh.fact_violations(t.fact, t.calendar, t.customers, t.products)
    return checked.select("transaction_id", F.explode("reasons").alias("reason"))
