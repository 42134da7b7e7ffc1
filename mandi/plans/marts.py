"""Joined views of the warehouse used by the dashboard reports.

The fact table is joined to its dimensions by foreign key; each dimension
holds one row per key, so joins never multiply fact rows. Inner joins drop
facts whose key is unknown to the dimension (the dashboards' SQL does the
same); the logistics views use left joins so every fact counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandi.sources.tables import Tables


def with_calendar(fact: DataFrame, calendar: DataFrame, how: str = "inner") -> DataFrame:
    return fact.join(calendar, "date_key", how)


def with_customers(fact: DataFrame, customers: DataFrame, how: str = "inner") -> DataFrame:
    return fact.join(customers, "customer_id", how)


def with_products(fact: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
    return fact.join(products, "product_id", how)


def summed_per(fact: DataFrame, key: str) -> DataFrame:
    """Facts added up per ``key``, to be joined to that key's dimension.

    The sums combine partially on each task, so a customer or product with
    very many facts meets its dimension row as a single row. ``prices`` and
    ``rated`` count the values behind ``revenue`` and ``ratings``.
    """
    return fact.groupBy(key).agg(
        F.sum("corrected_price").alias("revenue"),
        F.count("corrected_price").alias("prices"),
        F.sum("customer_rating").alias("ratings"),
        F.count("customer_rating").alias("rated"),
        F.count("transaction_id").alias("orders"),
        F.count(F.lit(1)).alias("facts"),
    )


def sales_by_date(t: Tables) -> DataFrame:
    """Facts with their calendar row (inner)."""
    return with_calendar(t.fact, t.calendar)


def sales_by_customer(t: Tables) -> DataFrame:
    """Facts with their customer row (inner)."""
    return with_customers(t.fact, t.customers)


def sales_by_product(t: Tables) -> DataFrame:
    """Facts with their product row (inner)."""
    return with_products(t.fact, t.products)


def product_mart(t: Tables) -> DataFrame:
    """Facts joined to calendar and products (inner): the inventory view."""
    return with_products(with_calendar(t.fact, t.calendar), t.products)


def ops_mart(t: Tables) -> DataFrame:
    """Facts left-joined to calendar and customers: the logistics view."""
    return with_customers(with_calendar(t.fact, t.calendar, "left"), t.customers, "left")


def full_mart(t: Tables) -> DataFrame:
    """Facts joined to all three dimensions (inner): fully described sales."""
    return with_products(
        with_customers(with_calendar(t.fact, t.calendar), t.customers), t.products)
