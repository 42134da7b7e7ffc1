"""Column cleaners applied to every landing line of the order export.

Each query returns one row per input line (repeated lines stay repeated),
keyed by ``src_row``, so the cleaned value can be checked line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandi.functions import cleaning as c
from mandi.operators.landing import with_reader_nulls
from mandi.sources.tables import Tables


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines with missing-value tokens turned into NULL."""
    return with_reader_nulls(Tables(spark, data_dir).landing)


def _per_line(spark: SparkSession, data_dir: str, *columns: F.Column) -> DataFrame:
    return Tables(spark, data_dir).landing.select("src_row", *columns)


def clean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed price text -> rupees."""
    return _per_line(spark, data_dir, c.parse_price("original_price_inr").alias("original_price_inr"))


def clean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rating text -> number."""
    lines = Tables(spark, data_dir).landing.select("src_row", "customer_rating")
    return c.parse_rating(lines, "customer_rating")


def clean_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer city text -> one spelling per city."""
    lines = Tables(spark, data_dir).landing.select("src_row", "customer_city")
    return c.standardise_city(lines, "customer_city")


def clean_bool(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three yes/no columns -> booleans (unknown = false)."""
    return _per_line(spark, data_dir, *[
        c.parse_flag(name).alias(name)
        for name in ("is_prime_member", "is_prime_eligible", "is_festival_sale")
    ])


def clean_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product category text -> standard category."""
    lines = Tables(spark, data_dir).landing.select("src_row", "category")
    return c.standardise_category(lines, "category")


def extract_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digit runs of the delivery-time text."""
    return _per_line(spark, data_dir, c.digit_runs("delivery_days").alias("numbers"))


def clean_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery-time text -> days (0 to 30, else NULL)."""
    lines = Tables(spark, data_dir).landing.select("src_row", "delivery_days")
    return c.parse_delivery_days(lines, "delivery_days")


def clean_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment method text -> payment family."""
    lines = Tables(spark, data_dir).landing.select("src_row", "payment_method")
    return c.standardise_payment(lines, "payment_method")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order date text in any of the export's layouts -> date."""
    return _per_line(spark, data_dir, c.parse_order_date("order_date").alias("order_date"))
