"""Table access by name under a data folder.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reading is
lazy: Catalyst prunes columns and pushes filters into the scan, so a query
that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mandi.session import spread_if_narrow

LANDING = "txn_raw"
CATALOG_FEED = "catalog_feed"
PRODUCTS = "product_dim"
CUSTOMERS = "customer_dim"
CALENDAR = "time_dim"
FACT = "txn_fact"

DATASET_TABLES = (LANDING, CATALOG_FEED, PRODUCTS, CUSTOMERS, CALENDAR, FACT)

# The 26 business columns of an export line, all text, in file order.
LANDING_TEXT_COLUMNS = (
    "transaction_id", "customer_id", "product_id", "order_date", "order_year",
    "order_month", "category", "subcategory", "brand", "original_price_inr",
    "discount_percent", "final_amount_inr", "delivery_charges", "delivery_days",
    "payment_method", "return_status", "customer_rating", "customer_city",
    "customer_state", "customer_tier", "customer_spending_tier",
    "customer_age_group", "is_prime_member", "is_prime_eligible",
    "is_festival_sale", "festival_name",
)
# Lineage columns added by the landing zone: file, line id, arrival time.
LANDING_LINEAGE_COLUMNS = ("src_file", "src_row", "ingest_ts")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy handle on the six tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def landing(self) -> DataFrame:
        """Landing lines, spread over all cores for the per-line parsing."""
        return spread_if_narrow(self.read(LANDING))

    @property
    def catalog_feed(self) -> DataFrame:
        return self.read(CATALOG_FEED)

    @property
    def products(self) -> DataFrame:
        return self.read(PRODUCTS)

    @property
    def customers(self) -> DataFrame:
        return self.read(CUSTOMERS)

    @property
    def calendar(self) -> DataFrame:
        return self.read(CALENDAR)

    @property
    def fact(self) -> DataFrame:
        return self.read(FACT)
