"""Data-quality queries over the landing lines and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandi.functions.cleaning import parse_price
from mandi.functions.text import is_missing, read_number, strip
from mandi.operators import duplicates, imputation, outliers, profiling
from mandi.sources.tables import DATASET_TABLES, Tables

FACT_NUMERIC_COLUMNS = ["original_price_inr", "discount_percent", "delivery_days",
                        "corrected_price", "customer_rating"]
NO_FESTIVAL = "No Festival"


def find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing line sharing its duplicate key with another line."""
    return duplicates.find_duplicate_lines(Tables(spark, data_dir).landing)


def classify_duplicates(spark: SparkSession, data_dir: str,
                        bulk_threshold: int = duplicates.BULK_THRESHOLD) -> DataFrame:
    """Duplicated lines labelled genuine bulk order or data-error copy."""
    return duplicates.classify_duplicate_lines(Tables(spark, data_dir).landing, bulk_threshold)


def duplicate_summary(spark: SparkSession, data_dir: str,
                      bulk_threshold: int = duplicates.BULK_THRESHOLD) -> DataFrame:
    """Number of duplicated lines per label."""
    return duplicates.summarise_duplicates(Tables(spark, data_dir).landing, bulk_threshold)


def drop_error_duplicates(spark: SparkSession, data_dir: str,
                          bulk_threshold: int = duplicates.BULK_THRESHOLD) -> DataFrame:
    """Landing lines without the lines of small (error) duplicate groups."""
    return duplicates.drop_error_groups(Tables(spark, data_dir).landing, bulk_threshold)


def fix_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed listed price and its decimal-shift correction per line."""
    lines = Tables(spark, data_dir).landing.select(
        "src_row", "product_id", parse_price("original_price_inr").alias("original_price"))
    return outliers.correct_decimal_shift(lines, "original_price", "product_id", "corrected_price").select(
        "src_row", "product_id", "original_price", "corrected_price")


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing delivery charges -> 0.0, missing festival names -> 'No Festival'."""
    charges = F.when(~is_missing("delivery_charges"), read_number(strip(F.col("delivery_charges"))))
    festival = F.when(is_missing("festival_name"), F.lit(NO_FESTIVAL)).otherwise(F.col("festival_name"))
    return Tables(spark, data_dir).landing.select(
        "src_row",
        F.coalesce(charges, F.lit(0.0)).alias("delivery_charges"),
        festival.alias("festival_name"),
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing delivery days -> mean of the known values."""
    fact = Tables(spark, data_dir).fact.select("transaction_id", "delivery_days")
    return imputation.fill_with_mean(fact, "delivery_days")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing customer age ranges -> most common age range."""
    customers = Tables(spark, data_dir).customers.select("customer_id", "age_range")
    return imputation.fill_with_mode(customers, "age_range")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing customer ratings -> median rating."""
    fact = Tables(spark, data_dir).fact.select("transaction_id", "customer_rating")
    return imputation.fill_with_median(fact, "customer_rating")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and missing-token counts per landing column."""
    return profiling.null_counts(Tables(spark, data_dir).landing)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the numeric transaction columns."""
    return profiling.describe(Tables(spark, data_dir).fact, FACT_NUMERIC_COLUMNS)


def value_counts(spark: SparkSession, data_dir: str, column: str = "payment_method") -> DataFrame:
    """Frequency of each raw spelling of a landing column (NULL included)."""
    return profiling.frequencies(Tables(spark, data_dir).landing, column, keep_null=True)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the six tables."""
    t = Tables(spark, data_dir)
    return profiling.shapes({name: t.read(name) for name in DATASET_TABLES})
