"""What the export lines know better than the warehouse and the clean-up rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandi.functions.cleaning import parse_order_date, parse_rating, standardise_city
from mandi.functions.text import null_if_missing
from mandi.sources.tables import Tables

SENT_COLUMNS = ("customer_id", "product_id", "return_status", "order_date", "customer_rating")


def resent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values in which the latest line of a stored transaction differs from the stored row.

    A load that keeps existing rows loses these, for example a later return. Values
    that the line leaves out are no difference.
    """
    t = Tables(spark, data_dir)
    latest = t.read("txn_raw").groupBy("transaction_id").agg(
        F.max_by(F.struct(*SENT_COLUMNS), F.struct("ingest_ts", "src_row")).alias("sent")).select("transaction_id", "sent.*")
    stored = t.fact.select("transaction_id", F.struct("customer_id", "product_id", "return_status", "date_key", "customer_rating").alias("stored"))
    both = parse_rating(latest.join(stored, "transaction_id"), "customer_rating")
    sent = {name: null_if_missing(name) for name in ("customer_id", "product_id", "return_status")} | {
        "date_key": parse_order_date("order_date"), "customer_rating": F.col("customer_rating").try_cast("decimal(38,1)")}
    values = [F.struct(F.lit(name).alias("column_name"), F.col(f"stored.{name}").cast("string").alias("stored"), value.cast("string").alias("sent"))
              for name, value in sent.items()]
    return (both.select("transaction_id", F.inline(F.array(*values)))
            .where(F.col("sent").isNotNull() & ~F.col("stored").eqNullSafe(F.col("sent"))))


def city_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city spelling that no customer's city has, the city where most
    customers who use it live."""
    t = Tables(spark, data_dir)
    lines = standardise_city(t.landing.select("customer_id", "customer_city"), "customer_city", "spelling")
    used = lines.where(F.col("spelling").isNotNull()).select("customer_id", "spelling").distinct()
    homes = t.customers.where(F.col("city").isNotNull()).select("customer_id", F.col("city").alias("home"))
    unknown = used.join(homes.select(F.col("home").alias("spelling")).distinct(), "spelling", "left_anti")
    counts = unknown.join(homes, "customer_id").groupBy("spelling", "home").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("spelling").agg(
        F.min_by("home", F.struct(-F.col("n"), "home")).alias("suggested_city"), F.sum("n").alias("customers"),
        (F.max("n") * 100.0 / F.sum("n")).alias("share_pct"))
