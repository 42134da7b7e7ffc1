"""What became of the export lines: customer history, load reconciliation, completeness of sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mandi.functions.cleaning import parse_order_date, parse_price, parse_rating
from mandi.functions.text import is_missing, null_if_missing, read_amount, read_number, strip
from mandi.operators.duplicates import mark_error_groups
from mandi.operators.history import versions
from mandi.operators.warehouse import NAME_MAX_CHARS
from mandi.sources.tables import Tables

# Largest values that the fact table's columns hold, after rounding.
MOST_RUPEES, MOST_DISCOUNT, MOST_RATING = 99_999_999.99, 99.99, 9.9


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state, city tier and spending segment that the export reported for a
    customer, with the time from and until which it held."""
    lines = Tables(spark, data_dir).read("txn_raw").dropDuplicates(["src_row"]).select(
        null_if_missing("customer_id").alias("customer_id"), null_if_missing("customer_state").alias("state"),
        null_if_missing("customer_tier").alias("tier"), null_if_missing("customer_spending_tier").alias("customer_segment"),
        "ingest_ts", "src_row")
    return versions(lines, "customer_id", ["state", "tier", "customer_segment"], "ingest_ts", "src_row")


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per export file and outcome of a warehouse load; every line counts
    once, with the first outcome that fits. ``NEW`` lines are loaded, the others are
    already known or refused."""
    t = Tables(spark, data_dir)
    named = F.length("product_name") <= NAME_MAX_CHARS
    products = (t.products.select("product_id").unionByName(t.catalog_feed.where(named).select("product_id"))
                .distinct().withColumn("known", F.lit(True)))
    loaded = t.fact.select("transaction_id").distinct().withColumn("loaded", F.lit(True))
    lines = mark_error_groups(t.landing.select(
        "transaction_id", "customer_id", "product_id", "order_date", "final_amount_inr", "original_price_inr",
        "discount_percent", "customer_rating", "src_file", "src_row"))
    lines = parse_rating(lines, "customer_rating", "rating").select(
        "src_file", "src_row", "transaction_id", "product_id", "is_error", "rating",
        parse_order_date("order_date").isNull().alias("no_date"), parse_price("original_price_inr").alias("price"),
        read_number(strip(null_if_missing("discount_percent"))).alias("discount"),
        (is_missing("transaction_id") | is_missing("customer_id") | is_missing("product_id")).alias("no_key"))
    too_large = ((F.round("price", 2) > MOST_RUPEES) | F.coalesce(F.round("discount", 2) > MOST_DISCOUNT, F.lit(False))
                 | F.coalesce(F.round("rating", 1) > MOST_RATING, F.lit(False)))
    outcome = (F.when(F.col("is_error"), "ERROR_DUPLICATE").when(F.col("no_date"), "NO_DATE").when(F.col("no_key"), "NO_KEY")
               .when(F.col("known").isNull(), "UNKNOWN_PRODUCT").when(F.col("price").isNull(), "NO_PRICE")
               .when(too_large, "TOO_LARGE").when(F.col("loaded").isNotNull(), "ALREADY_LOADED"))
    settled = (lines.join(products, "product_id", "left").join(loaded, "transaction_id", "left")
               .select("src_file", "src_row", "transaction_id", outcome.alias("outcome")))

    # Of the lines left, the first of each transaction is new. They are counted per
    # transaction and file, so that an id on very many lines is a few rows.
    left = (settled.where(F.col("outcome").isNull()).groupBy("transaction_id", "src_file")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("src_row").alias("first")))
    new = left.groupBy("transaction_id").agg(F.min_by("src_file", F.struct("first", "src_file")).alias("src_file"))
    counts = (settled.where(F.col("outcome").isNotNull()).groupBy("src_file", "outcome").agg(F.count(F.lit(1)).alias("lines"))
              .unionByName(new.groupBy("src_file").agg(F.count(F.lit(1)).alias("lines")).withColumn("outcome", F.lit("NEW")))
              .unionByName(left.select("src_file", "lines").unionByName(new.select("src_file", F.lit(-1).cast("bigint").alias("lines")))
                           .groupBy("src_file").agg(F.sum("lines").alias("lines")).withColumn("outcome", F.lit("REPEATED_ID"))))
    return counts.where(F.col("lines") > 0).select("src_file", "outcome", "lines")


def sales_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and sales of each order month as known at the end of each later month
    in which lines for it arrived, so that late lines aren't mistaken for falling sales."""
    month = F.trunc(parse_order_date("order_date"), "month")
    # Lines with equal src_row are copies; distinct on the parsed values shuffles little.
    lines = Tables(spark, data_dir).landing.select(
        "src_row", month.alias("order_month"), F.trunc(F.col("ingest_ts").cast("date"), "month").alias("arrived"),
        read_amount("final_amount_inr").alias("amount")).where(F.col("order_month").isNotNull()).distinct()
    cells = lines.groupBy("order_month", F.greatest("arrived", "order_month").alias("known_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("amount"), F.lit(0)).alias("sales"))
    whole = Window.partitionBy("order_month")
    so_far = whole.orderBy("known_month")
    known = cells.select("order_month", "known_month", F.sum("orders").over(so_far).alias("orders"),
                         F.sum("sales").over(so_far).cast("double").alias("sales"), F.sum("sales").over(whole).cast("double").alias("all"))
    return known.select("order_month", "known_month", "orders", "sales",
                        F.when(F.col("all") != 0, 100 * F.col("sales") / F.col("all")).alias("sales_pct"))
