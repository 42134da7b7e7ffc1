"""Star-schema maintenance: derive dimension rows from orders, load them
without double counting, merge the catalog feed, validate the fact table.

"First" always means file order, given by explicit ordering columns (the
landing lines carry their arrival time and line id). First rows are picked
with ``min_by`` over a struct, an aggregate that combines partially on each
task, so a customer with millions of lines is reduced where it lies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME_MAX_CHARS = 255

CALENDAR_COLUMNS = ("date_key", "day_of_week", "day_name", "day_of_month", "month", "month_name",
                    "quarter", "year", "is_weekend", "festival_name")
CUSTOMER_COLUMNS = ("customer_id", "customer_segment", "city", "state", "tier", "age_range",
                    "is_prime_member")
FACT_COLUMNS = ("transaction_id", "date_key", "customer_id", "product_id", "original_price_inr",
                "discount_percent", "delivery_days", "payment_method", "corrected_price",
                "return_status", "customer_rating")
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "subcategory", "brand", "model",
                   "launch_year", "base_price_2015", "weight_kg", "product_rating",
                   "is_prime_eligible")
# Columns a catalog line overwrites on a known product; the rest keep their values.
PRODUCT_UPDATED_COLUMNS = ("product_name", "category", "subcategory", "brand", "model")


def first_per_key(df: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """One row per non-NULL ``key`` with ``columns`` taken from its first row by ``order``."""
    first = F.min_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in order]))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(first.alias("__first")).select(
        key, *[F.col(f"__first.{c}").alias(c) for c in columns if c != key])


def insert_new(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Rows of ``incoming`` whose key ``existing`` does not hold (keys of
    ``incoming`` must already be unique)."""
    return incoming.join(existing.select(key), key, "left_anti")


def calendar_rows(dates: DataFrame, date_col: str = "date_key",
                  festival_col: str = "festival_name") -> DataFrame:
    """Calendar attributes of each date: Monday = 1, weekend = Saturday/Sunday."""
    d = F.col(date_col)
    return dates.select(
        d.alias("date_key"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        F.col(festival_col).alias("festival_name"),
    )


def new_calendar_rows(orders: DataFrame, calendar: DataFrame, order: list[str]) -> DataFrame:
    """Calendar rows for order dates the calendar lacks; a date's festival is
    the one on its first order line."""
    firsts = first_per_key(orders.withColumnRenamed("order_date", "date_key"), "date_key", order,
                           ["date_key", "festival_name"])
    return calendar_rows(insert_new(calendar, firsts, "date_key"))


def new_customer_rows(orders: DataFrame, customers: DataFrame, order: list[str]) -> DataFrame:
    """Customer rows for ids the customer table lacks, from each id's first line."""
    attrs = orders.select(
        "customer_id", *order,
        F.col("customer_spending_tier").alias("customer_segment"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
        F.col("customer_tier").alias("tier"),
        F.col("customer_age_group").alias("age_range"),
        "is_prime_member",
    )
    firsts = first_per_key(attrs, "customer_id", order, list(CUSTOMER_COLUMNS))
    return insert_new(customers, firsts, "customer_id").select(*CUSTOMER_COLUMNS)


def _typed(c: Column, dtype: str, scale: int | None) -> Column:
    rounded = F.round(c, scale) if scale is not None else c
    return rounded.try_cast(dtype)


# Target type and rounding of each fact column loaded from a cleaned order.
FACT_TYPES = {
    "original_price_inr": ("decimal(10,2)", 2),
    "discount_percent": ("decimal(4,2)", 2),
    "delivery_days": ("int", 0),
    "corrected_price": ("decimal(10,2)", 2),
    "customer_rating": ("decimal(2,1)", 1),
}


def typed_fact_rows(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Project cleaned orders to the fact schema.

    Lines without a valid order date are dropped. Values are rounded to the
    column's scale; a value that still does not fit its type (a 100 %
    discount in decimal(4,2)) sends the line to the rejects, with a reason,
    instead of being clipped. Returns ``(rows, rejects)``.
    """
    dated = orders.where(F.col("order_date").isNotNull())
    cols = {name: _typed(F.col(name), dtype, scale) for name, (dtype, scale) in FACT_TYPES.items()}
    misfits = F.filter(F.array(*[
        F.when(F.col(name).isNotNull() & cols[name].isNull(), F.lit(f"OUT_OF_RANGE_{name.upper()}"))
        for name in FACT_TYPES]), lambda r: r.isNotNull())
    shaped = dated.select(
        "*", *[cols[name].alias(f"__t_{name}") for name in FACT_TYPES], misfits.alias("__misfits"))
    rows = shaped.where(F.size("__misfits") == 0).select(
        "transaction_id", F.col("order_date").alias("date_key"), "customer_id", "product_id",
        F.col("__t_original_price_inr").alias("original_price_inr"),
        F.col("__t_discount_percent").alias("discount_percent"),
        F.col("__t_delivery_days").alias("delivery_days"),
        "payment_method",
        F.col("__t_corrected_price").alias("corrected_price"),
        "return_status",
        F.col("__t_customer_rating").alias("customer_rating"),
        *[c for c in ("ingest_ts", "src_row") if c in orders.columns],
    )
    rejects = shaped.where(F.size("__misfits") > 0).select(
        "transaction_id", F.explode("__misfits").alias("reason"))
    return rows, rejects


def new_fact_rows(rows: DataFrame, fact: DataFrame, order: list[str]) -> DataFrame:
    """Typed rows whose transaction id the fact table lacks; of repeated ids
    in the input only the first line is loaded (keep-existing load)."""
    firsts = first_per_key(rows, "transaction_id", order, list(FACT_COLUMNS))
    return insert_new(fact, firsts, "transaction_id").select(*FACT_COLUMNS)


def merge_catalog(products: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge catalog lines into the product table.

    Lines with a NULL name or a name over 255 characters are rejected. For
    each product in the accepted lines, the five descriptive columns come
    from its last line (NULLs included); the other columns keep the product
    table's values, or for a new product come from its first line. Returns
    ``(merged products, rejected lines with reason)``.
    """
    name = F.col("product_name")
    reason = F.when(name.isNull(), "NULL_NAME").when(F.length(name) > NAME_MAX_CHARS, "NAME_TOO_LONG")
    tagged = feed.withColumn("reason", reason)
    rejects = tagged.where(F.col("reason").isNotNull()).select("product_id", "feed_seq", "reason")
    accepted = tagged.where(F.col("reason").isNull())
    kept = [c for c in PRODUCT_COLUMNS if c not in ("product_id", *PRODUCT_UPDATED_COLUMNS)]
    first_values = F.struct(
        F.col("launch_year").try_cast("int").alias("launch_year"),
        _typed(F.col("base_price_2015"), "decimal(10,2)", 2).alias("base_price_2015"),
        _typed(F.col("weight_kg"), "decimal(5,2)", 2).alias("weight_kg"),
        _typed(F.col("rating"), "decimal(2,1)", 1).alias("product_rating"),
        F.col("is_prime_eligible").alias("is_prime_eligible"),
    )
    last_values = F.struct(*[F.col(c) for c in PRODUCT_UPDATED_COLUMNS])
    per_product = accepted.groupBy("product_id").agg(
        F.min_by(first_values, "feed_seq").alias("__f"),
        F.max_by(last_values, "feed_seq").alias("__l"),
    )
    merged = products.withColumn("__known", F.lit(True)).join(per_product, "product_id", "full_outer")
    known = F.coalesce(F.col("__known"), F.lit(False))
    in_feed = F.col("__l").isNotNull()
    out = [F.col("product_id")]
    for c in PRODUCT_UPDATED_COLUMNS:
        out.append(F.when(in_feed, F.col(f"__l.{c}")).otherwise(F.col(c)).alias(c))
    for c in kept:
        out.append(F.when(known, F.col(c)).otherwise(F.col(f"__f.{c}")).alias(c))
    merged_rows = merged.select(*out).select(*PRODUCT_COLUMNS)
    return merged_rows, rejects


# Reasons a fact row can violate the warehouse's rules.
NULL_KEY, NULL_PRICE, DUPLICATE_ID = "NULL_KEY", "NULL_PRICE", "DUPLICATE_ID"
MISSING_DATE, MISSING_CUSTOMER, MISSING_PRODUCT = "MISSING_DATE", "MISSING_CUSTOMER", "MISSING_PRODUCT"


def fact_violations(fact: DataFrame, calendar: DataFrame, customers: DataFrame,
                    products: DataFrame) -> DataFrame:
    """Fact rows with the array of rules each breaks (``reasons``; empty = valid).

    Foreign keys are checked with left joins against each dimension's keys
    (one row per key, so no row is multiplied); repeated ids come from a
    grouped count joined back, never from a window over the id.
    """
    cal_keys = calendar.select("date_key").distinct()
    checked = (
        fact.join(cal_keys.withColumn("__has_date", F.lit(True)), "date_key", "left")
        .join(customers.select("customer_id").distinct().withColumn("__has_customer", F.lit(True)),
              "customer_id", "left")
        .join(products.select("product_id").distinct().withColumn("__has_product", F.lit(True)),
              "product_id", "left")
    )
    repeated = (fact.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
                .agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
                .select("transaction_id", F.lit(True).alias("__repeated")))
    checked = checked.join(repeated, "transaction_id", "left")
    null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in
                                            ("transaction_id", "date_key", "customer_id", "product_id")])
    rules = [
        (NULL_KEY, null_key),
        (NULL_PRICE, F.col("corrected_price").isNull()),
        (DUPLICATE_ID, F.col("__repeated").isNotNull()),
        (MISSING_DATE, F.col("date_key").isNotNull() & F.col("__has_date").isNull()),
        (MISSING_CUSTOMER, F.col("customer_id").isNotNull() & F.col("__has_customer").isNull()),
        (MISSING_PRODUCT, F.col("product_id").isNotNull() & F.col("__has_product").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in rules]),
                       lambda r: r.isNotNull())
    return checked.select(*fact.columns, reasons.alias("reasons"))
