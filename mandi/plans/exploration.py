"""Exploratory sales analyses: time, customers, products, festivals, prices.

Dense grids (year x month, brand/subcategory x year, subcategory x brand,
year x payment method) are built from the distinct values on each axis and
left-joined to the aggregated cells. The year axis is bounded by the
calendar, so it is the side that gets broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandi.functions.histogram import equal_width_histogram
from mandi.functions.measures import mean, total
from mandi.functions.quantiles import grouped_quantiles
from mandi.operators.scalars import attach_row
from mandi.operators.shares import with_share
from mandi.operators.topk import ranked_top
from mandi.plans.marts import (
    product_mart,
    sales_by_customer,
    sales_by_date,
    sales_by_product,
    with_calendar,
    with_customers,
)
from mandi.session import materialize
from mandi.sources.tables import Tables

NO_FESTIVAL = "No Festival"


def _sum_by(df: DataFrame, key: str, name: str = "sales") -> DataFrame:
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(total("corrected_price").alias(name)))


def yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per calendar year."""
    return sales_by_date(Tables(spark, data_dir)).groupBy("year").agg(
        total("corrected_price").alias("sales"))


def year_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales for all twelve months of every year with sales (0 when none)."""
    sales = sales_by_date(Tables(spark, data_dir))
    cells = sales.groupBy("year", "month").agg(F.sum("corrected_price").alias("s"))
    grid = (cells.select("year").distinct()
            .select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")))
    return grid.join(cells, ["year", "month"], "left").select(
        "year", "month",
        F.date_format(F.make_date(F.lit(2000), "month", F.lit(1)), "MMM").alias("month_abbr"),
        F.coalesce(F.col("s").cast("double"), F.lit(0.0)).alias("sales"),
    )


def seasonal_last6(spark: SparkSession, data_dir: str, years: int = 6) -> DataFrame:
    """Monthly sales of the most recent ``years`` years with sales."""
    sales = sales_by_date(Tables(spark, data_dir))
    cells = sales.groupBy("year", "month").agg(total("corrected_price").alias("sales"))
    recent = cells.select("year").distinct().orderBy(F.desc("year")).limit(years)
    return cells.join(F.broadcast(recent), "year", "left_semi")


def rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase frequency and monetary value per customer."""
    return (
        Tables(spark, data_dir).fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("transaction_id").alias("frequency"),
             total("corrected_price").alias("monetary"))
    )


def payment_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per (year, payment method) on the full grid (0 when none)."""
    kept = sales_by_date(Tables(spark, data_dir)).where(F.col("payment_method").isNotNull())
    cells = materialize(kept.groupBy("year", "payment_method").agg(F.count(F.lit(1)).alias("n")), "grid-cells")
    methods = cells.select("payment_method").distinct()
    grid = with_each_year(methods, cells)
    return grid.join(cells, ["year", "payment_method"], "left").select(
        "year", "payment_method", F.coalesce("n", F.lit(0)).cast("bigint").alias("transactions"))


def with_each_year(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Repeat every row of ``rows`` once per year present in ``cells``.

    The years (bounded by the calendar) are gathered into one array value,
    attached to each row as a scalar subquery and exploded.
    """
    years = cells.agg(F.array_sort(F.collect_set("year")).alias("__years"))
    return attach_row(rows, years, how="inner").select(
        *rows.columns, F.explode("__years").alias("year"))


def subcategory_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per product subcategory."""
    return _sum_by(sales_by_product(Tables(spark, data_dir)), "subcategory")


def subcategory_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and share (%, one decimal) per subcategory."""
    return with_share(_sum_by(sales_by_product(Tables(spark, data_dir)), "subcategory"),
                      "sales", "share_pct", decimals=1)


def prime_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order amount of prime and non-prime customers."""
    return (
        sales_by_customer(Tables(spark, data_dir)).where(F.col("is_prime_member").isNotNull())
        .groupBy("is_prime_member").agg(mean("corrected_price").alias("avg_amount"))
    )


def city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per customer city."""
    return _sum_by(sales_by_customer(Tables(spark, data_dir)), "city")


def tier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per city tier."""
    return _sum_by(sales_by_customer(Tables(spark, data_dir)), "tier")


def age_group_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per customer age range."""
    return _sum_by(sales_by_customer(Tables(spark, data_dir)), "age_range")


def tier_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per (city tier, year)."""
    t = Tables(spark, data_dir)
    sales = with_customers(with_calendar(t.fact, t.calendar), t.customers)
    return (sales.where(F.col("tier").isNotNull()).groupBy("tier", "year")
            .agg(total("corrected_price").alias("sales")))


def daily_sales(t: Tables) -> DataFrame:
    """Exact decimal sales per date with the date's festival flag."""
    sales = sales_by_date(t)
    flag = F.when(F.col("festival_name").isNull() | (F.col("festival_name") == NO_FESTIVAL),
                  NO_FESTIVAL).otherwise("Festival")
    return (
        sales.groupBy(F.col("date_key").alias("order_date"), "festival_name")
        .agg(F.sum("corrected_price").alias("total_exact"))
        .withColumn("festival_flag", flag)
    )


def daily_sales_festival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per day with a festival / no-festival flag."""
    return daily_sales(Tables(spark, data_dir)).select(
        "order_date", F.col("total_exact").cast("double").alias("total_sales"), "festival_flag")


def festival_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily sales on festival days versus other days."""
    return daily_sales(Tables(spark, data_dir)).groupBy("festival_flag").agg(
        mean("total_exact").alias("avg_daily_sales"), F.count(F.lit(1)).alias("days"))


def festival_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of daily sales per festival flag."""
    daily = daily_sales(Tables(spark, data_dir)).select(
        "festival_flag", F.col("total_exact").cast("double").alias("x"))
    quart = grouped_quantiles(daily, ["festival_flag"], "x", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    low_fence = F.col("q1") - 1.5 * F.col("iqr")
    high_fence = F.col("q3") + 1.5 * F.col("iqr")
    x = F.col("x")
    return (
        daily.join(quart, "festival_flag")
        .groupBy("festival_flag", "q1", "median", "q3", "iqr")
        .agg(
            F.min(F.when(x >= low_fence, x)).alias("lower_whisker"),
            F.max(F.when(x <= high_fence, x)).alias("upper_whisker"),
            F.count_if((x < low_fence) | (x > high_fence)).alias("outliers"),
        )
    )


def festival_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales on festival days only."""
    return (
        daily_sales(Tables(spark, data_dir))
        .where(F.col("festival_flag") == "Festival")
        .select("order_date", "festival_name", F.col("total_exact").cast("double").alias("total_sales"))
    )


def price_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price paid and number of sales per (subcategory, year)."""
    return (
        product_mart(Tables(spark, data_dir)).where(F.col("subcategory").isNotNull())
        .groupBy("subcategory", "year")
        .agg(mean("corrected_price").alias("avg_price"), F.count(F.lit(1)).alias("demand"))
    )


def delivery_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Delivery days in equal-width bins."""
    return equal_width_histogram(Tables(spark, data_dir).fact, "delivery_days", bins)


def discount_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Discount percentages in equal-width bins."""
    return equal_width_histogram(Tables(spark, data_dir).fact, "discount_percent", bins)


def purchase_frequency(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Number of purchases per customer, in equal-width bins."""
    per_customer = (Tables(spark, data_dir).fact.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("x")))
    return equal_width_histogram(per_customer, "x", bins, count_name="customers")


def return_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and share per return status."""
    counts = (Tables(spark, data_dir).fact.where(F.col("return_status").isNotNull())
              .groupBy("return_status").count())
    return with_share(counts, "count", "share_pct")


def returned_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings given on returned orders: count per rating value."""
    return (
        Tables(spark, data_dir).fact
        .where((F.col("return_status") == "Returned") & F.col("customer_rating").isNotNull())
        .groupBy(F.col("customer_rating").cast("double").alias("customer_rating")).count()
        .orderBy("customer_rating")
    )


def top_brands(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` brands with the highest sales."""
    sales = _sum_by(sales_by_product(Tables(spark, data_dir)), "brand")
    return ranked_top(sales, k, [F.desc("sales"), F.asc("brand")], ["brand", "sales"])


def spending_tier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and sales per customer spending segment."""
    return (
        sales_by_customer(Tables(spark, data_dir)).where(F.col("customer_segment").isNotNull())
        .groupBy("customer_segment")
        .agg(F.count(F.lit(1)).alias("transactions"), total("corrected_price").alias("sales"))
    )


def sales_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per customer rating value."""
    return (
        Tables(spark, data_dir).fact.where(F.col("customer_rating").isNotNull())
        .groupBy(F.col("customer_rating").cast("double").alias("customer_rating"))
        .agg(total("corrected_price").alias("sales"))
    )


def product_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sales per (brand, subcategory) on the full grid (0 when none)."""
    kept = product_mart(Tables(spark, data_dir)).where(
        F.col("brand").isNotNull() & F.col("subcategory").isNotNull())
    cells = materialize(kept.groupBy("brand", "subcategory", "year").agg(F.sum("corrected_price").alias("s")), "grid-cells")
    pairs = cells.select("brand", "subcategory").distinct()
    grid = with_each_year(pairs, cells)
    return grid.join(cells, ["brand", "subcategory", "year"], "left").select(
        "brand", "subcategory", "year",
        F.coalesce(F.col("s").cast("double"), F.lit(0.0)).alias("sales"))


def _list_value_cells(t: Tables) -> DataFrame:
    """Listed-price totals of the pairs that occur, stored: grids read them several times."""
    kept = sales_by_product(t).where(F.col("subcategory").isNotNull() & F.col("brand").isNotNull())
    return materialize(kept.groupBy("subcategory", "brand").agg(F.sum("original_price_inr").alias("v")), "grid-cells")


def _dense(cells: DataFrame, brands: DataFrame) -> DataFrame:
    """Every subcategory of ``cells`` next to every brand of ``brands``, with
    the pair's listed-price total (0 when none).

    The subcategories (bounded by the product dimension) are gathered into
    one array value, attached to each brand as a scalar subquery and
    exploded, as the year grids are.
    """
    subcategories = cells.agg(F.array_sort(F.collect_set("subcategory")).alias("__subcategories"))
    grid = attach_row(brands, subcategories, how="inner").select(
        F.explode("__subcategories").alias("subcategory"), *brands.columns)
    return grid.join(cells, ["subcategory", "brand"], "left").withColumn(
        "list_value", F.coalesce(F.col("v").cast("double"), F.lit(0.0))).drop("v")


def category_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed-price totals for every (subcategory, brand) pair (0 when none).

    The grid is the output itself: |subcategories| x |brands| rows.
    """
    cells = _list_value_cells(Tables(spark, data_dir))
    return _dense(cells, cells.select("brand").distinct())


def category_brand_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Subcategory x brand listed-price totals for the ``k`` largest brands."""
    cells = _list_value_cells(Tables(spark, data_dir))
    brand_totals = cells.groupBy("brand").agg(
        F.coalesce(F.sum("v"), F.lit(0)).alias("brand_total"))
    top = ranked_top(brand_totals, k, [F.desc("brand_total"), F.asc("brand")],
                     ["brand"]).withColumnRenamed("rank", "brand_rank")
    # ``top`` holds at most k rows.
    grid = _dense(cells, top.select("brand"))
    return grid.join(F.broadcast(top), "brand").select("subcategory", "brand", "list_value", "brand_rank")


def delivery_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each (delivery days, rating) pair occurs."""
    return (
        Tables(spark, data_dir).fact
        .where(F.col("delivery_days").isNotNull() & F.col("customer_rating").isNotNull())
        .groupBy("delivery_days", F.col("customer_rating").cast("double").alias("customer_rating"))
        .count()
    )
