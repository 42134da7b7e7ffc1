"""Inventory dashboard: product ranking, demand, monthly series, rating vs sales.

Every query takes an optional ``category``: when given, only lines of
products in that category count (the dashboard's category filter; ``None``
means all categories). The filter sits on the product table, so Catalyst
pushes it into the product scan and the fact join only keeps matching
products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mandi.functions.measures import total
from mandi.operators.scalars import attach_row
from mandi.operators.topk import ranked_top
from mandi.plans.marts import product_mart, summed_per, with_calendar, with_products
from mandi.sources.tables import Tables


def _mart(spark: SparkSession, data_dir: str, category: str | None) -> DataFrame:
    t = Tables(spark, data_dir)
    mart = product_mart(t)
    return mart if category is None else mart.where(F.col("category") == F.lit(category))


def _per_product(spark: SparkSession, data_dir: str, category: str | None) -> DataFrame:
    """Revenue, orders, facts and mean rating per product, added up before the
    product join so that a best seller doesn't fill one task."""
    t = Tables(spark, data_dir)
    products = t.products if category is None else t.products.where(F.col("category") == F.lit(category))
    return with_products(summed_per(with_calendar(t.fact, t.calendar), "product_id"), products).groupBy(
        "product_id", "product_name").agg(
        total("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.sum("facts").alias("facts"),
        F.try_divide(total("ratings"), F.sum("rated")).alias("avg_rating"),
    )


def top_products(spark: SparkSession, data_dir: str, k: int = 10,
                 category: str | None = None) -> DataFrame:
    """The ``k`` products with the highest revenue."""
    return ranked_top(_per_product(spark, data_dir, category), k, [F.desc("revenue"), F.asc("product_id")],
                      ["product_id", "product_name", "revenue"])


def revenue_by_subcategory(spark: SparkSession, data_dir: str,
                           category: str | None = None) -> DataFrame:
    """Revenue per product subcategory."""
    return (
        _mart(spark, data_dir, category)
        .where(F.col("subcategory").isNotNull())
        .groupBy("subcategory")
        .agg(total("corrected_price").alias("revenue"))
    )


def product_demand(spark: SparkSession, data_dir: str, k: int = 10,
                   category: str | None = None) -> DataFrame:
    """The ``k`` products sold most often (number of transactions)."""
    counts = _per_product(spark, data_dir, category).withColumnRenamed("orders", "sales_count")
    return ranked_top(counts, k, [F.desc("sales_count"), F.asc("product_id")],
                      ["product_id", "product_name", "sales_count"])


def turnover_score(spark: SparkSession, data_dir: str, k: int = 10,
                   category: str | None = None) -> DataFrame:
    """Top ``k`` products by sales count, scored against the best seller."""
    counts = _per_product(spark, data_dir, category).withColumnRenamed("facts", "sales_count")
    best = counts.agg(F.max("sales_count").alias("best"))
    scored = attach_row(counts, best).withColumn(
        "turnover_score", F.col("sales_count") / F.col("best").cast("double"))
    return ranked_top(scored, k, [F.desc("sales_count"), F.asc("product_id")],
                      ["product_id", "product_name", "sales_count", "turnover_score"])


def monthly_series(mart: DataFrame) -> DataFrame:
    """Revenue per (year, month) with sales, with the month's first day."""
    return (
        mart
        .groupBy("year", "month")
        .agg(total("corrected_price").alias("revenue"))
        .withColumn("month_start", F.make_date("year", "month", F.lit(1)))
        .select("year", "month", "month_start", "revenue")
    )


def monthly_revenue(spark: SparkSession, data_dir: str,
                    category: str | None = None) -> DataFrame:
    """Revenue per calendar month, as a time series in month order."""
    return monthly_series(_mart(spark, data_dir, category)).orderBy("year", "month")


def moving_average_3m(spark: SparkSession, data_dir: str,
                      category: str | None = None) -> DataFrame:
    """Monthly revenue with the trailing mean of the last three present months.

    The window runs over the monthly series (one row per month with sales),
    which is bounded by the calendar, so a single ordered window is fine.
    """
    series = monthly_series(_mart(spark, data_dir, category))
    last3 = Window.orderBy("year", "month").rowsBetween(-2, Window.currentRow)
    forecast = F.when(F.count("revenue").over(last3) == 3, F.avg("revenue").over(last3))
    return series.withColumn("forecast", forecast).orderBy("year", "month")


def rating_vs_sales(spark: SparkSession, data_dir: str,
                    category: str | None = None) -> DataFrame:
    """Average customer rating and number of sales per product."""
    return _per_product(spark, data_dir, category).select(
        "product_id", "product_name", "avg_rating", F.col("facts").alias("total_sales"))


def rating_sales_corr(spark: SparkSession, data_dir: str,
                      category: str | None = None) -> DataFrame:
    """Pearson correlation across products of average rating and sales count,
    rounded to 3 decimals; NULL for fewer than two products or no variance."""
    per_product = rating_vs_sales(spark, data_dir, category).where(F.col("avg_rating").isNotNull())
    x, y = F.col("avg_rating"), F.col("total_sales").cast("double")
    stats = per_product.agg(
        F.count(F.lit(1)).alias("n"),
        F.corr(x, y).alias("r"),
        # Means of equal ratings can differ in their last bits.
        (F.max(x.cast("decimal(20,10)")) > F.min(x.cast("decimal(20,10)"))).alias("x_varies"),
        (F.max(y) > F.min(y)).alias("y_varies"),
    )
    usable = (F.col("n") >= 2) & F.col("x_varies") & F.col("y_varies") & ~F.isnan("r")
    return stats.select(F.when(usable, F.round("r", 3)).alias("corr"))
