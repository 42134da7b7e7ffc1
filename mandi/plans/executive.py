"""Executive dashboard: yearly KPIs, year-over-year growth, top subcategories."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandi.functions.formatting import format_kpi
from mandi.functions.measures import total
from mandi.operators.topk import ranked_top
from mandi.plans.marts import sales_by_product, with_calendar
from mandi.sources.tables import Tables


def yearly_kpis(fact: DataFrame, calendar: DataFrame, years: list[int]) -> DataFrame:
    """Revenue, distinct customers, distinct orders and AOV per chosen year."""
    sales = with_calendar(fact.select("date_key", "customer_id", "transaction_id",
                                      "corrected_price"), calendar.select("date_key", "year"))
    return (
        sales.where(F.col("year").isin(years))
        .groupBy("year")
        .agg(
            total("corrected_price").alias("total_revenue"),
            F.count_distinct("customer_id").alias("active_customers"),
            F.count_distinct("transaction_id").alias("total_orders"),
        )
        .withColumn("aov", F.try_divide("total_revenue", F.col("total_orders").cast("double")))
    )


def exec_summary(spark: SparkSession, data_dir: str, as_of_year: int = 2024) -> DataFrame:
    """KPIs of the reporting year and the year before, newest first."""
    t = Tables(spark, data_dir)
    return yearly_kpis(t.fact, t.calendar, [as_of_year, as_of_year - 1]).orderBy(F.desc("year"))


def exec_yoy(spark: SparkSession, data_dir: str, as_of_year: int = 2024) -> DataFrame:
    """Growth of revenue, customers and AOV against the previous year.

    Growth is 0 for all three when the previous year is missing or any of its
    three figures is 0 or NULL; no row when the reporting year has no sales.
    """
    t = Tables(spark, data_dir)
    figures = F.struct("total_revenue", "active_customers", "total_orders", "aov")
    # Both years side by side in one row, so the facts are read once.
    years = yearly_kpis(t.fact, t.calendar, [as_of_year, as_of_year - 1]).agg(
        F.max(F.when(F.col("year") == as_of_year, figures)).alias("now"),
        F.max(F.when(F.col("year") == as_of_year - 1, figures)).alias("before"),
    )
    compared = ("total_revenue", "active_customers", "aov")
    valid = F.coalesce(reduce(and_, [F.col(f"before.{c}") != 0 for c in compared]), F.lit(False))

    def growth(name: str) -> F.Column:
        now, before = (F.col(f"{year}.{name}").cast("double") for year in ("now", "before"))
        return F.when(valid, (now - before) / before).otherwise(F.lit(0.0))

    return years.where(F.col("now").isNotNull()).select(
        F.lit(as_of_year).alias("year"), "now.*",
        growth("total_revenue").alias("revenue_growth"),
        growth("active_customers").alias("customer_growth"),
        growth("aov").alias("aov_growth"),
    )


def top_categories(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` subcategories with the highest lifetime revenue (NULL is a group)."""
    t = Tables(spark, data_dir)
    revenue = sales_by_product(t).groupBy("subcategory").agg(total("corrected_price").alias("revenue"))
    return ranked_top(revenue, k, [F.desc("revenue"), F.asc_nulls_last("subcategory")],
                      ["subcategory", "revenue"])



def kpi_tiles(spark: SparkSession, data_dir: str, as_of_year: int = 2024) -> DataFrame:
    """The executive KPI tiles of the reporting year as display text:
    revenue and AOV in rupees with magnitude suffix, active customers,
    orders, and the three growth rates as percentages."""
    yoy = exec_yoy(spark, data_dir, as_of_year)
    return yoy.select(
        "year",
        format_kpi("total_revenue", unit="₹").alias("revenue"),
        format_kpi("active_customers").alias("active_customers"),
        format_kpi("aov", unit="₹").alias("aov"),
        format_kpi("total_orders", precision=0).alias("orders"),
        format_kpi("revenue_growth", "percent").alias("revenue_growth"),
        format_kpi("customer_growth", "percent").alias("customer_growth"),
        format_kpi("aov_growth", "percent").alias("aov_growth"),
    )
