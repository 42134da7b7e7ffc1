"""Revenue dashboard: revenue by customer state and segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mandi.functions.measures import total
from mandi.operators.shares import with_share
from mandi.plans.marts import sales_by_customer, summed_per, with_customers
from mandi.sources.tables import Tables


def _state_segment_groups(t: Tables) -> DataFrame:
    """Exact decimal revenue, transactions and distinct customers per
    (state, segment); NULL values form their own groups."""
    return (
        with_customers(summed_per(t.fact, "customer_id"), t.customers)
        .groupBy("state", F.col("customer_segment").alias("segment"))
        .agg(
            F.sum("revenue").alias("revenue_exact"),
            F.sum("orders").alias("total_transactions"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )


def _largest_first(groups: DataFrame) -> DataFrame:
    return (
        groups.select("state", "segment", F.col("revenue_exact").cast("double").alias("revenue"),
                      "total_transactions", "unique_customers")
        .orderBy(F.desc("revenue"), "state", "segment")
    )


def geo_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, transactions and distinct customers per state and segment."""
    return _largest_first(_state_segment_groups(Tables(spark, data_dir)))


def geo_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals over all state x segment groups."""
    return _state_segment_groups(Tables(spark, data_dir)).agg(
        F.sum("revenue_exact").cast("double").alias("total_revenue"),
        F.coalesce(F.sum("unique_customers"), F.lit(0)).cast("bigint").alias("total_customers"),
        F.coalesce(F.sum("total_transactions"), F.lit(0)).cast("bigint").alias("total_transactions"),
    )


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per customer state (customers without a state left out)."""
    return (
        sales_by_customer(Tables(spark, data_dir))
        .where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(total("corrected_price").alias("revenue"))
    )


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and share of revenue per customer segment."""
    per_segment = (
        sales_by_customer(Tables(spark, data_dir))
        .where(F.col("customer_segment").isNotNull())
        .groupBy(F.col("customer_segment").alias("segment"))
        .agg(total("corrected_price").alias("revenue"))
    )
    return with_share(per_segment, "revenue", "share_pct")


def geo_drilldown(
    spark: SparkSession,
    data_dir: str,
    states: tuple[str, ...] = ("Maharashtra", "Karnataka"),
    segments: tuple[str, ...] = ("Premium", "High"),
) -> DataFrame:
    """geo_revenue rows restricted to chosen states and segments (empty = all)."""
    groups = _state_segment_groups(Tables(spark, data_dir))
    if states:
        groups = groups.where(F.col("state").isin(*states))
    if segments:
        groups = groups.where(F.col("segment").isin(*segments))
    return _largest_first(groups)


def revenue_page(
    spark: SparkSession,
    data_dir: str,
    states: tuple[str, ...] = ("Maharashtra", "Karnataka"),
    segments: tuple[str, ...] = ("Premium", "High"),
) -> DataFrame:
    """Revenue by state and revenue share by segment under the page's filters
    (empty = all), one row per chart and item."""
    sales = sales_by_customer(Tables(spark, data_dir))
    if states:
        sales = sales.where(F.col("state").isin(*states))
    if segments:
        sales = sales.where(F.col("customer_segment").isin(*segments))
    cells = sales.groupBy("state", "customer_segment").agg(F.sum("corrected_price").alias("revenue"))
    items = F.array(F.struct(F.lit("state").alias("chart"), F.col("state").alias("item")),
                    F.struct(F.lit("segment").alias("chart"), F.col("customer_segment").alias("item")))
    charts = (cells.select(F.inline(items), "revenue").where("item is not null")
              .groupBy("chart", "item").agg(F.sum("revenue").cast("double").alias("revenue")))
    whole = F.sum("revenue").over(Window.partitionBy("chart"))
    share = F.when(F.col("chart") == "segment", F.try_divide(100 * F.col("revenue"), whole))
    return charts.select("chart", "item", "revenue", share.alias("share_pct"))
