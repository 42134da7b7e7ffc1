"""Advanced analytics dashboard: overall KPIs over fully described sales,
threshold alerts and the dashboards' filter options."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandi.functions.histogram import equal_width_histogram
from mandi.functions.measures import mean, returned_flag, total
from mandi.plans.marts import full_mart, sales_by_date
from mandi.sources.tables import Tables

# Alert thresholds: mean delivery days above, return fraction above, mean rating below.
SLOW_DELIVERY_DAYS = 7.0
HIGH_RETURN_FRACTION = 0.10
LOW_RATING = 3.5


def advanced_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, mean delivery days, return rate (%) and mean rating."""
    n = F.count(F.lit(1))
    return full_mart(Tables(spark, data_dir)).agg(
        F.coalesce(total("corrected_price"), F.lit(0.0)).alias("total_revenue"),
        F.round(mean("delivery_days"), 2).alias("avg_delivery_days"),
        F.round(F.try_divide(F.sum(returned_flag("return_status")) * 100.0, n), 2).alias("return_rate_pct"),
        F.round(mean("customer_rating"), 2).alias("avg_rating"),
    )


def monthly_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue labelled 'year-month' (month not zero-padded)."""
    return (
        full_mart(Tables(spark, data_dir))
        .groupBy("year", "month")
        .agg(total("corrected_price").alias("revenue"))
        .select("year", "month", F.concat_ws("-", F.col("year").cast("string"),
                                              F.col("month").cast("string")).alias("period"), "revenue")
    )


def delivery_histogram_10(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Delivery days of fully described sales in equal-width bins."""
    return equal_width_histogram(full_mart(Tables(spark, data_dir)), "delivery_days", bins)


def spend_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spend per customer rating value."""
    return (
        full_mart(Tables(spark, data_dir))
        .where(F.col("customer_rating").isNotNull())
        .groupBy(F.col("customer_rating").cast("double").alias("customer_rating"))
        .agg(mean("corrected_price").alias("avg_spend"))
    )


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fired alert (code, metric, threshold); HEALTHY if none fired.

    All three metrics come from one aggregate row; the alerts are an array
    built from it, so the whole check is a single pass over the sales.
    """
    metrics = full_mart(Tables(spark, data_dir)).agg(
        mean("delivery_days").alias("delivery"),
        F.try_divide(F.sum(returned_flag("return_status")).cast("double"),
                     F.count(F.lit(1))).alias("returns"),
        mean("customer_rating").alias("rating"),
    )

    def alert(code: str, metric: str, threshold: float, fired: F.Column) -> F.Column:
        return F.struct(F.lit(code).alias("code"), F.col(metric).alias("metric"),
                        F.lit(threshold).alias("threshold"),
                        F.coalesce(fired, F.lit(False)).alias("fired"))

    candidates = F.array(
        alert("SLOW_DELIVERY", "delivery", SLOW_DELIVERY_DAYS, F.col("delivery") > SLOW_DELIVERY_DAYS),
        alert("HIGH_RETURNS", "returns", HIGH_RETURN_FRACTION, F.col("returns") > HIGH_RETURN_FRACTION),
        alert("LOW_RATING", "rating", LOW_RATING, F.col("rating") < LOW_RATING),
    )
    fired = F.filter(candidates, lambda a: a["fired"])
    healthy = F.array(F.struct(F.lit("HEALTHY").alias("code"), F.lit(None).cast("double").alias("metric"),
                               F.lit(None).cast("double").alias("threshold"),
                               F.lit(True).alias("fired")))
    shown = F.when(F.size(fired) > 0, fired).otherwise(healthy)
    return metrics.select(F.explode(shown).alias("a")).select("a.code", "a.metric", "a.threshold")


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL states, segments, categories and sales years."""
    t = Tables(spark, data_dir)

    def option(name: str, df: DataFrame, column: str) -> DataFrame:
        return (df.where(F.col(column).isNotNull())
                .select(F.lit(name).alias("option"), F.col(column).cast("string").alias("value"))
                .distinct())

    years = sales_by_date(t).select("year")
    return (
        option("state", t.customers, "state")
        .unionByName(option("segment", t.customers, "customer_segment"))
        .unionByName(option("category", t.products, "category"))
        .unionByName(option("year", years, "year"))
        .orderBy("option", "value")
    )
