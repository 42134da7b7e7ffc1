"""Customer dashboard: single-customer profile, membership value, recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandi.functions.measures import mean, total
from mandi.operators.shares import with_share
from mandi.plans.marts import sales_by_customer, summed_per, with_customers
from mandi.sources.tables import Tables

# Average-spend thresholds (rupees) of the marketing recommendation.
PRIME_HIGH_VALUE_SPEND = 50_000
NON_PRIME_CONVERT_SPEND = 30_000


def customer_profile(spark: SparkSession, data_dir: str, customer_id: str = "C0000000007") -> DataFrame:
    """The customer's dimension row with total, mean and count of its purchases."""
    t = Tables(spark, data_dir)
    who = t.customers.where(F.col("customer_id") == customer_id)
    facts = t.fact.where(F.col("customer_id") == customer_id).join(
        who.select("customer_id"), "customer_id", "left_semi")
    stats = facts.groupBy("customer_id").agg(
        total("corrected_price").alias("total_spend"),
        mean("corrected_price").alias("avg_spend"),
        F.count(F.lit(1)).alias("orders"),
    )
    return who.join(stats, "customer_id", "left").select(
        "customer_id", "customer_segment", "city", "state", "tier", "age_range",
        "is_prime_member", "total_spend", "avg_spend",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
    )


def prime_vs_nonprime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average spend, orders and order share of prime vs non-prime members."""
    groups = (
        sales_by_customer(Tables(spark, data_dir))
        .where(F.col("is_prime_member").isNotNull())
        .groupBy("is_prime_member")
        .agg(mean("corrected_price").alias("avg_spend"),
             F.count("transaction_id").alias("order_count"))
        .withColumn("member_type", F.when(F.col("is_prime_member"), "Prime Members")
                    .otherwise("Non-Prime Members"))
    )
    return with_share(groups, "order_count", "order_share_pct").select(
        "is_prime_member", "member_type", "avg_spend", "order_count", "order_share_pct")


def membership_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average spend per customer segment and prime flag."""
    return (
        sales_by_customer(Tables(spark, data_dir))
        .where(F.col("customer_segment").isNotNull() & F.col("is_prime_member").isNotNull())
        .groupBy("customer_segment", "is_prime_member")
        .agg(mean("corrected_price").alias("avg_spend"))
        .select("customer_segment", "is_prime_member",
                F.when(F.col("is_prime_member"), "Prime").otherwise("Non-Prime").alias("member_type"),
                "avg_spend")
    )


def recommendation(is_prime: F.Column, avg_spend: F.Column) -> F.Column:
    """Marketing action code: PRIME_HIGH / PRIME_ENGAGE for prime members,
    CONVERT / TRIAL for everyone else (strict thresholds)."""
    return (
        F.when(is_prime & (avg_spend > PRIME_HIGH_VALUE_SPEND), "PRIME_HIGH")
        .when(is_prime, "PRIME_ENGAGE")
        .when(avg_spend > NON_PRIME_CONVERT_SPEND, "CONVERT")
        .otherwise("TRIAL")
    )


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer spend profile with its recommendation code.

    A customer is prime when any of its rows says so. Facts are added up per
    customer before the join, so a very active customer never lands whole in
    one task.
    """
    t = Tables(spark, data_dir)
    profile = with_customers(summed_per(t.fact, "customer_id"), t.customers).groupBy("customer_id").agg(
        total("revenue").alias("total_spend"),
        F.try_divide(total("revenue"), F.sum("prices")).alias("avg_spend"),
        F.sum("orders").alias("orders"),
        F.bool_or("is_prime_member").alias("is_prime_member"),
    )
    return profile.withColumn(
        "recommendation",
        recommendation(F.coalesce(F.col("is_prime_member"), F.lit(False)), F.col("avg_spend")),
    )
