"""Products that the same customers buy more often than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandi.operators.topk import ranked_top
from mandi.sources.tables import Tables

MIN_CUSTOMERS = 20
MOST_MARKS = 62  # bits of a bigint


def bundles(facts: DataFrame, min_customers: int = MIN_CUSTOMERS) -> DataFrame:
    """Pairs of products that at least ``min_customers`` customers have both
    bought, and more of them than if purchases were independent (``lift`` above 1).

    A reseller that has bought most of the catalog would add nearly every pair of products.
    So the busiest customers, fewer than ``min_customers``, propose no pairs: alone
    they can't make one. Each is a bit in the ``marks`` of the products it has bought,
    and the bits that two products share are added to the count of their pair.
    """
    bought = facts.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()).select("customer_id", "product_id").distinct()
    everyone = bought.agg(F.count_distinct("customer_id")).scalar()
    sizes = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= min_customers)
    baskets = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("products"))
    busiest = F.broadcast(ranked_top(baskets, min(min_customers - 1, MOST_MARKS), [F.desc("products"), "customer_id"], ["customer_id"]))
    marks = bought.join(busiest, "customer_id").groupBy("product_id").agg(F.sum(F.pow(F.lit(2.0), F.col("rank") - 1).cast("bigint")).alias("marks"))
    products = sizes.join(marks, "product_id", "left").withColumn("marks", F.coalesce("marks", F.lit(0).cast("bigint")))

    usual = bought.join(busiest, "customer_id", "left_anti").join(products, "product_id")
    one, other = (usual.select("customer_id", *[F.col(c).alias(f"{c}_{side}") for c in ("product_id", "customers", "marks")]) for side in "ab")
    shared = F.bit_count(F.col("marks_a").bitwiseAND(F.col("marks_b")))
    pairs = (one.join(other, "customer_id").where(F.col("product_id_a") < F.col("product_id_b"))
             .groupBy(F.col("product_id_a").alias("product_a"), F.col("product_id_b").alias("product_b"), "customers_a", "customers_b", shared.alias("shared"))
             .agg(F.count(F.lit(1)).alias("customers_both")).withColumn("customers_both", F.col("customers_both") + F.col("shared")))
    lift = F.col("customers_both").cast("double") * everyone / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return (pairs.where(F.col("customers_both") >= min_customers).withColumn("lift", lift).where(F.col("lift") > 1)
            .select("product_a", "product_b", "customers_a", "customers_b", "customers_both", "lift"))


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products to offer together, with how many customers bought each and both."""
    return bundles(Tables(spark, data_dir).fact)
