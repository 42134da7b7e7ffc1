"""Product suggestions learned from what customers bought together."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mandi.session import materialize
from mandi.sources.tables import Tables

AS_OF = dt.date(2024, 1, 1)
SUGGESTIONS = 5
# A customer's own purchases count in full only beside this many average ones.
PRIOR = 4.0
# A task sorts about so many offers (100 bytes each).
TASK_OFFERS = 1_000_000
ANY = "*"  # stands for the average purchase; subcategories get a prefix


def bought_together(taste: DataFrame, kinds: DataFrame) -> DataFrame:
    """How likely a purchase in ``kind`` is followed by one in ``next``.

    ``taste``: purchases ``n`` per ``customer_id`` and ``kind``. All pairs of
    different purchases of a customer count, scaled so that every customer has
    the same weight. The pairs are formed from a customer's counts per kind, of which
    there are no more than the catalog has subcategories. ``ANY`` stands for a
    purchase of unknown kind and leads to every one of ``kinds``.
    """
    whole = taste.groupBy("customer_id").agg(F.sum("n").alias("total"), F.collect_list(F.struct("kind", "n")).alias("had"))
    pairs = (whole.where(F.col("total") > 1).select("total", "had", F.explode("had").alias("a"))
             .select("total", "a", F.explode("had").alias("b")))
    times = F.col("a.n") * (F.col("b.n") - F.when(F.col("a.kind") == F.col("b.kind"), 1).otherwise(0))
    pairs = (pairs.groupBy(F.col("a.kind").alias("kind"), F.col("b.kind").alias("next"))
             .agg(F.sum(times / (F.col("total") * (F.col("total") - 1))).alias("weight")))
    by_next = kinds.join(pairs.groupBy(F.col("next").alias("kind")).agg(F.sum("weight").alias("weight")), "kind", "left")
    by_next = by_next.select(F.col("kind").alias("next"), (F.coalesce("weight", F.lit(0.0)) + 0.01).alias("weight"))
    usual = by_next.withColumn("usual", F.col("weight") / by_next.agg(F.sum("weight")).scalar()).select("next", "usual")
    after = pairs.join(pairs.groupBy("kind").agg(F.sum("weight").alias("all")), "kind").where(F.col("all") > 0)
    after = after.join(usual, "next").select("kind", "next", (F.col("weight") / F.col("all") / F.col("usual")).alias("lift"))
    return after.unionByName(usual.select(F.lit(ANY).alias("kind"), "next", F.lit(1.0).alias("lift")))


def suggest(facts: DataFrame, products: DataFrame, count: int = SUGGESTIONS) -> DataFrame:
    """The ``count`` most promising products that each customer hasn't bought.

    A product's promise is its sales times the lift of its subcategory for the
    customer: how much more often than usual people buy there who bought what the
    customer did. Only a few products of each subcategory can be among the best,
    namely its best sellers, as many as asked for and as the customer has bought
    there already, so only these are looked at. Their number sets the number of tasks,
    so that no task has to sort more of them the more customers there are. Returns ``customer_id``, ``rank`` and
    ``product_id``; fewer rows if fewer products remain.
    """
    catalog = products.select("product_id", F.concat(F.lit("s"), F.coalesce("subcategory", F.lit(""))).alias("kind"))
    bought = facts.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    known = bought.join(catalog, "product_id")
    taste = known.groupBy("customer_id", "kind").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("products"))

    sales = facts.groupBy("product_id").agg(F.count(F.lit(1)).alias("sales"))
    place = Window.partitionBy("kind").orderBy(F.desc("sales"), "product_id")
    shelf = (catalog.join(sales, "product_id", "left").withColumn("sales", F.coalesce("sales", F.lit(0)))
             .withColumn("place", F.row_number().over(place)))
    kinds = catalog.groupBy("kind").agg(F.count(F.lit(1)).alias("size"))

    profile = taste.select("customer_id", "kind", F.col("n").cast("double").alias("n")).unionByName(
        bought.select("customer_id").distinct().select("customer_id", F.lit(ANY).alias("kind"), F.lit(PRIOR).alias("n")))
    lifts = (profile.join(bought_together(taste, kinds.select("kind")), "kind")
             .groupBy("customer_id", F.col("next").alias("kind")).agg(F.sum(F.col("n") * F.col("lift")).alias("lift")))
    places = lifts.join(taste.select("customer_id", "kind", "products"), ["customer_id", "kind"], "left").join(kinds, "kind")
    last = F.least(F.col("size"), F.coalesce("products", F.lit(0)) + count)
    places = materialize(places.select("customer_id", "kind", "lift", last.cast("int").alias("last")), "suggestion-places")
    expected = places.agg(F.sum("last")).first()[0] or 0
    tasks = max(math.ceil(expected / TASK_OFFERS), facts.sparkSession.sparkContext.defaultParallelism)
    offers = (places.withColumn("place", F.explode(F.sequence(F.lit(1), "last"))).join(shelf, ["kind", "place"])
              .repartition(tasks, "customer_id", "product_id").join(bought, ["customer_id", "product_id"], "left_anti")
              .repartition(tasks, "customer_id"))
    best = Window.partitionBy("customer_id").orderBy(F.desc(F.col("sales") * F.col("lift")), "product_id")
    return offers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("customer_id", "rank", "product_id")


def product_suggestions(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Five products for every customer with purchases before ``as_of``, learned
    from the purchases up to then."""
    t = Tables(spark, data_dir)
    return suggest(t.fact.where(F.col("date_key") < F.lit(as_of)).select("customer_id", "product_id"), t.products)
