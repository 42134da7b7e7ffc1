"""Equal-width histograms computed on the cluster.

``lo``/``hi`` are the minimum and maximum of the values (widened by 0.5 each
way when they are equal); bin ``i`` covers ``[lo + i*w, lo + (i+1)*w)`` with
``w = (hi - lo) / bins`` and the maximum falls into the last bin. Empty bins
are reported with count 0. The min/max row is a single-row aggregate,
attached to the values as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandi.operators.scalars import attach_row


def equal_width_histogram(
    values: DataFrame, column: str, bins: int, count_name: str = "count"
) -> DataFrame:
    """Histogram of the non-NULL values of ``column``: one row per bin
    ``(bin, bin_start, bin_end, <count_name>)``; no rows when there are no values."""
    x = values.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    mn, mx = F.col("mn"), F.col("mx")
    edges = (
        x.agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
        .where(mn.isNotNull())
        .select(
            F.when(mn == mx, mn - 0.5).otherwise(mn).alias("lo"),
            F.when(mn == mx, mx + 0.5).otherwise(mx).alias("hi"),
        )
        .withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    )
    bin_of = F.least(F.floor((F.col("x") - F.col("lo")) / F.col("width")), F.lit(bins - 1))
    counts = (
        attach_row(x, edges, how="inner")
        .select(bin_of.cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    spark = values.sparkSession
    grid = (
        attach_row(spark.range(bins).select(F.col("id").cast("int").alias("bin")), edges, how="inner")
        .select(
            "bin",
            (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_start"),
            (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("bin_end"),
        )
    )
    return grid.join(counts, "bin", "left").select(
        "bin", "bin_start", "bin_end", F.coalesce(F.col(count_name), F.lit(0)).alias(count_name)
    )
