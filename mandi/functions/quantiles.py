"""Exact quantiles per group that stay distributed under heavy skew.

Spark's ``percentile``/``median`` aggregates keep every distinct value of a
group in one buffer, so a product holding a third of all lines would land in
one task. Here the work is split instead:

1. pre-aggregate ``(group, value) -> count`` (map-side combine) and
   store the result once under ``spark.checkpoint.dir``;
2. every wanted rank becomes a *target* with a value range ``[lo, hi]``;
3. while some target's range still holds more than ``exact_rows`` distinct
   values, count the range in ``bins`` equal-width buckets (a grouped
   aggregate, at most ``bins`` rows per target) and narrow the range to the
   bucket holding the rank. The number of stored pairs, observed while they
   are written, bounds every group's distinct values, so when it is within
   ``exact_rows`` no size check runs at all;
4. finish with a running count over the at most ``exact_rows`` distinct
   values left per target.

Quantile ``q`` of ``n`` values is the linear interpolation at position
``q * (n - 1)`` of the sorted values (the median of an even count is the
mean of the two middle values).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from mandi.session import materialize

_GROUP = "__group"


def grouped_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: dict[str, float],
    *,
    exact_rows: int = 200_000,
    bins: int = 4096,
) -> DataFrame:
    """One row per group with a non-NULL value: ``keys`` plus one double
    column per entry of ``probs`` (name -> probability in [0, 1])."""
    names = list(probs)
    group_keys = list(keys) if keys else [_GROUP]
    src = df if keys else df.withColumn(_GROUP, F.lit(0))
    v = F.col(value).cast("double")
    # The pairs feed the size check, the group statistics and the final pick:
    # store them once so the input is scanned and aggregated a single time.
    stored = Observation("quantile-pairs")
    pairs = materialize(
        src.where(v.isNotNull()).groupBy(*group_keys, v.alias("v")).agg(F.count(F.lit(1)).alias("c"))
        .observe(stored, F.count(F.lit(1)).alias("rows")),
        "quantile-pairs")
    stats = pairs.groupBy(*group_keys).agg(
        F.sum("c").alias("n"),
        F.count(F.lit(1)).alias("d"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
    )
    wanted = F.array(*[F.struct(F.lit(i).alias("pi"), F.lit(float(probs[k])).alias("q"))
                       for i, k in enumerate(names)])
    targets = (
        stats.select(*group_keys, "n", "d", "lo", "hi", F.explode(wanted).alias("p"))
        .select(*group_keys, "d", "lo", "hi", F.col("p.pi").alias("pi"),
                (F.col("p.q") * (F.col("n") - 1)).alias("pos"))
        .select(*group_keys, "d", "lo", "hi", "pi", "pos",
                F.explode(F.array(
                    F.struct(F.lit(0).alias("side"), F.floor("pos").alias("rank")),
                    F.struct(F.lit(1).alias("side"), F.ceil("pos").alias("rank")),
                )).alias("t"))
        .select(*group_keys, "pi", "pos", F.col("t.side").alias("side"),
                F.col("t.rank").alias("rank"), "lo", "hi", "d")
    )
    target_keys = [*group_keys, "pi", "side"]

    if stored.get["rows"] > exact_rows:
        widest = targets.agg(F.max("d")).first()[0]
        # Large groups: narrow each target's range by bucket counts.
        while widest is not None and widest > exact_rows:
            targets = materialize(_narrow(pairs, targets, group_keys, target_keys, bins), "quantile-targets")
            widest = targets.agg(F.max("d")).first()[0]

    in_range = pairs.join(targets, group_keys).where(F.col("v").between(F.col("lo"), F.col("hi")))
    order = Window.partitionBy(*target_keys).orderBy("v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = F.sum("c").over(order)
    picked = (
        in_range.select(*target_keys, "pos", "rank", "v", "c", running.alias("cum"))
        .where((F.col("cum") - F.col("c") <= F.col("rank")) & (F.col("rank") < F.col("cum")))
    )
    columns = []
    for i, name in enumerate(names):
        lo_v = F.max(F.when((F.col("pi") == i) & (F.col("side") == 0), F.col("v")))
        hi_v = F.max(F.when((F.col("pi") == i) & (F.col("side") == 1), F.col("v")))
        frac = F.max(F.when(F.col("pi") == i, F.col("pos") - F.floor("pos")))
        columns.append(F.when(frac == 0, lo_v).otherwise(lo_v + (hi_v - lo_v) * frac).alias(name))
    out = picked.groupBy(*group_keys).agg(*columns)
    return out.drop(_GROUP) if not keys else out


def _narrow(pairs: DataFrame, targets: DataFrame, group_keys: list[str],
            target_keys: list[str], bins: int) -> DataFrame:
    """Shrink each target's value range to the bucket that holds its rank."""
    lo, hi, v = F.col("lo"), F.col("hi"), F.col("v")
    bucket = F.when(hi > lo, F.least(F.floor((v - lo) / (hi - lo) * bins), F.lit(bins - 1))).otherwise(0)
    counted = (
        pairs.join(targets, group_keys)
        .where(v.between(lo, hi))
        .groupBy(*target_keys, "pos", "rank", bucket.alias("b"))
        .agg(F.sum("c").alias("cnt"), F.count(F.lit(1)).alias("d"),
             F.min("v").alias("lo"), F.max("v").alias("hi"))
    )
    order = Window.partitionBy(*target_keys).orderBy("b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    with_cum = counted.withColumn("cum", F.sum("cnt").over(order))
    below = F.col("cum") - F.col("cnt")
    return with_cum.where((below <= F.col("rank")) & (F.col("rank") < F.col("cum"))).select(
        *group_keys, "pi", "pos", "side", (F.col("rank") - below).alias("rank"), "lo", "hi", "d")
