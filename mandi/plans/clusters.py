"""Customer segments by how recently, how often and for how much customers buy."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mandi.plans.jobs import write_table
from mandi.session import intermediate_tables, materialize, run_folder
from mandi.sources.tables import Tables

SEGMENTS = 4
FEATURES = ("recency", "frequency", "value")
CELLS = 20  # per standard deviation, in each direction
STARTS = 6
ROUNDS = 60


def customer_points(facts: DataFrame) -> DataFrame:
    """Recency in days, orders and spend per customer, and their logarithms
    shifted to mean 0 and scaled to deviation 1 (0 if all are equal)."""
    stats = facts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("date_key").alias("latest"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("corrected_price").cast("double"), F.lit(0.0)).alias("spend"))
    days = F.datediff(facts.agg(F.max("date_key")).scalar(), F.col("latest"))
    logs = {"recency": F.log1p(F.coalesce("recency_days", F.lit(0))), "frequency": F.log("orders"), "value": F.log1p(F.greatest("spend", F.lit(0.0)))}
    stats = stats.select("customer_id", days.alias("recency_days"), "orders", "spend").withColumns(logs)
    scale = stats.agg(*[f(x).alias(f"{n}_{x}") for x in FEATURES for n, f in (("mean", F.mean), ("dev", F.stddev_pop))])
    stats = stats.withColumn("scale", scale.select(F.struct("*")).scalar())
    # Rounding leaves a deviation of about 1e-16 where all values are equal.
    return stats.withColumns({x: F.when(F.col(f"scale.dev_{x}") > 1e-9, (F.col(x) - F.col(f"scale.mean_{x}")) / F.col(f"scale.dev_{x}")).otherwise(0.0)
                              for x in FEATURES}).drop("scale")


def starting_centres(points: DataFrame, count: int) -> list[tuple[float, ...]]:
    """Good first centres, from k-means over the cells of a grid.

    Customers of a cell form one weighted point, so several starts are cheap; the
    number of cells is bounded by the grid, not by the customers.
    """
    grid = [F.round(F.col(x) * CELLS).alias(f"cell_{x}") for x in FEATURES]
    cells = points.groupBy(*grid).agg(*[F.mean(x).alias(x) for x in FEATURES], F.count(F.lit(1)).cast("double").alias("weight"))
    cells = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(materialize(cells, "customer-cells"))
    models = [KMeans(k=count, seed=seed, weightCol="weight", maxIter=ROUNDS, tol=1e-6).fit(cells) for seed in range(STARTS)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    return [tuple(map(float, centre)) for centre in best.clusterCenters()]


def nearest(centres: list[tuple[float, ...]]) -> Column:
    """The number of the nearest centre, the lower one if two are as near."""
    far = [reduce(lambda a, b: a + b, [(F.col(x) - F.lit(c)) ** 2 for x, c in zip(FEATURES, centre, strict=True)]) for centre in centres]
    return (F.array_position(F.array(*far), F.array_min(F.array(*far))) - 1).cast("int")


def with_segments(points: DataFrame, count: int = SEGMENTS) -> DataFrame:
    """Add ``segment``, numbered by falling mean spend.

    ``points`` is a stored table. Each round moves the centres to the means of
    their customers, until they stay. With fewer different points than
    segments, each point is a segment.
    """
    different = points.select(*FEATURES).distinct().limit(count + 1).collect()
    if len(different) <= count:
        centres = sorted(tuple(row) for row in different)
    else:
        centres = starting_centres(points, count)
    for _ in range(ROUNDS):
        rows = points.groupBy(nearest(centres).alias("segment")).agg(*[F.mean(x).alias(x) for x in FEATURES], F.mean("spend").alias("spend")).collect()
        moved = [tuple(row[x] for x in FEATURES) for row in sorted(rows, key=lambda row: (-row.spend, row.segment))]
        still = len(moved) == len(centres) and all(abs(a - b) < 1e-4 for x, y in zip(moved, centres, strict=True) for a, b in zip(x, y, strict=True))
        centres = moved
        if still:
            break
    return points.withColumn("segment", nearest(centres))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, orders, spend and segment of every customer with purchases."""
    columns = ("customer_id", "recency_days", "orders", "spend")
    with intermediate_tables(spark):
        points = materialize(customer_points(Tables(spark, data_dir).fact), "customer-points")
        if points.isEmpty():
            return spark.createDataFrame([], "customer_id string, recency_days int, orders long, spend double, segment int")
        # Stored apart, as the tables made here go when the block ends.
        return write_table(with_segments(points).select(*columns, "segment"), run_folder(spark, "customer-segments"))
