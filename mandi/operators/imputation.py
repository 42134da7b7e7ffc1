"""Filling missing values with constants or table-wide statistics.

Each statistic (mean, mode, median) is a frame of at most one row, column
``__stat``; ``fill`` attaches it to every row as a scalar subquery, computed
once. Statistics can be taken from another frame than the one being filled,
for example a narrow stored copy of the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandi.functions.quantiles import grouped_quantiles
from mandi.operators.scalars import attach_row

STAT = "__stat"


def mean_row(df: DataFrame, column: str) -> DataFrame:
    """Arithmetic mean of the known values (NULL if none)."""
    c = F.col(column)
    return df.agg(F.try_divide(F.sum(c).cast("double"), F.count(c)).alias(STAT))


def mode_row(df: DataFrame, column: str) -> DataFrame:
    """The most frequent non-NULL value (ties: first by code points); no row
    when all values are NULL."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc(column)).limit(1).select(F.col(column).alias(STAT))


def median_row(df: DataFrame, column: str) -> DataFrame:
    """Exact median of the known values; no row when there are none."""
    return grouped_quantiles(df, [], column, {STAT: 0.5})


def fill(df: DataFrame, column: str, stat: DataFrame) -> DataFrame:
    """Replace NULLs of ``column`` by the value of the one-row frame ``stat``."""
    return (attach_row(df, stat).withColumn(column, F.coalesce(F.col(column), F.col(STAT)))
            .drop(STAT))


def fill_with_mean(df: DataFrame, column: str) -> DataFrame:
    """NULLs -> arithmetic mean of the known values (stays NULL if none)."""
    return fill(df.withColumn(column, F.col(column).cast("double")), column, mean_row(df, column))


def fill_with_mode(df: DataFrame, column: str) -> DataFrame:
    """NULLs -> most frequent value (stays NULL if all are NULL)."""
    return fill(df, column, mode_row(df, column))


def fill_with_median(df: DataFrame, column: str) -> DataFrame:
    """NULLs -> exact median of the known values (stays NULL if none)."""
    return fill(df.withColumn(column, F.col(column).cast("double")), column, median_row(df, column))
