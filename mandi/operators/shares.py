"""Shares of a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandi.functions.measures import share_pct
from mandi.operators.scalars import attach_row


def with_share(df: DataFrame, value: str, name: str, decimals: int | None = None) -> DataFrame:
    """Add ``name`` = 100 * value / sum(value) over all rows of ``df``.

    The grand total is a one-row aggregate attached as a scalar subquery, so
    the rows of ``df`` stay where they are.
    """
    whole = df.agg(F.sum(value).alias("__whole"))
    pct = share_pct(F.col(value), F.col("__whole"))
    if decimals is not None:
        pct = F.round(pct, decimals)
    return attach_row(df, whole).withColumn(name, pct).drop("__whole")
