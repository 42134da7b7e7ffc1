"""Top-k selection with a rank column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked_top(df: DataFrame, k: int, order: list, columns: list[str]) -> DataFrame:
    """Top ``k`` rows by ``order`` with a 1-based ``rank`` column.

    The limit runs first as a distributed top-k (each task keeps its best
    ``k``); the rank window then only sees the ``k`` surviving rows.
    """
    top = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *columns)
