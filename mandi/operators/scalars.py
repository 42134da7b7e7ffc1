"""Attaching a one-row statistic to every row of a frame."""

from __future__ import annotations

from pyspark.sql import DataFrame


def attach_row(df: DataFrame, row: DataFrame, how: str = "left") -> DataFrame:
    """Add the columns of ``row`` (a frame of at most one row, such as a
    global aggregate) to every row of ``df``.

    Each column becomes a scalar subquery: Spark computes the single row
    once (subqueries over the same frame are merged into one) and inlines
    its values into the plan, so ``df`` is neither joined nor moved. With
    ``how='inner'`` an empty ``row`` gives an empty result (an EXISTS
    filter), with ``'left'`` NULL columns. A ``row`` holding more than one
    row is an error.
    """
    out = df.withColumns({name: row.select(name).scalar() for name in row.columns})
    return out.where(row.exists()) if how == "inner" else out
