"""Aggregate expressions shared by the reports.

Money is stored as decimal(10,2). Sums stay exact decimals until the end and
are then cast to double; means are an exact decimal sum divided by a count,
so no engine-specific decimal scale rules leak into the numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mandi.functions.text import col_of


def total(c: Column | str) -> Column:
    """Exact sum, returned as double (NULL over no values)."""
    return F.sum(col_of(c)).cast("double")


def total_or_zero(c: Column | str) -> Column:
    return F.coalesce(total(c), F.lit(0.0))


def mean(c: Column | str) -> Column:
    """Arithmetic mean of the non-NULL values; NULL when there are none."""
    c = col_of(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def share_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole, NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))


def returned_flag(status: Column | str) -> Column:
    """1 for status exactly 'Returned', else 0 (NULL counts as not returned)."""
    return F.when(col_of(status) == "Returned", 1).otherwise(0)
