"""Decimal-shift price correction.

A listed price that is 10, 100 or 1000 times its product's median (within a
band around that factor) was typed with a misplaced decimal point and is
divided back. The median per product is exact and computed with the
skew-safe quantile operator, so a best-selling product does not end up in
a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandi.functions.quantiles import grouped_quantiles
from mandi.session import materialize

# (lower multiple, upper multiple, divisor): strict bounds around each factor.
SHIFT_BANDS = ((9, 20, 10), (90, 200, 100), (900, 2000, 1000))


def correct_decimal_shift(lines: DataFrame, price: str, group: str, out: str,
                          medians_from: DataFrame | None = None) -> DataFrame:
    """Add ``out``: ``price`` divided back where it sits in a shift band of
    the median price of its ``group``; unchanged otherwise (and when the price,
    the group or the median is NULL). Medians are taken over ``medians_from``
    (default: ``lines`` itself)."""
    source = lines if medians_from is None else medians_from
    keyed = source.where(F.col(group).isNotNull())
    medians = grouped_quantiles(keyed, [group], price, {"__median": 0.5})
    # Stored, the medians are no longer dealt by group, so the join may split a
    # best seller's lines over many tasks.
    medians = materialize(medians, "group-medians")
    p, m = F.col(price), F.col("__median")
    fixed = None
    for low, high, divisor in SHIFT_BANDS:
        cond = (p > m * low) & (p < m * high)
        fixed = F.when(cond, p / divisor) if fixed is None else fixed.when(cond, p / divisor)
    return lines.join(medians, group, "left").withColumn(out, fixed.otherwise(p)).drop("__median")
