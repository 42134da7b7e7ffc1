"""Versions of slowly changing attributes, from ordered lines.

One customer can hold a tenth of all lines, and each of them can be a change, so
no step orders a customer's lines as a whole. Lines are ordered within a
customer's day. What one day hands to the next (the last values, the number of
versions so far, the next change) comes from a table with one row per customer and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions(lines: DataFrame, key: str, values: list[str], time: str, line: str) -> DataFrame:
    """One row for each time that ``values`` change from one line of a key to the next.

    Lines are ordered by ``time``, then ``line``; a return to earlier values is a new
    version. Rows with a missing key, value or time are left out. Returns ``key``,
    ``version`` from 1, ``values``, ``valid_from``, ``valid_to`` (None for the last) and
    ``is_current``.
    """
    state, order = F.struct(*values), F.struct(time, line)
    lines = lines.dropna(subset=[key, *values, time]).select(
        key, F.to_date(time).alias("day"), order.alias("at"), state.alias("state"))
    in_day = Window.partitionBy(key, "day").orderBy("at")
    over_days = Window.partitionBy(key).orderBy("day")

    closing = lines.groupBy(key, "day").agg(F.max_by("state", "at").alias("closing"))
    opening = closing.select(key, "day", F.lag("closing").over(over_days).alias("opening"))
    before = F.coalesce(F.lag("state").over(in_day), F.col("opening"))
    changes = (lines.join(opening, [key, "day"]).withColumn("before", before)
               .where(F.col("before").isNull() | (F.col("before") != F.col("state"))).select(key, "day", "at", "state"))

    days = changes.groupBy(key, "day").agg(F.count(F.lit(1)).alias("changes"), F.min("at").alias("first"))
    earlier = over_days.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "day", F.coalesce(F.sum("changes").over(earlier), F.lit(0)).alias("earlier"),
                       F.lead("first").over(over_days).alias("next"))
    until = F.coalesce(F.lead("at").over(in_day), F.col("next"))[time]
    return changes.join(days, [key, "day"]).select(
        key, (F.col("earlier") + F.row_number().over(in_day)).cast("int").alias("version"), "state.*",
        F.col("at")[time].alias("valid_from"), until.alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull())
