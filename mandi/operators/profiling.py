"""Data profiles: NULL counts, numeric summaries, frequencies, table shapes.

Each profile is one aggregate pass whose single wide row is then turned
into one row per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mandi.functions.quantiles import grouped_quantiles
from mandi.functions.text import MISSING_TOKENS


def _rows_from_struct_array(row: DataFrame, structs: list) -> DataFrame:
    return row.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: NULL count and count of missing-value tokens (text columns)."""
    aggs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{len(aggs)}"))
        tokens = F.count_if(c.isin(*MISSING_TOKENS)) if isinstance(field.dataType, StringType) else F.lit(0)
        aggs.append(tokens.cast("bigint").alias(f"n{len(aggs)}"))
    row = df.agg(*aggs)
    structs = [
        F.struct(F.lit(field.name).alias("column_name"),
                 F.col(f"n{2 * i}").alias("null_count"),
                 F.col(f"n{2 * i + 1}").alias("token_count"))
        for i, field in enumerate(df.schema.fields)
    ]
    return _rows_from_struct_array(row, structs)


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact p25/p50/p75 and max per column.

    Means come from exact sums; the quartiles from the distributed exact
    quantile operator over the columns unpivoted to (column_name, x).
    """
    aggs = []
    for name in columns:
        c = F.col(name)
        aggs += [
            F.count(c).alias(f"{name}__count"),
            F.try_divide(F.sum(c).cast("double"), F.count(c)).alias(f"{name}__mean"),
            F.stddev_samp(c.cast("double")).alias(f"{name}__std"),
            F.min(c).cast("double").alias(f"{name}__min"),
            F.max(c).cast("double").alias(f"{name}__max"),
        ]
    row = df.agg(*aggs)
    moments = _rows_from_struct_array(row, [
        F.struct(F.lit(name).alias("column_name"),
                 *[F.col(f"{name}__{s}").alias(s) for s in ("count", "mean", "std", "min", "max")])
        for name in columns
    ])
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).cast("double").alias("x"))
        for name in columns
    ])))
    quartiles = grouped_quantiles(long, ["column_name"], "x", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return moments.join(F.broadcast(quartiles), "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def frequencies(df: DataFrame, column: str, keep_null: bool = True) -> DataFrame:
    """Count of rows per distinct exact value (NULL as its own row if kept)."""
    src = df if keep_null else df.where(F.col(column).isNotNull())
    return src.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count per named table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
