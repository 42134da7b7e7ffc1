"""Duplicate detection on landing lines.

Two lines are duplicates when they share customer, product, order-date text
and final amount (compared as a number, unreadable amounts by their text).
Group sizes come from a grouped count joined back to the lines, never from
a window over the group, so a group of any size is counted with partial
aggregates and no single task has to hold it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mandi.functions.text import null_if_missing, read_number, strip
from mandi.session import materialize

# Up to so many groups, their 128-bit digests are copied to every task.
FEW_GROUPS = 2_000_000
BULK_THRESHOLD = 5
GENUINE_BULK = "Genuine Bulk Order"
DATA_ERROR = "Data Error Duplicate"

KEY_COLUMNS = ("customer_id", "product_id", "order_date", "final_amount_inr")
_KEY = ("__k_customer", "__k_product", "__k_date", "__k_amount")


def _amount_key(raw: Column) -> Column:
    """'1125.0' and '1125.00' give one key; unreadable text keys by itself.

    Adding 0.0 folds -0.0 into 0.0 before the number is written as text.
    """
    value = null_if_missing(raw)
    number = read_number(strip(value))
    return F.coalesce(F.concat(F.lit("n:"), (number + 0.0).cast("string")),
                      F.concat(F.lit("t:"), value))


def with_duplicate_key(lines: DataFrame) -> DataFrame:
    """Add the four normalised key parts (missing tokens become NULL)."""
    return lines.withColumns({
        _KEY[0]: null_if_missing("customer_id"),
        _KEY[1]: null_if_missing("product_id"),
        _KEY[2]: null_if_missing("order_date"),
        _KEY[3]: _amount_key(F.col("final_amount_inr")),
    })


def _complete_key() -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in _KEY])


def _group_sizes(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("group_size"))


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Every line whose key occurs on two or more lines, with the group size.
    Here NULL key parts compare equal to each other.

    Lines without any key part may be a large share of a broken export. Their number is a
    single count, and a made-up amount for each line spreads them over all tasks of the join."""
    keyed = with_duplicate_key(lines)
    bare = F.coalesce(*_KEY).isNull()
    sizes = _group_sizes(keyed.where(~bare)).where(F.col("group_size") > 1)
    right = sizes.select(*[F.col(k).alias(k + "_r") for k in _KEY], "group_size")
    # Real amounts begin with "n:" or "t:", so these meet no group.
    line = F.concat(F.lit("line:"), F.xxhash64("src_row", "transaction_id").cast("string"))
    left = keyed.withColumns({"__bare": bare, _KEY[3]: F.when(bare, line).otherwise(F.col(_KEY[3]))})
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k + "_r"]) for k in _KEY])
    n_bare = keyed.where(bare).agg(F.count(F.lit(1)).alias("n")).scalar()
    size = F.when(F.col("__bare"), n_bare).otherwise(F.col("group_size"))
    return (left.join(right, cond, "left").withColumn("group_size", size).where(F.col("group_size") > 1)
            .select("src_row", "transaction_id", *KEY_COLUMNS, "group_size"))


def classify_duplicate_lines(lines: DataFrame, bulk_threshold: int = BULK_THRESHOLD) -> DataFrame:
    """Lines in duplicate groups (complete keys only), labelled bulk or error."""
    keyed = with_duplicate_key(lines).where(_complete_key())
    sizes = _group_sizes(keyed).where(F.col("group_size") > 1)
    label = F.when(F.col("group_size") >= bulk_threshold, GENUINE_BULK).otherwise(DATA_ERROR)
    return keyed.join(sizes, list(_KEY)).select(
        "src_row", "transaction_id", *KEY_COLUMNS, "group_size", label.alias("duplicate_type"))


def summarise_duplicates(lines: DataFrame, bulk_threshold: int = BULK_THRESHOLD) -> DataFrame:
    """Number of duplicated lines per label.

    Computed from the group sizes alone: a group of size s adds s lines to
    its label, so the lines are never joined back.
    """
    keyed = with_duplicate_key(lines).where(_complete_key())
    sizes = _group_sizes(keyed).where(F.col("group_size") > 1)
    label = F.when(F.col("group_size") >= bulk_threshold, GENUINE_BULK).otherwise(DATA_ERROR)
    return sizes.groupBy(label.alias("duplicate_type")).agg(
        F.sum("group_size").cast("bigint").alias("count"))


def error_groups(lines: DataFrame, bulk_threshold: int = BULK_THRESHOLD) -> DataFrame:
    """The complete keys that 2 to ``bulk_threshold - 1`` lines share."""
    sizes = _group_sizes(with_duplicate_key(lines).where(_complete_key()))
    return sizes.where((F.col("group_size") >= 2) & (F.col("group_size") < bulk_threshold)).select(*_KEY)


def _digest() -> list[Column]:
    """128 bits that tell complete keys apart; NULL for the others."""
    return [F.when(_complete_key(), F.xxhash64(F.lit(seed), *_KEY)).alias(f"__digest_{seed}") for seed in (1, 2)]


def drop_error_groups(lines: DataFrame, bulk_threshold: int = BULK_THRESHOLD, store: bool = False) -> DataFrame:
    """All lines except every line of a complete-key group of 2 to
    ``bulk_threshold - 1`` lines; columns unchanged.

    With ``store`` the groups are stored first. Unless there are very many, the
    wide lines then stay where they are instead of moving to their groups."""
    if store:
        groups = materialize(error_groups(lines, bulk_threshold).select(*_digest()), "error-groups")
        if groups.count() <= FEW_GROUPS:
            return (with_duplicate_key(lines).select(*lines.columns, *_digest())
                    .join(F.broadcast(groups), groups.columns, "left_anti").select(*lines.columns))
    return (with_duplicate_key(lines).join(error_groups(lines, bulk_threshold), list(_KEY), "left_anti")
            .select(*lines.columns))


def mark_error_groups(lines: DataFrame, bulk_threshold: int = BULK_THRESHOLD, mark: str = "is_error") -> DataFrame:
    """Add whether :func:`drop_error_groups` would drop the line."""
    marked = with_duplicate_key(lines).join(
        error_groups(lines, bulk_threshold).withColumn(mark, F.lit(True)), list(_KEY), "left")
    return marked.select(*lines.columns, F.coalesce(mark, F.lit(False)).alias(mark))
