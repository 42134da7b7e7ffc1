"""The cleaning pipeline: raw landing lines -> cleaned, typed order lines.

Steps, in the order that matters for the results:

1. missing-value tokens -> NULL (as the file reader does);
2. parse and standardise price, rating, city, yes/no flags, category and
   delivery time;
3. drop every line of small duplicate groups -- on the *raw* order-date
   text and amount, before dates are parsed;
4. correct decimal-shifted prices against each product's median;
5. standardise payment methods;
6. fill missing delivery charges (0), delivery days (mean), age group
   (mode), festival (a fixed label) and rating (median) -- statistics are
   taken after de-duplication;
7. parse the order date.

The de-duplicated lines feed four consumers (per-product medians, three
table-wide statistics and the output itself), so they are stored once as a
table in the cluster's shared checkpoint folder: the duplicate-group
shuffles run once, and a lost executor re-reads the table instead of
replaying them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandi.functions import cleaning as c
from mandi.functions.text import read_number, strip
from mandi.operators.duplicates import BULK_THRESHOLD, drop_error_groups
from mandi.operators.imputation import fill, mean_row, median_row, mode_row
from mandi.operators.outliers import correct_decimal_shift
from mandi.session import materialize, spread_if_narrow
from mandi.operators.landing import with_reader_nulls
from mandi.sources.tables import LANDING_LINEAGE_COLUMNS, LANDING_TEXT_COLUMNS

NO_FESTIVAL = "No Festival"
FLAG_COLUMNS = ("is_prime_member", "is_prime_eligible", "is_festival_sale")


def parse_lines(lines: DataFrame) -> DataFrame:
    """The steps that look at one line at a time (1 and 2 above); works on streams too."""
    df = with_reader_nulls(lines)
    df = df.withColumns({
        "original_price_inr": c.parse_price("original_price_inr"),
        **{name: c.parse_flag(name) for name in FLAG_COLUMNS},
    })
    # The transform in here ends Spark's generated method. All cleaners in a single
    # one would pass the 8,000 bytes up to which the JVM compiles a method.
    df = c.parse_delivery_days(df, "delivery_days")
    df = c.parse_rating(df, "customer_rating")
    df = c.standardise_city(df, "customer_city")
    return c.standardise_category(df, "category")


def clean_orders(lines: DataFrame, bulk_threshold: int = BULK_THRESHOLD,
                 checkpoint: bool = True, medians: bool = True) -> DataFrame:
    """Cleaned order lines with typed columns plus ``corrected_price``;
    lineage columns (``src_file``, ``src_row``, ``ingest_ts``) are kept.

    With ``checkpoint`` (the default) the de-duplicated lines are stored once
    under ``spark.checkpoint.dir``; without it the plan stays fully lazy.

    Without ``medians``, prices aren't corrected (there is no ``corrected_price``) and
    missing ratings stay missing. For results that use neither, this saves the
    search for each product's median.
    """
    return clean_parsed(parse_lines(lines), bulk_threshold, checkpoint, medians)


def clean_parsed(df: DataFrame, bulk_threshold: int = BULK_THRESHOLD,
                 checkpoint: bool = True, medians: bool = True) -> DataFrame:
    """The steps of :func:`clean_orders` that compare lines, on the result of :func:`parse_lines`."""
    df = drop_error_groups(df, bulk_threshold, store=checkpoint)
    stored = df
    if checkpoint:
        stored = materialize(df, "deduplicated-lines")
        df = spread_if_narrow(stored)
    # Statistics read the narrow columns they need straight from the stored lines.
    stats = {
        "delivery_days": mean_row(stored, "delivery_days"),
        "customer_age_group": mode_row(stored, "customer_age_group"),
    }
    if medians:
        stats["customer_rating"] = median_row(stored, "customer_rating")
        df = correct_decimal_shift(df, "original_price_inr", "product_id", "corrected_price",
                                   medians_from=stored)
    df = c.standardise_payment(df, "payment_method")
    df = df.withColumns({
        "delivery_charges": F.coalesce(read_number(strip(F.col("delivery_charges"))), F.lit(0.0)),
        "festival_name": F.coalesce(F.col("festival_name"), F.lit(NO_FESTIVAL)),
        "final_amount_inr": read_number(strip(F.col("final_amount_inr"))),
        "discount_percent": read_number(strip(F.col("discount_percent"))),
        "order_year": F.col("order_year").try_cast("int"),
        "order_month": F.col("order_month").try_cast("int"),
    })
    for column, stat in stats.items():
        df = fill(df, column, stat)
    df = df.withColumn("order_date", c.parse_order_date("order_date"))
    corrected = ["corrected_price"] if medians else []
    return df.select(*LANDING_TEXT_COLUMNS, *corrected, *LANDING_LINEAGE_COLUMNS)
