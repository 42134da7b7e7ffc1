"""CSV files of the order export and the catalog feed.

The export is read with an explicit all-text schema: every business value
stays a string until the cleaners have parsed it, so a stray 'TBD' in a
price column never fails the read or silently turns into NULL. The catalog
feed has a typed schema. Neither read infers anything from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from mandi.sources.tables import LANDING_TEXT_COLUMNS

EXPORT_SCHEMA = StructType([StructField(name, StringType()) for name in LANDING_TEXT_COLUMNS])

CATALOG_SCHEMA = StructType([
    StructField("product_id", StringType()),
    StructField("product_name", StringType()),
    StructField("category", StringType()),
    StructField("subcategory", StringType()),
    StructField("brand", StringType()),
    StructField("model", StringType()),
    StructField("launch_year", LongType()),
    StructField("base_price_2015", DoubleType()),
    StructField("weight_kg", DoubleType()),
    StructField("rating", DoubleType()),
    StructField("is_prime_eligible", BooleanType()),
])


# Keep surrounding white space byte for byte: it is part of what the
# cleaners have to handle, so neither the reader nor the writer trims it.
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Order export CSV (header line, quoted fields) with every column as text.

    Empty fields, quoted or not, are read as NULL, as the export's original
    file reader does; the cleaners treat both the same way.
    """
    return (spark.read.schema(EXPORT_SCHEMA).option("header", True).option("escape", '"')
            .option("multiLine", True).options(**_KEEP_SPACES).csv(path))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Catalog feed CSV with the column named ``rating`` (renamed to
    ``product_rating`` when merged into the product table)."""
    return (spark.read.schema(CATALOG_SCHEMA).option("header", True).option("escape", '"')
            .option("multiLine", True).options(**_KEEP_SPACES).csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV files (one folder of part files)."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .options(**_KEEP_SPACES).csv(path))
