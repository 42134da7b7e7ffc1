"""Landing-line normalisation shared by the cleaners and the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandi.functions.text import READER_NA_TOKENS
from mandi.sources.tables import LANDING_TEXT_COLUMNS

# Order of the landing lines in their files: arrival time, then line id.
FILE_ORDER = ["ingest_ts", "src_row"]


def with_reader_nulls(lines: DataFrame) -> DataFrame:
    """Turn the file reader's missing-value tokens (exact text) into NULL in
    every business text column; lineage columns pass through unchanged."""
    cols = [
        F.when(~F.col(name).isin(*READER_NA_TOKENS), F.col(name)).alias(name)
        if name in LANDING_TEXT_COLUMNS else F.col(name)
        for name in lines.columns
    ]
    return lines.select(*cols)
