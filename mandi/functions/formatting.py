"""Display text for dashboard KPI tiles.

``short`` writes a number with a magnitude suffix (1234567 -> '1.23M'),
``thousands`` with thousands separators and no decimals, ``percent`` a
fraction as a percentage with two decimals (0.1234 -> '12.34%').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mandi.functions.text import col_of

# Magnitude suffixes for powers of 1000, smallest first.
MAGNITUDE_SUFFIXES = ("", "k", "M", "B", "T", "P", "E", "Z", "Y")


def _drop_trailing_zeros(text: Column) -> Column:
    """'1.50' -> '1.5', '2.00' -> '2'; text without a point is kept."""
    trimmed = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", "")


def format_kpi(c: Column | str, style: str = "short", precision: int = 2, unit: str = "") -> Column:
    """Format a numeric column for display; NULL stays NULL."""
    x = col_of(c).cast("double")
    if style == "short":
        magnitude = F.when(x == 0, F.lit(0)).otherwise(F.floor(F.log10(F.abs(x)) / 3))
        idx = F.least(F.greatest(magnitude, F.lit(0)), F.lit(len(MAGNITUDE_SUFFIXES) - 1)).cast("int")
        scaled = x / F.pow(F.lit(10.0), idx * 3)
        number = _drop_trailing_zeros(F.format_string(f"%.{precision}f", scaled))
        suffix = F.element_at(F.array(*[F.lit(s) for s in MAGNITUDE_SUFFIXES]), idx + 1)
        text = F.concat(F.lit(unit), number, suffix)
    elif style == "thousands":
        text = F.concat(F.lit(unit), F.format_number(x, 0))
    elif style == "percent":
        text = F.concat(F.format_string(f"%.{precision}f", x * 100), F.lit("%"))
    else:
        raise ValueError(f"unknown style {style!r}")
    return F.when(x.isNotNull(), text)
