"""Parsers and standardisers for the columns of the order export.

They keep the export's established cleaning rules, quirks included (a
fraction rating yields no value, 'and' is removed even inside words), and
run as Catalyst expressions (no Python UDFs).

Cleaners whose rule reads one intermediate value several times (the
normalised text, its first part, the parsed number) work on a DataFrame:
``cleaner(df, column, out=None)`` computes each intermediate once as a
temporary column and replaces ``column`` (or adds ``out``). Catalyst keeps
such a projection separate instead of copying the expression into every
use, and the stages still fuse into one generated-code pipeline. Cleaners
that read their input once are plain Column -> Column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mandi.functions.text import (
    col_of,
    collapse_spaces,
    is_missing,
    map_values,
    read_number,
    strip,
    title_case,
)

# City aliases -> canonical city (lower-case alias, as written after strip + lower).
CITY_ALIASES = {
    "bangalore": "Bengaluru", "bengaluru": "Bengaluru", "banglore": "Bengaluru",
    "bengalore": "Bengaluru",
    "mumbai": "Mumbai", "bombay": "Mumbai", "bambai": "Mumbai", "mumba": "Mumbai",
    "delhi": "Delhi", "new delhi": "Delhi", "delhi ncr": "Delhi",
    "chenai": "Chennai", "madras": "Chennai",
    "calcutta": "Kolkata",
}

# Category spellings (after normalisation) that all mean Electronics.
ELECTRONICS_SPELLINGS = (
    "electronics", "electronic", "electronicss", "electronics accessories",
    "electronic accessories",
)

# Payment method spellings (lower-case, stripped) -> payment family.
PAYMENT_FAMILIES = {
    "upi": "UPI", "phonepe": "UPI", "google pay": "UPI",
    "credit card": "Card", "credit_card": "Card", "cc": "Card", "debit card": "Card",
    "cash on delivery": "Cash", "cod": "Cash", "wallet": "Cash", "c.o.d": "Cash",
    "bnpl": "Cash",
    "net banking": "Net Banking",
}

# Texts read as true / false by the flag parser (after strip + lower).
TRUE_WORDS = ("true", "1", "yes", "y", "t")
FALSE_WORDS = ("false", "0", "no", "n", "f")

# Date layouts tried in order; the first one that matches and names a real day wins.
DATE_LAYOUTS = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
    (r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$", "d.M.yyyy"),
)

# Literal fragments removed from price text before it is read as a number.
PRICE_NOISE = ("Rs ", "₹", ",", "Price on Request")


def _unless_missing(raw: Column, value: Column) -> Column:
    return F.when(~is_missing(raw), value)


def _staged(df: DataFrame, column: str, out: str | None, stages: list[dict], final) -> DataFrame:
    """Add ``stages`` (each a dict name -> Column factory over the previous
    columns) one projection at a time, then ``out`` from ``final``; drop the
    temporaries."""
    temps = []
    for stage in stages:
        df = df.withColumns({name: make() for name, make in stage.items()})
        temps += list(stage)
    return df.withColumn(out or column, final()).drop(*temps)


def _tmp(column: str, part: str) -> str:
    return f"__{column}_{part}"


def parse_price(c: Column | str) -> Column:
    """'Rs 1,250.00' -> 1250.0, '₹999' -> 999.0; anything unreadable -> NULL."""
    raw = col_of(c)
    text = raw
    for piece in PRICE_NOISE:
        text = F.replace(text, F.lit(piece), F.lit(""))
    return _unless_missing(raw, read_number(strip(text)))


def parse_rating(df: DataFrame, column: str = "customer_rating", out: str | None = None,
                 slash: str = "drop") -> DataFrame:
    """'4.5 stars' -> 4.5, '4/x' -> 4.0, '4/5' -> NULL (the export's fraction
    notation yields no value), other slash forms -> NULL.

    ``slash='numerator'`` reads a valid 'n/d' as n instead of dropping it;
    other slash forms behave as with the default ``'drop'``.
    """
    if slash not in ("drop", "numerator"):
        raise ValueError(f"unknown slash rule {slash!r}")
    t, parts, a, b = (_tmp(column, x) for x in ("t", "parts", "a", "b"))
    raw = F.col(column)

    def final() -> Column:
        second_ok = F.lit(True) if slash == "numerator" else F.col(b).isNull()
        with_slash = F.when((F.size(parts) == 2) & F.col(a).isNotNull() & second_ok, F.col(a))
        value = F.when(F.col(t).contains("/"), with_slash).otherwise(read_number(t))
        return _unless_missing(raw, value)

    return _staged(df, column, out, [
        {t: lambda: F.lower(strip(F.replace(raw, F.lit(" stars"), F.lit(""))))},
        {parts: lambda: F.split(t, "/", -1)},
        {a: lambda: read_number(strip(F.get(F.col(parts), 0))),
         b: lambda: read_number(strip(F.get(F.col(parts), 1)))},
    ], final)


def standardise_city(df: DataFrame, column: str = "customer_city", out: str | None = None) -> DataFrame:
    """' BANGLORE ' -> Bengaluru, 'Mumbai/Bombay' -> Mumbai, 'new-town' -> New-Town."""
    first = _tmp(column, "first")
    raw = F.col(column)
    return _staged(df, column, out, [
        # The first '/'-separated part (the whole text when there is no '/').
        {first: lambda: strip(F.get(F.split(F.lower(strip(raw)), "/", -1), 0))},
    ], lambda: _unless_missing(raw, title_case(F.coalesce(map_values(F.col(first), CITY_ALIASES),
                                                          F.col(first)))))


def parse_flag(c: Column | str) -> Column:
    """Yes/no text -> boolean; unknown, empty and NULL count as false."""
    text = F.lower(strip(col_of(c)))
    return F.coalesce(text.isin(*TRUE_WORDS), F.lit(False))


def standardise_category(df: DataFrame, column: str = "category", out: str | None = None,
                         and_word_only: bool = False) -> DataFrame:
    """Normalise separators and spacing, drop every 'and' substring (also inside
    words: 'Handbags' -> 'Hbags'), map Electronics spellings, title-case the rest.

    ``and_word_only=True`` removes only the word 'and' and closes the gap it
    leaves ('Sports and Fitness' -> 'Sports Fitness', 'Handbags' kept).
    """
    t = _tmp(column, "t")
    raw = F.col(column)

    def words() -> Column:
        spaced = collapse_spaces(F.translate(F.lower(strip(raw)), "/&-", "   "))
        if and_word_only:
            return collapse_spaces(F.regexp_replace(spaced, r"\band\b", ""))
        return strip(F.replace(spaced, F.lit("and"), F.lit("")))

    return _staged(df, column, out, [
        {t: words},
    ], lambda: _unless_missing(raw, F.when(F.col(t).isin(*ELECTRONICS_SPELLINGS), F.lit("Electronics"))
                               .otherwise(title_case(t))))


def digit_runs(c: Column | str) -> Column:
    """Maximal runs of ASCII digits, left to right, as array<bigint>
    ('-3.5 to 12' -> [3, 5, 12]); NULL stays NULL."""
    runs = F.regexp_extract_all(col_of(c), F.lit("([0-9]+)"), 1)
    return F.transform(runs, lambda x: x.try_cast("bigint"))


def parse_delivery_days(df: DataFrame, column: str = "delivery_days", out: str | None = None,
                        max_days: int = 30) -> DataFrame:
    """'Same Day' -> 0, '1-2 days' -> 1.5, '3' -> 3; values outside 0..max_days -> NULL.

    Only the first two digit runs matter (NULL when absent).
    """
    t, runs, a, b, days = (_tmp(column, x) for x in ("t", "runs", "a", "b", "days"))
    raw = F.col(column)
    return _staged(df, column, out, [
        {t: lambda: F.lower(strip(raw))},
        {runs: lambda: F.transform(F.regexp_extract_all(t, F.lit("[0-9]+"), 0), lambda x: x.try_cast("double"))},
        {a: lambda: F.get(runs, 0), b: lambda: F.get(runs, 1)},
        {days: lambda: F.when(F.col(t).contains("same"), F.lit(0.0))
         .when(F.col(b).isNotNull(), (F.col(a) + F.col(b)) / 2).otherwise(F.col(a))},
    ], lambda: _unless_missing(raw, F.when(F.col(days).between(0, max_days), F.col(days))))


def standardise_payment(df: DataFrame, column: str = "payment_method", out: str | None = None) -> DataFrame:
    """'PhonePe' -> UPI, 'CC' -> Card, 'C.O.D' -> Cash, other text title-cased."""
    t = _tmp(column, "t")
    raw = F.col(column)
    return _staged(df, column, out, [{t: lambda: F.lower(strip(raw))}],
                   lambda: _unless_missing(raw, F.coalesce(map_values(F.col(t), PAYMENT_FAMILIES),
                                                           title_case(t))))


def parse_order_date(c: Column | str) -> Column:
    """Try the export's date layouts in order; a layout must match the whole
    text (four-digit year) and name a real calendar day."""
    raw = col_of(c)
    attempts = [
        F.when(raw.rlike(pattern), F.try_to_date(raw, layout))
        for pattern, layout in DATE_LAYOUTS
    ]
    return _unless_missing(raw, F.coalesce(*attempts))
