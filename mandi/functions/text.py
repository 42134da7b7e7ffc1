"""Column expressions for messy export text.

Every function here maps Column -> Column and compiles to built-in Spark
expressions, so it stays inside whole-stage code generation and never
leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value spellings the order export uses for "no value".
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan")

# Everything a default CSV reader treats as missing (the export's own file reader).
READER_NA_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN",
)

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
_NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Every character Python's str.strip() removes: ASCII spaces and controls
# 0x09-0x0D and 0x1C-0x20, NEL, no-break space and the Unicode space separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Private-use character that marks word starts inside title_case.
_WORD_MARK = "\ue000"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True for NULL or one of the export's missing tokens (exact text)."""
    c = col_of(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(~is_missing(c), c)


def strip(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (tabs, newlines, Unicode spaces)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def collapse_spaces(c: Column | str) -> Column:
    """Turn every run of white space into one space and strip the ends."""
    plain = F.translate(col_of(c), WHITESPACE, " " * len(WHITESPACE))
    return strip(F.regexp_replace(plain, " {2,}", " "))


def title_case(c: Column | str) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter;
    lower-case every other letter ("new-town" -> "New-Town", "3rd" -> "3Rd").

    ``initcap`` only starts a word after a space, so a marker and a space are
    put after every non-letter, ``initcap`` runs, and the markers are taken
    out again. All three steps are plain expressions inside generated code.
    """
    marked = F.regexp_replace(F.lower(col_of(c)), r"(\P{L})", "$1" + _WORD_MARK + " ")
    return F.replace(F.initcap(marked), F.lit(_WORD_MARK + " "), F.lit(""))


def read_number(c: Column | str) -> Column:
    """Parse text that is exactly a decimal number into a double, else NULL.

    ``try_cast`` alone would accept 'nan', 'Infinity' and suffixes such as '4.5d',
    so only a whole-text match of a plain-number pattern is cast. No match gives
    NULL, not an empty string: casting that would throw an exception inside, which is slow.
    """
    return F.get(F.regexp_extract_all(col_of(c), F.lit(_NUMBER_RE), 0), 0).try_cast("double")


def read_amount(c: Column | str) -> Column:
    """Amount text as an exact decimal number, so that sums don't depend on their
    order. Missing tokens, other text and numbers of 1e30 and above give NULL."""
    text = strip(null_if_missing(c))
    return F.when(read_number(text).isNotNull(), text.try_cast("decimal(38,8)"))


def map_values(c: Column, mapping: dict[str, str]) -> Column:
    """Replace values found in ``mapping`` (alias -> canonical); NULL if absent."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair]), c)
