"""Column expressions for text cleaning, parsing and display formats.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end, as Python's str.strip() removes it.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A decimal or exponent literal with an optional sign: '12.9', '1e2', '-0', '.5'.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Sign, digits before and after the point, and exponent of such a literal.
_NUMBER_PARTS = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z"
_BIGINT_DIGITS = 19
# A plain integer literal with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# year-month-day hour:minute:second, 4-digit year, 1 or 2 digits elsewhere.
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-5]?[0-9])\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Trim Unicode white space (tabs, no-break spaces...) at both ends."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def name_key(c: Column | str) -> Column:
    """Matching key of a product name: trimmed, then Unicode lower case."""
    return F.lower(ustrip(c))


def ascii_lower(c: Column) -> Column:
    """A-Z in lower case; letters of other alphabets and accented ones stay as they are."""
    return F.translate(c, ascii_uppercase, ascii_lowercase)


def parse_quantity(c: Column | str) -> Column:
    """A number cell truncated toward zero, or NULL if unparsable or beyond bigint.

    Digits are cut as text, so nothing is rounded however long the number is.
    """
    s = ustrip(c)
    sign, whole, decimals, exponent = (F.regexp_extract(s, _NUMBER_PARTS, i) for i in range(1, 5))
    digits = F.concat(whole, decimals)
    significant = F.ltrim(digits, F.lit("0"))
    # an exponent too long for a number moves the point out of sight
    shift = F.when(exponent == "", F.lit(0)).otherwise(
        F.coalesce(exponent.try_cast("int"), F.when(exponent.startswith("-"), F.lit(-(2**31))).otherwise(F.lit(2**31)))
    )
    point = F.length(whole) + shift - F.length(digits) + F.length(significant)
    kept = F.greatest(F.lit(0), F.least(point, F.lit(_BIGINT_DIGITS))).cast("int")
    return (
        F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))
        .when(~s.rlike(NUMBER_PATTERN), F.lit(None))
        .when((significant == "") | (point <= 0), F.lit(0))
        .when(point <= _BIGINT_DIGITS, F.concat(sign, F.rpad(significant, kept, F.lit("0"))).try_cast("bigint"))
    )


def parse_price(c: Column | str) -> Column:
    """A number cell rounded half up to 4 places, or NULL if unparsable or beyond decimal(18,4)."""
    s = ustrip(c)
    return F.when(
        s.rlike(NUMBER_PATTERN),
        s.try_cast("decimal(38,4)").try_cast("decimal(18,4)"),
    )


def parse_sale_timestamp(date_text: Column | str, time_text: Column | str) -> Column:
    """Date and time cells read as one wall-clock timestamp, NULL when invalid."""
    s = F.concat(col_of(date_text), F.lit(" "), col_of(time_text))
    part = [F.regexp_extract(s, TIMESTAMP_PATTERN, i).cast("int") for i in range(1, 7)]
    # Built from its fields as a wall-clock value, so no time zone is involved
    # and impossible dates such as February 30 give NULL.
    built = F.call_function("try_make_timestamp_ntz", *part)
    return F.when(s.rlike(TIMESTAMP_PATTERN), built)


def product_type(category: Column | str) -> Column:
    """Display type of a product from its free-text category.

    The first rule that holds on the lower-cased category wins; anything
    else, empty or NULL is Medicine.
    """
    c = F.coalesce(F.lower(col_of(category)), F.lit(""))
    return (
        F.when(c.contains("baby"), F.lit("Mom&Baby"))
        .when(c.contains("vitamin"), F.lit("Supplement"))
        .when(c.contains("care") | c.contains("hygiene"), F.lit("Personal Care"))
        .otherwise(F.lit("Medicine"))
    )


def money_text(c: Column | str, decimals: int = 2) -> Column:
    """Money with a fixed number of decimals, rounded half up: 12.5 -> '12.50'."""
    return col_of(c).cast(f"decimal(38,{decimals})").cast("string")


def peso(c: Column | str) -> Column:
    """Amount as printed on receipts and summaries: 'PHP 12.50'."""
    return F.concat(F.lit("PHP "), money_text(c))


def zero_pad(c: Column | str, width: int) -> Column:
    """Integer padded with zeros to at least ``width`` digits; longer values stay whole."""
    return F.format_string(f"%0{width}d", col_of(c))


def literal_contains(haystack: Column, needle: str) -> Column:
    """Case-insensitive literal substring test ('%' and '_' are plain characters)."""
    return F.lower(haystack).contains(F.lit(needle))
