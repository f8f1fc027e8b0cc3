"""Strict string parsers that return null for invalid input.

Spark's casts alone are too lenient for ingestion: they accept ``2024-1`` as a date and ``1e3`` as a
number. These parsers ignore leading and trailing spaces, but no other whitespace.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, rlike, when
from pyspark.sql.types import DataType, DecimalType, IntegralType

EXACT_DECIMAL_TYPE = DecimalType(38, 18)
MONEY_TYPE = DecimalType(12, 2)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
_EXACT_DECIMAL_PATTERN = (
    rf"\A *[+-]?[0-9]+(\.[0-9]{{1,{EXACT_DECIMAL_TYPE.scale}}}+0*)? *\z"
)
_ISO_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
_COMPACT_DATE_PATTERN = r"\A *\+?0*([1-9][0-9]{3})([0-9]{2})([0-9]{2})(?:\.0+)? *\z"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(rlike(text, lit(pattern)), text)


def try_round(number: Column, data_type: DataType) -> Column:
    """Round half away from zero to a numeric type, returning null on overflow."""
    if isinstance(data_type, IntegralType):
        number = number.try_cast("decimal(19,0)")
    return number.try_cast(data_type.simpleString())


def try_parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse optionally signed ASCII digits as an integer within the range of ``data_type``."""
    return _null_unless_matches(text, _INTEGER_PATTERN).try_cast(
        data_type.simpleString()
    )


def try_rounded_number(text: Column, data_type: DataType) -> Column:
    """Parse a plain decimal number and round it to ``data_type``."""
    return try_round(_null_unless_matches(text, _DECIMAL_PATTERN), data_type)


def try_parse_exact_decimal(text: Column) -> Column:
    """Parse a plain decimal number that fits ``EXACT_DECIMAL_TYPE`` without loss of precision."""
    return _null_unless_matches(text, _EXACT_DECIMAL_PATTERN).try_cast(
        EXACT_DECIMAL_TYPE.simpleString()
    )


def try_parse_iso_date(text: Column) -> Column:
    """Parse a valid yyyy-mm-dd date in year 0001 or later."""
    return _null_unless_matches(text, _ISO_DATE_PATTERN).try_cast("date")


def try_parse_compact_date(text: Column) -> Column:
    """Parse an eight-digit whole number as a valid yyyymmdd date."""
    iso_text = regexp_replace(
        _null_unless_matches(text, _COMPACT_DATE_PATTERN),
        _COMPACT_DATE_PATTERN,
        "$1-$2-$3",
    )
    return iso_text.try_cast("date")


def is_date_placeholder(text: Column) -> Column:
    """Return whether text is a plain number, such as 0, that is not in yyyymmdd format."""
    return rlike(text, lit(_DECIMAL_PATTERN)) & ~rlike(text, lit(_COMPACT_DATE_PATTERN))
