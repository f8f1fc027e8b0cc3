"""Cleansing operators for text, codes, keys and measures. None of them shuffles or drops rows."""

from collections.abc import Mapping, Sequence
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    nullif,
    replace,
    split,
    substr,
    substring,
    when,
)

from tallyhouse.functions.text import (
    UNKNOWN,
    normalize_code,
    is_blank,
    map_code_to_label,
)

# Mappings from source system values to standard warehouse labels.
GENDER_LETTERS = {"F": "Female", "M": "Male"}
GENDER_WORDS = {**GENDER_LETTERS, "FEMALE": "Female", "MALE": "Male"}
CASE_INSENSITIVE_COUNTRIES = {
    "US": "United States",
    "USA": "United States",
    "UNITED STATES": "United States",
}
CASE_SENSITIVE_COUNTRIES = {"DE": "Germany"}


class GenderRule(Enum):
    """Gender normalization rules. Blank values map to ``Unknown`` under every rule."""

    LETTER = auto()
    """Map F and M; anything else is unknown."""
    WORD = auto()
    """Map F, M, FEMALE and MALE; anything else is unknown."""
    PREFIX = auto()
    """Map values starting with F or M; anything else is unknown."""
    LETTER_OR_RAW = auto()
    """Map F and M; leave other values unchanged."""
    RAW = auto()
    """Leave all non-blank values unchanged."""


def trim_columns(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces. Tabs and other whitespace are preserved."""
    return table.withColumns({column: F.trim(column) for column in columns})


def decode_codes(
    table: DataFrame, column: str, labels: Mapping[str, str], default: str = UNKNOWN
) -> DataFrame:
    """Map codes to labels, ignoring case and padding. Unmapped codes become ``default``."""
    return table.withColumn(
        column,
        coalesce(map_code_to_label(normalize_code(column), labels), lit(default)),
    )


def normalize_gender(table: DataFrame, column: str, rule: GenderRule) -> DataFrame:
    """Normalize the gender values recognized by ``rule`` to ``Female`` or ``Male``."""
    match rule:
        case GenderRule.LETTER:
            return decode_codes(table, column, GENDER_LETTERS)
        case GenderRule.WORD:
            return decode_codes(table, column, GENDER_WORDS)
        case GenderRule.PREFIX:
            initials = table.withColumn(column, substring(normalize_code(column), 1, 1))
            return decode_codes(initials, column, GENDER_LETTERS)
        case GenderRule.LETTER_OR_RAW:
            decoded = coalesce(
                map_code_to_label(normalize_code(column), GENDER_LETTERS), column
            )
            return fill_blanks(table.withColumn(column, decoded), column)
        case GenderRule.RAW:
            return fill_blanks(table, column)
    raise ValueError(f"Not a gender rule: {rule!r}")


def fill_blanks(table: DataFrame, column: str, label: str = UNKNOWN) -> DataFrame:
    """Replace null, empty and space-only strings with ``label``."""
    return table.withColumn(column, coalesce(when(is_blank(column), label), column))


def normalize_country(
    table: DataFrame, column: str, null_label: str | None
) -> DataFrame:
    """Map known country codes to names and label blanks. Other values pass through untrimmed."""
    country = coalesce(
        map_code_to_label(
            normalize_code(column), {**CASE_INSENSITIVE_COUNTRIES, "": UNKNOWN}
        ),
        map_code_to_label(F.trim(column), CASE_SENSITIVE_COUNTRIES),
        column,
        lit(null_label),
    )
    return table.withColumn(column, country)


def conform_customer_key(
    table: DataFrame,
    column: str,
    *,
    trim: bool = False,
    prefix: str = "",
    drop_hyphens: bool = False,
) -> DataFrame:
    """Conform an ERP ID to the CRM format: trim, strip ``prefix`` once, then remove hyphens."""
    key = F.trim(column) if trim else col(column)
    if prefix:
        key = when(key.startswith(prefix), substr(key, lit(len(prefix) + 1))).otherwise(
            key
        )
    if drop_hyphens:
        key = replace(key, lit("-"))
    return table.withColumn(column, key)


def split_key_fixed(
    table: DataFrame, column: str, category: str, number: str
) -> DataFrame:
    """Split a product key by position: ``AA-BB-CC-01`` is category ``AA_BB``, number ``CC-01``."""
    return table.withColumns(
        {
            category: replace(substring(column, 1, 5), lit("-"), lit("_")),
            number: substr(column, lit(7)),
        }
    )


def split_key_delimited(
    table: DataFrame, column: str, category: str, number: str
) -> DataFrame:
    """Split a product key on hyphens into a two-segment category and a three-segment number.

    Missing segments are empty and extras are dropped, so ``AA-BB-CC-01`` has number ``CC-01-``.
    """
    segments = split(concat_ws("", column, lit("----")), "-")
    return table.withColumns(
        {
            category: array_join(F.slice(segments, 1, 2), "_"),
            number: array_join(F.slice(segments, 3, 3), "-"),
        }
    )


def fill_defaults(table: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls with per-column default values."""
    return table.withColumns(
        {column: coalesce(column, lit(value)) for column, value in defaults.items()}
    )


def absolute_measures(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace measures with their absolute values, preserving nulls."""
    return table.withColumns({column: F.abs(column) for column in columns})


def prefer_source(
    table: DataFrame, columns: Sequence[str], into: str, sentinel: str = UNKNOWN
) -> DataFrame:
    """Set ``into`` to the first non-null, non-sentinel value in ``columns``, else ``sentinel``."""
    unknown = lit(sentinel)
    return table.withColumn(
        into, coalesce(*(nullif(c, unknown) for c in columns), unknown)
    )
