"""Profile C: apply light cleansing, keep every order line and leave source ids unchanged."""

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import OnInvalid
from tallyhouse.operators.cleansing import (
    GenderRule,
    absolute_measures,
    decode_codes,
    fill_defaults,
    normalize_country,
    normalize_gender,
    trim_columns,
)
from tallyhouse.operators.conversion import null_date_sentinels, parse_int_dates
from tallyhouse.operators.selection import drop_null_keys
from tallyhouse.silver.labels import MARITAL_STATUSES
from tallyhouse.sources.feeds import SALES_DATES


def customers(raw: DataFrame) -> DataFrame:
    """Drop null ids, clean the records and remove exact duplicates. Ids may still repeat."""
    return (
        drop_null_keys(raw, ["cst_id"])
        .transform(trim_columns, ["cst_firstname", "cst_lastname"])
        .transform(decode_codes, "cst_marital_status", MARITAL_STATUSES)
        .transform(normalize_gender, "cst_gndr", GenderRule.WORD)
        .distinct()
    )


def products(raw: DataFrame) -> DataFrame:
    """Default missing costs to 0 and trim product line codes, keeping every product version."""
    return fill_defaults(raw, {"prd_cost": 0}).transform(trim_columns, ["prd_line"])


def sales(raw: DataFrame, on_invalid_date: OnInvalid = "raise") -> DataFrame:
    """Parse dates, zero-fill null amounts and quantities, and take absolute values of measures."""
    return (
        parse_int_dates(raw, SALES_DATES, on_invalid_date)
        .transform(fill_defaults, {"sls_sales": 0, "sls_quantity": 0})
        .transform(absolute_measures, ["sls_sales", "sls_quantity", "sls_price"])
    )


def demographics(raw: DataFrame) -> DataFrame:
    """Return ERP demographics with string birth dates and gender normalized by first letter."""
    return null_date_sentinels(raw, "bdate").transform(
        normalize_gender, "gen", GenderRule.PREFIX
    )


def locations(raw: DataFrame) -> DataFrame:
    """Normalize country names in ERP locations, preserving nulls."""
    return normalize_country(raw, "cntry", null_label=None)


def categories(raw: DataFrame) -> DataFrame:
    """Return the categories unchanged."""
    return raw
