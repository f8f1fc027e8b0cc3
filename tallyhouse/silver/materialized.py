"""Profile B: cast types, trim strings and add join keys without dropping or repairing rows.

The input may be landed strings and plain numbers, or tables that are already typed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, LongType

from tallyhouse.functions.dates import OnInvalid
from tallyhouse.functions.parsing import MONEY_TYPE
from tallyhouse.operators.cleansing import (
    GenderRule,
    conform_customer_key,
    normalize_gender,
    split_key_delimited,
    trim_columns,
)
from tallyhouse.operators.conversion import (
    cast_columns,
    parse_int_dates,
    parse_iso_dates,
)
from tallyhouse.silver.labels import DEMOGRAPHICS_PREFIX
from tallyhouse.sources.feeds import SALES_DATES

ORDER_DATES = ("order_date", "ship_date", "due_date")


def customers(raw: DataFrame) -> DataFrame:
    """Clean all CRM records and add ``cust_key_std`` as the join key to the ERP feeds."""
    return (
        cast_columns(raw, {"cst_id": LongType()})
        .transform(parse_iso_dates, ["cst_create_date"])
        .transform(
            trim_columns,
            ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status"],
        )
        .transform(normalize_gender, "cst_gndr", GenderRule.LETTER_OR_RAW)
        .withColumn("cust_key_std", col("cst_key"))
    )


def products(
    raw: DataFrame, split_key: Callable[..., DataFrame] = split_key_delimited
) -> DataFrame:
    """Clean all product versions and derive ``category_id`` and ``prd_sls_key`` from the raw key.

    The key is split before trimming. Splitting a four-part key on hyphens leaves a trailing hyphen
    on the product number, so no order line matches it. Pass ``split_key_fixed`` to match those too.
    """
    return (
        cast_columns(raw, {"prd_id": LongType(), "prd_cost": MONEY_TYPE})
        .transform(parse_iso_dates, ["prd_start_dt", "prd_end_dt"])
        .transform(split_key, "prd_key", category="category_id", number="prd_sls_key")
        .transform(trim_columns, ["prd_key", "prd_nm", "prd_line"])
    )


def sales(raw: DataFrame, on_invalid_date: OnInvalid = "raise") -> DataFrame:
    """Return all order lines with trimmed keys, parsed dates and decimal monetary columns."""
    column_types = {
        "sls_cust_id": LongType(),
        "sls_sales": MONEY_TYPE,
        "sls_quantity": IntegerType(),
        "sls_price": MONEY_TYPE,
    }
    return (
        cast_columns(raw, column_types)
        .transform(parse_int_dates, SALES_DATES, on_invalid_date)
        .transform(trim_columns, ["sls_ord_num", "sls_prd_key"])
        .withColumnsRenamed(dict(zip(SALES_DATES, ORDER_DATES)))
    )


def demographics(raw: DataFrame) -> DataFrame:
    """Return all ERP demographics with both the raw id and the conformed CRM join key."""
    return (
        _add_customer_join_key(raw)
        .transform(
            conform_customer_key,
            "cust_key_std",
            prefix=DEMOGRAPHICS_PREFIX,
            drop_hyphens=True,
        )
        .transform(parse_iso_dates, ["bdate"])
        .transform(normalize_gender, "gen", GenderRule.RAW)
    )


def locations(raw: DataFrame) -> DataFrame:
    """Return all ERP locations with both the raw id and the conformed CRM join key."""
    return (
        _add_customer_join_key(raw)
        .transform(conform_customer_key, "cust_key_std", trim=True, drop_hyphens=True)
        .transform(trim_columns, ["cntry"])
    )


def categories(raw: DataFrame) -> DataFrame:
    """Return the categories with every column trimmed."""
    return trim_columns(raw, raw.columns)


def _add_customer_join_key(df: DataFrame) -> DataFrame:
    return df.selectExpr("cid AS raw_cid", "cid AS cust_key_std", "* EXCEPT (cid)")
