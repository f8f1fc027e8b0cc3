"""Profile A: deduplicate customers, rebuild product history and repair order lines."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    year,
)

from tallyhouse.functions.dates import OnInvalid
from tallyhouse.functions.measures import repair_sales_amount, repair_unit_price
from tallyhouse.functions.text import UNKNOWN
from tallyhouse.operators.cleansing import (
    GenderRule,
    absolute_measures,
    conform_customer_key,
    decode_codes,
    fill_defaults,
    normalize_country,
    normalize_gender,
    split_key_fixed,
    trim_columns,
)
from tallyhouse.operators.conversion import null_future_dates, parse_int_dates
from tallyhouse.operators.joins import join_enrich
from tallyhouse.operators.selection import drop_null_keys
from tallyhouse.operators.versions import dedup_latest, derive_validity
from tallyhouse.silver.labels import (
    DEMOGRAPHICS_PREFIX,
    MARITAL_STATUSES,
    PRODUCT_LINES,
)
from tallyhouse.sources.feeds import SALES_DATES

# The latest valid birth date. It is fixed so that reloads do not depend on the run date.
BIRTH_DATE_CUTOFF = date(2025, 3, 2)

PRODUCT_COLUMNS = (
    "prd_id",
    "cat_id",
    "sls_prd_key",
    "prd_nm",
    "prd_cost",
    "prd_line",
    "prd_start_dt",
    "prd_end_dt",
)


def customers(raw: DataFrame) -> DataFrame:
    """Select and clean the latest record for each customer id."""
    return clean_customer_records(get_latest_customer_records(raw))


def customer_history(raw: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from distinct customer records, each valid until the next starts.

    As with products, a record superseded on the same day ends the day before it starts.
    A record with a null date never closes another, but is still flagged ``is_current`` if it is
    the one that ``customers`` selects.
    """
    records = drop_null_keys(raw, ["cst_id"]).distinct()
    record_struct = struct(*raw.columns)
    latest = get_latest_customer_records(raw).select(
        "cst_id", record_struct.alias("winner")
    )
    history = derive_validity(
        records, "cst_id", "cst_create_date", "valid_to", least_wins=True
    )
    return (
        join_enrich(history, latest, on="cst_id")
        .withColumn("is_current", record_struct == col("winner"))
        .drop("winner")
        .transform(clean_customer_records)
        .withColumnRenamed("cst_create_date", "valid_from")
    )


def get_latest_customer_records(raw: DataFrame, **aggs: Column) -> DataFrame:
    """Return the latest raw record per customer id. ``aggs`` are passed to ``dedup_latest``."""
    return dedup_latest(
        drop_null_keys(raw, ["cst_id"]), ["cst_id"], "cst_create_date", **aggs
    )


def clean_customer_records(raw: DataFrame) -> DataFrame:
    """Trim the names and decode marital status and gender, which must be single letters."""
    return (
        trim_columns(raw, ["cst_firstname", "cst_lastname"])
        .transform(decode_codes, "cst_marital_status", MARITAL_STATUSES)
        .transform(normalize_gender, "cst_gndr", GenderRule.LETTER)
    )


def products(raw: DataFrame) -> DataFrame:
    """Return all cleaned product versions, each valid until the next version of its key starts."""
    return clean_product_versions(build_product_history(raw)).select(*PRODUCT_COLUMNS)


def build_product_history(raw: DataFrame) -> DataFrame:
    """Recompute end dates for raw versions, since most CRM end dates precede their start date."""
    return derive_validity(raw, "prd_key", "prd_start_dt", "prd_end_dt")


def clean_product_versions(raw: DataFrame) -> DataFrame:
    """Split the key into category and product number, fill null costs and decode product lines."""
    return (
        split_key_fixed(raw, "prd_key", category="cat_id", number="sls_prd_key")
        .transform(fill_defaults, {"prd_cost": 0})
        .transform(decode_codes, "prd_line", PRODUCT_LINES)
    )


def sales(raw: DataFrame, on_invalid_date: OnInvalid = "raise") -> DataFrame:
    """Return valid order lines with parsed dates and repaired amount, quantity and price."""
    measures = col("sls_sales"), col("sls_quantity"), col("sls_price")
    return (
        filter_valid_sales(raw)
        .transform(parse_int_dates, SALES_DATES, on_invalid_date)
        .withColumns(
            {
                "sls_sales": repair_sales_amount(*measures),
                "sls_price": repair_unit_price(*measures),
            }
        )
        .transform(absolute_measures, ["sls_quantity"])
    )


def clean_sales_strict(raw: DataFrame) -> DataFrame:
    """Apply ``sales``, failing on an invalid date even if its column is pruned downstream."""
    return sales(raw).filter(coalesce(year(greatest(*SALES_DATES)) > 0, lit(True)))


def filter_valid_sales(raw: DataFrame) -> DataFrame:
    """Keep the raw order lines whose ``rejection_reason`` is null."""
    return raw.filter(isnull(rejection_reason()))


def rejection_reason() -> Column:
    """Return the reason a raw order line is invalid, or null if it is valid.

    Lines with a null date skip validation. Dates are compared as raw integers, so a ship date of 0
    counts as earlier than the order date.
    """
    return expr("""
        CASE
            WHEN isnull(sls_order_dt) OR isnull(sls_ship_dt) OR isnull(sls_due_dt) THEN NULL
            WHEN sls_ship_dt < sls_order_dt THEN 'ship_before_order'
            WHEN sls_due_dt < sls_order_dt THEN 'due_before_order'
            WHEN zeroifnull(sls_quantity) = 0 THEN 'no_quantity'
            WHEN zeroifnull(sls_price) = 0 THEN 'no_price'
        END
    """)


def demographics(raw: DataFrame, cutoff: date = BIRTH_DATE_CUTOFF) -> DataFrame:
    """Conform ERP ids to CRM keys, null out birth dates after ``cutoff`` and normalize gender."""
    return (
        conform_customer_key(raw, "cid", prefix=DEMOGRAPHICS_PREFIX)
        .transform(null_future_dates, "bdate", cutoff)
        .transform(normalize_gender, "gen", GenderRule.WORD)
    )


def locations(raw: DataFrame) -> DataFrame:
    """Conform ERP ids to CRM keys and normalize countries, using ``Unknown`` where missing."""
    conformed = conform_customer_key(raw, "cid", drop_hyphens=True)
    return normalize_country(conformed, "cntry", null_label=UNKNOWN)


def categories(raw: DataFrame) -> DataFrame:
    """Return the categories unchanged."""
    return raw
