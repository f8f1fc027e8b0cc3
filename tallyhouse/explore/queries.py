"""Lookup, preview and listing queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.gold.star import DerivedStar
from tallyhouse.operators.keys import add_surrogate_key
from tallyhouse.operators.selection import filter_equals, preview, sorted_preview
from tallyhouse.profiles import Profile
from tallyhouse.silver import light
from tallyhouse.sources.feeds import CUSTOMERS, PRODUCTS, SALES
from tallyhouse.sources.tables import read_table


def lookup_customers_by_name(
    spark: SparkSession, data_dir: str, first_name: str = "Jon"
) -> DataFrame:
    """Return raw CRM records that exactly match the given first name."""
    return filter_equals(
        read_table(spark, data_dir, CUSTOMERS), "cst_firstname", first_name
    )


def lookup_products_by_name(
    spark: SparkSession, data_dir: str, name: str = "Dorvex Sledges Teal, A"
) -> DataFrame:
    """Return raw product versions that exactly match the given name."""
    return filter_equals(read_table(spark, data_dir, PRODUCTS), "prd_nm", name)


def lookup_sales_by_product(
    spark: SparkSession, data_dir: str, product_number: str = "TQ-0000RS-20"
) -> DataFrame:
    """Return raw order lines that exactly match the given product number."""
    return filter_equals(
        read_table(spark, data_dir, SALES), "sls_prd_key", product_number
    )


def lookup_sales_by_order_date(
    spark: SparkSession, data_dir: str, order_date: int | str = 20230101
) -> DataFrame:
    """Return keys and amounts of raw order lines for a date (yyyymmdd integer or string)."""
    order_lines = filter_equals(
        read_table(spark, data_dir, SALES), "sls_order_dt", order_date
    )
    return order_lines.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales"
    )


def preview_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 arbitrary raw order lines."""
    return preview(read_table(spark, data_dir, SALES))


def sorted_preview_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile C's first 20 cleaned order lines, sorted by order number."""
    return sorted_preview(
        light.sales(read_table(spark, data_dir, SALES)), ["sls_ord_num"]
    )


def sorted_preview_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile C's first 20 cleaned customer records, sorted by id."""
    return sorted_preview(
        light.customers(read_table(spark, data_dir, CUSTOMERS)), ["cst_id"]
    )


def sorted_preview_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile C's first 20 cleaned product versions, sorted by id."""
    return sorted_preview(
        light.products(read_table(spark, data_dir, PRODUCTS)), ["prd_id"]
    )


def sort_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile C's full fact table with ``sort_position`` assigned by order number."""
    fact = DerivedStar.from_raw(spark, data_dir, Profile.LIGHT).fact_sales
    return add_surrogate_key(fact, ["order_number"], "sort_position", in_order=True)
