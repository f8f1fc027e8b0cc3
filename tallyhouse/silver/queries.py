"""Queries that build each silver table directly from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.silver import light, materialized, repairing
from tallyhouse.sources import feeds
from tallyhouse.sources.tables import read_table


def silver_customers_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest CRM record for each customer, with trimmed names and decoded codes."""
    return repairing.customers(read_table(spark, data_dir, feeds.CUSTOMERS))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile A's current and historical customer records with their validity ranges."""
    return repairing.customer_history(read_table(spark, data_dir, feeds.CUSTOMERS))


def silver_products_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions with split keys, product line labels and contiguous date ranges."""
    return repairing.products(read_table(spark, data_dir, feeds.PRODUCTS))


def silver_sales_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid order lines with parsed dates and repaired measures."""
    return repairing.sales(read_table(spark, data_dir, feeds.SALES))


def silver_demographics_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP demographics with conformed ids, validated birth dates and normalized genders."""
    return repairing.demographics(read_table(spark, data_dir, feeds.DEMOGRAPHICS))


def silver_locations_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP locations with conformed ids and normalized country names."""
    return repairing.locations(read_table(spark, data_dir, feeds.LOCATIONS))


def silver_categories_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile A's categories without trimming or deduplication."""
    return repairing.categories(read_table(spark, data_dir, feeds.CATEGORIES))


def silver_customers_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all CRM records, cast and trimmed, with the join key to the ERP feeds."""
    return materialized.customers(read_table(spark, data_dir, feeds.CUSTOMERS))


def silver_products_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product versions, cast and trimmed, with their keys split on hyphens."""
    return materialized.products(read_table(spark, data_dir, feeds.PRODUCTS))


def silver_sales_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines with trimmed keys, parsed dates and decimal monetary columns."""
    return materialized.sales(read_table(spark, data_dir, feeds.SALES))


def silver_demographics_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP demographics with both the raw id and the conformed customer key."""
    return materialized.demographics(read_table(spark, data_dir, feeds.DEMOGRAPHICS))


def silver_locations_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP locations with both the raw id and the conformed customer key."""
    return materialized.locations(read_table(spark, data_dir, feeds.LOCATIONS))


def silver_categories_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories with every column trimmed."""
    return materialized.categories(read_table(spark, data_dir, feeds.CATEGORIES))


def silver_customers_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CRM records with non-null ids, removing exact duplicates after cleansing."""
    return light.customers(read_table(spark, data_dir, feeds.CUSTOMERS))


def silver_products_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product versions with missing costs defaulted and product line codes trimmed."""
    return light.products(read_table(spark, data_dir, feeds.PRODUCTS))


def silver_sales_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines with parsed dates and zero-filled, absolute-valued measures."""
    return light.sales(read_table(spark, data_dir, feeds.SALES))


def silver_demographics_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP demographics with string birth dates and gender normalized by first letter."""
    return light.demographics(read_table(spark, data_dir, feeds.DEMOGRAPHICS))


def silver_locations_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP locations with normalized country names and raw ids."""
    return light.locations(read_table(spark, data_dir, feeds.LOCATIONS))


def silver_categories_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile C's categories without trimming or deduplication."""
    return light.categories(read_table(spark, data_dir, feeds.CATEGORIES))
