"""Queries that derive each profile's star schema tables from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.gold.star import DerivedStar
from tallyhouse.profiles import Profile


def dim_customers_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cleaned customer and ERP match, with consecutive surrogate keys."""
    return DerivedStar.from_raw(spark, data_dir, Profile.REPAIRING).dim_customers


def dim_products_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current product versions with their category and consecutive surrogate keys."""
    return DerivedStar.from_raw(spark, data_dir, Profile.REPAIRING).dim_products


def fact_sales_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all repaired order lines with their dimension keys, which are null if unmatched."""
    return DerivedStar.from_raw(spark, data_dir, Profile.REPAIRING).fact_sales


def dim_customers_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all CRM records enriched with ERP country, birth date and fallback gender."""
    return DerivedStar.from_raw(spark, data_dir, Profile.MATERIALIZED).dim_customers


def dim_products_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product versions with their category and consecutive surrogate keys."""
    return DerivedStar.from_raw(spark, data_dir, Profile.MATERIALIZED).dim_products


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct order, shipping or due date."""
    return DerivedStar.from_raw(spark, data_dir, Profile.MATERIALIZED).dim_date


def fact_sales_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines matching both a customer and a product, with surrogate and date keys."""
    return DerivedStar.from_raw(spark, data_dir, Profile.MATERIALIZED).fact_sales


def dim_customers_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct CRM records joined to the ERP on raw ids."""
    return DerivedStar.from_raw(spark, data_dir, Profile.LIGHT).dim_customers


def dim_products_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product versions with a non-null key, without categories."""
    return DerivedStar.from_raw(spark, data_dir, Profile.LIGHT).dim_products


def fact_sales_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines with dimension keys. Products match only on the full product key."""
    return DerivedStar.from_raw(spark, data_dir, Profile.LIGHT).fact_sales
