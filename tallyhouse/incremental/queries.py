"""Entry points that run each incremental job on a directory of raw tables and their deliveries.

The target table is stored at ``root``. If omitted, the job creates a new table in scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.incremental.customers import merge_customer_deliveries
from tallyhouse.incremental.products import merge_product_deliveries
from tallyhouse.incremental.totals import refresh_monthly_totals
from tallyhouse.operators.joins import join_star
from tallyhouse.sources import feeds
from tallyhouse.sources.tables import raw_tables
from tallyhouse.storage.scratch import create_scratch_folder


def merged_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return profile A's customers after all deliveries, with stable surrogate keys."""
    raw = raw_tables(spark, data_dir)
    root = root or create_scratch_folder(spark, "customers")
    initial_df = raw(feeds.CUSTOMERS)
    deliveries = raw(feeds.CUSTOMER_DELIVERIES)
    return merge_customer_deliveries(spark, root, initial_df, deliveries)


def merged_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return profile A's product history after all deliveries, with corrected validity ranges."""
    raw = raw_tables(spark, data_dir)
    root = root or create_scratch_folder(spark, "products")
    initial_df = raw(feeds.PRODUCTS)
    deliveries = raw(feeds.PRODUCT_DELIVERIES)
    return merge_product_deliveries(spark, root, initial_df, deliveries)


def refreshed_monthly_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return profile A's monthly sales after all deliveries, with each month's last update date."""
    raw = raw_tables(spark, data_dir)
    root = root or create_scratch_folder(spark, "totals")
    initial_df = raw(feeds.SALES)
    deliveries = raw(feeds.SALES_DELIVERIES)
    return refresh_monthly_totals(spark, root, initial_df, deliveries)
