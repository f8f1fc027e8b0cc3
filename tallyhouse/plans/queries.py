"""Run load plans on a directory of raw tables, each in its own temporary warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.gold.star import DerivedStar
from tallyhouse.operators.selection import filter_equals, union_all
from tallyhouse.plans import loads
from tallyhouse.plans.attempts import attempt_bronze_refresh, attempt_silver_refresh
from tallyhouse.profiles import Profile
from tallyhouse.quality.inventory import table_inventory
from tallyhouse.quality.profiling import compute_control_totals
from tallyhouse.sources.feeds import LANDED_RECORDS, SALES, SALES_DELIVERIES
from tallyhouse.sources.tables import raw_tables, with_deliveries
from tallyhouse.storage.loading import LayerLoad, reload_table
from tallyhouse.storage.scratch import checkpoint_table, create_scratch_folder
from tallyhouse.storage.warehouse import BRONZE, GOLD, SILVER, Warehouse


def silver_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load profile A's silver layer and return control totals of the stored tables."""
    warehouse = Warehouse.temporary(spark)
    loads.load_silver(warehouse, bronze=raw_tables(spark, data_dir))
    return compute_control_totals(warehouse.tables(SILVER))


def gold_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish profile A's star schema views and query them by name to compute control totals."""
    warehouse = Warehouse.temporary(spark)
    loads.load_silver(warehouse, bronze=raw_tables(spark, data_dir))
    loads.load_gold(warehouse)
    return compute_control_totals(warehouse.tables(GOLD))


def reloaded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a stored table of sales deliveries with the sales feed, preserving its schema."""
    warehouse = Warehouse.temporary(spark)
    raw = raw_tables(spark, data_dir)
    deliveries_df = raw(SALES_DELIVERIES).withColumn(
        "sls_sales", col("sls_sales").cast("long")
    )
    with LayerLoad(warehouse, BRONZE) as load:
        load.materialize_table(SALES, lambda: deliveries_df)
    reload_table(warehouse, BRONZE, SALES, raw(SALES).select(raw(SALES).columns[::-1]))
    return warehouse.table(BRONZE, SALES)


def bronze_refresh_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw tables into bronze, then attempt a refresh from the landed records."""
    warehouse = Warehouse.temporary(spark)
    raw = raw_tables(spark, data_dir)
    loads.store_feeds(warehouse, BRONZE, raw)
    return attempt_bronze_refresh(raw(LANDED_RECORDS), warehouse)


def silver_refresh_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver from raw tables, then attempt a refresh with valid landed records as bronze."""
    warehouse = Warehouse.temporary(spark)
    raw = raw_tables(spark, data_dir)
    loads.load_silver(warehouse, bronze=raw)
    loads.load_bronze_records(raw(LANDED_RECORDS), warehouse, strict=False)
    return attempt_silver_refresh(warehouse)


def warehouse_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profile C's warehouse from the raw tables and list its tables and views."""
    warehouse = Warehouse.temporary(spark)
    loads.store_feeds(warehouse, BRONZE, raw_tables(spark, data_dir))
    loads.load_silver(warehouse, Profile.LIGHT)
    loads.load_gold(warehouse)
    return table_inventory(warehouse)
