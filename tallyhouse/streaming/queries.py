"""Run each streaming job over a directory of raw tables until all available data is processed.

Tables and checkpoints are stored under ``root``. If omitted, a new scratch directory is used.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.gold.star import DerivedStar
from tallyhouse.profiles import Profile
from tallyhouse.sources import feeds
from tallyhouse.sources.tables import stream_table
from tallyhouse.storage.scratch import create_scratch_folder
from tallyhouse.streaming import jobs


def stream_csv_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest landed records, quarantine invalid ones and return the bronze sales table."""
    raw_df = stream_table(spark, data_dir, feeds.LANDED_RECORDS)
    return jobs.ingest_records(
        raw_df, root or create_scratch_folder(spark, "stream")
    ).drain()


def stream_latest_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the latest cleaned record and the number of records seen for each customer."""
    records = stream_table(spark, data_dir, feeds.CUSTOMERS)
    return jobs.upsert_customers(
        records, root or create_scratch_folder(spark, "stream")
    ).drain()


def stream_fact_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build profile A's sales fact table from a stream of raw order lines."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.REPAIRING)
    sales = stream_table(spark, data_dir, feeds.SALES)
    return jobs.append_fact_sales(
        sales, star, root or create_scratch_folder(spark, "stream")
    ).drain()


def stream_country_month_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate profile A's sales by month and country from a stream of raw order lines."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.REPAIRING)
    sales = stream_table(spark, data_dir, feeds.SALES)
    root = root or create_scratch_folder(spark, "stream")
    return jobs.aggregate_by_month_and_country(sales, star, root).drain()
