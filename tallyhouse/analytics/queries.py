"""Analytics jobs that read a directory of raw tables and clean them with profile A's rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import estimates, retention
from tallyhouse.analytics.baskets import frequent_itemsets
from tallyhouse.analytics.forecast import forecast_by_subcategory
from tallyhouse.analytics.identity import resolve_identity_groups
from tallyhouse.analytics.margins import monthly_margins
from tallyhouse.analytics.master import build_master_records
from tallyhouse.analytics.segments import rfm_clusters
from tallyhouse.gold.star import DerivedStar
from tallyhouse.profiles import Profile
from tallyhouse.silver import repairing
from tallyhouse.sources import feeds
from tallyhouse.sources.tables import read_table


def product_margin_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly margin by category, using the cost in effect on each order date."""
    versions = repairing.products(read_table(spark, data_dir, feeds.PRODUCTS))
    return monthly_margins(_load_sales(spark, data_dir), versions)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that are linked by shared customer numbers."""
    return resolve_identity_groups(read_table(spark, data_dir, feeds.CUSTOMERS))


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per person with the latest known value of each CRM and ERP attribute."""
    return build_master_records(
        read_table(spark, data_dir, feeds.CUSTOMERS),
        repairing.demographics(read_table(spark, data_dir, feeds.DEMOGRAPHICS)),
        repairing.locations(read_table(spark, data_dir, feeds.LOCATIONS)),
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product itemsets that appear in at least five orders and have at least 0.1% support."""
    return frequent_itemsets(_load_sales(spark, data_dir))


def approx_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order, customer and product counts, per month and overall."""
    return estimates.monthly_distinct_counts(_load_sales(spark, data_dir))


def approx_customer_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of yearly spend per customer."""
    return estimates.yearly_spend_percentiles(_load_sales(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products on at least 0.5% of order lines, with estimated line counts."""
    return estimates.best_sellers(_load_sales(spark, data_dir))


def customer_rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into three segments by recency, frequency and monetary value."""
    return rfm_clusters(_load_sales(spark, data_dir))


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next twelve months of sales for each subcategory."""
    return forecast_by_subcategory(
        DerivedStar.from_raw(spark, data_dir, Profile.REPAIRING)
    )


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 9, 1)
) -> DataFrame:
    """Return each customer's purchase probability and outcome for the 180 days from ``cutoff``."""
    return retention.repeat_purchase_scores(_load_sales(spark, data_dir), cutoff)


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return repairing.sales(read_table(spark, data_dir, feeds.SALES))
