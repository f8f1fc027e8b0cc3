"""Report queries over the star schema derived from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.gold.star import DerivedStar
from tallyhouse.plans.loads import load_gold, load_silver
from tallyhouse.profiles import Profile
from tallyhouse.reports import customers, headline, markets, periods, products
from tallyhouse.sources.tables import raw_tables
from tallyhouse.storage.warehouse import GOLD, Warehouse


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile B's sales by year and month, with year subtotals and a grand total."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.MATERIALIZED)
    return periods.sales_rollup(star)


def sales_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile B's monthly sales with a running total."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.MATERIALIZED)
    return periods.sales_running_total(star)


def shipping_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile B's shipping time and late-shipment metrics per order month."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.MATERIALIZED)
    return periods.shipping_punctuality(star)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile B's sales by country and gender, where both are populated."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.MATERIALIZED)
    return markets.sales_cube(star)


def sales_cube_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile B's sales by country and gender with all subtotals."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.MATERIALIZED)
    return markets.sales_cube_subtotals(star)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile B's sales, units and mean price by category and subcategory."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.MATERIALIZED)
    return products.category_performance(star)


def top_customers_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile B's top ten customers, with name and country."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.MATERIALIZED)
    return customers.top_customers_detail(star)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary value (RFM) for profile B's customers."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.MATERIALIZED)
    return customers.customer_rfm(star)


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime sales and value segments for profile B's customers."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.MATERIALIZED)
    return customers.customer_value_segments(star)


def fact_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the gold view of profile C's sales per month, product and customer."""
    return _publish_and_read_gold_view(spark, data_dir, "fact_sales_monthly")


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile C's total sales per order month."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.LIGHT)
    return periods.monthly_sales(star)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the gold view of profile C's top ten customers, with full name and units."""
    return _publish_and_read_gold_view(spark, data_dir, "top_customers")


def sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile C's total sales per customer, in descending order."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.LIGHT)
    return customers.sales_by_customer(star)


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the gold view of profile C's sales, units and mean price per country."""
    return _publish_and_read_gold_view(spark, data_dir, "sales_by_country")


def country_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile C's countries, ranked by sales."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.LIGHT)
    return markets.country_sales_totals(star)


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile C's six headline KPIs."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.LIGHT)
    return headline.kpi_report(star)


def fact_sales_monthly_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile A's sales per month, product and customer."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.REPAIRING)
    return periods.fact_sales_monthly(star)


def monthly_sales_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile A's total sales per order month."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.REPAIRING)
    return periods.monthly_sales(star)


def top_customers_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile A's top ten customers, with full name and units."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.REPAIRING)
    return customers.top_customers(star)


def sales_by_customer_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile A's total sales per customer, in descending order."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.REPAIRING)
    return customers.sales_by_customer(star)


def sales_by_country_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile A's sales, units and mean price per country."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.REPAIRING)
    return markets.sales_by_country(star)


def country_sales_totals_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile A's countries, ranked by sales."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.REPAIRING)
    return markets.country_sales_totals(star)


def kpi_report_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile A's six headline KPIs."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.REPAIRING)
    return headline.kpi_report(star)


def sales_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile A's sales from grand total down to product, with share of parent sales."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.REPAIRING)
    return products.sales_drilldown(star)


def sales_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile A's monthly sales per category, with year-over-year growth."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.REPAIRING)
    return periods.sales_year_over_year(star)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile A's customer retention by monthly acquisition cohort."""
    star = DerivedStar.from_raw(spark, data_dir, Profile.REPAIRING)
    return customers.customer_cohorts(star)


def _publish_and_read_gold_view(
    spark: SparkSession, data_dir: str, view_name: str
) -> DataFrame:
    """Load profile C's silver layer, publish a report over it as a gold view and read the view."""
    warehouse = Warehouse.temporary(spark)
    load_silver(warehouse, Profile.LIGHT, raw_tables(spark, data_dir))
    load_gold(warehouse, reports=[view_name], whole_star=False)
    return warehouse.table(GOLD, view_name)
