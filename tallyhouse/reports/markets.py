"""Sales by customer country and gender."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping_id

from tallyhouse.functions.ordering import ascending, descending
from tallyhouse.gold.star import Star
from tallyhouse.operators.selection import drop_null_keys
from tallyhouse.reports.measures import mean_price, total_quantity, total_sales


def sales_by_country(star: Star) -> DataFrame:
    """Return sales, quantity and mean price by country for known customers, highest sales first."""
    return (
        _group_known_customer_sales(star, "country")
        .agg(total_sales(), total_quantity(), mean_price().alias("avg_price"))
        .orderBy(*descending(["total_sales"]))
    )


def country_sales_totals(star: Star) -> DataFrame:
    """Return countries ranked by total sales."""
    return sales_by_country(star).select("country", "total_sales")


def sales_cube(star: Star) -> DataFrame:
    """Return sales by country and gender, excluding groups where either is null or empty."""
    is_populated = (col("country") != "") & (col("gender") != "")
    return (
        _sales_by_country_and_gender(star)
        .filter(is_populated)
        .orderBy(*ascending(["country", "gender"]))
    )


def sales_cube_subtotals(star: Star) -> DataFrame:
    """Return sales by country and gender, with subtotals for each and a grand total.

    ``grouping_id`` distinguishes subtotals from null values: 0 is a country and gender pair,
    1 a country subtotal, 2 a gender subtotal and 3 the grand total.
    """
    return (
        _sales_by_country_and_gender(star)
        .cube("country", "gender")
        .agg(
            grouping_id().cast("int").alias("grouping_id"),
            F.sum("total_sales").alias("total_sales"),
        )
        .select("grouping_id", "country", "gender", "total_sales")
    )


def _sales_by_country_and_gender(star: Star) -> DataFrame:
    return _group_known_customer_sales(star, "country", "gender").agg(total_sales())


def _group_known_customer_sales(star: Star, *columns: str) -> GroupedData:
    sales_df = star.customer_totals(["customer_id", *columns])
    return drop_null_keys(sales_df, ["customer_id"]).groupBy(*columns)
