"""Sales and shipping over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, month, try_divide, year

from tallyhouse.functions.dates import is_weekend, month_start
from tallyhouse.functions.ordering import ascending
from tallyhouse.gold.star import Star
from tallyhouse.reports.measures import (
    filter_dated_sales,
    mean,
    count_rows_where,
    total_quantity,
    total_sales,
)

_PERIOD_COLUMNS = ("year", "month")


def monthly_sales(star: Star) -> DataFrame:
    """Return total sales per order month. Undated sales fall under a null month, sorted last."""
    by_month = star.sales().groupBy(month_start("order_date").alias("month"))
    return by_month.agg(total_sales()).orderBy(*ascending(["month"]))


def fact_sales_monthly(star: Star) -> DataFrame:
    """Aggregate the fact table by order month, product and customer, keeping null groups."""
    return (
        star.sales(customer=["customer_key"], product=["product_key"])
        .groupBy(
            month_start("order_date").alias("month"), "product_key", "customer_key"
        )
        .agg(total_sales(), total_quantity(), mean("price").alias("avg_price"))
    )


def sales_rollup(star: Star) -> DataFrame:
    """Roll up dated sales by year and month, with a subtotal after each year and a grand total.

    Sales are pre-aggregated by month, so the rollup expands monthly rows instead of order lines.
    """
    return (
        _monthly_totals(star)
        .rollup(*_PERIOD_COLUMNS)
        .agg(F.sum("total_sales").alias("total_sales"))
        .orderBy(*ascending(_PERIOD_COLUMNS))
    )


def sales_running_total(star: Star) -> DataFrame:
    """Return monthly dated sales with a running total. The global window has one row per month."""
    cumulative_window = Window.orderBy(*_PERIOD_COLUMNS).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _monthly_totals(star)
        .withColumnRenamed("total_sales", "monthly_sales")
        .withColumn("running_total", F.sum("monthly_sales").over(cumulative_window))
        .orderBy(*_PERIOD_COLUMNS)
    )


def sales_year_over_year(star: Star) -> DataFrame:
    """Return dated sales by category and month, with year-over-year growth."""
    month_index = year("month") * 12 + month("month")
    prior_year_window = (
        Window.partitionBy("category").orderBy(month_index).rangeBetween(-12, -12)
    )
    return (
        star.sales(product=["category"])
        .filter(isnotnull("order_date"))
        .groupBy("category", month_start("order_date").alias("month"))
        .agg(total_sales())
        .withColumn("previous_sales", F.max("total_sales").over(prior_year_window))
        .withColumn("growth", try_divide("total_sales", "previous_sales") - 1)
    )


def shipping_punctuality(star: Star) -> DataFrame:
    """Count shipped, late and weekend-shipped lines per order month, with average days to ship."""
    return (
        filter_dated_sales(star)
        .groupBy(*_PERIOD_COLUMNS)
        .agg(
            F.sum("copies").alias("line_count"),
            count_rows_where(isnotnull("shipping_date")).alias("shipped_lines"),
            count_rows_where(col("shipping_date") > col("due_date")).alias(
                "late_lines"
            ),
            count_rows_where(is_weekend("shipping_date")).alias("weekend_shipments"),
            mean("datediff(shipping_date, order_date)").alias("avg_days_to_ship"),
        )
    )


def _monthly_totals(star: Star) -> DataFrame:
    return filter_dated_sales(star).groupBy(*_PERIOD_COLUMNS).agg(total_sales())
