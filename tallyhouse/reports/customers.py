"""Customer rankings and value segments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    lit,
    months_between,
    when,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.ordering import ascending, descending
from tallyhouse.gold.star import Star
from tallyhouse.operators.selection import drop_null_keys, sort_rows
from tallyhouse.reports.measures import total, total_quantity, total_sales

_CUSTOMER_COLUMNS = ("customer_id", "first_name", "last_name")


def sales_by_customer(star: Star) -> DataFrame:
    """Return total sales per customer key, highest first. Unmatched lines share a null key."""
    totals_df = (
        star.customer_totals(["customer_key"])
        .groupBy("customer_key")
        .agg(total_sales())
    )
    return totals_df.orderBy(*descending(["total_sales"]))


def top_customers(star: Star, limit: int = 10) -> DataFrame:
    """Return the top customer keys by total sales. Names are joined after applying the limit."""
    totals_df = (
        drop_null_keys(star.customer_totals(["customer_key"]), ["customer_key"])
        .groupBy("customer_key")
        .agg(total_sales(), total_quantity())
    )
    top_df = sort_rows(totals_df, ["total_sales"], reverse=True).limit(limit)
    full_name = concat("first_name", lit(" "), "last_name").alias("customer_name")
    enriched_df = star.dim_customers.select("customer_key", full_name).join(
        top_df, "customer_key"
    )
    return sort_rows(enriched_df, ["total_sales"], reverse=True).limit(limit)


def top_customers_detail(star: Star, limit: int = 10) -> DataFrame:
    """Return the top customers by sales, grouped by ID, name and country. Nulls sort first."""
    return sort_rows(_lifetime_sales(star), ["total_sales"], reverse=True).limit(limit)


def customer_value_segments(
    star: Star, high_threshold: int = 10_000, medium_threshold: int = 5_000
) -> DataFrame:
    """Return the lifetime sales and value segment of each customer with at least one order."""
    segment = _assign_segment(
        "total_sales",
        high_threshold,
        medium_threshold,
        ("High Value", "Medium Value", "Low Value"),
    )
    customers_df = _lifetime_sales(star).withColumn("monetary_segment", segment)
    return customers_df.orderBy(*ascending(["customer_id"]))


def customer_rfm(
    star: Star, high_threshold: int = 5_000, medium_threshold: int = 2_000
) -> DataFrame:
    """Compute RFM metrics per customer key from dated sales, segmented by monetary value."""
    rfm_df = (
        drop_null_keys(
            star.sales(customer=["customer_key"]), ["customer_key", "order_date"]
        )
        .groupBy("customer_key")
        .agg(
            F.max("order_date").alias("last_order_date"),
            count_distinct("order_number").alias("frequency"),
            total("sales_amount").alias("monetary"),
        )
    )
    segment = _assign_segment(
        "monetary",
        high_threshold,
        medium_threshold,
        ("High value", "Medium value", "Low value"),
    )
    return (
        star.dim_customers.select("customer_key", *_CUSTOMER_COLUMNS)
        .join(rfm_df, "customer_key")
        .withColumn("value_segment", segment)
        .orderBy(*descending(["customer_id"]))
    )


def customer_cohorts(star: Star) -> DataFrame:
    """Compute monthly retention of known customers, in cohorts by month of first purchase.

    Sales are pre-aggregated by customer and month, so window partitions have one row per month.
    """
    monthly_df = (
        drop_null_keys(
            star.sales(customer=["customer_id"]), ["customer_id", "order_date"]
        )
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(total_sales())
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return (
        monthly_df.groupBy(
            "cohort", months_between("month", "cohort").cast("int").alias("age")
        )
        .agg(count("*").alias("customers"), F.sum("total_sales").alias("total_sales"))
        .withColumn("retention", col("customers") / cohort_size)
    )


def _lifetime_sales(star: Star) -> DataFrame:
    group_columns = [*_CUSTOMER_COLUMNS, "country"]
    matched_df = drop_null_keys(star.customer_totals(group_columns), ["customer_id"])
    return matched_df.groupBy(*group_columns).agg(total_sales())


def _assign_segment(
    sales_column: str, high_threshold: int, medium_threshold: int, labels: Sequence[str]
) -> Column:
    high_label, medium_label, low_label = labels
    amount = col(sales_column)
    return (
        when(amount >= high_threshold, high_label)
        .when(amount >= medium_threshold, medium_label)
        .otherwise(low_label)
    )
