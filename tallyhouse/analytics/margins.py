"""Margin calculation using the product cost as of each line's order date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    expr,
    isnotnull,
    last,
    min_by,
    struct,
    when,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.ordering import sort_key_sql
from tallyhouse.operators.selection import drop_null_keys


def monthly_margins(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute sales, cost and margin by order month and category from profile A's silver tables.

    A product key's validity ranges are contiguous and the last is open-ended. The version in effect
    on a date is therefore the latest to start on or before it, which avoids joining each line to
    every version. Sales and versions are each aggregated to one row per product and day, then
    unioned into a timeline whose size is bounded by the number of days, regardless of sales volume.
    """
    timeline = _daily_sales(sales).unionByName(
        _daily_versions(versions), allowMissingColumns=True
    )
    as_of_window = Window.partitionBy("sls_prd_key").orderBy(asc_nulls_first("day"))
    cost = col("version.prd_cost")
    return (
        timeline.withColumn(
            "version", last("version", ignorenulls=True).over(as_of_window)
        )
        .filter(isnotnull("lines"))
        .groupBy(
            month_start("day").alias("month"),
            col("version.cat_id").alias("category_id"),
        )
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("amount").alias("total_sales"),
            F.sum(col("units") * cost).alias("total_cost"),
            F.sum(col("amount_with_units") - col("units_with_amount") * cost).alias(
                "margin"
            ),
        )
    )


def _daily_sales(sales: DataFrame) -> DataFrame:
    amount = col("sls_sales")
    units = col("sls_quantity")
    return sales.groupBy("sls_prd_key", col("sls_order_dt").alias("day")).agg(
        count("*").alias("lines"),
        F.sum(amount).alias("amount"),
        F.sum(units).alias("units"),
        F.sum(when(isnotnull(units), amount)).alias("amount_with_units"),
        F.sum(when(isnotnull(amount), units)).alias("units_with_amount"),
    )


def _daily_versions(versions: DataFrame) -> DataFrame:
    tie_breaker = expr(sort_key_sql(["prd_id", "cat_id", "prd_cost"]))
    return (
        drop_null_keys(versions, ["sls_prd_key", "prd_start_dt"])
        .filter("prd_end_dt IS NULL OR prd_end_dt >= prd_start_dt")
        .groupBy("sls_prd_key", col("prd_start_dt").alias("day"))
        .agg(min_by(struct("cat_id", "prd_cost"), tie_breaker).alias("version"))
    )
