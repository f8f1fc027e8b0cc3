"""Approximate aggregations using mergeable sketches, for low-latency dashboards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
    year,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.operators.selection import drop_null_keys

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# Tracking this many keys keeps the frequent-items sketch error below 0.05% of all order lines.
_TRACKED_PRODUCTS = 6000
# Sketches are pre-merged in this many groups so that no single task has to merge all of them.
_MERGE_GROUPS = 512


def monthly_distinct_counts(sales: DataFrame) -> DataFrame:
    """Count lines and estimate distinct orders, customers and products, per month and overall.

    Line counts are exact. The overall row merges the monthly sketches, so sales are scanned once.
    """
    columns_by_alias = {
        "approx_orders": "sls_ord_num",
        "approx_customers": "sls_cust_id",
        "approx_products": "sls_prd_key",
    }
    monthly_sketches = sales.groupBy(month_start("sls_order_dt").alias("month")).agg(
        count("*").alias("line_count"),
        *(
            _build_hll_sketch(column).alias(name)
            for name, column in columns_by_alias.items()
        ),
    )
    month_label = coalesce(date_format("month", "yyyy-MM"), lit("undated"))
    default_total_row = sales.sparkSession.sql(
        "SELECT 'all' AS period, 0L AS line_count"
    )
    return (
        monthly_sketches.withColumn("period", explode(array(month_label, lit("all"))))
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("line_count").alias("line_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in columns_by_alias
            ),
        )
    )


def yearly_spend_percentiles(
    sales: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of yearly spend per customer, for use as value segment thresholds."""
    customer_spend = (
        drop_null_keys(sales, ["sls_cust_id", "sls_order_dt", "sls_sales"])
        .groupBy(year("sls_order_dt").alias("year"), "sls_cust_id")
        .agg(F.sum("sls_sales").alias("spend"))
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    yearly_stats = customer_spend.groupBy("year").agg(
        count("*").alias("customer_count"),
        percentile_approx("spend", quantiles, _PERCENTILE_ACCURACY).alias("spends"),
    )
    estimates = explode(map_from_arrays(lit(list(percentiles)), "spends"))
    return yearly_stats.select(
        "*", estimates.alias("percentile", "approx_spend")
    ).select("year", "percentile", "customer_count", "approx_spend")


def best_sellers(sales: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find products on at least ``min_share`` of lines in one pass, without grouping by product.

    The threshold is lowered by the sketch's error bound, so there are no false negatives, but
    products just below ``min_share`` may be included.
    """
    threshold = min_share - 0.0005
    if threshold < 0.0005:
        raise ValueError("Shares below 0.1% are within the error of the estimate")
    sketches = (
        drop_null_keys(sales, ["sls_prd_key"])
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            count("*").alias("lines"),
            expr(
                f"approx_top_k_accumulate(sls_prd_key, {_TRACKED_PRODUCTS}) AS sketch"
            ),
        )
    )
    return (
        sketches.groupBy(lit("all"))
        .agg(
            F.sum("lines").alias("total_lines"),
            expr(f"approx_top_k_combine(sketch, {_TRACKED_PRODUCTS}) AS sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {int(2 / threshold)})) "
            "AS (product_number, approx_lines)",
            "total_lines",
        )
        .filter(col("approx_lines") >= col("total_lines") * threshold)
    )


def _build_hll_sketch(column: str) -> Column:
    # Hash first: the sketch ignores empty strings, which must count as a distinct value here.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _HLL_PRECISION)
