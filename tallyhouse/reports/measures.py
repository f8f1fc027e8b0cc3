"""Weighted aggregates over ``Star.sales``, where each row represents ``copies`` fact rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, month, try_divide, when, year

from tallyhouse.gold.star import Star


def total(measure: str) -> Column:
    """Sum a column or SQL expression over fact rows. The result is null if all values are null."""
    return expr(f"sum(({measure}) * copies)")


def count_rows_where(condition: Column) -> Column:
    """Count the fact rows where ``condition`` is true."""
    return F.sum(when(condition, col("copies")).otherwise(0))


def mean(measure: str) -> Column:
    """Average over fact rows, using an exact sum so the result does not depend on row order."""
    return try_divide(
        total(measure).cast("double"), count_rows_where(isnotnull(expr(measure)))
    )


def mean_price() -> Column:
    """Compute the mean price per fact row from ``Star.customer_totals`` or ``product_totals``."""
    return try_divide(total("price").cast("double"), total("priced_rows"))


def total_sales() -> Column:
    """Return the aggregate for a report's ``total_sales`` column."""
    return total("sales_amount").alias("total_sales")


def total_quantity() -> Column:
    """Return the aggregate for a report's ``total_quantity`` column."""
    return total("quantity").alias("total_quantity")


def filter_dated_sales(star: Star) -> DataFrame:
    """Return sales with a non-null order date, adding numeric ``year`` and ``month`` columns."""
    return (
        star.sales()
        .filter(isnotnull("order_date"))
        .withColumns({"year": year("order_date"), "month": month("order_date")})
    )
