"""Sales forecasting with a linear trend and monthly seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    make_date,
    month,
    sequence,
    when,
    year,
    zeroifnull,
)

from tallyhouse.gold.star import Star
from tallyhouse.operators.selection import drop_null_keys
from tallyhouse.reports.measures import total
from tallyhouse.storage.scratch import checkpoint_table

_SERIES_KEYS = ("category", "subcategory")
_MONTHS_PER_YEAR = 12


def forecast_by_subcategory(star: Star) -> DataFrame:
    """Forecast the twelve months after the sales history for each subcategory with sales.

    All series span the same date range, with missing months treated as 0. A history of a year or
    less returns no rows, because trend cannot be separated from seasonality.

    The least squares fit has a closed form: the slope is fitted to month indices centred within
    their calendar month, and each calendar month's line passes through its own means. A single
    aggregation therefore fits all series without materializing rows for missing months.
    """
    month_index = year("order_date") * _MONTHS_PER_YEAR + month("order_date") - 1
    history = checkpoint_table(
        star.sales(product=["product_number", *_SERIES_KEYS])
        .transform(drop_null_keys, ["product_number", "order_date"])
        .groupBy(*_SERIES_KEYS, month_index.alias("position"))
        .agg(zeroifnull(total("sales_amount")).cast("double").alias("sales"))
    )
    first_month, last_month = (
        history.agg(F.min("position"), F.max("position")).fillna(0).first()
    )

    # Each target month uses the same calendar month from the previous `num_years` years.
    target, sales = col("target"), col("sales")
    num_years = floor((target - first_month) / _MONTHS_PER_YEAR)
    mean_index = target - (num_years + 1) * _MONTHS_PER_YEAR / 2
    sum_of_squares = (num_years**3 - num_years) * _MONTHS_PER_YEAR**2 / 12
    is_same_season = (target - col("position")) % _MONTHS_PER_YEAR == 0
    seasonal_stats = (
        history.filter(lit(last_month - first_month >= _MONTHS_PER_YEAR))
        .withColumn(
            "target",
            explode(sequence(lit(last_month + 1), lit(last_month + _MONTHS_PER_YEAR))),
        )
        .withColumn("sales", when(is_same_season, sales).otherwise(0.0))
        .groupBy(*_SERIES_KEYS, "target")
        .agg(
            F.sum(sales).alias("sales"),
            F.sum((col("position") - mean_index) * sales).alias("tilt"),
        )
    )
    series_window = Window.partitionBy(*_SERIES_KEYS)
    slope = F.sum("tilt").over(series_window) / F.sum(sum_of_squares).over(
        series_window
    )
    return seasonal_stats.withColumn("monthly_trend", slope).select(
        *_SERIES_KEYS,
        make_date(
            floor(target / _MONTHS_PER_YEAR), target % _MONTHS_PER_YEAR + 1, lit(1)
        ).alias("month"),
        (sales / num_years + col("monthly_trend") * (target - mean_index)).alias(
            "forecast_sales"
        ),
        "monthly_trend",
    )
