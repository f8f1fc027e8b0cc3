"""The date dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    date_format,
    dayofmonth,
    dayofweek,
    explode,
    month,
    quarter,
    rpad,
    when,
    year,
)

from tallyhouse.functions.dates import date_key, is_weekend
from tallyhouse.quality.keys import require_primary_key
from tallyhouse.storage.scratch import checkpoint_table

# Month and day names are padded to the length of the longest, September and Wednesday.
_NAME_WIDTH = 9


def union_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null dates across ``columns`` as ``date_value``, in a single scan."""
    return df.select(explode(array(*columns)).alias("date_value")).distinct().dropna()


def build_calendar(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build one row per date in ``columns``. Fails if ``date_key`` is not a valid primary key."""
    date_col = "date_value"
    calendar_df = union_dates(df, columns).select(
        date_key(date_col).alias("date_key"),
        date_col,
        year(date_col).alias("year"),
        quarter(date_col).alias("quarter"),
        month(date_col).alias("month"),
        rpad(date_format(date_col, "MMMM"), _NAME_WIDTH, " ").alias("month_name"),
        dayofmonth(date_col).alias("day"),
        (dayofweek(date_col) - 1).alias("day_of_week"),
        rpad(date_format(date_col, "EEEE"), _NAME_WIDTH, " ").alias("day_name"),
        when(is_weekend(date_col), "Weekend")
        .otherwise("Weekday")
        .alias("weekday_weekend"),
    )
    return require_primary_key(checkpoint_table(calendar_df), ["date_key"])
