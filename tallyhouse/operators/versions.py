"""Deduplication and validity periods for versioned master records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    isnull,
    lead,
    negative,
    nvl2,
    row_number,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from tallyhouse.functions.ordering import ascending, descending, sort_key_sql
from tallyhouse.functions.text import quoted


def dedup_latest(
    records: DataFrame, keys: Sequence[str], date_col: str, **aggregates: Column
) -> DataFrame:
    """Return the latest record per key, breaking ties by the other columns in ascending order.

    ``aggregates`` are computed over all records for a key. Each replaces the column of the same
    name, which is excluded from tie-breaking. Using an aggregation instead of a window means each
    task shuffles only one candidate per key, regardless of skew.
    """
    value_cols = [
        column for column in records.columns if column not in {*keys, *aggregates}
    ]
    tie_breakers = [column for column in value_cols if column != date_col]
    negated_date = negative(unix_date(date_col))
    latest = F.min(
        struct(
            negated_date, F.expr(f"{sort_key_sql([*tie_breakers, date_col])} AS record")
        )
    )
    return (
        records.groupBy(*keys)
        .agg(
            latest.alias("_newest"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select(
            *keys,
            *(f"_newest.record.{quoted(column)}" for column in value_cols),
            *aggregates,
        )
    )


def derive_validity(
    versions: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    least_wins: bool = False,
) -> DataFrame:
    """Set ``end_col`` to the day before the key's next version starts, or null for the latest.

    Versions are ordered by ``start_col``, then by the other columns: ascending by default, or
    descending with ``least_wins``. Null keys form a single group.

    A window partitioned only by key would sort all rows of a hot key in one task, so rows are first
    grouped by key, start date and input partition. All but the last version in each group are
    superseded on the same day, so only the last needs to go through the per-key window.
    """
    columns = (
        versions.columns
        if end_col in versions.columns
        else [*versions.columns, end_col]
    )
    tie_breakers = [
        column for column in columns if column not in (key, start_col, end_col)
    ]
    tie_order, reverse_order = (
        (descending, ascending) if least_wins else (ascending, descending)
    )
    group_window = Window.partitionBy(key, "_slice").orderBy(
        start_col, *reverse_order(tie_breakers)
    )
    history_window = Window.partitionBy(key, "_slice").orderBy(
        *ascending([start_col]), *tie_order(tie_breakers)
    )
    return (
        versions.withColumn("_slice", struct(start_col, spark_partition_id()))
        .withColumn("_slice", when(row_number().over(group_window) > 1, col("_slice")))
        .withColumn(
            end_col,
            date_sub(
                nvl2("_slice", start_col, lead(start_col).over(history_window)), 1
            ),
        )
        .select(*columns)
    )


def current_versions(versions: DataFrame, end_col: str) -> DataFrame:
    """Return the current versions, identified by a null end date."""
    return versions.filter(isnull(end_col))
