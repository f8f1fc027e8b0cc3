"""Column-level data profiling. Each table is scanned once, regardless of its column count."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import create_map, expr, lit
from pyspark.sql.types import DateType, StringType, StructField

from tallyhouse.functions.text import to_sql_literal, quoted
from tallyhouse.operators.selection import union_all
from tallyhouse.sources.feeds import declared_width


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's declared type and width, null count and maximum value length.

    Every column is reported as nullable because the warehouse has no NOT NULL constraints.
    """

    def build_profile_sql(field: StructField) -> str:
        quoted_name = quoted(field.name)
        return f"""
            '{field.dataType.simpleString()}' AS data_type,
            'YES' AS is_nullable,
            CAST({declared_width(field) or "NULL"} AS INT) AS character_maximum_length,
            count(*) - count({quoted_name}) AS null_count,
            max(length(CAST({quoted_name} AS STRING))) AS longest_value
        """

    return _aggregate_per_column(df, build_profile_sql)


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute a row count, null count and checksum per column to reconcile a load with its source.

    The checksum sums numeric values, string lengths, or dates as days since the Unix epoch.
    """

    def build_totals_sql(field: StructField) -> str:
        quoted_name = quoted(field.name)
        conversion_fn = {StringType(): "length", DateType(): "unix_date"}.get(
            field.dataType, ""
        )
        return f"""
            count(*) AS row_count,
            count(*) - count({quoted_name}) AS null_count,
            coalesce(sum(CAST({conversion_fn}({quoted_name}) AS DECIMAL(38, 0))), 0) AS control_total
        """

    return union_all(
        _aggregate_per_column(df, build_totals_sql).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    )


def row_counts(tables: Mapping[str, DataFrame], column: str = "row_count") -> DataFrame:
    """Return the exact row count for each ``table_name``."""
    return union_all(
        df.selectExpr(
            f"{to_sql_literal(name)} AS table_name", f"count(*) AS {quoted(column)}"
        )
        for name, df in tables.items()
    )


def _aggregate_per_column(
    df: DataFrame, build_agg_sql: Callable[[StructField], str]
) -> DataFrame:
    map_entries: list[Column] = []
    for field in df.schema:
        map_entries += [lit(field.name), expr(f"struct({build_agg_sql(field)})")]
    return (
        df.agg(create_map(*map_entries).alias("columns"))
        .selectExpr("explode(columns) AS (column_name, figures)")
        .select("column_name", "figures.*")
    )
