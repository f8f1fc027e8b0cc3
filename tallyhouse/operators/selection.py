"""Operators for selecting columns and for filtering, sorting and previewing rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions.ordering import ascending, descending, with_tie_breakers
from tallyhouse.functions.text import quoted


def select_and_rename(table: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and rename columns. ``columns`` maps each output name to its source column."""
    return table.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for new, old in columns.items())
    )


def filter_equals(table: DataFrame, column: str, value: object) -> DataFrame:
    """Return the rows where ``column`` equals ``value`` exactly.

    The value is cast to the column's type, never the reverse, so a number can be passed as a
    string without blocking predicate pushdown.
    """
    return table.filter(col(column) == lit(value).cast(table.schema[column].dataType))


def drop_null_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``keys`` is null."""
    return table.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, table: acc.unionByName(table), tables)


def sort_rows(
    table: DataFrame, keys: Sequence[str], *, reverse: bool = False
) -> DataFrame:
    """Sort by ``keys``, treating null as greatest. Other columns break ties in ascending order."""
    tie_breakers = with_tie_breakers(keys, table.columns)[len(keys) :]
    return table.orderBy(
        *(descending if reverse else ascending)(keys), *ascending(tie_breakers)
    )


def preview(table: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows, scanning as little of the table as possible."""
    return table.limit(num_rows)


def sorted_preview(
    table: DataFrame, keys: Sequence[str], num_rows: int = 20
) -> DataFrame:
    """Return the first ``num_rows`` rows in key order. A per-partition top-N avoids a full sort."""
    return sort_rows(table, keys).limit(num_rows)
