"""The warehouse's sort order, in which null is greater than every value."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first

from tallyhouse.functions.text import quoted


def ascending(columns: Iterable[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(column) for column in columns]


def descending(columns: Iterable[str]) -> list[Column]:
    """Return descending sort expressions with nulls first."""
    return [desc_nulls_first(column) for column in columns]


def with_tie_breakers(sort_keys: Sequence[str], columns: Iterable[str]) -> list[str]:
    """Append the remaining columns to ``sort_keys`` so that only identical rows tie."""
    return [*sort_keys, *(column for column in columns if column not in sort_keys)]


def sort_key_sql(columns: Iterable[str]) -> str:
    """Return SQL for a struct of ``columns`` with the same ordering as ``ascending(columns)``."""
    fields = (f"{name} IS NULL, {name}" for name in map(quoted, columns))
    return f"struct({', '.join(fields)})"
