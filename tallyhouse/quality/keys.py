"""Checks for primary and foreign key constraints, which Parquet tables do not enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)

_MAX_ERROR_EXAMPLES = 5


class PrimaryKeyError(ValueError):
    """Raised when a primary key contains null or duplicate values."""


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return null or duplicate key values with their ``violation`` and ``row_count``."""
    has_null = array_contains(array(*map(isnull, keys)), True)
    violation = when(has_null, "null_key").when(col("count") > 1, "repeated_key")
    return (
        df.groupBy(*keys)
        .count()
        .select(*keys, violation.alias("violation"), col("count").alias("row_count"))
        .filter(isnotnull("violation"))
    )


def require_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``df`` if ``keys`` form a valid primary key; otherwise raise ``PrimaryKeyError``."""
    if violations := check_primary_key(df, keys).take(_MAX_ERROR_EXAMPLES):
        examples = [row.asDict() for row in violations]
        raise PrimaryKeyError(
            f"({', '.join(keys)}) is not a primary key, for example: {examples}"
        )
    return df


def check_foreign_key(
    df: DataFrame, key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return ``key`` values missing from ``parent_df``, including null, with their ``row_count``.

    A single aggregation over both sides avoids key skew and needs no sort or broadcast.
    """
    child_keys_df = df.select(key, lit(False).alias("_known"))
    parent_keys_df = parent_df.select(
        col(parent_key).alias(key), lit(True).alias("_known")
    )
    return (
        child_keys_df.union(parent_keys_df.filter(isnotnull(key)))
        .groupBy(key)
        .agg(count("*").alias("row_count"), F.max("_known").alias("_known"))
        .filter("NOT _known")
        .drop("_known")
    )
