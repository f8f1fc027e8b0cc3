"""Readers for raw Parquet tables at ``<data_dir>/<name>.parquet`` (a file or a directory)."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.feeds import DELIVERIES, SCHEMAS

# Spark ignores files older than this. The default of one week would skip backfilled files.
_MAX_FILE_AGE = "3650000d"

Tables = Callable[[str], DataFrame]
"""A lookup of a layer's tables by name. Tables are opened lazily."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def raw_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return a lazy lookup of the raw tables in ``data_dir``, for use as a bronze layer."""
    return cache(partial(read_table, spark, data_dir))


def with_deliveries(raw: Tables) -> Tables:
    """Return a lookup that unions each feed with its incremental deliveries, if any."""

    def read_feed(feed: str) -> DataFrame:
        if feed not in DELIVERIES:
            return raw(feed)
        return raw(feed).unionByName(raw(DELIVERIES[feed]).drop("delivery_date"))

    return read_feed


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 2**40
) -> DataFrame:
    """Read a raw table as a file stream, processing any backlog in size-limited micro-batches."""
    # A file stream requires a directory unless the path is a glob, so use a single-item brace glob.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(SCHEMAS[name]).parquet(path_glob)
