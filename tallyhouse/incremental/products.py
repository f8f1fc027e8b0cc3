"""Incremental upserts into the product history, including backdated versions.

Versions are grouped by their full raw key and ordered by raw values, so each stored row retains
the ``raw_version`` that it was cleaned from.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tallyhouse.incremental.deliveries import pending_deliveries
from tallyhouse.silver.repairing import (
    PRODUCT_COLUMNS,
    clean_product_versions,
    build_product_history,
)
from tallyhouse.sources.feeds import FEEDS, PRODUCTS
from tallyhouse.storage.tables import VersionedTable

_VERSION_COLUMNS = tuple(FEEDS[PRODUCTS].names)


def merge_product_deliveries(
    spark: SparkSession, root: str, initial_df: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Upsert pending deliveries into the product history at ``root`` and return it.

    A missing table is initialized from ``initial_df``. Validity ranges are recomputed and
    rewritten only for the keys in each delivery.
    """
    table = VersionedTable(spark, root, keys=["prd_key"])
    if not table.exists():
        table.replace(_to_stored_rows(initial_df))
    for delivery, progress in pending_deliveries(table, deliveries):
        table.upsert(_merge(table, delivery), **progress)
    return table.read().select(*PRODUCT_COLUMNS)


def _merge(table: VersionedTable, delivery: DataFrame) -> DataFrame:
    existing_df = table.read_keys_of(delivery).select("raw_version.*")
    return _to_stored_rows(existing_df.unionByName(delivery.select(*_VERSION_COLUMNS)))


def _to_stored_rows(raw_df: DataFrame) -> DataFrame:
    history = build_product_history(raw_df).withColumn(
        "raw_version", struct(*_VERSION_COLUMNS)
    )
    return clean_product_versions(history)
