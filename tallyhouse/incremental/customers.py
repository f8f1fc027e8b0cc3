"""Incremental upserts into a cleaned customer table with stable surrogate keys.

Deduplication compares raw values, so each stored row retains the ``raw_record`` that it was
cleaned from.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, struct

from tallyhouse.incremental.deliveries import pending_deliveries
from tallyhouse.operators.keys import add_surrogate_key
from tallyhouse.silver.repairing import (
    clean_customer_records,
    get_latest_customer_records,
)
from tallyhouse.sources.feeds import CUSTOMERS, FEEDS
from tallyhouse.storage.scratch import checkpoint_table, scratch_scope
from tallyhouse.storage.tables import VersionedTable

RECORD_COLUMNS = tuple(FEEDS[CUSTOMERS].names)


def merge_customer_deliveries(
    spark: SparkSession, root: str, initial_df: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Upsert pending deliveries into the table at ``root`` and return it.

    A missing table is initialized from ``initial_df``. The latest record per id is kept regardless
    of arrival order. New ids get the next consecutive surrogate keys.
    """
    table = VersionedTable(spark, root, keys=["cst_id"])
    if not table.exists():
        with scratch_scope():
            keyed_df = add_surrogate_key(
                get_latest_customer_records(initial_df), ["cst_id"], "customer_key"
            )
            table.replace(_to_stored_rows(keyed_df), last_key=keyed_df.count())
    for delivery, progress in pending_deliveries(table, deliveries):
        with scratch_scope():
            updates_df, last_key = _merge(table, delivery)
            table.upsert(updates_df, last_key=last_key, **progress)
    return table.read().select("customer_key", *RECORD_COLUMNS)


def count_and_keep_newest(table: VersionedTable, records: DataFrame) -> DataFrame:
    """Merge without surrogate keys, returning each id's latest record and ``records_seen``."""
    counted_df = records.withColumn("records_seen", lit(1))
    return _to_stored_rows(
        _select_latest_records(table, counted_df, records_seen=F.sum("records_seen"))
    )


def _select_latest_records(
    table: VersionedTable, records: DataFrame, **aggregates: Column
) -> DataFrame:
    """Return the latest raw record for each id in ``records``, across incoming and stored records.

    ``aggregates`` are computed over each id's candidates and named after the columns they update.
    """
    candidates = records.select(*RECORD_COLUMNS, *aggregates)
    if table.exists():
        candidates = candidates.unionByName(
            table.read_keys_of(records).select("raw_record.*", *aggregates)
        )
    return get_latest_customer_records(candidates, **aggregates)


def _to_stored_rows(latest_df: DataFrame) -> DataFrame:
    """Clean the records, preserving their original values in ``raw_record``."""
    return clean_customer_records(
        latest_df.withColumn("raw_record", struct(*RECORD_COLUMNS))
    )


def _merge(table: VersionedTable, delivery: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows to upsert for a delivery and the highest surrogate key assigned so far."""
    unkeyed_df = delivery.withColumn("customer_key", lit(None))
    latest_df = checkpoint_table(
        _select_latest_records(table, unkeyed_df, customer_key=F.max("customer_key"))
    )
    is_new = isnull("customer_key")
    last_key = table.progress()["last_key"]
    new_customers = latest_df.filter(is_new).drop("customer_key")
    keyed_df = add_surrogate_key(
        new_customers, ["cst_id"], "customer_key", first=last_key + 1
    )
    return (
        _to_stored_rows(keyed_df.unionByName(latest_df.filter(~is_new))),
        last_key + keyed_df.count(),
    )
