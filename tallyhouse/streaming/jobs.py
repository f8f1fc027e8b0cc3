"""Streaming jobs. Each stores its tables and checkpoints under ``root`` and resumes from them.

They apply profile A's cleaning rules using the same functions as the full loads.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_start
from tallyhouse.gold.columns import MEASURES
from tallyhouse.gold.facts import build_fact, join_matches, to_order_lines
from tallyhouse.gold.star import DerivedStar, Star
from tallyhouse.incremental.customers import RECORD_COLUMNS, count_and_keep_newest
from tallyhouse.incremental.totals import add_stored_totals, additive_totals, mean_price
from tallyhouse.operators.selection import drop_null_keys
from tallyhouse.profiles import Profile
from tallyhouse.session import run_concurrently
from tallyhouse.silver import repairing
from tallyhouse.sources.feeds import SALES
from tallyhouse.sources.formats import typed_format
from tallyhouse.sources.records import accepted, read_records, rejected
from tallyhouse.storage.tables import VersionedTable
from tallyhouse.streaming.sinks import RunningStream, merge_into_tables


def ingest_records(
    raw_df: DataFrame, root: str, feed: str = SALES, interval: str | None = None
) -> RunningStream:
    """Append a feed's valid landed records to a bronze table and quarantine the invalid ones."""
    bronze = VersionedTable(raw_df.sparkSession, f"{root}/bronze")
    quarantine = VersionedTable(raw_df.sparkSession, f"{root}/quarantine")
    merge_fns = {
        bronze: lambda _, batch_df: accepted(
            batch_df, "record_id", "file_name", "received_at"
        ),
        quarantine: lambda _, batch_df: rejected(batch_df),
    }
    return merge_into_tables(
        read_records(raw_df, feed, typed_format(feed)), root, merge_fns, interval
    )


def upsert_customers(
    records: DataFrame, root: str, interval: str | None = None
) -> RunningStream:
    """Upsert the latest cleaned record and a running record count for each customer."""
    table = VersionedTable(records.sparkSession, f"{root}/customers", keys=["cst_id"])
    stream = merge_into_tables(records, root, {table: count_and_keep_newest}, interval)
    return stream.showing(*RECORD_COLUMNS, "records_seen")


def append_fact_sales(
    sales: DataFrame, star: Star, root: str, interval: str | None = None
) -> RunningStream:
    """Append raw order lines to the fact table, using dimension keys snapshotted on the first run."""
    customers, products = _snapshot_lookups(
        sales.sparkSession, root, lambda: star.dim_customers, lambda: star.dim_products
    )

    def build_fact_batch(_: VersionedTable, batch_df: DataFrame) -> DataFrame:
        return build_fact(
            repairing.sales(batch_df), customers, products, Profile.REPAIRING
        )

    table = VersionedTable(sales.sparkSession, f"{root}/fact_sales")
    return merge_into_tables(sales, root, {table: build_fact_batch}, interval)


def aggregate_by_month_and_country(
    sales: DataFrame, star: DerivedStar, root: str, interval: str | None = None
) -> RunningStream:
    """Incrementally aggregate raw order lines by month and country, excluding unknown customers."""
    customers, products = _snapshot_lookups(
        sales.sparkSession,
        root,
        partial(star.customer_matches, ["customer_id", "country"]),
        star.product_matches,
    )

    def merge_totals(table: VersionedTable, batch_df: DataFrame) -> DataFrame:
        order_lines = to_order_lines(
            repairing.clean_sales_strict(batch_df), Profile.REPAIRING
        )
        batch_totals = (
            join_matches(order_lines, customers, products, Profile.REPAIRING)
            .transform(drop_null_keys, ["customer_id"])
            .groupBy(month_start("order_date").alias("month"), "country")
            .agg(*additive_totals(*MEASURES, copies="copies"))
        )
        return add_stored_totals(table, batch_totals)

    table = VersionedTable(
        sales.sparkSession, f"{root}/totals", keys=["month", "country"]
    )
    stream = merge_into_tables(sales, root, {table: merge_totals}, interval)
    return stream.showing(*table.keys, "total_sales", "total_quantity", mean_price())


def _snapshot_lookups(
    spark: SparkSession,
    root: str,
    build_customers: Callable[[], DataFrame],
    build_products: Callable[[], DataFrame],
) -> list[DataFrame]:
    """Snapshot both lookup tables on the first run so every batch and restart sees the same rows."""

    def get_or_create(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        table = VersionedTable(spark, f"{root}/{name}")
        if not table.exists():
            table.replace(build())
        return table.read()

    return run_concurrently(
        spark,
        [
            partial(get_or_create, "customers", build_customers),
            partial(get_or_create, "products", build_products),
        ],
    )
