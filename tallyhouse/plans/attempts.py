"""Layer refreshes that catch data errors and report the load status and resulting row counts."""

from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tallyhouse.plans.loads import load_bronze_records, load_silver
from tallyhouse.quality.profiling import row_counts
from tallyhouse.sources.records import check_records
from tallyhouse.storage.audit import FAILED, LOADED
from tallyhouse.storage.warehouse import BRONZE, SILVER, Warehouse

# Spark error conditions for an invalid CSV record and an invalid date.
_DATA_ERROR_CONDITIONS = ("USER_RAISED_EXCEPTION", "DATETIME_FIELD_OUT_OF_BOUNDS")


def attempt_bronze_refresh(landed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Try to reload bronze from ``landed``. Return input, invalid and stored counts per table."""
    status = _try_load(lambda: load_bronze_records(landed, warehouse))
    input_counts = (
        check_records(landed)
        .groupBy(col("feed").alias("table_name"))
        .agg(count("*").alias("offered_rows"), count("reason").alias("invalid_rows"))
    )
    return (
        row_counts(warehouse.tables(BRONZE))
        .join(input_counts, "table_name", "left")
        .fillna(0)
        .withColumn("status", lit(status))
        .select("table_name", "offered_rows", "invalid_rows", "status", "row_count")
    )


def attempt_silver_refresh(warehouse: Warehouse) -> DataFrame:
    """Try to rebuild profile A's silver layer from bronze. Return before/after counts per table."""
    counts_before = row_counts(warehouse.tables(SILVER), "rows_before")
    status = _try_load(lambda: load_silver(warehouse))
    counts_after = row_counts(warehouse.tables(SILVER), "rows_after")
    return counts_before.join(counts_after, "table_name").select(
        "table_name", lit(status).alias("status"), "rows_before", "rows_after"
    )


def _try_load(load: Callable[[], object]) -> str:
    # Only data errors are reported as FAILED. Others, such as cluster failures, are re-raised.
    try:
        load()
    except PySparkException as error:
        if not (error.getCondition() or "").startswith(_DATA_ERROR_CONDITIONS):
            raise
        return FAILED
    return LOADED
