"""Incrementally maintained sales totals that support late-arriving order lines.

Only sums and counts are stored, because they can be updated without rereading earlier lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit, try_divide

from tallyhouse.functions.dates import month_start
from tallyhouse.incremental.deliveries import pending_deliveries
from tallyhouse.silver import repairing
from tallyhouse.storage.tables import VersionedTable

_ADDITIVE_COLUMNS = (
    "line_count",
    "total_sales",
    "total_quantity",
    "price_sum",
    "priced_lines",
)


def refresh_monthly_totals(
    spark: SparkSession, root: str, initial_df: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Apply pending deliveries to the monthly totals at ``root`` and return the totals.

    ``initial_df`` and ``deliveries`` hold raw order lines, which are cleaned as in profile A.
    """
    table = VersionedTable(spark, root, keys=["month"])
    if not table.exists():
        table.replace(
            _aggregate_by_month(
                initial_df.withColumn("delivery_date", lit(None).cast("date"))
            )
        )
    for delivery, progress in pending_deliveries(table, deliveries):
        table.upsert(_merge(table, delivery), **progress)
    return table.read().select(
        "month",
        "line_count",
        "total_sales",
        "total_quantity",
        mean_price(),
        "last_delivery",
    )


def additive_totals(
    amount_col: str, quantity_col: str, price_col: str, copies: str = "1L"
) -> list[Column]:
    """Return the aggregate expressions for a totals table, weighting each row by ``copies``."""
    line_exprs = (
        "1",
        amount_col,
        quantity_col,
        price_col,
        f"int({price_col} IS NOT NULL)",
    )
    return [
        F.expr(f"sum({expr} * {copies}) AS {name}")
        for expr, name in zip(line_exprs, _ADDITIVE_COLUMNS)
    ]


def add_stored_totals(
    table: VersionedTable, totals: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Add the stored totals to ``totals``, returning only the groups present in ``totals``."""
    partial_totals = totals.withColumn("_touched", lit(True))
    if table.exists():
        partial_totals = partial_totals.unionByName(
            table.read(), allowMissingColumns=True
        )
    sums = (F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS)
    return (
        partial_totals.groupBy(*table.keys)
        .agg(*sums, *extra_aggregates, bool_or("_touched").alias("_touched"))
        .filter("_touched")
        .drop("_touched")
    )


def mean_price() -> Column:
    """Compute ``avg_price`` from a group's stored sum and count."""
    return try_divide("price_sum", "priced_lines").alias("avg_price")


def _aggregate_by_month(raw_df: DataFrame) -> DataFrame:
    return (
        repairing.clean_sales_strict(raw_df)
        .groupBy(month_start("sls_order_dt").alias("month"))
        .agg(
            *additive_totals("sls_sales", "sls_quantity", "sls_price"),
            F.max("delivery_date").alias("last_delivery"),
        )
    )


def _merge(table: VersionedTable, delivery: DataFrame) -> DataFrame:
    return add_stored_totals(
        table,
        _aggregate_by_month(delivery),
        F.max("last_delivery").alias("last_delivery"),
    )
