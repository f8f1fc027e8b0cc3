"""Data quality rules that show which violations cleaning removes and which reach the gold layer."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lit, when, zeroifnull

from tallyhouse.operators.conversion import parse_int_dates
from tallyhouse.operators.selection import union_all
from tallyhouse.silver.repairing import BIRTH_DATE_CUTOFF
from tallyhouse.sources import feeds
from tallyhouse.sources.tables import Tables

BAD_KEY = "bad_key"
"""Primary key rule for every master table: the first column must be non-null and unique."""

VIOLATION_CONDITIONS = {
    feeds.CUSTOMERS: {
        "padded_name": "cst_firstname <> trim(cst_firstname) OR cst_lastname <> trim(cst_lastname)",
    },
    feeds.PRODUCTS: {
        "bad_cost": "prd_cost IS NULL OR prd_cost < 0",
        "end_before_start": "prd_end_dt < prd_start_dt",
    },
    feeds.DEMOGRAPHICS: {"future_birth": f"bdate > DATE '{BIRTH_DATE_CUTOFF}'"},
    feeds.SALES: {
        "missing_date": "isnull(sls_order_dt) OR isnull(sls_ship_dt) OR isnull(sls_due_dt)",
        "date_order": "least(sls_ship_dt, sls_due_dt) < sls_order_dt",
        "bad_measure": "(sls_sales > 0 AND sls_quantity > 0 AND sls_price > 0) IS NOT TRUE",
        "amount_mismatch": "sls_sales <> bigint(sls_quantity) * sls_price",
    },
}
"""Row-level rules by table, each a SQL predicate that is true for invalid rows."""


class QualityError(ValueError):
    """Raised when a table violates an enforced data quality rule."""


def build_scorecard(tables: Tables) -> DataFrame:
    """Return ``checked_rows`` and ``failed_rows`` for each ``table_name`` and ``rule``."""
    return union_all(_count_violations(feed, tables(feed)) for feed in feeds.FEEDS)


def enforce_rules(tables: Tables, rules: Collection[str]) -> None:
    """Raise ``QualityError`` if any table violates one of the named rules."""
    if unknown_rules := set(rules).difference(
        [BAD_KEY], *VIOLATION_CONDITIONS.values()
    ):
        raise ValueError(f"There are no rules named {sorted(unknown_rules)}")
    violations_df = build_scorecard(tables).filter(
        col("rule").isin(*rules) & (col("failed_rows") > 0)
    )
    if violations := sorted(violations_df.collect()):
        messages = (
            f"{count} rows of {table} break {rule}"
            for table, rule, _, count in violations
        )
        raise QualityError("; ".join(messages))


def _count_violations(feed: str, df: DataFrame) -> DataFrame:
    int_date_columns = [
        name
        for name, dtype in df.dtypes
        if name in feeds.SALES_DATES and dtype != "date"
    ]
    df = parse_int_dates(df, int_date_columns, on_invalid="null")
    rules = list(VIOLATION_CONDITIONS.get(feed, ()))
    count_exprs = [
        count_if(expr(VIOLATION_CONDITIONS[feed][rule])).alias(rule) for rule in rules
    ]
    keys = [] if feed == feeds.SALES else df.columns[:1]
    counts_df = df.groupBy(*keys).agg(F.count("*").alias("checked_rows"), *count_exprs)
    for key in keys:
        is_invalid_key = isnull(key) | (col("checked_rows") > 1)
        counts_df = counts_df.withColumn(
            BAD_KEY, when(is_invalid_key, col("checked_rows"))
        )
        rules.append(BAD_KEY)
    return (
        counts_df.agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in ("checked_rows", *rules))
        )
        .unpivot("checked_rows", rules, "rule", "failed_rows")
        .select(lit(feed).alias("table_name"), "rule", "checked_rows", "failed_rows")
    )
