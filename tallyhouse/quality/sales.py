"""Audits of order lines that are rejected, repaired or duplicated by cleaning and modelling."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    zeroifnull,
)

from tallyhouse.gold.star import DerivedStar
from tallyhouse.operators.selection import union_all
from tallyhouse.profiles import Profile
from tallyhouse.session import run_concurrently
from tallyhouse.silver import repairing
from tallyhouse.silver.layer import build_silver_tables
from tallyhouse.sources import feeds
from tallyhouse.sources.tables import Tables

_TOTAL_TYPE = "decimal(38,2)"


def find_rejected_sales(raw_df: DataFrame) -> DataFrame:
    """Return the raw order lines that profile A rejects, unmodified and tagged with ``reason``."""
    return raw_df.withColumn("reason", repairing.rejection_reason()).filter(
        isnotnull("reason")
    )


def find_repaired_sales(raw_df: DataFrame) -> DataFrame:
    """Return the order lines whose measures profile A repairs, with raw and repaired values."""
    measures = ("sales", "quantity", "price")
    cleaned_df = repairing.sales(
        raw_df.withColumns({f"raw_{m}": col(f"sls_{m}") for m in measures})
    )
    return cleaned_df.filter(
        " OR ".join(f"raw_{m} IS DISTINCT FROM sls_{m}" for m in measures)
    ).select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "sls_order_dt",
        *(f"{prefix}_{measure}" for measure in measures for prefix in ("raw", "sls")),
    )


def reconcile_profiles(spark: SparkSession, bronze: Tables) -> DataFrame:
    """Reconcile order line counts and sales totals from raw to fact, with one row per profile.

    ``lost_lines`` counts cleaned lines with no fact row; ``extra_rows`` counts fact rows added by
    join fan-out. Both come from join match counts, so the fact table is never built.
    """
    raw_count, raw_total = (
        bronze(feeds.SALES).agg(count("*"), _sum_amount("sls_sales")).first()
    )

    def reconcile(profile: Profile) -> DataFrame:
        lines_df = DerivedStar(
            spark, build_silver_tables(bronze, profile), profile
        ).matched_lines()
        return lines_df.agg(
            lit(profile.value).alias("profile"),
            lit(raw_count).cast("long").alias("raw_lines"),
            count("*").alias("silver_lines"),
            count_if(isnull("copies")).alias("lost_lines"),
            zeroifnull(F.sum(col("copies") - 1)).alias("extra_rows"),
            zeroifnull(F.sum("copies")).alias("fact_rows"),
            lit(raw_total).cast(_TOTAL_TYPE).alias("raw_total"),
            _sum_amount("sales_amount").alias("silver_total"),
            _sum_amount(col("sales_amount") * col("copies")).alias("fact_total"),
        )

    return union_all(
        run_concurrently(spark, [partial(reconcile, profile) for profile in Profile])
    )


def _sum_amount(amount: Column | str) -> Column:
    return zeroifnull(F.sum(amount)).cast(_TOTAL_TYPE)
