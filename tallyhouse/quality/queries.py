"""Entry points that run each data quality job on a directory of raw tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.gold.star import DerivedStar
from tallyhouse.operators.selection import union_all
from tallyhouse.profiles import Profile
from tallyhouse.quality import integration, sales, scorecard, spellings
from tallyhouse.quality.profiling import profile_columns
from tallyhouse.silver.layer import build_silver_tables
from tallyhouse.sources import feeds
from tallyhouse.sources.tables import raw_tables, read_table
from tallyhouse.storage.scratch import create_scratch_folder


def master_key_violations(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Return null and duplicate keys in the five master feeds, or raise on any if ``enforce``."""
    return integration.master_key_violations(raw_tables(spark, data_dir), enforce)


def quality_scorecard(
    spark: SparkSession, data_dir: str, enforce: Collection[str] = ()
) -> DataFrame:
    """Count the rows that violate each quality rule in bronze and in profile A's silver layer.

    Raises ``QualityError`` if silver violates any rule named in ``enforce``.
    """
    bronze = raw_tables(spark, data_dir)
    layers = {
        "bronze": bronze,
        "silver": build_silver_tables(bronze, Profile.REPAIRING),
    }
    if enforce:
        scorecard.enforce_rules(layers["silver"], enforce)
    return union_all(
        scorecard.build_scorecard(tables).select(lit(layer).alias("layer"), "*")
        for layer, tables in layers.items()
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned keys for each foreign key relationship in profile A."""
    return integration.orphan_keys(
        build_silver_tables(raw_tables(spark, data_dir), Profile.REPAIRING)
    )


def product_number_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unmatched product number in the sales feed with its suggested correction."""
    silver = build_silver_tables(raw_tables(spark, data_dir), Profile.REPAIRING)
    return integration.suggest_product_numbers(silver)


def customer_gender_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve profile A's customer genders, falling back to the ERP and flagging conflicts."""
    silver = build_silver_tables(raw_tables(spark, data_dir), Profile.REPAIRING)
    return integration.resolve_genders(
        silver(feeds.CUSTOMERS), silver(feeds.DEMOGRAPHICS)
    )


def sales_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new values for lines whose amount, quantity or price profile A repairs."""
    return sales.find_repaired_sales(read_table(spark, data_dir, feeds.SALES))


def code_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw code or country value with its standardized profile A label."""
    return spellings.code_spellings(raw_tables(spark, data_dir))


def profile_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each profile drops or duplicates order lines between the raw and fact tables."""
    return sales.reconcile_profiles(spark, raw_tables(spark, data_dir))


def customer_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared schema and column statistics of profile C's customer dimension."""
    return profile_columns(
        DerivedStar.from_raw(spark, data_dir, Profile.LIGHT).dim_customers
    )
