"""Primary key, referential integrity and consistency checks across the CRM and ERP."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, nullif, struct, when

from tallyhouse.functions.text import UNKNOWN, normalize_code
from tallyhouse.operators.cleansing import prefer_source, split_key_fixed
from tallyhouse.operators.joins import join_enrich
from tallyhouse.operators.selection import select_and_rename, union_all
from tallyhouse.operators.sizing import small_tasks
from tallyhouse.quality.keys import (
    check_foreign_key,
    check_primary_key,
    require_primary_key,
)
from tallyhouse.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tallyhouse.sources.tables import Tables
from tallyhouse.storage.scratch import checkpoint_table

# Expected primary key column of each raw master data feed.
MASTER_KEYS = {
    CUSTOMERS: "cst_id",
    PRODUCTS: "prd_id",
    DEMOGRAPHICS: "cid",
    LOCATIONS: "cid",
    CATEGORIES: "id",
}

# Foreign keys between profile A's silver tables: (table, column, parent table, parent column).
# Every silver customer ID and product number appears in its dimension, since each product key
# has a current version. The sales foreign keys can therefore be checked without the dimensions.
FOREIGN_KEYS = {
    "sales_customer": (SALES, "sls_cust_id", CUSTOMERS, "cst_id"),
    "sales_product": (SALES, "sls_prd_key", PRODUCTS, "sls_prd_key"),
    "product_category": (PRODUCTS, "cat_id", CATEGORIES, "id"),
    "customer_demographics": (CUSTOMERS, "cst_key", DEMOGRAPHICS, "cid"),
    "customer_location": (CUSTOMERS, "cst_key", LOCATIONS, "cid"),
}


def master_key_violations(bronze: Tables, enforce: bool = False) -> DataFrame:
    """Return null and duplicate keys in the master feeds, which can cause fan-out in sales joins.

    If ``enforce`` is true, any violation raises ``PrimaryKeyError`` instead.
    """
    if enforce:
        for feed, key in MASTER_KEYS.items():
            require_primary_key(bronze(feed), [key])
    return union_all(
        _label_findings(check_primary_key(bronze(feed), [key]), key, "table_name", feed)
        for feed, key in MASTER_KEYS.items()
    )


def orphan_keys(silver: Tables) -> DataFrame:
    """Return the orphaned foreign keys in profile A's silver layer, with affected row counts."""
    orphans_df = union_all(
        _label_findings(
            check_foreign_key(silver(table), key, silver(parent), parent_key),
            key,
            "link",
            fk_name,
        )
        for fk_name, (table, key, parent, parent_key) in FOREIGN_KEYS.items()
    )
    with small_tasks(orphans_df):
        return checkpoint_table(orphans_df)


def suggest_product_numbers(silver: Tables) -> DataFrame:
    """Suggest a correction, where possible, for each unmatched product number in profile A's sales.

    Candidates are ranked by their ``fix`` label: first the trimmed, uppercased value, then that
    value treated as a full product key and stripped of its category prefix.
    """
    product_keys_df = (
        silver(PRODUCTS).selectExpr("sls_prd_key AS suggestion").distinct()
    )
    normalized_df = check_foreign_key(
        silver(SALES), "sls_prd_key", product_keys_df, "suggestion"
    ).withColumn("tidy_spelling", normalize_code("sls_prd_key"))
    candidates_df = split_key_fixed(
        normalized_df, "tidy_spelling", "category", "without_category"
    ).unpivot(
        ["sls_prd_key", "row_count"],
        ["tidy_spelling", "without_category"],
        "fix",
        "guess",
    )
    lookup_df = product_keys_df.filter("suggestion <> ''").withColumn(
        "guess", col("suggestion")
    )
    first_match = F.min(when(isnotnull("suggestion"), struct("fix", "suggestion")))
    return (
        join_enrich(candidates_df, lookup_df, on="guess")
        .groupBy("sls_prd_key", "row_count")
        .agg(first_match.alias("hit"))
        .select("sls_prd_key", "row_count", "hit.suggestion", "hit.fix")
    )


def resolve_genders(customers_df: DataFrame, demographics_df: DataFrame) -> DataFrame:
    """Return each cleaned customer's CRM, ERP and resolved gender, with a conflict flag."""
    crm_df = select_and_rename(
        customers_df,
        {"cid": "cst_key", "customer_id": "cst_id", "crm_gender": "cst_gndr"},
    )
    erp_df = select_and_rename(demographics_df, {"cid": "cid", "erp_gender": "gen"})
    known_genders = [
        nullif(column, lit(UNKNOWN)) for column in ("crm_gender", "erp_gender")
    ]
    return (
        join_enrich(crm_df, erp_df, on="cid")
        .drop("cid")
        .transform(prefer_source, ["crm_gender", "erp_gender"], into="gender")
        .withColumn(
            "in_conflict", coalesce(known_genders[0] != known_genders[1], lit(False))
        )
    )


def _label_findings(
    violations_df: DataFrame, key: str, label_column: str, label: str
) -> DataFrame:
    return violations_df.select(
        lit(label).alias(label_column),
        col(key).cast("string").alias("key_value"),
        *(column for column in violations_df.columns if column != key),
    )
