"""Customer master records: one per person, consolidated from the full CRM and ERP history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, unix_date, when

from tallyhouse.analytics.identity import resolve_identity_groups
from tallyhouse.functions.text import UNKNOWN
from tallyhouse.operators.cleansing import fill_defaults
from tallyhouse.operators.joins import join_enrich, join_star
from tallyhouse.silver.repairing import clean_customer_records
from tallyhouse.storage.scratch import checkpoint_table


def build_master_records(
    raw_customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build one record per identity group, taking each attribute's latest known value separately.

    Undated records rank as the latest, and ties resolve to the smallest value. Cleaned ERP rows
    inherit the date of the matching CRM record, so each ERP id is pre-aggregated to its smallest
    known values, which avoids join fan-out. ERP gender is used only when the CRM has none.
    """
    erp_lookups = (
        demographics.groupBy(col("cid").alias("cst_key")).agg(
            F.min("bdate").alias("bdate"), F.min(_null_if_unknown("gen")).alias("gen")
        ),
        locations.groupBy(col("cid").alias("cst_key")).agg(
            F.min(_null_if_unknown("cntry")).alias("cntry")
        ),
    )
    candidates = join_enrich(
        clean_customer_records(raw_customers), *erp_lookups, on="cst_key"
    )
    return (
        join_star(
            candidates,
            {"cst_id": checkpoint_table(resolve_identity_groups(raw_customers))},
        )
        .groupBy("master_id", "group_size")
        .agg(
            _newest(nullif("cst_firstname", lit(""))).alias("first_name"),
            _newest(nullif("cst_lastname", lit(""))).alias("last_name"),
            _newest(_null_if_unknown("cst_marital_status")).alias("marital_status"),
            coalesce(_newest(_null_if_unknown("cst_gndr")), _newest(col("gen"))).alias(
                "gender"
            ),
            _newest(col("bdate")).alias("birth_date"),
            _newest(col("cntry")).alias("country"),
        )
        .transform(fill_defaults, {"marital_status": UNKNOWN, "gender": UNKNOWN})
    )


def _null_if_unknown(column: str) -> Column:
    return when(~col(column).isin("", UNKNOWN), col(column))


def _newest(value: Column) -> Column:
    sort_key = struct(-unix_date("cst_create_date"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]
