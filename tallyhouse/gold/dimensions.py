"""Customer and product dimension rows, before surrogate key assignment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.gold.columns import CUSTOMER_COLUMNS, PRODUCT_COLUMNS
from tallyhouse.operators.cleansing import prefer_source
from tallyhouse.operators.joins import join_enrich
from tallyhouse.operators.selection import drop_null_keys, select_and_rename
from tallyhouse.operators.versions import current_versions
from tallyhouse.profiles import Profile
from tallyhouse.sources import feeds
from tallyhouse.sources.tables import Tables


def build_customer_rows(
    silver: Tables, profile: Profile, gender_fallback: bool | None = None
) -> DataFrame:
    """Enrich CRM customers with ERP birth date and country. Duplicate ERP ids cause join fan-out.

    With ``gender_fallback``, the ERP gender is used when the CRM gender is unknown. The fallback
    is enabled by default for profiles B and C, and disabled for profile A.
    """
    join_key = "cust_key_std" if profile == Profile.MATERIALIZED else "cst_key"
    demographics = silver(feeds.DEMOGRAPHICS).withColumnRenamed("cid", join_key)
    locations = silver(feeds.LOCATIONS).withColumnRenamed("cid", join_key)
    customers = join_enrich(
        silver(feeds.CUSTOMERS), demographics, locations, on=join_key
    )
    if gender_fallback is None:
        gender_fallback = profile != Profile.REPAIRING
    if gender_fallback:
        customers = prefer_source(customers, ["cst_gndr", "gen"], into="cst_gndr")
    return select_and_rename(customers, CUSTOMER_COLUMNS[profile])


def build_product_rows(
    silver: Tables, profile: Profile, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the product versions for a profile's product dimension.

    Profile A uses current versions and profile B all versions, both joined to their category.
    Profile C uses every version with a non-null key, without categories. ``extra_columns`` lists
    additional silver columns to include.
    """
    versions = silver(feeds.PRODUCTS)
    if profile == Profile.REPAIRING:
        products = _with_category(
            current_versions(versions, "prd_end_dt"), silver, "cat_id"
        )
    elif profile == Profile.MATERIALIZED:
        products = _with_category(versions, silver, "category_id")
    else:
        products = drop_null_keys(versions, ["prd_key"])
    return select_and_rename(
        products, PRODUCT_COLUMNS[profile] | {name: name for name in extra_columns}
    )


def _with_category(versions: DataFrame, silver: Tables, join_key: str) -> DataFrame:
    return join_enrich(
        versions,
        silver(feeds.CATEGORIES).withColumnRenamed("id", join_key),
        on=join_key,
    )
