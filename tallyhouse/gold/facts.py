"""The sales fact table: cleaned order lines with customer and product surrogate keys.

Each line produces one row per combination of matching dimension rows. Profile B drops lines with
an unmatched customer or product; the other profiles keep them with a null key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from tallyhouse.functions.dates import date_key
from tallyhouse.gold.columns import (
    CUSTOMER_JOIN_KEY,
    DATE_ROLES,
    FULL_FACT_COLUMNS,
    LINE_COLUMNS,
    MEASURES,
    PRODUCT_JOIN_KEY,
    SOLD_ITEM,
    SOLD_TO,
)
from tallyhouse.operators.cleansing import fill_defaults
from tallyhouse.operators.joins import JoinType, join_sparse, join_star, join_totals
from tallyhouse.operators.keys import add_surrogate_key
from tallyhouse.operators.selection import select_and_rename
from tallyhouse.profiles import Profile


def to_order_lines(sales: DataFrame, profile: Profile) -> DataFrame:
    """Map silver sales to star schema column names, keeping customer and product natural keys."""
    return select_and_rename(
        sales, {**LINE_COLUMNS[profile], SOLD_TO: SOLD_TO, SOLD_ITEM: SOLD_ITEM}
    )


def build_fact(
    sales: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    profile: Profile,
) -> DataFrame:
    """Build the fact table by joining silver ``sales`` to the customer and product dimensions."""
    keyed_lines = attach_dimension_keys(
        to_order_lines(sales, profile), dim_customers, dim_products, profile
    )
    return (
        _with_sales_key(keyed_lines)
        if profile == Profile.MATERIALIZED
        else keyed_lines.selectExpr(*FULL_FACT_COLUMNS)
    )


def attach_dimension_keys(
    lines: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    profile: Profile,
) -> DataFrame:
    """Add each matching ``product_key`` and ``customer_key`` to ``to_order_lines`` output."""
    product_keys = {SOLD_ITEM: PRODUCT_JOIN_KEY[profile], "product_key": "product_key"}
    customer_keys = {SOLD_TO: CUSTOMER_JOIN_KEY, "customer_key": "customer_key"}
    lookups = {
        SOLD_ITEM: select_and_rename(dim_products, product_keys),
        SOLD_TO: select_and_rename(dim_customers, customer_keys),
    }
    return join_star(lines, lookups, _join_type(profile))


def count_matches(
    dimension: DataFrame, join_key: str, columns: Sequence[str], profile: Profile
) -> DataFrame:
    """Build a lookup of dimension row counts, grouped by ``join_key`` and ``columns``.

    For a left join with no requested columns, keys with a single match do not affect the result
    and are omitted, which usually makes the lookup very small.
    """
    match_counts = dimension.groupBy(col(join_key).alias("_match"), *columns).count()
    if not columns and _join_type(profile) == "left":
        return match_counts.filter(col("count") > 1)
    return match_counts


def join_matches(
    lines: DataFrame,
    customer_lookup: DataFrame,
    product_lookup: DataFrame,
    profile: Profile,
) -> DataFrame:
    """Join order lines to two ``count_matches`` lookups instead of expanding them into fact rows.

    A line matching several dimension rows with the same attributes stays one row, weighted by
    ``copies``. This avoids join fan-out on hot customer keys in reports. Lines that the profile
    drops have null ``copies``.
    """
    lookups = {
        SOLD_ITEM: product_lookup.withColumnsRenamed(
            {"_match": SOLD_ITEM, "count": "_products"}
        ),
        SOLD_TO: customer_lookup.withColumnsRenamed(
            {"_match": SOLD_TO, "count": "_customers"}
        ),
    }
    sparse_keys = [
        key
        for key, lookup in lookups.items()
        if _is_sparse_lookup(lookup, key, profile)
    ]
    joined_df = join_sparse(lines, lookups, sparse_keys)
    if _join_type(profile) == "left":
        joined_df = fill_defaults(joined_df, {"_customers": 1, "_products": 1})
    return joined_df.selectExpr(
        f"* EXCEPT ({SOLD_TO}, {SOLD_ITEM}, _customers, _products)",
        "_customers * _products AS copies",
    )


def aggregate_and_join_matches(
    lines: DataFrame,
    group_key: str,
    group_lookup: DataFrame,
    other_lookup: DataFrame,
    profile: Profile,
) -> DataFrame:
    """Like ``join_matches``, but pre-aggregate lines by ``group_key`` before joining its lookup.

    ``group_lookup`` is that dimension's ``count_matches`` result; ``other_lookup`` is the other's.
    """
    (other_key,), how = {SOLD_TO, SOLD_ITEM} - {group_key}, _join_type(profile)

    def prepare_lookup(match_counts: DataFrame, join_key: str) -> DataFrame:
        return match_counts.withColumnsRenamed({"_match": join_key, "count": "copies"})

    weighted_lines = fill_defaults(
        join_star(lines, {other_key: prepare_lookup(other_lookup, other_key)}, how),
        {"copies": 1},
    )
    totals = join_totals(
        sum_measures(weighted_lines, group_key),
        prepare_lookup(group_lookup, group_key),
        group_key,
        how,
    )
    return fill_defaults(totals, {"copies": 1}).drop(group_key)


def sum_measures(lines: DataFrame, group_key: str) -> DataFrame:
    """Sum each measure and count ``priced_rows`` per ``group_key``, weighted by ``copies``."""
    sums = (F.sum(col(name) * col("copies")).alias(name) for name in MEASURES)
    priced_rows = F.sum(when(isnotnull("price"), col("copies"))).alias("priced_rows")
    return lines.groupBy(group_key).agg(*sums, priced_rows)


def _is_sparse_lookup(lookup: DataFrame, join_key: str, profile: Profile) -> bool:
    """Return whether a lookup holds only duplicate keys, or full product keys that rarely match."""
    duplicates_only = len(lookup.columns) == 2 and _join_type(profile) == "left"
    return duplicates_only or (profile, join_key) == (Profile.LIGHT, SOLD_ITEM)


def _join_type(profile: Profile) -> JoinType:
    return "inner" if profile == Profile.MATERIALIZED else "left"


def _with_sales_key(keyed_lines: DataFrame) -> DataFrame:
    # The date dimension covers every date in these lines, so compute its keys without a join.
    with_date_keys = keyed_lines.withColumns(
        {key: date_key(date_col) for key, date_col in DATE_ROLES.items()}
    )
    sort_columns = ["order_number", SOLD_ITEM, SOLD_TO]
    fact_df = with_date_keys.select(
        *sort_columns, *DATE_ROLES, "customer_key", "product_key", *MEASURES
    )
    return add_surrogate_key(fact_df, sort_columns, "sales_key").drop(
        SOLD_ITEM, SOLD_TO
    )
