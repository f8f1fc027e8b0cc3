"""Full refreshes of the bronze, silver and gold layers. Each layer is replaced atomically."""

from collections.abc import Callable, Collection, Mapping
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from tallyhouse.functions.dates import month_start
from tallyhouse.gold.columns import CUSTOMER_JOIN_KEY, PRODUCT_JOIN_KEY, SOLD_TO
from tallyhouse.gold.star import DerivedStar, Star, StoredStar
from tallyhouse.gold.views import star_views
from tallyhouse.operators.joins import join_totals
from tallyhouse.operators.sizing import small_tasks
from tallyhouse.profiles import Profile
from tallyhouse.reports.views import REPORT_VIEWS, TOP_CUSTOMERS, report_views
from tallyhouse.silver.layer import build_silver_tables
from tallyhouse.sources.extracts import extract_path, read_csv_text, read_csv_typed
from tallyhouse.sources.feeds import FEEDS
from tallyhouse.sources.formats import typed_format
from tallyhouse.sources.records import accepted, read_records
from tallyhouse.sources.tables import Tables
from tallyhouse.storage.audit import LoadReport
from tallyhouse.storage.layout import cluster
from tallyhouse.storage.loading import LayerLoad
from tallyhouse.storage.scratch import checkpoint_table, scratch_scope
from tallyhouse.storage.warehouse import (
    BRONZE,
    GOLD,
    SILVER,
    Warehouse,
    find_view_dependencies,
)

# Lookup columns used to cluster the materialized fact table.
FACT_LOOKUP_KEYS = {
    Profile.REPAIRING: ("customer_key", "product_key", "order_date"),
    Profile.MATERIALIZED: ("customer_key", "product_key", "order_date_key"),
    Profile.LIGHT: ("customer_key", "product_key", "order_date"),
}


def build_warehouse(
    source_dir: str,
    warehouse: Warehouse,
    profile: Profile = Profile.REPAIRING,
    materialize: bool = False,
    files: Mapping[str, str] | None = None,
) -> list[LoadReport]:
    """Build a star schema from the six CSV extracts by loading bronze, silver and gold in order.

    If a layer fails, it keeps its previous contents and the build stops. A failed or interrupted
    build is safe to rerun: it replaces everything and ignores output from earlier attempts.
    """
    return [
        load_bronze(source_dir, warehouse, profile, files),
        load_silver(warehouse, profile),
        load_gold(warehouse, materialize),
    ]


def load_bronze(
    source_dir: str,
    warehouse: Warehouse,
    profile: Profile = Profile.REPAIRING,
    files: Mapping[str, str] | None = None,
) -> LoadReport:
    """Refresh the six raw tables from the extracts in ``source_dir``, leaving values unchanged.

    Each feed is read from ``<feed>.csv`` unless ``files`` maps it to another relative path or glob.
    """
    paths = {feed: extract_path(source_dir, feed) for feed in FEEDS}
    for feed, file in (files or {}).items():
        if feed not in FEEDS:
            raise ValueError(f"Unknown feed {feed}; the feeds are {', '.join(FEEDS)}")
        paths[feed] = f"{source_dir}/{file}"
    read_csv = read_csv_text if profile == Profile.MATERIALIZED else read_csv_typed
    return store_feeds(
        warehouse, BRONZE, lambda feed: read_csv(warehouse.spark, paths[feed], feed)
    )


def load_bronze_records(
    landed_df: DataFrame, warehouse: Warehouse, strict: bool = True
) -> LoadReport:
    """Refresh the six typed raw tables from landed records, using the same rules as file loads.

    If ``strict`` is true, any invalid record fails the load. Otherwise invalid records are skipped.
    """
    return store_feeds(
        warehouse,
        BRONZE,
        lambda feed: accepted(
            read_records(landed_df, feed, typed_format(feed), strict)
        ),
    )


def load_silver(
    warehouse: Warehouse,
    profile: Profile = Profile.REPAIRING,
    bronze: Tables | None = None,
) -> LoadReport:
    """Refresh the six cleaned tables from the warehouse's bronze layer, or from ``bronze``."""
    silver = build_silver_tables(bronze or warehouse.snapshot(BRONZE), profile)
    return store_feeds(warehouse, SILVER, silver, profile=profile)


def load_gold(
    warehouse: Warehouse,
    materialize: bool = False,
    reports: Collection[str] | None = None,
    whole_star: bool = True,
) -> LoadReport:
    """Publish the star schema for the silver layer's profile, plus the selected ``REPORT_VIEWS``.

    Profile B always writes tables; the other profiles publish views unless ``materialize`` is set.
    ``reports`` defaults to all reports for profile C and none for the others. If ``whole_star`` is
    false, star schema views that no selected report depends on are skipped.
    """
    star = _open_derived_star(warehouse)
    if reports is None:
        reports = REPORT_VIEWS if star.profile == Profile.LIGHT else ()
    with scratch_scope(), LayerLoad(warehouse, GOLD) as load:
        if materialize or star.profile == Profile.MATERIALIZED:
            with small_tasks(star.lines):
                _store_star(load, star)
            load.publish_views(report_views(reports))
        else:
            # View tuning and row counts reuse these columns. Checkpoint to join the ERP only once.
            star.customers = checkpoint_table(
                star.customers.select(CUSTOMER_JOIN_KEY, "country")
            )
            views, buyers = star_views(star)
            views |= report_views(reports, buyers)
            selected_views = (
                views if whole_star else _resolve_view_dependencies(reports, views)
            )
            with small_tasks(star.lines):
                load.publish_views(selected_views, _build_row_counters(star))
    return load.report


def open_star(warehouse: Warehouse) -> Star:
    """Open the warehouse's star schema for reporting.

    If gold is published as views, reports read the underlying silver tables directly. The results
    are the same, and each report can skip surrogate key generation and joins it does not need.
    """
    if "query" in warehouse.entries(GOLD).get("fact_sales", {}):
        return _open_derived_star(warehouse)
    return StoredStar(warehouse.snapshot(GOLD))


def store_feeds(
    warehouse: Warehouse, layer: str, tables: Tables, **metadata: str
) -> LoadReport:
    """Overwrite ``layer`` with one table for each of the six feeds."""
    with LayerLoad(warehouse, layer) as load:
        load.notes.update(metadata)
        load.materialize_tables({feed: partial(tables, feed) for feed in FEEDS})
    return load.report


def _open_derived_star(warehouse: Warehouse) -> DerivedStar:
    profile = warehouse.notes(SILVER).get("profile")
    if profile is None:
        raise LookupError(f"No silver layer has been loaded into {warehouse.root}")
    return DerivedStar(warehouse.spark, warehouse.snapshot(SILVER), Profile(profile))


def _resolve_view_dependencies(
    names: Collection[str], views: Mapping[str, str]
) -> dict[str, str]:
    """Return the named views and all their dependencies. ``views`` must be in topological order."""
    required = set(names)
    for name in reversed(list(views)):
        if name in required:
            required |= find_view_dependencies(views[name], GOLD)
    return {name: query for name, query in views.items() if name in required}


def _build_row_counters(star: DerivedStar) -> dict[str, Callable[[], int]]:
    """Build a row count function per view, avoiding the sorts needed for surrogate keys."""

    def sum_copies(df: DataFrame) -> int:
        return df.agg(zeroifnull(F.sum("copies"))).first()[0]

    def count_monthly_rows() -> int:
        join_keys = CUSTOMER_JOIN_KEY, PRODUCT_JOIN_KEY[star.profile]
        sales_df = star.sales(*([key] for key in join_keys))
        return sum_copies(
            sales_df.select(month_start("order_date"), *join_keys, "copies").distinct()
        )

    @cache
    def count_buyers() -> Row:
        buyer_keys_df = star.lines.select(
            col(SOLD_TO).alias(CUSTOMER_JOIN_KEY)
        ).distinct()
        matched_df = join_totals(
            buyer_keys_df, star.customers, CUSTOMER_JOIN_KEY, "inner"
        )
        agg_exprs = "zeroifnull(sum(count)) AS customers", "count(*) AS countries"
        return matched_df.groupBy("country").count().selectExpr(*agg_exprs).first()

    buyer_counts_lock = Lock()

    def get_buyer_counts() -> Row:
        with buyer_counts_lock:
            return count_buyers()

    return {
        "dim_customers": lambda: star.customers.count(),
        "dim_products": lambda: star.products.count(),
        "fact_sales": lambda: sum_copies(star.sales()),
        "fact_sales_monthly": count_monthly_rows,
        "top_customers": lambda: min(get_buyer_counts().customers, TOP_CUSTOMERS),
        "sales_by_country": lambda: get_buyer_counts().countries,
    }


def _store_star(load: LayerLoad, star: DerivedStar) -> None:
    product_keys = [PRODUCT_JOIN_KEY[star.profile], "product_id"]
    dimensions: dict[str, Callable[[], DataFrame]] = {
        "dim_customers": lambda: cluster(star.dim_customers, [CUSTOMER_JOIN_KEY]),
        "dim_products": lambda: cluster(star.dim_products, product_keys),
    }
    if star.profile == Profile.MATERIALIZED:
        dimensions["dim_date"] = lambda: cluster(star.dim_date, ["date_key"])
    load.materialize_tables(dimensions)
    load.materialize_table("fact_sales", partial(_cluster_fact, star))


def _cluster_fact(star: DerivedStar) -> DataFrame:
    # Key generation already materialized profile B's fact. Other profiles would rerun their joins.
    is_materialized = star.profile == Profile.MATERIALIZED
    fact_df = star.fact_sales if is_materialized else checkpoint_table(star.fact_sales)
    return cluster(fact_df, FACT_LOOKUP_KEYS[star.profile])
