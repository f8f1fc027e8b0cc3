"""Test warehouse builds, reads and load failures."""

from datetime import date, datetime
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from tallyhouse.definitions import sql_definition
from tallyhouse.plans import loads, queries
from tallyhouse.profiles import Profile
from tallyhouse.quality.inventory import table_inventory
from tallyhouse.sources import feeds
from tallyhouse.sources.tables import raw_tables, read_table
from tallyhouse.storage.loading import LayerLoad, publish_view, reload_table
from tallyhouse.storage.warehouse import GOLD, SILVER, Warehouse
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import (
    assert_matches_sql,
    create_df,
    collect_rows,
    values,
    write_tables,
)

STAR_TABLES = ("dim_customers", "dim_products", "fact_sales")


@pytest.fixture
def small(spark, warehouse):
    """Build a warehouse with one silver table and one gold view over it."""
    with LayerLoad(warehouse, SILVER) as load:
        load.materialize_table(
            "places", lambda: create_df(spark, feeds.LOCATIONS, [("K1", "DE")])
        )
    publish_view(warehouse, GOLD, "countries", "SELECT cntry FROM {silver[places]}")
    return warehouse


def assert_star_matches_sql(warehouse, profile, data_dir):
    for name in STAR_TABLES:
        assert_matches_sql(
            warehouse.table(GOLD, name), sql_definition(f"{name}_{profile}"), data_dir
        )


def test_report_can_be_published_with_only_its_upstream_views(
    spark, warehouse, odd_dir
):
    loads.load_silver(warehouse, Profile.LIGHT, raw_tables(spark, odd_dir))
    for name, dependencies in (
        ("fact_sales_monthly", STAR_TABLES),
        ("sales_by_country", STAR_TABLES[:2]),
    ):
        load_report = loads.load_gold(warehouse, reports=[name], whole_star=False)
        assert warehouse.namespaces[GOLD].registered().keys() == {name, *dependencies}
        assert {
            table.table_name for table in load_report.tables if table.row_count
        } == {name, *dependencies}


@pytest.mark.parametrize(
    ("due", "status"), [(20250430, "loaded"), (20250431, "failed")]
)
def test_silver_refresh_is_atomic(spark, tmp_path, due, status):
    csv_lines = {
        feeds.SALES: f"O1,P,7,20250401,20250402,{due},10,2,5",
        feeds.LOCATIONS: "K1,DE",
    }
    landed_records = [
        (index, feed, "f.csv", datetime(2025, 4, 1), 2, line)
        for index, (feed, line) in enumerate(csv_lines.items())
    ]
    data_dir = write_tables(
        tmp_path, {**EDGE_CASE_ROWS, feeds.LANDED_RECORDS: landed_records}
    )
    outcome_df = queries.silver_refresh_outcome(spark, data_dir)
    assert set(values(outcome_df, "status")) == {status}
    assert_matches_sql(outcome_df, sql_definition("silver_refresh_outcome"), data_dir)


def test_interrupted_load_is_not_committed_and_needs_no_cleanup(spark, small):
    with pytest.raises(KeyboardInterrupt), LayerLoad(small, SILVER) as load:
        load.materialize_table(
            "places", lambda: create_df(spark, feeds.LOCATIONS, [("K2", "lost")])
        )
        raise KeyboardInterrupt
    assert values(small.table(GOLD, "countries"), "cntry") == ["DE"]
    assert len(small.unused_folders()) == 1
    reload_table(small, SILVER, "places", create_df(spark, "cntry string", [("FR",)]))
    assert collect_rows(small.table(SILVER, "places")) == [(None, "FR")]


def test_reload_enforces_existing_schema(spark, small):
    with pytest.raises(PySparkException, match="more than 50"):
        reload_table(
            small, SILVER, "places", create_df(spark, "cid string", [("K" * 51,)])
        )
    with pytest.raises(ValueError, match="no columns"):
        reload_table(
            small, SILVER, "places", create_df(spark, "day date", [(date(2024, 1, 1),)])
        )
    with pytest.raises(LookupError, match="has not been loaded"):
        reload_table(small, SILVER, "typo", create_df(spark, "cid string", []))
    assert collect_rows(small.table(SILVER, "places")) == [("K1", "DE")]
    reload_table(
        small, SILVER, "places", create_df(spark, "cntry string, cid int", [("FR", 2)])
    )
    assert small.table(SILVER, "places").schema == feeds.FEEDS[feeds.LOCATIONS]


def test_failed_publish_preserves_existing_view(small):
    with pytest.raises(PySparkException):
        publish_view(small, GOLD, "countries", "SELECT missing FROM {silver[places]}")
    assert values(small.table(GOLD, "countries"), "cntry") == ["DE"]
    assert small.audit().filter("layer = 'gold' AND status = 'failed'").count() == 1


def test_load_is_rejected_after_concurrent_commit(spark, small):
    with pytest.raises(FileExistsError), LayerLoad(small, SILVER) as stale_load:
        stale_load.materialize_table(
            "places", lambda: create_df(spark, feeds.LOCATIONS, [("K2", "slow")])
        )
        reload_table(
            small, SILVER, "places", create_df(spark, "cntry string", [("fast",)])
        )
    assert values(small.table(GOLD, "countries"), "cntry") == ["fast"]
    assert "another writer" in small.audit().filter("status = 'failed'").first().error


def test_existing_warehouse_can_be_attached_under_new_namespaces(spark, small):
    prefix = f"p{uuid4().hex}_"
    Warehouse(spark, small.root, prefix).attach()
    assert collect_rows(spark.sql(f"SELECT * FROM {prefix}gold.countries")) == [("DE",)]


def test_catalog_objects_not_owned_by_warehouse_are_preserved(spark, small):
    external_view = small.namespaces[GOLD]["theirs"]
    spark.sql(f"CREATE VIEW {external_view} AS SELECT 1 AS one")
    with pytest.raises(FileExistsError):
        publish_view(small, GOLD, "theirs", "SELECT 2 AS two")
    with LayerLoad(small, GOLD) as load:
        load.publish_views({"ours": "SELECT 3 AS three"})
    assert collect_rows(spark.table(external_view)) == [(1,)]
    assert list(small.namespaces[GOLD].registered()) == ["ours"]


def test_missing_warehouse_raises_and_is_not_created(spark, tmp_path):
    missing_warehouse = Warehouse(spark, str(tmp_path / "typo"), "typo_")
    with pytest.raises(LookupError, match="No silver layer"):
        loads.load_gold(missing_warehouse)
    with pytest.raises(LookupError, match="Nothing has been loaded"):
        table_inventory(missing_warehouse)
    assert not (tmp_path / "typo").exists()
