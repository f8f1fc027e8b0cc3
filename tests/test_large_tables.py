"""Test that large tables stay distributed and are not shuffled unnecessarily."""

import re

import pytest

from tallyhouse.analytics import queries as analytics
from tallyhouse.definitions import sql_definition
from tallyhouse.gold.star import DerivedStar
from tallyhouse.operators.joins import HotKeys, SqlJoin, fits_broadcast, join_enrich
from tallyhouse.operators.sieve import add_bloom_filter_flag
from tallyhouse.operators.sizing import small_tasks
from tallyhouse.plans import loads
from tallyhouse.profiles import Profile
from tallyhouse.quality.keys import check_foreign_key
from tallyhouse.reports.queries import sales_drilldown
from tallyhouse.sources import feeds
from tallyhouse.sources.tables import raw_tables
from tallyhouse.storage.scratch import checkpoint_tables
from tallyhouse.storage.warehouse import GOLD, Warehouse
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    final_plan,
    create_df,
    measured,
    run_sql,
    write_tables,
)

NUM_ORDER_LINES = 12_000
NUM_CUSTOMERS = 6000


def round_trip_parquet(df, path):
    df.write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower the target task size so small tables need more tasks than the session has partitions."""
    monkeypatch.setattr("tallyhouse.operators.sizing._STORED_BYTES_PER_TASK", 4096)


def test_large_lookup_is_not_broadcast_after_column_pruning(spark, configure, tmp_path):
    label_exprs = (f"'label' AS label_{n}" for n in range(20))
    lookup_df = round_trip_parquet(
        spark.range(50_000).selectExpr("id AS k", *label_exprs), tmp_path / "lookup"
    )
    configure("spark.sql.autoBroadcastJoinThreshold", 100_000)
    joined_df = join_enrich(spark.range(50_000).toDF("k"), lookup_df, on="k").select(
        "k", "label_0"
    )
    plan = final_plan(joined_df)
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan and "Sort" not in plan


def test_small_file_with_many_rows_is_not_broadcast(spark, configure, tmp_path):
    lookup_df = round_trip_parquet(
        spark.range(10**6, numPartitions=1).selectExpr("id % 2"), tmp_path / "lookup"
    )
    size_bytes = sum(file.stat().st_size for file in tmp_path.glob("lookup/*.parquet"))
    configure("spark.sql.autoBroadcastJoinThreshold", 2 * size_bytes)
    assert not fits_broadcast(lookup_df)


@pytest.mark.usefixtures("like_a_cluster", "tiny_tasks")
def test_hash_join_partitions_scale_with_lookup_size(spark, tmp_path):
    lookup_df = round_trip_parquet(spark.range(20_000).toDF("k"), tmp_path / "lookup")
    joined_df = join_enrich(spark.range(100).toDF("k"), lookup_df, on="k")
    assert joined_df.rdd.getNumPartitions() > 16 and joined_df.count() == 100

    left_sql, right_sql = (
        f"SELECT id AS k, id AS {name}, id AS _salt FROM range(9)" for name in "ab"
    )
    view_df = spark.sql(
        SqlJoin("k", HotKeys((1,), (2,)), 8, 20).left_join(left_sql, right_sql)
    )
    assert collect_multiset(view_df) == {(n, n, n, n): 1 for n in range(9)}
    assert view_df.rdd.getNumPartitions() == 20


@pytest.mark.parametrize("words", [2, 2**19])
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, words):
    monkeypatch.setattr("tallyhouse.operators.sieve._WORDS", words)
    df = spark.range(3000).selectExpr("nullif(id % 1000, 0) AS k")
    keys_df = df.filter("k IS NULL OR k < 20").selectExpr("int(k) AS k")
    flag_counts = collect_multiset(add_bloom_filter_flag(df, keys_df, ["k"], "passes"))
    assert flag_counts.total() == 3000 and all(
        flag_counts[k, True] == 3 for k in (None, *range(1, 20))
    )
    assert sum(passes for _, passes in flag_counts) < 200


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write the edge-case rows plus many order lines with few customers and unknown products."""
    order_lines = [
        (f"O{n // 2}", f"P{n}", n % 40, 20230101, None, None, n, 1, n)
        for n in range(NUM_ORDER_LINES)
    ]
    tables = {**EDGE_CASE_ROWS, feeds.SALES: EDGE_CASE_ROWS[feeds.SALES] + order_lines}
    return write_tables(tmp_path_factory.mktemp("busy"), tables)


@pytest.fixture(scope="module")
def light(spark, busy_dir):
    """Build a warehouse with profile C's views over ``busy_dir``."""
    warehouse = Warehouse.temporary(spark)
    loads.load_silver(warehouse, Profile.LIGHT, raw_tables(spark, busy_dir))
    loads.load_gold(warehouse)
    return warehouse


@pytest.mark.usefixtures("tiny_tasks")
def test_large_fact_table_uses_more_sort_tasks_and_zstd_compression(
    spark, warehouse, busy_dir
):
    loads.load_silver(warehouse, Profile.LIGHT, raw_tables(spark, busy_dir))
    with measured(spark) as metrics:
        loads.load_gold(warehouse, materialize=True, reports=())
    fact_df = warehouse.table(GOLD, "fact_sales")
    assert_matches_sql(fact_df, sql_definition("fact_sales_c"), busy_dir)
    assert metrics.most_tasks > 16
    assert all(file.endswith(".zstd.parquet") for file in fact_df.inputFiles())


def test_task_size_config_is_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), small_tasks(spark.range(10**9)):
        assert spark.conf.getAll != original_conf
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_foreign_key_check_finds_orphans_without_join(spark):
    child_df = create_df(spark, "k int", [(1,), (2,), (2,), (None,), (None,)])
    parent_df = create_df(spark, "id int", [(1,), (1,), (3,), (None,)])
    orphans_df = check_foreign_key(child_df, "k", parent_df, "id")
    assert collect_multiset(orphans_df) == {(2, 2): 1, (None, 2): 1}
    assert "Join" not in final_plan(orphans_df)


@pytest.mark.usefixtures("like_a_cluster")
def test_fact_rows_are_counted_without_shuffling_order_lines(spark, busy_dir):
    with measured(spark) as metrics:
        sales_df = DerivedStar.from_raw(spark, busy_dir, Profile.LIGHT).sales()
        (row_count,) = sales_df.selectExpr("sum(copies)").first()
    assert row_count == len(run_sql(sql_definition("fact_sales_c"), busy_dir)[1])
    assert metrics.rows_shuffled < NUM_ORDER_LINES / 2


@pytest.mark.usefixtures("tiny_tasks")
def test_basket_aggregation_tasks_scale_with_order_count(spark, busy_dir):
    with measured(spark) as metrics:
        itemsets_df = analytics.frequent_product_sets(spark, busy_dir)
    assert_matches_sql(itemsets_df, sql_definition("frequent_product_sets"), busy_dir)
    assert metrics.most_tasks > 16


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write the edge-case rows plus many synthetic customers, each present in both ERP tables."""
    customer_ids = range(10**6, 10**6 + NUM_CUSTOMERS)
    extra_rows = {
        feeds.CUSTOMERS: [
            (n, f"K{n}", f"First{n}", f"Last{n}", "S", "F", None) for n in customer_ids
        ],
        feeds.DEMOGRAPHICS: [(f"K{n}", None, "F") for n in customer_ids],
        feeds.LOCATIONS: [(f"K{n}", "DE") for n in customer_ids],
    }
    tables = {
        name: rows + extra_rows.get(name, []) for name, rows in EDGE_CASE_ROWS.items()
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


@pytest.mark.usefixtures("like_a_cluster")
def test_publishing_views_joins_customers_to_erp_once(spark, warehouse, crowded_dir):
    loads.load_silver(warehouse, Profile.LIGHT, raw_tables(spark, crowded_dir))
    with measured(spark) as metrics:
        loads.load_gold(warehouse)
    assert metrics.rows_shuffled < 12 * NUM_CUSTOMERS


@pytest.mark.usefixtures("like_a_cluster")
def test_salted_view_does_not_shuffle_salt_column(spark):
    left_sql = f"SELECT id % 2 AS k, abs(xxhash64(id)) AS _salt FROM range(0, {NUM_ORDER_LINES}, 1, 1)"
    right_sql = "SELECT id AS k, id AS name, 0 AS _salt FROM range(2)"
    view_df = spark.sql(
        SqlJoin("k", HotKeys(in_rows=(1,)), 8, 8).left_join(left_sql, right_sql)
    )
    with measured(spark) as metrics:
        assert collect_multiset(view_df.select("k", "name")) == {
            (0, 0): NUM_ORDER_LINES / 2,
            (1, 1): NUM_ORDER_LINES / 2,
        }
    assert metrics.bytes_shuffled < 2 * NUM_ORDER_LINES


def test_checkpoint_tables_reuses_shuffles_and_preserves_types(spark):
    counts_df = spark.range(1000).selectExpr("id * 2 AS k").groupBy("k").count()
    source_dfs = (
        counts_df,
        counts_df.selectExpr("string(k) AS k", "count AS `a b`"),
        counts_df.limit(0),
    )
    with measured(spark) as metrics:
        checkpoint_dfs = checkpoint_tables(*source_dfs)
    assert metrics.rows_shuffled == 1000
    assert [(df.dtypes, collect_multiset(df)) for df in checkpoint_dfs] == [
        (df.dtypes, collect_multiset(df)) for df in source_dfs
    ]


@pytest.mark.usefixtures("tiny_tasks")
def test_dimension_view_partitions_scale_with_input_size(spark, warehouse, crowded_dir):
    loads.load_silver(warehouse, bronze=raw_tables(spark, crowded_dir))
    loads.load_gold(warehouse)
    customers_df = warehouse.table(GOLD, "dim_customers")
    assert_matches_sql(customers_df, sql_definition("dim_customers_a"), crowded_dir)
    plan = final_plan(customers_df)
    surrogate_key_partitions = re.search(
        r"hashpartitioning\(_range#\d+, (\d+)\)", plan
    )[1]
    join_partitions = re.findall(r"hashpartitioning\(cst_key#\d+, (\d+)\)", plan)
    assert int(surrogate_key_partitions) > 16 and set(join_partitions) == {
        surrogate_key_partitions
    }
    assert "_range" not in final_plan(customers_df.drop("customer_key"))
