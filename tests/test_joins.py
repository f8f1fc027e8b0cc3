"""Test that skew-safe joins match plain joins and distribute hot keys across partitions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.joins import (
    HotKeys,
    SqlJoin,
    hot_keys,
    join_date_roles,
    join_enrich,
    join_star,
    salted_join,
)
from tests.support import (
    collect_multiset,
    final_plan,
    create_df,
    max_partition_fraction,
    collect_rows,
)

ROWS = 90_000


def create_skewed_df(spark, hot_key="7"):
    """Create a DataFrame where a third of the rows share a hot key and the rest are unique."""
    df = spark.range(ROWS, numPartitions=8)
    return df.selectExpr(f"IF(id % 3 = 1, {hot_key}, id) AS k", "id")


def run_sql_join(sql_join, df, lookup):
    subqueries = (
        f"SELECT *, monotonically_increasing_id() AS _salt FROM {{{side}}}"
        for side in "ab"
    )
    return df.sparkSession.sql(sql_join.left_join(*subqueries), a=df, b=lookup).drop(
        "_salt"
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "hot",
    [HotKeys((1, 3, None), ()), HotKeys((), (1, 4)), HotKeys((1, 2, None), (1, 2))],
)
def test_salted_join_matches_plain_join(spark, how, hot):
    df = create_df(
        spark, "k int, a int", [(k, n % 3) for k in (1, 2, 3, None) for n in range(6)]
    )
    lookup = create_df(
        spark, "k int, b int", [(1, 1), (1, 1), (1, None), (2, 5), (4, 6), (None, 7)]
    )
    salted = salted_join(df.repartition(5), lookup.repartition(3), "k", how, hot)
    assert collect_multiset(salted) == collect_multiset(df.join(lookup, "k", how))


def test_hot_keys_returns_only_skewed_keys(spark):
    assert hot_keys(create_skewed_df(spark), "k") == (7,)
    assert hot_keys(create_skewed_df(spark, "NULL"), "k") == (None,)
    assert hot_keys(create_skewed_df(spark), "id") == ()
    assert hot_keys(spark.range(0), "id") == ()


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("hot_side", ["rows", "null rows", "lookup"])
def test_hot_key_is_distributed_across_partitions(spark, configure, hot_side):
    configure("spark.sql.shuffle.partitions", 32)
    uniform_df = spark.range(ROWS).selectExpr("id AS k", "-id AS name")
    df, lookup = {
        "rows": (create_skewed_df(spark), uniform_df),
        "null rows": (create_skewed_df(spark, "NULL"), uniform_df),
        "lookup": (uniform_df, create_skewed_df(spark)),
    }[hot_side]
    plain = df.join(lookup, "k", "left")
    salted = join_enrich(df, lookup, on="k")
    (sql_join,) = SqlJoin.sampled(df, [("k", lookup)])
    for joined in (salted, run_sql_join(sql_join, df, lookup)):
        assert max_partition_fraction(joined) < max_partition_fraction(plain) / 2
        assert joined.count() == plain.count() and joined.exceptAll(plain).isEmpty()


def test_sql_join_is_correct_with_stale_hot_keys(spark):
    (sql_join,) = SqlJoin.sampled(
        create_skewed_df(spark), [("k", create_skewed_df(spark))]
    )
    assert sql_join.hot.in_rows and sql_join.hot.in_lookup
    df = create_df(spark, "k long, a int", [(7, 1), (7, 1), (8, 2), (None, 3)])
    for keys in ([], [7], [7, 7, 8, None]):
        lookup = create_df(spark, "k long, b int", [(key, 0) for key in keys])
        assert collect_multiset(run_sql_join(sql_join, df, lookup)) == collect_multiset(
            df.join(lookup, "k", "left")
        )


def test_small_dimension_is_broadcast_without_salting(spark):
    dimension = spark.range(10).selectExpr("id AS k", "id AS name")
    plan = final_plan(
        join_star(create_skewed_df(spark), {"k": dimension}).agg(F.sum("name"))
    )
    assert "BroadcastHashJoin" in plan and "_slice" not in plan


def test_joins_role_playing_date_dimension(spark):
    dim_date = create_df(
        spark, "date_key int, date_value date", [(20240229, date(2024, 2, 29))]
    )
    fact = create_df(spark, "a int, b int", [(20240229, None)])
    joined = join_date_roles(fact, dim_date, {"a": "ordered", "b": "shipped"})
    assert collect_rows(joined.select("ordered", "shipped")) == [
        (date(2024, 2, 29), None)
    ]
    assert final_plan(joined.select("ordered")).count("BroadcastHashJoin") == 1
