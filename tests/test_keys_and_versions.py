"""Test surrogate keys, deduplication and validity ranges against single-window equivalents."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    count_distinct,
    date_sub,
    desc_nulls_first,
    lead,
    lit,
    row_number,
)

from tallyhouse.functions.ordering import ascending
from tallyhouse.operators.keys import (
    explode_range,
    add_surrogate_key,
    surrogate_key_sql,
)
from tallyhouse.operators.versions import (
    current_versions,
    dedup_latest,
    derive_validity,
)
from tests.support import (
    collect_multiset,
    final_plan,
    create_df,
    max_partition_fraction,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(params=[1, 7])
def records(spark, request):
    """Return a DataFrame with many ties, nulls and duplicates, in one or several partitions."""
    choice = random.Random(request.param).choice
    days = [None, *(date(2024, 1, 1) + timedelta(days=n) for n in range(5))]
    keys = [None, "hot", "hot", "hot", "", "é", "\uff21", "\U00020bb7", *"abcdefgh"]
    rows = [
        (choice(keys), choice(days), choice([None, -1, 0, 2**40])) for _ in range(600)
    ]
    return create_df(spark, "key string, day date, other long", rows).repartition(
        request.param
    )


def reference_row_numbers(df):
    window = Window.orderBy(*ascending(["day", "key", "other"]))
    return df.select(row_number().over(window), "*")


def test_surrogate_keys_match_row_number(records):
    assert collect_multiset(
        add_surrogate_key(records, ["day"], "n")
    ) == collect_multiset(reference_row_numbers(records))


def test_in_order_returns_rows_sorted_by_key_without_extra_shuffle(records):
    ordered_df = add_surrogate_key(records, ["day"], "n", in_order=True)
    assert collect_rows(ordered_df) == collect_rows(reference_row_numbers(records))
    assert "Exchange" not in final_plan(ordered_df)


@pytest.mark.parametrize("ranges", [1, 6, 1000])
def test_surrogate_key_sql_matches_row_number(spark, records, ranges):
    query = surrogate_key_sql(
        "SELECT * FROM {rows}", records.columns, ["day"], "n", ranges
    )
    assert collect_multiset(spark.sql(query, rows=records)) == collect_multiset(
        reference_row_numbers(records)
    )


def test_window_is_pruned_when_surrogate_key_is_not_selected(spark, records):
    query = surrogate_key_sql("SELECT * FROM {rows}", records.columns, ["day"], "n", 8)
    assert "Window" not in final_plan(spark.sql(query, rows=records).drop("n"))


def test_surrogate_keys_support_custom_start_value(spark):
    assert collect_rows(
        add_surrogate_key(spark.range(2), ["id"], "n", first=2**40).orderBy("n")
    ) == [
        (2**40, 0),
        (2**40 + 1, 1),
    ]
    assert add_surrogate_key(spark.range(0), ["id"], "n").count() == 0


def test_key_assignment_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(150_000, numPartitions=8).select(lit("same").alias("x"))
    materialized_df = add_surrogate_key(duplicates_df, ["x"], "n")
    view_df = spark.sql(
        surrogate_key_sql("FROM {rows}", ["x"], ["x"], "n", 8), rows=duplicates_df
    )
    for keyed_df in (materialized_df, view_df):
        summary = keyed_df.agg(count("*"), count_distinct("n"), F.min("n"), F.max("n"))
        assert collect_rows(summary) == [(150_000, 150_000, 1, 150_000)]
    assert len(materialized_df.inputFiles()) >= 4
    large_df = spark.range(2_000_000).select(lit("same").alias("x"))
    view_df = spark.sql(
        surrogate_key_sql("FROM {rows}", ["x"], ["x"], "n", 64), rows=large_df
    )
    assert max_partition_fraction(view_df) < 0.3


def test_deduplication_keeps_latest_record_per_key(records):
    window = Window.partitionBy("key").orderBy(
        desc_nulls_first("day"), asc_nulls_last("other")
    )
    for df in (records, records.filter("day IS NOT NULL")):
        expected = (
            df.withColumn("n", row_number().over(window)).filter("n = 1").drop("n")
        )
        assert collect_multiset(dedup_latest(df, ["key"], "day")) == collect_multiset(
            expected
        )


def test_deduplication_uses_partial_aggregation(records):
    plan = final_plan(dedup_latest(records, ["key"], "day"))
    assert "partial_min" in plan and "Window" not in plan


def test_each_version_ends_one_day_before_next_starts(records):
    window = Window.partitionBy("key").orderBy(*ascending(["day", "other"]))
    expected = records.withColumn("end", date_sub(lead("day").over(window), 1))
    versions = derive_validity(records, "key", "day", "end")
    assert collect_multiset(versions) == collect_multiset(expected)
    assert collect_multiset(current_versions(versions, "end")) == collect_multiset(
        expected.filter("end IS NULL")
    )


def test_explode_range_emits_every_value_of_large_range(spark):
    ranges = create_df(
        spark, "name string, low long, high long", [("long", 5, 200_004), ("one", 3, 3)]
    )
    exploded_df = explode_range(ranges, "low", "high", "n")
    summary = exploded_df.groupBy("name").agg(
        count("*"), count_distinct("n"), F.max("n")
    )
    assert sorted(collect_rows(summary)) == [
        ("long", 200_000, 200_000, 200_004),
        ("one", 1, 1, 3),
    ]
