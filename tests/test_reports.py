"""Test what row comparisons miss: sort order, segment boundaries, options and query plans."""

import re
from datetime import date

import pytest

from tallyhouse.cli import jobs
from tallyhouse.gold.star import DerivedStar
from tallyhouse.profiles import Profile
from tallyhouse.quality.keys import (
    PrimaryKeyError,
    check_primary_key,
    require_primary_key,
)
from tallyhouse.reports import customers
from tallyhouse.sources import feeds
from tallyhouse.sources.tables import read_table
from tests.support import (
    collect_multiset,
    final_plan,
    create_df,
    measured,
    collect_rows,
    values,
    write_tables,
)

JOBS = jobs()
SALES_DATES = (20130505, 20130505, 20130505)
TENT_PRODUCT = (1, "AA-BB-C-D-E", "Tent", 1, "M", None, None)


def customer(number):
    return number, f"K{number}", "Jon", "Lee", "S", None, None


@pytest.mark.parametrize(
    ("name", "columns", "reverse"),
    [
        ("sales_rollup", ["year", "month"], False),
        ("sales_running_total", ["year", "month"], False),
        ("monthly_sales", ["month"], False),
        ("sales_cube", ["country", "gender"], False),
        ("customer_value_segments", ["customer_id"], False),
        ("sorted_preview_sales", ["sls_ord_num", "sls_prd_key"], False),
        ("sort_fact_sales", ["sort_position"], False),
        ("customer_rfm", ["customer_id"], True),
        ("category_performance", ["total_sales"], True),
        ("top_customers_detail", ["total_sales"], True),
        ("top_customers", ["total_sales"], True),
        ("sales_by_customer", ["total_sales"], True),
        ("sales_by_country", ["total_sales"], True),
        ("country_sales_totals", ["total_sales"], True),
    ],
)
def test_rows_are_sorted_with_null_as_largest_value(
    spark, data_dir, name, columns, reverse
):
    rows = JOBS[name](spark, data_dir).collect()
    sort_keys = [
        [(row[column] is None, row[column]) for column in columns] for row in rows
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys, reverse=reverse)


def test_segment_lower_bounds_are_inclusive(spark, tmp_path):
    amounts = [None, 1999, 2000, 4999, 5000, 9999, 10000]
    tables = {
        feeds.CUSTOMERS: map(customer, range(len(amounts))),
        feeds.PRODUCTS: [TENT_PRODUCT],
        feeds.SALES: [
            ("O", "C-D-E", n, *SALES_DATES, amount, 1, 1)
            for n, amount in enumerate(amounts)
        ],
    }
    star = DerivedStar.from_raw(
        spark, write_tables(tmp_path, tables), Profile.MATERIALIZED
    )
    rfm_segments = values(customers.customer_rfm(star), "value_segment")
    monetary_segments = values(
        customers.customer_value_segments(star), "monetary_segment"
    )
    assert "".join(label[0] for label in reversed(rfm_segments)) == "LLMMHHH"
    assert "".join(label[0] for label in monetary_segments) == "LLLLMMH"
    assert collect_rows(star.dim_date) == [
        (
            20130505,
            date(2013, 5, 5),
            2013,
            2,
            5,
            "May      ",
            5,
            0,
            "Sunday   ",
            "Weekend",
        )
    ]


def test_profile_a_falls_back_to_erp_gender_only_when_enabled(spark, tmp_path):
    tables = {
        feeds.CUSTOMERS: [customer(1)],
        feeds.DEMOGRAPHICS: [("NASK1", None, "F")],
    }
    default_star = DerivedStar.from_raw(
        spark, write_tables(tmp_path, tables), Profile.REPAIRING
    )
    fallback_star = DerivedStar(
        spark, default_star.silver, Profile.REPAIRING, gender_fallback=True
    )
    assert values(default_star.customers, "gender") == ["Unknown"]
    assert values(fallback_star.customers, "gender") == ["Female"]


def test_reports_use_match_counts_to_avoid_join_fan_out(spark, tmp_path):
    num_copies = 10_000
    tables = {
        feeds.CUSTOMERS: [customer(1)] * num_copies,
        feeds.PRODUCTS: [TENT_PRODUCT] * num_copies,
        feeds.SALES: [("O", "C-D-E", 1, *SALES_DATES, 3, 1, 3)] * num_copies,
    }
    report_df = JOBS["category_performance"](spark, write_tables(tmp_path, tables))
    assert collect_rows(report_df) == [
        (None, None, 3 * num_copies**3, num_copies**3, 3.0)
    ]


def test_dashboard_reports_are_published_as_named_views(spark, odd_dir):
    existing_namespaces = set(collect_rows(spark.sql("SHOW NAMESPACES LIKE '*gold'")))
    report_df = JOBS["sales_by_country"](spark, odd_dir)
    [(gold_namespace,)] = (
        set(collect_rows(spark.sql("SHOW NAMESPACES LIKE '*gold'")))
        - existing_namespaces
    )
    assert (
        spark.catalog.getTable(f"{gold_namespace}.sales_by_country").tableType == "VIEW"
    )
    assert collect_multiset(
        spark.table(f"{gold_namespace}.sales_by_country")
    ) == collect_multiset(report_df)


@pytest.mark.usefixtures("like_a_cluster")
def test_additive_report_samples_once_and_aggregates_before_customer_join(
    spark, tmp_path
):
    num_lines = 50_000
    tables = {
        feeds.CUSTOMERS: map(customer, range(20)),
        feeds.PRODUCTS: [TENT_PRODUCT, (2, "XX-YY-C-D-E", *TENT_PRODUCT[2:])],
        feeds.SALES: [
            ("O", "C-D-E", n % 20, *SALES_DATES, 3, 1, 3) for n in range(num_lines)
        ],
    }
    with measured(spark) as metrics:
        report_rows = collect_rows(
            JOBS["sales_by_country_a"](spark, write_tables(tmp_path, tables))
        )
    assert report_rows == [(None, 6 * num_lines, 2 * num_lines, 3.0)]
    assert (
        metrics.rows_read // num_lines == 2 and metrics.rows_shuffled // num_lines == 1
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_country_view_skips_surrogate_keys_and_shuffles_order_lines_once(
    spark, tmp_path
):
    num_lines = 50_000
    tables = {
        feeds.CUSTOMERS: map(customer, range(20)),
        feeds.PRODUCTS: [TENT_PRODUCT, (2, *TENT_PRODUCT[1:])],
        feeds.SALES: [
            ("O", TENT_PRODUCT[1], n % 25, *SALES_DATES, 3, 1, 3)
            for n in range(num_lines)
        ],
    }
    report_df = JOBS["sales_by_country"](spark, write_tables(tmp_path, tables))
    with measured(spark) as metrics:
        plan = final_plan(report_df)
    assert collect_rows(report_df) == [(None, 240_000, 80_000, 3.0)]
    assert "Window" not in plan
    assert (
        metrics.rows_read // num_lines == 1 and metrics.rows_shuffled // num_lines == 1
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_country_view_avoids_join_fan_out_on_hot_keys(spark, tmp_path):
    num_copies = 10_000
    tables = {
        feeds.CUSTOMERS: [(1, *customer(n)[1:]) for n in range(num_copies)],
        feeds.PRODUCTS: [(n, *TENT_PRODUCT[1:]) for n in range(num_copies)],
        feeds.SALES: [("O", TENT_PRODUCT[1], 1, *SALES_DATES, 3, 1, 3)] * num_copies,
    }
    report_df = JOBS["sales_by_country"](spark, write_tables(tmp_path, tables))
    assert collect_rows(report_df) == [(None, 3 * num_copies**3, num_copies**3, 3.0)]


@pytest.mark.parametrize("day", [20230101, "20230101"])
def test_lookup_predicate_is_pushed_down_to_scan(spark, configure, odd_dir, day):
    configure("spark.sql.maxMetadataStringLength", 1000)
    result_df = JOBS["lookup_sales_by_order_date"](spark, odd_dir, day)
    plan = final_plan(result_df)
    assert "EqualTo(sls_order_dt,20230101)" in plan and "sls_price" not in plan
    assert result_df.count() == 7


def test_report_scans_sales_once_and_prunes_unused_columns(spark, data_dir):
    plan = final_plan(JOBS["monthly_sales"](spark, data_dir))
    (scan,) = re.findall(r"FileScan parquet \[sls_.*?\]", plan)
    assert (
        "sls_order_dt" in scan
        and "sls_ord_num" not in scan
        and "sls_ship_dt" not in scan
    )


@pytest.mark.parametrize("profile", Profile)
def test_cleaning_sales_needs_no_shuffle(spark, odd_dir, profile):
    assert "Exchange" not in final_plan(JOBS[f"silver_sales_{profile}"](spark, odd_dir))


def test_preview_returns_twenty_source_rows(spark, data_dir):
    preview_rows = collect_multiset(JOBS["preview_sales"](spark, data_dir))
    assert preview_rows.total() == 20 and preview_rows <= collect_multiset(
        read_table(spark, data_dir, feeds.SALES)
    )


def test_primary_keys_can_be_checked_or_enforced(spark, odd_dir):
    df = create_df(spark, "a int, b string", [(1, "x"), (1, "x"), (1, "X"), (2, None)])
    assert set(collect_rows(check_primary_key(df, ["a", "b"]))) == {
        (1, "x", "repeated_key", 2),
        (2, None, "null_key", 1),
    }
    assert require_primary_key(df.dropna().distinct(), ["a", "b"]).count() == 2
    with pytest.raises(PrimaryKeyError, match="cst_id"):
        JOBS["master_key_violations"](spark, odd_dir, enforce=True)
