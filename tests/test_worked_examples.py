"""Test jobs on a small retail dataset against hand-computed results instead of reference SQL."""

from datetime import date

import pytest

from tallyhouse.cli import jobs
from tallyhouse.quality.scorecard import QualityError
from tallyhouse.sources import feeds
from tests.support import assert_same_rows, collect_rows, write_tables

JAN_23 = date(2023, 1, 1)
JAN_24 = date(2024, 1, 1)
FEB_24 = date(2024, 2, 1)
OLD = date(2019, 1, 1)
NEW = date(2020, 1, 1)
TIED = date(2020, 2, 1)

SHOP_TABLES = {
    feeds.CUSTOMERS: [
        (1, "K1", " Ann ", "Lee", "S", "F", NEW),
        (1, "K1", "Ann", "Old", "M", "f", OLD),
        (2, "K2", "Bob", "Ray", "m ", "M", TIED),
        (2, "K2", "Rob", "Ray", "M", None, TIED),
        (3, "K3", "Cy", None, None, "x", None),
        (None, "K9", "No", "Id", "S", "F", NEW),
    ],
    feeds.PRODUCTS: [
        (1, "AA-BB-T-1-X", "Tent", 10, "M ", JAN_23, None),
        (2, "AA-BB-T-1-X", "Tent", 12, "M ", date(2024, 1, 31), None),
        (3, "CC-DD-R-2-Y", "Rope", None, None, date(2023, 6, 1), None),
    ],
    feeds.CATEGORIES: [("AA_BB", "Camp", "Tents", "No")],
    feeds.DEMOGRAPHICS: [("NASK1", date(1990, 1, 1), "Female"), ("K2", None, "M")],
    feeds.LOCATIONS: [("K-1", "DE"), ("K-2", "US")],
    feeds.SALES: [
        (
            "O1",
            "T-1-X",
            1,
            20230131,
            20230204,
            20230204,
            30,
            1,
            30,
        ),  # Shipped on the due date, a Saturday
        (
            "O2",
            "T-1-X",
            2,
            20240130,
            20240202,
            20240201,
            60,
            2,
            30,
        ),  # Last effective date of the old cost
        ("O2", "R-2-Y", 2, 20240131, 20240131, 20240201, None, 1, 5),
        (
            "O3",
            "T-1-X",
            3,
            20240131,
            None,
            20240201,
            -30,
            1,
            30,
        ),  # First effective date of the new cost
        ("O4", " t-1-x", 404, 20240201, 20240202, 20240203, 20, 1, -20),
        ("O5", "AA-BB-T-1-X", None, 0, 20240202, 20240203, 10, 1, 10),
        (
            "O6",
            "R-2-Y",
            1,
            20240210,
            20240209,
            20240215,
            7,
            1,
            7,
        ),  # Ship date precedes order date
    ],
}

EXPECTED = {
    "product_margin_as_of": [
        (JAN_23, "AA_BB", 1, 30, 10, 20),
        (JAN_24, "AA_BB", 2, 90, 2 * 10 + 12, 58),
        (JAN_24, "CC_DD", 1, 5, 0, 5),
        (FEB_24, None, 1, 20, None, None),
        (None, None, 1, 10, None, None),
    ],
    "sales_drilldown": [
        (0, None, None, None, 155, 7, 5, None),
        (1, "Camp", None, None, 120, 4, 3, 120 / 155),
        (1, None, None, None, 35, 3, 3, 35 / 155),
        (2, "Camp", "Tents", None, 120, 4, 3, 1.0),
        (2, None, None, None, 35, 3, 3, 1.0),
        (3, "Camp", "Tents", "T-1-X", 120, 4, 3, 1.0),
        (3, None, None, "R-2-Y", 5, 1, 1, 5 / 35),
        (3, None, None, None, 30, 2, 2, 30 / 35),
    ],
    "shipping_punctuality": [
        (2023, 1, 4, 4, 0, 4, 4.0),
        (2024, 1, 8, 6, 4, 0, 2.0),
        (2024, 2, 2, 2, 0, 0, -1.0),
    ],
    "sales_cube_subtotals": [
        (0, "DE", "Female", 134),
        (0, "US", "Male", 120),
        (0, "US", "M", 120),
        (0, None, "x", -60),
        (1, "DE", None, 134),
        (1, "US", None, 240),
        (1, None, None, -60),
        (2, None, "Female", 134),
        (2, None, "Male", 120),
        (2, None, "M", 120),
        (2, None, "x", -60),
        (3, None, None, 314),
    ],
    "kpi_report": [
        ("Total Sales", 264.0),
        ("Total Quantity", 14.0),
        ("Average Price", 214 / 12),
        ("Total Orders", 6.0),
        ("Total Products", 2.0),
        ("Total Customers", 5.0),
    ],
    "orphan_keys": [
        ("sales_customer", "404", 1),
        ("sales_customer", None, 1),
        ("sales_product", " t-1-x", 1),
        ("sales_product", "AA-BB-T-1-X", 1),
        ("product_category", "CC_DD", 1),
        ("customer_demographics", "K3", 1),
        ("customer_location", "K3", 1),
    ],
    "profile_reconciliation": [
        ("a", 7, 6, 0, 0, 6, 97, 155, 155),
        ("b", 7, 7, 2, 9, 14, 97, 97, 314),
        ("c", 7, 7, 0, 5, 12, 97, 157, 264),
    ],
    "sales_year_over_year": [
        ("Camp", JAN_23, 30, None, None),
        ("Camp", JAN_24, 90, 30, 2.0),
        (None, JAN_24, 5, None, None),
        (None, FEB_24, 20, None, None),
    ],
    "customer_history": [
        (1, "K1", "Ann", "Old", "Married", "Female", OLD, date(2019, 12, 31), False),
        (1, "K1", "Ann", "Lee", "Single", "Female", NEW, None, True),
        (2, "K2", "Rob", "Ray", "Married", "Unknown", TIED, date(2020, 1, 31), False),
        (2, "K2", "Bob", "Ray", "Married", "Male", TIED, None, True),
        (3, "K3", "Cy", None, "Unknown", "Unknown", None, None, True),
    ],
    "sales_repairs": [
        ("O2", "R-2-Y", 2, date(2024, 1, 31), None, 5, 1, 1, 5, 5),
        ("O3", "T-1-X", 3, date(2024, 1, 31), -30, 30, 1, 1, 30, 30),
        ("O4", " t-1-x", 404, FEB_24, 20, 20, 1, 1, -20, 20),
    ],
    "code_spellings": [
        (feeds.CUSTOMERS, "cst_marital_status", "S", "Single", 2),
        (feeds.CUSTOMERS, "cst_marital_status", "M", "Married", 2),
        (feeds.CUSTOMERS, "cst_marital_status", "m ", "Married", 1),
        (feeds.CUSTOMERS, "cst_marital_status", None, "Unknown", 1),
        (feeds.CUSTOMERS, "cst_gndr", "F", "Female", 2),
        (feeds.CUSTOMERS, "cst_gndr", "f", "Female", 1),
        (feeds.CUSTOMERS, "cst_gndr", "M", "Male", 1),
        (feeds.CUSTOMERS, "cst_gndr", "x", "Unknown", 1),
        (feeds.CUSTOMERS, "cst_gndr", None, "Unknown", 1),
        (feeds.PRODUCTS, "prd_line", "M ", "Mountain", 2),
        (feeds.PRODUCTS, "prd_line", None, "Unknown", 1),
        (feeds.DEMOGRAPHICS, "gen", "Female", "Female", 1),
        (feeds.DEMOGRAPHICS, "gen", "M", "Male", 1),
        (feeds.LOCATIONS, "cntry", "DE", "Germany", 1),
        (feeds.LOCATIONS, "cntry", "US", "United States", 1),
    ],
    "product_number_suggestions": [
        (" t-1-x", 1, "T-1-X", "tidy_spelling"),
        ("AA-BB-T-1-X", 1, "T-1-X", "without_category"),
    ],
    "customer_master": [
        (1, 1, "Ann", "Lee", "Single", "Female", date(1990, 1, 1), "Germany"),
        (2, 1, "Bob", "Ray", "Married", "Male", None, "United States"),
        (3, 1, "Cy", None, "Unknown", "Unknown", None, None),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), SHOP_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, shop, name):
    assert_same_rows(collect_rows(jobs()[name](spark, shop)), EXPECTED[name])


def test_cohort_retention_counts_repeat_customers(spark, tmp_path):
    repeat_order = ("O7", "R-2-Y", 3, 20240301, 20240301, 20240301, 8, 1, 8)
    data_dir = write_tables(
        tmp_path,
        {**SHOP_TABLES, feeds.SALES: [*SHOP_TABLES[feeds.SALES], repeat_order]},
    )
    assert_same_rows(
        collect_rows(jobs()["customer_cohorts"](spark, data_dir)),
        [(JAN_23, 0, 1, 30, 1.0), (JAN_24, 0, 2, 95, 1.0), (JAN_24, 2, 1, 8, 0.5)],
    )


def test_only_selected_quality_rules_are_enforced_on_silver(spark, shop):
    scorecard_job = jobs()["quality_scorecard"]
    assert scorecard_job(spark, shop, enforce=["bad_key", "bad_cost"]).count() == 26
    with pytest.raises(
        QualityError, match="^2 rows of crm_sales_details break missing_date$"
    ):
        scorecard_job(spark, shop, enforce=["bad_key", "missing_date"])
    with pytest.raises(ValueError, match="no rules named"):
        scorecard_job(spark, shop, enforce=["typo"])
