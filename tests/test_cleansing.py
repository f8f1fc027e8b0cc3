"""Test cleansing rules against manually calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import IntegerType, LongType

from tallyhouse.functions.parsing import MONEY_TYPE
from tallyhouse.operators import cleansing, conversion
from tallyhouse.operators.cleansing import GenderRule
from tallyhouse.silver import light, materialized, repairing
from tallyhouse.sources import feeds
from tests.support import create_df, collect_rows, values

U = "Unknown"
NORMAL = (20130101, 20130108, 20130113)
NO_DUE_DATE = (20130101, 20130108, None)


def apply_operator(spark, inputs, operator, *args, kind="string", **options):
    df = create_df(spark, f"x {kind}", [(value,) for value in inputs])
    return values(operator(df, *args, **options), "x")


def lines(spark, *dates_and_measures):
    rows = [("O", "P", 1, *dates, *measures) for dates, measures in dates_and_measures]
    return create_df(spark, feeds.SALES, rows)


def test_trimming_removes_only_spaces(spark):
    inputs = [" a b ", "\ta\u00a0", "  ", None]
    assert apply_operator(spark, inputs, cleansing.trim_columns, ["x"]) == [
        "a b",
        "\ta\u00a0",
        "",
        None,
    ]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (GenderRule.LETTER, ["Male", U, U, U, U, U]),
        (GenderRule.WORD, ["Male", "Female", U, U, U, U]),
        (GenderRule.PREFIX, ["Male", "Female", "Male", U, U, U]),
        (GenderRule.LETTER_OR_RAW, ["Male", "female ", "man", "woman", U, U]),
        (GenderRule.RAW, [" m", "female ", "man", "woman", U, U]),
    ],
)
def test_normalizes_gender_by_rule(spark, rule, expected):
    inputs = [" m", "female ", "man", "woman", " ", None]
    assert (
        apply_operator(spark, inputs, cleansing.normalize_gender, "x", rule) == expected
    )


@pytest.mark.parametrize("null_label", [U, None])
def test_normalizes_country_names(spark, null_label):
    inputs = [" usa", "DE ", "de ", "U.S.", " ", None]
    expected = ["United States", "Germany", "de ", "U.S.", U, null_label]
    assert (
        apply_operator(spark, inputs, cleansing.normalize_country, "x", null_label)
        == expected
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"prefix": "NAS"}, ["K-1", "NASK", " NAS-K ", "nasK", None]),
        (
            {"prefix": "NAS", "drop_hyphens": True},
            ["K1", "NASK", " NASK ", "nasK", None],
        ),
        (
            {"trim": True, "drop_hyphens": True},
            ["NASK1", "NASNASK", "NASK", "nasK", None],
        ),
    ],
)
def test_conforms_customer_keys(spark, options, expected):
    inputs = ["NASK-1", "NASNASK", " NAS-K ", "nasK", None]
    assert (
        apply_operator(spark, inputs, cleansing.conform_customer_key, "x", **options)
        == expected
    )


def test_splits_product_key_by_position_or_delimiter(spark):
    keys = create_df(
        spark, "x string", [("AA-BB-CC-01",), ("A-B-C-D-E-F",), ("AA",), (None,)]
    )
    fixed = cleansing.split_key_fixed(keys, "x", "category", "number").drop("x")
    delimited = cleansing.split_key_delimited(keys, "x", "category", "number").drop("x")
    assert collect_rows(fixed) == [
        ("AA_BB", "CC-01"),
        ("A_B_C", "D-E-F"),
        ("AA", ""),
        (None, None),
    ]
    assert collect_rows(delimited) == [
        ("AA_BB", "CC-01-"),
        ("A_B", "C-D-E"),
        ("AA_", "--"),
        ("_", "--"),
    ]


def test_profile_b_can_split_keys_by_position(spark):
    raw_df = create_df(
        spark, feeds.PRODUCTS, [(1, "AA-BB-CC-01", "Tent", 1, "M", None, None)]
    )
    assert values(
        materialized.products(raw_df, cleansing.split_key_fixed), "prd_sls_key"
    ) == ["CC-01"]


def test_prefer_source_returns_first_known_value(spark):
    df = create_df(
        spark, "a string, b string", [("x", "y"), (U, "y"), (None, U), (U, None)]
    )
    assert values(cleansing.prefer_source(df, ["a", "b"], "c"), "c") == ["x", "y", U, U]


def test_numeric_casts_round_half_away_from_zero(spark):
    def cast(inputs, target_type, kind="string"):
        return apply_operator(
            spark, inputs, conversion.cast_columns, {"x": target_type}, kind=kind
        )

    assert cast([" 2.5 ", "-2.5", "1.005", "", None], LongType()) == [
        3,
        -3,
        1,
        None,
        None,
    ]
    assert cast(["1.005"], MONEY_TYPE) == [Decimal("1.01")]
    assert cast([Decimal("0.5")], IntegerType(), kind="decimal(9,1)") == [1]


@pytest.mark.parametrize("text", ["ten", "1e3", "2147483647.5"])
def test_invalid_numeric_cast_raises(spark, text):
    with pytest.raises(PySparkException, match="Cannot convert x to int"):
        apply_operator(spark, [text], conversion.cast_columns, {"x": IntegerType()})


def test_parses_iso_dates(spark):
    parsed = apply_operator(
        spark, [" 2024-02-29", " ", None], conversion.parse_iso_dates, ["x"]
    )
    assert parsed == [date(2024, 2, 29), None, None]
    with pytest.raises(PySparkException, match="Cannot convert x to date: 2024-2"):
        apply_operator(spark, ["2024-2"], conversion.parse_iso_dates, ["x"])


def test_lenient_int_date_parsing_matches_python_dates(spark):
    def expected_date(number):
        try:
            return date(number // 10000, number // 100 % 100, number % 100)
        except ValueError:
            return None

    numbers = [
        year * 10000 + mmdd for year in (1000, 1900, 2000, 2023) for mmdd in range(1400)
    ]
    parsed = apply_operator(
        spark, numbers, conversion.parse_int_dates, ["x"], "null", kind="int"
    )
    assert parsed == [expected_date(number) for number in numbers]


def test_placeholder_and_fractional_dates_parse_to_null(spark):
    numbers = [
        Decimal(text) for text in ("20230101", "20230101.5", "0", "-2023010", "1e15")
    ]
    parsed = apply_operator(
        spark, numbers, conversion.parse_int_dates, ["x"], kind="decimal(38,18)"
    )
    assert parsed == [date(2023, 1, 1), None, None, None, None]


def test_future_dates_and_sentinels_become_null(spark):
    days = [date(2025, 3, 2), date(2025, 3, 3)]
    cleaned = apply_operator(
        spark, days, conversion.null_future_dates, "x", days[0], kind="date"
    )
    assert cleaned == [days[0], None]
    inputs = ["0000-00-00", " ", " 0000-00-00", "soon"]
    assert apply_operator(spark, inputs, conversion.null_date_sentinels, "x") == [
        None,
        None,
        *inputs[2:],
    ]


@pytest.mark.parametrize(
    ("dates", "raw", "repaired", "lightly_cleaned"),
    [
        (NORMAL, (None, 2, 10), (20, 2, 10), (0, 2, 10)),
        (NORMAL, (25, 2, 10), (20, 2, 10), (25, 2, 10)),
        (NORMAL, (-25, 2, 10), (25, 2, 10), (25, 2, 10)),
        (NORMAL, (0, -2, -10), (20, 2, 10), (0, 2, 10)),
        (NORMAL, (1, 2**20, 2**20), (2**40, 2**20, 2**20), (1, 2**20, 2**20)),
        (NORMAL, (20, 2, None), None, (20, 2, None)),
        (NORMAL, (20, None, 10), None, (20, 0, 10)),
        ((20130109, 20130108, 20130113), (20, 2, 10), None, (20, 2, 10)),
        ((20130101, 0, 20130113), (20, 2, 10), None, (20, 2, 10)),
        (NO_DUE_DATE, (25, 2, None), (25, 2, 12), (25, 2, None)),
        (NO_DUE_DATE, (-25, 2, None), (25, 2, -12), (25, 2, None)),
        (NO_DUE_DATE, (None, 2, None), (0, 2, None), (0, 2, None)),
        (NO_DUE_DATE, (20, 2, 0), (0, 2, None), (20, 2, 0)),
        (NO_DUE_DATE, (20, 0, None), (20, 0, None), (20, 0, None)),
    ],
)
def test_cleans_order_line_measures(spark, dates, raw, repaired, lightly_cleaned):
    raw_df = lines(spark, (dates, raw))
    assert [row[-3:] for row in collect_rows(repairing.sales(raw_df))] == (
        [repaired] if repaired else []
    )
    assert [row[-3:] for row in collect_rows(light.sales(raw_df))] == [lightly_cleaned]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("rules", [repairing, materialized, light])
def test_invalid_date_raises_unless_null_mode_is_set(spark, configure, rules, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    raw_df = lines(spark, ((20130101, 20130108, 20130231), (20, 2, 10)))
    with pytest.raises(PySparkException, match="Invalid date|Impossible"):
        rules.sales(raw_df).collect()
    assert collect_rows(rules.sales(raw_df, "null"))[0][3:6] == (
        date(2013, 1, 1),
        date(2013, 1, 8),
        None,
    )


def test_invalid_date_in_filtered_out_row_does_not_raise(spark):
    raw_df = lines(
        spark, ((20130231, 20130108, 20130113), (20, 2, 10)), (NORMAL, (20, 2, 10))
    )
    valid_df = repairing.sales(raw_df.repartition(2))
    assert (
        valid_df.filter(
            "sls_order_dt IS NOT NULL AND year(sls_order_dt) = 2013"
        ).count()
        == 1
    )
