"""Test estimates against exact results, algorithms against brute force, models on holdout data."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tallyhouse.analytics import queries
from tallyhouse.analytics.baskets import frequent_itemsets
from tallyhouse.analytics.identity import resolve_identity_groups
from tallyhouse.analytics.retention import repeat_purchase_scores
from tallyhouse.definitions import sql_definition
from tallyhouse.operators.clustering import k_means
from tallyhouse.operators.graph import connected_components
from tallyhouse.silver import repairing
from tallyhouse.sources import feeds
from tallyhouse.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_multiset,
    create_df,
    collect_rows,
    run_sql,
    values,
    write_tables,
)

CUTOFF = date(2024, 9, 1)


def load_reference_df(name, data_dir):
    columns, rows = run_sql(sql_definition(name), data_dir)
    return pd.DataFrame(rows, columns=[column for column, _ in columns], dtype=object)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, folder):
    sales = load_reference_df("silver_sales_a", folder)
    period = sales.sls_order_dt.map(lambda day: f"{day:%Y-%m}" if day else "undated")
    sales_by_period = {"all": sales, **dict(iter(sales.groupby(period)))}
    estimates = collect_rows(queries.approx_monthly_kpis(spark, folder))
    assert sorted(row[0] for row in estimates) == sorted(sales_by_period)
    for period_name, line_count, *approx_counts in estimates:
        assert line_count == len(sales_by_period[period_name])
        for estimate, column in zip(
            approx_counts, ["sls_ord_num", "sls_cust_id", "sls_prd_key"]
        ):
            exact_count = sales_by_period[period_name][column].nunique()
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_percentile_rank_error_is_within_half_a_point(spark, folder):
    sales = load_reference_df("silver_sales_a", folder)[
        ["sls_cust_id", "sls_order_dt", "sls_sales"]
    ].dropna()
    year = sales.sls_order_dt.map(lambda day: day.year)
    customer_spend = sales.groupby([year, "sls_cust_id"]).sls_sales.sum()
    estimates = queries.approx_customer_spend_quantiles(spark, folder).collect()
    assert len(estimates) == 5 * year.nunique()
    for row in estimates:
        annual_spend = customer_spend[row.year]
        assert row.customer_count == len(annual_spend) and row.approx_spend in set(
            annual_spend
        )
        assert (annual_spend < row.approx_spend).mean() * 100 <= row.percentile + 0.5
        assert (annual_spend <= row.approx_spend).mean() * 100 >= row.percentile - 0.5


def test_finds_best_sellers_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    counts = Counter({"hot": 30_000, "just in": 500, "just out": 399, "": 600})
    counts.update(f"tail {n}" for n in range(100_000 - counts.total()))
    keys = [*counts.elements(), *[None] * 5000]
    random.Random(1).shuffle(keys)
    rows = [("O", key, 1, None, None, None, 1, 1, 1) for key in keys]
    data_dir = write_tables(tmp_path, {feeds.SALES: rows})
    best_sellers = queries.approx_best_sellers(spark, data_dir).collect()
    assert {row.product_number for row in best_sellers} == {"hot", "just in", ""}
    for row in best_sellers:
        assert row.total_lines == 100_000
        assert abs(row.approx_lines - counts[row.product_number]) <= 100


def test_identity_resolution_groups_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(1000, 2000), 150)
    chain_rows = [
        (cust_id, str(pair)) for pair in itertools.pairwise(chain) for cust_id in pair
    ]
    star_rows = [
        (cust_id, " hub" if cust_id % 2 else "hub ") for cust_id in range(3000, 3500)
    ]
    isolated_rows = [
        (1, " "),
        (2, " "),
        (3, None),
        (4, None),
        (5, "HUB"),
        (None, "hub"),
    ]
    groups = resolve_identity_groups(
        create_df(
            spark, "cst_id long, cst_key string", chain_rows + star_rows + isolated_rows
        )
    )
    assert sorted(collect_rows(groups)) == [
        *((cust_id, cust_id, 1) for cust_id in range(1, 6)),
        *((cust_id, min(chain), 150) for cust_id in sorted(chain)),
        *((cust_id, 3000, 500) for cust_id, _ in star_rows),
    ]


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(3)
    orders = {str(n): rng.choices("aAbcdé", k=rng.randrange(1, 8)) for n in range(120)}
    counts = Counter(
        subset
        for items in orders.values()
        for size in range(2, 7)
        for subset in itertools.combinations(sorted(set(items)), size)
    )
    rows = [(order, item) for order, items in orders.items() for item in items]
    rows += [("0", f"rare {n}") for n in range(300)] + [
        (None, "a"),
        ("no product", None),
    ]
    assert_same_rows(
        collect_rows(
            frequent_itemsets(
                create_df(spark, "sls_ord_num string, sls_prd_key string", rows)
            )
        ),
        [
            ("|".join(items), len(items), n, n / 120)
            for items, n in counts.items()
            if n >= 5
        ],
    )


def test_frequent_itemsets_handle_order_with_every_frequent_product(spark):
    pairs = [(f"{2 * n:04}", f"{2 * n + 1:04}") for n in range(400)]
    rows = [(f"{pair} {n}", item) for pair in pairs for n in range(4) for item in pair]
    rows += [("huge", item) for pair in pairs for item in pair]
    itemsets = frequent_itemsets(
        create_df(spark, "sls_ord_num string, sls_prd_key string", rows)
    )
    assert_same_rows(
        collect_rows(itemsets), [("|".join(pair), 2, 5, 5 / 1601) for pair in pairs]
    )


@pytest.mark.parametrize(("last_day", "rows"), [(20231231, 0), (20240101, 12)])
def test_forecast_requires_thirteen_months_of_history(spark, tmp_path, last_day, rows):
    tables = {
        feeds.PRODUCTS: [(1, "AA-BB-P", "Tent", 1, "M", None, None)],
        feeds.SALES: [
            ("O", "P", 1, day, day, day, 5, 1, 5) for day in (20230131, last_day)
        ],
    }
    assert (
        queries.monthly_sales_forecast(spark, write_tables(tmp_path, tables)).count()
        == rows
    )


def within_cluster_sum_of_squares(points, labels):
    """Return the sum of squared distances from standardized points to their cluster centroids."""
    scaled = (points - points.mean(0)) / np.where(points.std(0) > 0, points.std(0), 1)
    return sum(
        scaled[labels == label].var(0).sum() * sum(labels == label)
        for label in set(labels)
    )


@pytest.mark.parametrize(
    "points",
    [
        np.random.default_rng(4).normal(size=(8, 2)),
        np.array([[0.0, 1], [1e-4, 1], [100, 1], [100, 1], [100, 1]]),
    ],
)
def test_k_means_cost_is_near_brute_force_optimum(spark, points):
    df = create_df(spark, "x double, y double", points.tolist())
    clustered = np.array(collect_rows(k_means(df, [col("x"), col("y")], 3, "cluster")))
    assignments = itertools.product(range(3), repeat=len(points))
    min_cost = min(
        within_cluster_sum_of_squares(points, np.array(labels))
        for labels in assignments
    )
    assert set(clustered[:, 2]) == {0, 1, 2}
    assert (
        within_cluster_sum_of_squares(clustered[:, :2], clustered[:, 2])
        <= 1.2 * min_cost + 1e-20
    )


def test_rfm_segments_are_converged_deterministic_and_ordered_by_spend(
    spark, configure, folder
):
    result = queries.customer_rfm_clusters(spark, folder)
    customers = result.toPandas().set_index("customer_id").sort_index()
    sales = load_reference_df("silver_sales_a", folder).dropna(
        subset=["sls_cust_id", "sls_order_dt"]
    )
    by_customer = sales.groupby("sls_cust_id")
    latest_date = sales.sls_order_dt.max()
    assert list(customers.recency_days) == [
        (latest_date - day).days for day in by_customer.sls_order_dt.max()
    ]
    assert list(customers.frequency) == list(by_customer.sls_ord_num.nunique())
    assert list(customers.monetary) == list(by_customer.sls_sales.sum())

    log_features = np.log1p(customers.drop(columns="segment"))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(customers.segment).mean().to_numpy()
    nearest_centroid = ((points.to_numpy()[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (
        len(centroids) == 3 and (nearest_centroid == customers.segment).mean() >= 0.95
    )
    assert customers.groupby("segment").monetary.mean().is_monotonic_increasing
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert collect_multiset(
        queries.customer_rfm_clusters(spark, folder)
    ) == collect_multiset(result)


def area_under_curve(scores, labels):
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def test_scores_outperform_recency_baseline_without_data_leakage(spark, sample_dir):
    scored = (
        queries.repeat_purchase_scores(spark, sample_dir)
        .toPandas()
        .sort_values("customer_id")
    )
    recency_auc = area_under_curve(
        pd.to_datetime(scored.last_order_date), scored.bought_again
    )
    assert area_under_curve(scored.score, scored.bought_again) > recency_auc
    assert abs(scored.score.mean() - scored.bought_again.mean()) < 0.15

    sales = repairing.sales(read_table(spark, sample_dir, feeds.SALES))
    pre_cutoff_scores = repeat_purchase_scores(
        sales.where(col("sls_order_dt") < CUTOFF), CUTOFF
    )
    assert values(pre_cutoff_scores.orderBy("customer_id"), "score") == pytest.approx(
        list(scored.score)
    )


@pytest.mark.parametrize("buyers", ["sampled", "regular"])
def test_model_trains_on_history_shorter_than_prediction_horizon(
    spark, sample_dir, buyers
):
    start, rng = date(2024, 3, 10), random.Random(3)
    if buyers == "sampled":
        sales = repairing.sales(read_table(spark, sample_dir, feeds.SALES))
    else:
        days = [start + timedelta(days=n) for n in range(360)]
        rates = enumerate([0.003, 0.02, 0.04] * 450)
        rows = [
            (cust_id, day)
            for cust_id, rate in rates
            for day in days
            if rng.random() < rate
        ]
        sales = create_df(spark, "sls_cust_id long, sls_order_dt date", rows)
    scored = repeat_purchase_scores(
        sales.where(col("sls_order_dt") >= start), CUTOFF
    ).toPandas()
    recency_auc = area_under_curve(
        pd.to_datetime(scored.last_order_date), scored.bought_again
    )
    assert len(scored) > 1000
    assert area_under_curve(scored.score, scored.bought_again) > recency_auc - 0.02
    assert abs(scored.score.mean() - scored.bought_again.mean()) < 0.15


def test_prediction_horizon_starts_on_cutoff_date(spark):
    day_before = date(2024, 8, 31)
    rows = [
        (1, day_before),
        (1, CUTOFF),
        (2, day_before),
        (2, date(2025, 2, 27)),
        (3, day_before),
    ]
    rows += [(3, date(2025, 2, 28)), (4, CUTOFF), (5, None), (None, day_before)]
    sales = create_df(spark, "sls_cust_id long, sls_order_dt date", rows)
    scored = sorted(collect_rows(repeat_purchase_scores(sales, CUTOFF)))
    assert [row[:3] for row in scored] == [
        (1, day_before, True),
        (2, day_before, True),
        (3, day_before, False),
    ]
    assert all(0 < row[3] < 1 for row in scored)


def purchases_by_customer(data_dir, condition="true"):
    customer_ids = set(load_reference_df("dim_customers_a", data_dir).customer_id)
    products_by_key = defaultdict(set)
    for product_number in filter(
        None, load_reference_df("dim_products_a", data_dir).product_number
    ):
        products_by_key[product_number.strip(" ").upper()].add(product_number)
    sales_sql = f"SELECT sls_cust_id, upper(trim(sls_prd_key, ' ')) FROM {feeds.SALES}"
    purchases = defaultdict(set)
    for cust_id, product_key in run_sql(f"{sales_sql} WHERE {condition}", data_dir)[1]:
        if cust_id in customer_ids and product_key is not None:
            purchases[cust_id] |= (
                products_by_key[product_key] | products_by_key[product_key[6:]]
            )
    return purchases


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (queries.approx_monthly_kpis, [("all", 0, 0, 0, 0)]),
        (queries.approx_customer_spend_quantiles, []),
        (queries.approx_best_sellers, []),
        (queries.customer_rfm_clusters, []),
        (queries.monthly_sales_forecast, []),
        (queries.repeat_purchase_scores, []),
    ],
)
def test_analytics_queries_handle_empty_input(spark, empty_dir, job, expected):
    assert collect_rows(job(spark, empty_dir)) == expected


def test_iterative_jobs_clean_up_unreferenced_scratch_tables(
    spark, tmp_path, monkeypatch
):
    # Other applications may be writing to the session's checkpoint directory.
    monkeypatch.setattr(
        "tallyhouse.storage.scratch._checkpoint_root", lambda _: str(tmp_path)
    )

    def count_retained_tables(job):
        existing_paths = set(tmp_path.iterdir())
        assert job().count() > 0
        return len(set(tmp_path.iterdir()) - existing_paths)

    edges = spark.range(1, 9).selectExpr("id AS node", "id - 1 AS smaller")
    assert count_retained_tables(lambda: connected_components(edges)) == 1
    sales = create_df(
        spark,
        "sls_ord_num int, sls_prd_key string",
        itertools.product(range(5), "abcd"),
    )
    # One table of frequent products, plus one each for itemsets of size two, three and four.
    assert count_retained_tables(lambda: frequent_itemsets(sales)) == 4
