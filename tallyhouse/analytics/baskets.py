"""Frequent itemset mining on orders using pattern growth (Han et al., SIGMOD 2000).

Implemented with aggregations and joins because MLlib's FP-growth serialises its trees recursively,
so a single order with a few hundred frequent products can crash an executor.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    size,
    sort_array,
    to_json,
    try_divide,
)

from tallyhouse.operators.joins import join_star
from tallyhouse.operators.selection import union_all
from tallyhouse.operators.sizing import small_tasks
from tallyhouse.storage.scratch import WorkingTable, checkpoint_table


def frequent_itemsets(
    sales: DataFrame, min_orders: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return all itemsets of two or more products that meet ``min_orders`` and ``min_support``.

    Infrequent products cannot belong to a frequent itemset and are pruned before baskets are built.
    The number of frequent products is at most the mean order size divided by ``min_support``. This
    bounds the size and processing cost of each basket, regardless of order size or data volume.
    """
    with small_tasks(sales):
        return _mine_frequent_itemsets(sales, min_orders, min_support)


def _mine_frequent_itemsets(
    sales: DataFrame, min_orders: int, min_support: Fraction
) -> DataFrame:
    working_table = WorkingTable()
    items = working_table.replace(
        sales.selectExpr("sls_ord_num AS basket", "sls_prd_key AS product")
        .dropna()
        .distinct()
    )
    num_orders = items.select("basket").distinct().count()
    min_count = max(min_orders, math.ceil(num_orders * min_support))
    frequent_items = checkpoint_table(
        items.groupBy("product").count().filter(col("count") >= min_count)
    )
    baskets = (
        join_star(items, {"product": frequent_items})
        .groupBy("basket")
        .agg(sort_array(collect_list("product")).alias("rest"))
        .selectExpr(
            "CAST(array() AS ARRAY<STRING>) AS members", "rest", "1L AS order_count"
        )
    )
    return union_all(_iter_itemsets_by_size(baskets, min_count, working_table)).select(
        concat_ws("|", "members", "product").alias("products"),
        (size("members") + 1).alias("set_size"),
        "order_count",
        try_divide("order_count", lit(num_orders)).alias("support"),
    )


def _iter_itemsets_by_size(
    baskets: DataFrame, min_count: int, working_table: WorkingTable
) -> Iterator[DataFrame]:
    """Yield frequent itemsets by increasing size, as a ``members`` prefix plus one ``product``.

    Each row of ``baskets`` represents ``order_count`` orders that contain ``members`` and whose
    remaining candidate extensions, later in sort order, are exactly the products in ``rest``.
    """
    while True:
        baskets = working_table.replace(_extend_itemsets(baskets))
        itemsets = checkpoint_table(
            _sum_order_counts(
                baskets.withColumn("product", explode("rest")), "members", "product"
            ).filter(col("order_count") >= min_count)
        )
        yield itemsets
        extensions = (
            itemsets.groupBy(to_json("members").alias("key"))
            .agg(collect_list("product").alias("frequent"))
            .filter(size("frequent") > 1)
        )
        if extensions.isEmpty():
            working_table.release()
            return
        baskets = join_star(
            baskets.withColumn("key", to_json("members")), {"key": extensions}
        )
        baskets = baskets.withColumn("rest", array_intersect("rest", "frequent"))


def _extend_itemsets(baskets: DataFrame) -> DataFrame:
    """Extend ``members`` by each product in ``rest``, keeping the suffix as the new ``rest``."""
    extended_df = (
        baskets.selectExpr("*", "posexplode(rest) AS (place, product)")
        .filter("place < size(rest) - 1")
        .selectExpr(
            "array_append(members, product) AS members",
            "slice(rest, place + 2, size(rest)) AS rest",
            "order_count",
        )
    )
    return _sum_order_counts(extended_df, "members", "rest")


def _sum_order_counts(baskets: DataFrame, *keys: str) -> DataFrame:
    return baskets.groupBy(*keys).agg(F.sum("order_count").alias("order_count"))
