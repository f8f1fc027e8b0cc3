"""Sales reports by product hierarchy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count_distinct,
    get,
    grouping_id,
    lag,
    lit,
    row_number,
    spark_partition_id,
    to_json,
    try_divide,
    when,
)

from tallyhouse.functions.ordering import descending
from tallyhouse.gold.star import Star
from tallyhouse.operators.joins import hot_keys, join_enrich
from tallyhouse.operators.sizing import small_tasks
from tallyhouse.reports.measures import mean_price, total_quantity, total_sales
from tallyhouse.storage.scratch import checkpoint_table

_HIERARCHY_LEVELS = ("category", "subcategory", "product_number")


def category_performance(star: Star) -> DataFrame:
    """Return sales, units and mean unit price by category and subcategory, highest sales first."""
    levels = ["category", "subcategory"]
    return (
        star.product_totals(levels)
        .groupBy(*levels)
        .agg(total_sales(), total_quantity(), mean_price().alias("avg_unit_price"))
        .orderBy(*descending(["total_sales"]))
    )


def sales_drilldown(star: Star) -> DataFrame:
    """Roll up sales, units and orders by category, subcategory and product.

    Depth 0 is the grand total. Each node also gets its share of its parent's sales. This uses a
    join on the parent path, as a window over siblings would put a huge subcategory into one task.
    """
    with small_tasks(star.lines):
        nodes = checkpoint_table(_aggregate_hierarchy_nodes(star))
    depth = col("depth")
    parents = nodes.filter(depth < len(_HIERARCHY_LEVELS)).select(
        _node_path(depth).alias("_parent"), col("total_sales").alias("_parent_sales")
    )
    children = nodes.withColumn("_parent", _node_path(depth - 1))
    return join_enrich(children, parents, on="_parent").select(
        "depth",
        *_HIERARCHY_LEVELS,
        "total_sales",
        "total_quantity",
        "order_count",
        try_divide("total_sales", "_parent_sales").alias("share_of_parent"),
    )


def _aggregate_hierarchy_nodes(star: Star) -> DataFrame:
    """Aggregate sales, units and distinct orders for every hierarchy node.

    Orders are counted by flagging their first line in each node, so the lines are shuffled once
    rather than once per depth. Skewed orders that would overload a task are salted across tasks
    and counted by distinct order number instead.
    """
    order_number = col("order_number")
    hot_orders = [
        key for key in hot_keys(star.lines, "order_number") if key is not None
    ]
    is_salted = order_number.isNull() | order_number.isin(hot_orders)
    window = Window.partitionBy(order_number, "_slice").orderBy(*_HIERARCHY_LEVELS)
    first_flags = [row_number().over(window) == 1]
    for level in _HIERARCHY_LEVELS:
        first_flags.append(
            first_flags[-1] | ~lag(level).over(window).eqNullSafe(col(level))
        )
    flag_cols = {
        f"_first_{n}": (flag & ~is_salted).cast("int")
        for n, flag in enumerate(first_flags)
    }
    product_totals = (
        star.sales(product=_HIERARCHY_LEVELS)
        .select(order_number, *_HIERARCHY_LEVELS, "sales_amount", "quantity", "copies")
        .withColumn("_slice", when(is_salted, spark_partition_id()))
        .withColumns(flag_cols)
        .groupBy(
            *_HIERARCHY_LEVELS,
            when(order_number.isin(hot_orders), order_number).alias("_huge"),
        )
        .agg(
            total_sales(),
            total_quantity(),
            *(F.sum(name).alias(name) for name in flag_cols),
        )
    )
    measure_cols = ("total_sales", "total_quantity")
    nodes = product_totals.rollup(*_HIERARCHY_LEVELS).agg(
        (len(_HIERARCHY_LEVELS) - bit_count(grouping_id())).alias("depth"),
        *(F.sum(name).alias(name) for name in (*measure_cols, *flag_cols)),
        (count_distinct("_huge") if hot_orders else lit(0)).alias("_huge_orders"),
    )
    order_count = get(array(*flag_cols), col("depth")) + col("_huge_orders")
    return nodes.select(
        *_HIERARCHY_LEVELS, "depth", *measure_cols, order_count.alias("order_count")
    )


def _node_path(depth: Column) -> Column:
    # Serialize the path as JSON so it works as a join key even when one of its levels is null.
    return when(depth >= 0, to_json(F.slice(array(*_HIERARCHY_LEVELS), 1, depth)))
