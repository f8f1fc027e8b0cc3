"""Headline business KPIs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct

from tallyhouse.gold.star import Star
from tallyhouse.operators.selection import union_all
from tallyhouse.reports.measures import mean, total


def kpi_report(star: Star) -> DataFrame:
    """Return six KPIs as ``measure_name`` and ``measure_value`` rows, scanning each table once.

    Products are counted by distinct name and customers by dimension row, with or without sales.
    """
    sales_measures = {
        "Total Sales": total("sales_amount"),
        "Total Quantity": total("quantity"),
        "Average Price": mean("price"),
        "Total Orders": count_distinct("order_number"),
    }
    return union_all(
        [
            _aggregate_measures(star.sales(), sales_measures),
            _aggregate_measures(
                star.products, {"Total Products": count_distinct("product_name")}
            ),
            _aggregate_measures(star.customers, {"Total Customers": count("*")}),
        ]
    )


def _aggregate_measures(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    aggregated_df = df.agg(
        *(expr.cast("double").alias(name) for name, expr in measures.items())
    )
    return aggregated_df.unpivot([], list(measures), "measure_name", "measure_value")
