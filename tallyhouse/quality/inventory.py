"""Inventory of the warehouse tables and views registered in the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.catalog import Table

from tallyhouse.functions.text import to_sql_literal
from tallyhouse.storage.warehouse import Warehouse


def table_inventory(warehouse: Warehouse) -> DataFrame:
    """List every published table and view with its layer, table type and current row count."""
    warehouse.attach()
    count_queries = [
        _build_count_query(layer, table, namespace[name])
        for layer, namespace in warehouse.namespaces.items()
        for name, table in namespace.registered().items()
    ]
    if not count_queries:
        raise LookupError(f"Nothing has been loaded into {warehouse.root}")
    return warehouse.spark.sql(" UNION ALL ".join(count_queries))


def _build_count_query(layer: str, table: Table, qualified_name: str) -> str:
    return f"""
        SELECT {to_sql_literal(table.catalog)} AS table_catalog,
               {to_sql_literal(layer)} AS table_schema,
               {to_sql_literal(table.name)} AS table_name,
               {to_sql_literal("VIEW" if table.tableType == "VIEW" else "BASE TABLE")} AS table_type,
               count(*) AS row_count
        FROM {qualified_name}
    """
