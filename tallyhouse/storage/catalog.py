"""Spark catalog namespaces that expose each layer's tables and views to SQL and dashboards."""

from pyspark.sql import SparkSession
from pyspark.sql.catalog import Table
from pyspark.sql.types import StructType

from tallyhouse.functions.text import to_sql_literal, quoted


class Namespace:
    """Registers external tables and views, and never modifies an object that it did not register.

    All its tables are external, so dropping one or changing its location leaves the files intact.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = location
        self._mark = f"Published by tallyhouse from {location}"

    def __getitem__(self, name: str) -> str:
        """Return the qualified name of a table or view."""
        return f"{quoted(self.name)}.{quoted(name)}"

    def create(self) -> None:
        """Create the namespace if it does not exist."""
        name = quoted(self.name)
        location = to_sql_literal(self.location)
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {location}")

    def registered(self) -> dict[str, Table]:
        """Return the catalog entries registered by this layer, keyed by name."""
        return {
            entry.name: entry
            for entry in self._entries()
            if entry.description == self._mark
        }

    def foreign_names(self) -> set[str]:
        """Return the names of tables and views in the namespace not registered by this layer."""
        return {
            entry.name for entry in self._entries() if entry.description != self._mark
        }

    def put_table(
        self, name: str, path: str, schema: StructType, existing: Table | None
    ) -> None:
        """Point ``name`` at ``path``. A table with the same schema stays readable throughout."""
        if (
            existing
            and existing.tableType != "VIEW"
            and self.spark.table(self[name]).schema == schema
        ):
            self.spark.sql(
                f"ALTER TABLE {self[name]} SET LOCATION {to_sql_literal(path)}"
            )
            return
        if existing:
            self.drop(existing)
        self.spark.catalog.createTable(self[name], path, "parquet", schema, self._mark)

    def put_view(self, name: str, query: str, existing: Table | None) -> None:
        """Create or replace a view."""
        if existing and existing.tableType != "VIEW":
            self.drop(existing)
        comment = to_sql_literal(self._mark)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self[name]} COMMENT {comment} AS {query}"
        )

    def drop(self, entry: Table) -> None:
        """Remove one of the ``registered`` entries from the catalog."""
        object_type = "VIEW" if entry.tableType == "VIEW" else "TABLE"
        self.spark.sql(f"DROP {object_type} {self[entry.name]}")

    def _entries(self) -> list[Table]:
        if not self.spark.catalog.databaseExists(quoted(self.name)):
            return []
        table_rows = self.spark.sql(f"SHOW TABLES IN {quoted(self.name)}").collect()
        names = [row.tableName for row in table_rows if not row.isTemporary]
        return [self.spark.catalog.getTable(self[name]) for name in names]
