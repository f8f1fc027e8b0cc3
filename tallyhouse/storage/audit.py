"""Audit log of every load: tables written, row counts, durations and errors."""

from dataclasses import asdict, dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

LOADED = "loaded"
FAILED = "failed"
ROLLED_BACK = "rolled_back"
"""The table had no errors, but was rolled back because another table in its layer failed."""

ALL_TABLES = "*"
"""Placeholder table name for failures that cannot be attributed to a single table."""

_AUDIT_SCHEMA = """
    layer STRING, table_name STRING, row_count BIGINT, duration_ms BIGINT, status STRING,
    error STRING, load_id STRING, started_at TIMESTAMP, layer_duration_ms BIGINT
"""


@dataclass(frozen=True)
class TableLoadResult:
    """The result of loading one table or view."""

    table_name: str
    row_count: int | None
    duration_ms: int
    status: str
    error: str | None = None


@dataclass(frozen=True)
class LoadReport:
    """The result of loading one layer."""

    layer: str
    load_id: str
    started_at: datetime
    layer_duration_ms: int
    tables: tuple[TableLoadResult, ...]


def append_audit(spark: SparkSession, path: str, report: LoadReport) -> None:
    """Append one row per table to the audit table, in a separate subdirectory for this load."""
    load_fields = asdict(report)
    rows = [
        {**load_fields, **table_fields} for table_fields in load_fields.pop("tables")
    ]
    columns = [column.split()[0] for column in _AUDIT_SCHEMA.split(",")]
    if rows:
        audit_df = spark.createDataFrame(
            pa.Table.from_pylist(rows).select(columns), _AUDIT_SCHEMA
        )
        audit_df.coalesce(1).write.parquet(f"{path}/{report.load_id}")


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    """Read the audit rows for all loads."""
    return (
        spark.read.schema(_AUDIT_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )
