"""Helpers for building small tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.feeds import DELIVERIES, SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame. The schema may be a StructType, DDL string or raw table name."""
    if isinstance(schema, str):
        schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write one Parquet file using the declared schema of a raw table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table_name]), path)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every raw table to a directory and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def apply_deliveries(tables: Mapping[str, Sequence[Sequence]]) -> dict:
    """Return a copy of the tables with delivery rows appended to their corresponding feeds."""
    delivery_rows = {
        feed: [row[:-1] for row in tables[name]] for feed, name in DELIVERIES.items()
    }
    return {
        name: [*rows, *delivery_rows.get(name, [])] for name, rows in tables.items()
    }


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in df.collect()]


def collect_multiset(df: DataFrame) -> Counter:
    """Collect rows into a Counter for comparisons that ignore order but count duplicates."""
    return Counter(collect_rows(df))


def values(df: DataFrame, column: str) -> list:
    """Collect the values of one column, in the order Spark returns them."""
    return [row[column] for row in df.collect()]


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query a data directory with DuckDB and return (column, Spark type) pairs and the rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""

    def sort_key(row: Sequence) -> list:
        return [(value is None, value if value is not None else 0) for value in row]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of a reference SQL query."""
    columns, expected = run_sql(sql, data_dir)
    assert df.dtypes == columns, f"{df.dtypes} != {columns}"
    assert_same_rows(collect_rows(df), expected)


def final_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@dataclass
class JobMetrics:
    """Row and byte totals for a set of Spark jobs, plus the maximum task count of any stage."""

    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    rows_written: int = 0
    most_tasks: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Aggregate metrics for all jobs run inside the block. Metrics are populated on exit."""
    context = spark.sparkContext
    tag = uuid4().hex
    metrics = JobMetrics()
    context.addJobTag(tag)
    try:
        yield metrics
    finally:
        context.removeJobTag(tag)
    jvm_sc = context._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # In a long session Spark evicts skipped stages immediately. They add nothing to the totals.
    retained_stage_ids = filter(context.statusTracker().getStageInfo, stage_ids)
    for stage in map(jvm_sc.statusStore().lastStageAttempt, retained_stage_ids):
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()
        metrics.rows_written += stage.outputRecords()
        metrics.most_tasks = max(metrics.most_tasks, stage.numTasks())


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_ids = df.selectExpr("spark_partition_id() AS task")
    partition_sizes = values(partition_ids.groupBy("task").count(), "count")
    return max(partition_sizes) / sum(partition_sizes)
