"""Test exactly-once processing in incremental loads and streams across restarts and reruns."""

import os
import time
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tallyhouse.definitions import sql_definition
from tallyhouse.incremental import queries as incremental
from tallyhouse.sources import feeds
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming import jobs
from tallyhouse.streaming import queries as streaming
from tests.odd_rows import FIRST, EDGE_CASE_ROWS
from tests.support import (
    assert_matches_sql,
    values,
    write_rows,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "deliveries"),
    [
        (incremental.merged_customers, feeds.CUSTOMER_DELIVERIES),
        (incremental.merged_products, feeds.PRODUCT_DELIVERIES),
        (incremental.refreshed_monthly_sales, feeds.SALES_DELIVERIES),
    ],
)
def test_rerun_applies_only_new_deliveries(spark, odd_dir, tmp_path, job, deliveries):
    table_root = str(tmp_path / "table")
    first_delivery = [row for row in EDGE_CASE_ROWS[deliveries] if row[-1] == FIRST]
    job(
        spark,
        write_tables(
            tmp_path / "early", {**EDGE_CASE_ROWS, deliveries: first_delivery}
        ),
        table_root,
    )

    deliveries_only_dir = write_tables(
        tmp_path / "late", {deliveries: EDGE_CASE_ROWS[deliveries]}
    )
    job(spark, deliveries_only_dir, table_root)
    files_before_rerun = set(Path(table_root).rglob("*"))
    result = job(spark, deliveries_only_dir, table_root)

    assert_matches_sql(result, sql_definition(job.__name__), odd_dir)
    assert set(Path(table_root).rglob("*")) == files_before_rerun


class IncrementalSource:
    """A test data directory where one table receives its rows one file at a time."""

    def __init__(self, folder, table):
        self.folder, self.table = folder, table
        (folder / f"{table}.parquet").mkdir(parents=True)
        for name in EDGE_CASE_ROWS.keys() - {table}:
            write_rows(folder / f"{name}.parquet", name, EDGE_CASE_ROWS[name])

    def deliver(self, part, of, days_ago=0):
        path = self.folder / f"{self.table}.parquet" / f"part-{part}.parquet"
        write_rows(path, self.table, EDGE_CASE_ROWS[self.table][part::of])
        os.utime(path, (time.time() - days_ago * 86_400,) * 2)
        return str(self.folder)


STREAMS = [
    (streaming.stream_csv_sales, feeds.LANDED_RECORDS, "typed_sales_records"),
    (streaming.stream_latest_customers, feeds.CUSTOMERS, "latest_customers"),
    (streaming.stream_fact_sales, feeds.SALES, "fact_sales_a"),
    (streaming.stream_country_month_sales, feeds.SALES, "country_month_sales"),
]


def test_streaming_aggregation_raises_on_invalid_due_date(spark, tmp_path):
    invalid_row = ("O", "P", 1, 20250201, 20250202, 20250231, 1, 1, 1)
    data_dir = write_tables(tmp_path, {**EDGE_CASE_ROWS, feeds.SALES: [invalid_row]})
    with pytest.raises(PySparkException, match="FEBRUARY 31"):
        streaming.stream_country_month_sales(spark, data_dir)


def test_upsert_result_is_independent_of_micro_batch_size(spark, odd_dir, tmp_path):
    source = IncrementalSource(tmp_path / "data", feeds.CUSTOMERS)
    for part in (2, 1, 0):
        source.deliver(part, of=3)
    stream_df = stream_table(
        spark, str(source.folder), feeds.CUSTOMERS, bytes_per_batch=1
    )
    job = jobs.upsert_customers(stream_df, str(tmp_path / "stream"))
    assert_matches_sql(job.drain(), sql_definition("latest_customers"), odd_dir)
    assert job.query.lastProgress["batchId"] == 2


def test_running_stream_processes_new_files(spark, tmp_path):
    source = IncrementalSource(tmp_path / "data", feeds.CUSTOMERS)
    stream_df = stream_table(spark, str(source.folder), feeds.CUSTOMERS)
    job = jobs.upsert_customers(
        stream_df, str(tmp_path / "stream"), interval="200 milliseconds"
    )
    try:
        assert job.read().count() == 0
        staged_file = tmp_path / "draft.parquet"
        write_rows(
            staged_file,
            feeds.CUSTOMERS,
            [(1, "K1", " Jon", "Lee", "S", "M", date(2024, 1, 1))],
        )
        (source.folder / f"{feeds.CUSTOMERS}.parquet" / "new.parquet").hardlink_to(
            staged_file
        )
        # The first call may return based on a directory listing that began before the file existed.
        for _ in range(2):
            job.query.processAllAvailable()
        assert values(job.read(), "cst_firstname") == ["Jon"]
    finally:
        job.query.stop()
