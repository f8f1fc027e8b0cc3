"""Test commits, versioned tables, scratch space and file layout."""

import time
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tallyhouse.session import run_concurrently
from tallyhouse.storage.commits import CommitLog
from tallyhouse.storage.scratch import checkpoint_table, create_scratch_folder
from tests.support import create_df


def create_key_value_df(spark, *rows):
    return create_df(spark, "k string, v int", rows)


def test_new_reader_sees_latest_commit(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    for commit_number in range(1, 12):
        commit_log.publish({"number": commit_number}, after=commit_log.latest())
        assert CommitLog(spark, str(tmp_path)).latest().content == {
            "number": commit_number
        }


def test_conflicting_commit_is_rejected(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    base_commit = commit_log.latest()
    commit_log.publish({"by": "first"}, after=base_commit)
    with pytest.raises(FileExistsError):
        commit_log.publish({"by": "second"}, after=base_commit)
    assert commit_log.latest().content == {"by": "first"}


def test_checkpoints_are_written_to_session_checkpoint_dir(spark):
    checkpoint_df = checkpoint_table(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        urlparse(checkpoint_dir).path in file for file in checkpoint_df.inputFiles()
    )


def test_only_local_session_falls_back_to_local_checkpoint_dir(spark, monkeypatch):
    sc, checkpoint_dirs = spark.sparkContext, []
    monkeypatch.setattr(
        type(spark.conf), "get", lambda conf, key, default=None: default
    )
    monkeypatch.setattr(sc, "setCheckpointDir", checkpoint_dirs.append)
    monkeypatch.setattr(
        sc, "getCheckpointDir", lambda: checkpoint_dirs[-1] if checkpoint_dirs else None
    )
    with monkeypatch.context() as cluster_patch, pytest.raises(
        RuntimeError, match="checkpoint.dir"
    ):
        cluster_patch.setattr(sc, "master", "yarn")
        create_scratch_folder(spark, "test")
    assert create_scratch_folder(spark, "test").startswith(f"file:{checkpoint_dirs[0]}")


def test_failing_job_cancels_concurrent_jobs(spark):
    def run_long_job():
        return spark.range(10**13, numPartitions=2).agg(F.max(xxhash64("id"))).collect()

    def run_failing_job():
        raise KeyError("first")

    start_time = time.monotonic()
    with pytest.raises(KeyError, match="first"):
        run_concurrently(spark, [run_long_job, run_failing_job])
    assert time.monotonic() - start_time < 120
    assert run_concurrently(spark, [spark.range(2).count, spark.range(3).count]) == [
        2,
        3,
    ]
