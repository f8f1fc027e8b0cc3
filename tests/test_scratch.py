"""Test that a scratch scope deletes only its own checkpoints on exit."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import WorkingTable, checkpoint_table, scratch_scope


def is_stored(table):
    return Path(urlparse(table.inputFiles()[0]).path).exists()


def test_scope_deletes_only_its_own_checkpoints(spark):
    before_scope_df = checkpoint_table(spark.range(3))
    with scratch_scope():
        outer_df = checkpoint_table(before_scope_df)
        with scratch_scope():
            inner_df = checkpoint_table(outer_df, free_shuffles=True)
            result_df = WorkingTable().replace(inner_df)
        assert is_stored(outer_df) and not is_stored(inner_df)
    after_scope_df = checkpoint_table(result_df)
    assert all(
        map(is_stored, (before_scope_df, result_df, after_scope_df))
    ) and not is_stored(outer_df)
    assert after_scope_df.count() == 3


def test_concurrent_jobs_share_scope(spark):
    with scratch_scope():
        checkpoint_dfs = run_concurrently(
            spark, [lambda: checkpoint_table(spark.range(3))] * 2
        )
        assert all(map(is_stored, checkpoint_dfs))
    assert not any(map(is_stored, checkpoint_dfs))


def test_scope_deletes_checkpoints_on_failure(spark):
    with pytest.raises(KeyError), scratch_scope():
        checkpoint_df = checkpoint_table(spark.range(3))
        raise KeyError
    assert not is_stored(checkpoint_df)
