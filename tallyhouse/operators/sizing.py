"""Partition sizing that scales the number of tasks, rather than their size, with data volume."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import shuffle_partitions

# Hashed or sorted rows take dozens of times more space in memory than in Parquet.
_STORED_BYTES_PER_TASK = 8 * 2**20
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Spark reports at least this value for a source of unknown size.
_UNKNOWN_SIZE = 2**62

_PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def estimate_hash_partitions(lookup: DataFrame) -> int | None:
    """Return a lookup's partition count for a hash join, or None if it is too small to matter.

    The hash table cannot spill, so each partition targets half the usual bytes per task.
    """
    size = _max_source_size(lookup)
    if size <= _STORED_BYTES_PER_TASK // 16:
        return None
    return max(_min_partitions(lookup.sparkSession), 2 * size // _STORED_BYTES_PER_TASK)


def estimate_partitions(table: DataFrame) -> int:
    """Estimate a partition count from the largest source, with the session's count as a minimum."""
    num_partitions = _max_source_size(table) // _STORED_BYTES_PER_TASK
    return max(_min_partitions(table.sparkSession), num_partitions)


def estimate_numbering_partitions(table: DataFrame) -> int:
    """Estimate partitions for a view's row numbering, at quarter size since ranges are uneven."""
    num_partitions = 4 * _max_source_size(table) // _STORED_BYTES_PER_TASK
    return max(_min_partitions(table.sparkSession), num_partitions)


@contextmanager
def small_tasks(table: DataFrame) -> Iterator[None]:
    """Temporarily tune scan and shuffle partition sizes for the sources of ``table``.

    Unlike ``repartition``, this preserves the partial aggregation that mitigates key skew. It
    overrides the session config within the block, so it is not thread-safe and must not be used
    while another thread reads CSV extracts. Partition sizes never exceed the session's settings.
    """
    spark = table.sparkSession
    max_bytes = 2 * _STORED_BYTES_PER_TASK
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        key: min(as_bytes(spark.conf.get(key)), max_bytes)
        for key in _PARTITION_SIZE_CONFS
    }
    original_conf = {
        key: spark.conf.get(key, None) for key in (*overrides, _INITIAL_PARTITIONS_CONF)
    }
    overrides[_INITIAL_PARTITIONS_CONF] = estimate_partitions(table)
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _min_partitions(spark: SparkSession) -> int:
    return max(
        shuffle_partitions(spark),
        int(spark.conf.get(_INITIAL_PARTITIONS_CONF, None) or 0),
    )


def _max_source_size(table: DataFrame) -> int:
    leaves = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (leaves.apply(n).stats().sizeInBytes() for n in range(leaves.size()))
    return max((size for size in sizes if size < _UNKNOWN_SIZE), default=0)
