"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.storage.files import Folder, OwnedFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a directory that is shared by all executors and deleted on application exit."""
    return _create_owned_folder(spark, label).path


def checkpoint_table(rows: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Materialize ``rows`` to shared storage and return a DataFrame with truncated lineage.

    The checkpoint survives executor loss. Using Parquet also enables column pruning and gives
    Spark accurate size statistics. With ``free_shuffles``, Spark deletes the upstream shuffle files
    immediately instead of waiting for garbage collection.

    The checkpoint is deleted when the innermost ``scratch_scope`` exits, or else on application exit.
    """
    table = WorkingTable()
    if scope := _scope.get():
        scope.callback(table.release)
    if not free_shuffles:
        return table.replace(rows)
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return table.replace(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_tables(*dfs: DataFrame) -> list[DataFrame]:
    """Like ``checkpoint_table``, but write all DataFrames in one job to reuse shared shuffles."""
    spark = dfs[0].sparkSession
    folder = _create_owned_folder(spark, "tables")
    if scope := _scope.get():
        scope.callback(folder.discard)
    path = f"{folder.path}/rows"
    # Columns with the same name may differ in type, so give each DataFrame unique column names.
    renamed_dfs = [
        df.toDF(*(f"c{n}_{i}" for i in range(len(df.columns))))
        for n, df in enumerate(dfs)
    ]
    tagged_dfs = (df.withColumn("part", lit(n)) for n, df in enumerate(renamed_dfs))
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    # Allow more writers than output partitions so Spark skips sorting by the partition column.
    previous_value = spark.conf.get(_MAX_CONCURRENT_WRITERS_CONF)
    spark.conf.set(_MAX_CONCURRENT_WRITERS_CONF, len(dfs) + 1)
    try:
        union_df.write.parquet(path, partitionBy="part", compression="zstd")
    finally:
        spark.conf.set(_MAX_CONCURRENT_WRITERS_CONF, previous_value)
    entry_names = Folder(spark, path).names()

    def read_partition(n: int) -> DataFrame:
        paths = [f"{path}/{name}" for name in entry_names if name == f"part={n}"]
        return spark.read.schema(renamed_dfs[n].schema).parquet(*paths)

    return [read_partition(n).toDF(*df.columns) for n, df in enumerate(dfs)]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the checkpoints ``checkpoint_table`` created in the block or function.

    Use a ``WorkingTable`` for results that must outlive the scope.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


class WorkingTable:
    """Checkpoints iteration state to shared storage, retaining only the latest version."""

    def __init__(self) -> None:
        self._folder: OwnedFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, which may depend on the previous version, then delete that version."""
        spark = rows.sparkSession
        folder = _create_owned_folder(spark, "table")
        rows.write.parquet(f"{folder.path}/rows")
        self.release()
        self._folder = folder
        return spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")

    def release(self) -> None:
        """Delete the stored version. Call this only when it has no remaining readers."""
        if self._folder is not None:
            self._folder.discard()
        self._folder = None


def checkpoint_in_order(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint_table``, but preserve row order at the cost of column pruning."""
    sc = rows.sparkSession.sparkContext
    root = _checkpoint_root(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return rows.checkpoint()


def _create_owned_folder(spark: SparkSession, label: str) -> OwnedFolder:
    folder = OwnedFolder(spark, _checkpoint_root(spark), f"tallyhouse-{label}")
    folder.discard_on_exit()
    return folder


def _checkpoint_root(spark: SparkSession) -> str:
    if configured_dir := spark.conf.get("spark.checkpoint.dir", None):
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()
