"""Utilities for vectorised text processing in Spark tasks, using blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tallyhouse.functions.text import quoted

BLOCK_SIZE = 2**20
"""Bytes of text, or list items, per block. A task's working memory is a small multiple of this."""

BlockFunction = Callable[[pa.Array], Sequence]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def map_blocks(
    df: DataFrame,
    input_col: Column,
    make_block_fn: Callable[[], BlockFunction],
    result_ddl: str,
    passthrough_columns: Sequence[str] = ("doc_id",),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply a block function, returning ``passthrough_columns`` then the ``result_ddl`` columns.

    ``make_block_fn`` runs once per task. The function it creates takes a block of ``input_col`` and
    returns one array per result column. A result replaces a passthrough column of the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough = [
        quoted(name)
        for name in passthrough_columns
        if name.lower() not in result_schema.names
    ]
    schema = StructType([*df.select(*passthrough).schema, *result_schema])

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_fn = None
        for batch in batches:
            block_fn = block_fn or make_block_fn()
            for block in split_batch(batch, len(passthrough), block_size):
                *passthrough_arrays, values = block.columns
                yield pa.RecordBatch.from_arrays(
                    [*passthrough_arrays, *block_fn(values)], schema.names
                )

    input_df = df.select(*passthrough, input_col)
    return input_df.toDF(*(f"_{n}" for n in range(len(input_df.columns)))).mapInArrow(
        process_batches, schema
    )


def split_batch(
    batch: pa.RecordBatch, column: int | str, block_size: int = BLOCK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split a batch by row into blocks of about ``block_size`` bytes or items of ``column``."""
    values = batch.column(column)
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy()
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // block_size)
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated UTF-8 bytes, along with their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. The inverse of ``to_utf8_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flattened values and list offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flat values and offsets, inverting ``to_list_array``. Null lists count as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.asarray(pc.list_flatten(lists)), sizes_to_offsets(sizes)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def find_sorted(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Binary search a sorted table for each value, returning its index or -1 if not found."""
    if not len(table):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[indices] == values, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
