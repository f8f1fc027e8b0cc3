"""Dense surrogate keys: 1 to N in a given order, without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from tallyhouse.functions.ordering import ascending, sort_key_sql, with_tie_breakers
from tallyhouse.functions.text import quoted
from tallyhouse.operators.sizing import estimate_partitions
from tallyhouse.storage.scratch import checkpoint_in_order, checkpoint_table

# monotonically_increasing_id() is the partition ID times this, plus the row index in the partition.
IDS_PER_PARTITION = 2**33
# Use several key ranges per partition to balance partition sizes.
RANGES_PER_PARTITION = 8
# Large sequences are exploded in blocks of this many elements to bound the array size.
_BLOCK_SIZE = 2**16


def add_surrogate_key(
    table: DataFrame,
    order_by: Sequence[str],
    key_col: str,
    first: int = 1,
    in_order: bool = False,
) -> DataFrame:
    """Prepend a gapless surrogate key, ordered by ``order_by`` and then by the remaining columns.

    Rows are globally sorted and checkpointed with their index within each partition. The key is
    that index offset by the row counts of the preceding partitions. Checkpointing fixes the sort's
    sampled partition bounds, so keys are stable across readers and retries.

    The input partition ID is the last sort key. It spreads large numbers of duplicate rows across
    tasks and, unlike a random salt, is deterministic across task retries.

    With ``in_order``, rows are also returned in key order, so callers can skip a second sort.
    """
    checkpoint = checkpoint_in_order if in_order else checkpoint_table
    indexed = checkpoint(
        table.withColumn("_origin", spark_partition_id())
        .orderBy(*ascending(with_tie_breakers(order_by, table.columns)), "_origin")
        .drop("_origin")
        .withColumn("_id", monotonically_increasing_id())
    )
    partition_id = f"CAST(_id div {IDS_PER_PARTITION} AS INT)"
    sizes = dict(indexed.groupBy(expr(partition_id)).count().collect())
    first_keys = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=first
    )
    first_key = f"array({', '.join(f'{key}L' for key in first_keys)})[{partition_id}]"
    key = f"{first_key} + _id % {IDS_PER_PARTITION} AS {quoted(key_col)}"
    return indexed.selectExpr(key, *map(quoted, table.columns))


def surrogate_key_sql(
    query: str,
    columns: Sequence[str],
    order_by: Sequence[str],
    key_col: str,
    num_ranges: int,
) -> str:
    """Return the SQL equivalent of ``add_surrogate_key``, for views that cannot checkpoint.

    Duplicate rows are first collapsed into counts, then exploded at the end in blocks spread across
    tasks. The distinct rows with the smallest hashes are the boundaries of at most ``num_ranges``
    sort ranges, and each row is assigned to a range by binary search. The boundaries depend only on
    the data, so the range counts and the row numbering within ranges are always consistent.

    The partition count depends on ``num_ranges``, not on the reader's session. Rows are shuffled by
    the join to their range offsets, so a query that does not select the key skips that shuffle.
    """
    select_list = ", ".join(map(quoted, columns))
    sort_cols = with_tie_breakers(order_by, columns)
    search_steps = ", ".join(
        str(1 << bit) for bit in reversed(range(max(num_ranges - 1, 1).bit_length()))
    )
    num_partitions = max(num_ranges // RANGES_PER_PARTITION, 1)
    return f"""
        WITH counted AS (
            SELECT {select_list}, count(*) AS _copies FROM ({query}) GROUP BY ALL
        ),
        comparable AS (SELECT *, {sort_key_sql(sort_cols)} AS _order FROM counted),
        fences AS (
            SELECT sort_array(collect_list(_order))
            -- Using _copies keeps this aggregate the same as the others, so they share a shuffle.
            FROM (SELECT _order FROM comparable WHERE _copies > 0
                  ORDER BY xxhash64(_order), _order LIMIT {num_ranges - 1})
        ),
        ranged AS (
            SELECT {select_list}, _copies, aggregate(
                array({search_steps}), 0, (below, step) ->
                IF(try_element_at(_fences, below + step) < _order, below + step, below)) AS _range
            FROM (SELECT *, (SELECT * FROM fences) AS _fences FROM comparable)
        ),
        offsets AS (
            SELECT /*+ REPARTITION({num_partitions}, _range) */ _range,
                   sum(sum(_copies)) OVER (ORDER BY _range) - sum(_copies) AS _before
            FROM ranged GROUP BY _range
        ),
        numbered AS (
            SELECT /*+ SHUFFLE_HASH(offsets) */ {select_list}, _copies,
                   _before - _copies + sum(_copies) OVER (
                       PARTITION BY _range
                       ORDER BY {", ".join(f"{quoted(column)} NULLS LAST" for column in sort_cols)}
                       ROWS UNBOUNDED PRECEDING) AS _previous
            FROM ranged LEFT JOIN offsets USING (_range)
        ),
        blocks AS (
            SELECT /*+ REPARTITION({num_partitions}, _block) */ *, xxhash64({select_list}, _skipped) AS _block
            FROM numbered LATERAL VIEW explode(sequence(0L, _copies - 1, {_BLOCK_SIZE}L)) AS _skipped
        )
        SELECT _previous + _copy AS {quoted(key_col)}, {select_list}
        FROM blocks
        LATERAL VIEW explode(sequence(_skipped + 1, least(_skipped + {_BLOCK_SIZE}, _copies))) AS _copy
    """


def explode_range(
    table: DataFrame, first: str, last: str, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, for any range size."""
    blocks = table.withColumn(first, explode(sequence(first, last, lit(_BLOCK_SIZE))))
    numbers = sequence(first, least(last, col(first) + (_BLOCK_SIZE - 1)))
    return (
        blocks.repartition(estimate_partitions(table), *table.columns)
        .withColumn(output_col, explode(numbers))
        .drop(first, last)
    )
