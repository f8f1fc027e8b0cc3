"""Bloom filters that identify rows with no match in another table, without shuffling those rows.

The filter is stored as a table. Each key sets a few bits in one of a fixed number of words, so it
can be broadcast regardless of the key count. There are no false negatives, but the false positive
rate grows as the filter fills, so it must be followed by an exact join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from tallyhouse.functions.text import quoted

_WORDS = 2**19
# Offsets into a key's hash. The bits at each offset select one bit in the key's word.
_BIT_SHIFTS = (32, 48)


def add_bloom_filter_flag(
    table: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is false only if no ``lookup`` row has the same ``keys``."""
    word_index, bitmask = _place(keys)
    # Align the key types, because equal numbers of different widths hash differently.
    lookup = lookup.select(
        *(col(k).try_cast(table.schema[k].dataType).alias(k) for k in keys)
    )
    bloom_filter = lookup.groupBy(expr(word_index).alias("_word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    return (
        table.join(broadcast(bloom_filter), expr(f"{word_index} = _word"), "left")
        .withColumn(flag_col, expr(_has_bits_sql(bitmask)))
        .drop("_word", "_bits")
    )


def bloom_filter_flag_sql(
    query: str, lookup: str, keys: Sequence[str], flag_col: str
) -> str:
    """Return the SQL equivalent of ``add_bloom_filter_flag`` over two queries, for a view."""
    word_index, bitmask = _place(keys)
    bloom_filter = f"SELECT {word_index} AS _word, bit_or({bitmask}) AS _bits FROM ({lookup}) GROUP BY ALL"
    return f"""
        SELECT /*+ BROADCAST(_sieve) */ _sifted.*, {_has_bits_sql(bitmask)} AS {quoted(flag_col)}
        FROM ({query}) AS _sifted LEFT JOIN ({bloom_filter}) AS _sieve ON {word_index} = _word
    """


def _place(keys: Sequence[str]) -> tuple[str, str]:
    """Return SQL expressions for a key's word index and its bitmask within that word."""
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    bits = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    return f"({key_hash} & {_WORDS - 1})", f"({' | '.join(bits)})"


def _has_bits_sql(bitmask: str) -> str:
    return f"(coalesce(_bits, 0L) & {bitmask}) = {bitmask}"
