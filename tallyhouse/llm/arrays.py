"""Array expressions whose cost stays near-linear in the length of a text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    get,
    lit,
    size,
    transform,
    when,
)

WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop.

    Aggregating an empty array binds the value. Unlike ``transform``, this does not deep-copy the
    result.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def find_indices(
    items: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the zero-based indices of the items for which ``predicate(item, index)`` is true."""
    return array_compact(transform(items, lambda item, i: when(predicate(item, i), i)))


def split_runs(
    items: Column, is_boundary: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into runs wherever ``is_boundary(previous, item)`` is true."""

    def slice_runs(items: Column, starts: Column) -> Column:
        def slice_run(start: Column, run_index: Column) -> Column:
            end = coalesce(get(starts, run_index + 1), size(items))
            return F.slice(items, start + 1, end - start)

        return transform(starts, slice_run)

    def build_runs(items: Column) -> Column:
        starts = find_indices(
            items, lambda item, i: (i == 0) | is_boundary(get(items, i - 1), item)
        )
        return let(starts, lambda starts: slice_runs(items, starts))

    return let(items, build_runs)


def total(numbers: Column) -> Column:
    """Return the sum of an integer array as a long."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)
