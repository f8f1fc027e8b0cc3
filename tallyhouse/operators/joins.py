"""Equi-joins that handle key skew on either side.

Spark broadcasts a lookup that is within the session's broadcast threshold. Above that threshold the
join shuffles, and hot keys detected by sampling are salted. The sample only affects partitioning,
never the join result. Null keys never match.

In a shuffle hash join, each task hashes its lookup partition and streams the large side, so that
side is neither sorted nor spilled. A larger lookup is split into more partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    grouping,
    isnotnull,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.operators.sieve import add_bloom_filter_flag
from tallyhouse.operators.sizing import estimate_hash_partitions
from tallyhouse.session import run_concurrently, shuffle_partitions

JoinType = Literal["inner", "left"]

SQL_SALT = "_metadata.row_index AS _salt"
"""Salt for ``SqlJoin`` that distinguishes duplicate rows without blocking predicate pushdown."""

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20
# Per-row hash table overhead, and the maximum table size as a multiple of the broadcast threshold.
_BYTES_PER_HASHED_ROW, _MOST_EXPANSION = 48, 12


@dataclass(frozen=True)
class HotKeys:
    """Skewed key values that would overload a task, for each side of a join."""

    in_rows: tuple = ()
    in_lookup: tuple = ()


@dataclass(frozen=True)
class SqlJoin:
    """A SQL left join for a view, with hot keys on either side salted as in ``salted_join``.

    Hot keys appear in the SQL only as hashes, and the result stays correct if the data changes.
    If ``shares`` is set, the lookup is split into that many hash partitions and never broadcast.
    """

    on: str
    hot: HotKeys
    slices: int
    shares: int | None = None

    @classmethod
    def sampled(
        cls, df: DataFrame, lookups: Sequence[tuple[str, DataFrame]]
    ) -> list["SqlJoin"]:
        """Sample for hot keys and plan a join of ``df`` per (join key, lookup) pair, in order."""

        def hash_keys(table: DataFrame, *keys: str) -> DataFrame:
            return table.select(*(xxhash64(key).alias(key) for key in keys))

        spark, keys = df.sparkSession, list(dict(lookups))
        left_hot_keys, *hot_keys_per_lookup = run_concurrently(
            spark,
            [
                partial(hot_keys_by_column, hash_keys(df, *keys), keys),
                *(
                    partial(hot_keys, hash_keys(t.dropna(subset=on), on), on)
                    for on, t in lookups
                ),
            ],
        )
        joins = []
        for (on, lookup), lookup_hot_keys in zip(lookups, hot_keys_per_lookup):
            hot = HotKeys(left_hot_keys[on], lookup_hot_keys)
            joins.append(
                cls(
                    on, hot, shuffle_partitions(spark), estimate_hash_partitions(lookup)
                )
            )
            left_hot_keys[on] += lookup_hot_keys
        return joins

    def left_join(self, rows: str, lookup: str) -> str:
        """Build SQL to left join two queries. Both need the join key and an integer ``_salt``."""
        on, buckets = self.on, self.slices
        lookup = f"SELECT * EXCEPT ({on}, _salt), {on} AS _match, _salt AS _place FROM ({lookup})"
        temp_cols = ["_match", "_place"]
        conditions = [f"{on} = _match"]
        row_filter = "true"
        keys = ["_match"]
        if hot := self.hot.in_rows:
            lookup = self._copied(lookup, _hash_in_sql("_match", hot), "_slice")
            # The bucket is usually 0, so it adds far less shuffle data than the raw salt would.
            bucket_expr = f"int(IF({_hash_in_sql(on, hot)}, _salt % {buckets}, 0))"
            rows = f"SELECT *, {bucket_expr} AS _dealt FROM ({rows})"
            conditions.append("_dealt = _slice")
            temp_cols += ["_dealt", "_slice"]
            keys.append("_slice")
        if hot := self.hot.in_lookup:
            # Replicate a row only if its key is still in the lookup, so at least one copy matches.
            is_hot = _hash_in_sql("_match", hot)
            present = f"SELECT collect_set(_match) FROM ({lookup}) WHERE {is_hot}"
            rows = f"SELECT *, array_contains(({present}), {on}) <=> true AS _copied FROM ({rows})"
            rows = self._copied(rows, "_copied", "_copy")
            lookup = f"SELECT *, int(IF({is_hot}, _place % {buckets}, 0)) AS _part FROM ({lookup})"
            conditions.append("_copy = _part")
            temp_cols += ["_copied", "_copy", "_part"]
            keys.append("_part")
            row_filter = "_match IS NOT NULL OR NOT _copied"
        hint = ""
        if self.shares:
            repartition = f"REPARTITION({self.shares}, {', '.join(keys)})"
            lookup = f"SELECT /*+ {repartition} */ * FROM ({lookup})"
            hint = "/*+ SHUFFLE_HASH(_lookup) */"
        return f"""
            SELECT {hint} * EXCEPT ({", ".join(temp_cols)})
            FROM ({rows}) AS _rows LEFT JOIN ({lookup}) AS _lookup ON {" AND ".join(conditions)}
            WHERE {row_filter}
        """

    def _copied(self, query: str, condition: str, name: str) -> str:
        bucket_ids = f"sequence(0, IF({condition}, {self.slices - 1}, 0))"
        return f"SELECT *, explode({bucket_ids}) AS {name} FROM ({query})"


def join_enrich(df: DataFrame, *lookups: DataFrame, on: str) -> DataFrame:
    """Left join lookups on a shared key. Unmatched rows get nulls, and multiple matches fan out."""
    return _join_all(df, [(on, lookup) for lookup in lookups], "left")


def join_star(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], how: JoinType = "inner"
) -> DataFrame:
    """Join a fact table to ``dimensions``, a mapping of join key to dimension table."""
    return _join_all(fact, list(dimensions.items()), how)


def join_sparse(
    df: DataFrame, lookups: Mapping[str, DataFrame], sparse_keys: Sequence[str]
) -> DataFrame:
    """Run a left ``join_star`` optimized for a low match rate on ``sparse_keys``.

    Rows that Bloom filters rule out for all of those keys skip the shuffle for those joins.
    """
    flags = {
        on: f"_finds_{on}" for on in sparse_keys if not fits_broadcast(lookups[on])
    }
    if not flags:
        return join_star(df, lookups, "left")
    for on, flag in flags.items():
        df = add_bloom_filter_flag(df, lookups[on], [on], flag)
    may_match = expr(" OR ".join(flags.values()))
    other_lookups = {on: lookup for on, lookup in lookups.items() if on not in flags}
    candidates_df = join_star(
        df.filter(may_match).drop(*flags.values()), lookups, "left"
    )
    unmatched_df = join_star(
        df.filter(~may_match).drop(*flags.values()), other_lookups, "left"
    )
    return candidates_df.unionByName(unmatched_df, allowMissingColumns=True)


def join_totals(
    totals: DataFrame, lookup: DataFrame, on: str, how: JoinType
) -> DataFrame:
    """Join rows that are unique by ``on``. They cannot be skewed, so only the lookup is sampled."""
    if fits_broadcast(lookup):
        return totals.join(lookup, on, how)
    if not (hot := hot_keys(lookup.filter(isnotnull(on)), on)):
        return totals.join(_with_shuffle_hash_hint(lookup, on), on, how)
    return salted_join(totals, lookup, on, how, HotKeys(in_lookup=hot))


def join_date_roles(
    fact: DataFrame, calendar: DataFrame, roles: Mapping[str, str]
) -> DataFrame:
    """Join a role-playing date dimension. ``roles`` maps each date key to its output column name.

    The calendar is always broadcast: it has one row per day, and its keys end with the year 9999.
    Grouping it tells Spark that its keys are unique, so joins for unused roles are eliminated.
    """
    for key, name in roles.items():
        dates_df = calendar.groupBy("date_key").agg(F.min("date_value")).toDF(key, name)
        fact = fact.join(broadcast(dates_df), key, "left")
    return fact


def salted_join(
    df: DataFrame, lookup: DataFrame, on: str, how: JoinType, hot: HotKeys
) -> DataFrame:
    """Join with each hot key spread across salt buckets and its matches replicated to all of them.

    The keys in ``hot.in_lookup`` must occur in ``lookup``. A row with such a key is guaranteed to
    match in at least one bucket, so its unmatched copies are dropped.
    """
    buckets = shuffle_partitions(df.sparkSession)
    is_hot_left = _null_safe_isin(on, hot.in_rows)
    is_hot_right = _null_safe_isin(on, hot.in_lookup)

    def add_salt(
        side: DataFrame, spread: Column, replicate: Column, names: tuple[str, str]
    ) -> DataFrame:
        bucket = when(spread, spark_partition_id() % buckets).otherwise(0)
        replica_buckets = explode(
            sequence(lit(0), when(replicate, buckets - 1).otherwise(0))
        )
        return side.withColumn(names[0], bucket).withColumn(names[1], replica_buckets)

    salt_cols = ("_row_slice", "_lookup_slice")
    left = add_salt(df, is_hot_left, is_hot_right, salt_cols)
    right = add_salt(
        lookup.filter(isnotnull(on)), is_hot_right, is_hot_left, salt_cols[::-1]
    )
    right = _with_shuffle_hash_hint(
        right.withColumn("_matched", lit(True)), on, *salt_cols
    )
    return (
        left.join(right, [on, *salt_cols], how)
        .filter(isnotnull("_matched") | ~is_hot_right)
        .drop(*salt_cols, "_matched")
    )


def hot_keys(table: DataFrame, key: str) -> tuple:
    """Return key values, including null, that would each fill over half an average partition."""
    return hot_keys_by_column(table, [key])[key]


def hot_keys_by_column(table: DataFrame, keys: Sequence[str]) -> dict[str, tuple]:
    """Return the ``hot_keys`` of several columns from a single sample.

    Each column has fewer than two hot keys per shuffle partition.
    """
    max_hot_keys = 2 * shuffle_partitions(table.sparkSession)
    column = coalesce(*(when(grouping(key) == 0, key) for key in keys))
    counts = (
        table.select(*keys)
        .sample(_SAMPLE_FRACTION, seed=1)
        .groupingSets([[], *([key] for key in keys)], *keys)
        .agg(column.alias("_column"), count("*").alias("_rows"))
        .orderBy(desc("_rows"), "_column")
        .take(max_hot_keys * len(keys) + 1)
    )
    threshold = max(
        [_MIN_SAMPLED_ROWS, *(total["_rows"] / max_hot_keys for total in counts[:1])]
    )
    hot = [row for row in counts if row["_rows"] > threshold]
    return {
        key: tuple(row[key] for row in hot if row["_column"] == key) for key in keys
    }


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``table`` is within the broadcast threshold.

    The estimate is in compressed bytes, so rows are also counted unless it is far below the limit.
    """
    limit = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if not limit / _MOST_EXPANSION < size <= limit:
        return size <= limit
    row_bytes = table._jdf.schema().defaultSize() + _BYTES_PER_HASHED_ROW
    return table.count() * row_bytes <= limit * _MOST_EXPANSION


def _join_all(
    df: DataFrame, lookups: Sequence[tuple[str, DataFrame]], how: JoinType
) -> DataFrame:
    needs_shuffle = [not fits_broadcast(lookup) for _, lookup in lookups]
    keys = list(dict(compress(lookups, needs_shuffle)))
    # Sample the left side once, before any join. Only a lookup's hot keys can introduce new skew.
    joined = df
    left_hot_keys = hot_keys_by_column(df, keys) if keys else {}
    for (on, lookup), is_shuffled in zip(lookups, needs_shuffle):
        hot = HotKeys()
        if is_shuffled:
            hot = HotKeys(left_hot_keys[on], hot_keys(lookup.filter(isnotnull(on)), on))
            left_hot_keys[on] += hot.in_lookup
        if hot == HotKeys():
            joined = joined.join(
                _with_shuffle_hash_hint(lookup, on) if is_shuffled else lookup, on, how
            )
        else:
            joined = salted_join(joined, lookup, on, how, hot)
    return joined


def _with_shuffle_hash_hint(lookup: DataFrame, *keys: str) -> DataFrame:
    """Force a shuffle hash join with the lookup as the build side, preventing a broadcast.

    Spark estimates a column-pruned scan as a fraction of the compressed file size. Without the
    hint, it can therefore collect lookups with millions of rows on the driver.
    """
    if num_partitions := estimate_hash_partitions(lookup):
        lookup = lookup.repartition(num_partitions, *keys)
    return lookup.hint("shuffle_hash")


def _hash_in_sql(column: str, hashes: tuple) -> str:
    return f"xxhash64({column}) IN ({', '.join(f'{value}L' for value in hashes)})"


def _null_safe_isin(column: str, keys: tuple) -> Column:
    non_null_keys = [key for key in keys if key is not None]
    return when(isnull(column), None in keys).otherwise(col(column).isin(non_null_keys))
