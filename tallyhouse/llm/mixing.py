"""Temperature sampling: rebalance the sources of a corpus within a token budget.

A source's weight is its token share raised to an exponent between 0 (uniform) and 1 (proportional).
Its documents are hashed into blocks, and each epoch reads the blocks in a different order. A source
gets as many full epochs as fit in its quota, followed by a partial epoch for the remainder.

Only token counts are shuffled. The sampling plan has one row per source and is joined to the
documents with a broadcast join if it is small, or a salted join otherwise.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import WORD
from tallyhouse.operators.joins import join_star
from tallyhouse.storage.scratch import checkpoint_table

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for source mixing.

    ``target_entropy`` is the minimum entropy of the weights, as a fraction of the uniform entropy.
    ``max_epochs`` caps how often any source is repeated and takes precedence. ``budget`` is the
    number of tokens to sample and defaults to the corpus size. ``token_column`` names a column of
    token counts; if unset, word counts are used.
    """

    target_entropy: float = 0.99
    max_epochs: float = 2.0
    budget: int | None = None
    token_column: str | None = None
    seed: int = 0


def build_mixture_schedule(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return one row each time a document is sampled. Sort by ``block_rank`` for training order.

    The columns are ``doc_id``, ``source``, ``n_tokens``, zero-based ``epoch``, ``block``,
    ``block_rank``, the source's ``weight`` and the ``exponent``. Texts are never truncated, so a
    source may fall short of its quota by less than one document, but never exceeds it.

    A null source is treated as a separate source. Null and empty texts count as zero tokens, and
    sources with no tokens are excluded. Rows with the same id (including null) and text are sampled
    together. Other columns are ignored, and empty input yields empty output.
    """
    passthrough = struct("doc_id", "source", _tokens(config).alias("n_tokens"))
    mixed = _mix(docs, passthrough, config)
    return mixed.select(
        "carried.*", "epoch", "block", "block_rank", "weight", "exponent"
    )


def mix_sources(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Return each row, with all columns, as many times as ``build_mixture_schedule`` samples it."""
    return _mix(docs, struct("*"), config).select("carried.*")


def choose_exponent(
    sizes: np.ndarray, n_sources: np.ndarray, budget: int, config: MixtureConfig
) -> float:
    """Return the largest exponent meeting the entropy target, raised if ``max_epochs`` requires it.

    ``n_sources`` holds the number of sources with each token total in ``sizes``.
    """
    if budget > config.max_epochs * (n_sources @ sizes):
        raise ValueError(
            f"{budget} tokens are more than {config.max_epochs} epochs of the corpus"
        )
    if n_sources.sum() < 2:
        return 1.0

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (n_sources @ sizes**exponent)

    def meets_entropy_target(exponent: float) -> bool:
        entropy = -n_sources @ (weights(exponent) * np.log(weights(exponent)))
        return entropy >= config.target_entropy * np.log(n_sources.sum())

    def within_max_epochs(exponent: float) -> bool:
        return (budget * weights(exponent) / sizes).max() <= config.max_epochs

    return max(
        _find_nearest_feasible(1.0, 0.0, meets_entropy_target),
        _find_nearest_feasible(0.0, 1.0, within_max_epochs),
    )


def _find_nearest_feasible(
    target: float, fallback: float, is_feasible: Callable[[float], bool]
) -> float:
    """Bisect between ``target`` and ``fallback`` for the feasible value closest to ``target``."""
    if is_feasible(target):
        return target
    for _ in range(_BISECTION_STEPS):
        midpoint = (target + fallback) / 2
        target, fallback = (
            (target, midpoint) if is_feasible(midpoint) else (midpoint, fallback)
        )
    return fallback


def _mix(docs: DataFrame, passthrough: Column, config: MixtureConfig) -> DataFrame:
    sampling_keys = (
        to_json(struct("source")).alias("pool"),
        xxhash64(lit(config.seed), "doc_id", "text").alias("ticket"),
    )
    token_counts = checkpoint_table(
        docs.select(*sampling_keys, _tokens(config).alias("n_tokens"))
    )
    plan = _with_epoch_cutoffs(
        token_counts, _compute_quotas(token_counts, config), config.seed
    )
    before_cutoff = array(_block_rank("full_epochs", config.seed), "ticket") < array(
        "stop_rank", "stop_ticket"
    )
    n_epochs = col("full_epochs") + ((col("remainder") > 0) & before_cutoff).cast("int")
    return (
        join_star(
            docs.select(*sampling_keys, passthrough.alias("carried")), {"pool": plan}
        )
        .withColumn(
            "epoch", explode(when(n_epochs > 0, sequence(lit(0), n_epochs - 1)))
        )
        .withColumns(
            {"block": _block_id(), "block_rank": _block_rank("epoch", config.seed)}
        )
    )


def _compute_quotas(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's weight, and its quota as ``full_epochs`` plus a token ``remainder``.

    A source with n rows gets sqrt(n) blocks, which bounds both block count and block size. Only
    distinct token totals are collected to the driver; t tokens yield at most sqrt(2t) of them.
    """
    sources = checkpoint_table(
        token_counts.groupBy("pool")
        .agg(
            F.sum("n_tokens").alias("size"), ceil(sqrt(F.count("*"))).alias("n_blocks")
        )
        .filter("size > 0")
    )
    size_histogram = sorted(sources.groupBy("size").count().collect())
    sizes, n_sources = np.array(size_histogram, float).reshape(-1, 2).T
    budget = int(n_sources @ sizes) if config.budget is None else config.budget
    exponent = choose_exponent(sizes, n_sources, budget, config)
    weight = try_divide(
        F.pow("size", exponent), lit(float(n_sources @ sizes**exponent))
    )
    quota = F.round(weight * budget).cast("long")
    epoch_cols = {
        "full_epochs": expr("quota div size"),
        "remainder": expr("quota % size"),
    }
    return (
        sources.withColumns(
            {"exponent": lit(exponent), "weight": weight, "quota": quota}
        )
        .withColumns(epoch_cols)
        .drop("size", "quota")
    )


def _with_epoch_cutoffs(
    token_counts: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Add the block rank and document hash at which each source's partial epoch ends."""

    def find_cutoff(
        plan: DataFrame, condition: Column, sort_key: Column, cutoff_col: str
    ) -> DataFrame:
        preceding_tokens = F.sum("n_tokens").over(
            Window.partitionBy("pool").orderBy(cutoff_col)
        ) - col("n_tokens")
        return checkpoint_table(
            join_star(token_counts, {"pool": plan})
            .filter(condition)
            .groupBy(*plan.columns, sort_key.alias(cutoff_col))
            .agg(F.sum("n_tokens").alias("n_tokens"))
            .withColumn("unspent", col("unspent") - preceding_tokens)
            .filter("unspent >= 0 AND unspent < n_tokens")
            .drop("n_tokens")
        )

    rank = _block_rank("full_epochs", seed)
    plan = quotas.withColumn("unspent", col("remainder"))
    plan = find_cutoff(plan, lit(True), rank, "stop_rank")
    return find_cutoff(plan, rank == col("stop_rank"), col("ticket"), "stop_ticket")


def _tokens(config: MixtureConfig) -> Column:
    count = config.token_column or regexp_count("text", lit(WORD))
    return greatest(count, lit(0)).cast("long")


def _block_id() -> Column:
    return pmod("ticket", "n_blocks")


def _block_rank(epoch_col: str, seed: int) -> Column:
    return xxhash64(lit(seed), "pool", col(epoch_col).cast("long"), _block_id())
