"""A character n-gram toxicity classifier based on Wang and Manning's NBSVM (ACL 2012).

Features are hashed character n-grams within words, including word boundaries, so they also match
inflected and compound insults. Each feature is scaled by its naive Bayes log-count ratio, and a
logistic regression is fitted on the scaled features.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log

from tallyhouse.llm.blocks import (
    BlockFunction,
    to_list_array,
    flatten_list_array,
    map_blocks,
    sizes_to_offsets,
    offsets_to_parent_indices,
    find_run_starts,
    split_batch,
    text_or_empty,
)
from tallyhouse.llm.examples import (
    MAX_EXAMPLES,
    sample_deduplicated_examples,
    prior_log_odds,
    sigmoid,
)
from tallyhouse.storage.scratch import checkpoint_table, scratch_scope

_SHORTEST, _LONGEST = 4, 9
_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WORD_BOUNDARY = ord(" ")

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]
"""A function that returns the loss and its gradient for a parameter vector."""


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose log odds are ``bias`` plus the ``weights`` of the ``features`` present."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(
        self, docs: DataFrame, passthrough_columns: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return ``passthrough_columns`` and a ``score`` from 0 to 1 for each row's full ``text``.

        Null and empty texts are scored from the bias alone. Null ids and duplicate rows are
        preserved, other columns are ignored, and empty input produces empty output.
        """
        features = self.features
        weights = self.weights
        bias = self.bias

        def make_scorer() -> BlockFunction:
            extract_features = _make_feature_extractor(features)

            def score_block(texts: pa.Array) -> list[np.ndarray]:
                rows, columns = extract_features(texts)
                return [sigmoid(bias + np.bincount(rows, weights[columns], len(texts)))]

            return score_block

        return map_blocks(
            docs, text_or_empty(), make_scorer, "score double", passthrough_columns
        )


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    min_evidence: float = 10.8,
    penalty: float = 1.0,
    max_entries: int = 4_000_000,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents labeled 0 or 1 in ``labels``.

    Exact and near-duplicates with the same label count as one example. N-grams are counted on the
    executors and selected as features if their likelihood-ratio (G-test) statistic between the
    classes is at least ``min_evidence``. If none qualify, such as when a class has no examples,
    every text is scored with the smoothed proportion of toxic examples.

    ``max_entries`` only controls where training runs: a larger training matrix stays on the
    executors, in partitions of about that size.
    """
    examples_df = checkpoint_table(
        sample_deduplicated_examples(docs, labels, label, max_examples)
    )
    features, log_ratios, n_entries = _select_informative_features(
        examples_df, min_evidence
    )

    def make_vectorizer() -> BlockFunction:
        extract_features = _make_feature_extractor(features)

        def vectorize_block(texts: pa.Array) -> list[pa.Array]:
            rows, columns = extract_features(texts)
            return [
                to_list_array(
                    columns, sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
                )
            ]

        return vectorize_block

    matrix = map_blocks(
        examples_df,
        col("text"),
        make_vectorizer,
        "columns array<int>",
        ("doc_id", "label", "weight"),
    )
    weighted_labels = examples_df.select("label", "weight").toArrow().sort_by("label")
    prior = prior_log_odds(
        weighted_labels["label"].to_numpy(), weighted_labels["weight"].to_numpy()
    )
    with _log_loss(matrix, n_parts=-(-n_entries // max_entries)) as log_loss:
        coefficients, bias = _logistic_regression(log_loss, prior, log_ratios, penalty)
    return ToxicityModel(features, coefficients * log_ratios, bias)


def _iter_hashed_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and feature hashes of within-word n-grams, one length at a time."""
    lowered = pc.utf8_lower(texts)
    codes = np.frombuffer(
        f" {' '.join(lowered.to_pylist())} ".encode("utf-32-le"), np.uint32
    )
    unique_codes = np.flatnonzero(np.bincount(codes))
    translation_table = np.full(unique_codes[-1] + 1, _WORD_BOUNDARY, np.uint32)
    translation_table[unique_codes] = [
        code if chr(code).isalnum() else _WORD_BOUNDARY for code in unique_codes
    ]
    codes = translation_table[codes]

    ends = np.flatnonzero(codes[1:] != _WORD_BOUNDARY) + 1
    rows = offsets_to_parent_indices(
        np.searchsorted(ends, sizes_to_offsets(pc.utf8_length(lowered).to_numpy() + 1))
    )
    hashes = codes[ends - 1] * _HASH_MULTIPLIER
    for length in range(2, _LONGEST + 1):
        last_codes = codes[ends]
        hashes = ((hashes ^ (hashes >> 15)) + last_codes) * _HASH_MULTIPLIER
        if length >= _SHORTEST:
            yield rows, hashes >> (32 - _HASH_BITS)
        can_extend = last_codes != _WORD_BOUNDARY
        ends = ends[can_extend] + 1
        rows = rows[can_extend]
        hashes = hashes[can_extend]


def _deduplicate_entries(
    entries: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(np.concatenate([rows << 32 | columns for rows, columns in entries]))
    keys = keys[find_run_starts(keys)]
    return keys >> 32, keys.astype(np.int32)


def _make_feature_extractor(
    features: np.ndarray,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that maps texts to the sparse (row, column) indices of ``features``."""
    is_selected = np.zeros(2**_HASH_BITS, bool)
    feature_to_column = np.zeros(2**_HASH_BITS, np.int32)
    is_selected[features], feature_to_column[features] = True, np.arange(len(features))

    def match_features(
        rows: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        matches = np.flatnonzero(is_selected[hashes])
        return rows[matches], feature_to_column[hashes[matches]]

    return lambda texts: _deduplicate_entries(
        match_features(*ngrams) for ngrams in _iter_hashed_ngrams(texts)
    )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each feature's document frequency in a partition's clean and toxic texts."""
    counts = np.zeros((2, 2**_HASH_BITS), np.int32)
    for batch in batches:
        for block in split_batch(batch, "text"):
            rows, features = _deduplicate_entries(_iter_hashed_ngrams(block["text"]))
            flat_indices = block["label"].to_numpy()[rows] << _HASH_BITS | features
            np.add.at(counts.ravel(), flat_indices, np.int32(1))
    seen = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        {"feature": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _select_informative_features(
    examples_df: DataFrame, min_evidence: float
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the features selected by a G-test, their log-count ratios, and their total count."""
    counts_df = checkpoint_table(
        examples_df.select("text", "label")
        .mapInArrow(_count_features, "feature int, clean int, toxic int")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    total_clean, total_toxic = counts_df.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total_clean or not total_toxic:
        return np.zeros(0, np.int32), np.zeros(0), 0
    feature_total = col("clean") + col("toxic")
    g_statistic = 2 * sum(
        col(name)
        * log(
            greatest(name, lit(1))
            / (feature_total * (total / (total_clean + total_toxic)))
        )
        for name, total in (("clean", total_clean), ("toxic", total_toxic))
    )
    selected = (
        counts_df.filter(g_statistic >= min_evidence).toArrow().sort_by("feature")
    )
    features, clean_counts, toxic_counts = (
        column.to_numpy() for column in selected.columns
    )
    log_ratios = np.log((toxic_counts + 1) / total_toxic) - np.log(
        (clean_counts + 1) / total_clean
    )
    return features, log_ratios, int((clean_counts + toxic_counts).sum())


class _MatrixPartition:
    """A partition of the training matrix, sorted by ``doc_id`` so that sums are deterministic."""

    def __init__(self, examples: pa.Table):
        examples = examples.sort_by("doc_id")
        self._columns, self._offsets = flatten_list_array(
            examples["columns"].combine_chunks()
        )
        self._labels = examples["label"].to_numpy()
        self._weights = examples["weight"].to_numpy()

    def log_loss(self, coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the weighted log loss and its gradient. The last coefficient is the bias."""
        columns = self._columns
        labels = self._labels
        weights = self._weights
        rows = offsets_to_parent_indices(self._offsets)
        logits = coefficients[-1] + np.bincount(
            rows, coefficients[columns], len(labels)
        )
        errors = weights * (sigmoid(logits) - labels)
        gradient = np.append(
            np.bincount(columns, errors[rows], len(coefficients) - 1), errors.sum()
        )
        return weights @ (np.logaddexp(0, logits) - labels * logits), gradient


@contextmanager
def _log_loss(matrix: DataFrame, n_parts: int) -> Iterator[LossFunction]:
    """Yield the total loss function, run on the driver for one partition or else on executors."""
    if n_parts <= 1:
        yield _MatrixPartition(matrix.toArrow()).log_loss
        return

    def build_partition(rows: Iterable[Row]) -> Iterator[_MatrixPartition]:
        records = [
            {**row.asDict(), "columns": np.array(row.columns, np.int32)} for row in rows
        ]
        if records:
            yield _MatrixPartition(pa.Table.from_pylist(records))

    partitions_rdd = matrix.repartition(n_parts, "doc_id").rdd.mapPartitions(
        build_partition
    )
    partitions_rdd.persist(StorageLevel.MEMORY_AND_DISK)

    def aggregate_loss(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        losses, gradients = zip(
            *partitions_rdd.map(
                lambda partition: partition.log_loss(coefficients)
            ).collect()
        )
        return sum(losses), sum(gradients)

    try:
        yield aggregate_loss
    finally:
        partitions_rdd.unpersist()


def _logistic_regression(
    log_loss: LossFunction, prior: float, log_ratios: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    penalties = np.append(np.full(len(log_ratios), penalty), 1.0)
    scales = np.append(log_ratios, 1.0)
    prior_mean = np.append(np.zeros(len(log_ratios)), prior)

    def regularized_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = log_loss(prior_mean + scales * params)
        return loss + penalties @ params**2 / 2, scales * gradient + penalties * params

    params = _minimize(regularized_loss, np.zeros(len(penalties)))
    return params[:-1], prior + float(params[-1])


def _minimize(loss_fn: LossFunction, params: np.ndarray) -> np.ndarray:
    """Minimize a strictly convex function to convergence by L-BFGS with backtracking line search."""
    loss, gradient = loss_fn(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    while True:
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        for param_delta, grad_delta in history[-1:]:
            step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = step + param_delta * (
                alpha - grad_delta @ step / (param_delta @ grad_delta)
            )
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        if loss - trial[0] <= 1e-7 * loss:
            return params + step
        history = [*history[-9:], (step, trial[1] - gradient)]
        params, (loss, gradient) = params + step, trial
