"""Sampling of size-limited training sets for the classifiers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when, xxhash64

from tallyhouse.llm.blocks import text_or_empty
from tallyhouse.llm.near_duplicates import cluster_near_duplicates
from tallyhouse.storage.scratch import checkpoint_table

MAX_EXAMPLES = 40_000


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return a stratified sample of at most ``limit`` labelled documents.

    The output has ``doc_id``, the full ``text``, ``label`` and ``weight``. Each class gets up to
    half of the rows, selected by a hash of the id, to avoid undersampling a minority class. The
    weights restore the original class distribution. Null ids and labels other than 0 and 1 are
    ignored. Rows are deduplicated by id, keeping the maximum label and the minimum text.
    """
    valid_labels = _get_valid_labels(labels, label_col)
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    max_per_class = max(1, limit // 2)
    sampling_rates = [
        min(1.0, max_per_class / class_counts.get(label, 1)) for label in (0, 1)
    ]
    hash_fraction = xxhash64("doc_id") / 2.0**64 + 0.5
    negatives, positives = (
        valid_labels.filter((col("label") == label) & (hash_fraction <= 2 * rate))
        .orderBy(hash_fraction, "doc_id")
        .limit(max_per_class)
        .withColumn("weight", lit(max(sampling_rates) / rate))
        for label, rate in enumerate(sampling_rates)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(negatives.union(positives)), "doc_id")
        .groupBy("doc_id", "label", "weight")
        .agg(F.min("text").alias("text"))
    )


def sample_deduplicated_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Remove exact and near duplicates, then sample as in ``sample_labelled_examples``.

    The minimum id represents each cluster. A cluster with conflicting labels keeps one example per
    label, since the few words that differ may explain the labels.
    """
    valid_labels = _get_valid_labels(labels, label_col)
    labelled_docs = checkpoint_table(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(valid_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text")),
        free_shuffles=True,
    )
    # Texts without words never cluster, so group them under a null key as a single example.
    cluster_key = when(col("n_shingles") > 0, col("component_id")).alias("family")
    representatives = (
        cluster_near_duplicates(labelled_docs)
        .join(valid_labels, "doc_id")
        .groupBy(cluster_key, "label")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return sample_labelled_examples(labelled_docs, representatives, "label", limit)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_log_odds(labels: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted log odds of label 1, with add-one (Laplace) smoothing."""
    return float(np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1)))


def _get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    return checkpoint_table(
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
