"""An interpretable quality classifier: an additive model over document-level text statistics."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.additive_model import AdditiveModel, fit_additive_model
from tallyhouse.llm.blocks import (
    map_blocks,
    sizes_to_offsets,
    offsets_to_parent_indices,
    find_run_starts,
    text_or_empty,
)
from tallyhouse.llm.examples import MAX_EXAMPLES, sample_labelled_examples
from tallyhouse.llm.words import Words, hash_shingles, sort_within_rows

_CHARACTER_CLASSES = (
    "lower_case",
    "upper_case",
    "digits",
    "spaces",
    "stops",
    "emphasis",
    "symbols",
)
_NOT_LINE_END = np.arange(256) != ord("\n")

FEATURES = (
    *_CHARACTER_CLASSES,
    "n_words",
    "word_length",
    "line_length",
    "short_words",
    "echoed_words",
    "top_word",
    "repeated_words",
    "repeated_phrases",
    "repeated_lines",
)
"""Fractions of characters, words, phrases or lines, except ``n_words`` and the two mean lengths."""


@dataclass(frozen=True)
class QualityModel:
    """An additive model whose feature indices refer to ``FEATURES``."""

    additive: AdditiveModel

    def score(
        self, docs: DataFrame, passthrough_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return ``passthrough_cols`` and a ``score`` from 0 to 1 for each row's full ``text``.

        All features are 0 for null and empty texts. Null ids and duplicate rows are preserved,
        other columns are ignored, and empty input yields empty output.
        """
        model = self.additive

        def score_block(texts: pa.Array) -> list[np.ndarray]:
            return [model.predict(np.column_stack(text_features(texts)))]

        return map_blocks(
            docs, text_or_empty(), lambda: score_block, "score double", passthrough_cols
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Train a quality model on at most ``max_examples`` documents labelled 0 or 1 in ``labels``.

    Features are computed on the executors, so the texts are not collected to the driver. With no
    training examples, every text scores 0.5.
    """
    examples = sample_labelled_examples(docs, labels, label, max_examples)
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    features_df = map_blocks(
        examples,
        col("text"),
        lambda: text_features,
        feature_schema,
        ("doc_id", "label", "weight"),
    )
    _, targets, weights, *features = map(
        np.asarray, features_df.toArrow().sort_by("doc_id").columns
    )
    return QualityModel(fit_additive_model(np.column_stack(features), targets, weights))


def text_features(texts: pa.Array) -> list[np.ndarray]:
    """Compute one array per feature, in ``FEATURES`` order."""

    def count_per_text(row_indices: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, minlength=len(texts)).astype(float)

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def repetition_ratios(
        hashes: np.ndarray, row_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most-frequent-item fraction and duplicate-item fraction."""
        run_starts = find_run_starts(sort_within_rows(hashes, row_indices), row_indices)
        max_counts = np.zeros(len(texts), np.int64)
        n_items = count_per_text(row_indices)
        np.maximum.at(
            max_counts,
            row_indices[run_starts],
            np.diff(run_starts, append=len(row_indices)),
        )
        return safe_divide(max_counts, n_items), safe_divide(
            n_items - count_per_text(row_indices[run_starts]), n_items
        )

    class_counts = _count_character_classes(texts)
    words = Words.of(texts)
    lines = Words.of(texts, _NOT_LINE_END)
    hashes = words.hashes()
    row_indices = words.rows
    lengths = pc.utf8_length(words.values).to_numpy()
    n_chars = class_counts.sum(axis=0)
    n_words = count_per_text(row_indices)
    return [
        *safe_divide(class_counts, n_chars),
        n_words,
        safe_divide(np.bincount(row_indices, lengths, len(texts)), n_words),
        safe_divide(n_chars, count_per_text(lines.rows)),
        safe_divide(count_per_text(row_indices[lengths <= 3]), n_words),
        safe_divide(
            n_words - count_per_text(row_indices[find_run_starts(hashes, row_indices)]),
            n_words,
        ),
        *repetition_ratios(hashes, row_indices),
        repetition_ratios(*hash_shingles(hashes, row_indices, 3))[1],
        repetition_ratios(lines.hashes(), lines.rows)[1],
    ]


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
    )
    class_lookup = np.bincount(code_points)
    for code_point in np.flatnonzero(class_lookup):
        class_lookup[code_point] = _CHARACTER_CLASSES.index(
            _classify_character(chr(code_point))
        )
    flat_indices = class_lookup[code_points] * len(texts) + offsets_to_parent_indices(
        sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    )
    return np.bincount(
        flat_indices, minlength=len(_CHARACTER_CLASSES) * len(texts)
    ).reshape(-1, len(texts))


def _classify_character(character: str) -> str:
    if unicodedata.category(character)[0] in "LM":
        return "upper_case" if character.isupper() else "lower_case"
    if character.isnumeric():
        return "digits"
    if character.isspace():
        return "spaces"
    return (
        "stops"
        if character in ".,;:"
        else "emphasis" if character in "!?" else "symbols"
    )
