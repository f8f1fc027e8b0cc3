"""Licence detection for files, from their own text or by inheritance from an ancestor folder.

Passages are compared with templates by the cosine similarity of their sparse TF-IDF vectors. A
notice may appear anywhere in a text, so the candidate passages are all sentences and lines that
consist mostly of template vocabulary, and all contiguous runs of those, such as a header or a whole
licence file.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    max_by,
    min_by,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    when,
)

from tallyhouse.llm.blocks import (
    to_list_array,
    map_blocks,
    sizes_to_offsets,
    find_run_starts,
    to_utf8_buffers,
    text_or_empty,
)
from tallyhouse.llm.license_notices import RIGHTS_RESERVED, TEMPLATES
from tallyhouse.llm.words import NOT_PUNCTUATION, Words
from tallyhouse.operators.joins import join_enrich, join_star
from tallyhouse.storage.scratch import checkpoint_table

MIN_COSINE = 0.75
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w-]+(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
)
# A name alone, such as the German word "mit", is not a licence declaration, whatever its score.
_MIN_COMMON_WORDS = 3
_SCORES_PER_STEP = 2**21

Templates = Sequence[tuple[str, str]]


def detect_licenses(
    docs: DataFrame,
    templates: Templates = TEMPLATES,
    min_cosine: float = MIN_COSINE,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``carry`` columns and the licence ``matches`` in each row's full ``text``.

    Each match has a ``license`` and a ``cosine`` similarity. Matches are ordered by the amount of
    matching text, descending, then by name, with "All rights reserved" after any licence grant.
    Null and empty texts have no matches. Null ids and duplicate rows are preserved, and other
    columns are ignored.
    """
    matcher = _TemplateMatcher(templates, min_cosine)
    result_schema = "matches array<struct<license string, cosine double>>"
    return map_blocks(
        docs, text_or_empty(), lambda: matcher.match, result_schema, carry
    )


def scan_licenses(
    files: DataFrame, templates: Templates = TEMPLATES, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Resolve the ``license`` and its source for each row of ``doc_id``, ``path`` and ``text``.

    A file's own top match takes precedence, with ``basis`` "own". Otherwise the licence is
    "inherited" from the nearest ancestor folder with a licence file, such as LICENSE.txt or
    COPYING. If there are several, the best match is used, with ties broken by path. A licence file
    that matches no template propagates ``UNRECOGNISED``, so that a permissive licence higher up
    cannot mask its possible restrictions. ``stated_in`` and ``cosine`` give the declaration's path
    and similarity. ``matches`` lists every licence in the declaring file, as in
    ``detect_licenses``, so restrictions beyond the top match are not lost. All five columns are
    null if there is no declaration.

    Rows with a null path neither inherit nor propagate a licence. Null, empty and long texts, null
    ids and duplicate rows are handled as in ``detect_licenses``. Other columns are ignored, and
    empty input produces empty output.
    """
    top_match = get("matches", 0)
    is_license_file = col("path").rlike(_LICENSE_FILE_PATTERN)
    declaration = struct(
        coalesce(top_match["license"], lit(UNRECOGNISED)).alias("license"),
        top_match["cosine"].alias("cosine"),
        col("path").alias("stated_in"),
        "matches",
    )
    scanned_files = checkpoint_table(
        detect_licenses(files, templates, min_cosine, ("doc_id", "path")).select(
            "doc_id",
            "path",
            _folder(col("path")).alias("folder"),
            is_license_file.alias("hands_down"),
            when(top_match.isNotNull() | is_license_file, declaration).alias("own"),
        )
    )
    basis = when(isnotnull("own"), "own").when(isnotnull("inherited"), "inherited")
    return (
        join_enrich(
            scanned_files,
            checkpoint_table(_resolve_inherited_licenses(scanned_files)),
            on="folder",
        )
        .withColumns({"found": coalesce("own", "inherited"), "basis": basis})
        .select("doc_id", "path", "found.*", "basis")
    )


def _folder(path: Column) -> Column:
    """Return a path's parent folder in the form ``/a/b``, or an empty string for the root."""
    return regexp_replace(
        regexp_replace(concat(lit("/"), path), "/+", "/"), "/[^/]*$", ""
    )


def _resolve_inherited_licenses(scanned_files: DataFrame) -> DataFrame:
    """Resolve each distinct folder's licence from the nearest licence file in or above it."""
    sort_key = struct(-coalesce("own.cosine", lit(0.0)), "path", "own.license")
    folder_licenses = (
        scanned_files.filter("hands_down")
        .groupBy(col("folder").alias("ancestor"))
        .agg(min_by("own", sort_key).alias("statement"))
    )
    depths = sequence(lit(1), size(split("folder", "/")))
    ancestors = (
        scanned_files.select("folder")
        .dropna()
        .distinct()
        .withColumn("depth", explode(depths))
        .withColumn("ancestor", expr("substring_index(folder, '/', depth)"))
    )
    return (
        join_star(ancestors, {"ancestor": checkpoint_table(folder_licenses)})
        .groupBy("folder")
        .agg(max_by("statement", "depth").alias("inherited"))
    )


class _TemplateMatcher:
    """Matches texts against L2-normalised TF-IDF vectors of the templates.

    Out-of-vocabulary (OOV) words are assigned the maximum IDF.
    """

    def __init__(self, templates: Templates, min_cosine: float):
        names, texts = zip(*sorted(templates))
        self._names, self._license_of = np.unique(names, return_inverse=True)
        words = Words.of(pc.ascii_lower(pa.array(texts)), NOT_PUNCTUATION)
        encoded_words = words.values.dictionary_encode()
        term_counts = np.zeros((len(encoded_words.dictionary), len(texts)))
        np.add.at(term_counts, (encoded_words.indices.to_numpy(), words.rows), 1)
        # Count licences rather than templates, so a term unique to one licence keeps a high IDF.
        n_licenses = [len(set(self._license_of[row > 0])) for row in term_counts]
        self._idf = 1 + np.log(len(self._names) / np.array(n_licenses))
        vectors = _sublinear_tf(term_counts) * self._idf[:, None]
        self._vectors = (vectors / np.linalg.norm(vectors, axis=0)).astype(np.float32)
        self._vocabulary = encoded_words.dictionary
        self._min_cosine = min_cosine

    def match(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's matches, falling back to single sentences for runs with no match."""
        words = Words.of(pc.ascii_lower(texts), NOT_PUNCTUATION)
        term_ids = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        data, _ = to_utf8_buffers(texts)
        sentence_ends = np.flatnonzero(
            (data[1:] == ord("\n")) | (data[:-1] == ord(".")) & (data[1:] == 32)
        )
        sentence_starts = find_run_starts(
            words.rows, np.searchsorted(sentence_ends, words.starts)
        )
        word_counts = np.diff(sentence_starts, append=len(term_ids))
        is_candidate = (
            2 * np.diff(sizes_to_offsets(term_ids >= 0)[sizes_to_offsets(word_counts)])
            > word_counts
        )

        word_indices = np.flatnonzero(np.repeat(is_candidate, word_counts))
        rows = words.rows[word_indices]
        term_ids = term_ids[word_indices]
        sentence_ids = np.repeat(
            np.flatnonzero(is_candidate), word_counts[is_candidate]
        )
        run_ids = word_indices - np.arange(len(word_indices)) + rows
        run_matches = self._best_templates(rows, run_ids, term_ids)
        is_unmatched = ~np.isin(run_ids, run_matches["passage"])
        sentence_matches = self._best_templates(
            rows[is_unmatched], sentence_ids[is_unmatched], term_ids[is_unmatched]
        )
        return [
            self._listed(pa.concat_tables([run_matches, sentence_matches]), len(texts))
        ]

    def _best_templates(
        self, rows: np.ndarray, passage_ids: np.ndarray, term_ids: np.ndarray
    ) -> pa.Table:
        """Return each passage's best template match, dropping those below the thresholds.

        The input arrays hold the row index, passage id and term id of each word.
        """
        in_vocabulary = term_ids >= 0
        keys, counts = np.unique(
            passage_ids[in_vocabulary] << 32 | term_ids[in_vocabulary],
            return_counts=True,
        )
        columns = keys & 0xFFFFFFFF
        passage_starts = find_run_starts(keys >> 32)
        unique_passage_ids = keys[passage_starts] >> 32
        weights = _sublinear_tf(counts) * self._idf[columns]
        oov_counts = np.bincount(passage_ids, ~in_vocabulary)[unique_passage_ids]
        norms = np.sqrt(
            np.add.reduceat(weights**2, passage_starts)
            + oov_counts * self._idf.max() ** 2
        )

        offsets = np.append(passage_starts, len(keys))
        best_templates = np.zeros(len(passage_starts), int)
        dot_products = np.zeros(len(passage_starts))
        batch_starts = find_run_starts(
            passage_starts * self._vectors.shape[1] // _SCORES_PER_STEP
        )
        for start, end in zip(batch_starts, [*batch_starts[1:], len(passage_starts)]):
            batch = slice(offsets[start], offsets[end])
            term_scores = self._vectors[columns[batch]] * weights[batch, None].astype(
                np.float32
            )
            scores = np.add.reduceat(
                term_scores, passage_starts[start:end] - offsets[start]
            )
            best_templates[start:end], dot_products[start:end] = scores.argmax(
                axis=1
            ), scores.max(axis=1)
        scored = {
            "row": rows[np.searchsorted(passage_ids, unique_passage_ids)],
            "passage": unique_passage_ids,
            "license": self._license_of[best_templates],
            "cosine": np.round(dot_products / norms, 4),
            "evidence": np.round(dot_products, 4),
        }
        in_template = (
            self._vectors[columns, np.repeat(best_templates, np.diff(offsets))] > 0
        )
        has_min_overlap = (
            np.diff(sizes_to_offsets(in_template)[offsets]) >= _MIN_COMMON_WORDS
        )
        return pa.table(scored).filter(
            has_min_overlap & (scored["cosine"] >= self._min_cosine)
        )

    def _listed(self, passage_matches: pa.Table, n_texts: int) -> pa.Array:
        rows, _, licenses, cosines, evidence = (
            column.to_numpy() for column in passage_matches.columns
        )
        order = np.lexsort(
            (licenses, -evidence, self._names[licenses] == RIGHTS_RESERVED, rows)
        )
        order = order[
            np.sort(np.unique((rows << 32 | licenses)[order], return_index=True)[1])
        ]
        fields = [pa.array(self._names[licenses[order]], pa.string()), cosines[order]]
        matches = pa.StructArray.from_arrays(fields, ["license", "cosine"])
        return to_list_array(
            matches, sizes_to_offsets(np.bincount(rows[order], minlength=n_texts))
        )


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return (counts > 0) + np.log(np.maximum(counts, 1))
