"""Test quality thresholds, and check text counts and quantile sketches against exact references."""

import math
import random
from collections import Counter

import pytest

from tallyhouse.llm import quantiles
from tallyhouse.llm.quality_rules import (
    ThresholdPolicy,
    filter_quality,
    evaluate_quality,
)
from tallyhouse.llm.queries import quality_verdicts
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_multiset, final_plan, create_df

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_match_reference_on_edge_case_rows(spark):
    rng = random.Random(1)
    repetitive_texts = [" ".join(rng.choices("aab#", k=size)) for size in range(4, 60)]
    phrase = "p q r s t"
    boundary_texts = [f"{phrase} {prose(7, size, 99)} {phrase}" for size in (39, 40)]
    rows = [*edge_case_rows(), *enumerate([*repetitive_texts, *boundary_texts], 1000)]
    evaluated_df = evaluate_quality(with_conflicting_columns(documents(spark, rows)))
    assert collect_multiset(evaluated_df.select("doc_id", *COUNT_COLUMNS)) == Counter(
        (row[0], *reference_counts(row[1])) for row in rows
    )
    assert evaluated_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()
    assert [reference_counts(text)[-1] for text in boundary_texts] == [True, False]


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    rng = random.Random(2)
    samples = [0.0] * 50 + [rng.lognormvariate(0, 2) for _ in range(950)]
    rows = [(i % 7, "all", value) for i, value in enumerate([*samples, None])]
    df = create_df(spark, "part int, whole string, value double", rows)
    merged_df = quantiles.merge(
        quantiles.build_sketches(df, ["part", "whole"], "value"), ["whole"]
    )
    assert collect_multiset(merged_df) == collect_multiset(
        quantiles.build_sketches(df, ["whole"], "value")
    )
    probabilities = {"lowest": 0.01, "low": 0.25, "middle": 0.5, "top": 1.0}
    estimates = quantiles.estimate_quantiles(
        merged_df, ["whole"], probabilities
    ).first()
    assert estimates.n_values == 1000
    for name, probability in probabilities.items():
        exact = sorted(samples)[math.ceil(probability * 1000) - 1]
        assert estimates[name] == pytest.approx(exact, rel=quantiles.RELATIVE_ERROR)


@pytest.mark.usefixtures("like_a_cluster")
def test_thresholds_are_per_source_with_language_fallback(spark):
    def make_markup_text(seed):
        return prose(seed).replace(" ", "* ")

    rows = [
        *((i, prose(i), "en", "news") for i in range(300)),
        *((i, make_markup_text(i), "md", "wiki") for i in range(300, 330)),
        (900, make_markup_text(900), "en", "news"),
        (901, make_markup_text(901), "md", "tiny"),
        (902, make_markup_text(902), "en", "tiny"),
        (903, make_markup_text(903), None, None),
        (904, prose(904).upper(), "en", "news"),
        (905, prose(905, 400, 20).replace(" ", ""), "en", "news"),
    ]
    evaluated_df = evaluate_quality(
        documents(spark, rows), ThresholdPolicy(min_documents=30)
    )
    assert {
        row.doc_id: row.failed_rules
        for row in evaluated_df.filter("NOT kept").collect()
    } == {
        900: ["symbols"],
        902: ["symbols"],
        903: ["symbols"],
        904: ["capitals"],
        905: ["word_length"],
    }


def test_rejects_mild_corruption_and_allows_more_variance_in_short_texts(spark):
    # The corrupted texts are synthetic.
    lines = [f"{prose(i, 4)}\n" for i in range(30)]
    rows = [
        *((i, prose(i, 240)) for i in range(200)),
        (900, prose(900, 240).replace(" ", "# ", 29)),
        (901, prose(901, 216) + "\n" + prose(1901, 24).upper()),
        (902, "".join([*lines, *reversed(lines)]).lower()),
        (903, prose(903, 360, 360).replace(" ", "", 120)),
        (904, prose(904, 240) + " 5% & $3"),
        (905, prose(905, 12, 4)),
    ]
    evaluated_df = evaluate_quality(documents(spark, rows))
    assert {
        row.doc_id: row.failed_rules
        for row in evaluated_df.filter("NOT kept").collect()
    } == {
        900: ["symbols"],
        901: ["capitals"],
        902: ["duplicate_lines"],
        903: ["word_length"],
    }


def test_filter_preserves_full_rows_and_duplicates(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    filtered_df = filter_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_multiset(filtered_df) <= collect_multiset(docs)
    assert collect_multiset(filtered_df.select("doc_id")) == collect_multiset(
        evaluate_quality(docs).filter("kept").select("doc_id")
    )
    assert filtered_df.filter("doc_id = 100").count() == 3


def test_rules_agree_with_quality_labels_without_python_udfs(spark, sample_dir):
    evaluated_df = quality_verdicts(spark, sample_dir)
    assert not any(
        operator in final_plan(evaluated_df) for operator in ("Python", "Arrow")
    )
    labelled_df = evaluated_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    confusion_matrix = collect_multiset(
        labelled_df.filter("NOT base_failed").select("quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
