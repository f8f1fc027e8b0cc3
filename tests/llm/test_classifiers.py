"""Test the quality and toxicity classifiers on held-out data and edge cases. Insults are made up."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm.additive_model import fit_additive_model
from tallyhouse.llm.examples import sample_labelled_examples
from tallyhouse.llm.quality_model import fit_quality
from tallyhouse.llm.queries import quality_scores, read_documents, toxicity_scores
from tallyhouse.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_multiset, create_df, collect_rows, values

LABELS = "doc_id long, quality int, toxic int"
INSULTS = ("Grunkwit", "snarflord", "blaggy")


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold", "least_accuracy"),
    [(toxicity_scores, "toxic", 5, 0, 0.95), (quality_scores, "quality", 3, 1, 0.97)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, job, label, folds, fold, least_accuracy
):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores = {row.doc_id: row for row in job(spark, sample_dir).collect()}
    assert len(scores) == read_documents(spark, sample_dir).count()
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out = [row for row in labels.collect() if scores[row.doc_id].held_out]
    assert (
        np.mean([scores[row.doc_id].predicted == row[label] for row in held_out])
        >= least_accuracy
    )

    is_held_out = col("doc_id").isin([row.doc_id for row in held_out]).cast("int")
    flipped_labels = labels.withColumn(label, F.abs(col(label) - is_held_out))
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    text_df = read_documents(spark, sample_dir).select("doc_id", "text")
    text_df.repartition(2).write.parquet(f"{tmp_path}/documents.parquet")
    assert {row.doc_id: row for row in job(spark, str(tmp_path)).collect()} == scores


def test_detects_insults_when_inflected_or_at_end_of_long_text(spark):
    rows = [(i, prose(i) + f" {INSULTS[i % 3]}" * (i % 5 == 0)) for i in range(300)]
    labels = create_df(spark, LABELS, [(i, 1, int(i % 5 == 0)) for i in range(300)])
    model = fit_toxicity(documents(spark, rows), labels)
    texts = [f"{LONG_TEXT} blaggy", "you GRUNKWITS!!", LONG_TEXT, prose(999), "", None]
    scores = values(model.score(documents(spark, enumerate(texts))), "score")
    assert [score >= 0.5 for score in scores] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_model_is_unchanged_when_matrix_exceeds_max_entries(spark):
    rows = [(i, prose(i) + " snarflord" * (i % 5 == 0)) for i in range(300)]
    labels = create_df(spark, LABELS, [(i, 1, int(i % 5 == 0)) for i in range(300)])
    baseline = fit_toxicity(documents(spark, rows), labels)
    model = fit_toxicity(documents(spark, rows), labels, max_entries=200)
    assert (
        model.features.tolist() == baseline.features.tolist()
        and len(model.features) >= 33
    )
    assert [*model.weights, model.bias] == pytest.approx(
        [*baseline.weights, baseline.bias], abs=1e-6
    )


def test_duplicate_training_examples_do_not_skew_toxicity_model(spark):
    def make_example(doc_id):
        return (
            doc_id,
            prose(doc_id) + f" {INSULTS[doc_id % 3]}" * (doc_id % 5 == 0),
            int(doc_id % 5 == 0),
        )

    def fit_model(rows):
        labels = create_df(
            spark, LABELS, [(doc_id, 1, toxic) for doc_id, _, toxic in rows]
        )
        return fit_toxicity(documents(spark, [row[:2] for row in rows]), labels)

    base_texts = (prose(5000, 600), f"{prose(5001, 600)} blaggy")
    duplicates = [
        (i, base_texts[i % 2] + f" {i}" * (i % 4 > 1), i % 2) for i in range(1000, 5000)
    ]
    unique_rows = [make_example(i) for i in range(300)]
    model = fit_model([*unique_rows, *duplicates])
    held_out = [make_example(i) for i in range(300, 400)]
    scores = dict(
        collect_rows(model.score(documents(spark, [row[:2] for row in held_out])))
    )
    assert [int(scores[doc_id] >= 0.5) for doc_id, *_ in held_out] == [
        toxic for *_, toxic in held_out
    ]
    assert (
        model.weights.tolist()
        == fit_model([*unique_rows, *duplicates[:2]]).weights.tolist()
    )


def test_learns_from_near_duplicates_with_different_labels(spark):
    rows = [(i, prose(i // 2) + " snarflord" * (i % 2)) for i in range(80)]
    labels = create_df(spark, LABELS, [(i, 1, i % 2) for i in range(80)])
    model = fit_toxicity(documents(spark, rows), labels)
    held_out_df = documents(spark, enumerate([prose(99), f"{prose(99)} snarflord"]))
    assert [score >= 0.5 for score in values(model.score(held_out_df), "score")] == [
        False,
        True,
    ]


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_handles_edge_case_rows_and_missing_labels(spark, fit):
    rows = edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows))
    label_rows = [
        (0, 0, 1),
        (1, 0, 1),
        (7, 1, 0),
        (11, 1, 1),
        (100, 0, 0),
        (100, 1, 1),
        (None, 1, 1),
    ]
    model = fit(
        docs, create_df(spark, LABELS, [*label_rows, (4, None, None), (5, 7, 7)])
    )
    scored_rows = collect_rows(model.score(docs))
    assert [doc_id for doc_id, _ in scored_rows] == [row[0] for row in rows]
    assert (
        all(0 <= score <= 1 for _, score in scored_rows)
        and scored_rows[0][1] == scored_rows[1][1]
    )
    assert model.score(documents(spark, [])).isEmpty()
    untrained_model = fit(documents(spark, []), create_df(spark, LABELS, []))
    assert set(values(untrained_model.score(docs), "score")) == {0.5}


def test_training_sample_is_capped_and_reweighted_to_class_balance(spark):
    docs = documents(spark, [(i % 1000, "text") for i in range(2000)])
    labels = create_df(spark, LABELS, [(i, 1, int(i < 40)) for i in range(1000)])
    examples = sample_labelled_examples(docs, labels, "toxic", limit=120)
    assert collect_multiset(examples.select("label", F.round("weight", 6))) == {
        (0, 16.0): 60,
        (1, 1.0): 40,
    }


def test_pairwise_interaction_is_required_to_learn_xor():
    features = np.random.default_rng(1).random((4000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)

    def fit_and_evaluate(n_pairs):
        model = fit_additive_model(
            features[:3000], labels[:3000], np.ones(3000), n_pairs=n_pairs
        )
        return model, np.mean((model.predict(features[3000:]) >= 0.5) == labels[3000:])

    (model, pairwise_accuracy), (_, baseline_accuracy) = fit_and_evaluate(
        1
    ), fit_and_evaluate(0)
    assert (1, 3) in model.tables
    assert pairwise_accuracy > 0.95 > 0.6 > baseline_accuracy
