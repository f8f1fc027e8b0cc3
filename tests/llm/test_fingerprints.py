"""Test that Merkle roots identify equal texts and that tree diffs locate edits."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import array, col, inline

from tallyhouse.llm.fingerprints import compare_trees, fingerprint, build_merkle_tree
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import final_plan, create_df, collect_rows


def compare_tree_pairs(spark, pairs):
    pairs_df = create_df(spark, "old string, new string", pairs)
    trees_df = pairs_df.select(
        *(build_merkle_tree(col(name)).alias(name) for name in pairs_df.columns)
    )
    return collect_rows(
        trees_df.select(inline(array(compare_trees(col("old"), col("new")))))
    )


def test_root_hashes_match_iff_texts_match(spark):
    rows = [
        *edge_case_rows(),
        (200, "a\nb"),
        (201, "b\na"),
        (202, "a\nb\n"),
        (203, "a b"),
        (204, "a\nb"),
    ]
    rows += enumerate(["a. b", "a.\nb", "a.  b", "a.b", "a. b. ", "a. b."], 300)
    actual = fingerprint(with_conflicting_columns(documents(spark, rows))).collect()
    texts = [row[1] or "" for row in rows]
    assert [row.doc_id for row in actual] == [row[0] for row in rows]
    assert [row.tree.n_chars for row in actual] == list(map(len, texts))
    roots = [row.fingerprint for row in actual]
    assert len(set(roots)) == len(set(texts)) == len(set(zip(roots, texts)))


def test_insertion_changes_only_surrounding_sections(spark):
    lines = prose(1, 2400).split("\n")
    versions = ["\n".join(lines), "\n".join([*lines[:3], "A new line.", *lines[3:]])]
    trees = fingerprint(documents(spark, enumerate(versions))).collect()
    old, new = (row.tree.sections for row in trees)
    assert [leaf.line for section in old for leaf in section.paragraphs] == list(
        range(len(lines))
    )
    assert len(old) > 20
    assert (
        len({section.hash for section in old} - {section.hash for section in new}) <= 1
    )


def test_locates_edits_in_long_text(spark):
    lines = LONG_TEXT.split("\n")
    edited = [*lines[:10], "inserted", *lines[10:4000], "changed", *lines[4001:-1]]
    [(similarity, removed, added, *_)] = compare_tree_pairs(
        spark, [(LONG_TEXT, "\n".join(edited))]
    )
    assert (removed, added) == ([4000, len(lines) - 1], [10, 4001])
    assert 0.999 < similarity < 1


def test_locates_edited_sentence_within_paragraph(spark):
    old = "Title\nOne. Two? Three! Four"
    new = "Title\nOne. New. Two? 3! Four"
    assert compare_tree_pairs(
        spark, [(old, new), (old, old), ("One. Two.", "One.\nTwo.")]
    ) == [
        (pytest.approx(42 / 57), [1], [1], [(1, 2)], [(1, 1), (1, 3)]),
        (1.0, [], [], [], []),
        (1.0, [0], [0, 1], [], []),
    ]


def test_locates_edit_in_long_single_line_text(spark):
    sentences = LONG_TEXT.split("\n")
    edited = [*sentences[:4000], "Changed.", *sentences[4001:]]
    [(similarity, *edits)] = compare_tree_pairs(
        spark, [(" ".join(sentences), " ".join(edited))]
    )
    assert edits == [[0], [0], [(0, 4000)], [(0, 4000)]]
    assert 0.999 < similarity < 1


def test_similarity_is_length_weighted_sentence_overlap(spark):
    def count_sentences(text):
        return Counter(re.sub("([.!?]) ", "\\1\n", text).split("\n"))

    def expected_similarity(old, new):
        old, new = old or "", new or ""
        shared = count_sentences(old) & count_sentences(new)
        return (
            2
            * sum(len(sentence) + 1 for sentence in shared.elements())
            / (len(old) + len(new) + 2)
        )

    texts = [*EDGE_CASE_TEXTS[:-1], "a\nb\nc", "c\nb\na", "a\na\na\nb", "same line"]
    texts += ["a. a. b! c", "b! a.\na. a. ", ". . ."]
    pairs = [(old, new) for old in texts for new in texts]
    actual = [row[0] for row in compare_tree_pairs(spark, pairs)]
    assert actual == pytest.approx([expected_similarity(*pair) for pair in pairs])


def test_fingerprint_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    plan = final_plan(
        fingerprint(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
    assert fingerprint(documents(spark, [])).isEmpty()
